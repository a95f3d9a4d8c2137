import pytest

from tests.oracle import assert_same
from vltava.plans import corpus

JOBS = [
    ("duplicate_title_stats", corpus.DUPLICATE_TITLE_STATS_SQL),
    ("parse_published_dates", corpus.PARSE_PUBLISHED_DATES_SQL),
    ("oldest_article_date", corpus.OLDEST_ARTICLE_DATE_SQL),
    ("most_commented_article", corpus.MOST_COMMENTED_ARTICLE_SQL),
    ("most_illustrated_article", corpus.MOST_ILLUSTRATED_ARTICLE_SQL),
    ("articles_per_year", corpus.ARTICLES_PER_YEAR_SQL),
    ("articles_per_month", corpus.ARTICLES_PER_MONTH_SQL),
    ("busiest_quietest_month", corpus.BUSIEST_QUIETEST_MONTH_SQL),
    ("distinct_categories", corpus.DISTINCT_CATEGORIES_SQL),
    ("first_seen_category_counts", corpus.FIRST_SEEN_CATEGORY_COUNTS_SQL),
    ("large_categories", corpus.LARGE_CATEGORIES_SQL),
    ("corpus_totals", corpus.CORPUS_TOTALS_SQL),
    ("mean_word_length", corpus.MEAN_WORD_LENGTH_SQL),
    ("longest_shortest_article", corpus.LONGEST_SHORTEST_ARTICLE_SQL),
    ("top_title_words_of_year", corpus.TOP_TITLE_WORDS_OF_YEAR_SQL),
    ("top_articles_by_phrase", corpus.TOP_ARTICLES_BY_PHRASE_SQL),
    ("top_written_words", corpus.TOP_WRITTEN_WORDS_SQL),
    ("top_content_words", corpus.TOP_CONTENT_WORDS_SQL),
    ("content_word_frequencies", corpus.CONTENT_WORD_FREQUENCIES_SQL),
    ("initial_letter_counts", corpus.INITIAL_LETTER_COUNTS_SQL),
    ("order_violations_batch", corpus.ORDER_VIOLATIONS_BATCH_SQL),
    ("category_comment_stats", corpus.CATEGORY_COMMENT_STATS_SQL),
    ("monthly_trending_words", corpus.MONTHLY_TRENDING_WORDS_SQL),
    ("article_keywords", corpus.ARTICLE_KEYWORDS_SQL),
    ("category_month_counts", corpus.CATEGORY_MONTH_COUNTS_SQL),
    ("deduplicated_articles", corpus.DEDUPLICATED_ARTICLES_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_equivalent_sql(spark, sf, name, sql):
    assert_same(getattr(corpus, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_equivalent_sql_on_odd_rows(spark, data_root, name, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_same(getattr(corpus, name)(spark, odd), odd, sql)
