"""Jobs over the scraped article corpus (table ``articles``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.functions import dates
from vltava.functions import text as tx
from vltava.operators import corpus, sequence, text
from vltava.plans.tables import table

# DuckDB fragments shared by the equivalent SQL below: a strictly parsed written local time and its instant.
_SQL_LOCAL = (
    "CASE WHEN regexp_full_match(date_published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:?\\d{2}') "
    "THEN try_strptime(substr(date_published, 1, 19), '%Y-%m-%dT%H:%M:%S') END"
)
_SQL_OFFSET_MIN = (
    "(CASE WHEN substr(date_published, 20, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(date_published, 21, 2) AS INT) * 60 + CAST(right(date_published, 2) AS INT))"
)
_SQL_PARSED = (
    f"SELECT *, {_SQL_LOCAL} AS published_local, "
    f"({_SQL_LOCAL}) - to_minutes(CAST(CASE WHEN ({_SQL_LOCAL}) IS NOT NULL THEN {_SQL_OFFSET_MIN} END AS BIGINT)) "
    "AS published_instant FROM articles"
)
_SQL_WS = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]+"


def _sql_tokens(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '{_SQL_WS}'), lambda x: x <> '')"


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "articles")


def parsed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.parse_published(articles(spark, data_dir))


def duplicate_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies by title (rows minus distinct titles) and their percentage of all rows."""
    return corpus.duplicate_stats(articles(spark, data_dir), "title")


DUPLICATE_TITLE_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_articles,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT title FROM articles)) AS BIGINT) AS n_duplicates,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT title FROM articles))) / count(*) AS duplicate_pct
FROM articles
"""


def parse_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's date string with its instant and its written local wall-clock time."""
    df = articles(spark, data_dir)
    return df.select(
        "seq",
        "date_published",
        dates.published_at(F.col("date_published")).alias("published_at"),
        dates.published_local(F.col("date_published")).alias("published_local"),
    )


PARSE_PUBLISHED_DATES_SQL = f"""
SELECT seq, date_published, published_instant AS published_at, published_local
FROM ({_SQL_PARSED})
"""


def oldest_article_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest published article, with its own local date shown day first."""
    return corpus.oldest_date(parsed_articles(spark, data_dir))


OLDEST_ARTICLE_DATE_SQL = f"""
SELECT seq, title, date_published, strftime(published_local, '%d.%m.%Y') AS oldest_date
FROM ({_SQL_PARSED})
WHERE published_instant IS NOT NULL
ORDER BY published_instant, seq
LIMIT 1
"""


def most_commented_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and comment count of the most discussed article; the first article wins ties."""
    return corpus.arg_max(articles(spark, data_dir), "comments")


MOST_COMMENTED_ARTICLE_SQL = """
SELECT seq, title, comments FROM articles WHERE comments IS NOT NULL ORDER BY comments DESC, seq LIMIT 1
"""


def most_illustrated_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and image count of the article with most gallery images; the first article wins ties."""
    return corpus.arg_max(articles(spark, data_dir), "image_count")


MOST_ILLUSTRATED_ARTICLE_SQL = """
SELECT seq, title, image_count FROM articles WHERE image_count IS NOT NULL ORDER BY image_count DESC, seq LIMIT 1
"""


def articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per written local year."""
    return corpus.count_by_period(parsed_articles(spark, data_dir), "year")


ARTICLES_PER_YEAR_SQL = f"""
SELECT CAST(year(published_local) AS INT) AS year, CAST(count(*) AS BIGINT) AS articles
FROM ({_SQL_PARSED}) WHERE published_local IS NOT NULL GROUP BY 1
"""


def articles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per written local month of the year, all years pooled."""
    return corpus.count_by_period(parsed_articles(spark, data_dir), "month")


ARTICLES_PER_MONTH_SQL = f"""
SELECT CAST(month(published_local) AS INT) AS month, CAST(count(*) AS BIGINT) AS articles
FROM ({_SQL_PARSED}) WHERE published_local IS NOT NULL GROUP BY 1
"""


def busiest_quietest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest month among those present; the month seen first wins ties."""
    return corpus.period_extremes(parsed_articles(spark, data_dir), "month")


BUSIEST_QUIETEST_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(month(published_local) AS INT) AS month, CAST(count(*) AS BIGINT) AS articles, min(seq) AS first_seq
  FROM ({_SQL_PARSED}) WHERE published_local IS NOT NULL GROUP BY 1
)
(SELECT 'busiest' AS which, month, articles FROM m ORDER BY articles DESC, first_seq LIMIT 1)
UNION ALL
(SELECT 'quietest' AS which, month, articles FROM m ORDER BY articles, first_seq LIMIT 1)
"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct categories, a missing category counting as one."""
    return corpus.distinct_count(articles(spark, data_dir), "category")


DISTINCT_CATEGORIES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_categories FROM (SELECT DISTINCT category FROM articles)
"""


def first_seen_category_counts(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Articles per category for the first ``limit`` categories in corpus order."""
    return corpus.category_counts(articles(spark, data_dir), limit=limit, order="first_seen")


FIRST_SEEN_CATEGORY_COUNTS_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS articles, min(seq) AS first_seq
FROM articles GROUP BY category ORDER BY first_seq LIMIT 20
"""


def large_categories(spark: SparkSession, data_dir: str, min_count: int = 1500) -> DataFrame:
    """Categories with at least ``min_count`` articles, with their counts."""
    return corpus.category_counts(articles(spark, data_dir), min_count=min_count).select("category", "articles")


LARGE_CATEGORIES_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS articles FROM articles GROUP BY category HAVING count(*) >= 1500
"""


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count, total comments and total white-space words of content."""
    return corpus.corpus_totals(articles(spark, data_dir))


CORPUS_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_articles, CAST(sum(comments) AS BIGINT) AS total_comments,
       CAST(coalesce(sum(coalesce(len({_sql_tokens('content')}), 0)), 0) AS BIGINT) AS total_words
FROM articles
"""


def mean_word_length(spark: SparkSession, data_dir: str, min_words: int = 16) -> DataFrame:
    """Mean characters per word over titles and contents of articles with at least ``min_words`` words."""
    return corpus.mean_word_length(articles(spark, data_dir), min_words=min_words)


MEAN_WORD_LENGTH_SQL = f"""
WITH kept AS (
  SELECT {_sql_tokens('title')} AS t, {_sql_tokens('content')} AS c FROM articles
  WHERE coalesce(len({_sql_tokens('content')}), 0) >= 16
)
SELECT sum(coalesce(list_sum(list_transform(t, lambda x: length(x))), 0) + coalesce(list_sum(list_transform(c, lambda x: length(x))), 0))
         / sum(coalesce(len(t), 0) + coalesce(len(c), 0)) AS mean_word_length,
       CAST(count(*) AS BIGINT) AS articles,
       CAST(coalesce(sum(coalesce(len(t), 0) + coalesce(len(c), 0)), 0) AS BIGINT) AS tokens
FROM kept
"""


def longest_shortest_article(spark: SparkSession, data_dir: str, min_words: int = 16) -> DataFrame:
    """Longest (last on ties) and shortest (first on ties) article among those with at least 16 words."""
    return text.length_extremes(articles(spark, data_dir), min_words=min_words)


LONGEST_SHORTEST_ARTICLE_SQL = f"""
WITH s AS (SELECT seq, title, CAST(coalesce(len({_sql_tokens('content')}), 0) AS BIGINT) AS n_words FROM articles),
k AS (SELECT * FROM s WHERE n_words >= 16)
(SELECT 'longest' AS which, seq, title, n_words FROM k ORDER BY n_words DESC, seq DESC LIMIT 1)
UNION ALL
(SELECT 'shortest' AS which, seq, title, n_words FROM k ORDER BY n_words, seq LIMIT 1)
"""


def top_title_words_of_year(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 5) -> DataFrame:
    """Most frequent white-space title words among articles of one written local year."""
    return text.top_title_words_of_year(parsed_articles(spark, data_dir), year=year, k=k)


TOP_TITLE_WORDS_OF_YEAR_SQL = f"""
WITH w AS (
  SELECT unnest({_sql_tokens('title')}) AS word FROM ({_SQL_PARSED}) WHERE year(published_local) = 2021
), c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 5
"""


def top_articles_by_phrase(spark: SparkSession, data_dir: str, phrase: str = "covid-19", k: int = 3) -> DataFrame:
    """Articles with most case-insensitive substring hits of ``phrase``."""
    return text.top_by_phrase(articles(spark, data_dir), phrase, k=k)


TOP_ARTICLES_BY_PHRASE_SQL = """
WITH h AS (
  SELECT seq, title,
         CAST((length(lower(content)) - length(replace(lower(content), 'covid-19', ''))) / 8 AS BIGINT) AS hits
  FROM articles
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, seq) AS INT) AS rank, seq, title, hits
FROM h WHERE hits >= 1 ORDER BY hits DESC, seq LIMIT 3
"""


def top_written_words(spark: SparkSession, data_dir: str, k: int = 8, min_len: int = 6) -> DataFrame:
    """Most frequent long white-space words of content, as written."""
    return text.top_words(articles(spark, data_dir), "content", k=k, mode="whitespace", min_len=min_len)


TOP_WRITTEN_WORDS_SQL = f"""
WITH w AS (SELECT unnest({_sql_tokens('content')}) AS word FROM articles),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM w WHERE length(word) >= 6 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 8
"""


def top_content_words(spark: SparkSession, data_dir: str, k: int = 20, min_len: int = 6) -> DataFrame:
    """The most frequent words of six or more characters in content, lower-cased, punctuation removed."""
    return text.top_words(articles(spark, data_dir), "content", k=k, mode="strip_punct", min_len=min_len)


_SQL_STRIP = "regexp_replace(lower(content), '[^\\p{L}\\p{N}_\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]', '', 'g')"

TOP_CONTENT_WORDS_SQL = f"""
WITH w AS (SELECT unnest({_sql_tokens(_SQL_STRIP)}) AS word FROM articles),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM w WHERE length(word) >= 6 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""


def content_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every distinct white-space token of content."""
    return text.word_counts(articles(spark, data_dir), "content", mode="whitespace")


CONTENT_WORD_FREQUENCIES_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_sql_tokens('content')}) AS word FROM articles) GROUP BY word
"""


def initial_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per initial letter of the Czech alphabet over titles and contents."""
    return text.initial_counts(articles(spark, data_dir), ["title", "content"], mode="word_runs")


_SQL_ALPHABET = ", ".join(
    f"'{c}'" for c in "abcdefghijklmnopqrstuvwxyz" + "áčďéěíňóřšťůýžıſ"
)

INITIAL_LETTER_COUNTS_SQL = f"""
WITH w AS (
  SELECT unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(content, '')), '[\\p{{L}}\\p{{N}}_]+'))
         AS word FROM articles
)
SELECT substr(word, 1, 1) AS letter, CAST(count(*) AS BIGINT) AS count
FROM w WHERE substr(word, 1, 1) IN ({_SQL_ALPHABET}) GROUP BY 1
"""


def order_violations_batch(spark: SparkSession, data_dir: str, flag: str = "earlier") -> DataFrame:
    """Articles dated earlier (or later) than the article immediately before them in corpus order."""
    df = articles(spark, data_dir).select("seq", "title", "date_published")
    return sequence.order_violations(df, seq="seq", date="date_published", flag=flag).select(
        "seq", "title", "date_published", "previous_date"
    )


ORDER_VIOLATIONS_BATCH_SQL = f"""
WITH p AS (
  SELECT seq, title, published_local, published_instant FROM ({_SQL_PARSED})
), l AS (
  SELECT *, lag(published_instant) OVER (ORDER BY seq) AS prev_instant,
            lag(published_local) OVER (ORDER BY seq) AS prev_local
  FROM p
)
SELECT seq, title, strftime(published_local, '%Y/%m/%d %H:%M') AS date_published,
       strftime(prev_local, '%Y/%m/%d %H:%M') AS previous_date
FROM l WHERE published_instant < prev_instant
"""


def category_comment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, total and mean comments per category, copies included: where the discussion happens."""
    return corpus.category_comment_stats(articles(spark, data_dir))


CATEGORY_COMMENT_STATS_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS articles, CAST(sum(comments) AS BIGINT) AS total_comments,
       avg(comments) AS mean_comments
FROM articles GROUP BY category
"""


def category_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per category and written local month of the year, all years pooled: when each section publishes."""
    return corpus.category_period_counts(parsed_articles(spark, data_dir), "category", "month")


CATEGORY_MONTH_COUNTS_SQL = f"""
SELECT category, CAST(month(published_local) AS INT) AS month, CAST(count(*) AS BIGINT) AS articles
FROM ({_SQL_PARSED}) WHERE published_local IS NOT NULL GROUP BY 1, 2
"""


def deduplicated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with re-scraped copies folded together: one row per article (equal in every field but seq
    and comments), with its first seq, the latest copy's comment count and the number of copies."""
    return corpus.fold_copies(articles(spark, data_dir))


DEDUPLICATED_ARTICLES_SQL = """
WITH g AS (
  SELECT min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS copies
  FROM articles GROUP BY title, content, category, image_count, date_published
)
SELECT f.seq, f.title, f.content, f.category, f.image_count, f.date_published, l.comments, g.copies
FROM g JOIN articles f ON f.seq = g.first_seq JOIN articles l ON l.seq = g.last_seq
"""


def monthly_trending_words(spark: SparkSession, data_dir: str, k: int = 10, min_len: int = 6) -> DataFrame:
    """What each month's news was about: the long words whose share of articles rose most against the twelve months before."""
    words = F.filter(tx.tokens(F.col("content"), "strip_punct"), lambda word: F.length(word) >= min_len)
    return corpus.rising_words(articles(spark, data_dir), dates.published_local("date_published"), words, k)


MONTHLY_TRENDING_WORDS_SQL = f"""
WITH d AS (
  SELECT CAST(year(published_local) * 12 + month(published_local) - 1 AS BIGINT) AS m, seq, {_sql_tokens(_SQL_STRIP)} AS words
  FROM ({_SQL_PARSED}) WHERE published_local IS NOT NULL
),
t AS (SELECT m, count(*) AS n FROM d GROUP BY m),
w AS (SELECT m, word, count(DISTINCT seq) AS c FROM (SELECT m, seq, unnest(words) AS word FROM d) WHERE length(word) >= 6 GROUP BY m, word),
p AS (SELECT a.m, sum(b.n) AS n FROM t a JOIN t b ON b.m BETWEEN a.m - 12 AND a.m - 1 GROUP BY a.m),
q AS (SELECT a.m, a.word, sum(b.c) AS c FROM w a JOIN w b ON b.word = a.word AND b.m BETWEEN a.m - 12 AND a.m - 1 GROUP BY a.m, a.word),
r AS (
  SELECT w.m, w.word, w.c, t.n, coalesce(q.c, 0) AS pc, p.n AS pn,
         row_number() OVER (PARTITION BY w.m ORDER BY w.c * p.n - coalesce(q.c, 0) * t.n DESC, w.word) AS rank
  FROM w JOIN t ON t.m = w.m JOIN p ON p.m = w.m LEFT JOIN q ON q.m = w.m AND q.word = w.word
  WHERE w.c * p.n > coalesce(q.c, 0) * t.n
)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, CAST(rank AS INT) AS rank, word, CAST(c AS BIGINT) AS articles,
       CAST(c AS DOUBLE) / n AS share, CAST(pc AS DOUBLE) / CAST(pn AS DOUBLE) AS previous_share
FROM r WHERE rank <= 10
"""


def article_keywords(spark: SparkSession, data_dir: str, k: int = 5, min_articles: int = 3, min_len: int = 6) -> DataFrame:
    """The five long words that set each article apart most from the rest of the corpus."""
    words = F.filter(tx.tokens(F.col("content"), "strip_punct"), lambda word: F.length(word) >= min_len)
    return text.keywords(articles(spark, data_dir), "seq", words, k, min_articles)


ARTICLE_KEYWORDS_SQL = f"""
WITH w AS (SELECT seq, unnest({_sql_tokens(_SQL_STRIP)}) AS word FROM articles),
c AS (SELECT seq, word, count(*) AS count FROM w WHERE length(word) >= 6 GROUP BY seq, word),
d AS (SELECT word, count(*) AS articles FROM c GROUP BY word HAVING count(*) >= 3),
s AS (SELECT seq, word, count, articles, count * ln(CAST((SELECT count(*) FROM articles) AS DOUBLE) / articles) AS score FROM c JOIN d USING (word))
SELECT seq, CAST(rank AS INT) AS rank, word, CAST(count AS BIGINT) AS count, CAST(articles AS BIGINT) AS articles, score
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY round(score, 9) DESC, word) AS rank FROM s WHERE score > 0)
WHERE rank <= 5
"""
