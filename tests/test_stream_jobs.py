import pytest

from tests.oracle import assert_same
from vltava.plans import events, feed, texts

JOBS = [
    (texts, "top_book_words", texts.TOP_BOOK_WORDS_SQL),
    (texts, "word_counts_to_files", texts.WORD_COUNTS_TO_FILES_SQL),
    (texts, "streaming_initial_counts", texts.STREAMING_INITIAL_COUNTS_SQL),
    (texts, "sliding_word_counts", texts.SLIDING_WORD_COUNTS_SQL),
    (events, "stream_interval_join", events.INTERVAL_JOIN_ORDERS_SQL),
    (events, "first_buyers", events.FIRST_BUYERS_SQL),
    (events, "bounded_first_buyers", events.FIRST_BUYERS_SQL),
    (texts, "bounded_sliding_word_counts", texts.BOUNDED_SLIDING_WORD_COUNTS_SQL),
    (feed, "keyword_window_counts", feed.KEYWORD_WINDOW_COUNTS_SQL),
    (feed, "feed_arrival_lag", feed.FEED_ARRIVAL_LAG_SQL),
]
IDS = [j[1] for j in JOBS]


@pytest.mark.parametrize("module,name,sql", JOBS, ids=IDS)
def test_matches_equivalent_sql(spark, sf, module, name, sql):
    assert_same(getattr(module, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("module,name,sql", JOBS, ids=IDS)
def test_matches_equivalent_sql_on_odd_rows(spark, data_root, module, name, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_same(getattr(module, name)(spark, odd), odd, sql)
