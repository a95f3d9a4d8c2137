"""Properties: tokenizers agree with Python's str.split and re on generated text, and deterministic results do
not depend on how the input is partitioned. Generated text is made up for the test."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vltava.functions import text as tx
from vltava.operators import corpus, sequence, text

# Letters (ASCII, Czech, Greek, Cyrillic), digits (including superscripts), underscore, punctuation and the
# white-space characters that Python's str.split() recognises.
ALPHABET = (
    "abcXYZ" + "áčďéěíňóřšťůúýžÁČŘŠŽ" + "αβγΩ" + "жшЯ" + "0123456789²½" + "_" + "-.,;:!?\"'()[]{}/@#" +
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0   　"
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=20)


def _tokens(spark, values, mode):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", tx.tokens(F.col("s"), mode).alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_tokenizers_agree_with_python(spark, values):
    assert _tokens(spark, values, "whitespace") == [v.split() for v in values]
    assert _tokens(spark, values, "lower") == [v.lower().split() for v in values]
    assert _tokens(spark, values, "word_runs") == [re.findall(r"\w+", v.lower()) for v in values]
    assert _tokens(spark, values, "strip_punct") == [re.sub(r"[^\w\s]", "", v.lower()).split() for v in values]
    assert _tokens(spark, values, "ascii_letters") == [[re.sub("[^a-z]", "", w) for w in v.lower().split(" ")] for v in values]


def _articles(spark):
    rows = []
    for i in range(300):
        day = 1 + (i * 7) % 28
        date = f"2023-0{1 + i % 9}-{day:02d}T{i % 24:02d}:00:00+01:00" if i % 11 else "Unknown Date"
        rows.append((i * 3 + 1, f"title {i % 17}", " ".join(["slovo", "text", f"w{i % 13}"] * (i % 9)), f"c{i % 5}", i % 50, date))
    return spark.createDataFrame(rows, "seq long, title string, content string, category string, comments int, date_published string")


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    df = _articles(spark)
    again = df.repartition(7, "title")
    assert _same(text.word_counts(df, "content"), text.word_counts(again, "content"))
    assert _same(text.initial_counts(df, ["title", "content"]), text.initial_counts(again, ["title", "content"]))
    assert _same(corpus.duplicate_stats(df), corpus.duplicate_stats(again))
    assert _same(corpus.period_extremes(corpus.parse_published(df)), corpus.period_extremes(corpus.parse_published(again)))
    assert _same(
        sequence.order_violations(df, rows_per_bucket=13), sequence.order_violations(again, rows_per_bucket=13)
    )
    assert _same(sequence.contiguous_folds(df, "seq", rows_per_bucket=17), sequence.contiguous_folds(again, "seq", rows_per_bucket=17))
    assert _same(
        sequence.holdout_per_key(df, "category", "seq", 2, 5, max_test=12, rows_per_bucket=5),
        sequence.holdout_per_key(again, "category", "seq", 2, 5, max_test=12, rows_per_bucket=5),
    )


def test_folds_are_disjoint_and_complete(spark):
    df = _articles(spark)
    folded = sequence.contiguous_folds(df, "seq", k=7, rows_per_bucket=9)
    sizes = [r["count"] for r in folded.groupBy("fold").count().orderBy("fold").collect()]
    assert sum(sizes) == 300 and max(sizes) - min(sizes) <= 1
    base = sequence.fold_base_sets(folded, 7)
    assert base.count() == 300 * 6
    assert base.join(folded, ["seq", "fold"], "left_semi").count() == 0
