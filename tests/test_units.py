"""Edge cases on small hand-built rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vltava.functions import text as tx
from vltava.operators import corpus, graph, ml, sequence, tables, text

UTC = dt.timezone.utc


def words(spark, value, mode):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(tx.tokens(F.col("s"), mode).alias("t")).first()["t"]


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("whitespace", ["Žlutý", "e-mail", "42"]),
        ("lower", ["žlutý", "e-mail", "42"]),
        ("strip_punct", ["žlutý", "email", "42"]),
        ("word_runs", ["žlutý", "e", "mail", "42"]),
        ("ascii_letters", ["lut", "email", ""]),
        ("single_space", ["Žlutý", "e-mail", "42"]),
    ],
)
def test_tokenizer_modes(spark, mode, expected):
    assert words(spark, "Žlutý e-mail 42", mode) == expected


def test_tokenizers_match_python_on_unicode_text(spark):
    # Made-up text with tabs, non-breaking and ideographic spaces, punctuation and digits.
    samples = ["  a\tb c　d  ", "Ahoj, světe! 3.14 a_b", "x y\x1cz", "", "ﬁle İstanbul"]
    for s in samples:
        assert words(spark, s, "whitespace") == s.split()
        assert words(spark, s, "word_runs") == re.findall(r"\w+", s.lower())
        assert words(spark, s, "strip_punct") == re.sub(r"[^\w\s]", "", s.lower()).split()


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a b",)], "content string")
    assert text.word_counts(df, "content").count() == 2
    assert corpus.corpus_totals(df.withColumn("comments", F.lit(1))).first()["total_words"] == 2


def test_initial_counts_skip_letters_outside_the_alphabet(spark):
    df = spark.createDataFrame([("úl čaj 7x",)], "value string")
    rows = text.initial_counts(df, "value", mode="word_runs").collect()
    assert [(r["letter"], r["count"]) for r in rows] == [("č", 1)]


def test_local_year_uses_written_offset(spark):
    df = spark.createDataFrame([(1, "2022-01-01T00:30:00+01:00"), (2, "Unknown Date")], "seq long, date_published string")
    rows = corpus.count_by_period(corpus.parse_published(df), "year").collect()
    assert [(r["year"], r["articles"]) for r in rows] == [(2022, 1)]


def test_strict_dates(spark):
    values = [
        "2021-03-04T05:06:07+01:00", "2021-03-04T05:06:07+0100", "2021-03-04T05:06:07-05:30", " 2021-03-04T05:06:07+01:00",
        "2021-03-04T05:06:07", "2021-13-04T05:06:07+01:00", "2021-02-30T05:06:07+01:00", "Unknown Date",
    ]
    df = corpus.parse_published(spark.createDataFrame([(v,) for v in values], "date_published string"))
    got = {r["date_published"]: r["published_at"] for r in df.collect()}
    assert got["2021-03-04T05:06:07+01:00"] == dt.datetime(2021, 3, 4, 4, 6, 7)
    assert got["2021-03-04T05:06:07+0100"] == dt.datetime(2021, 3, 4, 4, 6, 7)
    assert got["2021-03-04T05:06:07-05:30"] == dt.datetime(2021, 3, 4, 10, 36, 7)
    for bad in values[3:]:
        assert got[bad] is None


def test_duplicate_stats_and_distinct_null(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("a", "x"), ("b", None)], "title string, category string")
    r = corpus.duplicate_stats(df).first()
    assert (r["n_articles"], r["n_duplicates"], r["duplicate_pct"]) == (4, 2, 50.0)
    three = spark.createDataFrame([("x",), (None,), ("x",)], "category string")
    assert corpus.distinct_count(three, "category").first()[0] == 2


def test_ties_pick_first_max_and_last_longest(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, " ".join(["w"] * 20)), (2, "b", 5, " ".join(["w"] * 20)), (3, "c", 1, " ".join(["w"] * 15)),
         (4, "d", 0, " ".join(["w"] * 16))],
        "seq long, title string, comments int, content string",
    )
    assert corpus.arg_max(df, "comments").first()["seq"] == 1
    ext = {r["which"]: (r["seq"], r["n_words"]) for r in text.length_extremes(df, 16).collect()}
    assert ext == {"longest": (2, 20), "shortest": (4, 16)}
    mwl = corpus.mean_word_length(df, 16).first()
    assert mwl["articles"] == 3


def test_phrase_hits_are_non_overlapping(spark):
    df = spark.createDataFrame([(1, "t", "AAAA"), (2, "u", "xaax")], "seq long, title string, content string")
    rows = text.top_by_phrase(df, "aa", k=3).collect()
    assert [(r["rank"], r["seq"], r["hits"]) for r in rows] == [(1, 1, 2), (2, 2, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 3, 1000])
def test_order_violations_across_buckets(spark, rows_per_bucket):
    dates = ["2024-01-05T00:00:00+01:00", "2024-01-04T00:00:00+01:00", "2024-01-04T00:00:00+01:00", "invalid",
             "2024-01-01T00:00:00+01:00", "2024-01-03T00:00:00+01:00"]
    df = spark.createDataFrame([(i * 10 + 7, f"t{i}", d) for i, d in enumerate(dates, 1)], "seq long, title string, date_published string")
    earlier = sequence.order_violations(df, flag="earlier", rows_per_bucket=rows_per_bucket).collect()
    later = sequence.order_violations(df, flag="later", rows_per_bucket=rows_per_bucket).collect()
    assert [r["title"] for r in earlier] == ["t2"]
    assert [r["title"] for r in later] == ["t6"]
    assert earlier[0]["previous_date"] == "2024/01/05 00:00"


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_global_position_and_folds(spark, rows_per_bucket):
    seqs = [5, 9, 100, 101, 102, 250, 251, 900, 901, 1000, 1001]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    pos, n = sequence.global_position(df, "seq", rows_per_bucket=rows_per_bucket)
    assert n == len(seqs)
    assert sorted((r["seq"], r["position"]) for r in pos.collect()) == list(zip(seqs, range(1, 12)))
    folds = sequence.contiguous_folds(df, "seq", k=5, rows_per_bucket=rows_per_bucket).collect()
    got = [f for _, f in sorted((r["seq"], r["fold"]) for r in folds)]
    assert got == [(i * 5) // 11 + 1 for i in range(11)]


def test_holdout_cap_in_input_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "b")], "seq long, user string")
    rows = sequence.holdout_per_key(df, "user", "seq", 1, 2, max_test=3, salt_buckets=3, rows_per_bucket=1).collect()
    assert sorted((r["seq"], r["split"]) for r in rows) == [(1, "test"), (2, "test"), (3, "test"), (4, "base"), (5, "base")]


def test_holdout_hot_key_is_exact(spark):
    rows = [(i, "hot" if i % 3 else f"u{i}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, user string")
    got = {r["seq"]: r["split"] for r in sequence.holdout_per_key(df, "user", "seq", 2, 6, max_test=0, salt_buckets=7).collect()}
    hot = [s for s, u in rows if u == "hot"]
    expected_test = set(hot[1:6])
    assert {s for s, v in got.items() if v == "test"} == expected_test


def test_interval_join_bounds_are_inclusive(spark):
    base = dt.datetime(2021, 8, 21, 12, 0, 0)
    users = spark.createDataFrame([(1, 7, "Hana", base)], "user_event_id long, uid long, name string, user_ts timestamp")
    offsets = [-1, 0, 300, 301]
    orders = spark.createDataFrame(
        [(10 + i, 7, i, base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)],
        "order_event_id long, order_uid long, amount int, order_ts timestamp",
    )
    got = tables.interval_join(users, orders, "uid", "order_uid", "user_ts", "order_ts").collect()
    assert sorted(r["amount"] for r in got) == [1, 2]


def test_rating_share_example(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, 4), (3, None)], "item_id long, rating int")
    rows = tables.rating_share(df).collect()
    assert [(r["item_id"], r["five_star"], r["total"], r["ratio"]) for r in rows] == [(1, 1, 2, 0.5)]


def test_degrees_example(spark):
    lines = spark.createDataFrame([("1 2 2",), ("1 3",), ("2",), ("3 1",), ("   ",), ("4  5 ",)], "value string")
    got = {r["id"]: r["connections"] for r in graph.degrees(lines).collect()}
    assert got == {1: 3, 2: 0, 3: 1, 4: 2}
    names = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, name string")
    assert [r["id"] for r in graph.least_connected(lines.limit(4), names).collect()] == [3]


def _graph(spark):
    nodes = spark.createDataFrame(
        [(1, ["Person", "Actor"], "Ann", None), (2, ["Person"], "Bob", None), (3, ["Movie"], None, "Film"),
         (4, ["Movie"], None, "Film")],
        "node_id long, labels array<string>, name string, title string",
    )
    edges = spark.createDataFrame(
        [(10, 1, 3, "ACTED_IN", 5), (11, 1, 4, "VIEWED", None)], "edge_id long, src long, dst long, type string, count long"
    )
    return nodes, edges


def test_merge_edge_count_twice(spark):
    nodes, edges = _graph(spark)
    once, _ = graph.merge_edge_count(nodes, edges, "Ann", "Film", first_edge_id=100)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, _ = graph.merge_edge_count(nodes, once, "Ann", "Film", first_edge_id=200)
    got = sorted((r["src"], r["dst"], r["view_count"]) for r in graph.merged_pairs(twice, nodes, "Ann", "Film").collect())
    assert got == [(1, 3, 2), (1, 4, None)]
    nobody, _ = graph.merge_edge_count(nodes, edges, "Zed", "Film", first_edge_id=100)
    assert nobody.count() == edges.count()


def test_add_label_is_idempotent(spark):
    nodes, _ = _graph(spark)
    ids = spark.createDataFrame([(1,)], "node_id long")
    once = graph.add_label(nodes, ids, "Rich")
    twice = graph.add_label(once, ids, "Rich")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where("node_id = 1").first()["labels"] == ["Person", "Actor", "Rich"]


def test_create_linked_adds_node_without_match(spark):
    nodes, edges = _graph(spark)
    created = graph.create_linked(nodes, edges, 99, "New", "Nobody", 500).collect()
    assert [(r["kind"], r["id"]) for r in created] == [("node", 99)]
    with_ann = graph.create_linked(nodes, edges, 99, "New", "Ann", 500).collect()
    assert sorted(r["kind"] for r in with_ann) == ["edge", "node"]


def test_set_property_only_on_label(spark):
    nodes, _ = _graph(spark)
    updated, matched = graph.set_property(nodes, "Actor", "Ann", "age", 59)
    assert [(r["node_id"], r["age"]) for r in matched.collect()] == [(1, 59)]
    assert updated.where("age IS NOT NULL").count() == 1
    _, none = graph.set_property(nodes, "Actor", "Bob", "age", 59)
    assert none.count() == 0


def test_prepare_labeled_targets(spark):
    df = spark.createDataFrame([("NA", 0), ("0", 0), ("1", 0), ("5", 1)], "ArrDelay string, Cancelled int")
    rows = ml.prepare_labeled(df, [], [], "ArrDelay").collect()
    assert sorted((r["ArrDelay"], r["delayed"]) for r in rows) == [(0.0, 0.0), (1.0, 1.0)]


def test_split_is_partition_independent(spark):
    df = spark.range(2000).withColumn("x", F.col("id") % 7)
    a = ml.train_test_split(df, seed=7, key=F.col("id"))
    b = ml.train_test_split(df.repartition(13), seed=7, key=F.col("id"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'test'").count() / 2000
    assert abs(share - 0.1) <= 3 * (0.09 / 2000) ** 0.5


def test_bucketed_interval_join_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    base = dt.datetime(2021, 8, 21, 0, 0, 0)
    users = [(i, rnd.randint(1, 3), f"n{i}", base + dt.timedelta(seconds=rnd.randint(0, 3600))) for i in range(300)]
    orders = [(1000 + i, rnd.randint(1, 3), i, base + dt.timedelta(seconds=rnd.randint(0, 3900))) for i in range(300)]
    # Exact window edges: an order exactly at the sign-in and exactly five minutes after it.
    orders += [(5000, users[0][1], -1, users[0][3]), (5001, users[0][1], -2, users[0][3] + dt.timedelta(seconds=300))]
    u = spark.createDataFrame(users, "user_event_id long, uid long, name string, user_ts timestamp")
    o = spark.createDataFrame(orders, "order_event_id long, order_uid long, amount int, order_ts timestamp")
    got = sorted((r["user_event_id"], r["order_event_id"]) for r in tables.interval_join(u, o, "uid", "order_uid", "user_ts", "order_ts").collect())
    want = sorted(
        (a[0], b[0]) for a in users for b in orders
        if a[1] == b[1] and a[3] <= b[3] <= a[3] + dt.timedelta(minutes=5)
    )
    assert got == want
    assert (users[0][0], 5000) in got and (users[0][0], 5001) in got


def test_integer_fields_of_messages(spark):
    from vltava.sources import streams

    # Made-up messages covering every integer spelling.
    values = [
        '{"comments": 12}', '{"comments": "12"}', '{"comments": " 12 "}', '{"comments": -5}', '{"comments": "-5"}',
        '{"comments": 1.0}', '{"comments": 1e3}', '{"comments": "n/a"}', '{"comments": null}', '{}',
        '{"comments": 3000000000}', '{"comments": true}', '{"comments": {"n": 1}}', '{"comments": [1]}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = [r["comments"] for r in streams.decode_json(df, keep=("offset",)).orderBy("offset").collect()]
    assert got == [12, 12, 12, -5, None, None, None, None, None, None, None, None, None, None]


@pytest.mark.parametrize("rows_per_bucket", [1, 4, 1000])
def test_previous_in_order_per_key(spark, rows_per_bucket):
    import random

    rnd = random.Random(11)
    rows = [(rnd.randint(0, 2), off, rnd.randint(0, 99)) for off in rnd.sample(range(1000), 60)]
    df = spark.createDataFrame(rows, "part int, off long, v int")
    got = sequence.previous_in_order(df, "off", F.col("v"), "prev", by=["part"], rows_per_bucket=rows_per_bucket)
    got = {(r["part"], r["off"]): r["prev"] for r in got.collect()}
    want = {}
    for part in {p for p, _, _ in rows}:
        prev = None
        for _, off, v in sorted(r for r in rows if r[0] == part):
            want[(part, off)] = prev
            prev = v
    assert got == want


def test_trailing_comma_is_not_an_object(spark):
    from vltava.sources import streams

    # Made-up messages: strict JSON rejects a trailing comma.
    df = spark.createDataFrame([(0, '{"title": "x",}'), (1, '{"title": "y"}'), (2, '{"a": [1,]}')], "offset long, value string")
    assert [r["offset"] for r in streams.decode_json(df, keep=("offset",)).collect()] == [1]


def test_fold_copies_treats_nulls_as_equal(spark):
    rows = [(i, "t", "same text", None, 0, "d", i) for i in range(1, 51)]  # fifty copies, category null
    rows += [(100, "t", "same text", "x", 0, "d", 7), (101, "u", None, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "seq long, title string, content string, category string, image_count int, date_published string, comments int"
    )
    got = sorted((r["seq"], r["category"], r["comments"], r["copies"]) for r in corpus.fold_copies(df).collect())
    assert got == [(1, None, 50, 50), (100, "x", 7, 1), (101, None, None, 1)]
