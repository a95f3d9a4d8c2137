"""Inputs just beside the accepted forms, uneven sequences, unfinished writes and file layouts. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from vltava.functions import articles, dates, html
from vltava.operators import extract, partitioning, sequence, tables
from vltava.plans import feed, flights
from vltava.sources import streams
from vltava.streaming import jobs

REJECTED = ["{'title': 'a'}", '{"title":"a"} x', '{"title":"a"}{"title":"b"}', '{"title":"a"}]', '{"title":"a"}, {"title":"b"}', "[]", "", "1"]


def test_only_single_json_objects_count(spark):
    good = ['{"title":"a"}', ' {"title":"a","title":"b"} ']
    rows = spark.createDataFrame([(v,) for v in REJECTED + good], "value string")
    flag = F.coalesce(articles.is_json_object(articles.parse_article_json("value")), F.lit(False))
    assert [r[0] for r in rows.where(flag).collect()] == good


def test_padded_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([('{"comments":"12\\n"}',), ('{"comments":" 12 "}',)], "value string")
    assert [r.comments for r in rows.select(*articles.article_columns("value")).collect()] == [None, 12]


def test_initial_counts_write_rejects_and_keep_repeated_keys(spark, tmp_path):
    values = [*REJECTED, '{"title":"x","title":"alfa beta"}', '{"title":7,"content":"alfa"}']
    stamped = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(stamped, "partition int, offset long, arrived_at timestamp, value string").write.parquet(
        f"{tmp_path}/article_feed.parquet"
    )
    got = {(r.kind, r.letter): r["count"] for r in feed.json_lines_initial_counts(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {("letter", "a"): 2, ("letter", "b"): 1, ("articles", None): 2, ("rejects", None): len(REJECTED)}
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()) == sorted(REJECTED)


def test_dates_are_whole_and_valid(spark):
    values = ["2024-05-01T10:00:00+01:00", "2024-05-01T10:00:00+01:00\n", "2024-05-01T10:00:60+01:00", "2024-05-01T10:00:00+00:99"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0] is None, r[1] is None) for r in rows.select(dates.published_at("v"), dates.published_local("v")).collect()]
    assert got == [(False, False), (True, True), (True, True), (True, True)]


def test_comments_part_text_and_unknown_sections_are_comments():
    assert html.parse("<p>a <!-- c --> b</p>").find("p").text() == "ab"
    assert html.parse("<h1>a</h1><![foo[x]]><p>b</p>").find("p").text() == "b"


def test_pages_that_fail_are_reported(spark, monkeypatch):
    page = '<div class="art"><a href="/x">t</a></div>'
    good, bad = extract._link_batches(iter([__import__("pandas").DataFrame({"page_id": [1, 2], "html": [page, None]})]), "art").__next__().to_dict("records")
    assert (good["href"], good["error"]) == ("/x", None)
    assert bad["page_id"] == 2 and bad["error"]


def test_buckets_hold_similar_numbers_of_rows(spark):
    far = spark.range(10_000).union(spark.createDataFrame([(10**12,)], "id long"))
    bucketed, buckets, n = sequence.with_range_bucket(far, "id", rows_per_bucket=100)
    sizes = [r["count"] for r in bucketed.groupBy("_bucket").count().collect()]
    assert n == 10_001 and buckets > 50 and max(sizes) < 300


def test_lag_is_behind_the_latest_arrival(spark):
    rows = spark.createDataFrame([(0, i, s) for i, s in enumerate([100, 90, 80, 70, 110])], "p int, o long, s int")
    got = sequence.latest_before(rows, "o", "s", "latest", by=["p"], rows_per_bucket=2).orderBy("o").collect()
    assert [r.latest for r in got] == [None, 100, 100, 100, 100]


def test_union_of_numbers_and_text_is_text(spark):
    numbers, text = spark.createDataFrame([(1, 2)], "a int, b int"), spark.createDataFrame([(3, "NA")], "a int, b string")
    assert [tuple(r) for r in tables.union_all([numbers, text]).collect()] == [(1, "2"), (3, "NA")]


def test_split_does_not_depend_on_files(spark, tiny, tmp_path):
    whole = spark.read.parquet(f"{tiny}/flights.parquet")
    whole.repartition(4).write.parquet(f"{tmp_path}/flights.parquet")
    one, four = (flights.split_flights(spark, folder).drop("features") for folder in (tiny, str(tmp_path)))
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0


def test_unfinished_attempts_are_ignored(spark, tmp_path):
    path = f"{tmp_path}/b"
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch_id=0/attempt=a")
    spark.range(2).write.parquet(f"{path}/batch_id=0/attempt=b")
    assert streams.read_batches(spark, path).count() == 2


def test_spreading_starts_no_job(spark, tiny):
    grouped = spark.read.parquet(f"{tiny}/articles.parquet").groupBy("category").count()
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    partitioning.spread(grouped)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) == before


def test_arrival_is_stamped(spark):
    began = dt.datetime.now(dt.timezone.utc).timestamp()
    row = jobs.with_event_time(spark.createDataFrame([("a",)], "value string")).select(F.unix_micros("event_time") / 1e6).first()
    assert began - 1 <= row[0] <= dt.datetime.now(dt.timezone.utc).timestamp() + 1
