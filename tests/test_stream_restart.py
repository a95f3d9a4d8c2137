"""Streams fed file by file and restarted from their checkpoints; rows are made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vltava.functions.articles import ARTICLE_SCHEMA
from vltava.sources import streams
from vltava.streaming import jobs

T0 = dt.datetime(2024, 12, 8, 18, 0, 0)


def _folder():
    return tempfile.mkdtemp(prefix="vltava-stream-")


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _source(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_first_seen_survives_restart(spark):
    src, out = _folder(), _folder()
    schema = "name string"
    _drop(spark, [("a",), ("b",)], schema, src, "f1")
    q = streams.stream_to_files(jobs.first_seen(_source(spark, src, schema), "name"), f"{out}/rows", f"{out}/cp")
    streams.run(q)
    _drop(spark, [("a",), ("c",)], schema, src, "f2")
    q = streams.stream_to_files(jobs.first_seen(_source(spark, src, schema), "name"), f"{out}/rows", f"{out}/cp")
    streams.run(q)
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}/rows").collect()) == ["a", "b", "c"]


def _violations(spark, flag):
    src, out = _folder(), _folder()
    schema = "partition int, offset long, title string, date_published string"
    days = ["2024-01-05T00:00:00+01:00", "2024-01-04T00:00:00+01:00", "2024-01-04T00:00:00+01:00", "invalid",
            "2024-01-01T00:00:00+01:00", "2024-01-03T00:00:00+01:00"]
    rows = [(0, i, f"t{i}", d) for i, d in enumerate(days, 1)]
    for n, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        _drop(spark, chunk, schema, src, f"f{n}")
        find = jobs.order_check(spark, out, flag=flag)
        streams.run(streams.stream_batches(_source(spark, src, schema), find, f"{out}/cp"))
        # A batch that is run again after a failure changes nothing, and neither does a message delivered again.
        find(spark.createDataFrame(chunk + chunk[-1:], schema), n)
    found = jobs.read_order_check(spark, out, f"{schema}, previous_date string")
    return [r["title"] for r in found.collect()]


def test_order_check_across_batches_and_restarts(spark):
    assert _violations(spark, "earlier") == ["t2"]
    assert _violations(spark, "later") == ["t6"]


def test_running_counts_continue_after_restart(spark):
    src, out = _folder(), _folder()
    schema = "value string"
    _drop(spark, [("Ahoj světe",), ("ahoj ",)], schema, src, "f1")

    save = streams.batch_writer(f"{out}/u")
    counts = jobs.running_initial_counts(_source(spark, src, schema), "value")
    streams.run(streams.stream_batches(counts, save, f"{out}/cp", mode="update"))
    _drop(spark, [("Sever a jih",)], schema, src, "f2")
    counts = jobs.running_initial_counts(_source(spark, src, schema), "value")
    streams.run(streams.stream_batches(counts, save, f"{out}/cp", mode="update"))
    u = streams.read_batches(spark, f"{out}/u")
    latest = {r["letter"]: r["c"] for r in u.groupBy("letter").agg(F.max_by("count", "batch_id").alias("c")).collect()}
    assert latest == {"a": 3, "s": 2, "j": 1}


def test_sliding_windows_of_one_token(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 20), "Slovo")], "arrived_at timestamp, value string")
    rows = jobs.sliding_word_counts(df, "value", "arrived_at").collect()
    assert sorted(r["label"] for r in rows) == ["00:00:00", "00:00:15"]
    assert {r["word"] for r in rows} == {"slovo"}


def test_keyword_windows_count_articles_not_hits(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=5), "válka a válka")], "arrived_at timestamp, content string")
    rows = jobs.sliding_keyword_counts(df).collect()
    assert len(rows) == 6
    assert all((r["articles"], r["keyword_articles"]) == (1, 1) for r in rows)


def test_decode_json_batch_and_stream_agree(spark):
    src, out = _folder(), _folder()
    schema = "partition int, offset long, arrived_at timestamp, value string"
    # Made-up messages: valid, numbers as strings, truncated, array, null and an escaped non-ASCII title.
    values = ['{"title": "a", "comments": 5}', '{"title": "b", "comments": " 7 ", "image_count": "n/a"}',
              '{"title": "c"', '[{"title": "d"}]', None, '{"title": "\\u010de", "extra": {"x": 1}}']
    rows = [(0, i, T0, v) for i, v in enumerate(values)]
    _drop(spark, rows, schema, src, "f1")
    decoded = streams.decode_json(_source(spark, src, schema))
    streams.run(streams.stream_to_files(decoded, f"{out}/rows", f"{out}/cp"))
    got = sorted((r["offset"], r["title"], r["comments"], r["image_count"]) for r in spark.read.parquet(f"{out}/rows").collect())
    assert got == [(0, "a", 5, None), (1, "b", 7, None), (5, "če", None, None)]
    batch = streams.decode_json(spark.createDataFrame(rows, schema))
    assert sorted((r["offset"], r["title"]) for r in batch.collect()) == [(0, "a"), (1, "b"), (5, "če")]
    assert [f.name for f in decoded.schema.fields][3:] == [f.name for f in ARTICLE_SCHEMA.fields]


def test_bounded_first_seen_forgets_after_retention(spark):
    src, out = _folder(), _folder()
    schema = "name string, ts timestamp"
    rows = [("a", T0), ("a", T0 + dt.timedelta(seconds=5)), ("b", T0 + dt.timedelta(seconds=6))]
    _drop(spark, rows, schema, src, "f1")
    q = streams.stream_to_files(jobs.first_seen(_source(spark, src, schema), "name", "ts", "1 minute"), f"{out}/rows", f"{out}/cp")
    streams.run(q)
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}/rows").collect()) == ["a", "b"]


def test_bounded_sliding_counts_emit_closed_windows(spark):
    src, out = _folder(), _folder()
    schema = "arrived_at timestamp, value string"
    _drop(spark, [(T0 + dt.timedelta(seconds=1), "a"), (T0 + dt.timedelta(seconds=100), "b")], schema, src, "f1")
    counts = jobs.sliding_word_counts(_source(spark, src, schema), delay="1 second")
    streams.run(streams.stream_to_files(counts, f"{out}/rows", f"{out}/cp"))
    got = sorted((r["label"], r["word"], r["count"]) for r in spark.read.parquet(f"{out}/rows").collect())
    assert got == [("17:59:45", "a", 1), ("18:00:00", "a", 1)]


def test_watched_text_files_match_batch_counts(spark):
    from vltava.operators import text as text_ops

    src, out = _folder(), _folder()
    # Made-up lines with mixed case, tabs, doubled spaces and letters outside the alphabet.
    files = [["Ahoj  Světe", "úl čaj", "\tŽlutý kůň"], ["ahoj znovu", "", "ıı ſſ Ωmega"]]
    for n, lines in enumerate(files):
        with open(f"{src}/part{n}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    counts = jobs.running_initial_counts(streams.watch_lines(spark, src, max_files_per_trigger=1), "value")
    streams.run(streams.stream_batches(counts, streams.batch_writer(f"{out}/u"), f"{out}/cp", mode="update"))
    u = streams.read_batches(spark, f"{out}/u")
    assert u.select("batch_id").distinct().count() == 2
    streamed = {r["letter"]: r["c"] for r in u.groupBy("letter").agg(F.max_by("count", "batch_id").alias("c")).collect()}
    batch = spark.createDataFrame([(v,) for lines in files for v in lines], "value string")
    expected = {r["letter"]: r["count"] for r in text_ops.initial_counts(batch, "value", mode="lower").collect()}
    assert streamed == expected


def test_topic_job_resumes_from_its_checkpoint(spark):
    from vltava.plans import feed

    src, out = _folder(), _folder()
    schema = "partition int, offset long, arrived_at timestamp, value string"
    # Made-up messages arriving in two deliveries.
    first = [(0, i, T0 + dt.timedelta(seconds=i), f'{{"title": "t{i}", "comments": {100 + i}}}') for i in range(3)]
    second = [(0, i, T0 + dt.timedelta(seconds=i), f'{{"title": "t{i}", "comments": {100 + i}}}') for i in range(3, 5)]
    _drop(spark, first, schema, src, "f1")
    rows = feed.high_comment_articles(spark, "", source=_source(spark, src, schema), out=out).collect()
    assert sorted(r["offset"] for r in rows) == [1, 2]
    _drop(spark, second, schema, src, "f2")
    rows = feed.high_comment_articles(spark, "", source=_source(spark, src, schema), out=out).collect()
    assert sorted(r["offset"] for r in rows) == [1, 2, 3, 4]


def test_console_sink_runs(spark):
    src = _folder()
    schema = "value string"
    _drop(spark, [("jedna dva",)], schema, src, "f1")
    counts = jobs.running_initial_counts(_source(spark, src, schema), "value")
    q = streams.stream_to_console(counts, mode="complete", once=True)
    streams.run(q)
    assert q.lastProgress["numInputRows"] == 1


def test_replayed_batch_is_read_once(spark):
    out = _folder()
    save = streams.batch_writer(f"{out}/b")
    df = spark.createDataFrame([("x", 1)], "letter string, count long")
    save(df, 0)
    save(df, 0)  # the same batch written again, as after a replay
    save(df.withColumn("count", F.lit(2).cast("long")), 1)
    got = sorted((r["batch_id"], r["count"]) for r in streams.read_batches(spark, f"{out}/b").collect())
    assert got == [(0, 1), (1, 2)]


def test_watch_table_reads_files_and_folders(spark):
    folder = _folder()
    rows = [(i, f"v{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "id long, value string")
    df.repartition(3).write.parquet(f"{folder}/parts.parquet")
    df.coalesce(1).write.parquet(f"{folder}/tmp_single")
    import glob
    import shutil

    single = glob.glob(f"{folder}/tmp_single/part-*.parquet")[0]
    shutil.copy(single, f"{folder}/single.parquet")
    for name in ("parts", "single"):
        out = _folder()
        q = streams.stream_to_files(streams.watch_table(spark, folder, name), f"{out}/rows", f"{out}/cp")
        streams.run(q)
        assert sorted(r["id"] for r in spark.read.parquet(f"{out}/rows").collect()) == list(range(10))


def test_salted_first_seen_survives_restart(spark):
    src, out = _folder(), _folder()
    schema = "name string, rec long"
    # Made-up records: one very frequent name and two rare ones, delivered in two files.
    _drop(spark, [("hot", i) for i in range(200)] + [("b", 1000)], schema, src, "f1")
    q = streams.stream_to_files(
        jobs.first_seen(_source(spark, src, schema), "name", salt_by="rec", salt_buckets=8), f"{out}/rows", f"{out}/cp"
    )
    streams.run(q)
    _drop(spark, [("hot", 500), ("c", 501), ("b", 502)], schema, src, "f2")
    q = streams.stream_to_files(
        jobs.first_seen(_source(spark, src, schema), "name", salt_by="rec", salt_buckets=8), f"{out}/rows", f"{out}/cp"
    )
    streams.run(q)
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}/rows").collect()) == ["b", "c", "hot"]
