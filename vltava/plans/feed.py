"""Jobs over the article topic (``article_feed``): decoding, live views, alerts, order checks, window counts.

The streaming jobs read the table as a file stream, run with ``availableNow`` into checkpointed sinks under a
fresh work folder (or ``out``), and return what the sinks committed. Pass ``source`` (raw messages with
``partition, offset, arrived_at, value``, for example from ``vltava.sources.streams.read_topic``) to run the
same plan over a live topic: with ``availableNow`` each run processes the messages that arrived since the last
one, and a rerun with the same ``out`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.functions import articles as art
from vltava.functions import dates
from vltava.functions import text as tx
from vltava.operators import corpus, sequence
from vltava.plans.tables import table
from vltava.session import new_output
from vltava.sources import streams
from vltava.streaming import jobs

FEED = "article_feed"
KEEP = ("partition", "offset", "arrived_at")


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return streams.watch_table(spark, data_dir, FEED, max_files_per_trigger=max_files_per_trigger)


def decoded_feed(
    spark: SparkSession, data_dir: str, source: DataFrame | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    raw = source if source is not None else feed_stream(spark, data_dir, max_files_per_trigger)
    return streams.decode_json(raw, keep=KEEP)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def decode_article_feed(
    spark: SparkSession, data_dir: str, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Typed article rows of every message that is one JSON object, committed exactly once."""
    out = out or new_output(spark, "decode_article_feed")
    decoded = decoded_feed(spark, data_dir, source)
    streams.run(streams.stream_to_files(decoded, f"{out}/rows", f"{out}/checkpoint"))
    return _read_back(spark, f"{out}/rows", decoded)


def feed_article_view(
    spark: SparkSession, data_dir: str, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Title, comments and arrival time of every decoded message; each trigger prints and stores its new rows."""
    out = out or new_output(spark, "feed_article_view")
    view = corpus.article_feed(decoded_feed(spark, data_dir, source), keep=("partition", "offset"))
    streams.run(streams.stream_batches(view, streams.batch_printer(spark, f"{out}/rows"), f"{out}/checkpoint"))
    return streams.read_batches(spark, f"{out}/rows", like=view).select(view.columns)


def ingest_article_feed(
    spark: SparkSession, data_dir: str, source: DataFrame | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land the topic in an article table partitioned by the written year of publication, each article once.

    Messages with the same six fields are one article, however far apart they arrive. Messages that are not one JSON
    object go to ``out/quarantine`` with their partition, offset and text. Both sinks resume from their checkpoints.
    """
    out = out or new_output(spark, "ingest_article_feed")
    raw = source if source is not None else feed_stream(spark, data_dir, max_files_per_trigger)
    parsed = raw.select("partition", "offset", "value", art.parse_article_json(F.col("value")).alias("parsed"))
    good = F.coalesce(art.is_json_object(F.col("parsed")), F.lit(False))
    fields = parsed.where(good).select("partition", "offset", *art.article_columns(F.col("value"), F.col("parsed")))
    message = fields.withColumn("message", F.struct("partition", "offset"))
    articles = jobs.distinct_rows(message, art.ARTICLE_FIELDS, salt_by="message").withColumn(
        "published_year", F.year(dates.published_local("date_published"))
    )
    refused = parsed.where(~good).select("partition", "offset", "value")
    queries = [
        streams.stream_to_files(articles, f"{out}/articles", f"{out}/checkpoints/articles", partition_by=["published_year"]),
        streams.stream_to_files(refused, f"{out}/quarantine", f"{out}/checkpoints/quarantine"),
    ]
    for query in queries:
        streams.run(query)
    return _read_back(spark, f"{out}/articles", articles)


HIGH_COMMENT_SCHEMA = "partition int, offset bigint, title string, comments int"


def high_comment_articles(
    spark: SparkSession, data_dir: str, threshold: int = 100, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Messages with more than ``threshold`` comments, appended to semicolon-delimited files."""
    out = out or new_output(spark, "high_comment_articles")
    alerts = corpus.above_threshold(decoded_feed(spark, data_dir, source), "comments", threshold, keep=("partition", "offset"))
    streams.run(streams.stream_to_csv(alerts, f"{out}/rows", f"{out}/checkpoint"))
    return streams.read_csv_sink(spark, f"{out}/rows", HIGH_COMMENT_SCHEMA)


VIOLATION_SCHEMA = "partition int, offset bigint, title string, date_published string, previous_date string"


def out_of_order_articles(
    spark: SparkSession, data_dir: str, flag: str = "earlier", source: DataFrame | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages dated earlier than the previous decoded message of their partition, across micro-batches."""
    out = out or new_output(spark, "out_of_order_articles")
    decoded = decoded_feed(spark, data_dir, source, max_files_per_trigger)
    streams.run(streams.stream_batches(decoded, jobs.order_check(spark, out, flag=flag), f"{out}/checkpoint"))
    return jobs.read_order_check(spark, out, VIOLATION_SCHEMA)


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, articles bigint, keyword_articles bigint"


def keyword_window_counts(
    spark: SparkSession, data_dir: str, keyword: str = "válka", size: str = "1 minute", slide: str = "10 seconds",
    delay: str = "3 seconds",
    source: DataFrame | None = None, out: str | None = None,
) -> DataFrame:
    """Per sliding window of arrival time: messages and messages mentioning ``keyword``; final rows only."""
    out = out or new_output(spark, "keyword_window_counts")
    decoded = decoded_feed(spark, data_dir, source).withWatermark("arrived_at", delay)
    counts = jobs.sliding_keyword_counts(decoded, "content", keyword, "arrived_at", size, slide)
    streams.run(streams.stream_to_csv(counts, f"{out}/rows", f"{out}/checkpoint"))
    return streams.read_csv_sink(spark, f"{out}/rows", WINDOW_SCHEMA)


# DuckDB's JSON check also accepts a trailing comma before a closing brace or bracket; strict JSON does not.
_SQL_DECODED = """
SELECT "partition", "offset", arrived_at, json_extract_string(value, '$.content') AS content
FROM article_feed WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
  AND NOT regexp_matches(value, ',\\s*[}\\]]')
"""

KEYWORD_WINDOW_COUNTS_SQL = f"""
WITH d AS ({_SQL_DECODED}),
w AS (
  SELECT make_timestamp((CAST(floor(epoch_us(arrived_at) / 10000000) AS BIGINT) - k) * 10000000) AS window_start,
         arrived_at, content
  FROM d, range(0, 6) r(k)
),
c AS (
  SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS articles,
         CAST(count(*) FILTER (WHERE contains(content, 'válka')) AS BIGINT) AS keyword_articles
  FROM w WHERE arrived_at >= window_start AND arrived_at < window_start + INTERVAL 1 MINUTE
  GROUP BY window_start
)
SELECT * FROM c WHERE window_end <= (SELECT max(arrived_at) - INTERVAL 3 SECOND FROM d)
"""


def article_monitor(
    spark: SparkSession, data_dir: str, threshold: int = 100, keyword: str = "válka", source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """One decoded, arrival-stamped landing stream feeding four checkpointed outputs.

    The topic is decoded once into a Parquet landing folder; the live feed view, the high-comment alerts, the
    order check and the keyword window counts each read that folder as a stream, so all four see the same
    stamped rows. Returns ``(output, rows)`` for the four outputs.
    """
    out = out or new_output(spark, "article_monitor")
    decoded = decoded_feed(spark, data_dir, source)
    streams.run(streams.stream_to_files(decoded, f"{out}/landing", f"{out}/checkpoints/landing"))
    landed = spark.readStream.schema(decoded.schema).parquet(f"{out}/landing")
    view = corpus.article_feed(landed, keep=("partition", "offset"))
    alerts = corpus.above_threshold(landed, "comments", threshold, keep=("partition", "offset"))
    order = jobs.order_check(spark, f"{out}/order_violations")
    windows = jobs.sliding_keyword_counts(landed.withWatermark("arrived_at", "3 seconds"), "content", keyword)
    queries = [
        streams.stream_to_files(view, f"{out}/feed_view", f"{out}/checkpoints/feed_view"),
        streams.stream_to_csv(alerts, f"{out}/high_comments", f"{out}/checkpoints/high_comments"),
        streams.stream_batches(landed, order, f"{out}/checkpoints/order_violations"),
        streams.stream_to_csv(windows, f"{out}/keyword_windows", f"{out}/checkpoints/keyword_windows"),
    ]
    for q in queries:
        streams.run(q)
    parts = [
        spark.read.schema(view.schema).parquet(f"{out}/feed_view").select(F.lit("feed_view").alias("output")),
        streams.read_csv_sink(spark, f"{out}/high_comments", HIGH_COMMENT_SCHEMA).select(F.lit("high_comments").alias("output")),
        jobs.read_order_check(spark, f"{out}/order_violations", VIOLATION_SCHEMA).select(F.lit("order_violations").alias("output")),
        streams.read_csv_sink(spark, f"{out}/keyword_windows", WINDOW_SCHEMA).select(F.lit("keyword_windows").alias("output")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = spark.createDataFrame([(n,) for n in ("feed_view", "high_comments", "order_violations", "keyword_windows")], "output string")
    counts = union.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "output", "left").select("output", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def json_lines_with_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each message as one JSON Lines line: good rows returned, rejected lines written with their raw text.

    The parse runs once into a work table; the rejects folder, the good/rejected line counts and the returned
    good rows all come from it.
    """
    out = out or new_output(spark, "json_lines_with_rejects")
    lines = table(spark, data_dir, FEED).select("partition", "offset", F.coalesce("value", F.lit("")).alias("value"))
    parsed = lines.select("partition", "offset", "value", art.parse_article_json(F.col("value")).alias("_p"))
    good_flag = F.coalesce(art.is_json_object(F.col("_p")), F.lit(False))
    parsed.select(
        "partition", "offset", good_flag.alias("good"), F.col("value").alias("line"),
        *art.article_columns(F.col("value"), F.col("_p")),
    ).write.parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    stored.where(~F.col("good")).select("partition", "offset", "line").write.parquet(f"{out}/rejects")
    stored.groupBy(F.when(F.col("good"), "good").otherwise("rejected").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")
    ).write.parquet(f"{out}/counts")
    return stored.where(F.col("good")).select("partition", "offset", *art.ARTICLE_FIELDS)


def json_lines_initial_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """From messages read as JSON Lines: words per initial letter of title plus content, good and bad lines.

    Text fields count only when they hold JSON strings. Rows: ``kind = letter`` per initial letter,
    ``kind = articles`` (good lines) and ``kind = rejects`` (other lines), each with ``count``. Every rejected line is
    written to the ``rejects`` folder under ``out``.
    """
    out = out or new_output(spark, "json_lines_initial_counts")
    lines = table(spark, data_dir, FEED).select("partition", "offset", F.coalesce("value", F.lit("")).alias("value"))
    parsed = lines.withColumn("_p", art.parse_article_json(F.col("value")))
    good = F.coalesce(art.is_json_object(F.col("_p")), F.lit(False))
    variant = F.try_parse_json(F.col("value"))

    def string_field(name: str):
        # A variant tells strings from other values, but an object with a repeated key has none.
        field = F.try_variant_get(variant, f"$.{name}", "variant")
        text = F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(variant, f"$.{name}", "string"))
        return F.coalesce(F.when(variant.isNull(), F.col("_p").getField(name)).otherwise(text), F.lit(""))

    parsed.select(
        "partition", "offset", good.alias("good"),
        F.when(good, F.concat(string_field("title"), F.lit(" "), string_field("content"))).otherwise(F.col("value")).alias("text"),
    ).write.parquet(f"{out}/parsed")
    tagged = spark.read.parquet(f"{out}/parsed")
    tagged.where("not good").select("partition", "offset", F.col("text").alias("line")).write.parquet(f"{out}/rejects")
    letters = tagged.where("good").select(F.explode(tx.tokens(F.col("text"), "word_runs")).alias("w")).select(
        tx.first_letter("w").alias("letter")
    )
    per_letter = letters.where(F.col("letter").isin(list(tx.CZECH_ALPHABET))).groupBy("letter").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit("letter").alias("kind"), "letter", "count")
    lines_count = tagged.agg(F.count_if("good").alias("articles"), F.count_if(~F.col("good")).alias("rejects"))
    totals = lines_count.select(
        F.explode(
            F.array(
                F.struct(F.lit("articles").alias("kind"), F.col("articles").alias("count")),
                F.struct(F.lit("rejects").alias("kind"), F.col("rejects").alias("count")),
            )
        ).alias("t")
    ).select("t.kind", F.lit(None).cast("string").alias("letter"), F.col("t.count").cast("bigint").alias("count"))
    return per_letter.unionByName(totals)


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, how far each message arrived behind the latest arrival before it in offset order.

    The largest ``behind_seconds`` of a partition is the least watermark delay that keeps all its messages on time when
    the partition is read alone; a query over several partitions also needs the time by which one runs ahead of another.
    """
    feed_rows = table(spark, data_dir, FEED).select("partition", "offset", "arrived_at")
    with_latest = sequence.latest_before(feed_rows, "offset", "arrived_at", "latest_before", by=["partition"])
    behind = F.unix_micros("latest_before") - F.unix_micros("arrived_at")
    return with_latest.select(
        "partition", "offset", "arrived_at", "latest_before",
        F.when(F.col("latest_before").isNotNull(), F.greatest(behind, F.lit(0)) / 1e6).alias("behind_seconds"),
    )


FEED_ARRIVAL_LAG_SQL = """
WITH l AS (
  SELECT "partition", "offset", arrived_at, max(arrived_at) OVER (
    PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM article_feed
)
SELECT "partition", "offset", arrived_at, latest_before,
       CASE WHEN latest_before IS NOT NULL THEN greatest(epoch_us(latest_before) - epoch_us(arrived_at), 0) / 1e6 END
       AS behind_seconds
FROM l
"""
