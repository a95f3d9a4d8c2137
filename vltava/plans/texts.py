"""Jobs over lines of text files (``text_lines``), batch and streaming, and over raw JSON text.

The streaming jobs read the table as a file stream with event time ``arrived_at`` (one value per file), or any
stream of ``(arrived_at, value)`` passed as ``source``, run with ``availableNow`` into checkpointed sinks under
``out`` (a fresh work folder by default), and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.functions import articles as art
from vltava.operators import text
from vltava.plans.tables import table
from vltava.session import new_output
from vltava.sources import files, streams
from vltava.streaming import jobs

LINES = "text_lines"
_SQL_WS = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]+"
_SQL_ALPHABET = ", ".join(f"'{c}'" for c in "abcdefghijklmnopqrstuvwxyz" + "áčďéěíňóřšťůýžıſ")


def _lines_stream(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    """Arriving lines ``(arrived_at, value)``: ``source`` when given, else the table read as a file stream."""
    return source if source is not None else streams.watch_table(spark, data_dir, LINES)


def top_book_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words of all lines, lower-cased with punctuation removed."""
    return text.top_words(table(spark, data_dir, LINES), "value", k=k, mode="strip_punct")


TOP_BOOK_WORDS_SQL = f"""
WITH w AS (
  SELECT unnest(list_filter(regexp_split_to_array(
           regexp_replace(lower(value), '[^\\p{{L}}\\p{{N}}_\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]', '', 'g'),
           '{_SQL_WS}'), lambda x: x <> '')) AS word
  FROM text_lines
), c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""


def word_counts_to_files(spark: SparkSession, data_dir: str, max_records_per_file: int = 100_000, out: str | None = None) -> DataFrame:
    """White-space word counts of all lines, written as ``word<TAB>count`` text lines in rolling part files.

    The counts are computed once into a work table; the text files and the returned rows come from it.
    """
    out = out or new_output(spark, "word_counts_to_files")
    text.word_counts(table(spark, data_dir, LINES), "value", mode="whitespace").write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    line = F.concat_ws("\t", F.col("word"), F.col("count").cast("string"))
    files.write_lines(counts, f"{out}/text", line, max_records_per_file)
    return counts.select("word", "count")


WORD_COUNTS_TO_FILES_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(list_filter(regexp_split_to_array(value, '{_SQL_WS}'), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY word
"""

RAW_JSON_FIELDS = art.ARTICLE_FIELDS


def raw_json_top_words(lines: DataFrame, k: int = 20, min_len: int = 6, col: str = "value") -> DataFrame:
    """Most frequent long words of unparsed JSON text, the article field names excluded."""
    return text.top_words(lines, col, k=k, mode="raw_json", min_len=min_len, stop=RAW_JSON_FIELDS)


def streaming_initial_counts(
    spark: SparkSession, data_dir: str,
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Running words per initial letter over arriving lines, updated every micro-batch.

    Each micro-batch's updated counts are written once to their own ``batch_id=N`` folder; the current count
    of a letter is the one from its latest batch.
    """
    out = out or new_output(spark, "streaming_initial_counts")
    counts = jobs.running_initial_counts(_lines_stream(spark, data_dir, source), "value", mode="lower")
    save = streams.batch_writer(f"{out}/updates")
    streams.run(streams.stream_batches(counts, save, f"{out}/checkpoint", mode="update"))
    updates = streams.read_batches(spark, f"{out}/updates", like=counts)
    latest = updates.groupBy("letter").agg(F.max_by("count", "batch_id").alias("count"))
    return latest.select("letter", F.col("count").cast("bigint"))


STREAMING_INITIAL_COUNTS_SQL = f"""
WITH w AS (
  SELECT unnest(list_filter(regexp_split_to_array(lower(value), '{_SQL_WS}'), lambda x: x <> '')) AS word FROM text_lines
)
SELECT substr(word, 1, 1) AS letter, CAST(count(*) AS BIGINT) AS count
FROM w WHERE substr(word, 1, 1) IN ({_SQL_ALPHABET}) GROUP BY 1
"""


def sliding_word_counts(
    spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "15 seconds",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Word counts per sliding window of arrival time, the whole result sorted by count on every trigger.

    Complete output keeps every window, none dropped as late. Each trigger's full result is written once to
    its own ``batch_id=N`` folder; the latest one is the answer.
    """
    out = out or new_output(spark, "sliding_word_counts")
    counts = jobs.sliding_word_counts(_lines_stream(spark, data_dir, source), "value", "arrived_at", size, slide)
    ordered = counts.orderBy(F.desc("count"), "window_start", "word")
    save = streams.batch_writer(f"{out}/results")
    streams.run(streams.stream_batches(ordered, save, f"{out}/checkpoint", mode="complete"))
    results = streams.read_batches(spark, f"{out}/results", like=counts)
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == last).select("window_start", "window_end", "word", "count", "label")


SLIDING_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT arrived_at, unnest(list_transform(string_split(lower(value), ' '), lambda x: regexp_replace(x, '[^a-z]', '', 'g')))
         AS word
  FROM text_lines
), w AS (
  SELECT make_timestamp((CAST(floor(epoch_us(arrived_at) / 15000000) AS BIGINT) - k) * 15000000) AS window_start,
         arrived_at, word
  FROM t, range(0, 2) r(k)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS count,
       strftime(window_start, '%H:%M:%S') AS label
FROM w WHERE arrived_at >= window_start AND arrived_at < window_start + INTERVAL 30 SECOND
GROUP BY window_start, word
"""


def bounded_sliding_word_counts(
    spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "15 seconds", delay: str = "1 minute",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sliding-window word counts for an endless feed: each window is emitted once, when the watermark
    (``delay`` behind the latest arrival) passes its end, and its state is dropped.

    Returns the committed windows; windows still open at the final watermark are not emitted yet.
    """
    out = out or new_output(spark, "bounded_sliding_word_counts")
    counts = jobs.sliding_word_counts(
        _lines_stream(spark, data_dir, source), "value", "arrived_at", size, slide, delay=delay
    )
    streams.run(streams.stream_to_files(counts, f"{out}/rows", f"{out}/checkpoint"))
    return spark.read.schema(counts.schema).parquet(f"{out}/rows")


BOUNDED_SLIDING_WORD_COUNTS_SQL = f"""
SELECT * FROM ({SLIDING_WORD_COUNTS_SQL})
WHERE window_end <= (SELECT max(arrived_at) - INTERVAL 1 MINUTE FROM text_lines)
"""


def live_word_counts(
    spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "15 seconds",
    source: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sliding word counts over lines that carry no time: each is stamped on arrival.

    Every trigger prints the whole result, largest count first, and writes it; the latest one is returned.
    """
    out = out or new_output(spark, "live_word_counts")
    lines = jobs.with_event_time(_lines_stream(spark, data_dir, source).select("value"))
    counts = jobs.sliding_word_counts(lines, "value", "event_time", size, slide)
    show = streams.batch_printer(spark, f"{out}/results", [F.desc("count"), F.col("window_start"), F.col("word")])
    streams.run(streams.stream_batches(counts, show, f"{out}/checkpoint", mode="complete"))
    results = streams.read_batches(spark, f"{out}/results", like=counts)
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == last).select("window_start", "window_end", "word", "count", "label")
