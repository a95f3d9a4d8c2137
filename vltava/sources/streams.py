"""Streaming sources and sinks.

Every sink takes a checkpoint folder: the file sinks commit each micro-batch once through their metadata log,
so a restarted query neither loses nor repeats rows. ``run`` drives a query with ``availableNow`` (read what is
there, then stop), which is how the batch-sized jobs and the tests use the streaming plans; production runs
pass a processing-time trigger instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vltava.functions import articles as art
from vltava.session import is_directory, paths_like
from vltava.sources.files import CSV_READ, CSV_WRITE


def watch_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of files that appear in a folder: one row ``value`` per line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def watch_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table ``{folder}/{name}.parquet``: a folder of part files (new files are picked up as
    they arrive) or a single file (streamed from its parent folder through a file-name filter)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_topic(
    spark: SparkSession, servers: str, topic: str, start: str = "latest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Raw string messages of a Kafka topic: ``(partition, offset, arrived_at, value)``.

    Needs the Kafka connector on the classpath. ``arrived_at`` is the broker timestamp.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def decode_json(stream: DataFrame, value: str = "value", keep: Sequence[str] = ("partition", "offset", "arrived_at")) -> DataFrame:
    """Typed article rows from message text; messages that are not one JSON object are dropped.

    Works on batch and streaming frames alike.
    """
    parsed = stream.select(*keep, F.col(value).alias("_v"), art.parse_article_json(F.col(value)).alias("_p"))
    good = parsed.where(art.is_json_object(F.col("_p")))
    return good.select(*keep, *art.article_columns(F.col("_v"), F.col("_p")))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` shuffle (and state store) partitions.

    A streaming query keeps the shuffle partition count of its first run in its checkpoint, and adaptive
    execution does not apply to streams, so the count is chosen once, when the query starts. ``None`` keeps
    the session setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _trigger(writer, once: bool, processing_time: str | None):
    if once:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def stream_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    once: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to files (exactly once through the sink log); returns the started query."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if options:
        writer = writer.options(**options)
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        return _trigger(writer, once, processing_time).start(path)


def stream_to_csv(
    stream: DataFrame, path: str, checkpoint: str, sep: str = ";", once: bool = True, processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to delimited files (semicolon by default); returns the started query."""
    return stream_to_files(
        stream, path, checkpoint, "csv", {**CSV_WRITE, "sep": sep}, once, processing_time, partitions=partitions
    )


def read_csv_sink(spark: SparkSession, path: str, schema, sep: str = ";") -> DataFrame:
    """Read back what ``stream_to_csv`` committed."""
    return spark.read.schema(schema).options(**CSV_READ).option("sep", sep).csv(path)


def stream_to_console(stream: DataFrame, mode: str = "append", once: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Print new rows (``append``/``update``) or the whole result (``complete``) on each trigger."""
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", False)
    return _trigger(writer, once, processing_time).start()


def stream_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    once: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch, batch_id)``; the handler must be idempotent per batch id."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    with state_partitions(stream.sparkSession, partitions):
        return _trigger(writer, once, processing_time).start()


def batch_writer(path: str, fmt: str = "parquet", options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that writes each micro-batch once, to ``batch_id=N/attempt=<id>``.

    Nothing is overwritten or deleted: a batch replayed after a failure writes a second attempt folder beside
    the first (a failed write leaves no visible files), and ``read_batches`` keeps one attempt per batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).options(**options or {}).save(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return handle


def read_batches(
    spark: SparkSession, path: str, like: DataFrame | None = None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """What ``batch_writer`` wrote, with ``batch_id`` and one finished attempt (the one with the smallest id) per batch.

    Attempts are found by the marker that a finished write leaves, so the rows of earlier batches are not read for it.

    When no batch was written (an empty source), returns no rows with the columns of ``like`` and ``batch_id``.
    """
    finished = [marker.rpartition("/")[0] for marker in paths_like(spark, f"{path}/batch_id=*/attempt=*/_SUCCESS")]
    if not finished:
        if like is None:
            raise FileNotFoundError(path)
        return like.sparkSession.createDataFrame([], like.schema.add("batch_id", T.LongType()))
    chosen = {attempt.rpartition("/")[0]: attempt for attempt in reversed(finished)}
    reader = spark.read.format(fmt).option("basePath", path).options(**options or {})
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.load(list(chosen.values())).drop("attempt")


def print_rows(df: DataFrame) -> None:
    """Print all rows in their order, tab-separated below the column names; the driver holds one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(*row, sep="\t")


def batch_printer(spark: SparkSession, path: str, order: Sequence[Column] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that writes each micro-batch as ``batch_writer`` does and prints it from there."""
    save = batch_writer(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        save(batch, batch_id)
        written = read_batches(spark, path).where(F.col("batch_id") == batch_id).drop("batch_id")
        print_rows(written.orderBy(*order) if order else written)

    return handle


def run(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for a query started with ``availableNow`` to finish; raise its error if it failed."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
