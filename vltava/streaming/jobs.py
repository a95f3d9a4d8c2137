"""Stream operators: event time, running and sliding-window counts, ordered checks, first-seen keys, joins.

They take and return streaming DataFrames, and most also accept batch frames, so the batch form of a job and
its streaming form share one definition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.functions import text as tx
from vltava.operators import sequence
from vltava.operators.tables import interval_buckets, seconds
from vltava.sources import streams
from vltava.sources.files import CSV_READ, CSV_WRITE


def with_event_time(stream: DataFrame, ts: str | None = None, delay: str = "3 seconds", out: str = "event_time") -> DataFrame:
    """Adopt ``ts`` (cast to ``TIMESTAMP``) as event time, or stamp arrival with the trigger's clock, and
    declare a watermark ``delay`` behind the largest time seen."""
    stamp = F.current_timestamp() if ts is None else F.col(ts).cast("timestamp")
    return stream.withColumn(out, stamp).withWatermark(out, delay)


def running_initial_counts(stream: DataFrame, col: str = "value", mode: str = "lower", alphabet=tx.CZECH_ALPHABET) -> DataFrame:
    """Running tokens per first letter (``letter, count``), for update or complete output mode."""
    letters = stream.select(F.explode(tx.tokens(F.col(col), mode)).alias("w")).select(tx.first_letter("w").alias("letter"))
    return letters.where(F.col("letter").isin(list(alphabet))).groupBy("letter").agg(F.count(F.lit(1)).alias("count"))


def _utc_clock(ts: str) -> F.Column:
    secs = F.pmod(F.unix_seconds(F.col(ts)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))


def sliding_word_counts(
    stream: DataFrame, col: str = "value", ts: str = "arrived_at", size: str = "30 seconds", slide: str = "15 seconds",
    mode: str = "ascii_letters", delay: str | None = None,
) -> DataFrame:
    """Token counts per sliding window and word, labelled with the window start as ``HH:mm:ss`` in UTC.

    Windows start at multiples of ``slide`` since the epoch; a token belongs to every window that covers its
    time. Without ``delay`` the state keeps every window (needed for complete output). With ``delay`` a
    watermark that far behind the largest time seen lets Spark emit each window once in append mode and drop
    its state, which bounds state on an endless feed.
    """
    if delay is not None:
        stream = stream.withWatermark(ts, delay)
    words = stream.select(F.col(ts), F.explode(tx.tokens(F.col(col), mode)).alias("word"))
    counted = words.groupBy(F.window(ts, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "word",
        "count",
        _utc_clock("w.start").alias("label"),
    )


def sliding_keyword_counts(
    stream: DataFrame, col: str = "content", keyword: str = "válka", ts: str = "arrived_at",
    size: str = "1 minute", slide: str = "10 seconds",
) -> DataFrame:
    """Per sliding window: rows, and rows whose ``col`` contains ``keyword`` (case-sensitive substring).

    The text is reduced to a flag before the window expands each row into ``size / slide`` copies. Empty
    windows emit nothing. Needs a watermark on ``ts`` for append output.
    """
    flagged = stream.select(ts, F.coalesce(F.col(col).contains(keyword), F.lit(False)).alias("_hit"))
    counted = flagged.groupBy(F.window(ts, size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("_hit").alias("keyword_articles")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "articles", "keyword_articles"
    )


def first_seen(
    stream: DataFrame,
    key: str | Sequence[str],
    ts: str | None = None,
    retention: str | None = None,
    salt_by: str | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Each key once, when it first appears.

    By default the seen set is kept in checkpointed state without expiry. With ``salt_by`` the deduplication
    runs in two steps: first on (key, salt), with the salt a hash of ``salt_by``, so the rows of a key that
    holds a large share of the stream are spread over ``salt_buckets`` tasks; then on the key alone, which sees
    at most one row per salt of each key. With ``ts`` a key is forgotten once the watermark on ``ts`` passes its
    first time plus the watermark delay, so the state stays bounded and a key may be emitted again after that.
    ``retention`` declares that watermark here; leave it out when the stream already carries one (for example
    the output of a watermarked join).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if ts is None:
        if salt_by is None:
            return stream.select(*keys).dropDuplicates(keys)
        salted = stream.select(*keys, F.pmod(F.xxhash64(salt_by), F.lit(salt_buckets)).alias("_salt"))
        return salted.dropDuplicates([*keys, "_salt"]).select(*keys).dropDuplicates(keys)
    salt = [] if salt_by is None else [F.pmod(F.xxhash64(salt_by), F.lit(salt_buckets)).alias("_salt")]
    timed = stream.select(*keys, ts, *salt)
    if retention is not None:
        timed = timed.withWatermark(ts, retention)
    if salt:
        timed = timed.dropDuplicatesWithinWatermark([*keys, "_salt"])
    return timed.dropDuplicatesWithinWatermark(keys).select(*keys)


def stream_interval_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
    lower: str = "0 seconds", upper: str = "5 minutes", delay: str = "1 second",
) -> DataFrame:
    """Inner interval join of two watermarked streams (both ends inclusive).

    The time range in the condition lets Spark drop join state once the watermark passes it, and the time
    bucket in the join key (see ``vltava.operators.tables.interval_buckets``) keeps a hot key's state lookups
    to rows of nearby times.
    """
    left_bucket, right_bucket = interval_buckets(left_ts, right_ts, lower, upper)
    lw = left.withWatermark(left_ts, delay).withColumn("_lb", left_bucket)
    rw = right.withWatermark(right_ts, delay).withColumn("_rb", right_bucket)
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.col(right_ts) >= F.col(left_ts) + F.expr(f"INTERVAL {lower}"))
        & (F.col(right_ts) <= F.col(left_ts) + F.expr(f"INTERVAL {upper}"))
    )
    return lw.join(rw, on=cond, how="inner").drop("_lb", "_rb")


def stream_without_match(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
    upper: str = "5 minutes", delay: str = "1 second",
) -> DataFrame:
    """Rows of ``left`` that no row of ``right`` with the same key follows within ``upper``, both ends inclusive.

    Each is emitted once, when the watermarks of both streams show that no match can come any more. Copies of a row of
    ``left`` count once; they are remembered until the watermark passes their time, after which a further copy is late. The
    join key holds a time bucket as wide as ``upper``, so a hot key is spread; a row of ``right`` is put in its own bucket and
    the one before, and a row of ``left`` looks into one.
    """
    width = seconds(upper) * 1_000_000
    bucket = lambda ts: F.floor(F.unix_micros(F.col(ts)) / width)
    once = left.withWatermark(left_ts, delay).dropDuplicates(left.columns).withColumn("_lb", bucket(left_ts))
    follows = right.select(right_key, right_ts).withWatermark(right_ts, delay)
    follows = follows.withColumn("_rb", F.explode(F.array(bucket(right_ts) - 1, bucket(right_ts))))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.col(right_ts) >= F.col(left_ts))
        & (F.col(right_ts) <= F.col(left_ts) + F.expr(f"INTERVAL {upper}"))
    )
    return once.join(follows, cond, "left_outer").where(F.col(right_ts).isNull()).select(*left.columns)


def distinct_rows(stream: DataFrame, columns: Sequence[str], salt_by: str, salt_buckets: int = 16) -> DataFrame:
    """Each different combination of ``columns`` once over the life of the stream; null equals null.

    The state holds a 256-bit digest of each combination, not its text, and never expires. Copies are first dropped
    within ``salt_buckets`` shares of the rows, dealt by ``salt_by``, so a row repeated very often is handled by many tasks.
    """
    digest = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    keyed = stream.select(*columns, digest.alias("_digest"), F.pmod(F.xxhash64(salt_by), F.lit(salt_buckets)).alias("_salt"))
    return keyed.dropDuplicates(["_digest", "_salt"]).dropDuplicates(["_digest"]).drop("_digest", "_salt")


def order_check(
    spark: SparkSession,
    path: str,
    seq: str = "offset",
    date: str = "date_published",
    by: Sequence[str] = ("partition",),
    flag: str = "earlier",
    keep: Sequence[str] = ("partition", "offset", "title"),
    display: str = "yyyy/MM/dd HH:mm",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that finds rows dated earlier (or later) than the previous row of their key.

    Each micro-batch is checked as a table (``vltava.operators.sequence.order_violations``), so a key with very many rows
    is ordered by many tasks. The last row of every key so far is stored with the batch, under ``path/last``, and stands before
    the next one's rows; a batch that is run again starts from the same rows. Violations go to semicolon-delimited files
    under ``path/rows`` (see ``read_order_check``). Each key must deliver ``seq`` in increasing order across
    triggers, as a topic partition does; a message delivered again counts once.
    """
    if flag not in ("earlier", "later"):
        raise ValueError("flag must be 'earlier' or 'later'")
    save_rows = streams.batch_writer(f"{path}/rows", "csv", {**CSV_WRITE, "sep": ";"})
    save_last = streams.batch_writer(f"{path}/last")
    columns = list(dict.fromkeys([*by, seq, *keep, date]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns).persist()
        before = streams.read_batches(spark, f"{path}/last", like=rows).where(F.col("batch_id") < batch_id)
        latest = before.agg(F.max("batch_id")).first()[0]
        carried = before.where(F.col("batch_id") == latest).select(*columns, F.lit(False).alias("_new"))
        both = rows.withColumn("_new", F.lit(True)).union(carried).dropDuplicates([*by, seq])
        found = sequence.order_violations(both, seq, date, flag, by, display=display).where("_new")
        save_rows(found.select(*keep, "date_published", "previous_date"), batch_id)
        last = both.groupBy(*by).agg(F.max_by(F.struct(*columns), seq).alias("_last"))
        save_last(last.select("_last.*"), batch_id)
        rows.unpersist()

    return handle


def read_order_check(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The violations that ``order_check`` has written, with the columns of ``schema``."""
    like = spark.createDataFrame([], schema)
    return streams.read_batches(spark, f"{path}/rows", like, "csv", {**CSV_READ, "sep": ";"}).select(like.columns)


def visits(events: DataFrame, key: str, gap: str = "30 minutes", delay: str = "1 second") -> DataFrame:
    """Sign-ins and orders grouped into visits: unbroken runs of a ``key``, each record at most ``gap`` after the one before.

    ``events`` have ``event_id``, ``kind``, ``amount`` and ``ts``; copies with the same id and time count once. A visit is emitted
    once, when the watermark shows that nothing can extend it. State holds the open visits and the ids of their latest records.
    """
    once = events.withWatermark("ts", delay).dropDuplicates(["event_id", "ts"])
    order = F.col("kind") == "order"
    found = once.groupBy(F.session_window("ts", gap), key).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(~order).alias("sign_ins"),
        F.count_if(order).alias("orders"),
        F.coalesce(F.sum(F.when(order, F.col("amount"))), F.lit(0)).alias("spent"),
    )
    return found.drop("session_window")
