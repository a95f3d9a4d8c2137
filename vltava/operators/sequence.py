"""Order-dependent operators over a unique sequence column, without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task. Instead, rows are cut into
buckets of consecutive ``seq`` values (bounded by quantiles, so each holds about as many rows), each bucket is
windowed on its own, and the bucket boundaries are patched from a per-bucket summary table that has one row per
bucket. That table is bounded by ``max_buckets`` and is broadcast; the data itself is shuffled once, by bucket.

* ``previous_in_order`` - the immediately preceding row's values (a global ``lag``), optionally per key.
* ``global_position`` - 1-based position in ``seq`` order (a global ``row_number``).
* ``order_violations`` - rows dated earlier (or later) than their predecessor.
* ``holdout_per_key`` - each key's first rows as test data, with an overall cap, salted so a hot key is
  spread over many tasks.
* ``contiguous_folds`` - consecutive equal blocks for cross-validation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.functions import dates

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 10_000


def with_range_bucket(
    df: DataFrame, seq: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS
) -> tuple[DataFrame, int, int]:
    """Add ``_bucket``: consecutive ranges of ``seq`` of about ``rows_per_bucket`` rows each, whatever its gaps.

    The bounds are quantiles of ``seq``, read in one pass over that column after one that counts the rows. Returns
    the frame, the bucket count and the row count.
    """
    n = df.agg(F.count(F.lit(1))).first()[0]
    buckets = max(2, min(max_buckets, math.ceil(n / max(1, rows_per_bucket))))
    place = F.coalesce(F.col(seq).cast("double"), F.lit(-math.inf))
    at = [i / buckets for i in range(1, buckets)]
    inner = sorted(set(df.select(place.alias("seq")).approxQuantile("seq", at, 1 / (8 * buckets))) - {-math.inf}) or [0.0]
    ranges = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="_place", outputCol=BUCKET)
    placed = ranges.transform(df.withColumn("_place", place)).drop("_place")
    return placed.withColumn(BUCKET, F.col(BUCKET).cast("bigint")), len(inner) + 1, n


def previous_in_order(
    df: DataFrame,
    seq: str,
    value: Column,
    out: str = "previous",
    by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the struct ``value`` of the row immediately before each row in ``seq`` order (within ``by``).

    The first row (of each key) gets null. Exactly a ``lag`` over the whole order, computed per bucket.
    """
    by = list(by)
    bucketed, _, _ = with_range_bucket(df, seq, rows_per_bucket)
    bucketed = bucketed.withColumn("_value", value)
    inner = Window.partitionBy(*by, BUCKET).orderBy(seq)
    lagged = bucketed.withColumn("_lag", F.lag("_value").over(inner))

    # Bucket ends without a second full shuffle: the last seq of every bucket is a partial-then-final hash
    # aggregate (one row per bucket and task crosses the network), those rows are picked out of the input by a
    # broadcast semi-join, and the first row of a bucket takes the last row of the bucket before it.
    last_seq = bucketed.groupBy(*by, BUCKET).agg(F.max(seq).alias(seq)).select(*by, seq)
    if not by:
        last_seq = F.broadcast(last_seq)
    last = bucketed.join(last_seq, on=[*by, seq], how="left_semi").select(*by, BUCKET, F.col("_value").alias("_last"))
    prior = Window.partitionBy(*by).orderBy(BUCKET)
    edges = last.select(*by, BUCKET, F.lag("_last").over(prior).alias("_edge"))
    if not by:
        edges = F.broadcast(edges)
    joined = lagged.join(edges, on=[*by, BUCKET], how="left")
    return joined.withColumn(out, F.coalesce(F.col("_lag"), F.col("_edge"))).drop("_lag", "_edge", "_value", BUCKET)


def latest_before(
    df: DataFrame, seq: str, value: str, out: str, by: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out``: the largest ``value`` of all rows before each row in ``seq`` order (within ``by``); null for the first."""
    bucketed, _, _ = with_range_bucket(df, seq, rows_per_bucket)
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    inner = so_far.partitionBy(*by, BUCKET).orderBy(seq)
    largest = bucketed.groupBy(*by, BUCKET).agg(F.max(value).alias("_largest"))
    earlier = largest.select(*by, BUCKET, F.max("_largest").over(so_far.partitionBy(*by).orderBy(BUCKET)).alias("_earlier"))
    joined = bucketed.withColumn("_inner", F.max(value).over(inner)).join(earlier, [*by, BUCKET])
    return joined.withColumn(out, F.greatest("_inner", "_earlier")).drop("_inner", "_earlier", BUCKET)


def global_position(
    df: DataFrame, seq: str, out: str = "position", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> tuple[DataFrame, int]:
    """Add ``out``: the 1-based position of each row in ``seq`` order. Returns the frame and the row count."""
    bucketed, _, n = with_range_bucket(df, seq, rows_per_bucket)
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(BUCKET).orderBy(seq)
    ranked = bucketed.withColumn("_r", F.row_number().over(inner))
    placed = ranked.join(F.broadcast(offsets), on=BUCKET, how="inner")
    return placed.withColumn(out, (F.col("_offset") + F.col("_r")).cast("bigint")).drop("_r", "_offset", BUCKET), n


def order_violations(
    df: DataFrame,
    seq: str = "seq",
    date: str = "date_published",
    flag: str = "earlier",
    by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    display: str = "yyyy/MM/dd HH:mm",
) -> DataFrame:
    """Rows whose parsed date is earlier (``flag="earlier"``) or later than that of the row just before them.

    The predecessor is the previous row in ``seq`` order (within ``by``). A row is flagged only when both dates
    parse; equal instants are not flagged; the first row never is; an unparsable date is never flagged and
    silences the next row. ``date_published`` and ``previous_date`` are the written local times in ``display``.
    """
    if flag not in ("earlier", "later"):
        raise ValueError("flag must be 'earlier' or 'later'")
    parsed = df.withColumn("_at", dates.published_at(F.col(date))).withColumn(
        "_local", dates.published_local(F.col(date))
    )
    value = F.struct(F.col("_at").alias("at"), F.col("_local").alias("local"))
    with_prev = previous_in_order(parsed, seq, value, "_prev", by=by, rows_per_bucket=rows_per_bucket)
    cur, prev = F.col("_at"), F.col("_prev.at")
    hit = (cur < prev) if flag == "earlier" else (cur > prev)
    flagged = with_prev.where(cur.isNotNull() & prev.isNotNull() & hit)
    return flagged.withColumn("date_published", dates.format_local(F.col("_local"), display)).withColumn(
        "previous_date", dates.format_local(F.col("_prev.local"), display)
    ).drop("_at", "_local", "_prev")


def holdout_per_key(
    df: DataFrame,
    key: str,
    seq: str,
    start: int = 1,
    stop: int = 10,
    max_test: int = 0,
    salt_buckets: int = 32,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``split``: a key's rows ``start..stop`` (1-based in ``seq`` order) are test candidates.

    The first ``max_test`` candidates in ``seq`` order are ``test`` (all of them when ``max_test <= 0``);
    every other row is ``base``. Each key's first ``stop`` rows are found in two steps: the best ``stop`` rows
    of every (key, salt) group, then the best ``stop`` of those per key, so a key holding a large share of all
    rows is ranked by ``salt_buckets`` tasks and the per-key step sees at most ``salt_buckets * stop`` rows.
    """
    if start < 1 or stop < start:
        raise ValueError("need 1 <= start <= stop")
    salted = df.select(key, seq).withColumn("_salt", F.pmod(F.xxhash64(seq), F.lit(salt_buckets)))
    first_per_salt = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(seq))
    ).where(F.col("_r") <= stop)
    ordinal = F.row_number().over(Window.partitionBy(key).orderBy(seq))
    candidates = first_per_salt.withColumn("_ordinal", ordinal).where(F.col("_ordinal").between(start, stop))
    # Small (at most stop - start + 1 rows per key) and used by the position statistics, the ranking and the
    # final join, so it is kept rather than recomputed from the windows over all rows.
    candidates = candidates.select(seq).persist(StorageLevel.MEMORY_AND_DISK)
    if max_test > 0 and candidates.count() > max_test:
        positioned, _ = global_position(candidates, seq, "_pos", rows_per_bucket)
        chosen = positioned.where(F.col("_pos") <= max_test).select(seq)
    else:
        chosen = candidates  # no cap, or fewer candidates than the cap
    chosen = chosen.withColumn("_test", F.lit(True))
    marked = df.join(chosen, on=seq, how="left")
    return marked.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("base"))).drop("_test")


def contiguous_folds(
    df: DataFrame, seq: str, k: int = 5, out: str = "fold", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``fold``: ``floor((position - 1) * k / n) + 1``, so folds are consecutive blocks differing by one row."""
    if k < 1:
        raise ValueError("k must be positive")
    positioned, n = global_position(df, seq, "_pos", rows_per_bucket)
    fold = F.floor((F.col("_pos") - 1) * F.lit(k) / F.lit(max(n, 1))) + 1
    return positioned.withColumn(out, fold.cast("int")).drop("_pos")


def write_sorted_sets(df: DataFrame, path: str, set_col: str, sort: Sequence[str]) -> None:
    """Write one folder per value of ``set_col``, each globally sorted by ``sort`` across its part files.

    Range partitioning on ``(set_col, *sort)`` puts consecutive key ranges in consecutive tasks, so the part
    files of a folder, read in name order, are in sorted order; no single task sorts a whole set.
    """
    order = [set_col, *sort]
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy(set_col)
        .parquet(path)
    )


def fold_base_sets(df: DataFrame, k: int, fold: str = "fold") -> DataFrame:
    """Every row once for each fold it is not the test row of: fold ``f``'s base set is all other rows."""
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col(fold))
    return df.withColumn(fold, F.explode(others))
