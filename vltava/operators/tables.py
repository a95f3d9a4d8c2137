"""Keyed tables: name joins, semi-joins to an aggregate, interval joins, keyed sums, means and maxima.

Aggregates run as partial-then-final hash aggregates, so a hot key (an item holding a large share of all
ratings) costs one partial row per task. Joins are plain equi-joins; adaptive execution picks broadcast or
sort-merge from runtime sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.operators.ranking import ranked_top


def attach_names(facts: DataFrame, names: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join to a name table; facts without a name drop out."""
    return facts.join(names, on=on, how="inner")


def rows_at_extreme(df: DataFrame, col: str, which: str = "min") -> DataFrame:
    """All rows whose ``col`` equals the global minimum (or maximum).

    A left-semi join to the one-row aggregate: the aggregate side has exactly one row, so it is broadcast.
    """
    agg = {"min": F.min, "max": F.max}[which]
    extreme = df.agg(agg(col).alias(col)).where(F.col(col).isNotNull())
    return df.join(F.broadcast(extreme), on=col, how="left_semi")


def seconds(interval: str) -> int:
    """Whole seconds of a duration such as ``"5 minutes"``, ``"0 seconds"`` or ``"1 hour"``."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    amount, unit = interval.split()
    return int(amount) * units[unit.rstrip("s")]


def interval_buckets(left_ts: str, right_ts: str, lower: str, upper: str) -> tuple[Column, Column]:
    """Equi-join keys that confine an interval join to nearby times.

    Time is cut into buckets as wide as the window. A right row falls in one bucket; a left row is exploded into
    the (at most three) buckets its window ``[ts + lower, ts + upper]`` touches. Matching rows then share a
    bucket, and each pair is produced exactly once, so a key with many rows is only paired within a window.
    """
    lo, hi = seconds(lower), seconds(upper)
    width = max(1, hi - lo) * 1_000_000
    first = F.floor((F.unix_micros(F.col(left_ts)) + lo * 1_000_000) / width)
    last = F.floor((F.unix_micros(F.col(left_ts)) + hi * 1_000_000) / width)
    left_bucket = F.explode(F.sequence(first, last))
    right_bucket = F.floor(F.unix_micros(F.col(right_ts)) / width)
    return left_bucket, right_bucket


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lower: str = "0 seconds",
    upper: str = "5 minutes",
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (both ends inclusive).

    The two sides must use distinct column names. The join key is (key, time bucket), so a hot key is split by
    time and never forms all of its pairs before the time filter; the exact bounds are a residual condition.
    """
    left_bucket, right_bucket = interval_buckets(left_ts, right_ts, lower, upper)
    lb = left.withColumn("_lb", left_bucket)
    rb = right.withColumn("_rb", right_bucket)
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.col(right_ts) >= F.col(left_ts) + F.expr(f"INTERVAL {lower}"))
        & (F.col(right_ts) <= F.col(left_ts) + F.expr(f"INTERVAL {upper}"))
    )
    return lb.join(rb, on=cond, how="inner").drop("_lb", "_rb")


def value_histogram(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Rows per non-null value of ``col``, in value order."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(col)


def extreme_reading(
    df: DataFrame,
    key: str,
    kind_col: str,
    value_col: str,
    kind: str = "TMAX",
    scale: float = 0.1,
    agg: str = "max",
    out_key: str = "station",
    out: str = "max_value",
) -> DataFrame:
    """Largest (or smallest) scaled reading per key among rows whose kind contains ``kind`` (case-sensitive)."""
    fn = {"max": F.max, "min": F.min}[agg]
    rows = df.where(F.col(kind_col).contains(kind) & F.col(value_col).isNotNull())
    return rows.groupBy(F.col(key).alias(out_key)).agg(fn(F.col(value_col) * F.lit(scale)).alias(out))


def total_by_key(df: DataFrame, key: str, amount: str, out_key: str = "customer", decimals: int = 2) -> DataFrame:
    """Exact total per key: each amount is taken as a decimal with ``decimals`` places and summed as decimals.

    Decimal sums do not depend on partitioning or order, unlike floating-point sums. Sorted largest first.
    """
    cents = F.col(amount).cast(f"decimal(38,{decimals})")
    totals = df.where(F.col(amount).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.sum(cents).cast(f"decimal(38,{decimals})").alias("total")
    )
    return totals.orderBy(F.desc("total"), F.asc(out_key))


def top_by_total(df: DataFrame, key: str, amount: str, k: int = 20, out_key: str = "customer") -> DataFrame:
    """The ``k`` keys with the largest exact totals, ties to the smaller key: ``(rank, key, total)``."""
    cents = F.col(amount).cast("decimal(38,2)")
    totals = df.where(F.col(amount).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.sum(cents).cast("decimal(38,2)").alias("total")
    )
    return ranked_top(totals, [F.desc("total"), F.asc(out_key)], k)


def mean_by_key(df: DataFrame, key: str, value: str, out_key: str = "age", out: str = "mean_friends") -> DataFrame:
    """Arithmetic mean of non-null ``value`` per key, in key order."""
    return df.groupBy(F.col(key).alias(out_key)).agg(F.avg(F.col(value).cast("double")).alias(out)).orderBy(out_key)


def rating_share(df: DataFrame, item: str = "item_id", rating: str = "rating", target: int = 5) -> DataFrame:
    """Per item: ratings equal to ``target``, all non-null ratings and their ratio; items without a hit omitted.

    One conditional aggregate replaces two aggregates and a join.
    """
    per = df.groupBy(item).agg(
        F.count_if(F.col(rating) == target).alias("five_star"), F.count(rating).alias("total")
    )
    return per.where(F.col("five_star") > 0).select(
        item,
        F.col("five_star").cast("bigint").alias("five_star"),
        F.col("total").cast("bigint").alias("total"),
        (F.col("five_star").cast("double") / F.col("total").cast("double")).alias("ratio"),
    )


def top_rated(
    ratings: DataFrame, names: DataFrame, k: int = 10, item: str = "item_id", rating: str = "rating", target: int = 5
) -> DataFrame:
    """The ``k`` items with most ``target`` ratings (by count, ties to the smaller id), then named.

    The limit comes before the name join, so chosen items without a name drop out. Sorted by rank.
    """
    share = rating_share(ratings, item, rating, target)
    top = ranked_top(share, [F.desc("five_star"), F.asc(item)], k)
    named = attach_names(top, names, item)
    return named.select("rank", item, "name", "five_star", "total", "ratio").orderBy("rank")


def union_all(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Concatenate frames by column position (or by name), keeping duplicates.

    A column that is text in one frame and not in another becomes text, so no value fails to convert.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("need at least one frame")
    if by_name:
        frames = [frames[0], *(f.select(frames[0].columns) for f in frames[1:])]
    for place in range(len(frames[0].columns)):
        types = {f.dtypes[place][1] for f in frames}
        if "string" in types and len(types) > 1:
            frames = [f.withColumn(f.columns[place], F.col(f.columns[place]).cast("string")) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def totals_by_level(df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column], value: Column, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Counts and the spread of ``value`` for every combination of ``keys``, each key alone, and all rows.

    A key that a row is summed over is null. Columns: ``rows``; one per entry of ``sums``, where the condition holds; ``valued``
    (rows with a non-null ``value``), ``above_zero``, ``total`` and ``quantile``: the smallest value that at least
    ``share[0] / share[1]`` of them don't exceed, exactly. The rows are first counted by key and value; all levels are then
    made from these counts, so a level's size does not matter, and a window holds no more than one row per different value.
    """
    part, whole = share
    counted = df.select(*keys, value.alias("_value"), *(F.coalesce(when, F.lit(False)).cast("long").alias(name) for name, when in sums.items()))
    counted = counted.groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_n"), *(F.sum(name).alias(name) for name in sums))
    nothing = [F.lit(None).cast(df.schema[key].dataType) for key in keys]
    alone = [[F.col(key) if key == one else empty for key, empty in zip(keys, nothing, strict=True)] for one in keys]
    levels = [[F.col(key) for key in keys], *(alone if len(keys) > 1 else []), nothing]
    level = F.explode(
        F.array(*(F.struct(F.lit(i).alias("_level"), *(c.alias(key) for c, key in zip(one, keys, strict=True))) for i, one in enumerate(levels)))
    )
    group = ["_level", *keys]
    spread_out = counted.select(level.alias("_at"), "_value", "_n", *sums).select("_at.*", "_value", "_n", *sums)
    spread_out = spread_out.groupBy(*group, "_value").agg(*(F.sum(name).alias(name) for name in ("_n", *sums)))
    valued = F.when(F.col("_value").isNotNull(), F.col("_n"))
    same = Window.partitionBy(*group)
    upto = F.sum(valued).over(same.orderBy(F.col("_value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    reached = spread_out.withColumn("_reached", upto * whole >= F.sum(valued).over(same) * part)
    return (
        reached.groupBy(*group)
        .agg(
            F.sum("_n").alias("rows"),
            *(F.sum(name).alias(name) for name in sums),
            F.coalesce(F.sum(valued), F.lit(0)).alias("valued"),
            F.coalesce(F.sum(F.when(F.col("_value") > 0, F.col("_n"))), F.lit(0)).alias("above_zero"),
            F.sum(F.col("_value") * F.col("_n")).alias("total"),
            F.min(F.when(F.col("_reached"), F.col("_value"))).alias("quantile"),
        )
        .drop("_level")
    )


def split_join(left: DataFrame, right: DataFrame, key: str, rows: int = 10_000) -> DataFrame:
    """Inner join on ``key``, with keys of over ``rows`` rows in ``left`` dealt over several tasks.

    For joins in which a few keys make most of the result: each share of such a key meets all its rows of ``right``, so
    no pair is lost and none comes twice.
    """
    large = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_parts")).where(F.col("_parts") > 1)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts).cast("int"))
    repeated = right.join(large, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [key, "_part"]).drop("_part")
