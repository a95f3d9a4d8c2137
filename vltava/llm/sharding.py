"""Sharding by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and the shard's name, scaled by its weight,
and the highest draw wins. The key and the shards alone decide, so a new shard takes records only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key``, null keys included; each gets a share of the keys in proportion to its weight."""
    draws = []
    for shard, weight in weights.items():
        if weight <= 0:
            raise ValueError("weights must be above 0")
        # The upper 53 bits of the hash, as a number between 0 and 1.
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.log(even)).alias("draw"), F.lit(-shard).alias("shard")))
    return -(F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_in_shard(rows: DataFrame, shard: str, key: str, name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold any number of rows, so its rows are dealt to blocks by a hash of all columns; the blocks are
    numbered apart and each starts where the one before it ends. The table of block sizes has a row for every
    ROWS_PER_BLOCK rows.
    """
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), *rows.columns), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, "_block")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, [shard, "_block"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_block", "_place", "_start")
    )
