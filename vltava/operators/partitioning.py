"""Spreading narrow inputs over the available cores.

A small input stored as one Parquet row group is read by a single task, so per-row heavy work (regular
expressions over long texts, HTML parsing, iterative model fitting) would run on one core. ``spread``
round-robins such a frame over ``defaultParallelism`` partitions. Larger inputs are returned unchanged, however few
their files: Spark reads a large file in many tasks, and shuffling it would cost more than it gains. Inputs of at least
as many files as cores are read in parallel already. Streams are never spread: a topic or a folder receiving many files
already delivers many partitions per micro-batch, and a repartition there would shuffle every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BYTES_PER_CORE = 128 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``, from the sizes of its files; no file is read for it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``partitions`` partitions (all cores) if it is small and has fewer files, else as it is."""
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > BYTES_PER_CORE * target or len(df.inputFiles()) >= target:
        return df
    return df.repartition(target)
