"""Compact codes for vectors: each vector is cut into parts, and each part is replaced by its nearest codebook entry.

The codebooks are fitted by Lloyd's algorithm on whole numbers, so the result is the same on every cluster. The
distance of each part to its entry is stored. If that entry did not move in the last update, only the entries that
did can be nearer, and only they are compared; parts of moved entries are compared with the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.session import new_output, ship_package

SCALE = 256
LARGEST = 1 << 24  # keeps squared distances of up to 4096 components within 64 bits
SLICE = 1 << 20  # components that a task works on at once
FAR = np.iinfo(np.int64).max
STATE = "codes binary, distances array<bigint>"


class Coded(NamedTuple):
    rows: DataFrame
    codebooks: np.ndarray  # entries x parts x components of a part


def whole_numbers(vector: Column) -> Column:
    """``floor(256 * x)`` of every component, within +-2^24; null if the vector is null or a component is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    )
    return F.when(finite, scaled)


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _compare(parts: np.ndarray, entries: np.ndarray, chosen: np.ndarray, codes: np.ndarray, least: np.ndarray) -> None:
    """Replace ``codes`` and ``least`` wherever a chosen entry is nearer, or as near with a lower index."""
    for entry in chosen:
        distance = ((parts - entries[entry][:, None]) ** 2).sum(axis=0)
        better = (distance < least) | ((distance == least) & (entry < codes))
        codes[better], least[better] = entry, distance[better]


def reassign(vectors: np.ndarray, codebooks: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` (vectors x parts) up to date after the entries marked in ``moved`` changed."""
    entries, parts, width = codebooks.shape
    columns = np.ascontiguousarray(vectors.reshape(-1, parts, width).transpose(1, 2, 0), np.int64)
    for part in range(parts):
        stale = moved[codes[:, part], part]
        distances[stale, part] = FAR
        for rows, chosen in ((stale, np.arange(entries)), (~stale, np.flatnonzero(moved[:, part]))):
            code, least = codes[rows, part], distances[rows, part]
            _compare(columns[part][:, rows], codebooks[:, part], chosen, code, least)
            codes[rows, part], distances[rows, part] = code, least


def _assigned(codebooks: np.ndarray, moved: np.ndarray, components: Column, codes: Column, distances: Column) -> Column:
    entries, parts, width = codebooks.shape

    @F.arrow_udf(STATE)
    def assigned(components: pa.Array, codes: pa.Array, distances: pa.Array) -> pa.Array:
        vectors = _matrix(components, parts * width)
        if codes.null_count:  # the first time
            code, least = np.zeros((len(vectors), parts), np.uint8), np.full((len(vectors), parts), FAR)
        else:
            code = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, parts).copy()
            least = _matrix(distances, parts).copy()
        step = max(1, SLICE // (parts * width))
        for at in range(0, len(vectors), step):
            some = slice(at, at + step)
            reassign(vectors[some], codebooks, moved, code[some], least[some])
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * parts)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes() for row in code], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(least.ravel()))],
            ["codes", "distances"],
        )

    return assigned(components, codes, distances)


def _updated(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The mean of the parts of every entry, rounded down; entries without parts stay.

    Each task adds up its own parts first, so at most one number per codebook component and task is shuffled.
    """
    entries, parts, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(entries * parts, np.int64), np.zeros((width, entries * parts), np.int64)
        for batch in batches:
            vectors = _matrix(batch["components"], parts * width).reshape(-1, parts, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            cell = (codes.astype(np.int64) * parts + np.arange(parts)).ravel()
            count += np.bincount(cell, minlength=len(count))
            for i in range(width):
                total[i] += np.bincount(cell, vectors[:, :, i].ravel(), len(count)).astype(np.int64)
        used = np.flatnonzero(np.repeat(count, width))
        sums = (used, np.repeat(count, width)[used], total.T.ravel()[used])
        yield pa.RecordBatch.from_arrays([pa.array(one) for one in sums], ["place", "n", "total"])

    summed = rows.select("components", "codes").mapInArrow(totals, "place long, n long, total long")
    new = codebooks.copy()
    for place, n, total in summed.groupBy("place").agg(F.sum("n"), F.sum("total")).collect():
        new.reshape(-1)[place] = total // n
    return new


def vector_codes(
    df: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2, into: str = "coded"
) -> Coded:
    """Fit codebooks to the vectors of ``df`` and code every vector with them.

    ``rows`` has the columns of ``df`` but ``vector``, and the struct ``into``: ``codes`` (one byte per part), ``error``
    (squared distance to the entries, over all parts). Choose a name for it that ``df`` lacks. The codebooks begin
    as the vectors with the ``entries`` (256 at most) smallest keys, null keys last and equal keys by vector; a table with
    fewer vectors has fewer entries. Left out are rows whose vector is null, has a component that is null or not
    finite, or has another length than that of the smallest key; lengths must be multiples of ``parts``. Repeated rows
    count as often as they occur. The driver holds only the codebooks. Each round is written to the shared work folder.
    """
    if into in df.columns:
        raise ValueError(f"the table has a column {into} already")
    spark = df.sparkSession
    ship_package(spark)
    others = F.struct(*(df[name] for name in df.columns if name != vector))
    order = [F.col("key").asc_nulls_last(), F.col("components")]
    rows = df.select(df[key].alias("key"), others.alias("row"), whole_numbers(df[vector]).alias("components"))
    rows = rows.where((F.size("components") > 0) & (F.size("components") % parts == 0))
    first = rows.select("key", "components").orderBy(*order).first()
    size = len(first.components) if first else parts
    rows = rows.where(F.size("components") == size)
    start = [row.components for row in rows.select("key", "components").orderBy(*order).limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(-1, parts, size // parts)

    folder = new_output(spark, "vector_codes")
    state = rows.select("row", "components", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("array<long>").alias("distances"))
    moved = np.ones(codebooks.shape[:2], bool)
    for step in range(rounds + 1):
        found = _assigned(codebooks, moved, F.col("components"), F.col("codes"), F.col("distances"))
        state.select("row", "components", found.alias("found")).select("row", "components", "found.*").write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        if step < rounds:
            new = _updated(state, codebooks)
            moved, codebooks = (new != codebooks).any(axis=2), new
            if not moved.any():
                break
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, one: total + one)
    return Coded(state.select("row.*", F.struct("codes", error.alias("error")).alias(into)), codebooks)
