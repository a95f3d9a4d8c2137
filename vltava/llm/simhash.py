"""SimHash near-duplicates, found by fuzzy hashing with the binary Golay code.

The Golay code splits all 23-bit words into balls of radius 3 around 4096 codewords. The codewords nearest to a word
and to its one-bit neighbours are one to six; two words that differ in at most two bits share one of them. A
fingerprint is cut into three segments: if two fingerprints differ in at most two bits, at least one segment is equal
and the others differ in at most two bits. So its keys are each segment as it is with each codeword index of the next.
Fingerprints with a common key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.llm.components import components
from vltava.session import new_output, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
GENERATOR = 0b110001110101  # of the Golay code, as a polynomial over GF(2)
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width
HASHES_AT_ONCE = 1 << 16
BROADCAST_ROWS = 2_000_000
PAIRED = 500  # fingerprints of one key that are still compared in pairs


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # both keep to ASCII
    if not words:
        return 0
    rows = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))), strict=False)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, rows))
    total, ones = 0, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        total += len(some)
        ones += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _remainder(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@cache
def _errors() -> np.ndarray:
    """By remainder: the bits, three at most, in which a word with it differs from its codeword."""
    errors = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def codeword_indexes(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word a row with the indexes of the codewords nearest to it and to its one-bit neighbours."""
    near = words[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    return (near ^ _errors()[_remainder(near)]) >> 11


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each fingerprint, and beside each key the fingerprint's place."""
    parts = [(fingerprints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    keys, owners = [], []
    for i, part in enumerate(parts):
        indexes = np.sort(codeword_indexes(parts[(i + 1) % 3]), axis=1)
        new = np.ones(indexes.shape, bool)
        new[:, 1:] = indexes[:, 1:] != indexes[:, :-1]
        owner, at = np.nonzero(new)
        keys.append((i << 22 | part[owner]) << 12 | indexes[owner, at])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy()
        keys, owners = keys_of(bits.view(np.uint64))
        yield pa.record_batch([pa.array(keys), pa.array(bits[owners])], names=["key", "bits"])


def fingerprints(documents: DataFrame, text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer; null texts have no words."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(one.as_py(), shingle) for one in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return bits(F.coalesce(text, F.lit("")))


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints in ``bits`` that differ in at most MAX_BITS bits.

    Fingerprints with a common key are compared in pairs. Of a key with more than PAIRED fingerprints, each is sent to
    itself and its one-bit neighbours instead: two that differ in at most two bits meet at one of these, and all that
    meet there are linked to the least, so the links grow with the fingerprints and not with their pairs.
    """
    keyed = _written(distinct.select("bits").mapInArrow(_keyed, "key long, bits long"), "fingerprint_keys")
    large = keyed.groupBy("key").count().where(F.col("count") > PAIRED).select("key")
    small = keyed.join(large, "key", "left_anti")
    a, b = small.withColumnRenamed("bits", "a"), small.withColumnRenamed("bits", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    paired = a.join(b, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    flips = F.array(F.lit(0), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    met = (
        keyed.join(large, "key", "left_semi")
        .select("bits")
        .distinct()
        .select("bits", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("at"))
    )
    least = met.groupBy("at").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1").select("at", "a")
    starred = met.join(least, "at").where("a < bits").select("a", F.col("bits").alias("b"))
    return paired.union(starred)


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_output(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``bits`` (the fingerprint) and ``component``: the least key among the documents that are linked.

    Texts are linked if their fingerprints differ in at most MAX_BITS bits; texts without words all have fingerprint 0.
    Groups of equal fingerprints are reduced to one before any pair is formed. ``component`` is null only if no linked
    document has a key.
    """
    marked = _written(
        documents.select(F.col(key).alias("key"), fingerprints(documents, F.col(text), shingle).alias("bits")), "fingerprints"
    )
    distinct = marked.groupBy("bits").agg(F.min("key").alias("first"))
    groups = distinct.join(components(links(distinct)), F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("first").alias("component"))
    named = groups.join(least, "group").select("bits", "component")
    return marked.join(named, "bits").select(F.col("key").alias(key), "bits", "component")


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the least key, then the least text hash.

    Rows without a key come after all others. Different texts with the same key, or without one, are documents of their own.
    """
    version = F.xxhash64(F.col(text))
    marked = _written(
        documents.select(F.col(key).alias("key"), version.alias("version"), fingerprints(documents, F.col(text)).alias("bits")), "fingerprints"
    )
    order = F.struct(F.col("key").isNull().alias("last"), "key", "version")
    distinct = marked.groupBy("bits").agg(F.min(order).alias("first"))
    groups = distinct.join(components(links(distinct)), F.col("bits") == F.col("node"), "left").select(
        "first", "bits", F.coalesce("component", "bits").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("first").alias("one"))
    named = groups.join(least, "group").select("bits", "one")
    rows = marked.groupBy("key", "version", "bits").agg(F.count("*").alias("n")).join(named, "bits")
    stays = F.col("key").eqNullSafe(F.col("one.key")) & (F.col("version") == F.col("one.version"))
    found = _written(rows.select("key", "version", "n", stays.alias("stays")), "near_duplicates")
    same = F.col(key).eqNullSafe(F.col("_key")) & (version == F.col("_version"))
    kept = documents.join(_listed(found.where("not stays")), same, "left_anti")
    repeated = _listed(found.where("stays and n > 1"))
    copies = kept.join(repeated, same, "left_semi").withColumn("_version", version).dropDuplicates([key, "_version"])
    return kept.join(repeated, same, "left_anti").unionByName(copies.drop("_version"))


def _listed(rows: DataFrame) -> DataFrame:
    """Keys and text hashes of ``rows``, written, and broadcast to joins if there are at most BROADCAST_ROWS."""
    listed = _written(rows.select(F.col("key").alias("_key"), F.col("version").alias("_version")), "near_duplicate_keys")
    return F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed
