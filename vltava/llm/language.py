"""Language identification by prediction with partial matching.

For each language a tree of byte contexts of up to ``ORDER`` bytes counts which bytes followed. A byte's code length
in a language comes from its longest context that was seen with it there; each longer context costs an escape, with
probability distinct / (total + distinct). The statistics are frozen after training, so a byte's code length depends
on its context alone and is looked up; the language that codes a whole text shortest is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vltava.session import ship_package

ORDER = 3
SAMPLE_PER_LANGUAGE = 400
RAW_BITS = 8.0
LETTER = regex.compile(r"\p{L}")
SLICE_BYTES = 1 << 20


def _bytes_of(text: str) -> bytes:
    """Lower-cased UTF-8, with line breaks as the context of the first bytes."""
    return b"\n" * ORDER + text.lower().encode()


def _parts(text: str) -> Iterator[bytes]:
    """The bytes of a text in parts of at most SLICE_BYTES, each after the ORDER bytes before it."""
    coded = _bytes_of(text)
    for at in range(ORDER, max(len(coded), ORDER + 1), SLICE_BYTES):
        yield coded[at - ORDER : at + SLICE_BYTES]


@dataclass
class Model:
    """Code lengths by place in the tree of all seen byte strings of 1 to ORDER + 1 bytes.

    ``child[node, byte]`` is the node of a longer string, 0 if no language has it; ``bits[node]`` the code length of the
    string's last byte after the others in each language; ``escape[node]`` what leaving the string as a context costs.
    """

    languages: list[str]
    child: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text; memory does not grow with the length of a text."""
        total = np.zeros((len(texts), len(self.languages)))
        owners, parts, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in _parts(text):
                owners.append(owner)
                parts.append(part)
                size += len(part)
                if size > SLICE_BYTES:
                    np.add.at(total, owners, self._part_lengths(parts))
                    owners, parts, size = [], [], 0
        if parts:
            np.add.at(total, owners, self._part_lengths(parts))
        return total

    def _part_lengths(self, coded: list[bytes]) -> np.ndarray:
        """Bits for the bytes of each part after its first ORDER, which are context only."""
        data = np.frombuffer(b"".join(coded), np.uint8)
        nodes = [np.zeros(len(data), np.int32)]  # by length: the node of the string that ends at each byte
        for _ in range(ORDER + 1):
            shorter = np.concatenate([[0], nodes[-1][:-1]])
            known = (shorter > 0) | (len(nodes) == 1)
            nodes.append(np.where(known, self.child[shorter, data], 0))
        cost = np.zeros((len(data), len(self.languages)), np.float32)
        left = np.arange(len(data))
        for length in range(ORDER + 1, 0, -1):
            here = nodes[length][left]
            cost[left] += self.bits[here]  # node 0 costs nothing
            left = left[here == 0]
            if length > 1 and len(left):
                cost[left] += self.escape[np.where(left > 0, nodes[length - 1][left - 1], 0)]
        cost[left] += self.bits[0] + RAW_BITS
        sizes = np.array([len(one) for one in coded])
        starts = np.cumsum(sizes) - sizes
        for i in range(ORDER):
            cost[starts + i] = 0
        return np.add.reduceat(cost, starts, axis=0, dtype=np.float64)


def _gram_counts(group: pd.DataFrame) -> pd.DataFrame:
    """How often each string of up to ORDER + 1 bytes occurs in the texts of one language, packed into a number."""
    parts = []
    data = np.frombuffer(b"".join(map(_bytes_of, group["text"])), np.uint8).astype(np.int64)
    gram = np.zeros(len(data), np.int64)
    for length in range(1, ORDER + 2):
        gram = (np.concatenate([[0], gram[:-1]]) << 8 | data) & ((1 << 8 * length) - 1)
        grams, counts = np.unique(gram[ORDER:], return_counts=True)
        parts.append(pd.DataFrame({"length": length, "gram": grams, "n": counts}))
    return pd.concat(parts).assign(lang=group["lang"].iloc[0])[["lang", "length", "gram", "n"]]


def train(documents: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from at most ``per_language`` different labelled whole texts of each language, chosen by a hash of the text.

    Rows without a label, texts without a letter, and further copies of a text teach nothing. The counts that reach the driver are bounded by
    the sample.
    """
    ship_package(documents.sparkSession)
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = labelled.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    counts = (
        labelled.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"], "left_semi")
        .dropDuplicates(["lang", "hash"])
        .groupBy("lang")
        .applyInPandas(_gram_counts, "lang string, length int, gram long, n long")
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    column = {name: i for i, name in enumerate(languages)}
    grams = counts[["length", "gram"]].drop_duplicates().sort_values(["length", "gram"])
    keys = (grams["length"].to_numpy(np.int64) << 40) | grams["gram"].to_numpy(np.int64)
    size = len(keys) + 1

    def node(length, gram):
        return np.searchsorted(keys, (length << 40) | gram) + 1

    seen = np.zeros((size, len(languages)))
    own = node(counts["length"].to_numpy(np.int64), counts["gram"].to_numpy(np.int64))
    seen[own, counts["lang"].map(column).to_numpy(np.int64)] = counts["n"]
    length, gram = keys >> 40, keys & ((1 << 40) - 1)
    number = np.arange(1, size)
    parent = np.where(length > 1, node(length - 1, gram >> 8), 0)  # the context: all but the last byte
    suffix = np.where(length > 1, node(length - 1, gram & ((1 << 8 * (length - 1)) - 1)), 0)
    total, distinct = np.zeros_like(seen), np.zeros_like(seen)
    np.add.at(total, parent, seen[1:])
    np.add.at(distinct, parent, seen[1:] > 0)
    scale = np.maximum(total + distinct, 1)
    escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / scale), 0)
    bits = np.zeros_like(seen)
    for step in range(1, ORDER + 2):
        at = number[length == step]
        context = parent[at - 1]
        shorter = bits[suffix[at - 1]] if step > 1 else RAW_BITS
        direct = -np.log2(np.maximum(seen[at], 1) / scale[context])
        bits[at] = np.where(seen[at] > 0, direct, escape[context] + shorter)
    child = np.zeros((int(number[length <= ORDER].max(initial=0)) + 1, 256), np.int32)
    child[parent, gram & 255] = number
    return Model(languages, child, bits.astype(np.float32), escape.astype(np.float32))


def predict(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct for each text: lang, score (the probability of that language among those learned) and bits_per_byte.

    Null texts and texts without a letter are ``und`` with score 0; so is every text if nothing was learned. Equal code
    lengths go to the language that sorts first. The model is broadcast; its size is bounded by the training sample.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def predicted(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = [one if one and model.languages and LETTER.search(one) else None for one in texts.to_pylist()]
        coded = [one for one in found if one is not None]
        rows: list[tuple] = []
        if coded:
            lengths = model.code_lengths(coded)
            best = lengths.argmin(axis=1)
            least = lengths[np.arange(len(coded)), best]
            share = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(axis=1)
            each = least / np.array([len(one.encode()) for one in coded])
            rows = list(zip((model.languages[i] for i in best), share.tolist(), each.tolist(), strict=True))
        known = iter(rows)
        columns = zip(*(next(known) if one is not None else ("und", 0.0, None) for one in found), strict=True)
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64()), strict=True)]
        return pa.StructArray.from_arrays(arrays, ["lang", "score", "bits_per_byte"])

    return predicted(text)
