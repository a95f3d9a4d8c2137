"""Finding benchmark passages in documents by winnowing.

Of each row of consecutive word groups only the one with the least hash is kept as a fingerprint. Two texts that
share a span of ``window`` words see the same groups in it and keep the same one, so no shared span is missed though
most groups are dropped. Fingerprints of documents and benchmark items are joined; each match puts the item beside the
document at one place, and there their words are compared, which extends the match to the whole shared span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.llm.expressions import ascii_lower, let, places, split_words

WINDOW = 13
GROUP = 8
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return split_words(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def fingerprints(words: Column, group: int, row: int) -> Column:
    """Hash and place of the groups of ``group`` words that have the least hash in some row of ``row`` groups."""

    def packed(hashes: Column) -> Column:
        # The upper 35 bits of a hash and its place in one number: ties go to the first.
        return F.transform(
            hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 29), 28).bitwiseOR(i.cast("long"))
        )

    def kept(hashes: Column) -> Column:
        least = let(
            packed(hashes),
            lambda all_: F.array_distinct(
                F.transform(places(F.size(hashes) - (row - 1)), lambda i: F.array_min(F.slice(all_, i + 1, F.lit(row))))
            ),
        )
        return F.transform(
            F.transform(least, lambda one: one.bitwiseAND(F.lit((1 << 28) - 1)).cast("int")),
            lambda at: F.struct(F.get(hashes, at).alias("hash"), at.alias("at")),
        )

    return let(
        let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda each: F.transform(
                places(F.size(each) - (group - 1)), lambda i: F.xxhash64(F.slice(each, i + 1, F.lit(group)))
            ),
        ),
        kept,
    )


def _all_fingerprints(words: Column, short: list[int], window: int, group: int) -> Column:
    """Those for shared spans of ``window`` words, and all word groups as long as a benchmark item in ``short``."""
    return F.concat(fingerprints(words, group, window - group + 1), *(fingerprints(words, n, 1) for n in short))


def _shared(words: Column, item: Column, shift: Column, window: int) -> Column:
    """Places in ``words`` inside windows of ``item`` that stand there when the item is put at ``shift``."""
    size = F.least(F.size(item), F.lit(window))
    same = F.filter(
        places(F.size(item) - size + 1),
        lambda i: F.when(shift + i >= 0, F.slice(words, F.greatest(shift + i, F.lit(0)) + 1, size) == F.slice(item, i + 1, size)),
    )
    return F.array_distinct(F.flatten(F.transform(same, lambda i: F.sequence(shift + i, shift + i + size - 1))))


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    group: int = GROUP,
    into: str = "overlap",
) -> DataFrame:
    """``documents`` with the struct ``into``: n_words, n_hit (words inside a passage of the benchmark) and items (keys of its items).

    A passage is any ``window`` consecutive words of an item, or the whole of an item with fewer. Texts that are null
    have no words; items without words match nothing. Rows with the same key are judged each by their own text. Choose a
    name for ``into`` that ``documents`` lacks.
    """
    if into in documents.columns:
        raise ValueError(f"the table has a column {into} already")
    items = (
        benchmark.select(F.col(item_key).cast("string").alias("_item"), words_of(F.col(item_text)).alias("_item_words"))
        .where(F.size("_item_words") > 0)
        .distinct()
        .withColumn("_item_hash", F.xxhash64("_item", "_item_words"))
    )
    lengths = items.where(F.size("_item_words") < window).select(F.size("_item_words").alias("n")).distinct()
    short = sorted(row.n for row in lengths.collect())  # fewer than ``window`` numbers

    def exploded(rows: DataFrame, words: Column, *keep: Column) -> DataFrame:
        return rows.select(*keep, F.inline(_all_fingerprints(words, short, window, group)))

    wanted = exploded(items, F.col("_item_words"), F.col("_item_hash")).withColumnRenamed("at", "_item_at")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = (
        exploded(documents, words_of(F.col(text)), F.col(key).alias("_key"))
        .join(wanted, "hash")
        .select("_key", "_item_hash", (F.col("at") - F.col("_item_at")).alias("_shift"))
        .distinct()
        .join(items, "_item_hash")
        .groupBy("_key")
        .agg(F.collect_list(F.struct("_item", "_item_words", "_shift")).alias("_matches"))
    )

    def judged(words: Column) -> Column:
        spans = F.transform(
            F.coalesce(found["_matches"], F.array().cast(found.schema["_matches"].dataType)),
            lambda m: F.struct(m["_item"].alias("item"), _shared(words, m["_item_words"], m["_shift"], window).alias("at")),
        )
        return let(
            F.filter(spans, lambda span: F.size(span["at"]) > 0),
            lambda hits: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.size(F.array_distinct(F.flatten(F.transform(hits, lambda hit: hit["at"])))).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.transform(hits, lambda hit: hit["item"]))).alias("items"),
            ),
        )

    joined = documents.join(found, documents[key].eqNullSafe(found["_key"]), "left")
    return joined.select(documents["*"], let(words_of(documents[text]), judged).alias(into))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a text."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
