"""Passages that several documents share, wherever they stand in a text, found by exact pieces and MinHash banding.

Two passages of over 50 words with a Jaccard similarity of 0.8 have at least UNCHANGED neighbouring words in common, however
the changed words are spread. Line breaks don't show where a copied passage begins, so pieces of PIECE words are chosen by
content: of every row of neighbouring places the one with the least hash. Any UNCHANGED words that two texts share then
hold a whole piece of both, and neighbouring pieces overlap. Where a shared run of pieces ends, the places around it are
compared one by one, so the whole shared span is found.

Lines of at least PIECE words are also compared as paragraphs, with all their word shingles: those with an equal least hash
under one of BANDS hash functions are compared exactly, and linked from a Jaccard similarity of 0.8. The bands find a pair of
that similarity with a probability of 0.992. All links of a paragraph form its group, of which one copy is to stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.llm.components import components
from vltava.session import new_output, ship_package

UNCHANGED = 25
PIECE = 16
ROW = UNCHANGED - PIECE + 1  # neighbouring places of which one is chosen
SHINGLE = 5
BANDS = 3
SIMILARITY = 0.8
BROADCAST_ROWS = 2_000_000  # band values, 16 MB
PAIRED = 64  # different paragraphs of one band value that are compared in pairs at once
ODD = np.uint64(0x9E3779B97F4A7C15)
SALTS = np.arange(BANDS, dtype=np.uint64) * ODD  # one for each hash function


def _mixed(values: np.ndarray) -> np.ndarray:
    """A hash of 64-bit values, so that sums and products of hashes spread again."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def _groups(hashes: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``size`` values from each of ``starts``, by default from every place."""
    if starts is None:
        starts = np.arange(len(hashes) - size + 1)
    total = np.zeros(len(starts), np.uint64)
    for i in range(size):
        total = total * ODD + hashes[starts + i]
    return _mixed(total)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def piece_starts(hashes: np.ndarray) -> np.ndarray:
    """Places where pieces start, by the hashes of a text's words; a text under PIECE words has none."""
    last = len(hashes) - PIECE + 1
    if last < 1:
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(_groups(hashes, 3)[:last], min(last, ROW))
    return np.unique(rows.argmin(axis=1) + np.arange(len(rows)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            some = batch.slice(at, 200)
            words = [text.encode().lower().split() for text in some.column(2).to_pylist()]
            hashes = _hashes([word for text in words for word in text])
            bounds = np.concatenate([[0], np.cumsum([len(text) for text in words])]).astype(np.int64)
            chosen = [piece_starts(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            owners = np.repeat(np.arange(len(chosen)), [len(starts) for starts in chosen])
            starts = np.concatenate(chosen)
            yield _rows(some, owners, start=starts, content=_groups(hashes, PIECE, starts + bounds[owners]))


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of at least PIECE words of each text, with their bands and shingles; if places are given, those that start there."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            some = batch.slice(at, 200)
            lines = [[line.split() for line in text.encode().lower().split(b"\n")] for text in some.column(2).to_pylist()]
            near = [set(places) for places in some.column(3).to_pylist()] if some.num_columns > 3 else None
            placed = [
                (owner, end - len(line), line)
                for owner, text in enumerate(lines)
                for end, line in zip(accumulate(map(len, text)), text, strict=True)
                if len(line) >= PIECE and (near is None or end - len(line) in near[owner])
            ]
            if not placed:
                continue
            owner, start, long = zip(*placed, strict=True)
            hashes = _hashes([word for line in long for word in line])
            start, size = np.array(start), np.array([len(line) for line in long])
            counts = size - SHINGLE + 1
            ends = np.cumsum(counts)
            order = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            shingles = _groups(hashes, SHINGLE, order + np.repeat(np.cumsum(size) - size, counts))
            bands = np.stack([np.minimum.reduceat(_mixed(shingles + salt), ends - counts) ^ salt for salt in SALTS], axis=1)
            content = _mixed(np.add.reduceat(_mixed(shingles + order.astype(np.uint64) * ODD), ends - counts))
            yield _rows(
                some, np.array(owner), start=start, end=start + size, content=content,
                bands=_lists(bands.ravel().view(np.int64), np.full(len(long), BANDS)),
                shingles=_lists((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32), counts),
            )


def _rows(texts: pa.RecordBatch, owners: np.ndarray, content: np.ndarray, bands: pa.Array = None, shingles: pa.Array = None, **places: np.ndarray) -> pa.RecordBatch:
    owners = pa.array(owners, pa.int64())
    columns = {
        "doc": texts.column(0).take(owners),
        "version": texts.column(1).take(owners),
        **{name: pa.array(values, pa.int32()) for name, values in places.items()},
        "content": pa.array(content.view(np.int64)),
    }
    if bands is not None:
        columns |= {"bands": bands, "shingles": shingles}
    return pa.record_batch(list(columns.values()), names=list(columns))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A piece at every place within a row of the given ones."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            some = batch.slice(at, 200)
            places, pieces = [], []
            for text, near in zip(some.column(2).to_pylist(), some.column(3).to_pylist(), strict=True):
                hashes = _hashes(text.encode().lower().split())
                every = np.unique(np.array(near)[:, None] + np.arange(1 - ROW, ROW))
                places.append(every[(every >= 0) & (every <= len(hashes) - PIECE)])
                pieces.append(_groups(hashes, PIECE, places[-1]))
            starts = np.concatenate(places)
            owners = np.repeat(np.arange(len(places)), [len(one) for one in places])
            yield _rows(some, owners, start=starts, content=np.concatenate(pieces))


def _similar(a: Column, b: Column) -> Column:
    """Whether two sets are similar; sets of too different sizes are not compared."""
    sizes = F.size(a), F.size(b)
    near = F.least(*sizes) >= F.lit(SIMILARITY) * F.greatest(*sizes)
    needed = F.lit(SIMILARITY / (1 + SIMILARITY)) * (sizes[0] + sizes[1]) - F.lit(1e-6)
    return near & (F.size(F.array_intersect(a, b)) >= needed)


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_output(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, which are written, broadcast to joins if there are at most BROADCAST_ROWS."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _common_bands(cut: DataFrame) -> DataFrame:
    """The band values that different contents have in common."""
    values = cut.select("content", F.explode("bands").alias("band")).groupBy("band")
    several = values.agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b").select("band")
    return _small(_written(several, "paragraph_bands"))


def _compared(whole: DataFrame, lines: DataFrame) -> DataFrame:
    """One paragraph of each content that has a band value in common with another, with its shingles.

    Shingles take as much room as the texts, so they are made again for these few instead of being kept for all ``lines``.
    """
    banded = lines.select("content", F.struct("doc", "version", "start").alias("place"), F.explode("bands").alias("band"))
    places = banded.join(_common_bands(lines), "band").groupBy("content").agg(F.min("place").alias("place")).select("place.*")
    near = _written(places.groupBy("doc", "version").agg(F.collect_set("start").alias("near")), "compared_paragraphs")
    texts = whole.join(_small(near), ["doc", "version"]).select("doc", "version", "text", "near")
    return _written(texts.mapInArrow(_paragraphs, _line_schema(whole)).select("content", "bands", "shingles"), "paragraph_shingles")


def links(cut: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the contents of all different but similar paragraphs with a common band value.

    Of a band value with more than PAIRED contents, each is first compared with the least. Only those that this leaves
    unconnected are then compared in pairs, so many variants of one paragraph don't give a link for each pair.
    """
    contents = cut.groupBy("content").agg(F.any_value("bands").alias("bands"), F.array_distinct(F.any_value("shingles")).alias("shingles"))
    banded = contents.select("content", "shingles", F.explode(F.array_distinct("bands")).alias("band"))
    members = _written(banded.join(_common_bands(cut), "band"), "paragraph_members")
    large = _written(members.groupBy("band").agg(F.count("*").alias("n"), F.min("content").alias("a")).where(F.col("n") > PAIRED), "large_bands")
    paired = _pairs(members.join(large, "band", "left_anti").withColumn("part", F.col("content")))
    if large.isEmpty():
        return paired
    crowd = members.join(large.select("band"), "band", "left_semi")
    least = large.join(members.withColumnRenamed("content", "a"), ["band", "a"]).select("band", "a", F.col("shingles").alias("x"))
    near = crowd.join(least, "band").where((F.col("a") < F.col("content")) & _similar(F.col("x"), F.col("shingles")))
    near = _written(near.select("a", F.col("content").alias("b")), "paragraph_links")
    parts = crowd.join(components(near), F.col("content") == F.col("node"), "left").withColumn("part", F.coalesce("component", "content"))
    return paired.union(near).union(_pairs(parts))


def _pairs(members: DataFrame) -> DataFrame:
    """Links between similar members of a band value that are of different parts."""
    a = members.select("band", F.col("content").alias("a"), F.col("shingles").alias("x"), F.col("part").alias("p"))
    b = members.select("band", F.col("content").alias("b"), F.col("shingles").alias("y"), F.col("part").alias("q"))
    pairs = a.join(b, "band").where((F.col("p") != F.col("q")) & (F.col("a") < F.col("b")))
    return pairs.where(_similar(F.col("x"), F.col("y"))).select("a", "b")


def _shared(places: DataFrame) -> DataFrame:
    """The ``places`` whose ``group`` stands in several documents, with ``one``, the first of them.

    They are made and shuffled once: most groups stand in one place, so counting them first would shuffle as many rows.
    """
    group = Window.partitionBy("group")
    one = F.min(F.struct(*[name for name in places.columns if name != "group"])).over(group)
    placed = places.withColumns({"one": one, "last": F.max("doc").over(group)})
    return _written(placed.where(F.col("one.doc") < F.col("last")).drop("last"), "shared_places")


def _shared_pieces(pieces: DataFrame) -> DataFrame:
    """The shared ones of ``pieces``; as all have PIECE words, their ends are neither shuffled nor written."""
    shared = _shared(pieces.select("doc", "version", "start", F.col("content").alias("group")))
    return shared.withColumns({"end": F.col("start") + PIECE, "one": F.col("one").withField("end", F.col("one.start") + PIECE)})


def _line_schema(whole: DataFrame) -> str:
    return f"doc {dict(whole.dtypes)['doc']}, version long, start int, end int, content long, bands array<long>, shingles array<int>"


def _with_versions(texts: DataFrame) -> DataFrame:
    """``texts`` with ``version``, which tells different texts of one ``doc`` apart.

    It is a hash of the text only where it has to be, as every place carries it and hashes don't compress; else it is 0.
    """
    version = F.xxhash64("text")
    several = texts.groupBy("doc").agg(F.min(version).alias("a"), F.max(version).alias("b")).where("a < b").select("doc", F.lit(True).alias("several"))
    several = _written(several, "repeated_keys")
    if several.count() > BROADCAST_ROWS:
        return texts.select("doc", version.alias("version"), "text")
    marked = texts.join(F.broadcast(several), "doc", "left")
    return marked.select("doc", F.when(F.col("several"), version).otherwise(F.lit(0)).alias("version"), "text")


def _ends(pieces: DataFrame) -> DataFrame:
    """Groups of shared pieces beside which some document stops following the first one."""
    order = Window.partitionBy("doc", "version").orderBy("start")
    ahead = F.struct("one.doc", "one.version", (F.col("start") - F.col("one.start")).alias("by"))
    placed = pieces.withColumn("ahead", ahead)
    for name, step in ("before", F.lag), ("after", F.lead):
        follows = (step("ahead").over(order) == F.col("ahead")) & (F.abs(step("start").over(order) - F.col("start")) <= ROW)
        placed = placed.withColumn(name, F.coalesce(follows, F.lit(False)))
    return placed.where("not (before and after)").select("group").distinct()


def shared_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that stands in several documents: ``key``, start and end in words, first and removed.

    ``first`` is the least key among the documents that share it; ``removed`` says that a copy stands before this one, by
    key and then by place, so dropping the removed words leaves one copy. Null texts, texts of under PIECE words and
    documents without a key have no passages; rows that repeat a key count as one document.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kind = dict(documents.dtypes)[key]
    schema = f"doc {kind}, version long, start int, content long"
    whole = _with_versions(
        documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    )
    pieces = _shared_pieces(whole.mapInArrow(_pieces, schema))
    place = ["doc", "version", "start", "end"]
    lines = _written(whole.mapInArrow(_paragraphs, _line_schema(whole)).drop("shingles"), "paragraphs")
    similar = components(links(_compared(whole, lines)))
    named = lines.select(*place, "content").join(similar, F.col("content") == F.col("node"), "left")
    paragraphs = _shared(named.select(*place, F.coalesce("component", "content").alias("group")))
    near = pieces.join(_ends(pieces), "group").groupBy("doc", "version").agg(F.collect_set("start").alias("near"))
    around = whole.join(_small(_written(near, "passage_ends")), ["doc", "version"]).select("doc", "version", "text", "near")
    edges = _shared_pieces(around.mapInArrow(_around, schema))
    found = pieces.unionByName(paragraphs).unionByName(edges)
    later = (F.col("doc") > F.col("one.doc")) | (F.col("version") != F.col("one.version")) | (F.col("start") >= F.col("one.end"))
    return _joined(found.select(*place, F.col("one.doc").alias("first"), later.alias("removed"))).select(
        F.col("doc").alias(key), "start", "end", "first", "removed"
    )


def _joined(places: DataFrame) -> DataFrame:
    """``places`` with those that overlap or touch made one, if they have the same first document."""
    same = ["doc", "version", "first", "removed"]
    order = Window.partitionBy(*same).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = places.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*same, "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
