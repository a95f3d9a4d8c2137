"""Token files: the ids of documents in independently compressed frames, with a table to find them by.

A file is a row of zstandard frames, each with the ids of one or more whole documents as little-endian unsigned
32-bit integers. The last frame is a skippable one with the seek table: for each document its key, its number of
tokens, its place in its frame, and the offset, size and crc32 of that frame. The file ends with the table's
size, so a reader fetches the table first and then only the frames it needs. Any zstandard tool can unpack a file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.llm.merges import CHUNKS
from vltava.session import ship_package

FRAME_BYTES = 1 << 18
SKIPPABLE = 0x184D2A5E
MAX_CHUNKS = 1_000_000
FILE_SCHEMA = "part int, path string, n_documents long, n_tokens long"


class LibraryEncoder(dict):
    """Encodes texts with the tokenizers library, each distinct word or other chunk once."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self._ids(chunk)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MAX_CHUNKS:
            self.clear()
        # A special token ends the text before it, so texts that hold one are not cut.
        if any(special in text for special in self.special):
            return self._ids(text)
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


@lru_cache(maxsize=1)
def _library_encoder(vocabulary: bytes) -> LibraryEncoder:
    return LibraryEncoder(vocabulary)


class _FrameWriter:
    def __init__(self, sink, key_type: pa.DataType):
        self.sink, self.key_type = sink, key_type
        self.at = self.size = self.n_documents = self.n_tokens = 0
        self.frame: list[bytes] = []
        self.keys: list = []
        self.table: list[pa.Table] = []

    def add(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.frame.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.frame:
            return
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.frame))
        self.sink.write(packed)
        sizes = [len(ids) // 4 for ids in self.frame]
        n = len(sizes)
        columns = {
            "key": pa.array(self.keys, self.key_type),
            "n_tokens": pa.array(sizes, pa.int64()),
            "place": pa.array([0, *accumulate(sizes[:-1])], pa.int64()),
            "offset": pa.array([self.at] * n, pa.int64()),
            "size": pa.array([len(packed)] * n, pa.int64()),
            "crc32": pa.array([zlib.crc32(packed)] * n, pa.int64()),
        }
        self.table.append(pa.table(columns))
        self.at += len(packed)
        self.n_documents += n
        self.n_tokens += sum(sizes)
        self.frame, self.keys, self.size = [], [], 0

    def close(self) -> None:
        self.flush()
        table = pa.concat_tables(self.table).combine_chunks()
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        content = buffer.getvalue().to_pybytes()
        self.sink.write(struct.pack("<II", SKIPPABLE, len(content) + 4) + content + struct.pack("<I", len(content)))


def write_token_files(
    documents: DataFrame, key: str, text: str, folder: str, vocabulary_path: str, end_id: int | None = None
) -> DataFrame:
    """Encode ``text`` and write the ids in ascending order of ``key``; returns one row for each file, in order.

    ``folder`` must be reachable from all executors. ``end_id`` is appended to each document. Null texts are empty
    ones; null keys come first; equal keys are ordered by text. Each attempt of a task writes its own file and only
    files of finished attempts are returned, so a lost executor leaves at most an unlisted file behind.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, sink = _library_encoder(vocabulary.value), None, None
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/part-{part:05d}-{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(path, compression=None)
                writer = _FrameWriter(sink, batch.schema.field(0).type)
            for k, value in zip(*batch.columns, strict=True):
                writer.add(k.as_py(), encoder.encode(value.as_py()) + end)
        if writer is not None:
            writer.close()
            sink.close()
            row = {"part": [part], "path": [path], "n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

    rows = (
        documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(write, FILE_SCHEMA)
        .collect()
    )
    return spark.createDataFrame(sorted(rows), FILE_SCHEMA).coalesce(1)


def read_frames(source, keys: set | None = None) -> Iterator[tuple[object, int, bytes]]:
    """(key, tokens before it in the file, ids) of the documents of an open token file, or of those in ``keys``."""
    size = source.size()
    source.seek(size - 4)
    (length,) = struct.unpack("<I", source.read(4))
    source.seek(size - 4 - length)
    table = pa.ipc.open_stream(source.read(length)).read_all()
    before, offset, frame = 0, None, b""
    for batch in table.to_batches(max_chunksize=4096):
        for row in batch.to_pylist():
            if keys is None or row["key"] in keys:
                if row["offset"] != offset:
                    source.seek(offset := row["offset"])
                    packed = source.read(row["size"])
                    if zlib.crc32(packed) != row["crc32"]:
                        raise ValueError(f"frame at {offset} is damaged")
                    frame = zstandard.ZstdDecompressor().decompress(packed)
                yield row["key"], before, frame[4 * row["place"] : 4 * (row["place"] + row["n_tokens"])]
            before += row["n_tokens"]


def read_token_files(files: DataFrame, folder: str, key_type: str = "long", keys: set | None = None) -> DataFrame:
    """Read files listed by ``write_token_files``: key, start (tokens of all documents before it) and ids as binary.

    ``keys`` limits the result to a small set of documents; only their frames are fetched and unpacked.
    The list has one row for each file, so the running total of their sizes is made on the driver.
    """
    spark = files.sparkSession
    listed = sorted(files.collect())
    starts = accumulate((row.n_tokens for row in listed), initial=0)
    places = [(row.path, start) for row, start in zip(listed, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found: list[tuple] = []
                held = 0
                with store.open_input_file(path) as source:
                    for key, before, ids in read_frames(source, keys):
                        found.append((key, start + before, ids))
                        held += len(ids)
                        if held > 1 << 23:
                            yield _rows(found)
                            found, held = [], 0
                if found:
                    yield _rows(found)

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in zip(*found, strict=True)], names=["key", "start", "ids"])

    return (
        spark.createDataFrame(places, "path string, start long")
        .repartition(max(1, len(places)))
        .mapInArrow(read, f"key {key_type}, start long, ids binary")
    )
