"""Byte-level BPE encoding and decoding.

The merges are compiled into a finite-state transducer. Its states are made when a text first needs them (lazy
determinisation) and say which tokens may end at a byte; a token is put out once every encoding that is still open
agrees on it, which takes a bounded lookahead. Decoding goes token by token
through an incremental UTF-8 decoder, so a character that two tokens share is put out once it is whole.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vltava.llm.merges import CHUNKS, PIECES, Merges, read_ranks
from vltava.session import ship_package

REMEMBERED_BYTES = 64 << 20  # for the ids of chunks, in each Python worker
ENTRY_BYTES = 200  # what an entry takes beside its characters and ids
RETURNED_BYTES = 4 << 20  # of texts whose results are returned together


class Transducer:
    """Encodes one piece at a time, from left to right, and puts tokens out at most ``window`` bytes late."""

    def __init__(self, ids: dict[bytes, int]):
        self.ids = ids
        self.merges = Merges(ids)
        self.follows = self.merges.follows
        self.window = 4 * self.merges.longest

    def _last(self, ending: list[list[bytes]], last: list[bytes | None], end: int) -> bytes:
        """The last token of the encoding of the bytes before ``end``: the one that may follow what precedes it."""
        for token in ending[end]:
            start = end - len(token)
            before = last[start]
            if before is None:
                before = self._last(ending, last, start)
            if not before or self.follows(before, token):
                last[end] = token
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def _decided(self, ending: list[list[bytes]], last: list[bytes | None], end: int) -> int:
        """Up to where the tokens are fixed: every place where an open token may have begun agrees on them."""
        places = set(range(max(0, end - self.merges.longest), end + 1))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - len(last[place] or self._last(ending, last, place)))
        return places.pop()

    def _tokens(self, ending: list[list[bytes]], last: list[bytes | None], end: int) -> list[int]:
        tokens = []
        while end:
            token = last[end] or self._last(ending, last, end)
            tokens.append(self.ids[token])
            end -= len(token)
        return tokens[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        out: list[int] = []
        last: list[bytes | None] = [b""]
        ending, state = [[]], 0
        for at in range(0, len(piece), self.window):
            state, found = self.merges.endings(piece[at : at + self.window], state)
            ending += found
            last += [None] * len(found)
            end = len(ending) - 1
            decided = self._decided(ending, last, end) if at + self.window < len(piece) else end
            out += self._tokens(ending, last, decided)
            # Places from which a token may still be open keep what was found for them.
            ending, last = ending[decided:], last[decided:]
        return out


class Encoder(dict):
    """Encodes texts; remembers the ids of words and other chunks, most of which come again and again."""

    def __init__(self, ids: dict[bytes, int]):
        self.transducer = Transducer(ids)
        self.room = REMEMBERED_BYTES

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I")
        for piece in PIECES.findall(chunk):
            ids.extend(self.transducer.encode(piece.encode()))
        found = ids.tobytes()
        if len(chunk) < 64:
            self[chunk] = found
            self.room -= ENTRY_BYTES + len(chunk) + len(found)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.room < 0:
            self.clear()
            self.room = REMEMBERED_BYTES
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(read_ranks(ranks))


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(ranks).items()}


def decode_stream(ids: Iterable[int], token_bytes: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """Text for ids as they arrive: every ``step`` tokens, the characters that are whole by then.

    Bytes that are not UTF-8 become U+FFFD, also those of a character that is still open at the end.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, step):
        yield decoder.decode(b"".join(map(token_bytes.__getitem__, some)))
    yield decoder.decode(b"", True)


def _text(ids: bytes, token_bytes: dict[int, bytes]) -> str:
    return "".join(decode_stream(array("I", ids), token_bytes))


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in slices of some megabytes, so that a worker never holds the ids of a whole batch."""
    for texts in batches:
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += text.as_buffer().size
            if size >= RETURNED_BYTES or end == len(texts):
                yield texts.slice(start, end - start)
                start, size = end, 0


def _vocabulary(spark: SparkSession, path: str):
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of a text column as binary: little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file that the driver can read; its content, a few megabytes at most, is broadcast.
    Null and empty texts have no tokens. Strings that look like special tokens are ordinary text.
    """
    ranks = _vocabulary(spark, ranks_path)

    @F.arrow_udf("binary")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for texts in _slices(batches):
            yield pa.array((encoder.encode(text.as_py()) for text in texts), pa.binary())

    return ids_of(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The text of token ids as ``encode`` gives them; null ids give an empty text."""
    ranks = _vocabulary(spark, ranks_path)

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        token_bytes = _token_bytes(ranks.value)
        return pa.array((_text(row.as_py(), token_bytes) for row in rows), pa.string())

    return text_of(F.coalesce(ids, F.lit(b"")))


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """A struct of ``ids`` as ``encode`` gives them and ``text`` as ``decode`` makes it of these ids.

    One Python worker for each core does both, where a decoding of encoded rows would take two.
    """
    ranks = _vocabulary(spark, ranks_path)

    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, token_bytes = _encoder(ranks.value), _token_bytes(ranks.value)
        for texts in _slices(batches):
            ids = pa.array((encoder.encode(text.as_py()) for text in texts), pa.binary())
            decoded = pa.array((_text(row.as_py(), token_bytes) for row in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    return both(F.coalesce(text, F.lit("")))
