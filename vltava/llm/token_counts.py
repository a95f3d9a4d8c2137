"""Exact token counts of texts and of all their beginnings, without encoding a text again for each.

For every place in a piece the last token of the encoding of what stands before it is found once; the count there
is one more than the count where that token begins. So one pass gives the count at every prefix, and questions
such as "how much of this text fits 1024 tokens" are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vltava.llm.merges import CHUNK_START, PIECES, Merges, read_json_vocabulary
from vltava.session import ship_package

MAX_CHUNKS = 300_000


def piece_counts(piece: bytes, merges: Merges) -> list[int]:
    """The number of tokens of ``piece[:i]`` for each i from 0 to its length."""
    counts, last, follows = [0], [b""], merges.follows
    for end, tokens in enumerate(merges.endings(piece)[1], 1):
        for token in tokens:
            start = end - len(token)
            if not start or follows(last[start], token):
                last.append(token)
                counts.append(counts[start] + 1)
                break
    return counts


class Counter(dict):
    """Counts tokens; remembers the counts at each prefix of the chunks between spaces."""

    def __init__(self, vocabulary: bytes):
        order, special = read_json_vocabulary(vocabulary)
        self.merges = Merges(order)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        """Counts after each character of ``chunk``; the last is that of the whole."""
        counts: list[int] = []
        for piece in PIECES.findall(chunk):
            before = counts[-1] if counts else 0
            inner = piece_counts(piece.encode(), self.merges)
            if piece.isascii():
                found = inner[1:]
            else:
                at, found = 0, []
                for character in piece:
                    at += len(character.encode())
                    found.append(inner[at])
            if piece in ("'re", "'ve", "'ll"):  # its first two characters alone are two pieces
                found[1] = 2
            counts += [before + count for count in found]
        self[chunk] = row = tuple(counts)
        return row

    def chunks(self, text: str) -> Iterator[tuple[str, tuple[int, ...] | None]]:
        """The chunks of ``text`` with their counts; None stands for the counts of a special token."""
        if len(self) > MAX_CHUNKS:
            self.clear()
        at = 0
        for match in self.special.finditer(text):
            yield from ((chunk, self[chunk]) for chunk in CHUNK_START.split(text[at : match.start()]) if chunk)
            yield match[0], None
            at = match.end()
        yield from ((chunk, self[chunk]) for chunk in CHUNK_START.split(text[at:]) if chunk)

    def count(self, text: str) -> int:
        if self.special.search(text):
            return sum(counts[-1] if counts else 1 for _, counts in self.chunks(text))
        if len(self) > MAX_CHUNKS:
            self.clear()
        return sum([counts[-1] for counts in map(self.__getitem__, CHUNK_START.split(text)) if counts])

    def fits(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of ``text`` of at most ``budget`` tokens that ends in or after a chunk."""
        used = length = 0
        for chunk, counts in self.chunks(text):
            total = counts[-1] if counts else 1
            if used + total > budget:
                inner = [i for i, count in enumerate(counts or (), 1) if used + count <= budget]
                return length + (inner[-1] if inner else 0)
            used += total
            length += len(chunk)
        return length


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> Counter:
    return Counter(vocabulary)


def token_counts(spark: SparkSession, text: Column, vocabulary_path: str, budget: int) -> Column:
    """A struct for each text: n_tokens, and fitting_chars, the length of the longest prefix within ``budget``.

    Strings of special tokens inside a text count as that one token. Null and empty texts have no tokens.
    ``vocabulary_path`` is a JSON vocabulary that the driver can read; it is broadcast.
    """
    ship_package(spark)
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("n_tokens long, fitting_chars long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary.value)
        rows = []
        for value in texts:
            one = value.as_py()
            n = counter.count(one)
            rows.append((n, len(one) if n <= budget else counter.fits(one, budget)))
        numbers = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 2
        return pa.StructArray.from_arrays(numbers, ["n_tokens", "fitting_chars"])

    return counted(F.coalesce(text, F.lit("")))
