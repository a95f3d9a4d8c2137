"""Encoding, token files and counts against the tokenizer libraries. All texts are made up."""

import random
from array import array

import pyarrow
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vltava.llm import bpe, token_counts, token_files
from vltava.llm.merges import CHUNKS, PIECES, read_ranks, tokenizer_file

PARTS = [*"ab etinorsthéßñ中文😀 \n\t\r\x0b\x1c\x85　'`.,!?0123٣-_=<|>", "  ", "'re", "'ll", "<|endoftext|>", "the ", "ing "]
TEXTS = [None, "", " ", "a", "a" * 3000, "hello  world\n\n don't", "😀" * 40, "x<|endoftext|> y  <|endoftext|>", "same", "same"]


def random_texts(n):
    draw = random.Random(7)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def test_transducer_encodes_as_the_library(ranks):
    with open(ranks, "rb") as file:
        ids = read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ids, special_tokens={})
    encoder = bpe.Encoder(ids)
    for text in [*random_texts(3000), *(t or "" for t in TEXTS), "ab" * 5000]:
        assert array("I", encoder.encode(text)).tolist() == library.encode_ordinary(text), text


def test_streaming_decode_waits_for_whole_characters():
    halves = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"}
    assert list(bpe.decode_stream([2, 0, 1], halves, step=1)) == ["x", "", "é", ""]
    assert "".join(bpe.decode_stream([0], halves)) == "�"


def test_encode_and_decode_columns(spark, ranks):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    ids = rows.withColumn("ids", bpe.encode(spark, F.col("text"), ranks))
    back = ids.withColumn("back", bpe.decode(spark, F.col("ids"), ranks)).orderBy("id").collect()
    assert [r.back for r in back] == [t or "" for t in TEXTS]
    assert rows.limit(0).select(bpe.encode(spark, F.col("text"), ranks)).count() == 0


def test_counts_and_budgets_as_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, "rb") as file:
        counter = token_counts.Counter(file.read())

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for number, text in enumerate([*random_texts(1500), *(t or "" for t in TEXTS)]):
        assert counter.count(text) == count(text), text
        if "<|endoftext|>" not in text:
            assert count(text[: counter.fits(text, number % 9)]) <= number % 9


def test_counts_at_every_prefix(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, "rb") as file:
        counter = token_counts.Counter(file.read())
    for word in ("internationalisation", "don't've", "'re", "ñandúes", "a1b22!!"):
        assert list(counter[word]) == [len(library.encode(word[:i], add_special_tokens=False).ids) for i in range(1, len(word) + 1)]


def test_token_files_round_trip(spark, vocabulary, tmp_path):
    texts = [*TEXTS, *random_texts(300), "long " * 200_000]
    rows = spark.createDataFrame([(3 * i if i else None, t) for i, t in enumerate(texts)], "id long, text string").repartition(5)
    files = token_files.write_token_files(rows, "id", "text", f"file://{tmp_path}/t", vocabulary, end_id=2)
    found = sorted(token_files.read_token_files(files, f"file://{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.key for r in found] == [3 * i if i else None for i in range(len(texts))]
    library, start = Tokenizer.from_file(vocabulary), 0
    for row, text in zip(found, texts, strict=True):
        ids = array("I", bytes(row.ids)).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2] and row.start == start
        start += len(ids)
    some = token_files.read_token_files(files, f"file://{tmp_path}/t", keys={30, 60}).collect()
    assert sorted(r.key for r in some) == [30, 60]


def test_damaged_frames_are_noticed(spark, vocabulary, tmp_path):
    rows = spark.createDataFrame([(1, "some text")], "id long, text string")
    path = token_files.write_token_files(rows, "id", "text", f"file://{tmp_path}/t", vocabulary).first().path
    with open(path, "r+b") as file:
        file.seek(6)
        file.write(b"\xff")
    with pyarrow.OSFile(path) as file, pytest.raises(ValueError, match="damaged"):
        list(token_files.read_frames(file))


def test_round_trip_in_one_pass(spark, ranks):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    both = rows.select("id", bpe.encode(spark, F.col("text"), ranks).alias("ids"), bpe.round_trip(spark, F.col("text"), ranks).alias("both"))
    found = both.orderBy("id").collect()
    assert [(r.both.ids, r.both.text) for r in found] == [(r.ids, t or "") for r, t in zip(found, TEXTS, strict=True)]
    assert rows.limit(0).select(bpe.round_trip(spark, F.col("text"), ranks)).count() == 0


def test_encoder_forgets_chunks_beyond_its_room(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2000)
    with open(ranks, "rb") as file:
        ids = read_ranks(file.read())
    small, sizes = bpe.Encoder(ids), []
    texts = random_texts(200)
    whole = bpe.Encoder(ids)
    whole.room = 1 << 30
    for text in texts:
        assert small.encode(text) == whole.encode(text)
        sizes.append(len(small))
    assert max(sizes) < 60 < len(whole)


def test_words_are_encoded_once_whatever_follows_them(vocabulary):
    with open(vocabulary, "rb") as file:
        encoder = token_files.LibraryEncoder(file.read())
    for text in ("one été###", "one été.", "one\nété $$$", "one été, don't"):
        assert array("I", encoder.encode(text)).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("one" in chunk for chunk in encoder) == 1 and sum("été" in chunk for chunk in encoder) == 2


def test_chunks_end_where_pieces_end():
    for text in random_texts(3000):
        chunks = CHUNKS.findall(text)
        assert "".join(chunks) == text
        assert [piece for chunk in chunks for piece in PIECES.findall(chunk)] == PIECES.findall(text)


def test_ids_are_returned_in_slices(monkeypatch):
    monkeypatch.setattr(bpe, "RETURNED_BYTES", 10)
    batches = [pyarrow.array(["a" * 4] * 7), pyarrow.array([], pyarrow.string()), pyarrow.array(["b" * 30, "", "c"])]
    slices = [part.to_pylist() for part in bpe._slices(iter(batches))]
    assert [len(part) for part in slices] == [3, 3, 1, 1, 2]
    assert sum(slices, []) == [text for batch in batches for text in batch.to_pylist()]
