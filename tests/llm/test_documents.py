"""The corpus operators against brute force over small rows. All texts are made up."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from vltava.llm import components, decontamination, language, passages, personal_data, quality, sharding, simhash
from vltava.session import work_dir

ODD = [None, "", " \n ", "one", "a b a b a b a b", "x\nx\n\nx", "Ünï cödé 中文 #*$"]


def made_up_words(draw, n):
    return " ".join("".join(draw.choice(["ba", "do", "ki", "ru", "se", "ta"]) for _ in range(4)) for _ in range(n))


def frame(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string")


def test_quality_counts_and_verdict(spark):
    draw = random.Random(1)
    texts = [*ODD, made_up_words(draw, 80), made_up_words(draw, 30) + " !\n" + made_up_words(draw, 60).upper(), "a b c " * 60]
    got = quality.quality(frame(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
    assert [row.kept for row in got] == [False] * 7 + [True, False, False]


def test_rule_order_does_not_change_the_verdict(spark):
    rows = frame(spark, ODD * 3).withColumn("n_words", F.lit(5))
    one = rows.select("doc_id", quality.passes(rows, "text", "n_words").alias("ok")).collect()
    turned = dict(reversed(quality.RULES.items()))
    assert one == rows.select("doc_id", quality.passes(rows, "text", "n_words", turned).alias("ok")).collect()


def test_contamination_is_every_shared_window(spark):
    draw = random.Random(2)
    items = [made_up_words(draw, 40), made_up_words(draw, 13), made_up_words(draw, 5), None, "?!", made_up_words(draw, 40)]
    first, short = items[0].split(), items[2]
    texts = [*ODD, " ".join(first[5:18]), " ".join(first[5:17]), f"{made_up_words(draw, 60)} {short.upper()}. {short}", items[1] * 2]
    texts += [" ".join([*first[:20], "x", *first[20:]]), made_up_words(draw, 900) + " " + items[1], items[0], items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contamination(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for row, text in zip(got, texts, strict=True):
        words, hit, found = cut(text), set(), set()
        for number, item in enumerate(map(cut, items)):
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            places = {i + k for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows for k in range(size)}
            hit |= places
            found |= {str(number)} if places else set()
        assert tuple(row.overlap) == (len(words), len(hit), sorted(found))


def test_close_words_share_a_codeword():
    words = np.random.default_rng(3).integers(0, 1 << 23, 500)
    for a, b in ((0, 22), (5, 5), (3, 11)):
        other = words ^ (1 << a | 1 << b)
        rows = zip(simhash.codeword_indexes(words), simhash.codeword_indexes(other), strict=True)
        assert all(set(x) & set(y) for x, y in rows)


@pytest.mark.parametrize("paired", [500, 0])
def test_fingerprint_links_connect_what_brute_force_links(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    draw = random.Random(4)
    bits = {draw.getrandbits(63) for _ in range(60)}
    for one in list(bits):
        for _ in range(draw.randint(0, 4)):
            one ^= 1 << draw.randrange(63) | 1 << draw.randrange(63)
            bits.add(one)
    distinct = spark.createDataFrame([(b,) for b in bits], "bits long")
    got = {r.node: r.component for r in components.components(simhash.links(distinct)).collect()}
    group = {b: b for b in bits}
    for _ in bits:
        group = {a: min(group[b] for b in bits if (a ^ b).bit_count() <= 2) for a in bits}
    assert {b: got.get(b, b) for b in bits} == group


def test_near_duplicates_keep_one_of_each_group(spark):
    draw = random.Random(5)
    long = made_up_words(draw, 300)
    texts = [*ODD, long, long, long.upper(), made_up_words(draw, 300)]
    docs = frame(spark, texts).union(spark.createDataFrame([(7, long, "clash"), (None, made_up_words(draw, 50), "x")], frame(spark, []).schema))
    kept = simhash.without_near_duplicates(docs).select("doc_id").collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(7) == 1 and ids.count(None) == 1 and {0, 7, 10} <= set(ids) and not {1, 2, 8, 9} & set(ids)


def test_near_duplicates_are_dropped_by_document_and_not_by_key(spark):
    draw = random.Random(12)
    copied, *others = (made_up_words(draw, 60) for _ in range(6))
    rows = [(1, copied), (None, copied), (None, others[0]), (None, others[1]), (5, others[2]), (5, others[3]), (5, copied), (6, others[4]), (6, others[4])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, copied), *rows[2:6], rows[7]])


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 50)], "x long, y long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {60: 50}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    sounds = {"xx": ["ba", "do", "ki"], "yy": ["ött", "ül", "äs"], "zz": ["pra", "chi", "sto"]}
    make = lambda lang: " ".join("".join(draw.choice(sounds[lang]) for _ in range(3)) for _ in range(30))
    learned = spark.createDataFrame([(make(lang), lang) for lang in sounds for _ in range(40)] + [(None, "xx"), ("123", "yy")], "text string, lang string")
    model = language.train(learned)
    held = [(lang, make(lang)) for lang in sounds for _ in range(20)] + [("und", None), ("und", "12 !"), ("und", "")]
    rows = spark.createDataFrame(held, "lang string, text string")
    got = rows.select("lang", language.predict(spark, model, F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in got)
    none = language.train(learned.where("lang is null"))
    assert rows.select(language.predict(spark, none, F.col("text"))["lang"]).distinct().collect() == [("und",)]


def test_long_texts_are_coded_in_parts(spark, monkeypatch):
    texts = ["abba é " * 30, "", "ö", "ab" * 500, "b"]
    model = language.train(spark.createDataFrame([("abba é ab", "xx"), ("ö bab", "yy")], "text string, lang string"))
    whole = model.code_lengths(texts)
    assert np.allclose([whole[i] for i in range(5)], [model.code_lengths([text])[0] for text in texts])
    for size in (1, 7, 100):
        monkeypatch.setattr(language, "SLICE_BYTES", size)
        assert np.allclose(model.code_lengths(texts), whole, rtol=1e-5)
    assert model.code_lengths([]).shape == (0, 2)


def test_copies_of_a_text_teach_a_language_once(spark):
    texts = ["ab", "cd", "ef", "gh"]
    rows = lambda copies: spark.createDataFrame([(text, "xx") for text in texts for _ in range(copies)], "text string, lang string")
    once, often = (language.train(rows(copies), per_language=4) for copies in (1, 9))
    assert np.array_equal(once.child, often.child) and np.array_equal(once.bits, often.bits)


def test_only_places_of_the_patterns_make_rows(spark, monkeypatch):
    texts = frame(spark, ["Call me now, call ME", "call me", "me call", "", None]).select("text")
    patterns = spark.createDataFrame([("call", "me"), ("not", "there")], "a string, b string").select(F.xxhash64("a", "b").alias("pattern"))
    few = [row.pattern for row in patterns.collect()]
    found = texts.select(F.size(personal_data._contexts(F.coalesce("text", F.lit("")), few)).alias("n"))
    assert [row.n for row in found.collect()] == [2, 1, 0, 0, 0]
    listed = personal_data._seen(texts, patterns).collect()
    monkeypatch.setattr(personal_data, "LISTED_PATTERNS", 0)
    assert listed == personal_data._seen(texts, patterns).collect() and [row.seen for row in listed] == [3]


def test_personal_data_by_form_and_by_context(spark):
    # Made-up contact lines; the last number has no known form and is only found by the words before it.
    lines = [f"ring 24h hotline +1 (555) 010-{1000 + i}" for i in range(6)] + ["ring 24h hotline 5550107777"]
    texts = ["mail a@b.com_x@y.org é 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111-1111 1111, 4111111111111112", None, "", "9" * 50_000, *lines]
    got = personal_data.personal_data(frame(spark, texts)).withColumn("hidden", personal_data.masked(F.col("text"), F.col("personal.spans"))).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in row.personal.spans] for row in got]
    assert spans[:5] == [[("email", 5, 12), ("email", 12, 20), ("ip", 23, 30), ("ip", 31, 38)], [("card", 5, 24)], [], [], []]
    assert spans[-1] == [("phone", 17, 27)] and not got[-1].personal.known
    assert got[0].hidden == "mail [email][email] é [ip].[ip] 999.1.1.1" and got[-1].hidden == "ring 24h hotline [phone]"


def test_shards_move_rows_only_to_the_new_one(spark):
    rows = spark.range(4000).select(F.when(F.col("id") > 3, F.col("id")).alias("k"), "id")
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    placed = rows.select("id", sharding.rendezvous_shard(F.col("k"), weights).alias("a"), sharding.rendezvous_shard(F.col("k"), weights | {3: 1.0}).alias("b"))
    got = placed.collect()
    assert all(r.b in (r.a, 3) for r in got)
    sizes = Counter(r.a for r in got)
    assert 0.4 < sizes[2] / len(got) < 0.6 and len(sizes) == 3


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 50)
    rows = spark.range(500).select((F.col("id") % 3).alias("shard"), (F.col("id") % 100).alias("k"))
    got = sharding.number_in_shard(rows, "shard", "k").collect()
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


@pytest.mark.parametrize("paired", [64, 0])
def test_passages_of_over_fifty_words_are_found(spark, monkeypatch, paired):
    monkeypatch.setattr(passages, "PAIRED", paired)
    draw = random.Random(8)
    shared = made_up_words(draw, 51)
    texts = [*ODD, *(f"{made_up_words(draw, draw.randint(0, 90))} {shared} {made_up_words(draw, 70)}" for _ in range(6)), made_up_words(draw, 400)]
    got = passages.shared_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(7, 13)) and {r["first"] for r in got} == {7}
    assert {r.doc_id for r in got if r.removed} == set(range(8, 13))


@pytest.mark.parametrize("paired", [64, 0])
def test_similar_paragraphs_are_linked(spark, monkeypatch, paired):
    monkeypatch.setattr(passages, "PAIRED", paired)
    same = list(range(11))
    rows = [(1, [5], [*same, 20]), (2, [5], [*same, 30]), (3, [5], [*range(9), 40, 41, 42]), (4, [6], [*same, 50])]
    cut = spark.createDataFrame(rows, "content long, bands array<long>, shingles array<int>")
    assert [tuple(r) for r in passages.links(cut).distinct().collect()] == [(1, 2)]


def test_places_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = [(1, 7, 0, 16, 5), (1, 7, 9, 25, 6), (2, 8, 3, 19, 5), (3, 9, 0, 16, 4), (3, 9, 40, 56, 4)]
    places = spark.createDataFrame(rows, "doc long, version long, start int, end int, group long")
    got = passages._shared(places.mapInArrow(counted, places.schema)).orderBy("doc").collect()
    assert [(r.doc, r.start, tuple(r.one)) for r in got] == [(1, 0, (1, 7, 0, 16)), (2, 3, (1, 7, 0, 16))]
    assert made.value == len(rows)


def test_shared_passages_are_reported_whole(spark):
    draw = random.Random(9)
    shared = made_up_words(draw, 90)
    part = " ".join(shared.split()[20:])
    before = [draw.randint(1, 90) for _ in range(12)]
    texts = [f"{made_up_words(draw, n)} x{i} {shared if i % 2 else part} y{i} {made_up_words(draw, 70)}" for i, n in enumerate(before)]
    got = {(r.doc_id, r.start, r.end) for r in passages.shared_passages(frame(spark, [*texts, texts[0]])).collect()}
    covered = {i: {w for d, a, b in got if d == i for w in range(a, b)} for i in range(13)}
    for i, n in enumerate(before[1:], 1):
        assert covered[i] == set(range(n + 1, n + 1 + (90 if i % 2 else 70)))
    assert covered[0] == covered[12] == set(range(len(texts[0].split())))


def test_little_is_written_for_texts_that_share_little(spark):
    draw = random.Random(12)
    shared = made_up_words(draw, 60)
    texts = ["\n".join(made_up_words(draw, 60) for _ in range(20)) for _ in range(300)]
    texts[7:9] = [f"{text}\n{shared}" for text in texts[7:9]]
    folder = Path(work_dir(spark).removeprefix("file:"))
    before = {path for path in folder.rglob("*.parquet")}
    got = passages.shared_passages(frame(spark, texts)).collect()
    assert [(r.doc_id, r.start, r.end, r.removed) for r in sorted(got)] == [(7, 1200, 1260, False), (8, 1200, 1260, True)]
    written = sum(path.stat().st_size for path in folder.rglob("*.parquet") if path not in before)
    assert written < sum(map(len, texts)) / 4


def test_different_texts_of_one_key_are_told_apart(spark):
    shared = made_up_words(random.Random(13), 60)
    rows = [(1, f"a\n{shared}"), (1, f"b c\n{shared}"), (2, shared), (3, "d"), (3, "d")]
    texts = spark.createDataFrame(rows, "doc long, text string")
    versions = {(r.doc, r.text): r.version for r in passages._with_versions(texts).collect()}
    assert versions[rows[0]] != versions[rows[1]] and versions[rows[2]] == versions[rows[3]] == 0
    got = passages.shared_passages(texts, "doc").collect()
    assert sorted((r.doc, r.start, r.end) for r in got) == [(1, 1, 61), (1, 2, 62), (2, 0, 60)]


def test_passages_with_a_changed_word_are_found(spark):
    draw = random.Random(10)
    texts = []
    for _ in range(100):
        words = made_up_words(draw, 51).split()
        for middle in (words[25], "changed"):
            words[25] = middle
            texts.append(f"{made_up_words(draw, 40)} {' '.join(words)} {made_up_words(draw, 40)}")
    got = passages.shared_passages(frame(spark, texts)).where("removed").collect()
    assert {r.doc_id for r in got} == set(range(1, 200, 2))


def test_similar_lines_are_found_whole(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(400):
        words = made_up_words(draw, 50).split()
        texts += [" ".join(words), " ".join([*words[:25], "changed", *words[26:]])]
    got = passages.shared_passages(frame(spark, texts)).where("removed and start = 0 and end = 50").collect()
    assert len({r.doc_id for r in got}) >= 394
