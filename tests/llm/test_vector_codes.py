"""Vector codes against a plain version that compares every part with every entry each time. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from vltava.llm.vector_codes import vector_codes

SCHEMA = "id long, vector array<float>, label string, codes string"


def plain(rows, parts, entries, rounds):
    """Codes and errors by id, and the codebooks, with Python integers only."""
    kept = [(key, [math.floor(x * 256) for x in v]) for key, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(kept[0][1]) // parts
    cut = [(key, [v[i * width : (i + 1) * width] for i in range(parts)]) for key, v in kept if len(v) == width * parts]
    books = [[v[part] for _, v in cut[:entries]] for part in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [[min((apart(v[p], entry), i) for i, entry in enumerate(books[p])) for p in range(parts)] for _, v in cut]
    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                own = [v[p] for (_, v), c in zip(cut, chosen, strict=True) if c[p][1] == i]
                books[p][i] = [sum(column) // len(own) for column in zip(*own, strict=True)] if own else books[p][i]
    found = sorted(
        ((key is None, key or 0), bytes(i for _, i in c), sum(d for d, _ in c)) for (key, _), c in zip(cut, assign(), strict=True)
    )
    return found, books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_equals_full_comparison(spark, rounds):
    draw = random.Random(rounds)
    vectors = [[draw.choice([-0.5, -0.001, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(12)] for _ in range(150)]
    vectors += vectors[:20] + [vectors[0]] * 30  # repeated vectors: equal entries, where the lower index must win
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 8, [1.0] * 5]
    rows = [(i, [float(np.float32(x)) for x in v], "x", "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[3], None, None), rows[5], rows[5]]
    rows = [(key, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for key, v, *rest in rows]
    draw.shuffle(rows)
    got, codebooks = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "vector", 4, 16, rounds)
    assert got.columns == ["id", "label", "codes", "coded"]
    found, books = plain(rows, 4, 16, rounds)
    assert sorted(((r.id is None, r.id or 0), bytes(r.coded.codes), r.coded.error) for r in got.collect()) == found
    assert codebooks.transpose(1, 0, 2).tolist() == books


def test_empty_table_and_taken_name(spark):
    none = spark.createDataFrame([], SCHEMA)
    rows, codebooks = vector_codes(none, "id", "vector")
    assert rows.collect() == [] and codebooks.size == 0
    with pytest.raises(ValueError, match="codes"):
        vector_codes(none, "id", "vector", into="codes")
