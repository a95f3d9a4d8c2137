"""Conversation repair against a search through all edits. All chat turns are made up for these tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from vltava.llm import conversation_repair
from vltava.llm.conversation_repair import cheapest_edits, repair, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """(cost, letters) of every way to edit ``rows`` with up to two insertions in each gap, if the result is legal."""
    gap = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [gap]
    for initial, fault in rows:
        own = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            own += [(extra, "K", initial or "?"), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        steps += [own, gap]
    for path in itertools.product(*steps):
        if LEGAL.fullmatch("".join(roles for _, _, roles in path)):
            yield sum(cost for cost, _, _ in path), "".join(letters for _, letters, _ in path)


def test_cheapest_and_first_of_all_edits():
    assert cheapest_edits([]) == (0, "")
    kinds = list(itertools.product(["u", "a", "s", "t", ""], ["", "truncated"])) + [("u", "blank"), ("s", "duplicate")]
    draw = random.Random(1)
    cases = [[one] for one in kinds] + [list(pair) for pair in itertools.product(kinds, repeat=2)]
    cases += [draw.choices(kinds, k=3) for _ in range(25)]
    for rows in cases:
        assert cheapest_edits(rows) == min(all_edits(rows)), rows


def test_long_conversations_do_not_depend_on_the_block_length(monkeypatch):
    draw = random.Random(2)
    kinds = list(itertools.product("uast", ["", "", "truncated", "blank"]))
    cases = [draw.choices(kinds, k=draw.randint(60, 400)) for _ in range(20)]
    short = [cheapest_edits(rows) for rows in cases]
    monkeypatch.setattr(conversation_repair, "BLOCK", 1000)
    assert short == [cheapest_edits(rows) for rows in cases]
    assert len(repair([("user", f"{i}.") for i in range(100_000)]).audit) >= 100_000


def test_faults_and_repaired_text():
    found = repair([("system", "Be kind."), ("user", "Hi!"), ("user", "Hi!"), ("assistant", "\t"), ("assistant", "Hello"), ("user", "?")])
    assert found[:6] == (1, 1, 1, 2, 4 + 4 + 3 + 3, "KKDDKKI")
    assert found.messages == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello"), ("user", "?"), ("assistant", "")]


def test_rows_to_conversations(spark):
    rows = [
        (1, 5, "assistant", "Fine."), (1, None, "user", "How are you?"), (1, 2, "user", None), (1, 5, None, "x."),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (None, None, None, None), (4, 0, "drop", "drop"),
    ]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "id long, turn long, role string, text string, repair string")
    message = F.when(F.col("role").isNull() | (F.col("role") != "drop"), F.struct("turn", "role", "text"))
    got = {row.id: (row.gaps, *row.repair[:6]) for row in repair_conversations(df, "id", message).collect()}
    assert got[1] == (2, 1, 0, 0, 3, 4 + 4, "KDDK")
    assert got[2] == (0, 0, 1, 0, 1, 4 + 3, "KDI")
    assert got[None] == (0, 1, 0, 0, 0, 4, "D")
    assert got[4] == (0, 0, 0, 0, 0, 0, "")
    assert repair_conversations(df.limit(0), "id", message).count() == 0
