"""Repair the structure of conversations with the cheapest edits, so that user and assistant take turns.

A repaired conversation is empty, or has pairs of a user's and an assistant's message, with a system message before
them or without. Each message is kept (K), given another role (R) or deleted (D), and empty messages may be inserted (I).

The edits are a shortest path whose weights are single whole numbers: the high digits are the cost, and the low
digits hold the letters of the edits, three places for each message, filled up with zeros at the end. So the least
number is the cheapest path and, of several, the one whose letters sort first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.session import ship_package

SPACE = " \t\n\v\f\r"
WORD = re.compile(f"[^{SPACE}]")
KEEP, DELETE, RENAME, INSERT, UNFINISHED = 0, 4, 3, 3, 3
LETTERS = " DIKR"  # digits 0 to 4, which sort as the letters do
DIGIT, PLACES = 3, 3  # bits of a digit; digits of a message: at most two insertions, then its own edit
BLOCK = 64  # messages decided with numbers of one length

#: What may follow the messages so far: nothing yet, only a system message, ending with a user's, whole pairs.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The insertions that end a conversation.
ENDS = {"": 0, "a": 0, "u": 1, "s": 2}
ORDERLY = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}


class Repair(NamedTuple):
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    messages: list[tuple[str, str]]


@lru_cache(maxsize=4096)
def _edits(initial: str, fault: str) -> dict[str, list[tuple[int, int, str]]]:
    """For each state before a message: cost, digits and next state of all ways to treat it.

    More than two insertions before a message would only return to an earlier state.
    """
    ways: dict[str, list[tuple[int, int, str]]] = {}
    for state in NEXT:
        ways[state] = []
        before, letters = {state}, ""
        while len(letters) < PLACES:
            for now in before:
                options = [("D", DELETE, now)]
                if fault not in ("blank", "duplicate"):
                    extra = UNFINISHED if fault == "truncated" else 0
                    options += [("K", KEEP + extra, NEXT[now][initial])] if initial in NEXT[now] else []
                    options += [("R", RENAME + extra, after) for role, after in NEXT[now].items() if role in ROLES]
                for letter, cost, after in options:
                    digits = 0
                    for one in (letters + letter).ljust(PLACES):
                        digits = digits << DIGIT | LETTERS.index(one)
                    ways[state].append((cost + INSERT * len(letters), digits, after))
            before = {NEXT[now][role] for now in before for role in NEXT[now] if role in ROLES}
            letters += "I"
    return ways


def cheapest_edits(rows: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best edits for messages given by role initial and fault.

    Messages are taken in blocks from the last to the first. Between blocks the letters so far give way to their
    rank among the few that are still possible, so the numbers stay short however long the conversation is.
    """
    tails: list[tuple[str, int]] = [("I" * n, -1) for n in range(3)]  # letters of a block, and the tail after them
    links: list[list[tuple[str, int]]] = []
    best = {state: (INSERT * n, n) for state, n in ENDS.items()}  # cost, and rank of the letters that follow
    for start in reversed(range(0, len(rows), BLOCK)):
        block = rows[start : start + BLOCK]
        top = DIGIT * (PLACES * len(block) + 1)  # the last digit is the rank of the tail
        value = {state: (cost << top) + rank for state, (cost, rank) in best.items()}
        place = DIGIT
        for row in reversed(block):
            value = {
                state: min((cost << top) + (digits << place) + value[after] for cost, digits, after in ways)
                for state, ways in _edits(*row).items()
            }
            place += DIGIT * PLACES
        low = (1 << top) - 1
        ranks = {letters: rank for rank, letters in enumerate(sorted({one & low for one in value.values()}))}
        best = {state: (one >> top, ranks[one & low]) for state, one in value.items()}
        links.append(tails)
        tails = [(_letters(one >> DIGIT, len(block)), one & ((1 << DIGIT) - 1)) for one in ranks]
    cost, rank = best[""]
    audit = []
    for tail in [tails, *reversed(links)]:
        letters, rank = tail[rank]
        audit.append(letters)
    return cost, "".join(audit)


def _letters(digits: int, messages: int) -> str:
    places = range(DIGIT * (PLACES * messages - 1), -1, -DIGIT)
    return "".join(LETTERS[digits >> place & ((1 << DIGIT) - 1)] for place in places).replace(" ", "")


def repair(messages: Sequence[tuple[str, str]]) -> Repair:
    """Faults, cheapest edits and repaired messages of one conversation, given as (role, text) in order.

    The first fault of a message counts: blank (no text but white space), duplicate (same role and text as an earlier
    one), truncated (does not end with a full stop, question or exclamation mark). The first two must be deleted. ``illegal``
    counts neighbours whose roles may not follow each other.
    """
    seen: set[tuple[str, str]] = set()
    rows, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for role, text in messages:
        if not WORD.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if text.rstrip(SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role[:1], fault))
    illegal = sum(a + b not in ORDERLY for (a, _), (b, _) in zip(rows, rows[1:], strict=False))
    cost, audit = cheapest_edits(rows)
    repaired: list[tuple[str, str]] = []
    left = iter(messages)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter in "IR":
            role = ROLES["a" if repaired and repaired[-1][0][:1] == "u" else "u"]
        if letter != "D":
            repaired.append((role, text))
    return Repair(faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, repaired)


RESULT = pa.struct(
    [(name, pa.int64()) for name in Repair._fields[:5]]
    + [("audit", pa.string()), ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
RESULT_DDL = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role string, text string>>"
)


def _repaired(messages: pa.Array) -> pa.Array:
    rows = []
    for one in messages:
        found = repair([tuple(" " if x is None else x for x in (m["role"], m["text"])) for m in one.as_py()])
        rows.append(found._asdict() | {"messages": [{"role": role, "text": text} for role, text in found.messages]})
    return pa.array(rows, RESULT)


def repair_conversations(df: DataFrame, key: str, message: Column) -> DataFrame:
    """One row per ``key``: ``gaps`` in the numbering of its turns, and ``repair``, a struct with the fields of ``Repair``.

    ``message`` is a struct of ``turn``, ``role`` and ``text``. Messages are put in order of turn, null turns first and
    equal turns by role and text. A null role or text counts as one space. Rows whose message is null add nothing, but their key
    stays; a conversation without messages is repaired already. Null keys are one conversation. Only these columns are
    read, so others may have any name. A conversation becomes one row, as training data needs it.
    """
    ship_package(df.sparkSession)
    rows = df.select(df[key].alias("key"), message.alias("message"))
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    turns = F.filter(F.array_distinct("messages.turn"), lambda turn: turn.isNotNull())
    gaps = F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0)).cast("long")
    content = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    repaired = F.arrow_udf(_repaired, RESULT_DDL)
    return whole.select(F.col("key").alias(key), gaps.alias("gaps"), repaired(content).alias("repair"))
