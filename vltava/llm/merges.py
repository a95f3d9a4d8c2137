"""Byte-level BPE vocabularies: reading their files, cutting texts into pieces, and telling which tokens may meet.

A BPE encoding is fixed by its neighbours: a row of tokens is the encoding of a piece exactly when each pair of
adjacent tokens is the encoding of its own bytes. ``Merges.follows`` answers that for a pair, so encoders can go
through a piece from left to right without replaying the merges.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
from functools import lru_cache

import regex

# The split pattern that byte-level BPE vocabularies of this family are trained with.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
)

# A piece always starts at a space that is followed by a visible character, so texts can be cut there first.
CHUNK_START = re.compile(r"(?= \S)")

# A finer cut at places where a piece always ends: words are cut from the marks after them, so that they come again
# more often. What is left reaches to the next chunk start. All letters named here are letters in any version of Unicode.
CHUNKS = re.compile(
    r""" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]++(?=[\s!-~]|\Z)| ?[!-/:-@\[-`{-~]++(?=[ \n]|\Z)|\n(?=\S)|[\s\S](?:[^ ]++| (?!\S))*+"""
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a line for each token, its bytes in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def read_json_vocabulary(data: bytes) -> tuple[dict[bytes, int], list[str]]:
    """Tokens with the order of their merges (single bytes come first), and the special strings, of a JSON file."""
    spec = json.loads(data)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    order = {bytes([b]): b - 256 for b in range(256)}
    for rank, merge in enumerate(spec["model"]["merges"]):
        pair = merge if isinstance(merge, list) else merge.split(" ")
        order[bytes(byte_of[c] for c in "".join(pair))] = rank
    return order, [token["content"] for token in spec["added_tokens"]]


class Merges:
    """``order`` gives each token's bytes the time of its merge; earlier merges go first."""

    def __init__(self, order: dict[bytes, int]):
        self.order = order
        self.longest = max(map(len, order))
        self._ends: dict[bytes, list[tuple[bytes, float]]] = {}
        self._starts: dict[bytes, list[tuple[bytes, float]]] = {}
        self.follows = lru_cache(maxsize=1 << 18)(self._follows)
        # The tree of tokens, and the automaton over it: a state is the set of places in the tree that the last
        # bytes may have come to. States and moves are made when a text first needs them.
        self.tree: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, bytes] = {}
        for token in order:
            node = 0
            for byte in token:
                node = self.tree.setdefault((node, byte), len(self.tree) + 1)
            self.token_at[node] = token
        self.states: list[tuple[int, ...]] = [(0,)]
        self.numbers = {(0,): 0}
        self.ending: list[list[bytes]] = [[]]
        self.moves: dict[int, int] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merge into ``token``; None for a single byte or a token that no merges lead to."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            times = [self.order.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
            first = min(times)
            if first == math.inf:
                return None
            at = times.index(first)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: bytes, side: int, known: dict) -> list[tuple[bytes, float]]:
        """What stands at one side of ``token`` while it grows, each with the time at which it is merged away."""
        if token not in known:
            edge, until, part = [], math.inf, token
            while True:
                edge.append((part, until))
                if len(part) == 1:
                    break
                halves = self.halves(part)
                if halves is None:
                    edge = []
                    break
                part, until = halves[side], self.order[part]
            known[token] = edge
        return known[token]

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when they stand side by side."""
        ends, starts = self._edge(left, 1, self._ends), self._edge(right, 0, self._starts)
        for a, a_until in ends:
            for b, b_until in starts:
                time = self.order.get(a + b)
                if time is not None and time < a_until and time <= b_until:
                    return False
        return bool(ends and starts)

    def _move(self, state: int, byte: int) -> int:
        nodes = [child for node in self.states[state] if (child := self.tree.get((node, byte)))]
        after = (*nodes, 0)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.ending.append([self.token_at[node] for node in nodes if node in self.token_at])
        self.moves[state << 8 | byte] = number
        return number

    def endings(self, data: bytes, state: int = 0) -> tuple[int, list[list[bytes]]]:
        """For each place in ``data`` the tokens that may end there, longest first; and the state to go on from."""
        moves, ending, found = self.moves, self.ending, []
        for byte in data:
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            found.append(ending[state])
        return state, found
