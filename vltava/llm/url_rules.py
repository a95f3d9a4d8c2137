"""Allow or block web addresses by rules for hosts and paths.

Each rule is kept under the rarest of the words that every address it fits must contain, as counted over the addresses
themselves. An address looks up only the rules under its own words, and only these run their regular expression. The
index is a constant of the query, so addresses are judged where they are read, without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.llm.expressions import UPPER, ascii_lower, let

INDEX = "array<array<struct<size:int,host:int,rule:string,verdict:string,pattern:string,word:string>>>"
LOWER = str.maketrans(UPPER, UPPER.lower())


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path begins with ``path``; ``*`` in a path stands for any text."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        host, path = (re.sub(r"([ !-)+-/:-@\[-`{-~])", r"\\\1", part) for part in (self.host.translate(LOWER), self.path))
        return r"(?s)\A" + (rf"([^/]*\.)?{host}(?![^/])" if host else "[^/]*") + re.sub(r"\*+", ".*", path)

    @property
    def words(self) -> set[str]:
        """Words that stand whole in every address that fits: those with something else, not ``*``, on both sides."""
        path = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", self.path.translate(LOWER))
        return set(re.findall("[a-z0-9]+", self.host.translate(LOWER))) | set(path)


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _words(url: Column) -> Column:
    return F.array_distinct(F.split(ascii_lower(F.concat(host(url), path(url))), "[^a-z0-9]+"))


def word_counts(df: DataFrame, url: str, rules: Sequence[Rule]) -> dict[str, int]:
    """In how many addresses of ``df`` each word of the rules stands. At most one row per such word is collected."""
    wanted = F.array(*(F.lit(word) for word in sorted({word for rule in rules for word in rule.words})))
    found = df.select(F.explode(F.array_intersect(_words(F.col(url)), wanted.cast("array<string>"))).alias("word"))
    return dict(map(tuple, found.groupBy("word").count().collect()))


def _index(rules: Sequence[Rule], counts: Mapping[str, int]) -> list[list[dict]]:
    """Rules by the checksum of their rarest word, in at least as many places as there are rules."""
    places: list[list[dict]] = [[] for _ in range(max(1, len(rules)))]
    for rule in rules:
        word = min(rule.words, key=lambda one: (counts.get(one, 0), one), default="")
        places[zlib.crc32(word.encode()) % len(places)].append(
            {"word": word, "size": len(rule.name), "host": len(rule.host), "rule": rule.name}
            | {"verdict": rule.verdict, "pattern": rule.pattern}
        )
    return places


def judge(url: Column, rules: Sequence[Rule], counts: Mapping[str, int], default: str = "allow") -> Column:
    """A struct for each address: ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits.

    Of rules of equal length, the one with the longer host wins, then the one whose text sorts last, then ``block``. Without
    a fitting rule, ``rule`` is null and the verdict is ``default``; so it is for null addresses and those without ``://``.
    ``counts`` says how common words are (see ``word_counts``); it changes the work, not the result.
    """
    places = _index(rules, counts)
    index = F.from_json(F.lit(json.dumps(places)), INDEX)
    at = lambda word: F.pmod(F.crc32(word), F.lit(len(places))).cast("int")
    words = F.array_distinct(F.concat(_words(url), F.array(F.lit(""))))
    fetched = F.flatten(F.transform(words, lambda word: F.filter(F.get(index, at(word)), lambda rule: rule["word"] == word)))

    def verdict(parts: Column) -> Column:
        whole = F.concat(parts["host"], parts["path"])
        best = F.array_max(F.filter(fetched, lambda rule: F.regexp_like(whole, rule["pattern"])))
        return let(
            best,
            lambda rule: F.struct(
                parts["host"].alias("host"),
                parts["path"].alias("path"),
                rule["rule"].alias("rule"),
                F.coalesce(rule["verdict"], F.lit(default)).alias("verdict"),
            ),
        )

    return let(F.struct(host(url).alias("host"), path(url).alias("path")), verdict)
