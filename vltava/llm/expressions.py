"""Column expressions that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, between: str) -> Column:
    """The words of ``text`` between runs of ``between``, a character class; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{between}+"), lambda word: word != "")


def places(count: Column) -> Column:
    """0 to ``count`` - 1; empty if ``count`` is 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def following(values: Column) -> Column:
    """``values`` without the first, to be zipped with ``values``; the last then has null beside it."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values), F.lit(1)))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
