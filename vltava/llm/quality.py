"""Quality rules for texts, run as a short-circuit cascade.

Each rule is a condition that a good text meets. On a bounded sample the cascade measures how many texts a rule
rejects and how long it takes; rules that reject most for their cost then go first, and a text that one rule has
rejected is not shown to the next. The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.llm.expressions import following, let, places, split_words

SAMPLE_ROWS = 300
BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
Rule = Callable[[Column, Column], Column]


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, BLANKS, ""))


def symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words in windows of ``window`` words that occur at least twice, the first occurrence included.

    The windows are sorted by content, so equal ones stand side by side; the places of repeated windows are then
    counted once where they overlap.
    """

    def by_content(words: Column) -> Column:
        return F.transform(
            places(F.size(words) - (window - 1)),
            lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(window))).alias("what"), i.alias("at")),
        )

    def repeated(ordered: Column) -> Column:
        twins = F.zip_with(
            ordered, following(ordered), lambda a, b: F.when(a["what"] == b["what"], F.array(a["at"], b["at"]))
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda twin: twin.isNotNull()))))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, following(starts), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(let(F.sort_array(by_content(words)), repeated), covered)


#: What a good text meets, as conditions on the text and its number of words.
RULES: dict[str, Rule] = {
    "few symbols": lambda text, n_words: symbols(text) * 10 <= n_words,
    "words of usual length": lambda text, n_words: word_chars(text).between(n_words * 3, n_words * 10),
    "few repeated lines": lambda text, n_words: repeated_lines(text) * 2 <= F.size(F.split(text, "\n")),
    "mostly words with letters": lambda text, n_words: F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")) * 5 <= n_words,
    "few capitals": lambda text, n_words: F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 <= F.length(text) * 3,
}


def order_rules(documents: DataFrame, text: str, n_words: str, rules: Mapping[str, Rule]) -> list[str]:
    """Names of ``rules``, those that reject most texts for their running time first, as measured on a sample."""
    sample = documents.select(text, n_words).limit(SAMPLE_ROWS).cache()
    total = sample.count()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.where(~rule(F.col(text), F.col(n_words))).count()
        worth[name] = (rejected + 1) / (total + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(worth, key=worth.__getitem__, reverse=True)


def passes(documents: DataFrame, text: str, n_words: str, rules: Mapping[str, Rule] = RULES) -> Column:
    """Whether a text meets all ``rules``; each is only evaluated for texts that met those before it.

    Null texts are treated as empty ones.
    """
    verdict = F.lit(True)
    for name in reversed(order_rules(documents, text, n_words, rules)):
        verdict = F.when(~rules[name](F.coalesce(F.col(text), F.lit("")), F.col(n_words)), False).otherwise(verdict)
    return verdict


def quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept.

    ``base_failed`` holds for texts of under 50 words and those with over half their words in repeated windows.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    counted = documents.withColumn(
        "_words",
        let(
            split_words(value, r"[\x20\x09-\x0D]"),
            lambda words: F.struct(F.size(words).cast("long").alias("n"), repeated_words(words).cast("long").alias("repeated")),
        ),
    ).select(
        *documents.columns,
        F.col("_words.n").alias("n_words"),
        word_chars(value).cast("long").alias("word_chars"),
        symbols(value).cast("long").alias("n_symbols"),
        repeated_lines(value).cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(passes(counted, text, "n_words"))
    )
