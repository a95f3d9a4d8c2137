"""Word statistics: token streams, frequencies, top words, initial letters, phrase hits and article length.

All counting is ``explode`` + ``groupBy().count()``: Spark aggregates partially inside every task before the
shuffle, so a very common word costs one row per task on the wire, never one row per occurrence, and the
vocabulary is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.functions import text as tx
from vltava.operators.partitioning import spread
from vltava.operators.ranking import ranked_top


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def tokenize(
    df: DataFrame,
    cols: str | Sequence[str],
    mode: str = "whitespace",
    min_len: int = 0,
    stop: Iterable[str] = (),
    out: str = "word",
) -> DataFrame:
    """One row per token of the given text columns, in any tokenizer mode, with length and stop-list filters.

    Null text yields no tokens. ``min_len`` counts code points; ``stop`` drops exact tokens.
    """
    cols = _as_list(cols)
    arrays = [F.coalesce(tx.tokens(F.col(c), mode), F.array().cast("array<string>")) for c in cols]
    all_tokens = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    words = spread(df.select(*cols)).select(F.explode(all_tokens).alias(out))
    cond = F.lit(True)
    if min_len > 0:
        cond = cond & (F.length(out) >= min_len)
    stop = list(stop)
    if stop:
        cond = cond & ~F.col(out).isin(stop)
    return words.where(cond)


def word_counts(
    df: DataFrame,
    cols: str | Sequence[str],
    mode: str = "whitespace",
    min_len: int = 0,
    stop: Iterable[str] = (),
) -> DataFrame:
    """Frequency of every token: ``(word, count)``."""
    return tokenize(df, cols, mode, min_len, stop).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(
    df: DataFrame,
    cols: str | Sequence[str],
    k: int = 20,
    mode: str = "strip_punct",
    min_len: int = 0,
    stop: Iterable[str] = (),
    ascii_display: bool = False,
) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by word in code-point order: ``(rank, word, count)``.

    With ``ascii_display`` the non-ASCII characters of each ranked word are deleted after ranking and emptied
    words are skipped, which can repeat labels or return fewer than ``k`` rows.
    """
    counts = word_counts(df, cols, mode, min_len, stop)
    top = ranked_top(counts, [F.desc("count"), F.asc("word")], k)
    if ascii_display:
        top = top.withColumn("word", F.regexp_replace("word", r"[^\x00-\x7F]", "")).where(F.col("word") != "")
    return top


def initial_counts(
    df: DataFrame,
    cols: str | Sequence[str],
    mode: str = "word_runs",
    alphabet: Sequence[str] = tx.CZECH_ALPHABET,
) -> DataFrame:
    """Tokens per first letter, for letters in ``alphabet``: ``(letter, count)``.

    The text is the given columns joined by one space, null parts empty.
    """
    cols = _as_list(cols)
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]) if len(cols) > 1 else F.col(cols[0])
    words = spread(df.select(*cols)).select(F.explode(tx.tokens(text, mode)).alias("word"))
    letters = words.select(tx.first_letter("word").alias("letter")).where(F.col("letter").isin(list(alphabet)))
    return letters.groupBy("letter").agg(F.count(F.lit(1)).alias("count"))


def top_by_phrase(df: DataFrame, phrase: str, k: int = 3, text: str = "content", seq: str = "seq") -> DataFrame:
    """Rows with most case-insensitive substring hits of ``phrase``; at least one hit; ties to smaller ``seq``.

    Returns ``(rank, seq, title, hits)``.
    """
    hits = df.select(seq, "title", tx.substring_hits(F.col(text), phrase).alias("hits")).where(F.col("hits") >= 1)
    return ranked_top(hits, [F.desc("hits"), F.asc(seq)], k)


def length_extremes(df: DataFrame, min_words: int = 16, text: str = "content", seq: str = "seq") -> DataFrame:
    """Longest and shortest row by white-space token count among rows with at least ``min_words`` tokens.

    Ties give the last longest (largest ``seq``) and the first shortest (smallest ``seq``). One global
    aggregate with partial aggregation per task; returns ``(which, seq, title, n_words)``.
    """
    sized = df.select(F.col(seq).alias("seq"), "title", tx.token_count(F.col(text)).alias("n_words"))
    sized = sized.where(F.col("n_words") >= min_words)
    key = F.struct("n_words", "seq", "title")
    ext = sized.agg(F.max(key).alias("longest"), F.min(key).alias("shortest"))
    return ext.select(
        F.explode(
            F.array(
                F.struct(F.lit("longest").alias("which"), F.col("longest").alias("r")),
                F.struct(F.lit("shortest").alias("which"), F.col("shortest").alias("r")),
            )
        ).alias("x")
    ).where(F.col("x.r").isNotNull()).select(
        F.col("x.which").alias("which"),
        F.col("x.r.seq").alias("seq"),
        F.col("x.r.title").alias("title"),
        F.col("x.r.n_words").alias("n_words"),
    )


def top_title_words_of_year(df: DataFrame, year: int = 2021, k: int = 5, local: str = "published_local") -> DataFrame:
    """Most frequent white-space tokens of titles of rows whose written local year is ``year``."""
    rows = df.where(F.year(local) == year)
    return top_words(rows, "title", k=k, mode="whitespace")



def keywords(df: DataFrame, key: str, words: Column, k: int = 5, least: int = 3) -> DataFrame:
    """The ``k`` words that set each row apart most: ``key, rank, word, count, articles, score``.

    The score of a word is how often the row holds it, times the logarithm of all rows over those that hold it
    (``articles``). Words in fewer than ``least`` rows, and those in every row, are left out; scores equal to nine decimals go to
    the word first in code-point order. ``key`` must be unique. Texts are read once per use and never shuffled, only counts.
    """
    rows = df.count()
    used = df.select(key, F.explode(words).alias("word")).groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))
    known = used.groupBy("word").agg(F.count(F.lit(1)).alias("articles")).where((F.col("articles") >= least) & (F.col("articles") < rows))
    scored = used.join(known, "word").withColumn("score", F.col("count") * F.log(F.lit(float(rows)) / F.col("articles")))
    order = Window.partitionBy(key).orderBy(F.round("score", 9).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "word", "count", "articles", "score")
