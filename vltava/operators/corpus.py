"""Corpus statistics over article records.

Every statistic is one aggregate plan: per-task partial aggregation, then a small final merge. Order-dependent
tie rules ("the first article wins") use the caller's unique ``seq`` column inside ``min``/``max`` of a struct,
which is exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.functions import dates
from vltava.functions import text as tx


def parse_published(df: DataFrame, col: str = "date_published") -> DataFrame:
    """Add ``published_at`` (instant) and ``published_local`` (written wall-clock time); null when unparsable."""
    return df.withColumn("published_at", dates.published_at(F.col(col))).withColumn(
        "published_local", dates.published_local(F.col(col))
    )


def above_threshold(df: DataFrame, col: str = "comments", threshold: int = 100, keep: tuple = ()) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold`` (null excluded), projected to ``keep + (title, col)``."""
    return df.where(F.col(col) > threshold).select(*keep, "title", col)


def article_feed(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Title, comments and arrival time of every article."""
    return df.select(*keep, "title", "comments", "arrived_at")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_articles"))


def duplicate_stats(df: DataFrame, key: str = "title") -> DataFrame:
    """Rows, surplus copies (rows minus distinct keys, null counted as one key) and their percentage.

    Grouping by the key first keeps the work distributed: one row per key crosses the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(F.sum("n").alias("n_articles"), F.count(F.lit(1)).alias("n_keys"))
    return totals.select(
        F.coalesce(F.col("n_articles"), F.lit(0)).cast("bigint").alias("n_articles"),
        F.coalesce(F.col("n_articles") - F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_duplicates"),
        F.try_divide(100.0 * (F.col("n_articles") - F.col("n_keys")), F.col("n_articles")).alias("duplicate_pct"),
    )


def oldest_date(df: DataFrame, seq: str = "seq") -> DataFrame:
    """The row with the earliest parsed instant (equal instants to the smallest ``seq``).

    Returns ``(seq, title, date_published, oldest_date)`` with the row's own local date as ``dd.MM.yyyy``.
    Needs ``parse_published`` columns; no row when nothing parses.
    """
    key = F.struct("published_at", F.col(seq).alias("seq"), "title", "date_published", "published_local")
    best = df.where(F.col("published_at").isNotNull()).agg(F.min(key).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.seq").alias("seq"),
        F.col("b.title").alias("title"),
        F.col("b.date_published").alias("date_published"),
        dates.format_local(F.col("b.published_local"), "dd.MM.yyyy").alias("oldest_date"),
    )


def arg_max(df: DataFrame, col: str, seq: str = "seq") -> DataFrame:
    """``(seq, title, col)`` of the row with the largest ``col``; the first row (smallest ``seq``) wins ties."""
    key = F.struct(F.col(col).alias("v"), (-F.col(seq)).alias("neg_seq"), F.col(seq).alias("seq"), "title")
    best = df.where(F.col(col).isNotNull()).agg(F.max(key).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.seq").alias("seq"), F.col("b.title").alias("title"), F.col("b.v").alias(col)
    )


def count_by_period(df: DataFrame, part: str = "year", local: str = "published_local") -> DataFrame:
    """Rows per written local ``year``, or per ``month`` of the year with all years pooled."""
    fn = {"year": F.year, "month": F.month}[part]
    return (
        df.where(F.col(local).isNotNull())
        .groupBy(fn(local).cast("int").alias(part))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def period_extremes(df: DataFrame, part: str = "month", local: str = "published_local", seq: str = "seq") -> DataFrame:
    """Busiest and quietest period among those present; ties go to the period seen first (smallest ``seq``)."""
    fn = {"year": F.year, "month": F.month}[part]
    per = (
        df.where(F.col(local).isNotNull())
        .groupBy(fn(local).cast("int").alias(part))
        .agg(F.count(F.lit(1)).alias("articles"), F.min(seq).alias("first_seq"))
    )
    busiest = F.min(F.struct((-F.col("articles")).alias("k"), "first_seq", part, "articles"))
    quietest = F.min(F.struct(F.col("articles").alias("k"), "first_seq", part, "articles"))
    ext = per.agg(busiest.alias("busiest"), quietest.alias("quietest"))
    rows = F.explode(
        F.array(
            F.struct(F.lit("busiest").alias("which"), F.col("busiest").alias("r")),
            F.struct(F.lit("quietest").alias("which"), F.col("quietest").alias("r")),
        )
    )
    return ext.select(rows.alias("x")).where(F.col("x.r").isNotNull()).select(
        F.col("x.which").alias("which"), F.col(f"x.r.{part}").alias(part), F.col("x.r.articles").alias("articles")
    )


def distinct_count(df: DataFrame, col: str, out: str = "n_categories") -> DataFrame:
    """Exact number of distinct values, counting null as one value (``count(DISTINCT)`` would skip it)."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(out))


def category_counts(
    df: DataFrame,
    col: str = "category",
    min_count: int = 1,
    limit: int | None = None,
    order: str = "first_seen",
    seq: str = "seq",
) -> DataFrame:
    """Rows per category (null is a category), with the first ``seq`` of each.

    ``min_count`` keeps categories with at least that many rows; ``limit`` keeps the first categories in
    ``order`` (``first_seen`` or ``count``). Returns ``(category, articles, first_seq)``.
    """
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("articles"), F.min(seq).alias("first_seq"))
    if min_count > 1:
        per = per.where(F.col("articles") >= min_count)
    if limit is not None:
        order_cols = (
            [F.asc("first_seq")] if order == "first_seen" else [F.desc("articles"), F.asc("first_seq")]
        )
        per = per.orderBy(*order_cols).limit(limit)
    return per.select(F.col(col).alias("category"), "articles", "first_seq")


def corpus_totals(df: DataFrame, text: str = "content", comments: str = "comments") -> DataFrame:
    """Rows, total comments and total white-space tokens of ``text``; tokens are counted per row, not exploded."""
    return df.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum(comments).cast("bigint").alias("total_comments"),
        F.coalesce(F.sum(tx.token_count(F.col(text))), F.lit(0)).cast("bigint").alias("total_words"),
    )


def mean_word_length(
    df: DataFrame, min_words: int = 16, cols: tuple = ("title", "content"), text: str = "content"
) -> DataFrame:
    """Characters per white-space token over ``cols`` of rows whose ``text`` has at least ``min_words`` tokens.

    Tokens are pooled across rows: ``sum(chars) / sum(tokens)``. Returns ``(mean_word_length, articles, tokens)``.
    """
    kept = df.where(tx.token_count(F.col(text)) >= min_words)
    chars = sum((tx.token_chars(F.col(c)) for c in cols), F.lit(0).cast("bigint"))
    count = sum((tx.token_count(F.col(c)) for c in cols), F.lit(0).cast("bigint"))
    agg = kept.agg(
        F.sum(chars).alias("chars"), F.count(F.lit(1)).alias("articles"), F.sum(count).alias("tokens")
    )
    return agg.select(
        F.try_divide(F.col("chars").cast("double"), F.col("tokens").cast("double")).alias("mean_word_length"),
        F.col("articles").cast("bigint").alias("articles"),
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
    )


def category_comment_stats(df: DataFrame, col: str = "category", comments: str = "comments") -> DataFrame:
    """Per category (null is a category): articles, total comments and mean comments (nulls skipped)."""
    return df.groupBy(F.col(col).alias("category")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(comments).cast("bigint").alias("total_comments"),
        F.avg(F.col(comments).cast("double")).alias("mean_comments"),
    )


def category_period_counts(
    df: DataFrame, col: str = "category", part: str = "month", local: str = "published_local"
) -> DataFrame:
    """Rows per category and written local period (``month`` of the year or ``year``); unparsed dates skipped."""
    fn = {"year": F.year, "month": F.month}[part]
    return (
        df.where(F.col(local).isNotNull())
        .groupBy(F.col(col).alias("category"), fn(local).cast("int").alias(part))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def fold_copies(
    df: DataFrame,
    fields: tuple = ("title", "content", "category", "image_count", "date_published"),
    seq: str = "seq",
    latest: tuple = ("comments",),
) -> DataFrame:
    """One row per distinct article, copies folded: rows equal in ``fields`` (nulls equal) are one article.

    Returns the first copy's ``seq`` and ``fields``, the ``latest`` columns of the last copy (largest ``seq``)
    and the number of copies. The group key is a SHA-256 of the fields' JSON, so long texts never travel as
    shuffle keys; per-copy work is a fixed-width hash aggregate (min and max ``seq``, count) that combines a
    heavily copied article inside each task, and the first and last copies are fetched back by their unique
    ``seq``.
    """
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields])), 256)
    groups = df.select(key.alias("_key"), seq).groupBy("_key").agg(
        F.min(seq).alias("_first"), F.max(seq).alias("_last"), F.count(F.lit(1)).alias("copies")
    )
    first = df.select(F.col(seq).alias("_first"), *fields)
    last = df.select(F.col(seq).alias("_last"), *latest)
    return (
        groups.join(first, "_first")
        .join(last, "_last")
        .select(F.col("_first").alias(seq), *fields, *latest, F.col("copies").cast("bigint"))
    )


def rising_words(articles: DataFrame, published: Column, words: Column, k: int = 10, months_before: int = 12) -> DataFrame:
    """Per month the ``k`` words whose share of articles rose most against the ``months_before`` months before it, pooled.

    ``published`` is the local time of an article and ``words`` its words; an article counts once for each different word.
    Months without articles in the time before them are left out. Equal rises, compared as exact fractions, go to the
    word first in code-point order. Only counts per month and word are shuffled.
    """
    month = F.year("published") * 12 + F.month("published") - 1
    dated = articles.select(published.alias("published"), F.array_distinct(words).alias("words")).where("published is not null")
    dated = dated.select(month.alias("month"), "words")
    used = dated.select("month", F.explode("words").alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("articles"))
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("total"))

    # Each month's figures are added to the months after it, so no window runs over all months of a frequent word at once.
    later = F.explode(F.sequence(F.col("month") + 1, F.col("month") + months_before))
    before = used.select(later.alias("month"), "word", "articles").groupBy("month", "word").agg(F.sum("articles").alias("earlier"))
    totals_before = totals.select(later.alias("month"), "total").groupBy("month").agg(F.sum("total").alias("earlier_total"))
    compared = used.join(totals.join(totals_before, "month"), "month").join(before, ["month", "word"], "left")
    compared = compared.withColumn("earlier", F.coalesce("earlier", F.lit(0)))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    rise = exact("articles", "earlier_total") - exact("earlier", "total")  # all words of a month have the same denominator
    order = Window.partitionBy("month").orderBy(F.desc("rise"), "word")
    top = compared.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        "rank",
        "word",
        "articles",
        (F.col("articles") / F.col("total")).alias("share"),
        (F.col("earlier") / F.col("earlier_total")).alias("previous_share"),
    )
