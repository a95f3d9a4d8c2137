"""Forecasting daily counts per key from the days before.

The total of each day is forecast first: what the same time of the last year brought, in line with how the latest weeks
compare with theirs, and with the weekday. Each key then gets its share of the total. Keys with few events are too noisy
for a season of their own, so all share one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 364  # whole weeks, so every weekday is in it equally often
AROUND = 14  # days before and after a day that count as the same time of the year
RECENT = 28
STEADY = 100  # events that are added to both sides of a ratio, so that small counts move little


def daily_forecast(counts: DataFrame, key: str, first: dt.date, start: dt.date, days: int) -> DataFrame:
    """``key, day, forecast`` for ``days`` days from ``start``, for every key that ``counts`` has before ``start``.

    ``counts(key, day, n)`` holds one row per key and day with ``n`` events, which may be 0; days without a row had none.
    ``first`` is the earliest day. Where the history does not reach a year and ``RECENT`` days back, each weekday is forecast to
    stay as it was. Later rows are not read.
    """
    before = counts.where(F.col("day") < F.lit(start))
    span = min(YEAR, (start - first).days)
    lately = F.col("day") >= F.lit(start - dt.timedelta(span))
    shares = before.groupBy(key).agg(F.coalesce(F.sum(F.when(lately, F.col("n"))), F.lit(0)).alias("own"))
    totals = before.groupBy("day").agg(F.sum("n").alias("n"))
    ahead = before.sparkSession.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))

    def events(begin: int, end: int):
        """All events from ``begin`` to ``end`` days before the start."""
        inside = F.col("day").between(F.lit(start - dt.timedelta(begin)), F.lit(start - dt.timedelta(end)))
        return F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0))

    weekdays = totals.where(lately).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("on_weekday"))
    level = totals.agg(
        events(span, 1).alias("year"), events(RECENT, 1).alias("recent"), events(YEAR + RECENT, YEAR + 1).alias("year_ago")
    )
    by_day = ahead.withColumn("weekday", F.weekday("day")).join(F.broadcast(weekdays), "weekday", "left").crossJoin(F.broadcast(level))
    by_weekday = (F.coalesce("on_weekday", F.lit(0)) + STEADY) * 7 / (F.col("year") + 7 * STEADY)
    if (start - first).days >= YEAR + RECENT:
        near = F.explode(F.sequence(F.date_add("day", YEAR - AROUND), F.date_add("day", YEAR + AROUND)))
        season = totals.select(near.alias("day"), "n").where(F.col("day") >= F.lit(start)).groupBy("day").agg(F.sum("n").alias("same_time"))
        by_day = by_day.join(F.broadcast(season), "day", "left")
        usual = F.coalesce("same_time", F.lit(0)) / (2 * AROUND + 1) * (F.col("recent") + STEADY) / (F.col("year_ago") + STEADY)
    else:
        usual = F.col("year") / span
    expected = by_day.select("day", "year", (usual * by_weekday).alias("total"))
    share = F.when(F.col("year") > 0, F.col("own") / F.col("year")).otherwise(0.0)
    return shares.crossJoin(F.broadcast(expected)).select(key, "day", (F.col("total") * share).alias("forecast"))
