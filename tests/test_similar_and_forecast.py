"""Similar items with exact ties, and forecasts of daily counts. All figures are made up."""

import datetime as dt
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from vltava.operators import forecast, recommend

RATINGS = "line_no long, user_id long, item_id long, rating int"


def test_similar_items(spark):
    rows = [(1, 1, 1, 3), (2, 2, 1, 4), (3, 2, 2, 4), (4, 2, 9, 5), (5, 3, 1, None)]
    items = spark.createDataFrame([(1,), (2,), (3,)], "item_id long")
    found = recommend.similar_items(spark.createDataFrame(rows, RATINGS), items, least_common=1).orderBy("item_id").collect()
    assert [tuple(row) for row in found] == [(1, 1, 2, 1, 0.8), (2, 1, 1, 1, 0.8)]


def test_equal_similarities_go_to_the_smaller_id(spark):
    # Items 5 and 2 have the ratings of item 7 twice and three times as high, so all three are alike.
    high = {7: 1, 5: 2, 2: 3}
    rows = [(user * 10 + item, user, item, times * (1 + user % 3)) for user in range(11) for item, times in high.items()]
    rows += [(1000 + user, user, 4, 3 - user % 3) for user in range(11)]
    items = spark.createDataFrame([(i,) for i in (2, 4, 5, 7)], "item_id long")
    found = recommend.similar_items(spark.createDataFrame(rows, RATINGS), items, k=2).where("item_id = 7").orderBy("rank").collect()
    assert [(row.similar_id, row.common_users) for row in found] == [(2, 11), (5, 11)]
    assert [row.similarity for row in found] == pytest.approx([1, 1])


def test_similar_items_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRS_HELD", 8)
    draw = random.Random(5)
    rows = [(n, draw.choice([None, 1, 2, 3, 4, 5]), draw.randrange(12), draw.choice([None, 0, 1, 3, 5])) for n in range(150)]
    rows += [(1000 + n, 7, n, 1 + n % 5) for n in range(12)] + [(2000 + n, 7, n, 1 + n % 4) for n in range(12)]
    last = {(user, item): rating for _, user, item, rating in rows if rating is not None and item != 11}
    of = lambda item: {user: rating for (user, other), rating in last.items() if other == item}
    expected = set()
    for a in range(11):
        found = []
        for b in set(range(11)) - {a}:
            common = of(a).keys() & of(b).keys() - {None}
            squares = [sum(rating**2 for rating in of(item).values()) for item in (a, b)]
            if len(common) >= 2 and min(squares) > 0:
                product = sum(of(a)[user] * of(b)[user] for user in common)
                found.append((-Fraction(product**2, squares[1]), b, len(common), round(product / math.sqrt(squares[0] * squares[1]), 9)))
        expected |= {(a, rank, *row[1:]) for rank, row in enumerate(sorted(found)[:4], 1)}
    items = spark.createDataFrame([(i,) for i in [*range(11), 3]], "item_id long")
    found = recommend.similar_items(spark.createDataFrame(rows, RATINGS), items, k=4, least_common=2)
    assert sorted((*row[:4], round(row.similarity, 9)) for row in found.collect()) == sorted(expected)


def test_pairs_of_items_are_counted_where_they_are_made(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRS_HELD", 2)
    rows = [(user * 10 + item, user, item, 3) for user in range(6) for item in range(4)]
    items = spark.createDataFrame([(i,) for i in range(4)], "item_id long")
    plan = recommend.similar_items(spark.createDataFrame(rows, RATINGS), items)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*\bsimilar_id", plan)


@pytest.mark.parametrize("history", [60, 800])
def test_forecast_beats_the_latest_mean(spark, history):
    draw, start = random.Random(3), dt.date(2024, 12, 1)
    first = start - dt.timedelta(history)

    def events(day, key):
        season = 1 + 0.6 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        return sum(draw.random() < 0.5 for _ in range(round(40 * key * season * (2 if day.weekday() == 4 else 1))))

    days = [first + dt.timedelta(i) for i in range(history + 28)]
    true = {(f"k{key}", day): events(day, key) for day in days for key in (1, 4)}
    rows = [(key, day, n) for (key, day), n in true.items()]
    counts = spark.createDataFrame([*rows, ("new", start, 5), ("quiet", first, 0)], "key string, day date, n long")
    found = forecast.daily_forecast(counts, "key", first, start, 28).collect()
    assert len(found) == 3 * 28 and {row.forecast for row in found if row.key == "quiet"} == {0.0}
    latest = {key: sum(n for (k, day), n in true.items() if k == key and 0 < (start - day).days <= 28) / 28 for key in ("k1", "k4")}
    mine = sum((row.forecast - true[row.key, row.day]) ** 2 for row in found if row.key != "quiet")
    usual = sum((latest[key] - n) ** 2 for (key, day), n in true.items() if day >= start)
    assert mine < 0.6 * usual
    changed = counts.withColumn("n", F.when(F.col("day") >= F.lit(start), 99).otherwise(F.col("n")))
    assert sorted(forecast.daily_forecast(changed, "key", first, start, 28).collect()) == sorted(found)
