"""The rating model and what it recommends; small ratings are made up."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vltava.operators import recommend
from vltava.plans import ratings
from vltava.session import new_output

SCHEMA = "line_no long, user_id long, item_id long, rating int"


def made_up_ratings(seed=1, users=30, items=40, rows=400):
    """Users that like the odd items and users that like the even ones; some rate an item twice or without a value."""
    draw = random.Random(seed)
    out = []
    for line in range(rows):
        user, item = draw.randrange(users), draw.randrange(items)
        value = None if draw.random() < 0.05 else min(5, max(1, 4 * ((user + item) % 2) + draw.randint(0, 2)))
        out.append((line, 10**12 + user, 10**12 + item, value))
    return [*out, (rows, 7, 10**12, None)]


def test_best_items_keep_order_among_equals():
    scores = np.array([1.0, 3.0, -np.inf, 3.0, 2.0, 3.0, 2.0])
    assert recommend.best_items(scores, 2).tolist() == [1, 3]
    assert recommend.best_items(scores, 5).tolist() == [1, 3, 5, 4, 6]
    assert recommend.best_items(scores, 10).tolist() == [1, 3, 5, 4, 6, 0]


@pytest.mark.parametrize("block", [200_000, 15])
def test_recommends_what_the_model_expects_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(recommend, "BLOCK_ITEMS", block)
    rows = made_up_ratings()
    rated = spark.createDataFrame(rows, SCHEMA)
    offered = {10**12 + i for i in range(5, 60)} & {item for _, _, item, value in rows if value}
    titles = spark.createDataFrame([(10**12 + i,) for i in range(5, 60)], "item_id long")
    model = recommend.fit_ratings(rated, new_output(spark, "test"))
    got = {}
    for row in recommend.recommend(model, rated, titles, 4).orderBy("user_id", "rank").collect():
        got.setdefault(row.user_id, []).append((row["rank"], row.item_id, round(row.predicted, 9)))
    taken = {(user, item) for _, user, item, _ in rows}
    pairs = [(user, item) for user in {row[1] for row in rows} for item in offered if (user, item) not in taken]
    expected = {}
    for row in recommend.predict_ratings(model, spark.createDataFrame(pairs, "user_id long, item_id long")).collect():
        expected.setdefault(row.user_id, []).append((-round(row.predicted, 9), row.item_id))
    assert got == {u: [(i, item, -p) for i, (p, item) in enumerate(sorted(found)[:4], 1)] for u, found in expected.items()}


def test_factors_learn_what_biases_cannot(spark):
    rows = spark.createDataFrame(made_up_ratings(rows=3000), SCHEMA).where("rating is not null")
    train, test = rows.where("line_no % 5 != 0"), rows.where("line_no % 5 = 0")
    scored = recommend.predict_ratings(recommend.fit_ratings(train, new_output(spark, "test")), test)
    error, spread = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("predicted"), F.lit(2)))), F.stddev("rating")).first()
    assert error < 0.8 * spread


def test_ratings_of_a_fold_do_not_reach_its_model(spark, tmp_path):
    models = []
    for change in (0, 1):
        rows = [(line, u, i, v and (1 if change and line < 60 else v)) for line, u, i, v in made_up_ratings(rows=300)]
        folder = tmp_path / str(change)
        folder.mkdir()
        columns = dict(zip(["line_no", "user_id", "item_id", "rating"], map(list, zip(*rows, strict=True)), strict=True))
        pq.write_table(pa.table(columns), folder / "ratings.parquet")
        found = ratings.rating_model_folds(spark, str(folder), out=str(folder / "out")).orderBy("fold").collect()
        assert [row.fold for row in found] == [1, 2, 3, 4, 5]
        models.append([sorted(map(tuple, spark.read.parquet(str(folder / f"out/fold_{n}/user_bias_only")).collect())) for n in (1, 2)])
    assert models[0][0] == models[1][0] and models[0][1] != models[1][1]


def test_quality_on_ratings(spark, sf):
    folds = ratings.rating_model_folds(spark, sf).agg(F.avg("rmse"), F.avg("baseline_rmse"), F.sum("test_rows")).first()
    rows = spark.read.parquet(f"{sf}/ratings.parquet").where("rating is not null")
    assert folds[0] < 0.95 * folds[1] and folds[2] == rows.count()
    means = rows.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    found = ratings.recommend_items(spark, sf).join(means, "item_id").agg(F.avg("mean")).first()[0]
    assert found > rows.agg(F.avg("rating")).first()[0]
