"""Predicting users' ratings of items, and recommending items by them.

A rating is predicted as the mean of all ratings, plus what is usual for the user and for the item, plus the product of
their factors, which alternating least squares finds in what is then left over. Users and items that the model has not
seen add nothing, so any pair has a prediction. The model is a pair of stored tables, one row per user and per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vltava.operators.sequence import global_position
from vltava.operators.tables import split_join
from vltava.session import ship_package

BLOCK_ITEMS = 200_000
SCORES = 4_000_000  # user-item pairs that a task scores at once
PAIRS_HELD = 1_000_000  # different pairs of items that a task holds at once
PAIRS_MADE = 50_000_000  # pairs of ratings that a task goes through


class RatingModel(NamedTuple):
    mean: float
    users: DataFrame  # user_id, bias, factors
    items: DataFrame  # item_id, bias, factors


def _usual(rows: DataFrame, key: str, left: Column, damping: float) -> DataFrame:
    """The mean of ``left`` per key, drawn towards zero as if ``damping`` more ratings had left nothing over."""
    return rows.groupBy(key).agg((F.sum(left) / (F.count(F.lit(1)) + damping)).alias(f"{key}_bias"))


def fit_ratings(
    ratings: DataFrame, folder: str, rank: int = 8, rounds: int = 5, damping: float = 3.0, penalty: float = 0.3, seed: int = 42
) -> RatingModel:
    """Learn from the non-null ratings of ``ratings(user_id, item_id, rating)``, and store the model in ``folder``.

    Repeated ratings of an item by a user count as often as they occur. Users and items are numbered, as the factorisation
    takes no ids beyond 32 bits.
    """
    spark = ratings.sparkSession
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("no ratings to fit a model on")

    def stored(rows: DataFrame, key: str, left: Column, name: str) -> DataFrame:
        _usual(rows, key, left, damping).write.parquet(f"{folder}/{name}_only")
        numbered, _ = global_position(spark.read.parquet(f"{folder}/{name}_only"), key, f"{key}_number")
        numbered.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    first = _usual(rated, "item_id", F.col("rating") - mean, damping)
    users = stored(rated.join(first, "item_id"), "user_id", F.col("rating") - mean - F.col("item_id_bias"), "user_bias")
    known = rated.join(users, "user_id")
    items = stored(known, "item_id", F.col("rating") - mean - F.col("user_id_bias"), "item_bias")
    left = F.col("rating") - mean - F.col("user_id_bias") - F.col("item_id_bias")
    numbers = [F.col(f"{key}_number").cast("int").alias(key) for key in ("user_id", "item_id")]
    factors = ALS(
        rank=rank, maxIter=rounds, regParam=penalty, userCol="user_id", itemCol="item_id", ratingCol="left", seed=seed
    ).fit(known.join(items, "item_id").select(*numbers, left.alias("left")))
    found = {}
    for key, bias, own in (("user_id", users, factors.userFactors), ("item_id", items, factors.itemFactors)):
        own = own.select(F.col("id").cast("long").alias(f"{key}_number"), F.col("features").alias("factors"))
        joined = bias.join(own, f"{key}_number", "left").select(key, F.col(f"{key}_bias").alias("bias"), "factors")
        joined.write.parquet(f"{folder}/{key}")
        found[key] = spark.read.parquet(f"{folder}/{key}")
    return RatingModel(mean, found["user_id"], found["item_id"])


def predict_ratings(model: RatingModel, pairs: DataFrame, out: str = "predicted") -> DataFrame:
    """Add the expected rating to each row of ``pairs(user_id, item_id, ...)``."""
    users = model.users.select("user_id", F.col("bias").alias("_user"), F.col("factors").alias("_user_factors"))
    items = model.items.select("item_id", F.col("bias").alias("_item"), F.col("factors").alias("_item_factors"))
    products = F.zip_with("_user_factors", "_item_factors", lambda a, b: a.cast("double") * b)
    common = F.aggregate(products, F.lit(0.0), lambda total, one: total + one)
    parts = [F.coalesce(part, F.lit(0.0)) for part in (F.col("_user"), F.col("_item"), common)]
    joined = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    return joined.select(*(pairs[name] for name in pairs.columns), (model.mean + parts[0] + parts[1] + parts[2]).alias(out))


def best_items(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest finite scores, largest first and equal ones in order."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    near = np.flatnonzero((scores >= least) & np.isfinite(scores))
    return near[np.argsort(-scores[near], kind="stable")][:k]


def recommend(model: RatingModel, ratings: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For every user of ``ratings`` the ``k`` items with the highest expected rating: ``user_id, rank, item_id, predicted``.

    Only items of ``items`` that somebody rated are recommended, and none that the user has a row for, rated or not.
    Equal predictions go to the smaller item id. The items are dealt into blocks of a bounded size; each task scores
    its users against one broadcast block at a time, and the best of each block are ranked together.
    """
    spark = ratings.sparkSession
    ship_package(spark)
    offered = model.items.join(items.select("item_id").distinct(), "item_id", "left_semi")
    known = ratings.groupBy("user_id").agg(F.collect_set("item_id").alias("known"))
    users = known.join(model.users, "user_id", "left").select("user_id", "known", F.coalesce("bias", F.lit(0.0)).alias("bias"), "factors")
    blocks = max(1, math.ceil(offered.count() / BLOCK_ITEMS))
    parts = []
    for number in range(blocks):
        block = offered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toPandas().sort_values("item_id")
        if block.empty:
            continue
        width = max(0 if one is None else len(one) for one in block["factors"])
        matrix = np.array([np.zeros(width) if one is None else one for one in block["factors"]], np.float64)
        shared = spark.sparkContext.broadcast((block["item_id"].to_numpy(), block["bias"].to_numpy(), matrix))
        parts.append(users.mapInPandas(_scorer(shared, model.mean, k), "user_id long, item_id long, predicted double"))
    if not parts:
        return users.select("user_id", F.lit(0).alias("rank"), F.col("user_id").alias("item_id"), F.col("bias").alias("predicted")).limit(0)
    best = parts[0]
    for part in parts[1:]:
        best = best.union(part)
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "item_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "predicted")


def _scorer(shared, mean: float, k: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, bias, matrix = shared.value
        step = max(1, SCORES // len(items))
        for batch in batches:
            for at in range(0, len(batch), step):
                users = batch.iloc[at : at + step]
                own = np.array([np.zeros(matrix.shape[1]) if one is None else one for one in users["factors"]], np.float64)
                scores = mean + users["bias"].to_numpy()[:, None] + bias + own @ matrix.T
                rows = []
                for user, known, row in zip(users["user_id"], users["known"], scores, strict=True):
                    row[np.isin(items, known)] = -np.inf
                    rows += [(user, items[i], row[i]) for i in best_items(row, k)]
                yield pd.DataFrame(rows, columns=["user_id", "item_id", "predicted"])

    return score


def _by_square(product: Column, squares: Column) -> list[Column]:
    """Sort keys that order product² / squares exactly: whole part, 18 digits, and what is left of them."""
    exact = lambda value: value.cast("decimal(19,0)")
    whole = lambda a, b: F.call_function("div", a, b)
    square = (exact(product) * exact(product)).cast("decimal(38,0)")
    first = whole(square, exact(squares))
    left = (square - exact(first) * exact(squares)).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    second = whole(left, exact(squares))
    rest = (left - exact(second) * exact(squares)).cast("double") / squares
    return [first, second, rest]


def _blocks(rated: DataFrame, items: DataFrame) -> int:
    """How many blocks to deal the items into, so that the pairs between two blocks suit one task."""
    per_user = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    made = per_user.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    different = min(made, items.count() ** 2 / 2)
    return max(1, math.ceil(math.sqrt(2 * max(different / PAIRS_HELD, made / PAIRS_MADE))))


def _rated_together(rated: DataFrame, blocks: int) -> DataFrame:
    """Each pair of items that a user of ``rated(user_id, item_id, rating, squares)`` rated both, once: how many did, and the
    sum of the products of their ratings.

    The items are dealt into ``blocks``, and each task counts the pairs between two of them, or within one, for all users.
    So it holds only these pairs, and they are not shuffled. A rating goes to the tasks of those blocks that its user rated.
    """
    rated = rated.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    met = rated.select("user_id", F.col("block").alias("other_block")).distinct()
    high, low = F.greatest("block", "other_block"), F.least("block", "other_block")
    task = (high * (high + 1) / 2 + low).cast("int")
    dealt = split_join(rated, met, "user_id", rows=1000).withColumn("task", task)
    tasks = blocks * (blocks + 1) // 2
    left = dealt.where("block <= other_block").drop("other_block").repartitionById(tasks, "task")
    right = dealt.where("block >= other_block").select(
        "task", "user_id", F.col("item_id").alias("similar_id"), F.col("rating").alias("other"),
        F.col("squares").alias("other_squares"), F.col("block").alias("similar_block"),
    ).repartitionById(tasks, "task")
    pairs = left.join(right, ["task", "user_id"]).where("block < similar_block or item_id < similar_id")
    return pairs.groupBy("task", "item_id", "similar_id", "squares", "other_squares").agg(
        F.count(F.lit(1)).alias("common_users"), F.sum(F.col("rating") * F.col("other")).alias("product")
    )


def similar_items(ratings: DataFrame, items: DataFrame, k: int = 10, least_common: int = 5) -> DataFrame:
    """Per item of ``items`` the ``k`` most similar others: ``item_id, rank, similar_id, common_users, similarity``.

    A user's rating of an item, a whole number from 0, is their last one by ``line_no`` that is not null. The similarity is
    the cosine of the items' ratings over all users; only items with ``least_common`` users in common are compared.
    Equal similarities, compared exactly, go to the smaller id; items rated 0 throughout are similar to none. A user with very many
    ratings is dealt over several tasks.
    """
    rated = ratings.where(F.col("rating").isNotNull()).join(items, "item_id", "left_semi").groupBy("user_id", "item_id")
    rated = rated.agg(F.max_by("rating", "line_no").cast("long").alias("rating"))
    squares = rated.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("squares"), F.count(F.lit(1)).alias("users"))
    squares = squares.where((F.col("users") >= least_common) & (F.col("squares") > 0)).drop("users")
    pairs = _rated_together(rated.join(squares, "item_id"), _blocks(rated, items)).where(F.col("common_users") >= least_common)
    ways = F.array(
        F.struct("item_id", "similar_id", "squares", "other_squares"),
        F.struct(
            F.col("similar_id").alias("item_id"), F.col("item_id").alias("similar_id"),
            F.col("other_squares").alias("squares"), F.col("squares").alias("other_squares"),
        ),
    )
    both = pairs.select(F.inline(ways), "common_users", "product")
    order = Window.partitionBy("item_id").orderBy(*(key.desc() for key in _by_square(F.col("product"), F.col("other_squares"))), "similar_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    similarity = F.col("product") / F.sqrt(F.col("squares").cast("double") * F.col("other_squares"))
    return best.select("item_id", "rank", "similar_id", "common_users", similarity.alias("similarity"))
