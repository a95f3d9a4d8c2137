"""Jobs over user ratings (``ratings``) and item names (``titles``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vltava.operators import recommend, sequence, tables
from vltava.plans.tables import table
from vltava.session import new_output

RATING_COLUMNS = ("line_no", "user_id", "item_id", "rating", "unix_time")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rating value, in value order; null ratings are not counted."""
    return tables.value_histogram(table(spark, data_dir, "ratings"), "rating")


RATING_HISTOGRAM_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS count FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def five_star_share(spark: SparkSession, data_dir: str, target: int = 5) -> DataFrame:
    """Per item: five-star ratings, all ratings and their ratio, for items with at least one five-star rating."""
    return tables.rating_share(table(spark, data_dir, "ratings"), "item_id", "rating", target)


FIVE_STAR_SHARE_SQL = """
SELECT item_id, CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS five_star, CAST(count(rating) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE rating = 5) AS DOUBLE) / count(rating) AS ratio
FROM ratings GROUP BY item_id HAVING count(*) FILTER (WHERE rating = 5) > 0
"""


def top_rated_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten items with most five-star ratings, then named; unnamed chosen items drop out."""
    return tables.top_rated(table(spark, data_dir, "ratings"), table(spark, data_dir, "titles"), k=k)


TOP_RATED_ITEMS_SQL = """
WITH s AS (
  SELECT item_id, CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS five_star, CAST(count(rating) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE rating = 5) AS DOUBLE) / count(rating) AS ratio
  FROM ratings GROUP BY item_id HAVING count(*) FILTER (WHERE rating = 5) > 0
), t AS (
  SELECT CAST(row_number() OVER (ORDER BY five_star DESC, item_id) AS INT) AS rank, * FROM s
  ORDER BY five_star DESC, item_id LIMIT 10
)
SELECT rank, t.item_id, name, five_star, total, ratio FROM t JOIN titles USING (item_id) ORDER BY rank
"""


def contiguous_rating_folds(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Cut the ratings, in file order, into ``k`` consecutive equal blocks and write each fold's sets.

    The folds are computed once and stored; ``test/fold=f`` and ``base/fold=f`` are written from the stored
    copy, each sorted by user then item. Returns every rating with its fold.
    """
    ratings = table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    out = out or new_output(spark, "contiguous_rating_folds")
    sequence.contiguous_folds(ratings, "line_no", k=k).write.parquet(f"{out}/folded")
    folded = spark.read.parquet(f"{out}/folded")
    sequence.write_sorted_sets(folded, f"{out}/test", "fold", ["user_id", "item_id"])
    sequence.write_sorted_sets(sequence.fold_base_sets(folded, k), f"{out}/base", "fold", ["user_id", "item_id"])
    return folded.select(*RATING_COLUMNS, F.col("fold").cast("int"))


CONTIGUOUS_RATING_FOLDS_SQL = """
SELECT line_no, user_id, item_id, rating, unix_time,
       CAST(floor((row_number() OVER (ORDER BY line_no) - 1) * 5 / count(*) OVER ()) + 1 AS INT) AS fold
FROM ratings
"""


def holdout_ratings_per_user(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10, max_test: int = 100_000,
    out: str | None = None,
) -> DataFrame:
    """Hold out each user's ratings ``start..stop`` in file order as test data, at most ``max_test`` overall.

    The split is computed once and stored; ``sets/split=test`` and ``sets/split=base`` are written from the
    stored copy, each sorted by user then item. Returns every rating with its split.
    """
    ratings = table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    out = out or new_output(spark, "holdout_ratings_per_user")
    sequence.holdout_per_key(ratings, "user_id", "line_no", start=start, stop=stop, max_test=max_test).write.parquet(
        f"{out}/marked"
    )
    marked = spark.read.parquet(f"{out}/marked")
    sequence.write_sorted_sets(marked, f"{out}/sets", "split", ["user_id", "item_id"])
    return marked.select(*RATING_COLUMNS, "split")


HOLDOUT_RATINGS_PER_USER_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS ordinal FROM ratings),
c AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS pos FROM o WHERE ordinal BETWEEN 1 AND 10)
SELECT line_no, user_id, item_id, rating, unix_time,
       CASE WHEN line_no IN (SELECT line_no FROM c WHERE pos <= 100000) THEN 'test' ELSE 'base' END AS split
FROM ratings
"""


def user_rating_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of ratings, first and last rating time and the span between them in days, to choose
    how many early ratings a per-user holdout should take. A partial-then-final aggregate per user."""
    ratings = table(spark, data_dir, "ratings")
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.min("unix_time").alias("_first"), F.max("unix_time").alias("_last")
    )
    return per_user.select(
        "user_id",
        F.col("ratings").cast("bigint"),
        F.timestamp_seconds("_first").alias("first_rated"),
        F.timestamp_seconds("_last").alias("last_rated"),
        ((F.col("_last") - F.col("_first")) / 86400.0).alias("span_days"),
    )


USER_RATING_SPAN_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS ratings, to_timestamp(min(unix_time)) AS first_rated,
       to_timestamp(max(unix_time)) AS last_rated, (max(unix_time) - min(unix_time)) / 86400.0 AS span_days
FROM ratings GROUP BY user_id
"""


def rating_model_folds(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Error of the rating model on each of ``k`` consecutive blocks of the ratings, trained on the others.

    ``baseline_rmse`` is the error of always predicting the mean training rating. Only the training rows of a fold reach
    its model, which is stored under ``out/fold_<number>``.
    """
    out = out or new_output(spark, "rating_model_folds")
    ratings = table(spark, data_dir, "ratings").select("line_no", "user_id", "item_id", "rating")
    sequence.contiguous_folds(ratings, "line_no", k=k).where(F.col("rating").isNotNull()).write.parquet(f"{out}/folded")
    folded = spark.read.parquet(f"{out}/folded")
    error = lambda expected: F.sqrt(F.avg(F.pow(F.col("rating") - expected, F.lit(2))))

    def tested(fold: int) -> DataFrame:
        train, test = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        model = recommend.fit_ratings(train, f"{out}/fold_{fold}")
        return recommend.predict_ratings(model, test).agg(
            F.lit(fold).alias("fold"),
            F.lit(train.count()).alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            error(F.lit(model.mean)).alias("baseline_rmse"),
            error(F.col("predicted")).alias("rmse"),
        )

    with ThreadPoolExecutor(k) as pool:  # the folds' jobs share the cluster
        return reduce(DataFrame.union, pool.map(tested, range(1, k + 1)))


def recommend_items(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` named titles that each user has no row for and is expected to rate highest, by a model of all ratings."""
    ratings, titles = table(spark, data_dir, "ratings"), table(spark, data_dir, "titles")
    model = recommend.fit_ratings(ratings, out or new_output(spark, "recommend_items"))
    found = recommend.recommend(model, ratings, titles, k)
    return found.join(titles.select("item_id", "name"), "item_id").select("user_id", "rank", "item_id", "name", "predicted")


def similar_titles(spark: SparkSession, data_dir: str, k: int = 10, least_common: int = 5) -> DataFrame:
    """For every title the ``k`` titles most similar to it by the ratings of the users they share."""
    titles = table(spark, data_dir, "titles").select("item_id", "name")
    found = recommend.similar_items(table(spark, data_dir, "ratings"), titles, k, least_common)
    names = titles.withColumnRenamed("item_id", "similar_id")
    return found.join(names, "similar_id").select("item_id", "rank", "similar_id", "name", "common_users", "similarity")


SIMILAR_TITLES_SQL = """
WITH r AS (
  SELECT user_id, item_id, CAST(arg_max(rating, line_no) AS BIGINT) AS rating FROM ratings
  WHERE rating IS NOT NULL AND item_id IN (SELECT item_id FROM titles) GROUP BY user_id, item_id
),
s AS (SELECT item_id, sum(rating * rating) AS squares FROM r GROUP BY item_id),
p AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS common_users, sum(a.rating * b.rating) AS product
  FROM r a JOIN r b ON b.user_id = a.user_id AND b.item_id <> a.item_id GROUP BY ALL HAVING count(*) >= 5
),
ranked AS (
  SELECT p.*, s.squares, o.squares AS other_squares,
         row_number() OVER (PARTITION BY p.item_id ORDER BY CAST(product * product AS DOUBLE) / o.squares DESC, similar_id) AS rank
  FROM p JOIN s ON s.item_id = p.item_id JOIN s o ON o.item_id = p.similar_id
)
SELECT ranked.item_id, CAST(rank AS INT) AS rank, similar_id, t.name, common_users,
       CAST(product AS DOUBLE) / sqrt(CAST(squares AS DOUBLE) * other_squares) AS similarity
FROM ranked JOIN titles t ON t.item_id = ranked.similar_id WHERE rank <= 10
"""
