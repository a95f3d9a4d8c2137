"""Flight-delay classification and unit-price regression jobs (``flights``, ``part``).

Flights are prepared once (typed, labelled, uncancelled, complete), split by a seeded hash of each row's content and its
number among identical rows, and encoded by one feature pipeline fitted on the training rows. The encoded rows
are written to the work folder and both classifiers read them from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vltava.operators import forecast, ml, tables
from vltava.operators.partitioning import spread
from vltava.plans.tables import table
from vltava.session import new_output

NUMERIC = ("Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance")
CATEGORICAL = ("UniqueCarrier", "Origin", "Dest")
TARGET = "ArrDelay"
LABEL = "delayed"
PREPARED = (*NUMERIC, *CATEGORICAL, TARGET, LABEL)
ROW_KEY = "_row_key"


def _prepared(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    flights = table(spark, data_dir, "flights")
    keep = ()
    if with_key:
        # What a row holds and its number among identical copies, so neither files nor partitions matter.
        alike = Window.partitionBy("_content").orderBy("_content")
        flights = flights.withColumn("_content", F.xxhash64(*flights.columns)).withColumn(
            ROW_KEY, F.xxhash64("_content", F.row_number().over(alike))
        )
        keep = (ROW_KEY,)
    return ml.prepare_labeled(flights, NUMERIC, CATEGORICAL, TARGET, LABEL, keep=keep)


def _require_rows(df: DataFrame, what: str) -> None:
    """Models cannot be fitted on nothing; say so plainly instead of failing inside the fit."""
    if df.limit(1).count() == 0:
        raise ValueError(f"no {what} to fit a model on")


def prepare_flight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, labelled rows of uncancelled flights with no missing values."""
    return _prepared(spark, data_dir).select(*PREPARED)


PREPARE_FLIGHT_LABELS_SQL = """
WITH t AS (
  SELECT TRY_CAST(Year AS DOUBLE) AS Year, TRY_CAST(Month AS DOUBLE) AS Month, TRY_CAST(DayofMonth AS DOUBLE) AS DayofMonth,
         TRY_CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, TRY_CAST(CRSDepTime AS DOUBLE) AS CRSDepTime,
         TRY_CAST(CRSArrTime AS DOUBLE) AS CRSArrTime, TRY_CAST(CRSElapsedTime AS DOUBLE) AS CRSElapsedTime,
         TRY_CAST(Distance AS DOUBLE) AS Distance, UniqueCarrier, Origin, Dest, TRY_CAST(ArrDelay AS DOUBLE) AS ArrDelay
  FROM flights WHERE Cancelled = 0
)
SELECT *, CAST(CASE WHEN ArrDelay > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS delayed FROM t
WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL
  AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND CRSElapsedTime IS NOT NULL AND Distance IS NOT NULL
  AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND ArrDelay IS NOT NULL
"""


def index_flight_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every carrier, origin and destination code, most frequent first (ties by code)."""
    return ml.category_indexes(prepare_flight_labels(spark, data_dir), CATEGORICAL)


INDEX_FLIGHT_CATEGORIES_SQL = f"""
WITH p AS ({PREPARE_FLIGHT_LABELS_SQL}),
s AS (
  SELECT 'UniqueCarrier' AS "column", UniqueCarrier AS value FROM p
  UNION ALL SELECT 'Origin', Origin FROM p
  UNION ALL SELECT 'Dest', Dest FROM p
), c AS (SELECT "column", value, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY ALL)
SELECT "column", value, rows, CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx
FROM c
"""


def flight_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared flight with its dense feature vector: eight numbers, then one-hot carrier, origin, dest."""
    prepared = prepare_flight_labels(spark, data_dir)
    _require_rows(prepared, "prepared flights")
    model = ml.feature_pipeline(NUMERIC, CATEGORICAL, handle_invalid="error").fit(prepared)
    return model.transform(prepared).select(*PREPARED, vector_to_array("features").alias("features"))


def split_flights(spark: SparkSession, data_dir: str, weights=(0.9, 0.1), seed: int = 42) -> DataFrame:
    """Prepared flights, each independently in train or test with the given weights, the same on every run."""
    prepared = _prepared(spark, data_dir, with_key=True)
    return ml.train_test_split(prepared, weights, seed, key=F.col(ROW_KEY)).select(*PREPARED, "split")


def _encoded(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train and test rows with features, encoded once by a pipeline fitted on the training rows."""
    prepared = _prepared(spark, data_dir, with_key=True)
    split = ml.train_test_split(prepared, (0.9, 0.1), seed, key=F.col(ROW_KEY)).drop(ROW_KEY)
    out = new_output(spark, "flight_features")
    spread(split).write.parquet(f"{out}/split")
    stored = spark.read.parquet(f"{out}/split")
    train = stored.where(F.col("split") == "train")
    _require_rows(train, "prepared training flights")
    model = ml.feature_pipeline(NUMERIC, CATEGORICAL).fit(train)
    model.transform(stored).select(*PREPARED, "split", "features").write.parquet(f"{out}/encoded")
    encoded = spark.read.parquet(f"{out}/encoded")
    return encoded.where(F.col("split") == "train"), encoded.where(F.col("split") == "test")


def flight_delay_logistic(spark: SparkSession, data_dir: str, max_iter: int = 5) -> DataFrame:
    """Logistic regression for ``delayed`` fitted on the training flights; predictions for the test flights."""
    train, test = _encoded(spark, data_dir)
    return ml.predict(ml.fit_logistic(train, LABEL, max_iter), test, PREPARED)


def flight_delay_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Depth-five classification tree for ``delayed``; predictions for the test flights."""
    train, test = _encoded(spark, data_dir)
    return ml.predict(ml.fit_tree_classifier(train, LABEL, max_depth), test, PREPARED)


def flight_delay_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the logistic model and the tree on the same held-out flights, features encoded once."""
    train, test = _encoded(spark, data_dir)
    models = {"logistic": ml.fit_logistic(train, LABEL), "tree": ml.fit_tree_classifier(train, LABEL)}
    return ml.compare_accuracy(models, test, LABEL)


def score_next_year_flights(spark: SparkSession, data_dir: str, max_iter: int = 20, out: str | None = None) -> DataFrame:
    """Predict the delays of the latest year with a model of the years before it, stored and read back.

    The model, stored under ``out/model``, holds the encodings too; carriers and airports that it has not seen share one
    level of their own. Only rows of earlier years reach it.
    """
    out = out or new_output(spark, "score_next_year_flights")
    spread(prepare_flight_labels(spark, data_dir)).write.parquet(f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    latest = prepared.agg(F.max("Year")).first()[0]
    past = prepared.where(F.col("Year") < latest) if latest is not None else prepared
    _require_rows(past, "prepared flights of earlier years")
    encoder = ml.feature_pipeline(NUMERIC, CATEGORICAL).fit(past)
    encoder.transform(past).select(LABEL, "features").write.parquet(f"{out}/encoded")
    model = ml.fit_logistic(spark.read.parquet(f"{out}/encoded"), LABEL, max_iter)
    PipelineModel([*encoder.stages, model]).write().save(f"{out}/model")
    return ml.predict(PipelineModel.load(f"{out}/model"), prepared.where(F.col("Year") == latest), PREPARED)


def punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality by carrier and departure airport, per carrier, per airport and overall; null stands for all.

    The delay figures are of flights that were not cancelled and have an arrival delay.
    """
    flights = table(spark, data_dir, "flights").select(
        F.col("UniqueCarrier").alias("carrier"), F.col("Origin").alias("origin"), "Cancelled", "Diverted", "ArrDelay"
    )
    delay = F.when(F.col("Cancelled") == 0, F.col("ArrDelay").try_cast("double"))
    sums = {"cancelled": F.col("Cancelled") == 1, "diverted": F.col("Diverted") == 1}
    return tables.totals_by_level(flights, ["carrier", "origin"], sums, delay).select(
        "carrier", "origin", F.col("rows").alias("flights"), "cancelled", "diverted", F.col("valued").alias("arrived"),
        F.when(F.col("valued") > 0, F.col("above_zero") / F.col("valued")).alias("delayed_share"),
        F.when(F.col("valued") > 0, F.col("total") / F.col("valued")).alias("mean_delay"),
        F.col("quantile").alias("p90_delay"),
    )


PUNCTUALITY_REPORT_SQL = """
WITH f AS (
  SELECT UniqueCarrier AS carrier, Origin AS origin, Cancelled, Diverted,
         CASE WHEN Cancelled = 0 THEN TRY_CAST(ArrDelay AS DOUBLE) END AS delay
  FROM flights
)
SELECT carrier, origin, CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted, CAST(count(delay) AS BIGINT) AS arrived,
       CAST(count(*) FILTER (WHERE delay > 0) AS DOUBLE) / nullif(count(delay), 0) AS delayed_share, avg(delay) AS mean_delay,
       list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((9 * count(delay) + 9) // 10 AS BIGINT)] AS p90_delay
FROM f GROUP BY GROUPING SETS ((carrier, origin), (carrier), (origin), ())
"""


def unit_price_tree(spark: SparkSession, data_dir: str, seed: int = 42, max_depth: int = 5) -> DataFrame:
    """Regression tree for unit price from two numeric features; predictions for held-out rows."""
    part = table(spark, data_dir, "part").select(
        "p_partkey", "p_size", "p_retailprice",
        F.col("p_partkey").cast("double").alias("f_key"), F.col("p_size").cast("double").alias("f_size"),
    ).na.drop(subset=["p_partkey", "p_size", "p_retailprice"])
    split = ml.train_test_split(part, (0.9, 0.1), seed, key=F.col("p_partkey"))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    _require_rows(train, "training parts")
    model = ml.fit_tree_regressor(train, ["f_key", "f_size"], "p_retailprice", max_depth, seed)
    return ml.predict(model, test, ["p_partkey", "p_size", "p_retailprice"], with_probability=False)


def forecast_late_flights(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """How many flights of each departure airport arrive late on each of the last ``days`` days, forecast from the days before.

    The true numbers stand beside the forecasts. Flights without a valid date are left out.
    """
    parts = [F.col(name).try_cast("int") for name in ("Year", "Month", "DayofMonth")]
    day = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    late = (F.col("Cancelled").try_cast("int") == 0) & (F.col("ArrDelay").try_cast("double") > 0)
    flights = table(spark, data_dir, "flights").select(F.col("Origin").alias("origin"), day.alias("day"), late.alias("late"))
    counts = flights.where("day is not null").groupBy("origin", "day").agg(F.count_if("late").alias("n"))
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return counts.select("origin", "day", F.lit(0.0).alias("forecast"), F.col("n").alias("late_flights"))
    expected = forecast.daily_forecast(counts, "origin", first, last - dt.timedelta(days - 1), days)
    both = expected.join(counts, ["origin", "day"], "left")
    return both.select("origin", "day", "forecast", F.coalesce("n", F.lit(0)).alias("late_flights"))
