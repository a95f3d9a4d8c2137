"""Labelled-row preparation, categorical encoding, seeded splits and Spark ML pipelines.

Fitting is distributed by Spark ML (indexer counts, gradient aggregation, tree split statistics). Features are
encoded once and written to the work folder, so both classifiers train on the same stored vectors instead of
recomputing the preparation and the indexers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES_PER_TASK = 1 << 25  # 128 MB in a tree, at 4 bytes each


def prepare_labeled(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    target: str,
    label: str = "delayed",
    cancelled: str | None = "Cancelled",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast ``numeric`` (and ``target``) to double (non-numbers become null), label ``target > 0`` as 1.0,
    keep uncancelled rows, then drop every row with a null in any output column. Repeats stay."""
    rows = df if cancelled is None else df.where(F.col(cancelled) == 0)
    cols = [F.col(c).try_cast("double").alias(c) for c in numeric]
    cols += [F.col(c) for c in categorical]
    cols.append(F.col(target).try_cast("double").alias(target))
    cols += [F.col(c) for c in keep]
    typed = rows.select(*cols)
    labelled = typed.withColumn(label, F.when(F.col(target) > 0, 1.0).otherwise(0.0))
    return labelled.na.drop(how="any", subset=[*numeric, *categorical, target])


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index of every value of each column, most frequent first, ties by value: ``(column, value, rows, idx)``.

    This is the order ``StringIndexer`` uses (``frequencyDesc``, ties alphabetical). Counting is one grouped
    aggregate over all columns at once (values stacked); the numbering window runs per column over its
    distinct values only.
    """
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    stacked = df.select(F.explode(F.array(*pairs)).alias("s")).select("s.column", "s.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def index_categories(cols: Sequence[str], handle_invalid: str = "keep") -> StringIndexer:
    """A multi-column ``StringIndexer``; with ``keep`` an unseen value becomes one extra, last level."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols], handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    )


def one_hot(cols: Sequence[str]) -> OneHotEncoder:
    """Sparse one-hot vectors from indexes, dropping the last level."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], dropLast=True)


def assemble_features(numeric: Sequence[str], categorical: Sequence[str], out: str = "features") -> VectorAssembler:
    """Numeric columns first, then one block per categorical column."""
    return VectorAssembler(inputCols=[*numeric, *[f"{c}_vec" for c in categorical]], outputCol=out)


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], handle_invalid: str = "keep") -> Pipeline:
    return Pipeline(
        stages=[index_categories(categorical, handle_invalid), one_hot(categorical), assemble_features(numeric, categorical)]
    )


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.9, 0.1), seed: int = 42, key: Column | None = None,
    out: str = "split",
) -> DataFrame:
    """Add ``split`` (train or test), each row independently with the given probabilities.

    The draw is a seeded hash of ``key`` (a unique row key, such as the file name and row index of the
    source) or of all columns, mapped to [0, 1): the same input and seed give the same split under any
    partitioning, unlike ``randomSplit``. Without a key, exact copies of a row share one draw.
    """
    total = float(sum(weights))
    cut = weights[0] / total
    basis = key if key is not None else F.struct(*[F.col(c) for c in df.columns])
    u = (F.pmod(F.xxhash64(basis, F.lit(seed)), F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return df.withColumn(out, F.when(u < cut, F.lit("train")).otherwise(F.lit("test")))


def dealt_for_fitting(train: DataFrame, features: str = "features", values: int = VALUES_PER_TASK) -> DataFrame:
    """``train`` over so many partitions that each holds about ``values`` feature values at most.

    Fitting keeps its input in memory, where a tree needs room for the zeros of sparse vectors too. Stored, those take
    next to nothing, so partitions that suit reading the files can be many times too large. ``train`` has rows.
    """
    size = train.select(features).first()[0].size
    needed = math.ceil(train.count() * size / values)
    return train if needed <= train.rdd.getNumPartitions() else train.repartition(needed)


def fit_logistic(train: DataFrame, label: str = "delayed", max_iter: int = 5, features: str = "features"):
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter).fit(dealt_for_fitting(train, features))


def fit_tree_classifier(
    train: DataFrame, label: str = "delayed", max_depth: int = 5, features: str = "features", seed: int = 42
):
    tree = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, seed=seed)
    return tree.fit(dealt_for_fitting(train, features))


def fit_tree_regressor(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 5, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, tree]).fit(train)


def predict(model, df: DataFrame, keep: Sequence[str], with_probability: bool = True) -> DataFrame:
    """Held-out rows with ``prediction`` and (for classifiers) the probability of class 1."""
    scored = model.transform(df)
    cols = [*keep, F.col("prediction")]
    if with_probability:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return scored.select(*cols)


def accuracy(scored: DataFrame, label: str = "delayed") -> Column:
    return F.avg((F.col("prediction") == F.col(label)).cast("double"))


def compare_accuracy(models: dict, test: DataFrame, label: str = "delayed") -> DataFrame:
    """Accuracy of each fitted model on the same test rows: ``(model, accuracy, test_rows)``."""
    parts = []
    for name, model in models.items():
        scored = model.transform(test).select(label, "prediction")
        parts.append(
            scored.agg(accuracy(scored, label).alias("accuracy"), F.count(F.lit(1)).cast("bigint").alias("test_rows"))
            .select(F.lit(name).alias("model"), "accuracy", "test_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
