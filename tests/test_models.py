"""Flight and price models: shapes, indexes and quality bars."""

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from vltava.operators import ml
from vltava.plans import flights
from vltava.session import new_output


def test_accuracy_beats_majority(spark, sf):
    acc = {r["model"]: (r["accuracy"], r["test_rows"]) for r in flights.flight_delay_accuracy(spark, sf).collect()}
    split = flights.split_flights(spark, sf).where("split = 'test'")
    n = split.count()
    positive = split.agg(F.avg("delayed")).first()[0]
    majority = max(positive, 1 - positive)
    assert set(acc) == {"logistic", "tree"}
    for accuracy, rows in acc.values():
        assert rows == n
        assert accuracy >= majority + 0.02


def test_predictions_have_probabilities(spark, sf):
    for job in (flights.flight_delay_logistic, flights.flight_delay_tree):
        df = job(spark, sf)
        assert df.columns == [*flights.PREPARED, "prediction", "probability"]
        bad = df.where(~F.col("prediction").isin(0.0, 1.0) | (F.col("probability") < 0) | (F.col("probability") > 1))
        assert bad.count() == 0


def test_training_rows_are_dealt_by_their_width(spark):
    wide = spark.createDataFrame([(float(i % 2), Vectors.sparse(1000, {i: 1.0})) for i in range(600)], ["label", "features"]).coalesce(1)
    dealt = ml.dealt_for_fitting(wide, values=100_000)
    sizes = [len(rows) for rows in dealt.rdd.glom().collect()]
    assert sum(sizes) == 600 and max(sizes) <= 110
    assert ml.dealt_for_fitting(wide, values=600_000) is wide


def test_feature_vectors_follow_indexes(spark, sf):
    vec = flights.flight_feature_vectors(spark, sf)
    idx = {(r["column"], r["value"]): int(r["idx"]) for r in flights.index_flight_categories(spark, sf).collect()}
    sizes = {c: sum(1 for (col, _) in idx if col == c) - 1 for c in flights.CATEGORICAL}
    row = vec.first()
    assert len(row["features"]) == 8 + sum(sizes.values())
    offset = 8
    for c in flights.CATEGORICAL:
        block = row["features"][offset:offset + sizes[c]]
        i = idx[(c, row[c])]
        assert block == [1.0 if j == i else 0.0 for j in range(sizes[c])]
        offset += sizes[c]


def test_split_is_complete_and_stable(spark, sf):
    a = flights.split_flights(spark, sf)
    assert a.count() == flights.prepare_flight_labels(spark, sf).count()
    b = flights.split_flights(spark, sf)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_price_tree_beats_mean(spark, sf):
    pred = flights.unit_price_tree(spark, sf)
    part = spark.read.parquet(f"{sf}/part.parquet")
    test_keys = pred.select("p_partkey")
    train_mean = part.join(test_keys, "p_partkey", "left_anti").agg(F.avg("p_retailprice")).first()[0]
    err = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("p_retailprice")) ** 2)).alias("tree"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("p_retailprice")) ** 2)).alias("mean"),
    ).first()
    assert err["tree"] <= err["mean"]


def test_empty_input_fails_plainly(spark, tiny, tmp_path):
    import pytest

    empty = tmp_path / "empty"
    spark.read.parquet(f"{tiny}/flights.parquet").limit(0).write.parquet(str(empty / "flights.parquet"))
    with pytest.raises(ValueError, match="no prepared"):
        flights.flight_delay_accuracy(spark, str(empty))


def test_latest_year_is_predicted_by_a_stored_model_of_the_years_before(spark, sf):
    out = new_output(spark, "test")
    scored = flights.score_next_year_flights(spark, sf, out=out)
    assert scored.columns == [*flights.PREPARED, "prediction", "probability"]
    prepared = flights.prepare_flight_labels(spark, sf)
    latest = prepared.agg(F.max("Year")).first()[0]
    assert scored.count() == prepared.where(F.col("Year") == latest).count()
    right, delayed, least, most = scored.agg(
        F.avg((F.col("prediction") == F.col("delayed")).cast("int")), F.avg("delayed"), F.min("probability"), F.max("probability")
    ).first()
    assert right >= max(delayed, 1 - delayed) + 0.02 and 0 <= least <= most <= 1
    learned = PipelineModel.load(f"{out}/model").stages[0].labelsArray[1]
    assert set(learned) == {row.Origin for row in prepared.where(F.col("Year") < latest).select("Origin").distinct().collect()}
