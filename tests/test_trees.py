"""Forests and boosted trees that keep no rows in memory."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from meteoframe.operators import models
from meteoframe.operators.evaluation import metrics
from meteoframe.operators.trees import fit_trees, suits
from meteoframe.session import new_run_dir

FOREST = {"numTrees": 12, "maxDepth": 5, "subsamplingRate": 0.9, "minInstancesPerNode": 5}
BOOSTED = {"maxIter": 12, "maxDepth": 3, "stepSize": 0.2, "minInstancesPerNode": 5}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings: ``y`` depends on ``a`` and ``b``, not on ``c``; ``d`` is always the same."""
    noise = [F.pmod(F.xxhash64(F.lit(i), "id"), F.lit(1000)) / 1000 for i in range(3)]
    df = spark.range(0, 6000, 1, 3).select(noise[0].alias("a"), noise[1].alias("b"), noise[2].alias("c"), F.lit(7.0).alias("d"))
    return df.withColumn("y", F.when(F.col("a") > 0.6, 20.0).otherwise(0.0) + 5 * F.col("b")).persist()


@pytest.fixture
def many_rows(monkeypatch):
    monkeypatch.setattr(models, "SHARED_ROWS", 100)


def _r2(model, rows) -> float:
    return metrics(models.predict(model, rows), "y", models.PREDICTION).first()["r2"]


@pytest.mark.parametrize("kind, params", [("rf", FOREST), ("gbt", BOOSTED)])
def test_trees_over_many_rows_keep_none_in_memory_and_are_as_good(spark, rows, monkeypatch, kind, params):
    features = ["a", "b", "c", "d"]
    usual = _r2(models.fit(rows, features, "y", kind, params), rows)
    monkeypatch.setattr(models, "SHARED_ROWS", 100)
    model = models.fit(rows, features, "y", kind, params)
    assert not type(model.stages[-1]).__module__.startswith("pyspark.")
    assert _r2(model, rows) > usual - 0.02
    shares = {r["feature"]: r["importance"] for r in models.feature_importances(spark, model, features).collect()}
    assert math.isclose(sum(shares.values()), 1.0) and min(shares["a"], shares["b"]) > shares["c"] and shares["d"] == 0


@pytest.mark.parametrize("kind, params", [("rf", FOREST), ("gbt", BOOSTED)])
def test_saved_trees_predict_the_same(spark, rows, many_rows, kind, params):
    model = models.fit(rows, ["a", "b"], "y", kind, params)
    path = models.save_model(model, new_run_dir(spark, "trees") + "/m")
    models.save_model(model, path, overwrite=True)
    told, again = (models.predict(m, rows).select("prediction") for m in (model, models.load_model(path)))
    assert told.exceptAll(again).count() == 0


def test_loss_of_many_rows_ends_at_the_training_error(spark, rows, many_rows):
    model = models.fit(rows, ["a", "b"], "y", "gbt", BOOSTED)
    losses = [r["loss"] for r in models.loss_curve(spark, model, rows, "y").orderBy("iteration").collect()]
    rmse = metrics(models.predict(model, rows), "y", models.PREDICTION).first()["rmse"]
    assert len(losses) == 12 and losses == sorted(losses, reverse=True) and math.isclose(losses[-1], rmse ** 2, rel_tol=1e-9)
    assert models.loss_curve(spark, models.fit(rows, ["a", "b"], "y", "rf", FOREST), rows, "y").count() == 0


def test_one_tree_splits_where_the_error_falls_most(spark):
    # Made up: the label is 1 up to x = 3, 5 up to x = 7, and 6 above.
    df = spark.range(40).select((F.col("id") % 10).cast("double").alias("x"))
    df = df.withColumn("y", F.when(F.col("x") <= 3, 1.0).when(F.col("x") <= 7, 5.0).otherwise(6.0))
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    params = {"maxIter": 1, "maxDepth": 3, "stepSize": 0.1, "maxBins": 32, "subsamplingRate": 1.0, "minInstancesPerNode": 1}
    told = fit_trees(vectors, "features", "y", params, boosted=True).transform(vectors)
    assert told.where(F.abs(F.col("prediction") - F.col("y")) > 1e-9).count() == 0
    one_split = fit_trees(vectors, "features", "y", params | {"maxDepth": 1}, boosted=True).transform(vectors)
    assert {(r[0], round(r[1], 9)) for r in one_split.select(F.col("x") <= 3, "prediction").distinct().collect()} == {
        (True, 1.0), (False, round(32 / 6, 9))}


def test_very_deep_trees_and_very_many_bins_are_left_to_mllib():
    assert suits({}) and suits(FOREST) and suits({"maxBins": 256})
    assert not suits({"maxDepth": 20}) and not suits({"maxBins": 300}) and not suits({"minInfoGain": 0.1})
