"""Model invariants on the smallest dataset: MLlib fits are checked by properties, not values."""

from __future__ import annotations

import math
import time

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from meteoframe import presets as P
from meteoframe.operators import evaluation as E, models
from meteoframe.operators.models import (PREDICTION, feature_importances, fit, load_model, loss_curve,
                                         model_kind, predict, save_model)
from meteoframe.plans import model_reports as M
from meteoframe.plans import split_reports as S
from meteoframe.plans import datasets as D
from meteoframe.plans.training import training_frame
from meteoframe.session import new_run_dir

from .conftest import data_folder

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def frames(spark):
    path = data_folder(FOLDER)
    return training_frame(D.train_table(spark, path)).persist(), training_frame(D.test_table(spark, path)).persist()


def test_forest_beats_the_mean_and_importances_sum_to_one(spark, frames):
    train, test = frames
    model = fit(train, P.FEATURES, P.LABEL, "rf", {"numTrees": 20, "maxDepth": 5})
    m = E.metrics(predict(model, test), P.LABEL, PREDICTION).first()
    assert m["r2"] > 0.5
    imp = feature_importances(spark, model, P.FEATURES).collect()
    assert len(imp) == 24 and math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_boosting_loss_curve_ends_at_training_mse(spark, frames):
    train, _ = frames
    model = fit(train, P.FEATURES, P.LABEL, "gbt", {"maxIter": 5, "maxDepth": 3})
    curve = loss_curve(spark, model, train).orderBy("iteration").collect()
    assert [r["iteration"] for r in curve] == [1, 2, 3, 4, 5]
    mse = E.metrics(predict(model, train), P.LABEL, PREDICTION).first()["rmse"] ** 2
    assert math.isclose(curve[-1]["loss"], mse, rel_tol=1e-6)
    losses = [r["loss"] for r in curve]
    assert losses == sorted(losses, reverse=True)


def test_saved_model_predicts_the_same(spark, frames):
    train, test = frames
    model = fit(train, P.FEATURES, P.LABEL, "elastic", P.FIXED_PARAMS["elastic"])
    path = new_run_dir(spark, "model-test") + "/m"
    save_model(model, path)
    save_model(model, path, overwrite=True)
    again = load_model(path)
    a = predict(model, test, [P.KEY, P.TIME])
    b = predict(again, test, [P.KEY, P.TIME]).withColumnRenamed(PREDICTION, "p2")
    assert a.join(b, [P.KEY, P.TIME]).where(F.col(PREDICTION) != F.col("p2")).count() == 0


def test_one_feature_closed_form_matches_mllib(spark):
    path = data_folder(FOLDER)
    closed = {r["term"]: r["value"] for r in S.single_feature_elastic_net(spark, path).collect()}
    train = D.train_table(spark, path)
    fixed = dict(P.FIXED_PARAMS["elastic"], tol=1e-12, maxIter=1000)
    model = fit(train, ["TMP_lag1"], P.LABEL, "elastic", fixed)
    lr = model.stages[-1]
    assert math.isclose(lr.intercept, closed["intercept"], rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(lr.coefficients[0], closed["TMP_lag1"], rel_tol=1e-6)


def test_model_names():
    assert model_kind("gbrt") == model_kind("gbtr") == "gbt"
    with pytest.raises(ValueError):
        model_kind("svm")


def test_assembled_features_in_order(spark):
    row = M.assemble_features(spark, data_folder("sf0.001")).first()
    assert len(row["features"]) == 24 and row["features"][0] > 0  # dt_min first


def test_numeric_feature_default(spark, frames):
    from meteoframe.operators.models import numeric_features
    train, _ = frames
    feats = numeric_features(train, exclude=[P.LABEL, P.TIME])
    assert feats == P.FEATURES


def test_trees_over_many_rows_are_fitted_one_after_the_other(spark, monkeypatch):
    running, most = [], []

    def fake(train, features, *_):
        running.append(features)
        most.append(len(running))
        time.sleep(0.2)
        running.remove(features)
        return features

    monkeypatch.setattr(models, "fit", fake)
    specs = [(["a"], "rf", {}), (["b"], "gbt", {}), (["c"], "elastic", {})]
    assert models.fit_many(spark.range(10), specs, P.LABEL) == [["a"], ["b"], ["c"]] and max(most) > 1
    most.clear()
    monkeypatch.setattr(models, "SHARED_ROWS", 5)
    assert models.fit_many(spark.range(10), specs, P.LABEL) == [["a"], ["b"], ["c"]] and max(most) == 1
