"""The training jobs and model reports: what they write and return fits together."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meteoframe import presets as P
from meteoframe.operators import evaluation as E
from meteoframe.plans import datasets as D
from meteoframe.plans import model_reports as M
from meteoframe.plans.training import evaluate_and_save, search_train_evaluate, training_frame
from meteoframe.session import new_run_dir

from .conftest import data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def frames(spark, folder):
    return training_frame(D.train_table(spark, folder)), training_frame(D.test_table(spark, folder))


def test_metrics_and_residuals_come_from_the_written_predictions(spark, frames):
    report = evaluate_and_save(*frames, "elastic", P.FIXED_PARAMS["elastic"], new_run_dir(spark, "report"))
    written = spark.read.parquet(report["predictions"])
    assert written.columns == ["split", P.KEY, P.TIME, "label", "prediction"]
    for name, rows in zip(("train", "test"), frames):
        own = written.where(F.col("split") == name)
        assert own.count() == rows.count() == report["metrics"][name]["n_rows"]
        error = F.col("label") - F.col("prediction")
        rmse = own.agg(F.sqrt(F.avg(error * error))).first()[0]
        assert math.isclose(rmse, report["metrics"][name]["rmse"], rel_tol=1e-9)
    assert spark.read.parquet(report["residual_summary"]).count() > 0
    assert spark.read.parquet(report["coefficients"]).count() >= len(P.FEATURES)


def test_search_refits_the_set_with_the_lowest_mean_error(spark, frames):
    report = search_train_evaluate(*frames, "elastic", P.ELASTIC_GRID[:3], new_run_dir(spark, "search"), fraction=0.1)
    ranked = spark.read.parquet(report["search"]).collect()
    best = min(ranked, key=lambda r: r["avg_score"])
    assert best["best"] and math.isclose(best["avg_score"], report["cv_rmse"])
    assert report["best_params"] == P.ELASTIC_GRID[best["param_id"] - 1]


def test_sweep_keeps_the_order_of_its_values(spark, folder):
    rows = M.param_sweep(spark, folder).orderBy("position").collect()
    assert [r["value"] for r in rows] == P.SWEEPS[1][2]
    assert all(r["n_folds"] > 0 and r["avg_rmse"] > 0 for r in rows)


def test_a_reloaded_model_predicts_the_same(spark, folder, frames):
    rows = M.model_save_reload(spark, folder)
    assert rows.count() == frames[1].count() and rows.where("NOT same").count() == 0


def test_coefficients_name_all_features_and_metrics_match_predictions(spark, folder):
    terms = M.linear_coefficients(spark, folder).collect()
    assert {r[0] for r in terms} >= set(P.FEATURES)
    scored = M.fit_and_predict(spark, folder)
    got = E.metrics(scored, P.LABEL, "prediction", by=["split"]).collect()
    fitted = {r["split"]: r for r in M.elastic_net_fit(spark, folder).collect()}
    assert {r["split"] for r in got} == {"train", "test"}
    assert all(math.isclose(r["rmse"], fitted[r["split"]]["rmse"], rel_tol=1e-6) for r in got)


def test_comparison_has_the_baseline_and_each_model_over_the_same_rows(spark, folder, frames):
    rows = {r["model"]: r for r in M.model_comparison(spark, folder).collect()}
    assert set(rows) == {"persistence", "rf", "gbt", "elastic"}
    assert {r["n_rows"] for r in rows.values()} == {frames[1].count()}
    last = frames[1].agg(F.sqrt(F.avg((F.col(P.LABEL) - F.col("TMP_lag1")) ** 2))).first()[0]
    assert math.isclose(rows["persistence"]["rmse"], last, rel_tol=1e-9)


def test_loss_falls_from_first_to_last_iteration(spark, folder):
    rows = M.loss_curves(spark, folder).collect()
    for kind in ("elastic", "gbt"):
        losses = [r["loss"] for r in sorted(rows, key=lambda r: r["iteration"]) if r["model"] == kind]
        assert len(losses) > 1 and losses[-1] < losses[0]


def test_small_search_looks_for_its_rows_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(M, "search_train_evaluate", lambda train, test, *_, **__: seen.extend([train, test]))
    monkeypatch.setattr(M, "summary_row", lambda spark, report: None)
    M.small_data_forest_search(spark, data_folder("sf0.001"))
    for df in seen:
        assert "Limit" not in df._jdf.queryExecution().optimizedPlan().toString()
