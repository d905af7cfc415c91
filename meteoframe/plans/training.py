"""Training jobs: tune on a stride sample with expanding-window folds, refit on every training
row, score the test rows, save the model and write the diagnostics as tables.
"""

from __future__ import annotations

import json
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.decode import to_number
from ..operators import evaluation as E
from ..operators.models import (PREDICTION, coefficients, feature_importances, fit, loss_curve,
                                model_kind, predict, save_model)
from ..operators.splits import prefix_folds, stride_sample, stride_step, with_row_index
from ..operators.tuning import best_params, cross_validate, rank_parameters
from ..session import join_path
from ..sources.tables import written

CHRONO = [P.TIME, P.KEY]


def training_frame(df: DataFrame) -> DataFrame:
    """Model input: elevation read as a number."""
    return df.withColumn("ELEVATION", to_number("ELEVATION"))


def tuning_folds(train: DataFrame, fraction: float = 0.01, k: int = 4) -> tuple[DataFrame, int]:
    """Stride sample of the training rows in time order, cut into expanding-window folds; and its size.

    The sample is written first, so the index over all rows is built once."""
    step = stride_step(fraction)
    sample = stride_sample(with_row_index(train, CHRONO), fraction)
    sample = written(sample.withColumn("pos", F.floor(F.col("idx") / F.lit(step)).cast("long")), "sample")
    n = sample.count()
    return prefix_folds(sample, n, k), n


def _write(df: DataFrame, path: str, mode: str) -> str:
    df.write.mode(mode).parquet(path)
    return path


def evaluate_and_save(train: DataFrame, test: DataFrame, kind: str, params: dict, out_dir: str, *,
                      features: Sequence[str] = P.FEATURES, label: str = P.LABEL,
                      scaler: str = "minmax", mode: str = "overwrite") -> dict:
    """Fits on all training rows, scores both sets, writes the predictions and diagnostics and saves
    the model. Metrics and residuals are taken from the written predictions."""
    spark = train.sparkSession
    kind = model_kind(kind)
    model = fit(train, features, label, kind, params, scaler, P.SEED)
    loss = loss_curve(spark, model, train, label)  # before saving: a reloaded model has no summary
    scored = [predict(model, rows).select(F.lit(name).alias("split"), P.KEY, P.TIME, F.col(label).alias("label"), PREDICTION)
              for name, rows in (("train", train), ("test", test))]
    predictions = _write(scored[0].unionByName(scored[1]), join_path(out_dir, "predictions"), mode)
    both = spark.read.parquet(predictions)
    split_metrics = E.metrics(both, "label", PREDICTION, by=["split"]).collect()
    res = E.residuals(both.where("split = 'test'").drop("split"), "label", PREDICTION)
    out = {"model": kind, "params": params, "predictions": predictions,
           "metrics": {r["split"]: r.asDict() for r in split_metrics}}
    out["loss_curve"] = _write(loss, join_path(out_dir, "loss_curve"), mode)
    out["residual_summary"] = _write(E.residual_summary(res), join_path(out_dir, "residual_summary"), mode)
    out["residual_percentiles"] = _write(E.residual_percentiles(res), join_path(out_dir, "residual_percentiles"), mode)
    if kind == "elastic":
        out["coefficients"] = _write(coefficients(spark, model, features), join_path(out_dir, "coefficients"), mode)
    else:
        out["feature_importances"] = _write(feature_importances(spark, model, features),
                                            join_path(out_dir, "feature_importances"), mode)
    out["model_path"] = save_model(model, join_path(out_dir, "model"), overwrite=(mode == "overwrite"))
    return out


def search_train_evaluate(train: DataFrame, test: DataFrame, kind: str, grid: Sequence[dict], out_dir: str, *,
                          features: Sequence[str] = P.FEATURES, label: str = P.LABEL, fraction: float = 0.01,
                          k: int = 4, scaler: str = "minmax", mode: str = "overwrite",
                          metric: str = "rmse") -> dict:
    """Tunes on the stride sample, refits the best parameters on all training rows and evaluates.

    ``metric`` is rmse, mae or r2; r2 is maximised, the errors minimised."""
    folded, n = tuning_folds(train, fraction, k)
    scores = cross_validate(folded, features, label, kind, grid, scaler, metric, P.SEED)
    ranked = rank_parameters(scores, grid, larger_is_better=(metric == "r2"))
    _write(ranked, join_path(out_dir, "search"), mode)
    best = best_params(ranked, grid)
    cv = ranked.where(F.col("best")).first()["avg_score"]
    out = evaluate_and_save(train, test, kind, best, out_dir, features=features, label=label,
                            scaler=scaler, mode=mode)
    out.update({"best_params": best, "cv_rmse": cv, "n_sample": n, "search": join_path(out_dir, "search")})
    return out


def summary_row(spark, report: dict) -> DataFrame:
    """One row describing a training run."""
    test = report["metrics"].get("test", {})
    train = report["metrics"].get("train", {})
    row = (report["model"], json.dumps(report.get("best_params", report.get("params")), sort_keys=True),
           report.get("cv_rmse"), train.get("n_rows"), test.get("n_rows"), train.get("rmse"),
           test.get("rmse"), test.get("mae"), test.get("r2"), test.get("mape"), report["model_path"])
    return spark.createDataFrame([row], "model string, params string, cv_rmse double, n_train bigint, "
                                        "n_test bigint, train_rmse double, test_rmse double, test_mae double, "
                                        "test_r2 double, test_mape double, model_path string")
