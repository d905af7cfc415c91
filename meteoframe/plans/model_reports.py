"""Named model reports over a dataset folder: fits with the fixed presets, tuning jobs,
parameter sweeps, saved models and model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import evaluation as E
from ..operators.models import (PREDICTION, assembled, coefficients, feature_importances, fit, fit_many,
                                load_model, loss_curve, predict, save_model)
from ..operators.splits import head_rows
from ..operators.tuning import param_sweep as _sweep
from ..session import join_path, new_run_dir
from ..sources.tables import written
from .datasets import clean_table, test_table, train_table
from .training import (CHRONO, evaluate_and_save, search_train_evaluate, summary_row, training_frame,
                       tuning_folds)


def _frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return training_frame(train_table(spark, folder)), training_frame(test_table(spark, folder))


def _fit_metrics(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    train, test = _frames(spark, folder)
    model = fit(train, P.FEATURES, P.LABEL, kind, P.FIXED_PARAMS[kind], "minmax", P.SEED)
    both = (predict(model, train).withColumn("split", F.lit("train"))
            .unionByName(predict(model, test).withColumn("split", F.lit("test"))))
    return (E.metrics(both, P.LABEL, PREDICTION, by=["split"])
            .select(F.lit(kind).alias("model"), "split", "n_rows", "rmse", "mae", "r2", "mape"))


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Forest (fixed preset, seed 42) on all training rows; train and test metrics."""
    return _fit_metrics(spark, folder, "rf")


def gradient_boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_metrics(spark, folder, "gbt")


def elastic_net_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_metrics(spark, folder, "elastic")


def fit_and_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (fixed preset) fitted on all training rows; a prediction for every train and
    test row."""
    train, test = _frames(spark, folder)
    model = fit(train, P.FEATURES, P.LABEL, "elastic", P.FIXED_PARAMS["elastic"])
    keep = [P.KEY, P.TIME, P.LABEL]
    return (predict(model, train, keep).select(F.lit("train").alias("split"), *keep, PREDICTION)
            .unionByName(predict(model, test, keep).select(F.lit("test").alias("split"), *keep, PREDICTION)))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 features of each clean row as one ordered array; a NULL feature is an error."""
    c = training_frame(clean_table(spark, folder))
    return assembled(c, P.FEATURES).select(P.KEY, P.TIME, P.LABEL, "features")


def feature_importances_report(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _frames(spark, folder)
    model = fit(train, P.FEATURES, P.LABEL, "rf", P.FIXED_PARAMS["rf"])
    return feature_importances(spark, model, P.FEATURES)


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _frames(spark, folder)
    model = fit(train, P.FEATURES, P.LABEL, "elastic", P.FIXED_PARAMS["elastic"])
    return coefficients(spark, model, P.FEATURES)


def loss_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss per iteration of the elastic net and of the boosted trees (fixed presets)."""
    train, _ = _frames(spark, folder)
    kinds = ("elastic", "gbt")
    models = fit_many(train, [(P.FEATURES, k, P.FIXED_PARAMS[k]) for k in kinds], P.LABEL)
    out = None
    for kind, model in zip(kinds, models):
        curve = loss_curve(spark, model, train, P.LABEL).select(F.lit(kind).alias("model"), "iteration", "loss")
        out = curve if out is None else out.unionByName(curve)
    return out


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of the three fixed-preset models and the persistence forecast, side by side."""
    train, test = _frames(spark, folder)
    preds = test.select(P.KEY, P.TIME, P.LABEL, F.col("TMP_lag1").alias(PREDICTION)).withColumn("model", F.lit("persistence"))
    kinds = ("rf", "gbt", "elastic")
    models = fit_many(train, [(P.FEATURES, k, P.FIXED_PARAMS[k]) for k in kinds], P.LABEL)
    for kind, model in zip(kinds, models):
        preds = preds.unionByName(predict(model, test, [P.KEY, P.TIME, P.LABEL]).withColumn("model", F.lit(kind)))
    return E.metrics(preds, P.LABEL, PREDICTION, by=["model"]).select("model", "n_rows", "rmse", "mae", "r2", "mape")


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the fitted pipeline (assembler, scaler, model), reloads it and compares predictions."""
    train, test = _frames(spark, folder)
    model = fit(train, P.FEATURES, P.LABEL, "elastic", P.FIXED_PARAMS["elastic"])
    path = join_path(new_run_dir(spark, "model"), "elastic")
    save_model(model, path)
    save_model(model, path, overwrite=True)  # replacing earlier output
    again = load_model(path)
    keep = [P.KEY, P.TIME, P.LABEL]
    a = predict(model, test, keep)
    b = predict(again, test, keep).withColumnRenamed(PREDICTION, "reloaded_prediction")
    return a.join(b, keep).select(*keep, PREDICTION, "reloaded_prediction",
                                  (F.col(PREDICTION) == F.col("reloaded_prediction")).alias("same"))


def param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold RMSE of the elastic net for each regParam value, elasticNetParam fixed."""
    train, _ = _frames(spark, folder)
    folded, _ = tuning_folds(train, 0.01, 4)
    _, name, values, base = P.SWEEPS[1]
    base = dict(base, maxIter=100)
    return _sweep(folded, P.FEATURES, P.LABEL, "elastic", name, values, base).withColumn("model", F.lit("elastic"))


def single_param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep job: boosting step sizes and both elastic-net penalties, each in input order."""
    train, _ = _frames(spark, folder)
    folded, _ = tuning_folds(train, 0.01, 4)
    folded = folded.persist()
    out = None
    for kind, name, values, base in P.SWEEPS:
        s = _sweep(folded, P.FEATURES, P.LABEL, kind, name, values, base).withColumn("model", F.lit(kind))
        out = s if out is None else out.unionByName(s)
    return out.select("model", "param", "position", "value", "n_folds", "avg_rmse")


def _search_job(spark: SparkSession, folder: str, kind: str, grid) -> DataFrame:
    train, test = _frames(spark, folder)
    out_dir = new_run_dir(spark, f"{kind}-search")
    report = search_train_evaluate(train, test, kind, grid, out_dir)
    return summary_row(spark, report)


def forest_search_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return _search_job(spark, folder, "rf", P.FOREST_GRID)


def boosted_search_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return _search_job(spark, folder, "gbt", P.BOOSTED_GRID)


def elastic_net_search_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return _search_job(spark, folder, "elastic", P.ELASTIC_GRID)


def fixed_model_report(spark: SparkSession, folder: str, kind: str = "gbt") -> DataFrame:
    """Fits one model with its fixed preset; train and test metrics (diagnostics are written next
    to the saved model)."""
    train, test = _frames(spark, folder)
    report = evaluate_and_save(train, test, kind, P.FIXED_PARAMS[kind], new_run_dir(spark, f"{kind}-report"))
    rows = [(report["model"], s, m["n_rows"], m["rmse"], m["mae"], m["r2"], m["mape"], report["model_path"])
            for s, m in sorted(report["metrics"].items(), key=lambda kv: kv[0] != "train")]
    return spark.createDataFrame(rows, "model string, split string, n_rows bigint, rmse double, mae double, "
                                       "r2 double, mape double, model_path string")


def small_data_forest_search(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke job: the first 1,000 training and 50 test rows in time order, gap minutes as the only
    feature, the six-set forest search, a refit and test metrics."""
    train, test = _frames(spark, folder)
    # Written, so that the jobs of the search do not look for them in the whole tables again and again.
    train = written(head_rows(train, 1000, CHRONO), "first-train")
    test = written(head_rows(test, 50, CHRONO), "first-test")
    out_dir = new_run_dir(spark, "small-forest")
    report = search_train_evaluate(train, test, "rf", P.SMALL_FOREST_GRID, out_dir,
                                   features=["dt_min"], fraction=0.1)
    return summary_row(spark, report)


def forecast_feature_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of the elastic net and the forest (fixed presets) with all 24 features and
    with the 22 that exclude ``time_speed`` and ``time_a``, which are built from the current
    temperature. Only the second set measures forecast skill."""
    train, test = _frames(spark, folder)
    runs = [(kind, label, feats) for kind in ("elastic", "rf")
            for label, feats in (("all", P.FEATURES), ("forecast", P.FORECAST_FEATURES))]
    models = fit_many(train, [(feats, kind, P.FIXED_PARAMS[kind]) for kind, _, feats in runs], P.LABEL)
    out = None
    for (kind, label, feats), model in zip(runs, models):
        m = (E.metrics(predict(model, test), P.LABEL, PREDICTION)
             .select(F.lit(kind).alias("model"), F.lit(label).alias("features"),
                     F.lit(len(feats)).alias("n_features"), "n_rows", "rmse", "mae", "r2", "mape"))
        out = m if out is None else out.unionByName(m)
    return out
