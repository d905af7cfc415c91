"""Regression models with MLlib: one registry for forests, boosted trees and the elastic net,
feature pipelines (assembler plus scaler), persistence and model diagnostics as DataFrames.

Fits are MLlib's distributed algorithms; diagnostics are read from the fitted model and returned
as small DataFrames instead of being drawn.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from .trees import fit_trees, suits

RAW_VECTOR = "features_raw"
VECTOR = "features"
PREDICTION = "prediction"

# Most rows of which MLlib's models of trees may each keep a copy in memory (some 600 bytes a row for 100 trees).
SHARED_ROWS = 1_000_000

# Accepted model names and their aliases.
MODEL_NAMES = {"rf": "rf", "forest": "rf", "gbt": "gbt", "gbrt": "gbt", "gbtr": "gbt",
               "boosted": "gbt", "elastic": "elastic", "lr": "elastic", "linear": "elastic"}


def model_kind(name: str) -> str:
    try:
        return MODEL_NAMES[name]
    except KeyError:
        raise ValueError(f"unknown model {name!r}; use one of {sorted(set(MODEL_NAMES))}") from None


def regressor(kind: str, label: str, seed: int = 42, features: str = VECTOR, **params):
    """An unfitted MLlib regressor. Trees use the seed; the elastic net has an intercept and no
    internal standardisation (features are scaled by the pipeline)."""
    kind = model_kind(kind)
    if kind == "rf":
        return RandomForestRegressor(labelCol=label, featuresCol=features, seed=seed, **params)
    if kind == "gbt":
        return GBTRegressor(labelCol=label, featuresCol=features, seed=seed, **params)
    base = {"standardization": False, "fitIntercept": True}
    base.update(params)
    return LinearRegression(labelCol=label, featuresCol=features, **base)


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of a table, in table order, other than the excluded ones (label, time)."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in df.dtypes if (t in numeric or t.startswith("decimal")) and c not in set(exclude)]


def feature_stages(features: Sequence[str], scaler: str = "minmax") -> list:
    """Assembler (NULL input is an error, never skipped) and scaler."""
    asm = VectorAssembler(inputCols=list(features), outputCol=RAW_VECTOR, handleInvalid="error")
    if scaler == "minmax":
        sc = MinMaxScaler(inputCol=RAW_VECTOR, outputCol=VECTOR)
    elif scaler == "standard":
        sc = StandardScaler(inputCol=RAW_VECTOR, outputCol=VECTOR, withMean=True, withStd=True)
    else:
        raise ValueError(f"unknown scaler {scaler!r}")
    return [asm, sc]


def fit(train: DataFrame, features: Sequence[str], label: str, kind: str, params: dict | None = None,
        scaler: str = "minmax", seed: int = 42) -> PipelineModel:
    """Fits assembler, scaler and regressor on all given rows.

    MLlib's trees keep a copy of all rows in memory, so over many rows ``fit_trees`` takes their place."""
    stages, last = feature_stages(features, scaler), regressor(kind, label, seed, **(params or {}))
    if model_kind(kind) == "elastic" or not suits(params or {}) or train.count() <= SHARED_ROWS:
        return Pipeline(stages=[*stages, last]).fit(train)
    prepared = Pipeline(stages=stages).fit(train)
    known = {p.name: value for p, value in last.extractParamMap().items()}
    trees = fit_trees(prepared.transform(train), VECTOR, label, known, model_kind(kind) == "gbt", seed)
    return PipelineModel(stages=[*prepared.stages, trees])


def fit_many(train: DataFrame, specs: Sequence[tuple], label: str, scaler: str = "minmax",
             seed: int = 42, parallelism: int = 4) -> list[PipelineModel]:
    """Fits independent ``(features, kind, params)`` pipelines, submitting up to ``parallelism``
    at once from driver threads; each fit is a distributed MLlib job.

    Trees keep a copy of all rows in memory while they are fitted, so with many rows one fit follows the other."""
    from concurrent.futures import ThreadPoolExecutor

    if any(model_kind(kind) != "elastic" for _, kind, _ in specs) and train.count() > SHARED_ROWS:
        parallelism = 1

    def one(spec):
        features, kind, params = spec
        return fit(train, features, label, kind, params, scaler, seed)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(specs)))) as pool:
        return list(pool.map(one, specs))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Appends ``prediction``; with ``keep``, returns those columns plus the prediction."""
    out = model.transform(df)
    if keep is not None:
        out = out.select(*keep, PREDICTION)
    return out


def assembled(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """The feature columns packed, in order, as an array of doubles; a NULL feature raises."""
    asm = VectorAssembler(inputCols=list(features), outputCol="_vec", handleInvalid="error")
    return asm.transform(df).withColumn(out, vector_to_array("_vec")).drop("_vec")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    w = model.write()
    if overwrite:
        w = w.overwrite()
    w.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importances(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """(rank, feature, importance) of a tree model, descending; empty for other models."""
    last = model.stages[-1]
    schema = "rank int, feature string, importance double"
    if not hasattr(last, "featureImportances"):
        return spark.createDataFrame([], schema)
    imp = last.featureImportances.toArray()
    pairs = sorted(zip(features, imp), key=lambda p: (-p[1], list(features).index(p[0])))
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)], schema)


def coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """(term, value): the intercept and one coefficient per feature, in scaled feature space."""
    last = model.stages[-1]
    rows = [("intercept", float(last.intercept))]
    rows += [(f, float(c)) for f, c in zip(features, last.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def loss_curve(spark: SparkSession, model: PipelineModel, train: DataFrame | None = None,
               label: str | None = None) -> DataFrame:
    """(iteration, loss). Linear fits report the optimiser's objective history (read before any
    save, since a reloaded model has no summary); boosted trees report the squared-error loss of
    the ensemble after each iteration on the training rows."""
    last = model.stages[-1]
    schema = "iteration int, loss double"
    if hasattr(last, "summary") and hasattr(last, "coefficients"):
        hist = list(last.summary.objectiveHistory)
        return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], schema)
    if hasattr(last, "evaluateEachIteration") and train is not None:
        prepared = PipelineModel(stages=model.stages[:-1]).transform(train)
        losses = last.evaluateEachIteration(prepared, "squared")
        return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], schema)
    return spark.createDataFrame([], schema)
