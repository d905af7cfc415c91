"""Named reports over the split: trimming, time bounds, the train/test tables, persistence-
forecast metrics and residual diagnostics, the chronological index, stride sample and
expanding-window folds, feature scaling and the one-feature penalised fit.

The persistence forecast predicts each report's temperature by the station's previous surviving
one (``prediction = TMP_lag1``); it is the baseline every model must beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import evaluation as E
from ..operators.linear import fit_one_feature
from ..operators.scaling import minmax_apply, minmax_fit, standard_apply, standard_fit
from ..operators.splits import (bounded_sample as _bounded, head_rows, stride_sample as _stride,
                                time_bounds as _bounds, trim_by_quantiles, with_row_index)
from ..operators.tuning import rank_scores
from ..session import join_path, new_run_dir
from .cleaning import run_cleaning
from .datasets import clean_table, observations, test_table, train_table
from .splitting import Split, run_split
from .training import CHRONO, training_frame, tuning_folds

PERSISTENCE = "TMP_lag1"
DEFAULT_FRACTION = 0.01
DEFAULT_FOLDS = 4


def _trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return trim_by_quantiles(clean_table(spark, folder), P.LABEL)[0]


def quantile_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with temperature within its exact 5% and 95% quantiles (inclusive)."""
    return _trimmed(spark, folder)


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _bounds(_trimmed(spark, folder), P.TIME, 0.7)


def time_range_split(spark: SparkSession, folder: str) -> DataFrame:
    return Split(clean_table(spark, folder)).labelled()


def prepare_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the split job on the clean table into a fresh folder; returns both written tables."""
    run = new_run_dir(spark, "split")
    rep = run_split(clean_table(spark, folder), join_path(run, "train"), join_path(run, "test"))
    return _labelled(spark, rep)


def _labelled(spark: SparkSession, rep: dict) -> DataFrame:
    train = spark.read.parquet(rep["train_path"])
    test = spark.read.parquet(rep["test_path"])
    cols = train.columns
    return (train.select(F.lit("train").alias("split"), *cols)
            .unionByName(test.select(F.lit("test").alias("split"), *cols)))


def clean_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports to the clean table and both split tables in one run."""
    run = new_run_dir(spark, "clean-split")
    clean_rep = run_cleaning(observations(spark, folder), join_path(run, "clean"))
    rep = run_split(spark.read.parquet(clean_rep["path"]), join_path(run, "train"), join_path(run, "test"))
    return _labelled(spark, rep)


# ---- persistence forecast metrics ----------------------------------------------------------------

def _scored(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(P.LABEL)).withColumn("prediction", F.col(PERSISTENCE))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    return E.metrics(_scored(test_table(spark, folder)), "label", "prediction").select("rmse")


def mae(spark: SparkSession, folder: str) -> DataFrame:
    return E.metrics(_scored(test_table(spark, folder)), "label", "prediction").select("mae")


def mape(spark: SparkSession, folder: str) -> DataFrame:
    return E.metrics(_scored(test_table(spark, folder)), "label", "prediction").select("mape")


def train_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    both = (_scored(train_table(spark, folder)).withColumn("split", F.lit("train"))
            .unionByName(_scored(test_table(spark, folder)).withColumn("split", F.lit("test"))))
    return E.metrics(both, "label", "prediction", by=["split"]).select(
        "split", "n_rows", "rmse", "mae", "r2", "mape")


def _test_residuals(spark: SparkSession, folder: str) -> DataFrame:
    return E.residuals(_scored(test_table(spark, folder)), "label", "prediction")


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Test residuals with their 0-based position in time order (time, then station)."""
    r = _test_residuals(spark, folder).select(P.KEY, P.TIME, "label", "prediction", "residual")
    return with_row_index(r, CHRONO).select("idx", P.KEY, P.TIME, "label", "prediction", "residual")


def residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return E.residual_summary(_test_residuals(spark, folder))


def residual_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.residual_percentiles(_test_residuals(spark, folder))


def approx_residual_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_residual_percentiles(_test_residuals(spark, folder), rel_err=0.001)


def pred_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    r = _scored(test_table(spark, folder))
    rng = E.label_range(r, "label")
    # The range is one row, so the join broadcasts a fixed-size side.
    return r.crossJoin(F.broadcast(rng)).select(P.KEY, P.TIME, "label", "prediction", "label_min", "label_max")


def prediction_series(spark: SparkSession, folder: str) -> DataFrame:
    r = _scored(test_table(spark, folder))
    return r.select(P.TIME, P.KEY, "label", "prediction").orderBy(P.TIME, P.KEY)


def bounded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 10,000 test rows, reproducibly chosen by a hash of (station, time) with seed 42."""
    t = test_table(spark, folder)
    return _bounded(t, [P.KEY, P.TIME], limit=10_000, seed=P.SEED).select(P.KEY, P.TIME, P.LABEL, PERSISTENCE)


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 training rows and the first 50 test rows in time order."""
    tr = head_rows(train_table(spark, folder), 1000, CHRONO).select(F.lit("train").alias("split"), P.KEY, P.TIME, P.LABEL)
    te = head_rows(test_table(spark, folder), 50, CHRONO).select(F.lit("test").alias("split"), P.KEY, P.TIME, P.LABEL)
    return tr.unionByName(te)


# ---- chronological index, stride sample, folds -----------------------------------------------------

def _indexed(spark: SparkSession, folder: str) -> DataFrame:
    return with_row_index(training_frame(train_table(spark, folder)), CHRONO)


def chronological_index(spark: SparkSession, folder: str) -> DataFrame:
    return _indexed(spark, folder).select("idx", P.KEY, P.TIME, P.LABEL)


def stride_sample(spark: SparkSession, folder: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    return _stride(_indexed(spark, folder), fraction).select("idx", P.KEY, P.TIME, P.LABEL)


def _folded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Stride sample of the training frame with ``pos`` and its rows repeated per fold."""
    return tuning_folds(training_frame(train_table(spark, folder)), DEFAULT_FRACTION, DEFAULT_FOLDS)[0]


def prefix_folds(spark: SparkSession, folder: str) -> DataFrame:
    folded = _folded_sample(spark, folder)
    return folded.select(F.col("fold").cast("int"), "role", "pos", P.KEY, P.TIME)


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    folded = _folded_sample(spark, folder)
    is_t = F.col("role") == "train"
    is_v = F.col("role") == "validation"
    return (folded.groupBy(F.col("fold").cast("int").alias("fold"))
            .agg(F.count_if(is_t).alias("n_train"), F.count_if(is_v).alias("n_validation"),
                 F.max(F.when(is_t, F.col(P.TIME))).alias("train_max_ts"),
                 F.min(F.when(is_v, F.col(P.TIME))).alias("val_min_ts"),
                 F.max(F.when(is_v, F.col(P.TIME))).alias("val_max_ts"))
            .withColumn("scored", (F.col("n_train") > 0) & (F.col("n_validation") > 0)))


def _scored_folds(folded: DataFrame) -> DataFrame:
    """Rows of folds where both roles are present."""
    roles = folded.groupBy("fold").agg(F.count_if(F.col("role") == "train").alias("_nt"),
                                       F.count_if(F.col("role") == "validation").alias("_nv"))
    ok = roles.where((F.col("_nt") > 0) & (F.col("_nv") > 0)).select("fold")
    # At most k folds: a fixed-size side.
    return folded.join(F.broadcast(ok), "fold")


def persistence_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the persistence forecast on each scored fold's validation rows, plus their mean
    as fold 0 (with the total of validation rows)."""
    folded = _folded_sample(spark, folder)
    val = _scored_folds(folded).where(F.col("role") == "validation")
    r = F.col(P.LABEL) - F.col(PERSISTENCE)
    per = (val.groupBy(F.col("fold").cast("int").alias("fold"))
           .agg(F.count(F.lit(1)).alias("n_validation"), F.sqrt(F.avg(r * r)).alias("rmse")))
    total = per.agg(F.lit(0).cast("int").alias("fold"), F.sum("n_validation").cast("long").alias("n_validation"),
                    F.avg("rmse").alias("rmse")).where(F.col("n_validation").isNotNull())
    return per.unionByName(total)


# ---- scaling and the one-feature penalised fit ---------------------------------------------------

def _scaled(spark: SparkSession, folder: str, fit, apply) -> DataFrame:
    train = training_frame(train_table(spark, folder))
    test = training_frame(test_table(spark, folder))
    fitted = fit(train, P.FEATURES)
    cols = [P.KEY, P.TIME] + P.FEATURES
    return (apply(train, fitted).select(F.lit("train").alias("split"), *cols)
            .unionByName(apply(test, fitted).select(F.lit("test").alias("split"), *cols)))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled(spark, folder, minmax_fit, minmax_apply)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled(spark, folder, standard_fit, standard_apply)


def _params(spark: SparkSession, grid: list[dict]) -> DataFrame:
    rows = [(i + 1, float(g["regParam"]), float(g["elasticNetParam"])) for i, g in enumerate(grid)]
    return spark.createDataFrame(rows, "param_id int, lam double, alpha double")


def single_feature_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form one-feature elastic net of TMP on min-max scaled TMP_lag1 over the train table,
    with the fixed preset penalties."""
    train = train_table(spark, folder)
    scaled = minmax_apply(train, minmax_fit(train, [PERSISTENCE]))
    fixed = P.FIXED_PARAMS["elastic"]
    fit = fit_one_feature(scaled, PERSISTENCE, P.LABEL, _params(spark, [fixed]))
    return fit.select(F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("b").alias("value")),
        F.struct(F.lit(PERSISTENCE).alias("term"), F.col("w").alias("value")))).alias("t")).select("t.*")


def cv_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of each elastic-net parameter set on each scored fold, with the scaler and
    the closed-form fit refitted on every fold's training rows only."""
    folded = _folded_sample(spark, folder)
    folded = _scored_folds(folded)
    x, y = PERSISTENCE, P.LABEL
    train = folded.where(F.col("role") == "train")
    val = folded.where(F.col("role") == "validation")
    rng = train.groupBy("fold").agg(F.min(x).alias("_mn"), F.max(x).alias("_mx"))

    def scale(df):
        df = df.join(F.broadcast(rng), "fold")  # one row per fold
        span = F.col("_mx") - F.col("_mn")
        return df.withColumn("_xs", F.when(span == 0, F.lit(0.5)).otherwise((F.col(x) - F.col("_mn")) / span))

    fits = fit_one_feature(scale(train), "_xs", y, _params(spark, P.ELASTIC_GRID), by=["fold"])
    fits = fits.select("fold", "param_id", "w", "b")
    pred = scale(val).join(F.broadcast(fits), "fold")  # folds x grid rows
    err = F.col(y) - (F.col("b") + F.col("w") * F.col("_xs"))
    return (pred.groupBy(F.col("param_id").cast("int").alias("param_id"), F.col("fold").cast("int").alias("fold"))
            .agg(F.sqrt(F.avg(err * err)).alias("rmse")))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter sets ranked by mean fold RMSE (ties in grid order); fails when nothing scored."""
    # One row per parameter set.
    ranked = rank_scores(cv_fold_scores(spark, folder), "rmse")
    rows = ranked.collect()
    if not rows:
        raise ValueError("no parameter set has a scored fold")
    return spark.createDataFrame(rows, ranked.schema)
