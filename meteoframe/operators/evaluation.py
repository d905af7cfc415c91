"""Error metrics and residual diagnostics, computed as Spark aggregates over all rows.

Metrics accept any prediction column. All of them are single-pass aggregates (partial on the map
side), so they cost one scan whatever the number of rows or groups.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import approx_quantiles, interpolated_quantiles

MAPE_EPS = 1e-6


def metric_columns(label: str, pred: str) -> list:
    """n_rows, rmse, mae, r2 and mape of a prediction column, as aggregate expressions."""
    r = F.col(label) - F.col(pred)
    y = F.col(label)
    sse = F.sum(r * r)
    # Total sum of squares: population variance times n, computed stably.
    sst = F.var_pop(y) * F.count(y)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
        F.avg(F.when(F.abs(y) > F.lit(MAPE_EPS), F.abs(r / y))).alias("mape"),
    ]


def metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """RMSE, MAE, R² and MAPE (a fraction, over rows with |label| > 1e-6), optionally per group."""
    aggs = metric_columns(label, pred)
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def residuals(df: DataFrame, label: str, pred: str, out: str = "residual") -> DataFrame:
    return df.withColumn(out, F.col(label) - F.col(pred))


def residual_summary(df: DataFrame, col: str = "residual") -> DataFrame:
    """Count, mean, sample standard deviation, minimum, linearly interpolated quartiles, maximum.

    Quartiles are exact and computed with the distributed order-statistic search."""
    spark = df.sparkSession
    c = F.col(col)
    base = df.agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                  F.min(c).alias("min"), F.max(c).alias("max")).first()
    q25, q50, q75 = interpolated_quantiles(df, col, [0.25, 0.5, 0.75])
    row = (int(base["count"]), base["mean"], base["std"], base["min"], q25, q50, q75, base["max"])
    return spark.createDataFrame([row], "count bigint, mean double, std double, min double, "
                                        "q25 double, q50 double, q75 double, max double")


def residual_percentiles(df: DataFrame, col: str = "residual",
                         probs: Sequence[float] = (0.95, 0.99, 0.999)) -> DataFrame:
    """Exact linearly interpolated percentiles, one row per probability."""
    spark = df.sparkSession
    vals = interpolated_quantiles(df, col, probs)
    return spark.createDataFrame([(float(p), None if v is None else float(v)) for p, v in zip(probs, vals)],
                                 "p double, value double")


def approx_residual_percentiles(df: DataFrame, col: str = "residual",
                                probs: Sequence[float] = (0.95, 0.99, 0.999),
                                rel_err: float = 0.001) -> DataFrame:
    """Percentiles from a bounded-memory sketch; each value is a residual with rank error at most
    ``rel_err * n``."""
    spark = df.sparkSession
    vals = approx_quantiles(df, col, probs, rel_err)
    return spark.createDataFrame([(float(p), None if v is None else float(v)) for p, v in zip(probs, vals)],
                                 "p double, value double")


def label_range(df: DataFrame, label: str) -> DataFrame:
    """One row with the label's minimum and maximum, for an identity line."""
    return df.agg(F.min(label).alias("label_min"), F.max(label).alias("label_max"))
