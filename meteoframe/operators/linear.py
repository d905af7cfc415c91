"""Closed-form penalised linear fit of one feature, as distributed aggregates.

For one feature x, an intercept and no standardisation, the elastic-net optimum MLlib converges
to is, with c = covar_pop(x, y):

    w = sign(c) * max(|c| - lam*alpha, 0) / (var_pop(x) + lam*(1 - alpha) / stddev_pop(y))
    b = mean(y) - w * mean(x)

Fitting many (group, parameter) pairs is one grouped aggregate plus a join to a small parameter
table, instead of one iterative optimisation per pair.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slope_expr(c: Column, var_x: Column, sd_y: Column, lam: Column, alpha: Column) -> Column:
    shrunk = F.greatest(F.abs(c) - lam * alpha, F.lit(0.0))
    denom = var_x + lam * (F.lit(1.0) - alpha) / sd_y
    return F.when(c == 0, F.lit(0.0)).otherwise(F.signum(c) * shrunk / denom)


def fit_one_feature(df: DataFrame, x: str, y: str, params: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Slope ``w`` and intercept ``b`` per group and parameter row (columns ``lam``, ``alpha``)."""
    stats = (df.groupBy(*by) if by else df.groupBy()).agg(
        F.covar_pop(x, y).alias("_c"), F.var_pop(x).alias("_vx"), F.stddev_pop(y).alias("_sy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.count(F.lit(1)).alias("_n"))
    fits = stats.crossJoin(F.broadcast(params))
    w = slope_expr(F.col("_c"), F.col("_vx"), F.col("_sy"), F.col("lam"), F.col("alpha"))
    return (fits.withColumn("w", w).withColumn("b", F.col("_my") - F.col("w") * F.col("_mx"))
            .drop("_c", "_vx", "_sy", "_mx", "_my"))
