"""Feature scaling fitted on training rows only, applied to any rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_fit(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Per column (min, max) over the training rows: one aggregate, 2 scalars per column."""
    row = train.agg(*[F.min(c).alias(f"mn_{c}") for c in cols], *[F.max(c).alias(f"mx_{c}") for c in cols]).first()
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}


def minmax_apply(df: DataFrame, fitted: dict[str, tuple]) -> DataFrame:
    """``(x - min) / (max - min)``; 0.5 for a column constant on the training rows; no clipping."""
    out = {}
    for c, (mn, mx) in fitted.items():
        if mn is None or mx is None:
            out[c] = F.lit(None).cast("double")
        elif mx == mn:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            out[c] = (F.col(c) - F.lit(float(mn))) / F.lit(float(mx - mn))
    return df.withColumns(out)


def standard_fit(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Per column (mean, sample standard deviation) over the training rows."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                    *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_apply(df: DataFrame, fitted: dict[str, tuple]) -> DataFrame:
    """``(x - mean) / sd``; 0.0 where the training standard deviation is 0."""
    out = {}
    for c, (m, s) in fitted.items():
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)
