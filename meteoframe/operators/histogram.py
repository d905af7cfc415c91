"""Equal-width histograms computed with a grouped count, empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str, bins: int, lo: float | None = None, hi: float | None = None,
              label: str = "data") -> DataFrame:
    """Counts per bin of ``bins`` equal bins over [lo, hi] (the column's range when not given).

    Bin b (1-based) covers [lo + (b-1)*width, lo + b*width); the maximum falls in the last bin and
    a zero-width range puts everything in bin 1. Values outside a given range are ignored.
    Output: (range, bin, lo, hi, n), one row per bin.
    """
    spark: SparkSession = df.sparkSession
    v = F.col(col).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if lo is None or hi is None:
        bounds = vals.agg(F.min("v"), F.max("v")).first()
        if bounds[0] is None:
            return spark.createDataFrame([], "range string, bin int, lo double, hi double, n bigint")
        lo, hi = float(bounds[0]), float(bounds[1])
    else:
        vals = vals.where((F.col("v") >= F.lit(float(lo))) & (F.col("v") <= F.lit(float(hi))))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select(F.lit(label).alias("range"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
