"""Time-ordered splitting: quantile trim, time-span split, a global chronological index,
stride sampling, expanding-window folds and bounded samples.

The global index never funnels rows through one task: rows are bucketed by quantiles of the
order, numbered inside each bucket, and shifted by the row counts of the buckets before it (a
table with one row per bucket).
"""

from __future__ import annotations

import math
from typing import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import quantiles

# Target rows per range partition of the global index.
INDEX_ROWS_PER_PARTITION = 250_000


def trim_by_quantiles(df: DataFrame, col: str, lo: float = 0.05, hi: float = 0.95,
                      rel_err: float = 0.0) -> tuple[DataFrame, float | None, float | None]:
    """Keeps rows with ``q_lo <= col <= q_hi`` (both ends inclusive). Returns (rows, q_lo, q_hi)."""
    q_lo, q_hi = quantiles(df, col, [lo, hi], rel_err)
    if q_lo is None:
        return df.where(F.lit(False)), None, None
    return df.where(F.col(col).between(F.lit(q_lo), F.lit(q_hi))), q_lo, q_hi


def time_bounds(df: DataFrame, ts: str, fraction: float = 0.7) -> DataFrame:
    """One row: earliest and latest time and the cutoff ``min + fraction*(max-min)``, computed in
    whole microseconds and truncated toward the minimum."""
    b = df.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))
    lo, hi = F.unix_micros(F.col("min_ts")), F.unix_micros(F.col("max_ts"))
    share = Fraction(str(fraction))  # 0.7 as 7/10: a double would lose a microsecond now and then
    product = (hi - lo) * share.numerator
    shift = ((product - product % share.denominator) / share.denominator).cast("long")
    return b.withColumn("cutoff", F.timestamp_micros(lo + shift))


def split_by_time(df: DataFrame, ts: str, cutoff_micros: int | None) -> tuple[DataFrame, DataFrame]:
    """(rows at or before the cutoff, rows after it). The cutoff counts microseconds since 1970 in UTC,
    so the time zone of the machine that plans the query has no part in it."""
    if cutoff_micros is None:
        empty = df.where(F.lit(False))
        return empty, empty
    c = F.timestamp_micros(F.lit(cutoff_micros))
    return df.where(F.col(ts) <= c), df.where(F.col(ts) > c)


def with_row_index(df: DataFrame, order: Sequence[str], out: str = "idx",
                   rows_per_partition: int = INDEX_ROWS_PER_PARTITION) -> DataFrame:
    """Adds the 0-based position of each row in the total order ``order`` (which must be unique).

    Rows are cut into buckets by approximate quantiles of the first order column (collected once
    as literals, so the bucketing is a pure function of the row); rows are numbered inside each
    bucket with a window partitioned by bucket, and shifted by the row counts of the buckets
    before (a table of one row per bucket). No single task sees more than a bucket, except rows
    sharing one value of the first order column, which stay together.
    """
    spark = df.sparkSession
    first = df.schema[order[0]].dataType.simpleString()
    key = F.unix_micros(F.col(order[0])).cast("double") if first.startswith("timestamp") else F.col(order[0]).cast("double")
    d = df.withColumn("_ikey", key)
    stats = d.agg(F.count(F.lit(1)).alias("n")).first()
    n = stats["n"]
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("long")).where(F.lit(False))
    buckets = max(1, int(math.ceil(n / rows_per_partition)))
    splits = [-math.inf, math.inf]
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = d.agg(F.percentile_approx("_ikey", probs, max(10_000, 10 * buckets))).first()[0]
        splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    if len(splits) > 2:
        from pyspark.ml.feature import Bucketizer

        d = Bucketizer(splits=splits, inputCol="_ikey", outputCol="_bucket", handleInvalid="keep").transform(d)
    else:
        d = d.withColumn("_bucket", F.lit(0.0))
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).orderBy("_bucket").collect()
    offsets, acc = [], 0
    for r in counts:
        offsets.append((float(r["_bucket"]), acc))
        acc += int(r["_n"])
    lookup = spark.createDataFrame(offsets, "_bucket double, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order])
    # One row per bucket: a proven small side.
    return (d.join(F.broadcast(lookup), "_bucket")
            .withColumn(out, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_bucket", "_offset", "_ikey"))


def stride_step(fraction: float) -> int:
    """``floor(1/fraction)`` for 0 < fraction <= 1."""
    if not (0 < fraction <= 1):
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    return int(1 / fraction)


def stride_sample(indexed: DataFrame, fraction: float = 0.01, idx: str = "idx") -> DataFrame:
    """Rows whose index is a multiple of ``floor(1/fraction)``, starting with 0."""
    step = stride_step(fraction)
    return indexed.where(F.col(idx) % F.lit(step) == 0)


def fold_layout(n: int, k: int) -> tuple[int, int]:
    """(block size, number of folds that have validation rows) for n rows and k folds."""
    size = max(n // k, 1)
    return size, sum(1 for j in range(1, k + 1) if size * (j - 1) < n)


def prefix_folds(sample: DataFrame, n: int, k: int = 4, pos: str = "pos") -> DataFrame:
    """Expanding-window folds over rows numbered ``pos`` = 0..n-1 in time order.

    Fold j validates on [size*(j-1), size*j) (the last fold up to n) and trains on every earlier
    row. Returns the rows once per fold they belong to, with ``fold`` and ``role``; each row
    appears at most k times and nothing is shuffled.
    """
    size, n_folds = fold_layout(n, k)
    own = F.least(F.floor(F.col(pos) / F.lit(size)).cast("int"), F.lit(k - 1)) + 1
    folds = sample.withColumn("fold", F.explode(F.sequence(own, F.lit(n_folds))))
    return folds.withColumn("role", F.when(F.col("fold") == own, "validation").otherwise("train"))


def hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the row's key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def bounded_sample(df: DataFrame, key: Sequence[str], limit: int = 10_000, seed: int = 42,
                   n: int | None = None) -> DataFrame:
    """All rows when there are at most ``limit``, else each row independently with probability
    limit/n, decided by a hash of its key so the sample does not depend on partitioning."""
    if n is None:
        n = df.count()
    if n <= limit:
        return df
    return df.where(hash_fraction(key, seed) < F.lit(limit / n))


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first n rows in the given order (a distributed top-n, no global sort)."""
    return df.orderBy(*[F.col(c) for c in order]).limit(n)
