"""Quantile thresholds.

Exact discrete quantiles: the p-quantile of n values is the smallest value v with at least
ceil(p*n) values at most v, so it is always a data value. The work is distributed: a frequency
table (one row per distinct value, built with map-side partial aggregation, so a hot value costs
nothing extra) is narrowed with approximate bucket bounds until the bucket holding the target
rank is small, and only that bounded bucket reaches the driver.

Approximate quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose rank
error is bounded by ``rel_err * n``.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow until a candidate bucket holds at most this many distinct values, then finish locally.
LOCAL_LIMIT = 200_000
# Buckets per narrowing round.
ROUND_BUCKETS = 256


def _rank(p: float, n: int) -> int:
    return min(max(int(math.ceil(p * n)), 1), n)


def _frequencies(df: DataFrame, col: str) -> DataFrame:
    return (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
            .groupBy("v").agg(F.count(F.lit(1)).alias("w")))


def _bucket_expr(col, bounds: Sequence[float]):
    """Number of bounds strictly below the value: a bucket id in 0..len(bounds)."""
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < col))


def _kth_local(rows, k: int) -> float:
    acc = 0
    for r in rows:
        acc += r["w"]
        if acc >= k:
            return r["v"]
    raise ValueError("rank beyond the data")


def _kth(freq: DataFrame, k: int, n_distinct: int | None = None) -> float:
    """The k-th smallest value (1-based, counting multiplicity) of a (v, w) frequency table."""
    cand = freq
    while True:
        if n_distinct is None:
            n_distinct = cand.count()
        if n_distinct <= LOCAL_LIMIT:
            return _kth_local(cand.orderBy("v").collect(), k)
        probs = [i / ROUND_BUCKETS for i in range(1, ROUND_BUCKETS)]
        bounds = cand.agg(F.percentile_approx("v", probs, 10 * ROUND_BUCKETS)).first()[0]
        bounds = sorted(set(bounds))
        per_bucket = (cand.withColumn("b", _bucket_expr(F.col("v"), bounds))
                      .groupBy("b").agg(F.sum("w").alias("w")).orderBy("b").collect())
        acc = 0
        chosen = None
        for r in per_bucket:
            if acc + r["w"] >= k:
                chosen = r["b"]
                break
            acc += r["w"]
        k -= acc
        cand = cand.withColumn("b", _bucket_expr(F.col("v"), bounds)).where(F.col("b") == chosen).drop("b")
        n_distinct = None


def _order_statistics(df: DataFrame, col: str, ranks_of) -> tuple[int, dict[int, float]]:
    """Counts the non-NULL values (n) and returns the requested order statistics.

    ``ranks_of(n)`` lists the 1-based ranks needed. Two jobs when the column has at most
    LOCAL_LIMIT distinct values (one count, one collect of the frequency table); otherwise the
    frequency table is cached and narrowed per rank."""
    freq = _frequencies(df, col)
    row = freq.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n, nd = row["n"], row["d"]
    if not n:
        return 0, {}
    ranks = sorted(set(ranks_of(n)))
    if nd <= LOCAL_LIMIT:
        rows = freq.orderBy("v").collect()
        return n, {k: _kth_local(rows, k) for k in ranks}
    freq = freq.persist()
    try:
        return n, {k: _kth(freq, k, nd) for k in ranks}
    finally:
        freq.unpersist()


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact discrete quantiles of a column, NULLs ignored; None for a column with no values."""
    n, values = _order_statistics(df, col, lambda n: [_rank(p, n) for p in probs])
    if not n:
        return [None for _ in probs]
    return [values[_rank(p, n)] for p in probs]


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     rel_err: float = 0.01) -> list[float | None]:
    """Approximate quantiles with rank error at most ``rel_err * n``; values are data values."""
    accuracy = max(int(math.ceil(1.0 / rel_err)), 1) if rel_err > 0 else 1_000_000
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)).first()
    vals = row[0]
    if vals is None:
        return [None for _ in probs]
    return list(vals)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], rel_err: float = 0.0) -> list[float | None]:
    """Exact when ``rel_err`` is 0, else approximate with that rank error."""
    if rel_err <= 0:
        return exact_quantiles(df, col, probs)
    return approx_quantiles(df, col, probs, rel_err)


def interpolated_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles: the p-quantile of sorted values v_0..v_(n-1) sits at
    position p*(n-1). Uses the distributed order-statistic search, not an in-memory value map."""
    def ranks(n):
        out = []
        for p in probs:
            lo = int(math.floor(p * (n - 1)))
            out += [lo + 1, min(lo + 2, n)]
        return out

    n, values = _order_statistics(df, col, ranks)
    if not n:
        return [None for _ in probs]
    out = []
    for p in probs:
        h = p * (n - 1)
        lo = int(math.floor(h))
        frac = h - lo
        a = values[lo + 1]
        if frac > 0 and lo + 2 <= n:
            b = values[lo + 2]
            out.append(a + (b - a) * frac)
        else:
            out.append(a)
    return out
