"""Property tests with generated inputs (hypothesis), checked against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoframe.operators import quantiles as Q
from meteoframe.operators.splits import prefix_folds
from meteoframe.plans import cleaning_reports as C

from .conftest import data_folder

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_folds(n: int, k: int) -> dict:
    size = max(n // k, 1)
    out: dict = {}
    for j in range(1, k + 1):
        lo, hi = size * (j - 1), (size * j if j < k else n)
        val = [p for p in range(n) if lo <= p < hi]
        if not val:
            continue
        out[j] = (list(range(lo)), val)
    return out


@SLOW
@given(n=st.integers(min_value=0, max_value=40), k=st.integers(min_value=1, max_value=6))
def test_prefix_folds_match_brute_force(spark, n, k):
    folds = prefix_folds(spark.range(n).select(F.col("id").alias("pos")), n, k).collect()
    got: dict = {}
    for r in folds:
        tr, va = got.setdefault(r["fold"], ([], []))
        (tr if r["role"] == "train" else va).append(r["pos"])
    got = {f: (sorted(t), sorted(v)) for f, (t, v) in got.items()}
    expected = {f: (t, v) for f, (t, v) in brute_folds(n, k).items()}
    # Folds whose training part is empty still appear (with validation rows only).
    assert got == expected


@SLOW
@given(values=st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                       min_size=1, max_size=80),
       probs=st.lists(st.floats(0.0, 1.0), min_size=1, max_size=4))
def test_exact_quantiles_match_brute_force(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    s = sorted(values)
    expected = [s[min(max(math.ceil(p * len(s)), 1), len(s)) - 1] for p in probs]
    assert Q.exact_quantiles(df, "v", probs) == expected
    assert Q.exact_quantiles(df.repartition(7), "v", probs) == expected


def test_wind_encoding_is_on_the_unit_circle(spark):
    rows = C.wind_encoding(spark, data_folder("sf0.001")).where(F.col("WND_sin").isNotNull()).collect()
    assert rows and all(abs(r["WND_sin"] ** 2 + r["WND_cos"] ** 2 - 1) < 1e-12 for r in rows)


def test_time_split_is_disjoint_and_complete(spark):
    from meteoframe.plans import split_reports as S

    path = data_folder("sf0.001")
    labelled = S.time_range_split(spark, path)
    cutoff = S.time_bounds(spark, path).first()["cutoff"]
    assert labelled.where((F.col("split") == "train") & (F.col("DATE_TS") > F.lit(cutoff))).count() == 0
    assert labelled.where((F.col("split") == "test") & (F.col("DATE_TS") <= F.lit(cutoff))).count() == 0
    assert labelled.count() == S.quantile_trim(spark, path).count()
    assert labelled.select("STATION", "DATE_TS").distinct().count() == labelled.count()
