"""Physical-plan checks: row-level work stays in the JVM and no window runs over one partition."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from meteoframe.operators.splits import bounded_sample
from meteoframe.plans import cleaning_reports as C
from meteoframe.plans import split_reports as S
from meteoframe.plans.cleaning import Cleaning
from meteoframe.plans.datasets import observations

from .conftest import data_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_without_partition(plan: str) -> list[str]:
    # A window operator prints its partition spec as the second bracket group; "[]" means one partition.
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


ROW_LEVEL = [
    ("clean", lambda spark, p: Cleaning(observations(spark, p)).clean),
    ("gap_minutes", C.gap_minutes),
    ("interpolate_missing", C.interpolate_missing),
    ("station_gap_profile", C.station_gap_profile),
    ("decode_observations", C.decode_observations),
    ("chronological_index", S.chronological_index),
    ("residuals", S.residuals),
    ("prefix_folds", S.prefix_folds),
]


@pytest.mark.parametrize("name,build", ROW_LEVEL, ids=[n for n, _ in ROW_LEVEL])
def test_row_level_plans(spark, name, build):
    df = build(spark, data_folder("sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert _windows_without_partition(plan) == []
    # A frame from the current row to the end is recomputed for every row (quadratic).
    assert "currentrow$(), unboundedfollowing$()" not in plan.lower()


def test_scan_prunes_columns(spark):
    plan = _plan(C.station_counts(spark, data_folder("sf0.001")))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("ReadSchema: struct<STATION:string>" in l for l in scans)


def test_hash_sample_size_and_reproducibility(spark):
    df = spark.range(60_000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("g"))
    a = bounded_sample(df, ["k"], limit=10_000, seed=42)
    b = bounded_sample(df.repartition(13), ["k"], limit=10_000, seed=42)
    n = a.count()
    assert abs(n - 10_000) <= 6 * math.sqrt(10_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.distinct().count() == n
