"""Golden cases and properties of the operators on small inputs built here.

All station ids, times and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import math
import os
import random
import tarfile
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from meteoframe import presets as P
from meteoframe.functions.decode import packed_number, parse_time, to_number
from meteoframe.operators import evaluation as E
from meteoframe.operators import quantiles as Q
from meteoframe.operators.scaling import minmax_apply, minmax_fit
from meteoframe.operators.series import lag_across_blocks
from meteoframe.operators.splits import (fold_layout, prefix_folds, split_by_time, stride_sample,
                                         time_bounds, with_row_index)
from meteoframe.plans.cleaning import Cleaning, decode_and_null
from meteoframe.plans.splitting import Split, run_split

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def raw_row(station, minutes, tmp="+0100,1", **over):
    """One raw report with valid readings unless overridden."""
    row = {c: None for c in P.RAW_COLUMNS}
    row.update(STATION=station, DATE=(T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S"),
               SOURCE="4", LATITUDE="10.5", LONGITUDE="20.25", ELEVATION="100.0", NAME="TEST SITE",
               REPORT_TYPE="FM-15", CALL_SIGN="99999", QUALITY_CONTROL="V020",
               WND="090,1,N,0050,1", CIG="01000,1,9,N", VIS="010000,1,9,9", TMP=tmp, DEW="+0050,1",
               SLP="10130,1")
    row.update(over)
    return tuple(row[c] for c in P.RAW_COLUMNS)


def raw_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in P.RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


def tmp_cell(t):
    return ("+" if t >= 0 else "-") + f"{abs(int(round(t * 10))):04d},1"


def test_decode_golden(spark):
    df = spark.createDataFrame([("+0123,1", "270,1,N,0046,1"), ("-0056,1", "999,9,C,0000,1"),
                                ("+9999,9", "180,1"), ("n/a,9", None)], "TMP string, WND string")
    rows = df.select(packed_number("TMP", 0, 10.0, True).alias("t"), packed_number("WND", 0).alias("d"),
                     packed_number("WND", 3, 10.0).alias("s")).collect()
    assert [r["t"] for r in rows] == [12.3, -5.6, 999.9, None]
    assert [(r["d"], r["s"]) for r in rows] == [(270.0, 4.6), (999.0, 0.0), (180.0, None), (None, None)]
    df2 = df.withColumns({"DEW": F.lit("+0010,1"), "VIS": F.lit("1,1"), "CIG": F.lit("1,1"),
                          "SLP": F.lit("10000,1"), "LATITUDE": F.lit("-999.999"), "LONGITUDE": F.lit(" 5.5 ")})
    nulled = decode_and_null(df2).collect()
    assert [r["TMP"] for r in nulled] == [12.3, -5.6, None, None]
    assert [(r["WND_Dir"], r["WND_Speed"]) for r in nulled] == [(270.0, 4.6), (None, 0.0), (180.0, None), (None, None)]
    assert nulled[0]["LATITUDE"] is None and nulled[0]["LONGITUDE"] == 5.5


def test_number_and_time_text(spark):
    vals = [" 12 ", "1e3", "NaN", "+5", "1O132", "", "  ", "Infinity", "1d", ".5", "-.5e1", None]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r[0] for r in df.select(to_number("x")).collect()]
    assert got == [12.0, 1000.0, None, 5.0, None, None, None, None, None, 0.5, -5.0, None]
    times = ["2024-01-01T00:00:00", "not-a-date", "2024-02-30T00:00:00", "2024-01-01 00:00:00",
             "2024-01-01T00:00", "2024-01-01T00:00:00Z", " 2024-01-01T00:00:00", None]
    times[-1:] = ["2024-01-01T00:00:0Z", "2024-01-01T0:00:0.5", "02024-1-01T00:00:00", "2024-01-01T24:00:00", None]
    df = spark.createDataFrame([(v,) for v in times], "x string")
    got = [r[0] for r in df.select(parse_time("x")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1) and got[1:] == [None] * 11


def test_sparse_station_threshold(spark):
    rows = [raw_row(f"S{k:02d}", m) for k in range(1, 21) for m in range(k)]
    job = Cleaning(raw_df(spark, rows))
    assert job.station_threshold == 1
    assert job.sparse_kept.select("STATION").distinct().count() == 19
    same = [raw_row(f"S{k}", m) for k in range(5) for m in range(3)]
    assert Cleaning(raw_df(spark, same)).sparse_kept.count() == 0


def _clean_rows(spark, minutes, temps, rows_per_block=1_000_000):
    rows = [raw_row("A", m, tmp_cell(t) if t is not None else "+9999,9") for m, t in zip(minutes, temps)]
    rows.append(raw_row("B", 0))  # a smaller station so that A is above the threshold
    job = Cleaning(raw_df(spark, rows), rows_per_block=rows_per_block)
    return job.accelerated.where(F.col("STATION") == "A").orderBy("DATE_TS").collect()


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_rate_golden(spark, rows_per_block):
    out = _clean_rows(spark, [0, 60, 120, 180], [9, 10, 12, 18], rows_per_block)
    assert len(out) == 1
    r = out[0]
    assert r["TMP_lag1"] == 12.0
    assert math.isclose(r["time_speed"], 1 / 15, rel_tol=1e-12)
    assert math.isclose(r["time_a"], -1 / 1800, rel_tol=1e-9)
    # The rate features rebuild the label exactly.
    rebuilt = r["TMP_lag1"] + r["dt_min"] * (r["time_speed"] - r["time_a"] * r["dt_min"])
    assert math.isclose(rebuilt, r["TMP"], rel_tol=1e-12)


def test_gap_is_not_recomputed_after_a_drop(spark):
    out = _clean_rows(spark, [0, 60, 120, 180, 240], [9, 10, 12, None, 18])
    assert len(out) == 1
    assert out[0]["TMP_lag1"] == 12.0
    assert math.isclose(out[0]["time_speed"], 1 / 15, rel_tol=1e-12)
    assert math.isclose(out[0]["time_a"], -1 / 1800, rel_tol=1e-9)


def test_repeated_time_gives_no_rows(spark):
    assert _clean_rows(spark, [0, 60, 120, 120, 180], [9, 10, 12, 13, 18]) == []


def test_blocks_do_not_change_the_clean_table(spark):
    random.seed(3)
    rows = []
    for s in range(4):
        m = 0
        for _ in range(60 + 30 * s):
            m += random.choice([0, 1, 30, 60, 60, 120, 600])
            rows.append(raw_row(f"ST{s}", m, tmp_cell(random.uniform(-5, 30))))
    raw = raw_df(spark, rows)
    a = Cleaning(raw).clean.toPandas().sort_values(["STATION", "DATE_TS"]).reset_index(drop=True)
    b = Cleaning(raw, rows_per_block=5).clean.toPandas().sort_values(["STATION", "DATE_TS"]).reset_index(drop=True)
    assert len(a) > 100
    assert a.equals(b)


def test_lag_across_blocks_matches_plain_lag(spark):
    data = [("k1" if i % 3 else "k2", i // 7, i, float(i * i)) for i in range(200)]
    df = spark.createDataFrame(data, "key string, _block long, t long, v double")
    got = lag_across_blocks(df, "key", ["t"], {"v1": ("v", 1), "v2": ("v", 2)}).orderBy("key", "t").collect()
    by_key: dict = {}
    for k, _, t, v in sorted(data, key=lambda r: (r[0], r[2])):
        by_key.setdefault(k, []).append(v)
    expect = []
    for k in sorted(by_key):
        vs = by_key[k]
        expect += [(vs[i - 1] if i >= 1 else None, vs[i - 2] if i >= 2 else None) for i in range(len(vs))]
    assert [(r["v1"], r["v2"]) for r in got] == expect


def test_cyclic_encoding_golden(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 5, 6, 0),)], "DATE_TS timestamp")
    from meteoframe.functions.encode import cyclic_features
    r = df.select(*[v.alias(k) for k, v in cyclic_features("DATE_TS", P.CYCLIC_PERIODS).items()]).first()
    assert abs(r["hour_sin"] - 1) < 1e-12 and abs(r["hour_cos"]) < 1e-12
    assert abs(r["month_sin"]) < 1e-12 and abs(r["month_cos"] - 1) < 1e-12


def test_time_split_golden(spark):
    days = [0, 1, 2, 7, 10]
    df = spark.createDataFrame([(T0 + dt.timedelta(days=d),) for d in days], "DATE_TS timestamp")
    b = time_bounds(df, "DATE_TS").first()
    assert b["cutoff"] == T0 + dt.timedelta(days=7)
    train, test = split_by_time(df, "DATE_TS", time_bounds(df, "DATE_TS").select(F.unix_micros("cutoff")).first()[0])
    assert (train.count(), test.count()) == (4, 1)


def test_time_split_is_exact_in_any_zone(spark):
    """70% of 24,000,000 s is 16,800,000 s to the microsecond, and an hour that a clock repeats is no hour off."""
    for seconds in ([0, 16_800_000, 24_000_000], [1730613600 - 7_000, 1730613600, 1730613600 + 3_000]):
        df = spark.range(1).select(F.explode(F.array(*[F.timestamp_seconds(F.lit(s)) for s in seconds])).alias("DATE_TS"))
        zone = os.environ.get("TZ")
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        try:
            split = Split(df.withColumn("TMP", F.lit(1.0)))
            assert (split.train.count(), split.test.count()) == (2, 1)
        finally:
            os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
            time.tzset()


def test_a_second_split_replaces_the_first(spark, tmp_path):
    paths = str(tmp_path / "train"), str(tmp_path / "test")
    for rows in (100, 10):
        df = spark.range(rows).select(F.timestamp_seconds(F.col("id")).alias("DATE_TS"), F.lit(1.0).alias("TMP"))
        report = run_split(df, *paths)
    written = [spark.read.parquet(p).count() for p in paths]
    assert written == [report["n_train"], report["n_test"]] and sum(written) == 10


def test_row_index_and_stride(spark):
    rows = [(T0 + dt.timedelta(seconds=random.randint(0, 10_000)), f"S{i:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "DATE_TS timestamp, STATION string")
    idx = with_row_index(df, ["DATE_TS", "STATION"], rows_per_partition=37).orderBy("idx").collect()
    assert [r["idx"] for r in idx] == list(range(500))
    assert [(r["DATE_TS"], r["STATION"]) for r in idx] == sorted(rows)
    ten = with_row_index(df.limit(10), ["DATE_TS", "STATION"])
    assert sorted(r["idx"] for r in stride_sample(ten, 0.3).collect()) == [0, 3, 6, 9]
    with pytest.raises(ValueError):
        stride_sample(ten, 1.5)


@pytest.mark.parametrize("n,val_sizes,train_sizes", [(10, [2, 2, 2, 4], [0, 2, 4, 6]), (3, [1, 1, 1], [0, 1, 2])])
def test_prefix_folds_golden(spark, n, val_sizes, train_sizes):
    df = spark.range(n).select(F.col("id").alias("pos"))
    folds = prefix_folds(df, n, 4)
    counts = {(r["fold"], r["role"]): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert [counts.get((k, "validation"), 0) for k in range(1, len(val_sizes) + 1)] == val_sizes
    assert [counts.get((k, "train"), 0) for k in range(1, len(val_sizes) + 1)] == train_sizes
    # Training rows always precede their validation block.
    for k in range(1, len(val_sizes) + 1):
        tr = [r["pos"] for r in folds.where((F.col("fold") == k) & (F.col("role") == "train")).collect()]
        va = [r["pos"] for r in folds.where((F.col("fold") == k) & (F.col("role") == "validation")).collect()]
        assert not tr or max(tr) < min(va)
    assert fold_layout(0, 4)[1] == 0


def test_minmax_golden(spark):
    train = spark.createDataFrame([(float(i), 3.0) for i in range(24)], "x double, c double")
    test = spark.createDataFrame([(46.0, 7.0)], "x double, c double")
    r = minmax_apply(test, minmax_fit(train, ["x", "c"])).first()
    assert r["x"] == 2.0 and r["c"] == 0.5


def test_metrics_golden(spark):
    df = spark.createDataFrame([(10.0, 12.0), (0.0, 1.0), (-5.0, -4.0), (20.0, 16.0)], "y double, p double")
    m = E.metrics(df, "y", "p").first()
    assert math.isclose(m["rmse"], 2.345208, abs_tol=1e-6)
    assert math.isclose(m["mae"], 2.0)
    assert math.isclose(m["r2"], 0.940339, abs_tol=1e-6)
    assert math.isclose(m["mape"], 0.2, abs_tol=1e-12)
    res = E.residuals(df, "y", "p")
    s = E.residual_summary(res).first()
    assert abs(s["mean"]) < 1e-12 and math.isclose(s["std"], 2.708013, abs_tol=1e-6)
    assert [round(s[q], 9) for q in ("q25", "q50", "q75")] == [-1.25, -1.0, 0.25]
    pct = [round(r["value"], 9) for r in E.residual_percentiles(res).orderBy("p").collect()]
    assert pct == [3.25, 3.85, 3.985]
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert E.metrics(const, "y", "p").first()["r2"] is None


def test_exact_quantiles_narrowing(spark, monkeypatch):
    random.seed(5)
    vals = [random.choice([random.random(), 1.0, 2.5]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    monkeypatch.setattr(Q, "LOCAL_LIMIT", 50)
    probs = [0.01, 0.05, 0.5, 0.95, 1.0]
    got = Q.exact_quantiles(df, "v", probs)
    s = sorted(vals)
    assert got == [s[math.ceil(p * len(s)) - 1] for p in probs]
    interp = Q.interpolated_quantiles(df, "v", [0.25, 0.999])
    for p, g in zip([0.25, 0.999], interp):
        h = p * (len(s) - 1)
        lo = math.floor(h)
        assert math.isclose(g, s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (h - lo), rel_tol=1e-12)
    assert Q.exact_quantiles(df.where("v < 0"), "v", [0.5]) == [None]


def _tar(path, entries):
    with tarfile.open(path, "w:gz") as tar:
        for name, kind, data in entries:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = data
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))


@pytest.mark.parametrize("width", [1_000_000, 60])
def test_interpolation_golden(spark, width):
    from meteoframe.operators.series import interpolate_linear

    def ts(m):
        return T0 + dt.timedelta(minutes=m)

    rows = [("A", ts(0), 0, None), ("A", ts(10), 1, 1.0), ("A", ts(20), 2, None), ("A", ts(30), 3, 3.0),
            ("A", ts(40), 4, None), ("A", ts(40), 5, 5.0), ("A", ts(60), 6, 10.0), ("A", ts(60), 7, None),
            ("A", ts(60), 8, 20.0), ("A", ts(70), 9, None)]
    df = spark.createDataFrame(rows, "STATION string, DATE_TS timestamp, o int, v double")
    df = df.withColumn("_block", F.floor(F.unix_timestamp("DATE_TS") / F.lit(width)).cast("long"))
    out = interpolate_linear(df, "STATION", "DATE_TS", ["DATE_TS", "o"], ["v"]).orderBy("o").collect()
    # Row 4 lies at its later neighbour's time; row 7's neighbours share one second, so the
    # earlier one's value is used; the ends stay NULL.
    assert [r["v"] for r in out] == [None, 1.0, 2.0, 3.0, 5.0, 5.0, 10.0, 10.0, 20.0, None]


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_gap_minutes_golden(spark, rows_per_block):
    rows = [raw_row("A", 0), raw_row("A", 60, DATE="2024-03-01 01:00:00"), raw_row("A", 90),
            raw_row("A", 90, tmp="+0200,1"), raw_row("A", 150), raw_row("A", 30, DATE=None)]
    job = Cleaning(raw_df(spark, rows), drop_sparse=False, rows_per_block=rows_per_block)
    got = [(r["DATE_TS"], r["dt_min"], r["TMP"]) for r in job.gaps.orderBy("DATE_TS", "TMP").collect()]
    # The first timed row and the malformed or missing times give no row; the repeated time gives 0.
    assert got == [(T0 + dt.timedelta(minutes=90), 90.0, "+0100,1"),
                   (T0 + dt.timedelta(minutes=90), 0.0, "+0200,1"),
                   (T0 + dt.timedelta(minutes=150), 60.0, "+0100,1")]


def test_the_row_index_of_some_hundred_thousand_rows_takes_several_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        indexed = with_row_index(spark.range(1_000_000), ["id"])
        tasks = indexed.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("idx") == F.col("id")).alias("n")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sum(r["n"] for r in tasks) == 1_000_000 and max(r["n"] for r in tasks) < 1_000_000
