"""Cleaning steps and audits against the reference SQL over the same tables."""

from __future__ import annotations

import shutil

import pytest

from meteoframe import presets as P
from meteoframe.functions.decode import decode_packed, null_sentinels
from meteoframe.operators.quality import all_present, worked_out
from meteoframe.plans import cleaning as C, cleaning_reports as R
from meteoframe.plans import cleaning_sql as S

from .conftest import assert_frames_match, data_folder, duck

CASES = [
    (R.station_counts, S.STATION_COUNTS_SQL),
    (R.sparse_station_filter, S.SPARSE_STATION_FILTER_SQL),
    (R.station_filter_report, S.STATION_FILTER_REPORT_SQL),
    (R.gap_filter, S.GAP_FILTER_SQL),
    (R.gap_stats, S.GAP_STATS_SQL),
    (R.drop_incomplete, S.DROP_INCOMPLETE_SQL),
    (R.null_counts, S.NULL_COUNTS_SQL),
    (R.lag_features, S.LAG_FEATURES_SQL),
    (R.rate_feature, S.RATE_FEATURE_SQL),
    (R.acceleration_feature, S.ACCELERATION_FEATURE_SQL),
    (R.sentinel_counts, S.SENTINEL_COUNTS_SQL),
    (R.quantile_thresholds, S.QUANTILE_THRESHOLDS_SQL),
    (R.gap_minutes, S.GAP_MINUTES_SQL),
    (R.station_gap_profile, S.STATION_GAP_PROFILE_SQL),
    (R.parse_timestamp, S.PARSE_TIMESTAMP_SQL),
    (R.decode_temperature, S.DECODE_TEMPERATURE_SQL),
    (R.decode_wind, S.DECODE_WIND_SQL),
    (R.decode_vis_cig_slp, S.DECODE_VIS_CIG_SLP_SQL),
    (R.sentinel_to_null, S.SENTINEL_TO_NULL_SQL),
    (R.decode_observations, S.DECODE_OBSERVATIONS_SQL),
    (R.wind_encoding, S.WIND_ENCODING_SQL),
    (R.calendar_parts, S.CALENDAR_PARTS_SQL),
    (R.calendar_encoding, S.CALENDAR_ENCODING_SQL),
    (R.geo_encoding, S.GEO_ENCODING_SQL),
    (R.feature_label_identity_check, S.FEATURE_LABEL_IDENTITY_CHECK_SQL),
    (R.clean_observations, S.CLEAN_OBSERVATIONS_SQL),
    (R.interpolate_missing, S.INTERPOLATE_MISSING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path = data_folder(folder)
    actual = query(spark, path).toPandas()
    expected = duck(path, sql)
    assert_frames_match(actual, expected)


def test_interpolation_with_small_blocks(spark):
    """Cutting every station into many blocks must not change any filled value."""
    path = data_folder("sf0.001")
    actual = R.interpolate_missing(spark, path, rows_per_block=7).toPandas()
    expected = duck(path, S.INTERPOLATE_MISSING_SQL)
    assert_frames_match(actual, expected)


def test_histograms_match_numpy(spark):
    import numpy as np

    path = data_folder("sf0.01")
    counts = duck(path, S.STATION_COUNTS_SQL)["n_rows"].to_numpy(dtype=float)
    gaps = duck(path, "WITH " + S.CLEANING_STEPS_SQL + " SELECT dt_min FROM gaps")["dt_min"].to_numpy(dtype=float)
    for query, values, specs in [
        (R.station_count_histogram, counts, {"data": (5000, None), "fixed": (200, (0.0, 10000.0))}),
        (R.gap_histogram, gaps, {"data": (100, None), "fixed": (100, (0.0, 180.0))}),
    ]:
        got = query(spark, path).toPandas()
        for name, (bins, rng) in specs.items():
            expected, _ = np.histogram(values, bins=bins, range=rng)
            part = got[got["range"] == name].sort_values("bin")
            assert list(part["bin"]) == list(range(1, bins + 1))
            assert list(part["n"]) == list(expected), name


def test_approximate_thresholds_stay_within_rank_error(spark):
    import math

    path = data_folder("sf0.01")
    approx = R.approx_quantile_thresholds(spark, path).first()
    sources = {
        "station_q05": (S.STATION_COUNTS_SQL, "n_rows", 0.05),
        "gap_q95": ("WITH " + S.CLEANING_STEPS_SQL + " SELECT dt_min FROM gaps", "dt_min", 0.95),
        "tmp_q05": (S.CLEAN_OBSERVATIONS_SQL, "TMP", 0.05),
        "tmp_q95": (S.CLEAN_OBSERVATIONS_SQL, "TMP", 0.95),
    }
    for name, (sql, col, p) in sources.items():
        values = sorted(duck(path, sql)[col].astype(float))
        n, v = len(values), approx[name]
        assert v in values
        lo_rank = sum(1 for x in values if x < v) + 1
        hi_rank = sum(1 for x in values if x <= v)
        target = math.ceil(p * n)
        assert lo_rank <= target + 0.01 * n and hi_rank >= target - 0.01 * n, name


def test_filters_do_not_decode_again(spark):
    raw = spark.createDataFrame([("S1", "+0101,1"), ("S1", "+9999,9"), ("S2", None)], "STATION string, TMP string")
    decoded = raw.withColumns(decode_packed({"TMP": P.PACKED_FIELDS["TMP"]})).withColumns(null_sentinels({"TMP": 999.9}))
    kept = worked_out(decoded, ["TMP"]).where(all_present(["TMP"]))
    assert kept.columns == decoded.columns and [tuple(r) for r in kept.collect()] == [("S1", 10.1)]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(kept).count("try_cast") == plan(decoded).count("try_cast") < plan(decoded.where(all_present(["TMP"]))).count("try_cast")


def test_cells_are_decoded_before_the_gap_step_is_read_again(spark):
    job = C.Cleaning(R.observations(spark, data_folder("sf0.001")), keep_packed=False)
    for rows in (job.decoded, job.complete):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert not any(call in plan for call in ("substring_index", "split(", "try_cast"))
    packed = C.Cleaning(R.observations(spark, data_folder("sf0.001"))).complete
    columns = C.DECODED_GAP_COLUMNS
    assert job.complete.select(columns).exceptAll(packed.select(columns)).isEmpty() and job.complete.count() == packed.count() > 0


def test_reject_summary_counts_the_rejects_without_carrying_them(spark, monkeypatch, tmp_path):
    shutil.copytree(data_folder("sf0.001"), tmp_path / "own")
    stored = []
    keep = C.written
    monkeypatch.setattr(C, "written", lambda df, name: stored.extend(df.columns) or keep(df, name))
    summary = R.station_reject_summary(spark, str(tmp_path / "own")).toPandas().set_index("STATION")
    assert "n_rows" in stored and "REM" not in stored
    listed = R.cleaning_rejects(spark, str(tmp_path / "own")).groupBy("STATION", "stage").count().collect()
    assert sum(r["count"] for r in listed) == summary[C.REJECT_STAGES].sum().sum() > 0
    assert all(summary.loc[r["STATION"], r["stage"]] == r["count"] for r in listed)


def test_thresholds_and_clean_table_share_the_gap_step(spark, monkeypatch, tmp_path):
    shutil.copytree(data_folder("sf0.001"), tmp_path / "own")
    steps = []
    keep = C.written
    monkeypatch.setattr(C, "written", lambda df, name: steps.append(name) or keep(df, name))
    R.approx_quantile_thresholds(spark, str(tmp_path / "own")).collect()
    assert sorted(steps) == ["gaps", "lags", "stations"]
