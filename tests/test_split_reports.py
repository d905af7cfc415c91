"""Split, persistence metrics, index, folds, scaling and the closed-form fit against the
reference SQL."""

from __future__ import annotations

import pytest

from meteoframe.plans import cleaning_reports as C
from meteoframe.plans import split_reports as R
from meteoframe.plans import split_sql as S

from .conftest import assert_frames_match, data_folder, duck

CASES = [
    (R.quantile_trim, S.QUANTILE_TRIM_SQL),
    (R.time_bounds, S.TIME_BOUNDS_SQL),
    (R.time_range_split, S.TIME_RANGE_SPLIT_SQL),
    (R.prepare_train_test, S.TIME_RANGE_SPLIT_SQL),
    (R.rmse, S.RMSE_SQL),
    (R.mae, S.MAE_SQL),
    (R.mape, S.MAPE_SQL),
    (R.train_test_metrics, S.TRAIN_TEST_METRICS_SQL),
    (R.residuals, S.RESIDUALS_SQL),
    (R.residual_summary, S.RESIDUAL_SUMMARY_SQL),
    (R.residual_percentiles, S.RESIDUAL_PERCENTILES_SQL),
    (R.pred_vs_actual, S.PRED_VS_ACTUAL_SQL),
    (R.prediction_series, S.PREDICTION_SERIES_SQL),
    (R.limit_rows, S.LIMIT_ROWS_SQL),
    (R.chronological_index, S.CHRONOLOGICAL_INDEX_SQL),
    (R.stride_sample, S.STRIDE_SAMPLE_SQL),
    (R.prefix_folds, S.PREFIX_FOLDS_SQL),
    (R.fold_summary, S.FOLD_SUMMARY_SQL),
    (R.persistence_cv_scores, S.PERSISTENCE_CV_SCORES_SQL),
    (R.minmax_scale, S.MINMAX_SCALE_SQL),
    (R.standard_scale, S.STANDARD_SCALE_SQL),
    (R.single_feature_elastic_net, S.SINGLE_FEATURE_ELASTIC_NET_SQL),
    (R.cv_fold_scores, S.CV_FOLD_SCORES_SQL),
    (R.grid_search, S.GRID_SEARCH_SQL),
]

STAGE_CASES = [(C.stage_row_counts, S.STAGE_ROW_COUNTS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql):
    path = data_folder("sf0.01")
    actual = query(spark, path).toPandas()
    expected = duck(path, sql)
    assert_frames_match(actual, expected, rel=1e-7, abs_=1e-9)


def test_prediction_series_is_ordered(spark):
    rows = R.prediction_series(spark, data_folder("sf0.001")).collect()
    keys = [(r["DATE_TS"], r["STATION"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stage_counts_match_reference_sql(spark, folder):
    path = data_folder(folder)
    actual = C.stage_row_counts(spark, path).toPandas()
    expected = duck(path, S.STAGE_ROW_COUNTS_SQL)
    expected["step"] = expected["step"].astype("int32")
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_account_for_every_dropped_row(spark, folder):
    path = data_folder(folder)
    counts = [r["n_rows"] for r in C.stage_row_counts(spark, path).orderBy("step").collect()]
    rejects = {r["stage"]: r["count"] for r in C.cleaning_rejects(spark, path).groupBy("stage").count().collect()}
    stages = ["sparse_station", "no_gap", "long_gap", "incomplete", "no_rate", "final_null"]
    drops = [counts[i] - counts[i + 1] for i in range(6)]
    assert [rejects.get(s, 0) for s in stages] == drops
    assert sum(rejects.values()) + counts[6] == counts[0]
    assert counts[7] == counts[8] + counts[9]


def test_station_reject_summary_adds_up(spark):
    path = data_folder("odd")
    rows = C.station_reject_summary(spark, path).collect()
    stages = ["sparse_station", "no_gap", "long_gap", "incomplete", "no_rate", "final_null"]
    assert rows and all(r["n_raw"] == r["n_clean"] + sum(r[s] for s in stages) for r in rows)
    counts = {r["stage"]: r["n_rows"] for r in C.stage_row_counts(spark, path).collect()}
    assert sum(r["n_clean"] for r in rows) == counts["clean"]
