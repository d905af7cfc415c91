"""Reference SQL (DuckDB dialect) for the split, the persistence-forecast metrics, the
chronological index and folds, scaling and the closed-form one-feature fit. Each constant is a
complete query over a view named ``observations``; the tests compare the Spark results with it.
"""

from .. import presets as P
from .cleaning_sql import CLEANING_STEPS_SQL

SPLIT_STEPS_SQL = CLEANING_STEPS_SQL.rstrip() + r""",
tmp_q AS (
  SELECT min(v) FILTER (WHERE cum >= ceil(0.05 * tot)) AS q05, min(v) FILTER (WHERE cum >= ceil(0.95 * tot)) AS q95
  FROM (SELECT v, sum(w) OVER (ORDER BY v) AS cum, sum(w) OVER () AS tot
        FROM (SELECT TMP AS v, count(*) AS w FROM clean GROUP BY TMP))
),
trimmed AS (SELECT * FROM clean WHERE TMP >= (SELECT q05 FROM tmp_q) AND TMP <= (SELECT q95 FROM tmp_q)),
bounds AS (
  SELECT min(DATE_TS) AS min_ts, max(DATE_TS) AS max_ts,
         make_timestamp(epoch_us(min(DATE_TS)) + (epoch_us(max(DATE_TS)) - epoch_us(min(DATE_TS))) * 7 // 10) AS cutoff
  FROM trimmed
),
train AS (SELECT * FROM trimmed WHERE DATE_TS <= (SELECT cutoff FROM bounds)),
test AS (SELECT * FROM trimmed WHERE DATE_TS > (SELECT cutoff FROM bounds)),
train_frame AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(ELEVATION, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(regexp_replace(ELEVATION, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ELEVATION)
  FROM train
),
test_frame AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(ELEVATION, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(regexp_replace(ELEVATION, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ELEVATION)
  FROM test
),
indexed AS (SELECT row_number() OVER (ORDER BY DATE_TS, STATION) - 1 AS idx, * FROM train_frame),
sample AS (SELECT idx // 100 AS pos, * FROM indexed WHERE idx % 100 = 0),
layout AS (
  SELECT n, greatest(n // 4, 1) AS size,
         (SELECT count(*) FROM range(1, 5) k(k) WHERE greatest(n // 4, 1) * (k - 1) < n) AS n_folds
  FROM (SELECT count(*) AS n FROM sample)
),
folded AS (
  SELECT CAST(least(pos // size, 3) + 1 AS INTEGER) AS fold, 'validation' AS role, s.*
  FROM sample s, layout
  UNION ALL
  SELECT CAST(k AS INTEGER) AS fold, 'train' AS role, s.*
  FROM sample s, layout, range(1, 5) r(k)
  WHERE k > least(pos // size, 3) + 1 AND k <= n_folds
),
scored_folds AS (
  SELECT fold FROM folded GROUP BY fold
  HAVING count(*) FILTER (WHERE role = 'train') > 0 AND count(*) FILTER (WHERE role = 'validation') > 0
)
"""


def _with(select: str) -> str:
    return "WITH " + SPLIT_STEPS_SQL.strip() + "\n" + select


_CLEAN_COLS = ", ".join(P.CLEAN_COLUMNS)

QUANTILE_TRIM_SQL = _with(f"SELECT {_CLEAN_COLS} FROM trimmed")
TIME_BOUNDS_SQL = _with("SELECT min_ts, max_ts, cutoff FROM bounds")
TIME_RANGE_SPLIT_SQL = _with(f"SELECT 'train' AS split, {_CLEAN_COLS} FROM train "
                             f"UNION ALL SELECT 'test' AS split, {_CLEAN_COLS} FROM test")

RMSE_SQL = _with("SELECT sqrt(avg((TMP - TMP_lag1) * (TMP - TMP_lag1))) AS rmse FROM test")
MAE_SQL = _with("SELECT avg(abs(TMP - TMP_lag1)) AS mae FROM test")
MAPE_SQL = _with("SELECT avg(abs((TMP - TMP_lag1) / TMP)) FILTER (WHERE abs(TMP) > 1e-6) AS mape FROM test")
TRAIN_TEST_METRICS_SQL = _with("""
, both_sets AS (SELECT 'train' AS split, TMP, TMP_lag1 FROM train UNION ALL SELECT 'test', TMP, TMP_lag1 FROM test)
SELECT split, count(*) AS n_rows, sqrt(avg((TMP - TMP_lag1) * (TMP - TMP_lag1))) AS rmse,
       avg(abs(TMP - TMP_lag1)) AS mae,
       CASE WHEN var_pop(TMP) > 0 THEN 1 - sum((TMP - TMP_lag1) * (TMP - TMP_lag1)) / (var_pop(TMP) * count(*)) END AS r2,
       avg(abs((TMP - TMP_lag1) / TMP)) FILTER (WHERE abs(TMP) > 1e-6) AS mape
FROM both_sets GROUP BY split""")
RESIDUALS_SQL = _with("""
SELECT row_number() OVER (ORDER BY DATE_TS, STATION) - 1 AS idx, STATION, DATE_TS, TMP AS label,
       TMP_lag1 AS prediction, TMP - TMP_lag1 AS residual FROM test""")
RESIDUAL_SUMMARY_SQL = _with("""
SELECT count(r) AS count, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min,
       quantile_cont(r, 0.25) AS q25, quantile_cont(r, 0.5) AS q50, quantile_cont(r, 0.75) AS q75, max(r) AS max
FROM (SELECT TMP - TMP_lag1 AS r FROM test)""")
RESIDUAL_PERCENTILES_SQL = _with("""
, res AS (SELECT TMP - TMP_lag1 AS r FROM test)
SELECT 0.95 AS p, quantile_cont(r, 0.95) AS value FROM res
UNION ALL SELECT 0.99, quantile_cont(r, 0.99) FROM res
UNION ALL SELECT 0.999, quantile_cont(r, 0.999) FROM res""")
PRED_VS_ACTUAL_SQL = _with("""
SELECT STATION, DATE_TS, TMP AS label, TMP_lag1 AS prediction,
       (SELECT min(TMP) FROM test) AS label_min, (SELECT max(TMP) FROM test) AS label_max FROM test""")
PREDICTION_SERIES_SQL = _with("SELECT DATE_TS, STATION, TMP AS label, TMP_lag1 AS prediction FROM test "
                              "ORDER BY DATE_TS, STATION")
LIMIT_ROWS_SQL = _with("""
SELECT * FROM (SELECT 'train' AS split, STATION, DATE_TS, TMP FROM train ORDER BY DATE_TS, STATION LIMIT 1000)
UNION ALL
SELECT * FROM (SELECT 'test' AS split, STATION, DATE_TS, TMP FROM test ORDER BY DATE_TS, STATION LIMIT 50)""")

CHRONOLOGICAL_INDEX_SQL = _with("SELECT idx, STATION, DATE_TS, TMP FROM indexed")
STRIDE_SAMPLE_SQL = _with("SELECT idx, STATION, DATE_TS, TMP FROM sample")
PREFIX_FOLDS_SQL = _with("SELECT fold, role, pos, STATION, DATE_TS FROM folded")
FOLD_SUMMARY_SQL = _with("""
SELECT fold, count(*) FILTER (WHERE role = 'train') AS n_train, count(*) FILTER (WHERE role = 'validation') AS n_validation,
       max(DATE_TS) FILTER (WHERE role = 'train') AS train_max_ts,
       min(DATE_TS) FILTER (WHERE role = 'validation') AS val_min_ts,
       max(DATE_TS) FILTER (WHERE role = 'validation') AS val_max_ts,
       count(*) FILTER (WHERE role = 'train') > 0 AND count(*) FILTER (WHERE role = 'validation') > 0 AS scored
FROM folded GROUP BY fold""")
PERSISTENCE_CV_SCORES_SQL = _with("""
, per AS (
  SELECT fold, count(*) AS n_validation, sqrt(avg((TMP - TMP_lag1) * (TMP - TMP_lag1))) AS rmse
  FROM folded WHERE role = 'validation' AND fold IN (SELECT fold FROM scored_folds) GROUP BY fold
)
SELECT fold, n_validation, rmse FROM per
UNION ALL
SELECT 0, CAST(sum(n_validation) AS BIGINT), avg(rmse) FROM per HAVING count(*) > 0""")


def _scaled(kind: str) -> str:
    feats = P.FEATURES
    if kind == "minmax":
        stats = ", ".join(f"min({f}) AS mn_{f}, max({f}) AS mx_{f}" for f in feats)
        exprs = ", ".join(f"CASE WHEN mx_{f} = mn_{f} THEN 0.5 ELSE ({f} - mn_{f}) / (mx_{f} - mn_{f}) END AS {f}"
                          for f in feats)
    else:
        stats = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in feats)
        exprs = ", ".join(f"CASE WHEN s_{f} = 0 OR s_{f} IS NULL THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}"
                          for f in feats)
    return _with(f"""
, st AS (SELECT {stats} FROM train_frame)
SELECT 'train' AS split, STATION, DATE_TS, {exprs} FROM train_frame, st
UNION ALL
SELECT 'test' AS split, STATION, DATE_TS, {exprs} FROM test_frame, st""")


MINMAX_SCALE_SQL = _scaled("minmax")
STANDARD_SCALE_SQL = _scaled("standard")


def _slope(c: str, vx: str, sy: str, lam: str, a: str) -> str:
    return (f"(CASE WHEN {c} = 0 THEN 0.0 ELSE sign({c}) * greatest(abs({c}) - {lam} * {a}, 0.0) "
            f"/ ({vx} + {lam} * (1.0 - {a}) / {sy}) END)")


SINGLE_FEATURE_ELASTIC_NET_SQL = _with(f"""
, rng AS (SELECT min(TMP_lag1) AS mn, max(TMP_lag1) AS mx FROM train),
xs AS (SELECT TMP AS y, CASE WHEN mx = mn THEN 0.5 ELSE (TMP_lag1 - mn) / (mx - mn) END AS x FROM train, rng),
st AS (SELECT covar_pop(x, y) AS c, var_pop(x) AS vx, stddev_pop(y) AS sy, avg(x) AS ax, avg(y) AS ay FROM xs),
fit AS (SELECT {_slope('c', 'vx', 'sy', '0.00012', '0.07')} AS w, ax, ay FROM st)
SELECT 'intercept' AS term, ay - w * ax AS value FROM fit
UNION ALL
SELECT 'TMP_lag1', w FROM fit""")

_GRID = " UNION ALL ".join(
    f"SELECT {i + 1} AS param_id, {g['regParam']} AS lam, {g['elasticNetParam']} AS alpha"
    for i, g in enumerate(P.ELASTIC_GRID))

CV_FOLD_SCORES_STEPS = f"""
, sf AS (SELECT * FROM folded WHERE fold IN (SELECT fold FROM scored_folds)),
rng AS (SELECT fold, min(TMP_lag1) AS mn, max(TMP_lag1) AS mx FROM sf WHERE role = 'train' GROUP BY fold),
xs AS (
  SELECT sf.fold, role, TMP AS y, CASE WHEN mx = mn THEN 0.5 ELSE (TMP_lag1 - mn) / (mx - mn) END AS x
  FROM sf JOIN rng USING (fold)
),
st AS (
  SELECT fold, covar_pop(x, y) AS c, var_pop(x) AS vx, stddev_pop(y) AS sy, avg(x) AS ax, avg(y) AS ay
  FROM xs WHERE role = 'train' GROUP BY fold
),
grid AS ({_GRID}),
fits AS (
  SELECT fold, param_id, {_slope('c', 'vx', 'sy', 'lam', 'alpha')} AS w, ax, ay FROM st, grid
),
scores AS (
  SELECT CAST(param_id AS INTEGER) AS param_id, CAST(xs.fold AS INTEGER) AS fold,
         sqrt(avg((y - ((ay - w * ax) + w * x)) * (y - ((ay - w * ax) + w * x)))) AS rmse
  FROM xs JOIN fits USING (fold) WHERE role = 'validation' GROUP BY param_id, xs.fold
)
"""

CV_FOLD_SCORES_SQL = _with(CV_FOLD_SCORES_STEPS + "SELECT param_id, fold, rmse FROM scores")
GRID_SEARCH_SQL = _with(CV_FOLD_SCORES_STEPS + """
, agg AS (SELECT param_id, CAST(count(*) AS INTEGER) AS n_folds, avg(rmse) AS avg_rmse FROM scores GROUP BY param_id)
SELECT param_id, n_folds, avg_rmse, CAST(row_number() OVER (ORDER BY avg_rmse, param_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY avg_rmse, param_id) = 1 AS best
FROM agg""")

STAGE_ROW_COUNTS_SQL = _with("""
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM observations)),
  (2, 'sparse_station_filter', (SELECT count(*) FROM kept)),
  (3, 'gap_minutes', (SELECT count(*) FROM gaps)),
  (4, 'gap_filter', (SELECT count(*) FROM gap_kept)),
  (5, 'drop_incomplete', (SELECT count(*) FROM complete)),
  (6, 'acceleration_feature', (SELECT count(*) FROM accelerated)),
  (7, 'clean', (SELECT count(*) FROM clean)),
  (8, 'quantile_trim', (SELECT count(*) FROM trimmed)),
  (9, 'train', (SELECT count(*) FROM train)),
  (10, 'test', (SELECT count(*) FROM test))
) AS t(step, stage, n_rows)""")
