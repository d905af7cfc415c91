"""Reference SQL (DuckDB dialect) for the cleaning steps, used by the tests as an independent
statement of what each step returns. Each constant is a complete query over a view named
``observations``. Windows here partition by station alone, which is fine for a single-node
check but is exactly what the Spark plan avoids.
"""

# Shared steps, as common table expressions ending in the clean table.
CLEANING_STEPS_SQL = r"""
counts AS (
  SELECT STATION, count(*) AS n_rows FROM observations WHERE STATION IS NOT NULL GROUP BY STATION
),
station_q AS (
  SELECT min(v) AS t FROM (
    SELECT v, sum(w) OVER (ORDER BY v) AS cum, sum(w) OVER () AS tot
    FROM (SELECT n_rows AS v, count(*) AS w FROM counts GROUP BY n_rows)
  ) WHERE cum >= ceil(0.05 * tot)
),
kept AS (
  SELECT o.* FROM observations o JOIN counts c USING (STATION)
  WHERE c.n_rows > (SELECT t FROM station_q)
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END AS DATE_TS
  FROM kept
),
gaps_all AS (
  SELECT *,
         (epoch(DATE_TS)::BIGINT - lag(epoch(DATE_TS)::BIGINT) OVER w) / 60.0 AS dt_min,
         row_number() OVER w AS seq
  FROM timed WHERE DATE_TS IS NOT NULL
  WINDOW w AS (PARTITION BY STATION ORDER BY DATE_TS, DATE NULLS FIRST, SOURCE NULLS FIRST,
               LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST, NAME NULLS FIRST,
               REPORT_TYPE NULLS FIRST, CALL_SIGN NULLS FIRST, QUALITY_CONTROL NULLS FIRST,
               WND NULLS FIRST, CIG NULLS FIRST, VIS NULLS FIRST, TMP NULLS FIRST, DEW NULLS FIRST,
               SLP NULLS FIRST, AA1 NULLS FIRST, MA1 NULLS FIRST, REM NULLS FIRST)
),
gaps AS (SELECT * FROM gaps_all WHERE dt_min IS NOT NULL),
gap_q AS (
  SELECT min(v) AS g FROM (
    SELECT v, sum(w) OVER (ORDER BY v) AS cum, sum(w) OVER () AS tot
    FROM (SELECT dt_min AS v, count(*) AS w FROM gaps GROUP BY dt_min)
  ) WHERE cum >= ceil(0.95 * tot)
),
gap_kept AS (SELECT * FROM gaps WHERE dt_min <= (SELECT g FROM gap_q)),
pieces AS (
  SELECT *,
    regexp_replace(replace(split_part(TMP, ',', 1), '+', ''), '^\s+|\s+$', '', 'g') AS p_tmp,
    regexp_replace(replace(split_part(DEW, ',', 1), '+', ''), '^\s+|\s+$', '', 'g') AS p_dew,
    regexp_replace(split_part(WND, ',', 1), '^\s+|\s+$', '', 'g') AS p_wdir,
    regexp_replace(split_part(WND, ',', 4), '^\s+|\s+$', '', 'g') AS p_wspd,
    regexp_replace(split_part(VIS, ',', 1), '^\s+|\s+$', '', 'g') AS p_vis,
    regexp_replace(split_part(CIG, ',', 1), '^\s+|\s+$', '', 'g') AS p_cig,
    regexp_replace(split_part(SLP, ',', 1), '^\s+|\s+$', '', 'g') AS p_slp,
    regexp_replace(LATITUDE, '^\s+|\s+$', '', 'g') AS p_lat,
    regexp_replace(LONGITUDE, '^\s+|\s+$', '', 'g') AS p_lon
  FROM gap_kept
),
raw_decoded AS (
  SELECT STATION, DATE_TS, dt_min, ELEVATION, seq,
    CASE WHEN regexp_full_match(p_tmp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_tmp AS DOUBLE) / 10.0 END AS TMP,
    CASE WHEN regexp_full_match(p_dew, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_dew AS DOUBLE) / 10.0 END AS DEW,
    CASE WHEN regexp_full_match(p_wdir, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_wdir AS DOUBLE) END AS WND_Dir,
    CASE WHEN regexp_full_match(p_wspd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_wspd AS DOUBLE) / 10.0 END AS WND_Speed,
    CASE WHEN regexp_full_match(p_vis, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_vis AS DOUBLE) END AS VIS,
    CASE WHEN regexp_full_match(p_cig, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_cig AS DOUBLE) END AS CIG,
    CASE WHEN regexp_full_match(p_slp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_slp AS DOUBLE) / 10.0 END AS SLP,
    CASE WHEN regexp_full_match(p_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_lat AS DOUBLE) END AS LATITUDE,
    CASE WHEN regexp_full_match(p_lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p_lon AS DOUBLE) END AS LONGITUDE
  FROM pieces
),
decoded AS (
  SELECT STATION, DATE_TS, dt_min, ELEVATION, seq,
    CASE WHEN abs(LATITUDE) = 999.999 THEN NULL ELSE LATITUDE END AS LATITUDE,
    CASE WHEN abs(LONGITUDE) = 999.999 THEN NULL ELSE LONGITUDE END AS LONGITUDE,
    CASE WHEN TMP = 999.9 THEN NULL ELSE TMP END AS TMP,
    CASE WHEN DEW = 999.9 THEN NULL ELSE DEW END AS DEW,
    CASE WHEN WND_Dir = 999 THEN NULL ELSE WND_Dir END AS WND_Dir,
    CASE WHEN WND_Speed = 999.9 THEN NULL ELSE WND_Speed END AS WND_Speed,
    CASE WHEN VIS = 999999 THEN NULL ELSE VIS END AS VIS,
    CASE WHEN CIG = 99999 THEN NULL ELSE CIG END AS CIG,
    CASE WHEN SLP = 9999.9 THEN NULL ELSE SLP END AS SLP
  FROM raw_decoded
),
complete AS (
  SELECT * FROM decoded
  WHERE TMP IS NOT NULL AND DEW IS NOT NULL AND WND_Dir IS NOT NULL AND WND_Speed IS NOT NULL
    AND VIS IS NOT NULL AND CIG IS NOT NULL AND SLP IS NOT NULL
),
lagged AS (
  SELECT *,
    lag(TMP, 1) OVER w AS TMP_lag1, lag(TMP, 2) OVER w AS TMP_lag2,
    lag(DATE_TS, 1) OVER w AS DATE_TS_lag1, lag(DATE_TS, 2) OVER w AS DATE_TS_lag2
  FROM complete WINDOW w AS (PARTITION BY STATION ORDER BY seq)
),
rated0 AS (
  SELECT *,
    (TMP - TMP_lag1) / nullif(dt_min, 0) AS s1,
    (TMP_lag1 - TMP_lag2) / nullif((epoch(DATE_TS_lag1)::BIGINT - epoch(DATE_TS_lag2)::BIGINT) / 60.0, 0) AS s2
  FROM lagged
),
rated1 AS (SELECT *, (s1 + s2) / 2.0 AS time_speed FROM rated0),
rated AS (SELECT *, (s2 - time_speed) / nullif(dt_min, 0) AS time_a FROM rated1),
accelerated AS (
  SELECT * FROM rated WHERE TMP_lag1 IS NOT NULL AND time_speed IS NOT NULL AND time_a IS NOT NULL
),
encoded AS (
  SELECT *,
    sin(radians(WND_Dir)) AS WND_sin, cos(radians(WND_Dir)) AS WND_cos,
    sin(2.0 * pi() * month(DATE_TS) / 12.0) AS month_sin, cos(2.0 * pi() * month(DATE_TS) / 12.0) AS month_cos,
    sin(2.0 * pi() * day(DATE_TS) / 31.0) AS day_sin, cos(2.0 * pi() * day(DATE_TS) / 31.0) AS day_cos,
    sin(2.0 * pi() * hour(DATE_TS) / 24.0) AS hour_sin, cos(2.0 * pi() * hour(DATE_TS) / 24.0) AS hour_cos,
    sin(2.0 * pi() * minute(DATE_TS) / 60.0) AS minute_sin, cos(2.0 * pi() * minute(DATE_TS) / 60.0) AS minute_cos,
    sin(radians(LATITUDE)) AS lat_sin, cos(radians(LATITUDE)) AS lat_cos,
    sin(radians(LONGITUDE)) AS lon_sin, cos(radians(LONGITUDE)) AS lon_cos
  FROM accelerated
),
clean AS (
  SELECT STATION, DATE_TS, dt_min, ELEVATION, TMP, DEW, VIS, CIG, SLP, WND_Speed,
         TMP_lag1, time_speed, time_a, WND_sin, WND_cos, month_sin, month_cos, day_sin, day_cos,
         hour_sin, hour_cos, minute_sin, minute_cos, lat_sin, lat_cos, lon_sin, lon_cos
  FROM encoded
  WHERE STATION IS NOT NULL AND DATE_TS IS NOT NULL AND dt_min IS NOT NULL AND ELEVATION IS NOT NULL
    AND TMP IS NOT NULL AND DEW IS NOT NULL AND VIS IS NOT NULL AND CIG IS NOT NULL AND SLP IS NOT NULL
    AND WND_Speed IS NOT NULL AND TMP_lag1 IS NOT NULL AND time_speed IS NOT NULL AND time_a IS NOT NULL
    AND lat_sin IS NOT NULL AND lat_cos IS NOT NULL AND lon_sin IS NOT NULL AND lon_cos IS NOT NULL
    AND NOT isnan(dt_min) AND NOT isnan(TMP) AND NOT isnan(DEW) AND NOT isnan(VIS) AND NOT isnan(CIG)
    AND NOT isnan(SLP) AND NOT isnan(WND_Speed) AND NOT isnan(TMP_lag1) AND NOT isnan(time_speed)
    AND NOT isnan(time_a) AND NOT isnan(WND_sin) AND NOT isnan(WND_cos) AND NOT isnan(lat_sin)
    AND NOT isnan(lat_cos) AND NOT isnan(lon_sin) AND NOT isnan(lon_cos)
)
"""


def _with(select: str) -> str:
    return "WITH " + CLEANING_STEPS_SQL.strip() + "\n" + select


STATION_COUNTS_SQL = "SELECT STATION, count(*) AS n_rows FROM observations WHERE STATION IS NOT NULL GROUP BY STATION"

SPARSE_STATION_FILTER_SQL = _with("SELECT * FROM kept")

STATION_FILTER_REPORT_SQL = _with("""
SELECT CAST((SELECT t FROM station_q) AS DOUBLE) AS threshold,
       CAST(sum(n_rows) AS BIGINT) AS rows_before,
       CAST(coalesce(sum(n_rows) FILTER (WHERE n_rows > (SELECT t FROM station_q)), 0) AS BIGINT) AS rows_after,
       count(*) AS stations_total,
       count(*) FILTER (WHERE n_rows <= (SELECT t FROM station_q)) AS stations_removed
FROM counts""")

GAP_FILTER_SQL = _with("""
SELECT STATION, DATE, DATE_TS, dt_min, LATITUDE, LONGITUDE, ELEVATION, TMP, DEW, WND, VIS, CIG, SLP
FROM gap_kept""")

GAP_STATS_SQL = _with("""
SELECT 'before' AS stage, count(*) AS n_rows, min(dt_min) AS min_dt_min, max(dt_min) AS max_dt_min,
       avg(dt_min) AS mean_dt_min FROM gaps
UNION ALL
SELECT 'after', count(*), min(dt_min), max(dt_min), avg(dt_min) FROM gap_kept""")

DROP_INCOMPLETE_SQL = _with("""
SELECT STATION, DATE_TS, dt_min, LATITUDE, LONGITUDE, ELEVATION, TMP, DEW, WND_Dir, WND_Speed, VIS, CIG, SLP
FROM complete""")

NULL_COUNTS_SQL = _with("""
SELECT count(*) FILTER (WHERE STATION IS NULL) AS STATION, count(*) FILTER (WHERE DATE_TS IS NULL) AS DATE_TS,
       count(*) FILTER (WHERE dt_min IS NULL) AS dt_min, count(*) FILTER (WHERE LATITUDE IS NULL) AS LATITUDE,
       count(*) FILTER (WHERE LONGITUDE IS NULL) AS LONGITUDE, count(*) FILTER (WHERE ELEVATION IS NULL) AS ELEVATION,
       count(*) FILTER (WHERE TMP IS NULL) AS TMP, count(*) FILTER (WHERE DEW IS NULL) AS DEW,
       count(*) FILTER (WHERE WND_Dir IS NULL) AS WND_Dir, count(*) FILTER (WHERE WND_Speed IS NULL) AS WND_Speed,
       count(*) FILTER (WHERE VIS IS NULL) AS VIS, count(*) FILTER (WHERE CIG IS NULL) AS CIG,
       count(*) FILTER (WHERE SLP IS NULL) AS SLP
FROM complete""")

LAG_FEATURES_SQL = _with("""
SELECT STATION, DATE_TS, TMP, TMP_lag1, TMP_lag2, DATE_TS_lag1, DATE_TS_lag2 FROM lagged""")

RATE_FEATURE_SQL = _with("""
SELECT STATION, DATE_TS, dt_min, TMP, TMP_lag1, s1, s2, time_speed FROM rated""")

ACCELERATION_FEATURE_SQL = _with("""
SELECT STATION, DATE_TS, dt_min, TMP, TMP_lag1, time_speed, time_a FROM accelerated""")

CLEAN_OBSERVATIONS_SQL = _with("SELECT * FROM clean")

SENTINEL_COUNTS_SQL = _with("""
SELECT count(*) FILTER (WHERE TMP = 999.9) AS TMP, count(*) FILTER (WHERE DEW = 999.9) AS DEW,
       count(*) FILTER (WHERE WND_Dir = 999) AS WND_Dir, count(*) FILTER (WHERE WND_Speed = 999.9) AS WND_Speed,
       count(*) FILTER (WHERE VIS = 999999) AS VIS, count(*) FILTER (WHERE CIG = 99999) AS CIG,
       count(*) FILTER (WHERE SLP = 9999.9) AS SLP, count(*) FILTER (WHERE abs(LATITUDE) = 999.999) AS LATITUDE,
       count(*) FILTER (WHERE abs(LONGITUDE) = 999.999) AS LONGITUDE,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(r.ELEVATION, '^\\s+|\\s+$', '', 'g'),
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(r.ELEVATION, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END = 9999.9) AS ELEVATION
FROM raw_decoded r""")

QUANTILE_THRESHOLDS_SQL = _with("""
, tmp_q AS (
  SELECT min(v) FILTER (WHERE cum >= ceil(0.05 * tot)) AS q05, min(v) FILTER (WHERE cum >= ceil(0.95 * tot)) AS q95
  FROM (SELECT v, sum(w) OVER (ORDER BY v) AS cum, sum(w) OVER () AS tot
        FROM (SELECT TMP AS v, count(*) AS w FROM clean GROUP BY TMP))
)
SELECT CAST((SELECT t FROM station_q) AS DOUBLE) AS station_q05, (SELECT g FROM gap_q) AS gap_q95,
       (SELECT q05 FROM tmp_q) AS tmp_q05, (SELECT q95 FROM tmp_q) AS tmp_q95""")


def _num(expr: str) -> str:
    """Text to double as the decoder reads it: trimmed, and NULL unless a decimal number."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END)")


def _field(col: str, i: int) -> str:
    return f"split_part({col}, ',', {i + 1})"


_TS = ("(CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
       "THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END)")
_TMP = f"({_num(_field('replace(TMP, ' + chr(39) + '+' + chr(39) + ', ' + chr(39) + chr(39) + ')', 0))} / 10.0)"
_DEW = f"({_num(_field('replace(DEW, ' + chr(39) + '+' + chr(39) + ', ' + chr(39) + chr(39) + ')', 0))} / 10.0)"
_WDIR = _num(_field("WND", 0))
_WSPD = f"({_num(_field('WND', 3))} / 10.0)"
_VIS = _num(_field("VIS", 0))
_CIG = _num(_field("CIG", 0))
_SLP = f"({_num(_field('SLP', 0))} / 10.0)"

PARSE_TIMESTAMP_SQL = f"SELECT STATION, DATE, {_TS} AS DATE_TS FROM observations"
DECODE_TEMPERATURE_SQL = f"SELECT STATION, DATE, {_TMP} AS TMP, {_DEW} AS DEW FROM observations"
DECODE_WIND_SQL = f"SELECT STATION, DATE, {_WDIR} AS WND_Dir, {_WSPD} AS WND_Speed FROM observations"
DECODE_VIS_CIG_SLP_SQL = f"SELECT STATION, DATE, {_VIS} AS VIS, {_CIG} AS CIG, {_SLP} AS SLP FROM observations"

_DECODED = f"""decoded_all AS (
  SELECT STATION, DATE, {_TS} AS DATE_TS, {_num('LATITUDE')} AS LATITUDE, {_num('LONGITUDE')} AS LONGITUDE,
         ELEVATION, {_TMP} AS TMP, {_DEW} AS DEW, {_WDIR} AS WND_Dir, {_WSPD} AS WND_Speed,
         {_VIS} AS VIS, {_CIG} AS CIG, {_SLP} AS SLP
  FROM observations
),
nulled_all AS (
  SELECT STATION, DATE, DATE_TS,
    CASE WHEN abs(LATITUDE) = 999.999 THEN NULL ELSE LATITUDE END AS LATITUDE,
    CASE WHEN abs(LONGITUDE) = 999.999 THEN NULL ELSE LONGITUDE END AS LONGITUDE,
    ELEVATION,
    CASE WHEN TMP = 999.9 THEN NULL ELSE TMP END AS TMP,
    CASE WHEN DEW = 999.9 THEN NULL ELSE DEW END AS DEW,
    CASE WHEN WND_Dir = 999 THEN NULL ELSE WND_Dir END AS WND_Dir,
    CASE WHEN WND_Speed = 999.9 THEN NULL ELSE WND_Speed END AS WND_Speed,
    CASE WHEN VIS = 999999 THEN NULL ELSE VIS END AS VIS,
    CASE WHEN CIG = 99999 THEN NULL ELSE CIG END AS CIG,
    CASE WHEN SLP = 9999.9 THEN NULL ELSE SLP END AS SLP
  FROM decoded_all
)
"""

SENTINEL_TO_NULL_SQL = ("WITH " + _DECODED + "SELECT STATION, DATE, LATITUDE, LONGITUDE, ELEVATION, TMP, DEW, "
                        "WND_Dir, WND_Speed, VIS, CIG, SLP FROM nulled_all")
DECODE_OBSERVATIONS_SQL = ("WITH " + _DECODED + "SELECT STATION, DATE_TS, LATITUDE, LONGITUDE, ELEVATION, TMP, DEW, "
                           "WND_Dir, WND_Speed, VIS, CIG, SLP FROM nulled_all")
WIND_ENCODING_SQL = ("WITH " + _DECODED + "SELECT STATION, DATE_TS, WND_Dir, sin(radians(WND_Dir)) AS WND_sin, "
                     "cos(radians(WND_Dir)) AS WND_cos FROM nulled_all")
CALENDAR_PARTS_SQL = ("WITH " + _DECODED + "SELECT STATION, DATE_TS, CAST(year(DATE_TS) AS INTEGER) AS year, "
                      "CAST(month(DATE_TS) AS INTEGER) AS month, CAST(day(DATE_TS) AS INTEGER) AS day, "
                      "CAST(hour(DATE_TS) AS INTEGER) AS hour, CAST(minute(DATE_TS) AS INTEGER) AS minute "
                      "FROM nulled_all WHERE DATE_TS IS NOT NULL")
CALENDAR_ENCODING_SQL = ("WITH " + _DECODED + """SELECT STATION, DATE_TS,
    sin(2.0 * pi() * month(DATE_TS) / 12.0) AS month_sin, cos(2.0 * pi() * month(DATE_TS) / 12.0) AS month_cos,
    sin(2.0 * pi() * day(DATE_TS) / 31.0) AS day_sin, cos(2.0 * pi() * day(DATE_TS) / 31.0) AS day_cos,
    sin(2.0 * pi() * hour(DATE_TS) / 24.0) AS hour_sin, cos(2.0 * pi() * hour(DATE_TS) / 24.0) AS hour_cos,
    sin(2.0 * pi() * minute(DATE_TS) / 60.0) AS minute_sin, cos(2.0 * pi() * minute(DATE_TS) / 60.0) AS minute_cos
  FROM nulled_all WHERE DATE_TS IS NOT NULL""")
GEO_ENCODING_SQL = ("WITH " + _DECODED + "SELECT STATION, DATE_TS, sin(radians(LATITUDE)) AS lat_sin, "
                    "cos(radians(LATITUDE)) AS lat_cos, sin(radians(LONGITUDE)) AS lon_sin, "
                    "cos(radians(LONGITUDE)) AS lon_cos FROM nulled_all")

_GAPS_ALL_STATIONS = """timed_all AS (
  SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END AS DATE_TS
  FROM observations WHERE STATION IS NOT NULL
),
gaps_every AS (
  SELECT *, (epoch(DATE_TS)::BIGINT - lag(epoch(DATE_TS)::BIGINT) OVER w) / 60.0 AS dt_min
  FROM timed_all WHERE DATE_TS IS NOT NULL
  WINDOW w AS (PARTITION BY STATION ORDER BY DATE_TS, DATE NULLS FIRST, SOURCE NULLS FIRST,
               LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST, NAME NULLS FIRST,
               REPORT_TYPE NULLS FIRST, CALL_SIGN NULLS FIRST, QUALITY_CONTROL NULLS FIRST,
               WND NULLS FIRST, CIG NULLS FIRST, VIS NULLS FIRST, TMP NULLS FIRST, DEW NULLS FIRST,
               SLP NULLS FIRST, AA1 NULLS FIRST, MA1 NULLS FIRST, REM NULLS FIRST)
),
gaps_kept_all AS (SELECT * FROM gaps_every WHERE dt_min IS NOT NULL)
"""

GAP_MINUTES_SQL = ("WITH " + _GAPS_ALL_STATIONS + "SELECT STATION, DATE, DATE_TS, dt_min, LATITUDE, LONGITUDE, "
                   "ELEVATION, TMP, DEW, WND, VIS, CIG, SLP FROM gaps_kept_all")

STATION_GAP_PROFILE_SQL = ("WITH " + _GAPS_ALL_STATIONS + """,
med AS (
  SELECT STATION, min(v) AS median_dt_min FROM (
    SELECT STATION, v, sum(w) OVER (PARTITION BY STATION ORDER BY v) AS cum, sum(w) OVER (PARTITION BY STATION) AS tot
    FROM (SELECT STATION, dt_min AS v, count(*) AS w FROM gaps_kept_all GROUP BY STATION, dt_min)
  ) WHERE cum >= ceil(0.5 * tot) GROUP BY STATION
)
SELECT g.STATION, count(*) AS n_gaps, count(*) FILTER (WHERE dt_min = 0) AS zero_gaps,
       min(dt_min) AS min_dt_min, max(dt_min) AS max_dt_min, avg(dt_min) AS mean_dt_min,
       any_value(m.median_dt_min) AS median_dt_min
FROM gaps_kept_all g JOIN med m USING (STATION) GROUP BY g.STATION""")

FEATURE_LABEL_IDENTITY_CHECK_SQL = _with("""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE abs(TMP - (TMP_lag1 + dt_min * (time_speed - time_a * dt_min))) > 1e-6 * (1 + abs(TMP))) AS n_mismatch,
       max(abs(TMP - (TMP_lag1 + dt_min * (time_speed - time_a * dt_min)))) AS max_abs_error
FROM clean""")


def _interpolation_sql() -> str:
    cols = ["TMP", "DEW", "WND_Speed", "VIS", "CIG", "SLP"]
    decoded = {"TMP": _TMP, "DEW": _DEW, "WND_Speed": _WSPD, "VIS": _VIS, "CIG": _CIG, "SLP": _SLP}
    codes = {"TMP": "999.9", "DEW": "999.9", "WND_Speed": "999.9", "VIS": "999999", "CIG": "99999", "SLP": "9999.9"}
    order = ("DATE_TS, DATE NULLS FIRST, SOURCE NULLS FIRST, LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, "
             "ELEVATION NULLS FIRST, NAME NULLS FIRST, REPORT_TYPE NULLS FIRST, CALL_SIGN NULLS FIRST, "
             "QUALITY_CONTROL NULLS FIRST, WND NULLS FIRST, CIG NULLS FIRST, VIS NULLS FIRST, TMP NULLS FIRST, "
             "DEW NULLS FIRST, SLP NULLS FIRST, AA1 NULLS FIRST, MA1 NULLS FIRST, REM NULLS FIRST")
    dec = ", ".join(f"nullif({decoded[c]}, {codes[c]}) AS v_{c}" for c in cols)
    win = []
    for c in cols:
        win.append(f"last_value(CASE WHEN v_{c} IS NOT NULL THEN epoch(DATE_TS) END IGNORE NULLS) OVER fw AS pt_{c}")
        win.append(f"last_value(v_{c} IGNORE NULLS) OVER fw AS pv_{c}")
        win.append(f"first_value(CASE WHEN v_{c} IS NOT NULL THEN epoch(DATE_TS) END IGNORE NULLS) OVER bw AS nt_{c}")
        win.append(f"first_value(v_{c} IGNORE NULLS) OVER bw AS nv_{c}")
    outs = []
    for c in cols:
        outs.append(f"CASE WHEN v_{c} IS NOT NULL THEN v_{c} WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN "
                    f"CASE WHEN nt_{c} = pt_{c} THEN pv_{c} ELSE pv_{c} + (nv_{c} - pv_{c}) * "
                    f"((epoch(DATE_TS) - pt_{c}) / (nt_{c} - pt_{c})) END END AS {c}")
    return f"""WITH t AS (
  SELECT *, {_TS} AS DATE_TS FROM observations WHERE STATION IS NOT NULL
), d AS (
  SELECT *, {dec} FROM t WHERE DATE_TS IS NOT NULL
), w AS (
  SELECT *, {", ".join(win)} FROM d
  WINDOW fw AS (PARTITION BY STATION ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY STATION ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT STATION, DATE_TS, {", ".join(outs)} FROM w"""


INTERPOLATE_MISSING_SQL = _interpolation_sql()
