"""The weather-station layout: column names, missing-value codes, feature lists and the
hyper-parameter presets of the training jobs. Operators take column names as parameters;
only this module knows the weather layout.
"""

from __future__ import annotations

KEY = "STATION"
TIME_TEXT = "DATE"
TIME = "DATE_TS"
GAP = "dt_min"
LABEL = "TMP"

# Columns of a raw station file, in file order.
RAW_COLUMNS = [
    "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE",
    "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP", "AA1", "MA1", "REM",
]

# Raw columns that order reports sharing a station and a time (everything but the key).
TIE_BREAK = [c for c in RAW_COLUMNS if c != KEY]

# The same without the last three. These hold long texts that no cleaned row has, and rows that differ
# only there are interchangeable, so they matter only where raw rows are returned.
SHORT_TIE_BREAK = [c for c in TIE_BREAK if c not in ("AA1", "MA1", "REM")]

# Columns kept by the gap step.
GAP_COLUMNS = [
    "STATION", "DATE", "DATE_TS", "dt_min", "LATITUDE", "LONGITUDE", "ELEVATION",
    "TMP", "DEW", "WND", "VIS", "CIG", "SLP",
]

# The seven decoded readings a usable report must have.
READINGS = ["TMP", "DEW", "WND_Dir", "WND_Speed", "VIS", "CIG", "SLP"]

# Packed cells: output column -> (raw column, sub-field index, divisor or None, strip '+').
PACKED_FIELDS = {
    "TMP": ("TMP", 0, 10.0, True),
    "DEW": ("DEW", 0, 10.0, True),
    "WND_Dir": ("WND", 0, None, False),
    "WND_Speed": ("WND", 3, 10.0, False),
    "VIS": ("VIS", 0, None, False),
    "CIG": ("CIG", 0, None, False),
    "SLP": ("SLP", 0, 10.0, False),
}

# Missing-value codes of the decoded readings (ISD format), compared for equality.
SENTINELS = {
    "TMP": 999.9,
    "DEW": 999.9,
    "WND_Dir": 999.0,
    "WND_Speed": 999.9,
    "VIS": 999999.0,
    "CIG": 99999.0,
    "SLP": 9999.9,
}
# Missing-value codes of the coordinates, compared by absolute value.
ABS_SENTINELS = {"LATITUDE": 999.999, "LONGITUDE": 999.999}
# Elevation code: counted in audits, never nulled (the clean table keeps it).
ELEVATION_SENTINEL = 9999.9

# Decoded table of one report.
DECODED_COLUMNS = [
    "STATION", "DATE_TS", "LATITUDE", "LONGITUDE", "ELEVATION",
    "TMP", "DEW", "WND_Dir", "WND_Speed", "VIS", "CIG", "SLP",
]

# The clean feature table, in order.
CLEAN_COLUMNS = [
    "STATION", "DATE_TS", "dt_min", "ELEVATION", "TMP", "DEW", "VIS", "CIG", "SLP", "WND_Speed",
    "TMP_lag1", "time_speed", "time_a", "WND_sin", "WND_cos",
    "month_sin", "month_cos", "day_sin", "day_cos",
    "hour_sin", "hour_cos", "minute_sin", "minute_cos",
    "lat_sin", "lat_cos", "lon_sin", "lon_cos",
]

# Model inputs, in vector order.
FEATURES = [
    "dt_min", "ELEVATION", "DEW", "VIS", "CIG", "SLP", "WND_Speed",
    "TMP_lag1", "time_speed", "time_a", "WND_sin", "WND_cos",
    "month_sin", "month_cos", "day_sin", "day_cos",
    "hour_sin", "hour_cos", "minute_sin", "minute_cos",
    "lat_sin", "lat_cos", "lon_sin", "lon_cos",
]
# time_speed and time_a are built from the current temperature, so they leak the label.
# This list leaves them out for honest forecast scores.
FORECAST_FEATURES = [f for f in FEATURES if f not in ("time_speed", "time_a")]

# Calendar periods of the cyclic encoding.
CYCLIC_PERIODS = {"month": 12, "day": 31, "hour": 24, "minute": 60}

SEED = 42

# Hyper-parameter grids of the tuning jobs (explicit lists, tried in order).
FOREST_GRID = [
    {"numTrees": 80, "maxDepth": 8, "subsamplingRate": 0.8},
]
BOOSTED_GRID = [
    {"maxDepth": 5, "maxIter": 80, "stepSize": 0.1, "maxBins": 32, "subsamplingRate": 1.0,
     "minInstancesPerNode": 5},
    {"maxDepth": 7, "maxIter": 120, "stepSize": 0.1, "maxBins": 64, "subsamplingRate": 0.8,
     "minInstancesPerNode": 5},
]
ELASTIC_GRID = [
    {"regParam": 0.00015, "elasticNetParam": 0.08, "maxIter": 80, "tol": 1e-6},
    {"regParam": 0.00018, "elasticNetParam": 0.09, "maxIter": 160, "tol": 5e-7},
    {"regParam": 0.00012, "elasticNetParam": 0.07, "maxIter": 120, "tol": 1e-6},
    {"regParam": 0.0003, "elasticNetParam": 0.12, "maxIter": 200, "tol": 1e-6},
]
SMALL_FOREST_GRID = [
    {"numTrees": 80, "maxDepth": 8, "subsamplingRate": 0.8, "minInstancesPerNode": 5},
    {"numTrees": 160, "maxDepth": 8, "subsamplingRate": 0.8, "minInstancesPerNode": 5},
    {"numTrees": 120, "maxDepth": 10, "subsamplingRate": 0.9, "minInstancesPerNode": 5},
    {"numTrees": 240, "maxDepth": 10, "subsamplingRate": 0.9, "minInstancesPerNode": 5},
    {"numTrees": 200, "maxDepth": 14, "subsamplingRate": 1.0, "minInstancesPerNode": 5},
    {"numTrees": 320, "maxDepth": 14, "subsamplingRate": 1.0, "minInstancesPerNode": 5},
]

# Fixed parameters of the report job.
FIXED_PARAMS = {
    "rf": {"numTrees": 100, "maxDepth": 8, "subsamplingRate": 0.9, "minInstancesPerNode": 5},
    "gbt": {"maxDepth": 4, "maxIter": 70, "stepSize": 0.2, "subsamplingRate": 1.0,
            "minInstancesPerNode": 5},
    "elastic": {"regParam": 0.00012, "elasticNetParam": 0.07, "maxIter": 120, "tol": 1e-6},
}
# Lets the elastic net run to its minimum, which nearly collinear features put far off. Its iterations work on sums
# over the rows, taken once, so many of them cost little.
CONVERGED = {"maxIter": 20_000, "tol": 1e-14}

# One-parameter sweeps: (model, parameter, values). Each elastic-net sweep fixes the other penalty.
SWEEPS = [
    ("gbt", "stepSize", [0.05, 0.1, 0.2, 0.5, 1.0], {}),
    ("elastic", "regParam", [0.01, 0.05, 0.1, 0.5, 1.0], {"elasticNetParam": 0.5}),
    ("elastic", "elasticNetParam", [0.0, 0.2, 0.5, 0.7, 1.0], {"regParam": 0.1}),
]
