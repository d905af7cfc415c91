"""Repaired readings, against pandas over whole datasets and small made-up series."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoframe import presets as P
from meteoframe.operators.moving_quartiles import frame_quartiles
from meteoframe.plans import cleaning_reports as reports
from meteoframe.plans.cleaning import decode_observations
from meteoframe.plans.datasets import cleaning_stages
from meteoframe.session import join_path, new_run_dir

from .conftest import data_folder

COLUMNS = ["TMP", "DEW", "SLP"]


def judged(rows: pd.DataFrame) -> pd.DataFrame:
    """Each station's rows with anomalous readings removed, one comparison at a time."""
    parts = []
    for _, mine in rows.groupby("STATION"):
        mine = mine.sort_values("DATE_TS")
        at = mine["DATE_TS"].to_numpy("datetime64[s]").astype(np.int64)
        lows, highs = np.searchsorted(at, at - 43200), np.searchsorted(at, at + 43200, "right")
        removed = pd.Series(0, mine.index)
        clean = mine.copy()
        for c in COLUMNS:
            values = mine[c].to_numpy(float)
            for i, (a, b) in enumerate(zip(lows, highs)):
                if not np.isnan(values[i]):
                    near = values[a:b]
                    q1, q3 = np.quantile(near[~np.isnan(near)], [0.25, 0.75])
                    most = 3 * (q3 - q1) + 1e-6
                    if not q1 - most <= values[i] <= q3 + most:
                        clean.iloc[i, clean.columns.get_loc(c)] = np.nan
                        removed.iloc[i] += 1
        parts.append(clean.assign(n_anomalies=removed))
    return pd.concat(parts)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repaired_readings_equal_plain_version(spark, name):
    # Made up for the test: one report in fifty claims 90 degrees, since real readings seldom stand out.
    faulty = F.pmod(F.xxhash64(P.KEY, P.TIME_TEXT), F.lit(50)) == 0
    raw = cleaning_stages(spark, data_folder(name)).sparse_kept.withColumn("TMP", F.when(faulty, "+0900,1").otherwise(F.col("TMP")))
    got = reports.repair_readings(raw, join_path(new_run_dir(spark, "test"), "repaired")).toPandas()
    expected = judged(decode_observations(raw).dropna(subset=[P.KEY, P.TIME]).toPandas().reset_index(drop=True))
    assert len(got) == len(expected) and expected["n_anomalies"].sum() > 0
    keys = ["STATION", "DATE_TS"]
    count = lambda rows: rows.groupby(keys)["n_anomalies"].sum()
    assert (count(got) == count(expected)).all()
    for c in COLUMNS:
        # Where times repeat, neighbours tie; those instants are left to the tests of the interpolation.
        left = expected.drop_duplicates(keys, keep=False).set_index(keys)[c]
        told = got.set_index(keys)[c]
        known = left.dropna()
        assert np.allclose(told.loc[known.index].to_numpy(float), known.to_numpy(float))
        for station, mine in expected.groupby("STATION"):
            known = mine.dropna(subset=[c]).sort_values("DATE_TS")
            if len(known) and not known["DATE_TS"].duplicated().any():
                seconds = lambda t: t.to_numpy("datetime64[s]").astype(float)
                rows = got[got["STATION"] == station]
                line = np.interp(seconds(rows["DATE_TS"]), seconds(known["DATE_TS"]), known[c].astype(float), np.nan, np.nan)
                assert np.allclose(rows[c].to_numpy(float), line, equal_nan=True)


@pytest.mark.parametrize("different", [1, 2, 7, 500])
def test_frame_quartiles_equal_numpy(different):
    rng = np.random.default_rng(different)
    values = rng.normal(size=different)[rng.integers(0, different, 400)]
    first = rng.integers(0, 400, 300)
    last = first + 1 + rng.integers(0, 400 - first)
    low, high = frame_quartiles(values, first, last)
    expected = np.array([np.quantile(values[a:b], [0.25, 0.75]) for a, b in zip(first, last)])
    assert np.allclose(low, expected[:, 0]) and np.allclose(high, expected[:, 1])
