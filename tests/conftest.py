"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    if name == "odd":
        return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="meteoframe-test-")
    s = (SparkSession.builder.master("local[4]")
         .appName("meteoframe-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "6g")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder: str, sql: str, tables=("observations",)) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def rows(df):
        out = []
        for rec in df.itertuples(index=False, name=None):
            out.append(tuple(_norm(x.to_pydatetime() if isinstance(x, pd.Timestamp) and x is not pd.NaT else x) for x in rec))
        return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))

    for ra, re_ in zip(rows(actual), rows(expected)):
        for c, a, e in zip(cols, ra, re_):
            if isinstance(a, float) or isinstance(e, float):
                assert a is not None and e is not None, (c, a, e, ra, re_)
                assert math.isclose(float(a), float(e), rel_tol=rel, abs_tol=abs_), (c, a, e, ra, re_)
            else:
                assert a == e, (c, a, e, ra, re_)
