"""Shared derived tables of one dataset folder: the clean table and its train/test split.

Each is produced once per Spark application and state of the folder's files by the real jobs, written
as Parquet under the session's shared work folder, and read back. Reports that need them reuse the
written tables instead of recomputing the cleaning windows. When files are added or replaced, the next
report starts anew.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path, new_run_dir, use_utc
from ..sources.files import list_files
from ..sources.tables import read_table
from .cleaning import Cleaning, run_cleaning
from .splitting import run_split

_LOCK = threading.RLock()
_RUNS: dict[tuple, dict] = {}
_STAGES: dict[tuple, Cleaning] = {}


def _state(spark: SparkSession, folder: str) -> tuple:
    """Identifies the application, the folder and its present files (number, and a hash of their names,
    sizes and times). Spark lists the files; none is opened."""
    files = list_files(spark, join_path(folder, "observations.parquet"))
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return spark.sparkContext.applicationId, folder, *found


def observations(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "observations")


def prepared(spark: SparkSession, folder: str) -> dict:
    """Runs cleaning and splitting for ``folder`` once; returns their reports."""
    key = _state(spark, folder)
    with _LOCK:
        if key not in _RUNS:
            raw = observations(spark, folder)
            run = new_run_dir(spark, "prepared")
            clean_report = run_cleaning(raw, join_path(run, "clean"), job=cleaning_stages(spark, folder))
            clean = spark.read.parquet(clean_report["path"])
            split_report = run_split(clean, join_path(run, "train"), join_path(run, "test"))
            _RUNS[key] = {"clean": clean_report, "split": split_report}
        return _RUNS[key]


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(prepared(spark, folder)["clean"]["path"])


def train_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(prepared(spark, folder)["split"]["train_path"])


def test_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(prepared(spark, folder)["split"]["test_path"])


def cleaning_stages(spark: SparkSession, folder: str, *, drop_sparse: bool = True,
                    keep_raw: bool = False, keep_packed: bool = False) -> Cleaning:
    """The lazy cleaning stages of ``folder``, shared by the reports of one application so their
    windows are computed once."""
    key = (*_state(spark, folder), drop_sparse, keep_raw, keep_packed)
    with _LOCK:
        if key not in _STAGES:
            _STAGES[key] = Cleaning(observations(spark, folder), drop_sparse=drop_sparse, keep_raw=keep_raw,
                                    keep_packed=keep_packed)
        return _STAGES[key]
