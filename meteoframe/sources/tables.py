"""Parquet tables: those of a dataset folder, and results that a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``; any Hadoop-compatible URI works."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a step's rows to the shared work folder and reads them back, so that later steps
    neither repeat the work nor depend on an executor that may be lost."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
