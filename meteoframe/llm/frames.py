"""Helpers shared by the operators: Arrow batches of rows, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import new_run_dir, ship_package

#: Most rows, and about the most bytes, that one Arrow batch carries to Python.
BATCH_ROWS, BATCH_BYTES = 500, 4 << 20
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with small batches and this package importable on the executors."""
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def with_text(docs: DataFrame, keep: list[str]) -> tuple[DataFrame, int]:
    """The columns to keep and the text, which is sent to Python only once if it's among them; and the text's place."""
    if "text" in keep:
        return docs.select(*keep), keep.index("text")
    return docs.select(*keep, "text"), len(keep)


def declared(df: DataFrame, columns: list[str]) -> str:
    """The types of some columns, as the start of a schema."""
    return "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in columns)


def joined(batches: Iterator[pa.RecordBatch], least_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Joins small batches, for work that pays off over more rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= least_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a step's rows to the shared work folder and reads them back.

    Later steps then neither repeat the work nor depend on an executor that may be lost. The shuffle files
    of the step are removed as soon as its rows are written.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")
