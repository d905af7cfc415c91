"""File listing and streaming access shared by the readers.

Listing uses Spark's ``binaryFile`` source with only the path selected, so file contents are
never loaded; opening a file inside a task goes through Arrow's filesystem layer, which accepts
local paths and object-store URIs alike.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """The files under the given paths or globs: path, length, modificationTime, and ``file``, the name
    that other readers give the same file in ``_metadata.file_path``."""
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(list(paths)).select("path", "length", "modificationTime", F.col("_metadata.file_path").alias("file"))


def open_input(uri: str):
    """A binary input stream for a path or URI (used inside tasks)."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(path, compression=None)


def open_output(uri: str):
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        filesystem.create_dir(parent, recursive=True)
    return filesystem.open_output_stream(path, compression=None)


def spread(df: DataFrame, n: int | None = None) -> DataFrame:
    """One file per task: deals the rows of a listing out in turn."""
    return df.repartition(n or max(1, df.count()))
