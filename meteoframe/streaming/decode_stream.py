"""Incremental decoding of newly arriving raw reports.

New Parquet files in a landing folder are read as a stream, decoded exactly like the batch
decoder (a row-wise projection, so no state and no watermark: late or out-of-order rows are
decoded like any other) and appended to a Parquet table. The file sink commits each micro-batch
atomically in its metadata log and the checkpoint records consumed input, so a stop and restart
at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from .. import presets as P
from ..plans.cleaning import decode_observations

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in P.RAW_COLUMNS])


def decoded_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of decoded reports from Parquet files appearing under ``landing``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return decode_observations(reader.parquet(landing))


def start_decode(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Starts (or resumes, from ``checkpoint``) the decode stream into the ``output`` table.

    With ``available_now`` the query processes everything present and then stops, which suits
    scheduled runs; otherwise it polls on ``processing_time``."""
    w = (decoded_stream(spark, landing, max_files_per_trigger).writeStream
         .format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def run_until_caught_up(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Processes all input present now, then stops."""
    q = start_decode(spark, landing, output, checkpoint, True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
