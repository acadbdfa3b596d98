"""Streaming sources: click rows and export lines arriving as files.

Both streams read a folder of Parquet files with Spark's file source, which
records every file it has taken in its checkpoint; a restarted query goes on
with the files it has not seen, and a replayed micro-batch reads exactly the
same files again. ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktrail.schema import RAW

# Schema of a received export line.
EXPORT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def click_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``raw`` click rows from the Parquet files of ``folder``."""
    return _file_stream(spark, folder, RAW, file_glob, max_files_per_trigger)


def export_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming export lines (``line_id, source_file, received_at, line``)."""
    return _file_stream(spark, folder, EXPORT_LINE, file_glob, max_files_per_trigger)
