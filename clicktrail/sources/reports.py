"""Text reports: one line per result row, in rank order.

A report folder holds part files whose names sort in the order they were
written; read back file by file, the lines come in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.operators.ranking import file_order
from clicktrail.session import materialize


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``line`` column of an already ordered DataFrame as a text folder.

    ``lines`` must be sorted (``orderBy``); the sort's range partitions become
    part files in the same order.
    """
    lines.select("line").write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line``: the report's lines numbered from 1 in file order."""
    return read_reports(spark, [path]).select("line_no", "line")


def read_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``report, line_no, line`` for several report folders read in one scan.

    ``report`` is the folder's name. Each split of a file is read by one task,
    front to back, so a row's place within its split is its row id minus the
    split's smallest row id. How files are split and dealt to tasks can differ
    between scans, so the lines are stored with their ids before they are used. One small row per split (folder, file, start
    offset, line count) gives each split's offset in file order within its
    folder; no sort of the lines and no single-task step over lines is needed.
    """
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]*$", 1).alias("report"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    scanned = materialize(lines, "numbered_lines")
    splits = scanned.groupBy("report", "_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row_id").alias("_first_id")
    )
    # One row per file split: bounded by the number of splits, not of lines.
    before = (
        Window.partitionBy("report")
        .orderBy(*file_order(F.col("_file")), "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select(
        "_file", "_block", "_first_id", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    numbered = scanned.join(F.broadcast(offsets), ["_file", "_block"])
    line_no = F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1
    return numbered.select("report", line_no.cast("int").alias("line_no"), "line")
