"""Erasing learners from stored clicks and converted text.

An erasure writes a copy without the learners' rows, and beside it the list of
everyone erased so far. Loads into the copy keep these learners out, whichever
source files are loaded again. The folder erased from is only read: deleting it
once the copy is in use is up to its owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schema import CLICKS_TABLE, FIELDS
from clicktrail.session import path_exists

# Folders inside an output whose names start with an underscore are skipped by its readers.
ERASED_DIR = "_erased_learners"
NAME = "username"


def _inside(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def erased_learners(spark: SparkSession, folder: str) -> DataFrame | None:
    """``username`` of everyone erased from a clicks table or converted text; None if nobody ever was."""
    path = _inside(folder, ERASED_DIR)
    return spark.read.schema(f"{NAME} string").parquet(path) if path_exists(spark, path) else None


def without_learners(rows: DataFrame, learners: DataFrame | None) -> DataFrame:
    """Rows whose ``username`` is null or none of ``learners``."""
    return rows if learners is None else rows.join(learners, NAME, "left_anti").select(rows.columns)


def _name_in_text(line: Column) -> Column:
    return F.split_part(line, F.lit("\t"), F.lit(FIELDS.index(NAME) + 1))


def without_learners_lines(lines: DataFrame, learners: DataFrame | None, line: str = "line") -> DataFrame:
    """Tab-separated lines that are not of any of ``learners``.

    Names are compared as the text holds them, with spaces for tabs and line
    breaks. The name ``null`` stands for a missing one there and is never erased.
    """
    if learners is None:
        return lines
    written = learners.select(F.translate(NAME, "\t\r\n", "   ").alias("_name")).where("_name <> 'null'")
    return lines.join(written, _name_in_text(F.col(line)) == F.col("_name"), "left_anti")


def _record(spark: SparkSession, learners: DataFrame, source: str, target: str) -> DataFrame:
    """Store who is erased from ``target``: the given learners and those erased from ``source`` before."""
    names = learners.select(F.col(NAME).cast("string")).where(F.col(NAME).isNotNull())
    before = erased_learners(spark, source)
    (names if before is None else names.unionByName(before)).distinct().write.parquet(_inside(target, ERASED_DIR))
    return erased_learners(spark, target)


def _refuse_taken(spark: SparkSession, target: str) -> None:
    if path_exists(spark, target):
        raise FileExistsError(f"nothing was erased, {target} exists already")


def erase_from_clicks_table(spark: SparkSession, learners: DataFrame, table: str, target: str) -> None:
    """Write the clicks table ``table`` to the new folder ``target`` without the rows of ``learners``.

    ``learners`` has a column ``username``; names count exactly and as a whole,
    null is no name, and unknown or repeated names change nothing. The list is
    stored first, so a copy that a failure left incomplete holds no erased rows.
    """
    _refuse_taken(spark, target)
    erased = _record(spark, learners, table, target)
    # All rows, also those that only mark a source file as loaded.
    rows = spark.read.schema(CLICKS_TABLE).parquet(table)
    without_learners(rows, erased).write.mode("append").partitionBy("source_file").parquet(target)


def erase_from_converted(spark: SparkSession, learners: DataFrame, converted: str, target: str, done_files: str) -> None:
    """The same for the text of an incremental conversion; its folder ``done_files``, the record of finished files, is copied."""
    _refuse_taken(spark, target)
    erased = _record(spark, learners, converted, target)
    lines = spark.read.schema("value string, source_file string").text(converted)
    without_learners_lines(lines, erased, "value").write.mode("append").partitionBy("source_file").text(target)
    spark.read.parquet(_inside(converted, done_files)).write.parquet(_inside(target, done_files))
