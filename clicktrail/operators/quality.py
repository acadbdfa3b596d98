"""Input quality: quarantining bad lines and counting outcomes per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.json_lines import (
    BAD_TIMESTAMP,
    BLANK,
    GOOD,
    NOT_JSON,
    NOT_OBJECT,
    REJECTION_REASONS,
    judged_export_sql,
)
from clicktrail.functions.lines import field_count
from clicktrail.schema import FIELDS
from clicktrail.sources.export import judged_lines


def quarantine_bad_json_lines(lines: DataFrame) -> DataFrame:
    """``line_id, source_file, line, reason`` for every bad export line.

    Reasons, tested in order: ``not_json`` (not valid JSON text),
    ``not_object`` (valid JSON but not an object) and ``bad_timestamp``
    (timestamp absent, null, or not a whole epoch second in range). Blank and
    good lines give no row.
    """
    judged = judged_lines(lines, check_time=True)
    return judged.where(F.col("_outcome").isin(*REJECTION_REASONS)).select(
        "line_id", "source_file", "line", F.col("_outcome").alias("reason")
    )


def export_quality_summary(lines: DataFrame) -> DataFrame:
    """Per source file: all lines, blank, good and each rejection reason."""
    outcome = F.col("_outcome")

    def count_of(value: str) -> F.Column:
        return F.count_if(outcome == value).alias(f"{value}_lines" if value in (BLANK, GOOD) else value)

    judged = judged_lines(lines.select("source_file", "line"), check_time=True)
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_of(BLANK),
        count_of(GOOD),
        count_of(NOT_JSON),
        count_of(NOT_OBJECT),
        count_of(BAD_TIMESTAMP),
    )


def quarantine_bad_tsv_lines(lines: DataFrame) -> DataFrame:
    """``line_id, source_file, line, field_count`` for lines without exactly eleven fields."""
    count = field_count(F.col("line")).cast("int").alias("field_count")
    counted = lines.select("line_id", "source_file", "line", count)
    return counted.where(F.col("field_count") != len(FIELDS))


def converted_quality_summary(lines: DataFrame) -> DataFrame:
    """``source_file, field_count, lines``: lines per file and number of fields."""
    counted = lines.select("source_file", field_count(F.col("line")).cast("int").alias("field_count"))
    return counted.groupBy("source_file", "field_count").agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB) over the export_lines and converted_lines tables.

_JUDGED_EXPORT_SQL = judged_export_sql("export_lines")
QUARANTINE_BAD_JSON_LINES_SQL = (
    f"SELECT line_id, source_file, line, outcome AS reason FROM ({_JUDGED_EXPORT_SQL}) "
    f"WHERE outcome IN ('{NOT_JSON}', '{NOT_OBJECT}', '{BAD_TIMESTAMP}')"
)
EXPORT_QUALITY_SUMMARY_SQL = (
    "SELECT source_file, count(*) AS lines, "
    f"count_if(outcome = '{BLANK}') AS blank_lines, count_if(outcome = '{GOOD}') AS good_lines, "
    f"count_if(outcome = '{NOT_JSON}') AS not_json, count_if(outcome = '{NOT_OBJECT}') AS not_object, "
    f"count_if(outcome = '{BAD_TIMESTAMP}') AS bad_timestamp "
    f"FROM ({_JUDGED_EXPORT_SQL}) GROUP BY source_file"
)
_FIELD_COUNT_SQL = "CAST(len(string_split(line, chr(9))) AS INTEGER)"
QUARANTINE_BAD_TSV_LINES_SQL = (
    f"SELECT line_id, source_file, line, {_FIELD_COUNT_SQL} AS field_count FROM converted_lines "
    f"WHERE {_FIELD_COUNT_SQL} <> {len(FIELDS)}"
)
CONVERTED_QUALITY_SUMMARY_SQL = (
    f"SELECT source_file, {_FIELD_COUNT_SQL} AS field_count, count(*) AS lines FROM converted_lines "
    "GROUP BY source_file, field_count"
)
