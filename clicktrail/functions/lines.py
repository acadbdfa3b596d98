"""The tab-separated click line: eleven fields, no header, no quoting.

A missing value is written as the text ``null`` and read back as null. Values
are not escaped; instead each tab, CR and LF inside a value is replaced by a
space when writing, so a written line always has exactly eleven fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schema import FIELDS

SEPARATOR = "\t"
NULL_TEXT = "null"


def clean_value(value: Column) -> Column:
    """``value`` with each tab, CR and LF replaced by one space; null as ``null``.

    Values without those characters, nearly all of them, are found by a byte
    search and passed through unchanged.
    """
    special = value.contains("\t") | value.contains("\r") | value.contains("\n")
    cleaned = F.when(special, F.translate(value, "\t\r\n", "   ")).otherwise(value)
    return F.coalesce(cleaned, F.lit(NULL_TEXT))


def join_fields(values: Sequence[Column]) -> Column:
    """One tab-separated line from the eleven field values, in field order."""
    return F.concat_ws(SEPARATOR, *[clean_value(v) for v in values])


def split_fields(line: Column) -> Column:
    """Array of the fields of a line, empty fields kept."""
    return F.split(line, SEPARATOR, -1)


def field_count(line: Column) -> Column:
    """Number of tab-separated fields; a blank line has one."""
    return F.size(split_fields(line))


def field_at(fields: Column, position: int) -> Column:
    """Field at a 0-based position, the text ``null`` read as null."""
    return F.nullif(F.get(fields, position), F.lit(NULL_TEXT))


def clean_value_sql(value: str) -> str:
    """SQL for :func:`clean_value`."""
    return f"coalesce(translate({value}, chr(9) || chr(13) || chr(10), '   '), '{NULL_TEXT}')"


def join_fields_sql(values: Sequence[str]) -> str:
    """SQL for :func:`join_fields`."""
    return " || chr(9) || ".join(clean_value_sql(v) for v in values)


def tsv_fields_sql(source: str, keep: str = "") -> str:
    """SQL giving ``keep`` columns and the eleven text fields of lines with 11 fields."""
    carried = f"{keep}, " if keep else ""
    fields = ", ".join("nullif(f[%d], '%s') AS \"%s\"" % (i + 1, NULL_TEXT, name) for i, name in enumerate(FIELDS))
    return f"""
    SELECT {carried}{fields}
    FROM (SELECT {carried}string_split(line, chr(9)) AS f FROM {source})
    WHERE len(f) = {len(FIELDS)}
    """
