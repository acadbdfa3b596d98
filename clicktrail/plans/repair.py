"""Restoring click events that a converter broke into several lines or fields.

The old converter did not escape values. A tab inside a value gives a line of
more than eleven fields. A line break inside it leaves the beginning of the event
(its head, 2 to 9 fields), perhaps lines of the value alone, and the end of the
event (its tail, 10 fields). Both are undone here, on the assumption that the
breaks lie in ``value``, the only field of free text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.lines import SEPARATOR, split_fields
from clicktrail.schema import FIELDS
from clicktrail.session import materialize
from clicktrail.sources.tsv import write_text_lines

# A date text in any zone, such as ``Fri Mar 01 07:02:48 UTC 2013``.
DATE_TEXT = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ [0-9]{4}$"
# Fields after the value; the time is the second of them.
AFTER_VALUE = len(FIELDS) - 2
TAIL_FIELDS = AFTER_VALUE + 1
ROLE_HEAD, ROLE_INSIDE, ROLE_TAIL, ROLE_OTHER = "head", "inside", "tail", "other"


def _is_time(fields: Column, from_end: int) -> Column:
    return F.coalesce(F.get(fields, F.size(fields) - from_end).rlike(DATE_TEXT), F.lit(False))


def with_value_joined(fields: Column) -> Column:
    """The line whose value is everything between the first and the last nine of ``fields``."""
    value = F.concat_ws(" ", F.slice(fields, 2, F.size(fields) - AFTER_VALUE - 1))
    return F.concat_ws(SEPARATOR, F.get(fields, 0), value, F.slice(fields, -AFTER_VALUE, AFTER_VALUE))


def _role(fields: Column) -> Column:
    """What a line can be to a broken event; lines of one field stand inside a value."""
    count = F.size(fields)
    return (
        F.when(count == 1, ROLE_INSIDE)
        .when(count < TAIL_FIELDS, ROLE_HEAD)
        .when((count == TAIL_FIELDS) & _is_time(fields, AFTER_VALUE - 1), ROLE_TAIL)
        .otherwise(ROLE_OTHER)
    )


def with_opening_line(ordered: DataFrame) -> DataFrame:
    """Add ``opening``: the nearest earlier line of the same file that can begin or end an event.

    ``ordered`` is stored sorted by file and line. Each stored part finds the
    openings among its own lines; the last one of every part, a row each, is
    carried on to the parts after it. One huge file is thus spread over as many
    tasks as it has parts.
    """
    opens = F.when(F.col("role") != ROLE_INSIDE, F.struct("line_id", "role"))
    rows = ordered.select("*", F.col("_metadata.file_path").alias("part"), opens.alias("opens"))
    own = Window.partitionBy("source_file", "part").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("source_file", "part").agg(
        F.min("line_id").alias("first_line"), F.max_by("opens", F.when(F.col("opens").isNotNull(), F.col("line_id"))).alias("last_opens")
    )
    earlier = Window.partitionBy("source_file").orderBy("first_line").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("source_file", "part", F.last("last_opens", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("inner", F.last("opens", ignorenulls=True).over(own)).join(carried, ["source_file", "part"])
    return found.withColumn("opening", F.coalesce("inner", "carried")).drop("part", "opens", "inner", "carried")


def repair_converted_lines(lines: DataFrame) -> DataFrame:
    """``line_id, source_file, line, pieces``: every event of converted text that is whole or can be restored.

    ``lines`` has these first three columns; ``line_id`` gives the order within a
    ``source_file``. Lines of eleven fields stay as they are. A tail is joined
    to its head and the lines between by single spaces if no line of two or
    more fields stands between them. In a joined line, and in one of more than
    eleven fields whose time is in its place counted from the end, everything
    between the first and the last nine fields becomes ``value``, with its tabs
    turned to spaces. Other lines give no row. ``pieces`` is the number of lines
    an event was on, and ``line_id`` that of the first.

    Whole lines and lines with extra tabs are handled where they are read. For
    the others, only the ids of whole lines are sorted along with them.
    """
    staged = lines.select("line_id", "source_file", "line", F.inline(F.array(F.struct(split_fields(F.col("line")).alias("fields")))))
    count = F.size("fields")
    single = staged.where((count == len(FIELDS)) | ((count > len(FIELDS)) & _is_time(F.col("fields"), AFTER_VALUE - 1))).select(
        "line_id", "source_file", F.when(count == len(FIELDS), F.col("line")).otherwise(with_value_joined(F.col("fields"))).alias("line"),
        F.lit(1).alias("pieces"),
    )
    judged = staged.select("line_id", "source_file", _role(F.col("fields")).alias("role"), "line")
    slim = judged.withColumn("line", F.when(F.col("role") != ROLE_OTHER, F.col("line")))
    ordered = materialize(slim.orderBy("source_file", "line_id"), "line_roles")
    placed = materialize(with_opening_line(ordered).where(F.col("role") != ROLE_OTHER), "broken_lines")
    head = F.when(F.col("role") == ROLE_HEAD, F.col("line_id")).otherwise(F.col("opening.line_id"))
    # Only events that have a tail are gathered, so stray lines never pile up behind a head.
    whole = placed.where((F.col("role") == ROLE_TAIL) & (F.col("opening.role") == ROLE_HEAD)).select("source_file", head.alias("head"))
    pieces = placed.where((F.col("role") != ROLE_TAIL) | (F.col("opening.role") == ROLE_HEAD)).select(
        "source_file", head.alias("head"), F.struct("line_id", "line").alias("piece")
    )
    joined = pieces.join(whole, ["source_file", "head"], "left_semi").groupBy("source_file", "head").agg(
        F.array_sort(F.collect_list("piece")).alias("found")
    )
    text = F.concat_ws(" ", F.transform("found", lambda p: p["line"]))
    restored = joined.select(
        F.col("head").alias("line_id"), "source_file", with_value_joined(split_fields(text)).alias("line"), F.size("found").alias("pieces")
    )
    return single.unionByName(restored)


def write_repaired_lines(spark: SparkSession, lines: DataFrame, dst: str, mode: str = "errorifexists") -> DataFrame:
    """Restore converted lines and write them as a text folder that the reports can read; return the restored events."""
    repaired = materialize(repair_converted_lines(lines), "repaired_lines")
    write_text_lines(repaired, dst, mode)
    return repaired


# Reference SQL (DuckDB) over the converted_lines table.

_VALUE_JOINED_SQL = (
    f"f[1] || chr(9) || array_to_string(f[2:len(f) - {AFTER_VALUE}], ' ') || chr(9) || array_to_string(f[-{AFTER_VALUE}:], chr(9))"
)
REPAIR_CONVERTED_LINES_SQL = f"""
WITH split AS (SELECT *, string_split(line, chr(9)) AS f FROM converted_lines),
opened AS (
  SELECT *, last_value(CASE WHEN len(f) >= 2 THEN line_id END IGNORE NULLS) OVER before AS head,
    last_value(CASE WHEN len(f) >= 2 THEN len(f) END IGNORE NULLS) OVER before AS head_fields
  FROM split
  WINDOW before AS (PARTITION BY source_file ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
tails AS (
  SELECT source_file, head, line_id AS tail FROM opened
  WHERE len(f) = {TAIL_FIELDS} AND regexp_matches(f[3], '{DATE_TEXT}') AND head_fields < {TAIL_FIELDS}
),
joined AS (
  SELECT t.head AS line_id, t.source_file, string_split(string_agg(s.line, ' ' ORDER BY s.line_id), chr(9)) AS f, count(*) AS pieces
  FROM tails t JOIN split s ON s.source_file = t.source_file AND s.line_id BETWEEN t.head AND t.tail
  GROUP BY t.head, t.source_file
)
SELECT line_id, source_file, line, CAST(1 AS INTEGER) AS pieces FROM split WHERE len(f) = {len(FIELDS)}
UNION ALL
SELECT line_id, source_file, {_VALUE_JOINED_SQL}, 1 FROM split
WHERE len(f) > {len(FIELDS)} AND regexp_matches(f[len(f) - {AFTER_VALUE - 2}], '{DATE_TEXT}')
UNION ALL
SELECT line_id, source_file, {_VALUE_JOINED_SQL}, CAST(pieces AS INTEGER) FROM joined
"""
