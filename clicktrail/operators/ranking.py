"""Sorting, numbering and top-k selection.

None of these moves a whole table into one partition:

* ``top_n_with_ties`` finds the ``n`` highest distinct metric values with a
  bounded top-k (at most ``n`` rows reach the driver-side merge), then joins
  them back by broadcast. The broadcast side has at most ``n`` rows whatever
  the data size, and a tie of any size at the cut-off is kept without being
  gathered in one task.
* ``number_rows`` gives consecutive positions in a total order from a range
  partitioned sort written as ordered part files: each row's index in its file
  plus the row counts of earlier files (one row per file) give its position.
* ``top_one`` is a bounded top-1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.aggregates import LANGUAGE_SCORE_SUMS_SQL, USER_ACTIVITY_SQL
from clicktrail.session import materialize

def ranking_order(key: str, metric: str) -> list[Column]:
    """Metric descending, then key ascending by code point with null last."""
    return [F.col(metric).desc(), F.col(key).asc_nulls_last()]


def file_order(file_path: Column) -> list[Column]:
    """Order of the part files a sorted write produced: by part number, then file counter."""
    name = F.regexp_extract(file_path, r"([^/]*)$", 1)
    return [
        F.regexp_extract(name, r"^part-([0-9]+)", 1).cast("long"),
        F.regexp_extract(name, r"-c([0-9]+)\.", 1).cast("long"),
        name,
    ]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: consecutive positions 1, 2, ... in the given total order.

    The rows are sorted (range partitioned, so the sort is spread over many
    tasks) and written as Parquet part files in order. A row's position is then
    its row index within its file plus the rows of all earlier files; the
    per-file row counts are one small row per file.
    """
    return number_stored_rows(materialize(df.orderBy(*order), "numbered"), name)


def is_stored(df: DataFrame) -> bool:
    """Whether ``df`` is what a reader of files returned, with no step after it."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.children().isEmpty() and not plan.metadataOutput().isEmpty()


def number_stored_rows(stored: DataFrame, name: str = "position") -> DataFrame:
    """Add ``name``: positions 1, 2, ... in the order in which a write left the rows in its Parquet part files."""
    columns = stored.columns
    located = stored.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    files = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per part file: bounded by the sort's partition count.
    before = Window.orderBy(*file_order(F.col("_file"))).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_file")
    return numbered.select(*columns, (F.col("_offset") + F.col("_row_index") + 1).alias(name))


def leaderboard(df: DataFrame, key: str, metric: str, name: str = "position") -> DataFrame:
    """Every row of ``df`` with its place in the order metric desc, key asc (null last)."""
    return number_rows(df, ranking_order(key, metric), name)


def top_n_with_ties(df: DataFrame, metric: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows whose metric is among the ``n`` highest distinct values, with dense rank.

    Equal values share a rank, so more than ``n`` rows come back under ties.
    """
    levels = (
        df.select(metric)
        .where(F.col(metric).isNotNull())
        .distinct()
        .orderBy(F.col(metric).desc())
        .limit(max(n, 0))
    )
    # At most n rows: ranking them in one partition is bounded.
    ranked = levels.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col(metric).desc())).cast("int")
    )
    return df.join(F.broadcast(ranked), metric)


def top_one(df: DataFrame, key: str, metric: str) -> DataFrame:
    """The single highest row; a tie goes to the key first in ascending order, null last."""
    return df.orderBy(*ranking_order(key, metric)).limit(1)


# Reference SQL (DuckDB) for the ranking queries over the click_log table.

LEADERBOARD_SQL = (
    "SELECT row_number() OVER (ORDER BY event_count DESC, username ASC NULLS LAST) AS position, "
    f"username, event_count FROM ({USER_ACTIVITY_SQL})"
)
TOP_N_WITH_TIES_SQL = (
    "SELECT lang, CAST(score AS DOUBLE) AS score, CAST(rank AS INTEGER) AS rank FROM ("
    f"SELECT lang, score, dense_rank() OVER (ORDER BY score DESC) AS rank FROM ({LANGUAGE_SCORE_SUMS_SQL})"
    ") WHERE rank <= 25"
)
TOP_ONE_SQL = (
    f"SELECT username, event_count FROM ({USER_ACTIVITY_SQL}) "
    "ORDER BY event_count DESC, username ASC NULLS LAST LIMIT 1"
)
