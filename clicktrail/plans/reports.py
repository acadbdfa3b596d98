"""The four click reports, as DataFrames and as text reports.

* top active users: event count per user, dense ranks 1..n kept with ties;
* top videos: distinct viewers per video, dense ranks 1..n kept with ties;
* most used browser: engine with the most distinct (user, agent) pairs;
* most used language: language with the highest total preference weight over
  distinct (user, header) pairs.

Each report counts a different unit; see ``operators.aggregates``.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.agents import browser_engine_sql
from clicktrail.functions.languages import preferences_sql
from clicktrail.functions.lines import NULL_TEXT
from clicktrail.operators.aggregates import browser_usage, language_score_sums, user_activity, video_viewers
from clicktrail.operators.ranking import ranking_order, top_n_with_ties, top_one
from clicktrail.schema import VIDEO_EVENT_KEY
from clicktrail.session import path_exists
from clicktrail.sources.reports import write_report

# Names of the four reports, also the folder names of a multi-report run.
REPORTS = ("active_users", "top_videos", "browser", "language")


def top_active_users(clicks: DataFrame, n: int = 10) -> DataFrame:
    """``username, event_count, rank``: users within the ``n`` highest distinct counts."""
    ranked = top_n_with_ties(user_activity(clicks), "event_count", n)
    return ranked.select("username", "event_count", "rank")


def top_videos(clicks: DataFrame, n: int = 10) -> DataFrame:
    """``page_url, viewer_count, rank``: videos within the ``n`` highest viewer counts."""
    ranked = top_n_with_ties(video_viewers(clicks), "viewer_count", n)
    return ranked.select("page_url", "viewer_count", "rank")


def most_used_browser(clicks: DataFrame) -> DataFrame:
    """``engine, pair_count``: one row, ties to the engine first by name; none if empty."""
    return top_one(browser_usage(clicks), "engine", "pair_count").select("engine", "pair_count")


def most_used_language_exact(clicks: DataFrame) -> DataFrame:
    """Like :func:`most_used_language` with the score still an exact decimal."""
    return top_one(language_score_sums(clicks), "lang", "score").select("lang", "score")


def most_used_language(clicks: DataFrame) -> DataFrame:
    """``lang, score``: one row with the highest total weight, ties by language."""
    return most_used_language_exact(clicks).select("lang", F.col("score").cast("double").alias("score"))


def report_line(key: str, metric: str | None = None):
    """Text of one report line: ``key-->metric``, or the bare key; null keys as ``null``."""
    key_text = F.coalesce(F.col(key).cast("string"), F.lit(NULL_TEXT))
    if metric is None:
        return key_text
    return F.concat_ws("-->", key_text, F.col(metric).cast("string"))


def report_lines(df: DataFrame, key: str, metric: str | None = None) -> DataFrame:
    """``line`` per row in report order: metric descending, then key ascending (null last).

    The result is sorted, so writing it gives part files in report order.
    """
    order = ranking_order(key, metric) if metric is not None else [F.col(key).asc_nulls_last()]
    return df.orderBy(*order).select(report_line(key, metric).alias("line"))


def report_tables(clicks: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The four reports as ordered ``line`` DataFrames, keyed by report name."""
    return {
        "active_users": report_lines(top_active_users(clicks, n), "username", "event_count"),
        "top_videos": report_lines(top_videos(clicks, n), "page_url", "viewer_count"),
        "browser": report_lines(most_used_browser(clicks), "engine"),
        "language": report_lines(most_used_language_exact(clicks), "lang"),
    }


def refuse_existing(spark: SparkSession, paths: Iterable[str], mode: str) -> None:
    """Stop before anything is written if one of the output folders exists and is not to be replaced."""
    taken = [path for path in paths if path_exists(spark, path)]
    if taken and mode in ("error", "errorifexists"):
        raise FileExistsError(f"nothing was written, these exist already: {', '.join(taken)}")


def report_folders(out_dir: str) -> dict[str, str]:
    """The folder of each report under ``out_dir``."""
    return {name: f"{out_dir.rstrip('/')}/{name}" for name in REPORTS}


def write_reports(clicks: DataFrame, out_dir: str, n: int = 10, mode: str = "errorifexists") -> dict[str, str]:
    """Write the four reports under ``out_dir``, one folder each; return their paths.

    ``clicks`` should already be materialized (see ``session.materialize``) so
    that the input is read and validated once for all four. The four writes are
    independent Spark jobs and are submitted together. Each folder is committed
    on its own, and none is written if one exists already; with ``mode="overwrite"`` a rerun after a stop rewrites every
    folder, so no partial report remains.
    """
    tables = report_tables(clicks, n)
    paths = report_folders(out_dir)
    refuse_existing(clicks.sparkSession, paths.values(), mode)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write_report, lines, paths[name], mode) for name, lines in tables.items()]
        for future in futures:
            future.result()
    return paths


# Reference SQL (DuckDB). Each builder takes a relation of click rows.


def _top_sql(rows: str, key: str, metric: str, n: int) -> str:
    return (
        f"SELECT {key}, {metric}, CAST(rank AS INTEGER) AS rank FROM ("
        f"SELECT {key}, {metric}, dense_rank() OVER (ORDER BY {metric} DESC) AS rank FROM ({rows})"
        f") WHERE rank <= {n}"
    )


def top_active_users_sql(clicks: str, n: int = 10) -> str:
    return _top_sql(
        f"SELECT username, count(*) AS event_count FROM {clicks} GROUP BY username", "username", "event_count", n
    )


def top_videos_sql(clicks: str, n: int = 10) -> str:
    viewers = (
        "SELECT page_url, count(*) AS viewer_count FROM ("
        f"SELECT DISTINCT page_url, username FROM {clicks} WHERE key = '{VIDEO_EVENT_KEY}'"
        ") GROUP BY page_url"
    )
    return _top_sql(viewers, "page_url", "viewer_count", n)


def most_used_browser_sql(clicks: str) -> str:
    return (
        f"SELECT {browser_engine_sql('user_agent')} AS engine, count(*) AS pair_count "
        f"FROM (SELECT DISTINCT username, user_agent FROM {clicks}) "
        "GROUP BY engine ORDER BY pair_count DESC, engine ASC LIMIT 1"
    )


def most_used_language_exact_sql(clicks: str) -> str:
    pairs = preferences_sql(f"(SELECT DISTINCT username, language FROM {clicks})", "username, language")
    return f"SELECT lang, sum(q) AS score FROM ({pairs}) GROUP BY lang ORDER BY score DESC, lang ASC LIMIT 1"


def report_lines_sql(rows: str, key: str, metric: str | None = None) -> str:
    """``line_no, line`` of a report over the relation ``rows``, in report order."""
    key_text = f"coalesce(CAST({key} AS VARCHAR), '{NULL_TEXT}')"
    if metric is None:
        order, line = f"{key} ASC NULLS LAST", key_text
    else:
        order, line = f"{metric} DESC, {key} ASC NULLS LAST", f"{key_text} || '-->' || CAST({metric} AS VARCHAR)"
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS line_no, {line} AS line FROM ({rows})"


def report_tables_sql(clicks: str, n: int = 10) -> dict[str, str]:
    """SQL of the four text reports over ``clicks``, keyed by report name."""
    return {
        "active_users": report_lines_sql(top_active_users_sql(clicks, n), "username", "event_count"),
        "top_videos": report_lines_sql(top_videos_sql(clicks, n), "page_url", "viewer_count"),
        "browser": report_lines_sql(most_used_browser_sql(clicks), "engine"),
        "language": report_lines_sql(most_used_language_exact_sql(clicks), "lang"),
    }


def all_reports_sql(clicks: str, n: int = 10) -> str:
    """``report, line_no, line`` of all four reports over ``clicks``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, line_no, line FROM ({sql})" for name, sql in report_tables_sql(clicks, n).items()
    )


TOP_ACTIVE_USERS_SQL = top_active_users_sql("click_log")
TOP_VIDEOS_SQL = top_videos_sql("click_log")
MOST_USED_BROWSER_SQL = most_used_browser_sql("click_log")
MOST_USED_LANGUAGE_SQL = (
    f"SELECT lang, CAST(score AS DOUBLE) AS score FROM ({most_used_language_exact_sql('click_log')})"
)
REPORT_LINES_SQL = report_lines_sql(TOP_VIDEOS_SQL, "page_url", "viewer_count")
WRITE_REPORT_SQL = report_lines_sql(TOP_ACTIVE_USERS_SQL, "username", "event_count")
# The reports on the click log itself, whose names can hold line breaks.
STREAM_REPORTS_SQL = (
    "SELECT report, line_no, translate(line, chr(13) || chr(10), '  ') AS line "
    f"FROM ({all_reports_sql('click_log')})"
)
