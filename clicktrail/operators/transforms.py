"""Row-level operators on click tables: filters, labels and expansions.

None of these shuffles; each is a projection, a filter or a generator that
Spark fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.agents import browser_engine, browser_engine_sql
from clicktrail.functions.languages import parsed_entries, preferences_sql
from clicktrail.functions.times import (
    epoch_seconds,
    epoch_seconds_sql,
    seconds_to_timestamp,
    seconds_to_timestamp_sql,
)
from clicktrail.operators.validation import enforce
from clicktrail.schema import FIELDS, VIDEO_EVENT_KEY


def video_events(clicks: DataFrame, event_key: str = VIDEO_EVENT_KEY) -> DataFrame:
    """Rows whose ``key`` equals the video event type exactly (case and spaces matter).

    The payload is not read, so every player action counts.
    """
    return clicks.where(F.col("key") == F.lit(event_key))


def with_event_time(raw: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Turn the epoch-second text in ``timestamp`` into a UTC timestamp.

    A good time is a whole number of seconds from 0 to 253402300799 after
    trimming white space. Rows with another time are dropped or stop the job,
    as ``on_bad`` says. Other columns are unchanged.
    """
    seconds = epoch_seconds(F.col("timestamp"))
    message = F.concat(F.lit("bad event time: "), F.coalesce(F.col("timestamp"), F.lit("null")))
    checked = enforce(raw.withColumn("_seconds", seconds), F.col("_seconds").isNotNull(), on_bad, message)
    return checked.withColumn("timestamp", seconds_to_timestamp(F.col("_seconds"))).drop("_seconds")


def with_browser_engine(df: DataFrame, agent_col: str = "user_agent", out_col: str = "engine") -> DataFrame:
    """Add the rendering engine named by the user agent; never null."""
    return df.withColumn(out_col, browser_engine(F.col(agent_col)))


def language_preferences(df: DataFrame, header_col: str = "language") -> DataFrame:
    """One row per surviving entry of each row's Accept-Language header.

    Adds ``entry_no`` (1-based place among the header's entries before any are
    dropped), ``lang`` and the exact decimal weight ``q``. A null or empty
    header gives no rows; repeated input rows repeat their output.
    """
    return df.select("*", F.inline(parsed_entries(F.col(header_col))))


# Reference SQL (DuckDB) stating the same results over the click_log table.

VIDEO_EVENTS_SQL = f"SELECT * FROM click_log WHERE key = '{VIDEO_EVENT_KEY}'"
WITH_BROWSER_ENGINE_SQL = f"SELECT *, {browser_engine_sql('user_agent')} AS engine FROM click_log"
LANGUAGE_PREFERENCES_SQL = (
    "SELECT username, language, CAST(entry_no AS INTEGER) AS entry_no, lang, CAST(q AS DOUBLE) AS q "
    f"FROM ({preferences_sql('click_log', 'username, language')})"
)
_TYPED_FIELDS = ", ".join(
    f'{seconds_to_timestamp_sql("seconds")} AS "timestamp"' if name == "timestamp" else f'"{name}"' for name in FIELDS
)
WITH_EVENT_TIME_SQL = (
    f"SELECT {_TYPED_FIELDS} FROM (SELECT *, {epoch_seconds_sql('timestamp')} AS seconds FROM click_log) "
    "WHERE seconds IS NOT NULL"
)
