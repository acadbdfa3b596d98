"""Counts and sums over click tables.

Every aggregate here is a ``groupBy`` that Spark splits into a partial
aggregate before the shuffle and a final one after it, so a key that holds a
large share of the rows (a very active learner, the welcome video) is
collapsed map-side and never lands whole in one task.

Distinct pairs are taken on the raw strings before any labelling or parsing,
so one user who sent two different WebKit agents counts twice for WebKit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.agents import browser_engine_sql
from clicktrail.functions.languages import preferences_sql
from clicktrail.operators.transforms import VIDEO_EVENTS_SQL, language_preferences, video_events, with_browser_engine


def user_activity(clicks: DataFrame) -> DataFrame:
    """``username, event_count``: rows per user, every event type, repeats included."""
    return clicks.groupBy("username").agg(F.count(F.lit(1)).alias("event_count"))


def user_video_actions(clicks: DataFrame) -> DataFrame:
    """``username, page_url, action_count``: video actions per user and page."""
    return (
        video_events(clicks)
        .groupBy("username", "page_url")
        .agg(F.count(F.lit(1)).alias("action_count"))
    )


def video_viewers(clicks: DataFrame) -> DataFrame:
    """``page_url, viewer_count``: distinct viewers per video, exactly.

    Written as distinct pairs and then a row count, so the null user counts as
    one viewer (``countDistinct`` would skip it).
    """
    pairs = video_events(clicks).select("page_url", "username").distinct()
    return pairs.groupBy("page_url").agg(F.count(F.lit(1)).alias("viewer_count"))


def distinct_user_agents(clicks: DataFrame) -> DataFrame:
    """``username, user_agent``: every distinct pair, nulls as values."""
    return clicks.select("username", "user_agent").distinct()


def user_browser_engines(clicks: DataFrame) -> DataFrame:
    """``username, user_agent, engine`` for every distinct pair."""
    return with_browser_engine(distinct_user_agents(clicks))


def browser_usage(clicks: DataFrame) -> DataFrame:
    """``engine, pair_count``: distinct (user, agent) pairs per engine."""
    return (
        user_browser_engines(clicks)
        .groupBy("engine")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def distinct_user_languages(clicks: DataFrame) -> DataFrame:
    """``username, language``: every distinct pair of user and raw header."""
    return clicks.select("username", "language").distinct()


def user_language_preferences(clicks: DataFrame) -> DataFrame:
    """``username, language, entry_no, lang, q`` over distinct (user, header) pairs.

    ``q`` stays an exact decimal here.
    """
    return language_preferences(distinct_user_languages(clicks)).select(
        "username", "language", "entry_no", "lang", "q"
    )


def language_score_sums(clicks: DataFrame) -> DataFrame:
    """``lang, score`` with ``score`` the exact decimal sum of weights."""
    return (
        user_language_preferences(clicks)
        .groupBy("lang")
        .agg(F.sum("q").alias("score"))
    )


def language_scores(clicks: DataFrame) -> DataFrame:
    """``lang, score``: total preference weight per language, as a double."""
    return language_score_sums(clicks).select("lang", F.col("score").cast("double").alias("score"))

# Reference SQL (DuckDB) stating the same results over the click_log table.

USER_ACTIVITY_SQL = "SELECT username, count(*) AS event_count FROM click_log GROUP BY username"
USER_VIDEO_ACTIONS_SQL = (
    f"SELECT username, page_url, count(*) AS action_count FROM ({VIDEO_EVENTS_SQL}) GROUP BY username, page_url"
)
VIDEO_VIEWERS_SQL = (
    "SELECT page_url, count(*) AS viewer_count "
    f"FROM (SELECT DISTINCT page_url, username FROM ({VIDEO_EVENTS_SQL})) GROUP BY page_url"
)
DISTINCT_USER_AGENTS_SQL = "SELECT DISTINCT username, user_agent FROM click_log"
USER_BROWSER_ENGINES_SQL = (
    f"SELECT username, user_agent, {browser_engine_sql('user_agent')} AS engine FROM ({DISTINCT_USER_AGENTS_SQL})"
)
BROWSER_USAGE_SQL = f"SELECT engine, count(*) AS pair_count FROM ({USER_BROWSER_ENGINES_SQL}) GROUP BY engine"
DISTINCT_USER_LANGUAGES_SQL = "SELECT DISTINCT username, language FROM click_log"
_PAIR_PREFERENCES_SQL = preferences_sql(f"({DISTINCT_USER_LANGUAGES_SQL})", "username, language")
USER_LANGUAGE_PREFERENCES_SQL = (
    "SELECT username, language, CAST(entry_no AS INTEGER) AS entry_no, lang, CAST(q AS DOUBLE) AS q "
    f"FROM ({_PAIR_PREFERENCES_SQL})"
)
LANGUAGE_SCORE_SUMS_SQL = f"SELECT lang, sum(q) AS score FROM ({_PAIR_PREFERENCES_SQL}) GROUP BY lang"
LANGUAGE_SCORES_SQL = f"SELECT lang, CAST(score AS DOUBLE) AS score FROM ({LANGUAGE_SCORE_SUMS_SQL})"
