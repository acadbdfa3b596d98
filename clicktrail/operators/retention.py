"""How many learners come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.transforms import with_event_time


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """``start_week, weeks_later, learners``: of those who started in a week, how many were active in a later one.

    Weeks begin on Monday 00:00 UTC, whatever the session's time zone. Rows
    with a bad event time are dropped, and the null user is one learner.
    """
    timed = with_event_time(clicks.select("username", "timestamp"), on_bad="drop")
    day = F.floor(F.unix_seconds("timestamp") / 86400)
    # Day 0 was a Thursday.
    active = timed.select("username", F.floor((day + 3) / 7).alias("week")).distinct()
    # One row per learner and week: a learner's weeks are few, however many events there are.
    starts = active.groupBy("username").agg(F.min("week").alias("start"), F.collect_list("week").alias("weeks"))
    later = starts.select("start", F.explode("weeks").alias("week"))
    return later.groupBy("start", "week").agg(F.count(F.lit(1)).alias("learners")).select(
        F.date_from_unix_date((F.col("start") * 7 - 3).cast("int")).alias("start_week"),
        (F.col("week") - F.col("start")).cast("int").alias("weeks_later"),
        "learners",
    )
