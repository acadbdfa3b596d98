"""How many learners two weeks share, from a small summary of each week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.transforms import with_event_time

# log2 of the hashes a week's summary keeps: an estimate is off by about 1% of the learners of both weeks.
LG_ENTRIES = 14


def week_summaries(clicks: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``week, learners``: the Monday (UTC) of each week with events and a Theta sketch of the learners active in it.

    A sketch has at most ``2 ** lg_entries`` hashes (128 KB by default), however
    many learners there are, and holds fewer of them exactly. Rows with a bad
    event time are dropped, and the null user is one learner.
    """
    timed = with_event_time(clicks.select("username", "timestamp"), on_bad="drop")
    # Day 0 was a Thursday.
    week = F.floor((F.floor(F.unix_seconds("timestamp") / 86400) + 3) / 7)
    # The JSON text of a struct tells the null user from an empty name.
    summaries = timed.groupBy(week.alias("n")).agg(F.theta_sketch_agg(F.to_json(F.struct("username")), lg_entries).alias("learners"))
    return summaries.select(F.date_from_unix_date((F.col("n") * 7 - 3).cast("int")).alias("week"), "learners")


def week_overlap(summaries: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Per pair of weeks: estimated learners active in either, in both, and in one week but not the other."""
    later = summaries.select(F.col("week").alias("later_week"), F.col("learners").alias("later"))
    # One row per week on either side.
    pairs = summaries.join(later, F.col("week") < F.col("later_week"))
    estimates = {
        "in_either": F.theta_union("learners", "later", lg_entries),
        "in_both": F.theta_intersection("learners", "later"),
        "only_week": F.theta_difference("learners", "later"),
        "only_later": F.theta_difference("later", "learners"),
    }
    return pairs.select("week", "later_week", *(F.theta_sketch_estimate(s).cast("double").alias(name) for name, s in estimates.items()))
