"""How likely learners are to have left the course for good."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.transforms import with_event_time

# Learners are dealt into this many groups; each is judged by the outcomes of the others.
FOLDS = 10
# A rate seen among few learners is drawn towards that of a wider group, as if by this many of its members.
PRIOR_LEARNERS = 5.0
DAY = 86400


def learner_habits(clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per learner active before ``cutoff``: events, active days and the last of them, and whether they came back.

    Rows with a bad event time are dropped, and the null user is one learner.
    Events are counted per day before they are gathered per learner, so the
    busiest learner sends one row per day.
    """
    until = int(cutoff.timestamp())
    timed = with_event_time(clicks.select("username", "timestamp"), on_bad="drop").withColumn("second", F.unix_seconds("timestamp"))
    days = timed.groupBy("username", F.floor((F.col("second") - until) / DAY).alias("day")).agg(F.count(F.lit(1)).alias("events"))
    before = F.col("day") < 0
    habits = days.groupBy("username").agg(
        F.sum(F.when(before, F.col("events"))).alias("events_before"),
        F.count(F.when(before, 1)).alias("active_days"),
        F.max(F.when(before, F.col("day"))).alias("last_day"),
        (~F.bool_or(~before)).alias("dropped_out"),
    )
    return habits.where("events_before > 0")


def other_learners(group: list[str], outcomes: DataFrame) -> DataFrame:
    """Per fold and group: learners and dropouts of the group that are in other folds."""
    own = outcomes.groupBy("fold", *group).agg(F.sum("n").alias("own_n"), F.sum("gone").alias("own_gone"))
    every = outcomes.groupBy(*group).agg(F.sum("n").alias("n"), F.sum("gone").alias("gone"))
    joined = own.join(every, group) if group else own.crossJoin(every)
    name = "_".join(("others", *group))
    return joined.select("fold", *group, F.struct((F.col("n") - F.col("own_n")).alias("n"), (F.col("gone") - F.col("own_gone")).alias("gone")).alias(name))


def drawn_rate(seen: Column, wider: Column) -> Column:
    return (seen["gone"] + PRIOR_LEARNERS * wider) / (seen["n"] + PRIOR_LEARNERS)


def predict_dropout(clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``username, events_before, dropped_out, dropout_probability`` of every learner active before ``cutoff``.

    The probability is the share of similar learners who never came back:
    learners active on about as many days, and among them those last seen in
    the same week before the cutoff. It is taken over the learners of other
    groups only, so what a learner did later never enters their own value.

    The rates are read from one small table of counts per group of learners,
    whose size does not depend on the number of learners. With no others to
    learn from, the probability is one half.
    """
    habits = learner_habits(clicks, cutoff).select(
        "username", "events_before", "dropped_out",
        F.pmod(F.xxhash64("username"), F.lit(FOLDS)).alias("fold"),
        F.floor(2 * F.log2("active_days")).alias("diligence"),
        F.least(F.floor(-(F.col("last_day") + 1) / 7), F.lit(4)).alias("weeks_away"),
    )
    outcomes = habits.groupBy("fold", "diligence", "weeks_away").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("dropped_out").alias("gone")
    )
    rates = (
        other_learners(["diligence", "weeks_away"], outcomes)
        .join(other_learners(["diligence"], outcomes), ["fold", "diligence"])
        .join(other_learners([], outcomes), "fold")
    )
    rate = F.lit(0.5)
    for name in ("others", "others_diligence", "others_diligence_weeks_away"):
        rate = drawn_rate(F.col(name), rate)
    rates = rates.select("fold", "diligence", "weeks_away", rate.alias("dropout_probability"))
    return habits.join(F.broadcast(rates), ["fold", "diligence", "weeks_away"]).select(
        "username", "events_before", "dropped_out", "dropout_probability"
    )
