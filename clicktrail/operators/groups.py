"""Learners sorted into groups by the course weeks in which they were active."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.transforms import with_event_time

WEEK = 7 * 86400
# There are at most 2 ** weeks patterns of activity, so this bounds what is grouped at once.
MOST_WEEKS = 12
# Random starts of the grouping; the cheapest result is kept.
STARTS = 100


def activity_patterns(clicks: DataFrame, start: dt.datetime, weeks: int) -> DataFrame:
    """``username, pattern``: bit ``i`` is set if the learner has an event in week ``i`` from ``start``.

    Bits are combined in each task before the shuffle, so the busiest learner
    sends one row per task. Events outside the weeks or with a bad time are
    dropped, and the null user is one learner.
    """
    timed = with_event_time(clicks.select("username", "timestamp"), on_bad="drop")
    week = F.floor((F.unix_seconds("timestamp") - int(start.timestamp())) / WEEK)
    active = timed.select("username", week.cast("int").alias("week")).where(F.col("week").between(0, weeks - 1))
    return active.groupBy("username").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("week"))).alias("pattern"))


def _spread_start(points: np.ndarray, learners: np.ndarray, groups: int, draw: np.random.Generator) -> np.ndarray:
    """First centres: learners drawn one by one, likelier the farther they are from the centres so far."""
    centres = points[[draw.choice(len(points), p=learners / learners.sum())]]
    while len(centres) < groups:
        far = learners * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
    return centres


def grouped_patterns(points: np.ndarray, learners: np.ndarray, groups: int, starts: int = STARTS) -> np.ndarray:
    """A group for every distinct pattern (a row of ``points``), weighted by its learners: k-means, best of many starts."""
    groups = min(groups, len(points))
    draw, best, lowest = np.random.default_rng(7), np.zeros(len(points), int), np.inf
    for _ in range(starts):
        centres, group = _spread_start(points, learners, groups, draw), None
        while True:
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if group is not None and (nearest == group).all():
                break
            group = nearest
            for i in np.unique(group):
                centres[i] = np.average(points[group == i], axis=0, weights=learners[group == i])
        cost = float(learners @ distances.min(axis=1))
        if cost < lowest:
            best, lowest = group, cost
    return best


def learner_groups(clicks: DataFrame, start: dt.datetime, weeks: int = 10, groups: int = 4) -> DataFrame:
    """``username, active_weeks, group_no`` of every learner active in the ``weeks`` from ``start``.

    Learners with similar patterns of active weeks share a group, and equal
    patterns always do. Groups are numbered from 1, those with the most active
    weeks per learner first; there are fewer than ``groups`` only if there are
    fewer patterns.

    Spark reduces the clicks to one pattern per learner and counts learners per
    pattern. Only that table, whose size does not depend on the number of
    learners, is grouped in one place and sent back to the learners.
    """
    if not 1 <= weeks <= MOST_WEEKS:
        raise ValueError(f"weeks must be from 1 to {MOST_WEEKS}, not {weeks}")
    if groups < 1:
        raise ValueError(f"groups must be at least 1, not {groups}")
    patterns = activity_patterns(clicks, start, weeks)
    counted = sorted((r["pattern"], r["n"]) for r in patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect())
    numbers: dict[int, int] = {}
    if counted:
        codes, learners = (np.array(column) for column in zip(*counted, strict=True))
        points = (codes[:, None] >> np.arange(weeks) & 1).astype(float)
        group = grouped_patterns(points, learners, groups)
        active = {g: np.average(points[group == g].sum(axis=1), weights=learners[group == g]) for g in np.unique(group)}
        order = sorted(active, key=active.get, reverse=True)
        numbers = {int(code): order.index(g) + 1 for code, g in zip(codes, group, strict=True)}
    numbered = clicks.sparkSession.createDataFrame(list(numbers.items()), "pattern int, group_no int")
    return patterns.join(F.broadcast(numbered), "pattern").select(
        "username", F.bit_count("pattern").cast("int").alias("active_weeks"), "group_no"
    )
