"""The orders in which many learners first watch the videos."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.transforms import video_events, with_event_time
from clicktrail.session import materialize


def first_views(clicks: DataFrame) -> DataFrame:
    """``username, page_url, at``: when each learner first acted in each video; rows with a bad time are dropped."""
    timed = with_event_time(video_events(clicks).select("username", "page_url", "timestamp"), on_bad="drop")
    return timed.groupBy("username", "page_url").agg(F.min("timestamp").alias("at"))


def common_video_paths(clicks: DataFrame, percent: int = 5, least: int = 10) -> DataFrame:
    """``path, video_count, learners``: every order of two or more videos that many learners follow.

    A learner follows a path if they first watched each of its videos strictly
    later than the one before, with or without others in between. Kept are the
    paths of at least ``percent`` of all learners, and of ``least`` learners.
    Null pages and the null user count as one page and one learner.

    Paths grow by one video at a time, each learner keeping only what they
    watched after the path so far. A path can only go on with a video with which
    its own beginning was common as well, so the search stays near the result.
    Every step counts in all tasks and is stored, and only counts are gathered.
    """
    views = materialize(first_views(clicks), "first_views")
    learners = views.select("username").distinct().count()
    followed = (F.col("learners") >= least) & (100 * F.col("learners") >= percent * learners)
    # Each learner has few videos, so a hundred percent divided by the bound limits the number of common ones.
    common = views.groupBy("page_url").agg(F.count(F.lit(1)).alias("learners")).where(followed)
    numbered = common.select(F.struct("page_url").alias("page"), F.row_number().over(Window.orderBy("page_url")).alias("video"))
    watched = views.withColumn("page", F.struct("page_url")).join(numbered, "page")
    rows = watched.groupBy("username").agg(F.collect_list(F.struct("at", "video", "page_url")).alias("rest")).select(
        F.array().cast("array<string>").alias("path"), "rest"
    )
    found = []
    while True:
        rows = materialize(rows, "path_followers")
        counted = rows.select("path", F.explode("rest").alias("view")).groupBy("path", "view.video", "view.page_url").agg(
            F.count(F.lit(1)).alias("learners")
        )
        frequent = materialize(counted.where(followed), "common_paths")
        found.append(frequent.select(F.concat("path", F.array("page_url")).alias("path"), "learners"))
        if frequent.isEmpty():
            break
        later = frequent.groupBy("path").agg(F.collect_list("video").alias("next"))
        kept = rows.join(later, "path").select("path", F.filter("rest", lambda view: F.array_contains("next", view["video"])).alias("rest"))
        rows = kept.select(F.inline(F.transform("rest", lambda view: F.struct(
            F.concat("path", F.array(view["page_url"])).alias("path"),
            F.filter("rest", lambda other: other["at"] > view["at"]).alias("rest"),
        )))).where(F.size("rest") > 0)
    paths = reduce(DataFrame.union, found).where(F.size("path") > 1)
    return paths.select("path", F.size("path").alias("video_count"), "learners")
