"""Approximate counts from mergeable sketches.

Each of these is one aggregation whose partial state is a fixed-size sketch,
so the shuffle carries sketches rather than distinct keys or raw rows:

* distinct viewers and distinct (user, agent) pairs use the DataSketches HLL
  sketch. Small sets are kept as exact hash coupons, and large ones have a
  relative standard error near 0.65% at the default size, so a 5% bound is
  many standard errors away;
* heavy users use a frequent-items sketch tracking enough items that its
  count error stays below 0.005% of all rows.

A null user is a real value here: distinct values are sketched by the JSON
text of a struct of the key columns, which tells null from empty and never is
null itself, and the heavy-user pass counts the null user exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.transforms import video_events, with_browser_engine

# log2 of the number of HLL buckets: 2^14 buckets, about 0.65% standard error.
HLL_LG_K = 14

# Items tracked by the frequent-items sketch; its error is about 3.5 / 2^17 of
# the row count at this size, well under the 0.005% the heavy-user cut needs.
TRACKED_ITEMS = 100000
# 3.5 / 0.05: below this the sketch's error exceeds the margin around the cut.
LEAST_TRACKED_PER_SHARE = 70


def distinct_estimate(*columns: str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct values of ``columns``, nulls included."""
    key = F.to_json(F.struct(*columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double")


def approx_video_viewers(clicks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``page_url, viewer_estimate``: estimated distinct viewers of every video."""
    return (
        video_events(clicks)
        .groupBy("page_url")
        .agg(distinct_estimate("username", lg_k=lg_k).alias("viewer_estimate"))
    )


def approx_top_videos(clicks: DataFrame, n: int = 10, lg_k: int = HLL_LG_K) -> DataFrame:
    """About the ``n`` videos with the most distinct viewers, by estimate."""
    estimates = approx_video_viewers(clicks, lg_k)
    return estimates.orderBy(F.col("viewer_estimate").desc(), F.col("page_url").asc_nulls_last()).limit(n)


def approx_browser_usage(clicks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``engine, pair_estimate``: estimated distinct (user, agent) pairs per engine."""
    return (
        with_browser_engine(clicks.select("username", "user_agent"))
        .groupBy("engine")
        .agg(distinct_estimate("username", "user_agent", lg_k=lg_k).alias("pair_estimate"))
    )


def approx_top_active_users(
    clicks: DataFrame, share: float = 0.001, buckets: int = 64, tracked_items: int = TRACKED_ITEMS
) -> DataFrame:
    """``username, event_estimate``: users holding at least ``share`` of all rows.

    Every user at or above ``share`` is returned and none below 0.9 of it; the
    cut is made halfway, at 0.95 ``share``, on estimates whose error is far
    smaller than the 0.05 ``share`` margin on either side.

    Users are spread over ``buckets`` by a hash of the name and sketched per
    bucket, so the sketches are merged by many tasks rather than one; a
    bucket's error is bounded by its own row count, hence by the total. The
    sketch's error is about 3.5 / ``tracked_items`` of the rows it saw, which
    must stay under 0.05 ``share``: a smaller sketch is refused.
    """
    if tracked_items * share < LEAST_TRACKED_PER_SHARE:
        raise ValueError(f"share {share} needs at least {int(LEAST_TRACKED_PER_SHARE / share) + 1} tracked items")
    cut = 0.95 * share
    # No more than 1 / cut users can pass the cut.
    k = int(1.0 / cut) + 1
    bucket = F.pmod(F.xxhash64("username"), F.lit(buckets))
    per_bucket = clicks.select("username", bucket.alias("_bucket")).groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("username").isNull()).alias("_anonymous"),
        F.expr(f"approx_top_k(username, {k}, {tracked_items})").alias("_top"),
    )
    # One row per bucket: the total row count is a bounded window.
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = per_bucket.withColumn("_total", F.sum("_rows").over(everywhere))
    # The sketch skips nulls; the null user's exact count joins its bucket's items.
    anonymous = F.struct(
        F.lit(None).cast("string").alias("item"), F.col("_anonymous").cast("long").alias("count")
    )
    items = totals.select("_total", F.explode(F.concat("_top", F.array(anonymous))).alias("_item"))
    enough = (F.col("_item.count") > 0) & (F.col("_item.count") >= F.lit(cut) * F.col("_total"))
    return items.where(enough).select(
        F.col("_item.item").alias("username"), F.col("_item.count").cast("double").alias("event_estimate")
    )
