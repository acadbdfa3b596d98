"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import aggregates, approx


@pytest.fixture(params=["sf0.1", "odd"])
def click_log(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/click_log.parquet")


def test_video_viewer_estimates_within_five_percent(click_log):
    exact = {r.page_url: r.viewer_count for r in aggregates.video_viewers(click_log).collect()}
    est = {r.page_url: r.viewer_estimate for r in approx.approx_video_viewers(click_log).collect()}
    assert est.keys() == exact.keys()
    for page, n in exact.items():
        assert abs(est[page] - n) <= 0.05 * n, page


def test_browser_pair_estimates_within_five_percent(click_log):
    exact = {r.engine: r.pair_count for r in aggregates.browser_usage(click_log).collect()}
    est = {r.engine: r.pair_estimate for r in approx.approx_browser_usage(click_log).collect()}
    assert est.keys() == exact.keys()
    for engine, n in exact.items():
        assert abs(est[engine] - n) <= 0.05 * n, engine


def test_approx_top_videos(click_log):
    exact = {r.page_url: r.viewer_count for r in aggregates.video_viewers(click_log).collect()}
    got = {r.page_url: r.viewer_estimate for r in approx.approx_top_videos(click_log).collect()}
    counts = sorted(exact.values(), reverse=True)
    k = counts[min(10, len(counts)) - 1]
    assert len(got) == min(10, len(exact))
    assert all(exact[p] >= 0.9 * k for p in got)
    assert all(p in got for p, n in exact.items() if n > 1.1 * k)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in got)


def test_heavy_users(click_log):
    total = click_log.count()
    exact = {r.username: r.event_count for r in aggregates.user_activity(click_log).collect()}
    got = {r.username: r.event_estimate for r in approx.approx_top_active_users(click_log).collect()}
    assert all(u in got for u, n in exact.items() if n >= 0.001 * total)
    assert all(exact[u] >= 0.0009 * total for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.0001 * total for u in got)


def test_heavy_users_include_the_anonymous_user(spark):
    from rows import click, clicks

    rows = [click(username=None)] * 50 + [click(username=f"u{i}") for i in range(2000)]
    got = {r.username: r.event_estimate for r in approx.approx_top_active_users(clicks(spark, rows)).collect()}
    assert got == {None: 50.0}
    assert approx.approx_top_active_users(clicks(spark, rows).where(F.lit(False))).count() == 0


def test_heavy_users_when_the_sketch_overflows(spark):
    # Made-up table: 20 heavy users with 1.5% to 7% of the rows each, and 200,000
    # light users, far more than the 8,192 items the sketch tracks.
    heavy = spark.range(20).select(
        F.concat(F.lit("heavy"), F.col("id").cast("string")).alias("username"),
        ((F.col("id") + 3) * 2500).alias("n"),
    )
    heavy_rows = heavy.select("username", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_"))
    light_rows = spark.range(200_000).select(F.concat(F.lit("light"), F.col("id").cast("string")).alias("username"))
    df = heavy_rows.select("username").unionByName(light_rows).repartition(8)
    total = df.count()
    exact = {r.username: r.event_count for r in aggregates.user_activity(df).collect()}
    share = 0.02
    got = {
        r.username: r.event_estimate
        for r in approx.approx_top_active_users(df, share=share, buckets=1, tracked_items=8192).collect()
    }
    assert all(u in got for u, n in exact.items() if n >= share * total)
    assert all(exact[u] >= 0.9 * share * total for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.1 * share * total for u in got)
