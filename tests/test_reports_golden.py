"""The reports on the golden table, header and agent rules, and ranking cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import LG, UA, VIDEO, click, clicks, golden

from clicktrail.operators import aggregates, ranking, transforms
from clicktrail.plans import reports


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_top_active_users_keeps_ties_and_null_user(spark):
    df = golden(spark)
    assert as_set(reports.top_active_users(df)) == {("ann", 4, 1), ("bob", 3, 2), ("cy", 3, 2), (None, 1, 3)}
    assert as_set(reports.top_active_users(df, n=2)) == {("ann", 4, 1), ("bob", 3, 2), ("cy", 3, 2)}


def test_user_video_actions_counts_replays(spark):
    got = as_set(aggregates.user_video_actions(golden(spark)))
    assert len(got) == 5
    assert ("ann", "/lecture/1", 3) in got


def test_top_videos_counts_null_user_as_viewer(spark):
    got = as_set(reports.top_videos(golden(spark)))
    assert got == {("/lecture/2", 3, 1), ("/lecture/1", 1, 2), ("/lecture/3", 1, 2)}


def test_browser_usage_counts_distinct_pairs(spark):
    df = golden(spark)
    assert as_set(aggregates.browser_usage(df)) == {
        ("WebKit", 2), ("Gecko", 1), ("None", 1), ("Presto", 1), ("Trident", 1)
    }
    assert as_set(reports.most_used_browser(df)) == {("WebKit", 2)}
    # Without ann four engines tie with one pair each; the first name wins.
    assert as_set(reports.most_used_browser(df.where(F.col("username") != "ann"))) == {("Gecko", 1)}


def test_language_scores_on_golden(spark):
    got = {lang: score for lang, score in aggregates.language_scores(golden(spark)).collect()}
    assert got == pytest.approx({"en": 3.8, "pt": 1.8, "de": 1.0, "es": 1.0})
    assert [tuple(r) for r in reports.most_used_language(golden(spark)).collect()] == [("en", 3.8)]


@pytest.mark.parametrize(
    "agent, engine",
    list(zip(UA, ["WebKit", "WebKit", "Gecko", "Trident", "Presto", "Blink", "None", "None"]))
    + [("", "None"), (None, "None")],
)
def test_engine_labels(spark, agent, engine):
    df = clicks(spark, [click(user_agent=agent)])
    assert transforms.with_browser_engine(df).select("engine").first()[0] == engine


@pytest.mark.parametrize(
    "header, entries",
    [
        (LG[0], [(1, "en", 1.0), (2, "en", 0.8)]),
        (LG[1], [(1, "pt", 1.0), (2, "pt", 0.8), (3, "en", 0.6), (4, "en", 0.4)]),
        (LG[2], [(1, "de", 1.0), (2, "en", 0.7), (3, "en", 0.3)]),
        (LG[3], [(1, "es", 1.0)]),
        (LG[4], [(1, "fr", 1.0)]),
        (LG[5], [(1, "zh", 1.0), (2, "zh", 0.9)]),
        (LG[6], [(1, "es", 1.0), (2, "es", 0.9), (3, "en", 0.0)]),
        ("en;q=abc,de;q=2,it", [(3, "it", 1.0)]),
        ("", []),
        (None, []),
        ("EN-us , En ; Q=0.5", [(1, "en", 1.0), (2, "en", 0.5)]),
        ("toolonglanguage,x-klingon,en;level=1;q=0.5", [(2, "x", 1.0), (3, "en", 0.5)]),
        ("en;q=.5,fr;q=1.,de;q=1.5,it;q=-0.1", [(1, "en", 0.5), (2, "fr", 1.0)]),
    ],
)
def test_language_entries(spark, header, entries):
    df = clicks(spark, [click(language=header)])
    got = [
        (r.entry_no, r.lang, float(r.q))
        for r in transforms.language_preferences(df).orderBy("entry_no").collect()
    ]
    assert got == entries


def test_repeated_entries_add_up(spark):
    df = clicks(spark, [click(username="a", language="de;q=0.5,de;q=0.25")])
    assert aggregates.language_scores(df).collect()[0]["score"] == 0.75


def test_scores_are_exact_sums(spark):
    # 0.1 added ten times is exactly 1 as a decimal, not 0.9999999999999999.
    rows = [click(username=f"u{i}", language="xx;q=0.1") for i in range(10)]
    assert aggregates.language_scores(clicks(spark, rows)).first()["score"] == 1.0


def _counts(spark, values):
    rows = [click(username=f"user{i:02d}") for i, n in enumerate(values) for _ in range(n)]
    return aggregates.user_activity(clicks(spark, rows)) if rows else aggregates.user_activity(clicks(spark, []))


@pytest.mark.parametrize(
    "values, kept",
    [
        ([5, 4, 4, 1], 4),
        (list(range(10, 0, -1)), 10),
        (list(range(11, 0, -1)), 10),
        ([10] + list(range(10, 0, -1)), 11),
        ([3] * 12, 12),
        ([], 0),
    ],
)
def test_top_n_with_ties(spark, values, kept):
    ranked = ranking.top_n_with_ties(_counts(spark, values), "event_count", 10)
    got = ranked.collect()
    assert len(got) == kept
    distinct_counts = sorted({r.event_count for r in got}, reverse=True)
    for r in got:
        assert r["rank"] == distinct_counts.index(r.event_count) + 1


def test_top_one_breaks_ties_by_name_null_last(spark):
    rows = [click(username=None), click(username="b"), click(username="a"), click(username="c")]
    got = ranking.top_one(aggregates.user_activity(clicks(spark, rows)), "username", "event_count").collect()
    assert [tuple(r) for r in got] == [("a", 1)]
    assert ranking.top_one(aggregates.user_activity(clicks(spark, [])), "username", "event_count").count() == 0


def test_leaderboard_positions_are_a_total_order(spark):
    rows = [click(username=u) for u in ["b", "a", None, "b", "c", "c", "é", "Z"]]
    board = ranking.leaderboard(aggregates.user_activity(clicks(spark, rows)), "username", "event_count")
    got = [(r.position, r.username, r.event_count) for r in board.orderBy("position").collect()]
    assert got == [(1, "b", 2), (2, "c", 2), (3, "Z", 1), (4, "a", 1), (5, "é", 1), (6, None, 1)]


def test_leaderboard_numbers_many_partitions(spark):
    rows = [click(username=f"u{i:04d}") for i in range(500) for _ in range(i % 7 + 1)]
    df = aggregates.user_activity(clicks(spark, rows).repartition(13))
    # Keep the sort's partitions apart so the positions span several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranking.leaderboard(df, "username", "event_count").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.position for r in got] == list(range(1, 501))
    keys = [(-r.event_count, r.username) for r in got]
    assert keys == sorted(keys)


def test_video_key_is_exact(spark):
    rows = [click(key=k) for k in [VIDEO, VIDEO.upper(), VIDEO + " ", "", None]]
    assert transforms.video_events(clicks(spark, rows)).count() == 1
