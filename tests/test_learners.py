"""Common paths through the videos and shared learners of two weeks, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from clicktrail import jobs
from clicktrail.operators import overlap
from clicktrail.operators.paths import common_video_paths
from clicktrail.schema import VIDEO_EVENT_KEY


def plain_paths(rows, percent, least):
    """Every path of every learner, counted."""
    first = defaultdict(dict)
    for user, page, second in rows:
        first[user][page] = min(second, first[user].get(page, second))
    followers = Counter()
    for starts in first.values():
        order = sorted(starts, key=starts.get)
        for size in range(2, len(order) + 1):
            followers.update(p for p in combinations(order, size) if all(starts[a] < starts[b] for a, b in zip(p, p[1:], strict=False)))
    return {p: n for p, n in followers.items() if n >= least and 100 * n >= percent * len(first)}


def test_paths_match_a_count_of_all(spark, data_root):
    # Ten learners at most share a page here, with ties, replays and rows of other kinds between.
    rows = [
        (None if user == 3 else f"u{user}", None if page == 2 else f"/lecture/{page}", 1362096000 + (user * page * 7 + page * (user % 3)) % 11 * 60)
        for user in range(40) for page in range(7) if (user + page) % 4
    ]
    rows += [(user, page, second + 30) for user, page, second in rows[::3]]
    df = spark.createDataFrame([(VIDEO_EVENT_KEY, u, p, str(t)) for u, p, t in rows] + [("pageview", "x", "/lecture/1", "1"), (VIDEO_EVENT_KEY, "x", "y", "bad")],
                               "key string, username string, page_url string, timestamp string")
    for percent, least in ((5, 3), (20, 1), (30, 10)):
        found = common_video_paths(df, percent, least).collect()
        want = plain_paths(rows, percent, least)
        assert {tuple(r["path"]): r["learners"] for r in found} == want and len(found) == len(want) > 0
        assert all(r["video_count"] == len(r["path"]) for r in found)
    assert common_video_paths(df.limit(0)).count() == 0


def test_shorter_paths_are_at_least_as_common(spark, data_root):
    found = {tuple(r["path"]): r["learners"] for r in jobs.common_video_paths(spark, f"{data_root}/sf0.01").collect()}
    assert max(map(len, found)) > 2 and min(found.values()) >= 10
    for path, learners in found.items():
        assert all(found[shorter] >= learners for shorter in combinations(path, len(path) - 1) if len(shorter) > 1)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_week_overlap_is_close(spark, data_root, scale):
    learners = defaultdict(set)
    for row in jobs.with_event_time(spark, f"{data_root}/{scale}").selectExpr("username", "date(timestamp) AS day").collect():
        learners[row.day - timedelta(days=row.day.weekday())].add(row.username)
    found = jobs.approx_week_overlap(spark, f"{data_root}/{scale}").collect()
    assert {(r["week"], r["later_week"]) for r in found} == set(combinations(sorted(learners), 2))
    for row in found:
        a, b = learners[row["week"]], learners[row["later_week"]]
        for name, exact in (("in_either", a | b), ("in_both", a & b), ("only_week", a - b), ("only_later", b - a)):
            assert row[name] >= 0 and abs(row[name] - len(exact)) <= 0.05 * len(a | b)


def test_summaries_stay_small(spark):
    """With more learners than a summary holds, estimates stay close and the summary does not grow."""
    clicks = spark.range(200_000).selectExpr("string(id % 150000) AS username", "string(1362096000 + id DIV 100000 * 604800) AS timestamp")
    summaries = overlap.week_summaries(clicks, 12)
    assert summaries.selectExpr("max(length(learners))").first()[0] < 2 * 8 * 2**12
    row = overlap.week_overlap(summaries, 12).first()
    for name, exact in (("in_either", 150_000), ("in_both", 50_000), ("only_week", 50_000), ("only_later", 50_000)):
        assert abs(row[name] - exact) < 0.07 * 150_000
