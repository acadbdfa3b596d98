"""Weekly retention and list lengths, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from clicktrail import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_retention(spark, data_root, scale):
    days = defaultdict(set)
    for row in jobs.with_event_time(spark, f"{data_root}/{scale}").selectExpr("username", "date(timestamp) AS day").collect():
        days[row.username].add(row.day - timedelta(days=row.day.weekday()))
    want = Counter((min(weeks), (week - min(weeks)).days // 7) for weeks in days.values() for week in weeks)
    got = jobs.weekly_retention(spark, f"{data_root}/{scale}").collect()
    assert {(r.start_week, r.weeks_later): r.learners for r in got} == want and len(got) == len(want)


def test_longer_lists_keep_the_shorter_ones(spark, data_root):
    counts = Counter(r.username for r in jobs.click_log(spark, f"{data_root}/sf0.01").select("username").collect())
    levels = sorted(set(counts.values()), reverse=True)
    want = {(n, u, c, levels.index(c) + 1) for u, c in counts.items() for n in (0, 1, 3, 25, 1000) if levels.index(c) < n}
    assert {tuple(r) for r in jobs.top_active_users_n(spark, f"{data_root}/sf0.01").collect()} == want
