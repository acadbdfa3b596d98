"""Properties that hold for any input: totals, duplication and partitioning."""

from __future__ import annotations

import pytest

from compare import spark_rows

from clicktrail.operators import aggregates


@pytest.fixture()
def click_log(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/click_log.parquet")


def test_activity_sums_to_row_count(click_log):
    total = sum(r.event_count for r in aggregates.user_activity(click_log).collect())
    assert total == click_log.count()


@pytest.mark.parametrize("operator, metric", [("user_activity", "event_count"), ("user_video_actions", "action_count")])
def test_duplicating_input_doubles_counts(click_log, operator, metric):
    op = getattr(aggregates, operator)
    once = {tuple(r)[:-1]: r[metric] for r in op(click_log).collect()}
    twice = {tuple(r)[:-1]: r[metric] for r in op(click_log.unionByName(click_log)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


@pytest.mark.parametrize(
    "operator",
    ["video_viewers", "distinct_user_agents", "browser_usage", "distinct_user_languages", "language_scores"],
)
def test_duplicating_input_changes_nothing(click_log, operator):
    op = getattr(aggregates, operator)
    assert spark_rows(op(click_log.unionByName(click_log))) == spark_rows(op(click_log))


@pytest.mark.parametrize("operator", ["user_activity", "video_viewers", "browser_usage", "language_scores"])
def test_partitioning_changes_nothing(click_log, operator):
    op = getattr(aggregates, operator)
    assert spark_rows(op(click_log.repartition(17))) == spark_rows(op(click_log.coalesce(1)))
