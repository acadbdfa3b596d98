"""Physical plan shapes: no Python in any plan, pushdown, pruning, bounded steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from clicktrail import jobs
from clicktrail.operators import aggregates, approx, quality, transforms
from clicktrail.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def click_log(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/click_log.parquet")


@pytest.fixture()
def export_lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/export_lines.parquet")


LAZY_JOBS = [
    "top_active_users", "top_videos", "most_used_browser", "most_used_language", "user_activity",
    "user_video_actions", "video_viewers", "distinct_user_agents", "user_browser_engines", "browser_usage",
    "distinct_user_languages", "user_language_preferences", "language_scores", "video_events",
    "with_browser_engine", "language_preferences", "with_event_time", "top_n_with_ties", "top_one",
    "read_clickstream_json", "read_clickstream_tsv", "quarantine_bad_json_lines", "quarantine_bad_tsv_lines",
    "export_quality_summary", "converted_quality_summary", "approx_video_viewers", "approx_top_videos",
    "approx_browser_usage", "approx_top_active_users",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES), text


def test_video_filter_reaches_the_scan(click_log):
    text = plan_text(aggregates.video_viewers(click_log))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,user.video.lecture.action)]" in text


def test_only_needed_columns_are_read(click_log):
    assert "ReadSchema: struct<username:string>" in plan_text(aggregates.user_activity(click_log))
    assert "ReadSchema: struct<username:string,user_agent:string>" in plan_text(aggregates.browser_usage(click_log))
    assert "ReadSchema: struct<username:string,language:string>" in plan_text(aggregates.language_scores(click_log))


def test_aggregates_combine_map_side(click_log):
    text = plan_text(aggregates.user_activity(click_log))
    assert "partial_count" in text


def test_top_n_broadcasts_only_the_bounded_levels(click_log):
    text = plan_text(reports.top_active_users(click_log))
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject(limit=10" in text
    # The only window runs over the at most n levels, after the bounded top-k.
    assert text.count("Window [") == 1
    assert text.index("Window [") < text.index("TakeOrderedAndProject")


def test_single_winners_use_a_bounded_top_one(click_log):
    assert "TakeOrderedAndProject(limit=1" in plan_text(reports.most_used_browser(click_log))
    assert "TakeOrderedAndProject(limit=1" in plan_text(reports.most_used_language(click_log))


def assert_parsed_once(text):
    """One unconditional parse per line.

    Three more stand in branches: a parse of the quoted values and a text-only
    check for lines with unusual values, and a text-only check for lines that
    are not objects.
    """
    assert text.count("array(struct(_record, from_json(ArrayType(StructType") == 1, text
    assert text.count("THEN from_json(ArrayType(StructType") == 1, text
    assert text.count("from_json(ArrayType(StructType") == 2, text
    assert text.count("from_json(ArrayType(StringType") <= 2, text


def test_row_level_operators_do_not_shuffle(click_log):
    for df in (
        transforms.video_events(click_log),
        transforms.with_browser_engine(click_log),
        transforms.language_preferences(click_log),
        transforms.with_event_time(click_log, on_bad="drop"),
    ):
        assert "Exchange" not in plan_text(df)


def test_distinct_estimates_shuffle_sketches(click_log):
    text = plan_text(approx.approx_video_viewers(click_log))
    assert "hll_sketch_agg" in text
    assert "hashpartitioning(page_url" in text


@pytest.mark.parametrize("name", ["export_quality_summary", "read_clickstream_json"])
def test_export_lines_are_parsed_once(spark, data_root, name):
    assert_parsed_once(plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01")))


def test_quarantined_lines_are_parsed_once(export_lines):
    assert_parsed_once(plan_text(quality.quarantine_bad_json_lines(export_lines)))
