"""Column names and types of every job's result."""

from __future__ import annotations

import pytest

from clicktrail import jobs

FIELDS_TEXT = (
    "key string, value string, username string, timestamp string, page_url string, client string, "
    "session string, language string, from string, user_ip string, user_agent string"
)
FIELDS_TIMED = FIELDS_TEXT.replace("timestamp string", "timestamp timestamp")
CLICKS_TABLE = "line_id bigint, source_file string, received_at timestamp, " + FIELDS_TIMED
LINES = "line_no int, line string"
ALL_REPORTS = "report string, line_no int, line string"

SCHEMAS = {
    "top_active_users": "username string, event_count bigint, rank int",
    "top_videos": "page_url string, viewer_count bigint, rank int",
    "most_used_browser": "engine string, pair_count bigint",
    "most_used_language": "lang string, score double",
    "user_activity": "username string, event_count bigint",
    "user_video_actions": "username string, page_url string, action_count bigint",
    "video_viewers": "page_url string, viewer_count bigint",
    "distinct_user_agents": "username string, user_agent string",
    "user_browser_engines": "username string, user_agent string, engine string",
    "browser_usage": "engine string, pair_count bigint",
    "distinct_user_languages": "username string, language string",
    "user_language_preferences": "username string, language string, entry_no int, lang string, q double",
    "language_scores": "lang string, score double",
    "video_events": FIELDS_TEXT,
    "with_browser_engine": FIELDS_TEXT + ", engine string",
    "language_preferences": "username string, language string, entry_no int, lang string, q double",
    "with_event_time": FIELDS_TIMED,
    "leaderboard": "position bigint, username string, event_count bigint",
    "top_n_with_ties": "lang string, score double, rank int",
    "top_one": "username string, event_count bigint",
    "report_lines": LINES,
    "read_clickstream_json": FIELDS_TEXT,
    "read_clickstream_tsv": FIELDS_TIMED,
    "write_clickstream_tsv": "line string",
    "write_report": LINES,
    "convert_json_to_tsv": "line string",
    "tsv_round_trip": FIELDS_TIMED,
    "incremental_convert": "source_file string, line string",
    "load_clicks_table": CLICKS_TABLE,
    "erase_learners": CLICKS_TABLE,
    "active_users_report": LINES,
    "top_videos_report": LINES,
    "browser_report": LINES,
    "language_report": LINES,
    "all_reports": ALL_REPORTS,
    "export_to_reports": ALL_REPORTS,
    "quarantine_bad_json_lines": "line_id bigint, source_file string, line string, reason string",
    "quarantine_bad_tsv_lines": "line_id bigint, source_file string, line string, field_count int",
    "export_quality_summary": (
        "source_file string, lines bigint, blank_lines bigint, good_lines bigint, not_json bigint, "
        "not_object bigint, bad_timestamp bigint"
    ),
    "converted_quality_summary": "source_file string, field_count int, lines bigint",
    "approx_video_viewers": "page_url string, viewer_estimate double",
    "approx_top_videos": "page_url string, viewer_estimate double",
    "approx_browser_usage": "engine string, pair_estimate double",
    "approx_top_active_users": "username string, event_estimate double",
    "stream_user_activity": "username string, event_count bigint",
    "stream_top_active_users": "username string, event_count bigint, rank int",
    "stream_video_viewers": "page_url string, viewer_count bigint",
    "stream_top_videos": "page_url string, viewer_count bigint, rank int",
    "stream_browser_usage": "engine string, pair_count bigint",
    "stream_most_used_browser": "engine string, pair_count bigint",
    "stream_language_scores": "lang string, score double",
    "stream_most_used_language": "lang string, score double",
    "stream_convert_json_to_tsv": "line string",
    "stream_quarantine_bad_json_lines": "line_id bigint, source_file string, line string, reason string",
    "stream_load_clicks_table": CLICKS_TABLE,
}


def columns(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def expected(spec: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().rsplit(" ", 1)) for part in spec.split(",")]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_result_columns(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert columns(df) == expected(SCHEMAS[name])
