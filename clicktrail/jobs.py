"""Ready-to-run jobs over a folder of click tables.

Each job takes a SparkSession and a folder holding the tables as Parquet
(``click_log.parquet``, ``export_lines.parquet``, ``converted_lines.parquet``)
and returns a DataFrame. Jobs that write files put them in a fresh folder under
the shared ``spark.checkpoint.dir`` and return what they read back, so the
result shows what a reader of the written files would see.

Tables:

* ``click_log``: one row per exported event, the eleven fields as text;
* ``export_lines``: JSON Lines export text, with ``line_id``, ``source_file``
  and ``received_at``;
* ``converted_lines``: tab-separated lines from an earlier converter, with
  ``line_id`` and ``source_file``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import (
    aggregates,
    approx,
    audience,
    dropout,
    groups,
    overlap,
    paths,
    quality,
    ranking,
    retention,
    sessions,
    transforms,
)
from clicktrail.plans import convert, erasure, repair, reports
from clicktrail.session import is_file, materialize, path_exists, work_path
from clicktrail.sources import export, tsv
from clicktrail.sources.reports import read_report, read_reports
from clicktrail.sources.reports import write_report as write_report_folder
from clicktrail.streaming import export_lines as stream_lines
from clicktrail.streaming import live_reports, publish, running, visits
from clicktrail.streaming.sources import click_stream, export_line_stream

# First day of the course whose clicks the tables hold.
COURSE_START = dt.datetime(2013, 3, 1, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log: one row per exported event, eleven text fields."""
    return read_table(spark, data_dir, "click_log")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received JSON Lines export, one row per line."""
    return read_table(spark, data_dir, "export_lines")


def converted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated lines from an earlier converter, one row per line."""
    return read_table(spark, data_dir, "converted_lines")


# Reports over the click log.


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users within the ten highest distinct event counts, with dense rank."""
    return reports.top_active_users(click_log(spark, data_dir), n=10)


def top_active_users_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking for several lengths of the list: none, 1, 3, 25 and 1000 ranks."""
    lengths = F.explode(F.array(*(F.lit(n) for n in (0, 1, 3, 25, 1000)))).alias("n")
    ranked = reports.top_active_users(click_log(spark, data_dir), n=1000)
    return ranked.select(lengths, "*").where("rank <= n").select("n", "username", "event_count", "rank")


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners by the week they started in and the weeks they were active in."""
    return retention.weekly_retention(click_log(spark, data_dir))


def predict_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four weeks into the course: how likely each learner is never to return."""
    return dropout.predict_dropout(click_log(spark, data_dir), COURSE_START + dt.timedelta(weeks=4))


def learner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners in four groups by the ten course weeks in which they were active, the most active group first."""
    return groups.learner_groups(click_log(spark, data_dir), COURSE_START)


def common_video_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of videos that at least a twentieth of all learners follow."""
    return paths.common_video_paths(click_log(spark, data_dir))


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners that any two weeks share, estimated from one stored summary per week."""
    return overlap.week_overlap(materialize(overlap.week_summaries(click_log(spark, data_dir)), "week_summaries"))


def name_anonymous_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click, anonymous ones with the name of their session's learner."""
    return sessions.name_anonymous_clicks(click_log(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos within the ten highest distinct viewer counts, with dense rank."""
    return reports.top_videos(click_log(spark, data_dir), n=10)


def most_used_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engine with the most distinct (user, agent) pairs."""
    return reports.most_used_browser(click_log(spark, data_dir))


def most_used_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language with the highest total preference weight."""
    return reports.most_used_language(click_log(spark, data_dir))


# Aggregates over the click log.


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count per user over the whole click log."""
    return aggregates.user_activity(click_log(spark, data_dir))


def user_video_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video player actions per user and video page."""
    return aggregates.user_video_actions(click_log(spark, data_dir))


def video_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers of every video page."""
    return aggregates.video_viewers(click_log(spark, data_dir))


def video_audience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers of every minute of every video."""
    return audience.video_audience_curve(click_log(spark, data_dir))


def distinct_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (user, full user agent) pair."""
    return aggregates.distinct_user_agents(click_log(spark, data_dir))


def user_browser_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (user, agent) pair with the engine its agent names."""
    return aggregates.user_browser_engines(click_log(spark, data_dir))


def browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, agent) pairs per engine."""
    return aggregates.browser_usage(click_log(spark, data_dir))


def distinct_user_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (user, raw Accept-Language header) pair."""
    return aggregates.distinct_user_languages(click_log(spark, data_dir))


def user_language_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed entries of every distinct (user, header) pair, weights as doubles."""
    prefs = aggregates.user_language_preferences(click_log(spark, data_dir))
    return prefs.withColumn("q", F.col("q").cast("double"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total preference weight per language over distinct (user, header) pairs."""
    return aggregates.language_scores(click_log(spark, data_dir))


# Row-level operators over the click log.


def video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video player events, all fields unchanged."""
    return transforms.video_events(click_log(spark, data_dir))


def with_browser_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the engine its user agent names."""
    return transforms.with_browser_engine(click_log(spark, data_dir))


def language_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click's Accept-Language entries with their weights."""
    clicks = click_log(spark, data_dir).select("username", "language")
    prefs = transforms.language_preferences(clicks)
    return prefs.select("username", "language", "entry_no", "lang", F.col("q").cast("double").alias("q"))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log rows with a good time, the time typed; others dropped."""
    return transforms.with_event_time(click_log(spark, data_dir), on_bad="drop")


# Ranking.


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user in the order event count desc, name asc (null last), with position."""
    ranked = ranking.leaderboard(aggregates.user_activity(click_log(spark, data_dir)), "username", "event_count")
    return ranked.select("position", "username", "event_count")


def top_n_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages within the 25 highest distinct exact scores, with dense rank."""
    scores = aggregates.language_score_sums(click_log(spark, data_dir))
    ranked = ranking.top_n_with_ties(scores, "score", n=25)
    return ranked.select("lang", F.col("score").cast("double").alias("score"), "rank")


def top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most active user, ties to the first name."""
    return ranking.top_one(aggregates.user_activity(click_log(spark, data_dir)), "username", "event_count")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos as numbered report lines, in report order."""
    top = reports.top_videos(click_log(spark, data_dir), n=10)
    numbered = ranking.number_rows(top, ranking.ranking_order("page_url", "viewer_count"), "line_no")
    return numbered.select(
        F.col("line_no").cast("int").alias("line_no"), reports.report_line("page_url", "viewer_count").alias("line")
    )


# Sources and sinks.


def read_clickstream_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export scanned into the eleven text fields, malformed lines dropped."""
    return export.read_clickstream_json(spark, export_lines(spark, data_dir).select("line"), on_bad="drop")


def read_clickstream_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted lines read by position into typed events, bad lines dropped."""
    return tsv.read_clickstream_tsv(spark, converted_lines(spark, data_dir).select("line"), on_bad="drop")


def write_clickstream_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log rows with a good time written as tab-separated text, read back."""
    clicks = transforms.with_event_time(click_log(spark, data_dir), on_bad="drop")
    dst = work_path(spark, "write_clickstream_tsv")
    tsv.write_clickstream_tsv(clicks, dst)
    return spark.read.text(dst).withColumnRenamed("value", "line")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top active users report written as text and read back in file order."""
    top = reports.top_active_users(click_log(spark, data_dir), n=10)
    dst = work_path(spark, "write_report")
    write_report_folder(reports.report_lines(top, "username", "event_count"), dst)
    return read_report(spark, dst)


# Conversion.


def convert_json_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export converted to tab-separated lines, bad lines dropped."""
    dst = work_path(spark, "convert_json_to_tsv")
    convert.convert_json_to_tsv(spark, export_lines(spark, data_dir).select("line"), dst, on_bad="drop")
    return spark.read.text(dst).withColumnRenamed("value", "line")


def convert_json_to_tsv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export converted with ``on_bad="fail"``: stops with an error at a bad line."""
    dst = work_path(spark, "convert_json_to_tsv_strict")
    convert.convert_json_to_tsv(spark, export_lines(spark, data_dir).select("line_id", "line"), dst, on_bad="fail")
    return spark.read.text(dst).withColumnRenamed("value", "line")


def tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export converted, written, and read back by position as typed events."""
    dst = work_path(spark, "tsv_round_trip")
    return convert.tsv_round_trip(spark, export_lines(spark, data_dir).select("line"), dst, on_bad="drop")


def incremental_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export file converted once by an incremental run, per source file."""
    out = work_path(spark, "incremental_convert")
    convert.incremental_convert(spark, export_lines(spark, data_dir), out, on_bad="drop")
    return convert.read_incremental_output(spark, out)


def load_clicks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed clicks table loaded from every export file."""
    table = work_path(spark, "load_clicks_table")
    convert.load_clicks_table(spark, export_lines(spark, data_dir), table, on_bad="drop")
    return convert.read_clicks_table(spark, table)


def erase_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks table after learners whose names begin with 5c were erased and every export file was loaded again."""
    lines = export_lines(spark, data_dir)
    table, text, new_table, new_text = (work_path(spark, name) for name in ("clicks", "text", "erased_clicks", "erased_text"))
    convert.load_clicks_table(spark, lines, table, on_bad="drop")
    convert.incremental_convert(spark, lines, text, on_bad="drop")
    learners = convert.read_clicks_table(spark, table).where(F.col("username").startswith("5c")).select("username")
    erasure.erase_from_clicks_table(spark, learners, table, new_table)
    erasure.erase_from_converted(spark, learners, text, new_text, convert.DONE_FILES_DIR)
    convert.load_clicks_table(spark, lines, new_table, on_bad="drop")
    return convert.read_clicks_table(spark, new_table)


# Text reports over converted lines.


def _single_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    clicks = tsv.parse_tsv(converted_lines(spark, data_dir).select("line"), on_bad="drop")
    dst = work_path(spark, f"{name}_report")
    write_report_folder(reports.report_tables(clicks)[name], dst)
    return read_report(spark, dst)


def active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top active users report from converted lines, written and read back."""
    return _single_report(spark, data_dir, "active_users")


def top_videos_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos report from converted lines, written and read back."""
    return _single_report(spark, data_dir, "top_videos")


def browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used engine report from converted lines, written and read back."""
    return _single_report(spark, data_dir, "browser")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most preferred language report from converted lines, written and read back."""
    return _single_report(spark, data_dir, "language")


def _read_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The report folders, which are named for their reports, read back together."""
    return read_reports(spark, [paths[name] for name in reports.REPORTS])


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports from one pass over the converted lines."""
    out = work_path(spark, "all_reports")
    paths = convert.all_reports(spark, converted_lines(spark, data_dir).select("line"), out)
    return _read_reports(spark, paths)


def export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export converted, kept, and the four reports written from the converted text."""
    out = work_path(spark, "export_to_reports")
    paths = convert.export_to_reports(spark, export_lines(spark, data_dir).select("line"), out)
    return _read_reports(spark, paths)


# Input quality.


def quarantine_bad_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad export line with its reason, written to a table of its own; the good lines are converted."""
    lines = export_lines(spark, data_dir)
    quarantined = materialize(quality.quarantine_bad_json_lines(lines), "quarantined_json")
    convert.convert_json_to_tsv(spark, lines, work_path(spark, "converted"), on_bad="drop")
    return quarantined


def quarantine_bad_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted lines without exactly eleven fields, with their field count, written to a table of their own."""
    return materialize(quality.quarantine_bad_tsv_lines(converted_lines(spark, data_dir)), "quarantined_tsv")


def repair_converted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted events, broken ones restored, also written as text that the reports can read."""
    return repair.write_repaired_lines(spark, converted_lines(spark, data_dir), work_path(spark, "repaired"))


def export_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines by outcome."""
    return quality.export_quality_summary(export_lines(spark, data_dir))


def converted_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted file: lines by number of fields."""
    return quality.converted_quality_summary(converted_lines(spark, data_dir))


# Approximate counts.


def approx_video_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers of every video page."""
    return approx.approx_video_viewers(click_log(spark, data_dir))


def approx_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten videos with the most distinct viewers, by estimate."""
    return approx.approx_top_videos(click_log(spark, data_dir), n=10)


def approx_browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (user, agent) pairs per engine."""
    return approx.approx_browser_usage(click_log(spark, data_dir))


def approx_top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least a thousandth of all events, with estimated counts."""
    return approx.approx_top_active_users(click_log(spark, data_dir), share=0.001)


# Streams. Each job streams one table of the folder through a fresh checkpoint
# until all of it has been read, then returns the published result.


def _stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream the table ``name`` of ``data_dir``.

    A table stored as a single Parquet file is streamed from its folder with a
    file-name filter; a table stored as a folder of parts is streamed as is.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_file(spark, path):
        return data_dir, f"{name}.parquet"
    return path, None


def _clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = _stream_source(spark, data_dir, "click_log")
    return click_stream(spark, folder, glob)


def _export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = _stream_source(spark, data_dir, "export_lines")
    return export_line_stream(spark, folder, glob)


def _published(spark: SparkSession, out: str, read, schema) -> DataFrame:
    """What a stream published in ``out``, or no rows when it never published a batch."""
    return read() if path_exists(spark, out) else spark.createDataFrame([], schema)


def _run_totals(spark: SparkSession, name: str, total: running.RunningTotal, rank=None) -> DataFrame:
    """The totals of the whole stream, or with ``rank`` the ranking published after its last batch."""
    out, checkpoint = work_path(spark, name), work_path(spark, f"{name}-checkpoint")
    publish.start_totals(total, out, checkpoint, rank).awaitTermination()
    none = total.added(spark.createDataFrame([], total.rows.schema))
    if rank:
        return _published(spark, out, lambda: publish.read_ranking(spark, out), rank(none).schema)
    return _published(spark, out, lambda: publish.read_totals(spark, out), none.schema)


def _as_double_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", F.col("score").cast("double"))


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running event count per user over the click stream."""
    return _run_totals(spark, "stream_user_activity", running.running_user_activity(_clicks_stream(spark, data_dir)))


def stream_video_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct viewers per video over the click stream."""
    return _run_totals(spark, "stream_video_viewers", running.running_video_viewers(_clicks_stream(spark, data_dir)))


def stream_browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct (user, agent) pairs per engine over the click stream."""
    return _run_totals(spark, "stream_browser_usage", running.running_browser_usage(_clicks_stream(spark, data_dir)))


def stream_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total preference weight per language over the click stream."""
    sums = running.running_language_score_sums(_clicks_stream(spark, data_dir))
    return _as_double_score(_run_totals(spark, "stream_language_scores", sums))


def stream_top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top active users (n = 10, ties kept), republished after every batch."""

    def rank(counts: DataFrame) -> DataFrame:
        return reports.top_n_with_ties(counts, "event_count", 10).select("username", "event_count", "rank")

    return _run_totals(spark, "stream_top_active_users", running.running_user_activity(_clicks_stream(spark, data_dir)), rank)


def stream_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos by distinct viewers (n = 10, ties kept), republished after every batch."""

    def rank(viewers: DataFrame) -> DataFrame:
        return reports.top_n_with_ties(viewers, "viewer_count", 10).select("page_url", "viewer_count", "rank")

    return _run_totals(spark, "stream_top_videos", running.running_video_viewers(_clicks_stream(spark, data_dir)), rank)


def stream_most_used_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used engine, republished after every batch."""

    def rank(usage: DataFrame) -> DataFrame:
        return ranking.top_one(usage, "engine", "pair_count").select("engine", "pair_count")

    return _run_totals(spark, "stream_most_used_browser", running.running_browser_usage(_clicks_stream(spark, data_dir)), rank)


def stream_most_used_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most preferred language, republished after every batch."""

    def rank(sums: DataFrame) -> DataFrame:
        return _as_double_score(ranking.top_one(sums, "lang", "score").select("lang", "score"))

    return _run_totals(spark, "stream_most_used_language", running.running_language_score_sums(_clicks_stream(spark, data_dir)), rank)


def stream_convert_json_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export converted as a stream, bad lines dropped; the committed text read back."""
    out, checkpoint = work_path(spark, "stream_convert_json_to_tsv"), work_path(spark, "stream_convert-checkpoint")
    stream_lines.start_convert(_export_stream(spark, data_dir), out, checkpoint).awaitTermination()
    return spark.read.text(out).withColumnRenamed("value", "line")


def stream_quarantine_bad_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad export lines with reasons, quarantined as a stream."""
    out, checkpoint = work_path(spark, "stream_quarantine"), work_path(spark, "stream_quarantine-checkpoint")
    lines = _export_stream(spark, data_dir)
    stream_lines.start_quarantine(lines, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).select("line_id", "source_file", "line", "reason")


def stream_load_clicks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed clicks table upserted by line id from the export stream."""
    table, checkpoint = work_path(spark, "stream_load_clicks_table"), work_path(spark, "stream_load-checkpoint")
    stream_lines.start_load_clicks(_export_stream(spark, data_dir), table, checkpoint).awaitTermination()
    return stream_lines.read_clicks_table(spark, table)


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four text reports (n = 10), republished together after every batch."""
    out, checkpoint = work_path(spark, "stream_reports"), work_path(spark, "stream_reports-checkpoint")
    live_reports.start_reports(_clicks_stream(spark, data_dir), out, checkpoint).awaitTermination()
    return live_reports.read_current_reports(spark, out)


def stream_learner_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's visits to the course, updated with each batch of export lines."""
    out, checkpoint = work_path(spark, "stream_learner_visits"), work_path(spark, "stream_learner_visits-checkpoint")
    visits.start_visits(_export_stream(spark, data_dir), out, checkpoint).awaitTermination()
    schema = "username string, visit_start timestamp, visit_end timestamp, event_count bigint"
    return _published(spark, out, lambda: visits.read_visits(spark, out), schema)
