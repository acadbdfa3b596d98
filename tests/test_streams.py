"""Streams fed file by file, stopped and restarted, and replayed after a failure."""

from __future__ import annotations

import glob
import os

import pytest

from compare import diff, duck, duck_rows, spark_rows

from clicktrail import jobs
from clicktrail.operators import aggregates
from clicktrail.plans import reports
from clicktrail.streaming import live_reports, publish, running, visits
from clicktrail.streaming.sources import click_stream, export_line_stream


def _split_table(spark, src: str, dst: str, parts: int, order: str) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files in ``order``, one folder each, and return them."""
    df = spark.read.parquet(src)
    folders = []
    ordered = df.orderBy(order) if order else df
    for i, piece in enumerate(ordered.randomSplit([1.0] * parts, seed=7)):
        folder = f"{dst}/part{i:02d}"
        piece.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed(folders: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` prepared files into the landing folder (hard links, no copies)."""
    os.makedirs(landing, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for f in glob.glob(f"{folder}/part-*.parquet"):
            target = f"{landing}/{i:02d}-{os.path.basename(f)}"
            if not os.path.exists(target):
                os.link(f, target)


def _undo_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the query died before committing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture()
def click_parts(spark, data_root, tmp_dir):
    return _split_table(spark, f"{data_root}/odd/click_log.parquet", f"{tmp_dir}/prepared", 5, None)


@pytest.mark.parametrize(
    "total, merge_every, sql",
    [
        (running.running_user_activity, 2, aggregates.USER_ACTIVITY_SQL),
        (running.running_video_viewers, 2, aggregates.VIDEO_VIEWERS_SQL),
        (running.running_video_viewers, 20, aggregates.VIDEO_VIEWERS_SQL),
        (running.running_browser_usage, 1, aggregates.BROWSER_USAGE_SQL),
    ],
)
def test_totals_survive_stops_replays_and_merges(
    spark, data_root, tmp_dir, monkeypatch, click_parts, total, merge_every, sql
):
    monkeypatch.setattr(publish, "MERGE_EVERY", merge_every)
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def run():
        stream = click_stream(spark, landing, max_files_per_trigger=1)
        publish.start_totals(total(stream), out, ck).awaitTermination()

    _feed(click_parts, landing, 2)
    run()
    _undo_last_commit(ck)
    _feed(click_parts, landing, 4)
    run()
    _feed(click_parts, landing, 5)
    run()
    assert len(glob.glob(f"{out}/changes/batch_id=*")) == 5
    assert len(glob.glob(f"{out}/merged/first_batch=*/batch_id=*")) == 5 // merge_every
    got = spark_rows(publish.read_totals(spark, out))
    want = duck_rows(duck(f"{data_root}/odd"), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("merge_every", [[3], [2, 3]])
def test_rows_are_rewritten_few_times(spark, tmp_dir, monkeypatch, merge_every):
    """Merges of merges hold every batch once, also when their interval is changed on the way."""
    out, batches = f"{tmp_dir}/out", 20
    for batch_id in range(batches):
        monkeypatch.setattr(publish, "MERGE_EVERY", merge_every[batch_id * len(merge_every) // batches])
        added = spark.range(1).selectExpr(f"'b{batch_id}' AS name", "1L AS n").union(spark.range(1).selectExpr("'all'", "1L"))
        publish.add_batch(added.coalesce(1), batch_id, out, publish._summed)
    assert {r["name"]: r["n"] for r in publish.read_totals(spark, out).collect()} == {"all": batches} | {f"b{i}": 1 for i in range(batches)}
    parts = publish.current_parts(spark, out)
    assert [i for p in parts for i in range(p.first, p.last + 1)] == list(range(batches)) and len(parts) <= 6
    if merge_every == [3]:
        # Batches 0-8 and 9-17 were merged from merges; the last two wait.
        assert [(p.first, p.last) for p in parts] == [(0, 8), (9, 17), (18, 18), (19, 19)]


def test_language_scores_stream(spark, data_root, tmp_dir, click_parts):
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    for upto in (3, 5):
        _feed(click_parts, landing, upto)
        stream = click_stream(spark, landing, max_files_per_trigger=2)
        publish.start_totals(running.running_language_score_sums(stream), out, ck).awaitTermination()
    got = spark_rows(jobs._as_double_score(publish.read_totals(spark, out)))
    want = duck_rows(duck(f"{data_root}/odd"), aggregates.LANGUAGE_SCORES_SQL)
    assert got == want, diff(got, want)


def test_top_list_is_published_after_every_batch(spark, data_root, tmp_dir, click_parts):
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def rank(viewers):
        return reports.top_n_with_ties(viewers, "viewer_count", 10).select("page_url", "viewer_count", "rank")

    for upto in (1, 3, 5):
        _feed(click_parts, landing, upto)
        stream = click_stream(spark, landing, max_files_per_trigger=1)
        publish.start_totals(running.running_video_viewers(stream), out, ck, rank).awaitTermination()
        if upto == 3:
            _undo_last_commit(ck)
    got = spark_rows(publish.read_ranking(spark, out))
    want = duck_rows(duck(f"{data_root}/odd"), reports.TOP_VIDEOS_SQL)
    assert got == want, diff(got, want)


def test_reports_are_replaced_together(spark, data_root, tmp_dir, monkeypatch, click_parts):
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    assert live_reports.read_current_reports(spark, out).count() == 0
    seen, write = [], live_reports.write_report

    def write_and_look(lines, path, mode):
        """While reports are being written, a reader still finds four complete ones of one earlier batch."""
        write(lines, path, mode)
        folders = live_reports.current_folders(spark, out)
        assert all(os.path.exists(f"{folder}/_SUCCESS") for folder in folders.values())
        seen.append({os.path.dirname(folder) for folder in folders.values()})

    monkeypatch.setattr(live_reports, "write_report", write_and_look)
    monkeypatch.setattr(publish, "MERGE_EVERY", 2)
    for upto in (1, 3, 5):
        _feed(click_parts, landing, upto)
        stream = click_stream(spark, landing, max_files_per_trigger=1)
        live_reports.start_reports(stream, out, ck).awaitTermination()
        if upto == 3:
            _undo_last_commit(ck)
    assert len(seen) == 4 * 5 and all(len(batches) == (i >= 4) for i, batches in enumerate(seen))
    got = spark_rows(live_reports.read_current_reports(spark, out))
    want = duck_rows(duck(f"{data_root}/odd"), reports.STREAM_REPORTS_SQL)
    assert got == want, diff(got, want)


@pytest.fixture()
def export_parts(spark, data_root, tmp_dir):
    return _split_table(spark, f"{data_root}/odd/export_lines.parquet", f"{tmp_dir}/prepared", 4, "line_id")


@pytest.mark.parametrize("merge_every", [2, 20])
def test_late_events_lengthen_and_join_visits(spark, data_root, tmp_dir, monkeypatch, merge_every):
    monkeypatch.setattr(publish, "MERGE_EVERY", merge_every)
    # Dealt at random, so most events come after later ones.
    parts = _split_table(spark, f"{data_root}/odd/export_lines.parquet", f"{tmp_dir}/prepared", 5, None)
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    counts = []
    for upto in (2, 4, 5):
        _feed(parts, landing, upto)
        lines = export_line_stream(spark, landing, max_files_per_trigger=1)
        visits.start_visits(lines, out, ck).awaitTermination()
        counts.append(visits.read_visits(spark, out).count())
        if upto == 4:
            _undo_last_commit(ck)
    got = spark_rows(visits.read_visits(spark, out).select("username", "visit_start", "visit_end", "event_count"))
    want = duck_rows(duck(f"{data_root}/odd"), visits.STREAM_LEARNER_VISITS_SQL)
    assert got == want, diff(got, want)


def test_streams_run_on_the_rocksdb_state_store(spark, data_root):
    conf = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(conf, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        got = spark_rows(jobs.stream_video_viewers(spark, f"{data_root}/odd"))
    finally:
        spark.conf.unset(conf)
    want = duck_rows(duck(f"{data_root}/odd"), aggregates.VIDEO_VIEWERS_SQL)
    assert got == want, diff(got, want)


def test_repeated_pairs_are_combined_before_the_shuffle(spark, data_root, tmp_dir):
    stream = click_stream(spark, f"{data_root}/odd", "click_log.parquet")
    pairs = running.running_video_viewers(stream).rows
    query = pairs.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{tmp_dir}/ck")
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    below = plan[plan.index("Exchange hashpartitioning"):]
    assert "partial_min" in below, plan
