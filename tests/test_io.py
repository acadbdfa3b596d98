"""Readers, writers and conversion on small made-up lines, including bad ones."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from rows import click, clicks

from clicktrail.functions.times import parse_date_text, seconds_to_date_text
from clicktrail.operators import transforms
from clicktrail.plans import reports
from clicktrail.sources.reports import read_report, write_report

# Export lines made up for the tests; the second one is the documented example.
GOOD_LINE = (
    '{"key":"user.video.lecture.action","value":"{\\"type\\":\\"play\\"}","username":"ann",'
    '"timestamp":"1362096000","page_url":"/lecture/1","client":"web","session":"s1",'
    '"language":"en-US,en;q=0.8","user_ip":"192.0.2.1","user_agent":"curl/7.29.0","extra":1}'
)
GOOD_TSV = (
    'user.video.lecture.action\t{"type":"play"}\tann\tFri Mar 01 00:00:00 UTC 2013\t/lecture/1\tweb\ts1\t'
    "en-US,en;q=0.8\tnull\t192.0.2.1\tcurl/7.29.0"
)


def lines_df(spark, lines):
    rows = [(i, f"f{i % 2}", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


@pytest.mark.parametrize(
    "text, want",
    [
        ("Fri Mar 01 07:02:48 UTC 2013", dt.datetime(2013, 3, 1, 7, 2, 48)),
        ("Fri Mar 01 07:02:48 GMT 2013", dt.datetime(2013, 3, 1, 7, 2, 48)),
        ("Thu Feb 28 23:02:48 PST 2013", dt.datetime(2013, 3, 1, 7, 2, 48)),
        ("Sun Mar 10 03:00:00 PDT 2013", dt.datetime(2013, 3, 10, 10, 0, 0)),
        ("Sat Feb 30 01:00:00 UTC 2013", None),
        ("Fri Mar 01 07:02:60 UTC 2013", None),
        ("Fri Mar 01 07:02:48 IST 2013", None),
        ("1362096000", None),
        (None, None),
    ],
)
def test_date_text_parsing(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_date_text(F.col("t"))).first()[0]
    assert got == want


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        text = spark.range(1).select(seconds_to_date_text(F.lit(1362096000))).first()[0]
        parsed = spark.range(1).select(
            F.unix_seconds(parse_date_text(F.lit("Fri Mar 01 00:00:00 UTC 2013")))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "Fri Mar 01 00:00:00 UTC 2013"
    assert parsed == 1362096000


def test_bad_event_times_fail_or_drop(spark):
    rows = [click(timestamp=t) for t in ["1362096000", None, "", "1.5", "-1", "1362096000000", " 7 "]]
    kept = transforms.with_event_time(clicks(spark, rows), on_bad="drop").collect()
    assert sorted(r["timestamp"] for r in kept) == [dt.datetime(1970, 1, 1, 0, 0, 7), dt.datetime(2013, 3, 1)]
    with pytest.raises(Exception, match="bad event time"):
        transforms.with_event_time(clicks(spark, rows), on_bad="fail").collect()


def test_report_reads_back_in_rank_order_across_files(spark, tmp_dir):
    rows = [click(username=f"user{i:03d}") for i in range(300) for _ in range(i % 5 + 1)]
    df = clicks(spark, rows).repartition(7)
    top = reports.top_active_users(df, n=3)
    dst = f"{tmp_dir}/report"
    # Keep the sort's partitions apart so the report spans several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_report(reports.report_lines(top, "username", "event_count"), dst)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{dst}/part-*")) > 1
    got = [(r.line_no, r.line) for r in read_report(spark, dst).orderBy("line_no").collect()]
    expected = sorted(((-(i % 5 + 1), f"user{i:03d}") for i in range(300) if i % 5 + 1 >= 3))
    assert got == [(n + 1, f"{name}-->{-count}") for n, (count, name) in enumerate(expected)]


def test_empty_input_writes_an_empty_report(spark, tmp_dir):
    dst = f"{tmp_dir}/empty"
    write_report(reports.report_lines(reports.top_active_users(clicks(spark, [])), "username", "event_count"), dst)
    assert os.path.exists(f"{dst}/_SUCCESS")
    assert read_report(spark, dst).count() == 0


def test_report_read_back_when_files_are_split(spark, tmp_dir):
    rows = [click(username=f"user{i:05d}") for i in range(3000)]
    top = reports.top_active_users(clicks(spark, rows), n=1)
    dst = f"{tmp_dir}/report"
    write_report(reports.report_lines(top, "username", "event_count"), dst)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        back = read_report(spark, dst)
        assert spark.read.text(dst).rdd.getNumPartitions() > 5
        got = [(r.line_no, r.line) for r in back.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i + 1, f"user{i:05d}-->1") for i in range(3000)]


def test_report_line_numbers_do_not_depend_on_how_files_are_packed(spark, tmp_dir):
    rows = [click(username=f"user{i:05d}") for i in range(500)]
    dst = f"{tmp_dir}/report"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_report(reports.report_lines(reports.top_active_users(clicks(spark, rows), n=1), "username", "event_count"), dst)
        back = read_report(spark, dst)
        # Every file is now a task of its own.
        spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
        got = [(r.line_no, r.line) for r in back.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i + 1, f"user{i:05d}-->1") for i in range(500)]
