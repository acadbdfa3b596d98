"""Reloaded files, file names, refused folders and limits of parameters; all lines are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.functions.languages import weight_value
from clicktrail.operators import approx
from clicktrail.plans import reports
from rows import golden

LINES = "line_id bigint, source_file string, received_at timestamp, line string"
GOOD = '{"username": "ann", "timestamp": "1362096000"}'


def lines(spark, *rows):
    return spark.createDataFrame([(i, name, None, line) for i, name, line in rows], LINES)


def test_no_report_is_written_if_one_folder_exists(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/reports/language")
    with pytest.raises(FileExistsError):
        reports.write_reports(golden(spark), f"{tmp_dir}/reports")
    assert os.listdir(f"{tmp_dir}/reports") == ["language"]


def test_weights_above_one_are_dropped_however_long(spark):
    texts = ["1", "1.000", "0.5", ".5", "1.", "1.0000000000000000000001", "2", "10", "0010", "01.0", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = [r.t for r in df.where(weight_value(F.col("t")).isNotNull()).collect()]
    assert kept == ["1", "1.000", "0.5", ".5", "1.", "01.0", "0"]


def test_a_sketch_too_small_for_its_share_is_refused(spark):
    with pytest.raises(ValueError, match="tracked items"):
        approx.approx_top_active_users(golden(spark), share=0.00006, tracked_items=20_000)


def test_a_table_of_many_files_streams_in_one_batch(spark, tmp_dir):
    golden(spark).repartition(12).write.parquet(f"{tmp_dir}/click_log.parquet")
    stream = jobs._clicks_stream(spark, tmp_dir)
    query = (
        stream.writeStream.format("noop").option("checkpointLocation", f"{tmp_dir}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
