"""Dropout probabilities: how well they tell learners apart, and that nobody's own future enters them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.functions.times import epoch_seconds
from clicktrail.operators import dropout

CUTOFF = dt.datetime(2013, 3, 29, tzinfo=dt.timezone.utc)


def test_learners_who_left_have_higher_values(spark, data_root):
    rows = jobs.predict_dropout(spark, f"{data_root}/sf0.1").collect()
    left = [r["dropout_probability"] for r in rows if r["dropped_out"]]
    returned = [r["dropout_probability"] for r in rows if not r["dropped_out"]]
    assert len(rows) >= 1000 and all(0 <= p <= 1 for p in left + returned)
    pairs = sum((a > b) + (a == b) / 2 for a in left for b in returned) / (len(left) * len(returned))
    assert pairs >= 0.75
    assert abs(sum(left + returned) / len(rows) - len(left) / len(rows)) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_outcomes(spark, data_root, scale):
    timed = jobs.with_event_time(spark, f"{data_root}/{scale}").select("username", F.unix_seconds("timestamp").alias("second")).collect()
    want = {}
    for row in timed:
        before, after = want.get(row["username"], (0, 0))
        early = row["second"] < CUTOFF.timestamp()
        want[row["username"]] = (before + early, after + (not early))
    found = jobs.predict_dropout(spark, f"{data_root}/{scale}").collect()
    assert {r["username"]: (r["events_before"], r["dropped_out"]) for r in found} == {
        name: (before, not after) for name, (before, after) in want.items() if before
    }
    assert len(found) == len({r["username"] for r in found}) and all(0 <= r["dropout_probability"] <= 1 for r in found)


def test_own_future_does_not_count(spark, data_root):
    clicks = jobs.click_log(spark, f"{data_root}/sf0.01")
    before = {r["username"]: r for r in dropout.predict_dropout(clicks, CUTOFF).collect()}
    for name in (next(n for n, r in before.items() if n and r["dropped_out"] is gone) for gone in (True, False)):
        late = F.coalesce((F.col("username") == name) & (epoch_seconds(F.col("timestamp")) >= int(CUTOFF.timestamp())), F.lit(False))
        changed = clicks.where(~late)
        if before[name]["dropped_out"]:
            changed = clicks.unionByName(clicks.where(F.col("username") == name).limit(1).withColumn("timestamp", F.lit("1365000000")))
        after = {r["username"]: r for r in dropout.predict_dropout(changed, CUTOFF).collect()}
        assert after[name]["dropped_out"] is not before[name]["dropped_out"]
        assert after[name]["dropout_probability"] == before[name]["dropout_probability"]


def test_few_learners_and_one_outcome(spark):
    schema = "username string, timestamp string"
    assert dropout.predict_dropout(spark.createDataFrame([], schema), CUTOFF).count() == 0
    for rows in ([("a", "1362096000")], [(None, "1362096000"), ("b", "1362096000")], [("a", "1362096000"), ("a", "1370000000"), ("c", "bad")]):
        found = dropout.predict_dropout(spark.createDataFrame(rows, schema), CUTOFF).collect()
        assert found and all(0 <= r["dropout_probability"] <= 1 for r in found)
