"""Shards, running totals and the mix of sources."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from documents import no_documents, odd_documents
from pyspark.sql import functions as F

from clicktrail.llm import mixing, sharding
from clicktrail.llm.running_totals import with_running_total


def one_jump_hash(key: int, shards: int) -> int:
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_of_many_keys_equals_that_of_each():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    for shards in (1, 2, 8, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [one_jump_hash(int(k), shards) for k in keys]


def test_shards_are_even_and_growth_moves_rows_only_to_the_new_one(spark):
    rows = sharding.assign_shards(spark.range(8000).withColumnRenamed("id", "key"), "key", 8).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 8)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and 850 < len(s) < 1150 for s in slots.values())
    assert 700 < sum(row["grown_shard"] == 8 for row in rows) < 1080


def test_shards_of_odd_rows(spark):
    result = sharding.assign_shards(odd_documents(spark), "doc_id", 3)
    assert result.columns == ["doc_id", "text", "source", "score", "row", "shard", "grown_shard", "slot"]
    rows = result.collect()
    assert len(rows) == 10
    assert len({row["shard"] for row in rows if row["doc_id"] == 1}) == 1
    assert len({row["shard"] for row in rows if row["doc_id"] is None}) == 1
    assert sharding.assign_shards(no_documents(spark), "doc_id", 3).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), 0)


def test_slots_follow_a_given_order(spark):
    df = spark.range(5000).select(F.col("id").alias("key"), F.when(F.col("id") > 0, 9000 - F.col("id")).alias("place"))
    shards = defaultdict(list)
    for row in sharding.assign_shards(df, "key", 3, "place").collect():
        shards[row["shard"]].append((row["slot"], -1 if row["place"] is None else row["place"]))
    assert len(shards) == 3 and sum(map(len, shards.values())) == 5000
    for rows in shards.values():
        slots, places = zip(*sorted(rows), strict=True)
        assert list(slots) == list(range(len(rows))) and list(places) == sorted(places)


def test_running_total_covers_each_group_once(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("v"))
    groups = defaultdict(list)
    for row in with_running_total(df, F.col("g"), "id", F.col("v"), "before").collect():
        groups[row["g"]].append((row["before"], row["v"]))
    assert set(groups) == {None, 1, 2}
    for rows in groups.values():
        total = 0
        for before, value in sorted(rows):
            assert before == total or value == 0
            total += value


def flat(spark, weights):
    return spark.createDataFrame(
        [(s, [{"at": 0.0, "weight": a}, {"at": 1.0, "weight": b}]) for s, (a, b) in weights.items()],
        "source string, knots array<struct<at:double,weight:double>>",
    )


def shared_out(sizes, weights, volume, repeats):
    """Reshare what is above a source's limit until nothing is."""
    capped: set = set()
    while True:
        rest = volume * sum(sizes.values()) - sum(repeats * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: repeats * sizes[s] if s in capped else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in capped and targets[s] > repeats * sizes[s]}
        if not above:
            return targets
        capped |= above


def test_mix_meets_its_targets_and_follows_its_schedules(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").when(F.col("id") % 20 < 10, "c").alias("source"),
        (F.col("id") % 50).alias("size"),
    )
    curves = {"a": (3.0, 1.0), "b": (0.0, 4.0), "c": (1.0, 1.0), None: (6.0, 6.0)}
    rows = mixing.mix_sources(docs, flat(spark, curves)).collect()
    assert len(rows) == 6000
    sizes, taken, times = defaultdict(int), defaultdict(int), defaultdict(list)
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        times[row["source"]] += row["positions"]
        assert 0 <= row["taken"] <= 2 * row["size"] and all(0 <= t <= 1 for t in row["positions"])
    want = shared_out(sizes, {s: (a + b) / 2 for s, (a, b) in curves.items()}, 1.5, 2)
    for row in rows:
        assert row["target"] == pytest.approx(want[row["source"]]) and row["source_size"] == sizes[row["source"]]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    # Half of the run holds 5/8 of the area under 3 to 1, and 1/4 of that under 0 to 4.
    for source, share in (("a", 0.625), ("b", 0.25), ("c", 0.5)):
        assert np.mean(np.array(times[source]) < 0.5) == pytest.approx(share, abs=0.05)
    ordered = [r["position"] for r in mixing.in_training_order(mixing.mix_sources(docs, flat(spark, curves))).collect()]
    assert ordered == sorted(ordered) and len(ordered) == sum(map(len, times.values()))


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark).withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(docs, flat(spark, {"a": (1.0, 1.0), None: (1.0, 1.0)})).collect()
    assert len(rows) == 10
    assert all(row["taken"] == 0 and row["positions"] == [] for row in rows if row["source"] in ("b", "c"))
    assert mixing.mix_sources(docs.limit(0), flat(spark, {"a": (1.0, 1.0)})).count() == 0


def test_words_are_runs_of_anything_but_ascii_white_space(spark):
    df = spark.createDataFrame([("a  b\tc\x0bd",), (" ",), ("",), (None,)], "text string")
    assert [row[0] for row in df.select(mixing.word_count(F.col("text"))).collect()] == [4, 1, 0, 0]
