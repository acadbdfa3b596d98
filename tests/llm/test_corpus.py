"""Operators that compare all documents, and the pipeline."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from documents import no_documents, odd_documents, prose
from pyspark.sql import functions as F

from clicktrail.llm import near_duplicates, repeated_passages
from clicktrail.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (7, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    parts = Counter(row["component"] for row in rows)
    assert len(rows) == 201 + 100 + 1 and sorted(parts.values()) == [1, 100, 201]
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_classes(texts):
    """Links and classes by comparing every two texts."""
    hashes = near_duplicates.WordHashes()
    sets = {k: set(near_duplicates.shingles_of((t or "").encode(), hashes).tolist()) for k, t in texts}
    links, named = {k: set() for k in sets}, {}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a].add(b)
    for start in sorted(sets):
        queue = [start]
        while queue:
            place = queue.pop()
            if place not in named:
                named[place] = start
                queue += links[place]
    return {k: (named[k], len(links[k])) for k in sets}


@pytest.mark.parametrize("small", [False, True])
def test_near_duplicates_match_a_comparison_of_all_pairs(spark, monkeypatch, small):
    if small:
        # Forces further splits, leaders and pairs of blocks on few rows.
        monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 8)
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
        monkeypatch.setattr(near_duplicates, "MANY_SETS", 20)
    draw, texts = random.Random(4), []
    for group in range(25):
        words = prose(group, 150).split()
        for _ in range(draw.choice((1, 2, 3, 40))):
            copy = list(words)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", "", "two words", "Two  words!", "two other"]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == plain_classes(list(enumerate(texts)))


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates.near_duplicates(odd_documents(spark)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in rows if r["doc_id"]) == [
        (1, 1, 2), (1, 1, 2), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 1, 2), (7, 7, 0)
    ]
    unnamed = sorted((r["class_id"] or 0, r["n_links"]) for r in rows if r["doc_id"] is None)
    assert len(unnamed) == 2 and unnamed[0] == (0, 0) and unnamed[1][0] >= 1 << 62 and unnamed[1][1] == 0


def test_rows_without_a_key_are_compared_as_well(spark):
    texts = {None: prose(1, 200), 4: prose(1, 200) + " end", 5: prose(2, 200)}
    rows = [*texts.items(), (None, texts[None]), (None, prose(3, 90)), (None, prose(3, 90) + " end")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, min(r["class_id"], 6), r["n_links"]) for r in found) == [
        (0, 4, 2), (0, 4, 2), (0, 6, 1), (0, 6, 1), (4, 4, 2), (5, 5, 0)
    ]
    assert near_duplicates.near_duplicates(no_documents(spark)).count() == 0


def plain_removal(texts):
    size = repeated_passages.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone.update(range(i, i + size))
        out.append((bytes(b for i, b in enumerate(t) if i not in gone), sum(i in gone and i - 1 not in gone for i in range(len(t)))))
    return out


@pytest.mark.parametrize("bucket_runs", [20_000, 2])
def test_repeated_passages_match_a_plain_count(spark, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", bucket_runs)
    draw = random.Random(8)
    passages = [prose(1000 + i, draw.choice((30, 35, 60, 200))) for i in range(6)]
    texts = ["a" * 199, "a" * 200, "b" * 201, "ab" * 300, "abcdefg " * 60, prose(50, 70) + " | " + prose(50, 70), "é" * 150, prose(51, 90), prose(51, 90), "", None]
    for seed in range(80):
        passage = draw.choice(passages)
        start = draw.randrange(60)
        texts.append(prose(seed, draw.randrange(60)) + passage[start : len(passage) - draw.randrange(60)] + prose(seed + 300, draw.randrange(60)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(repeated_passages.remove_repeated_passages(df).collect())
    got = [(bytes(r["kept"]), len(r["removed"])) for r in rows]
    assert got == plain_removal([(t or "").encode() for t in texts])


def test_repeated_passages_of_odd_rows(spark):
    rows = repeated_passages.remove_repeated_passages(odd_documents(spark)).collect()
    assert len(rows) == 10
    assert all(not r["kept"] for r in rows if r["doc_id"] in (1, 6))
    assert repeated_passages.remove_repeated_passages(no_documents(spark)).count() == 0


def test_pipeline_stages_keep_the_columns_and_the_clean_documents(spark, data_root):
    data_dir = f"{data_root}/odd"
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "grown_shard", "slot"]
    assert result.select("doc_id").distinct().count() > 600


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root):
    for docs in (odd_documents(spark), no_documents(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{data_root}/sf0.001")
            assert docs.columns == no_documents(spark).columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/sf0.001").count() <= 16


@pytest.mark.parametrize("stored", [True, False])
def test_slots_follow_the_training_order(spark, tmp_dir, stored):
    docs = spark.range(4000).select((F.col("id") % 3000).alias("doc_id"), F.col("id").alias("place"))
    docs = docs.repartition(5).orderBy("place")
    if stored:
        docs.write.parquet(f"{tmp_dir}/docs")
        docs = spark.read.parquet(f"{tmp_dir}/docs")
    result = dict(corpus_pipeline.STAGES)["sharding"](spark, docs, "")
    assert result.columns == ["doc_id", "place", "shard", "grown_shard", "slot"]
    rows = sorted((r["shard"], r["slot"], r["place"]) for r in result.collect())
    assert len(rows) == 4000 and rows == sorted(rows, key=lambda r: (r[0], r[2]))
