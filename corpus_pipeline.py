"""From raw documents to sharded training data, one written stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import benchmark_search, mixing, near_duplicates, quality, queries, sharding
from clicktrail.operators import ranking
from clicktrail.session import materialize, work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labelled ones, does not reject."""
    labels = queries.table(spark, sf_dir, "labels")
    judged = docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    model = quality.train(queries.labelled_documents(judged, labels, "quality", F.lit(False)))
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.score_quality(whole, model).where("predicted = 1").select("document.*")


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with their places, from 1, in the order in which they are stored."""
    stored = docs if ranking.is_stored(docs) else materialize(docs, "ordered")
    return ranking.number_stored_rows(stored, name)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first stored document of every near-duplicate class; ids may be missing or shared."""
    placed = numbered(docs, "_place")
    classes = near_duplicates.near_duplicates(placed, key="_place")
    others = classes.where("class_id <> _place").select("_place")
    return placed.join(others, "_place", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    found = benchmark_search.find_benchmark_passages(whole, queries.table(spark, sf_dir, "benchmark"))
    return found.where("NOT contaminated").select("document.*")


def mix_in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and in the order, as the mix of their sources trains on them.

    The document at which a source's share ends is kept whole.
    """
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(whole, queries.cycled_schedules(docs)).select(
        "source", "doc_id", F.xxhash64("document").alias("content"), "document", "positions"
    )
    # Samples of the sort columns pass through the driver, so the document itself is none of them.
    return mixing.in_training_order(mixed, "source", "doc_id", "content").select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; the slots of a shard follow the order of ``docs``."""
    return sharding.assign_shards(numbered(docs, "_place"), "doc_id", queries.SHARDS, "_place").drop("_place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_in_training_order),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each is written to the shared folder and read again by the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
