"""One ready-to-run query per corpus operator, over a folder of Parquet tables.

Every function takes the session and the folder, and reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm import benchmark_search, license_scan, mixing, near_duplicates, quality, repeated_passages, secret_scan, sharding, token_counts, toxicity
from clicktrail.session import materialize

SHARDS = 8
# Source weights in the order of the sources' names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, kept_out: Column) -> DataFrame:
    """``key``, ``label`` and the other columns of the labelled documents that training may see."""
    known = labels.where(F.col(label).isNotNull() & ~kept_out).select("doc_id", F.col(label).alias("label"))
    return docs.join(known, "doc_id").select(
        F.col("doc_id").alias("key"), "label", *(c for c in docs.columns if c != "doc_id")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, kept_out = table(spark, data_dir, "documents").select("doc_id", "text"), held_out(4, 2)
    model = toxicity.train(labelled_documents(docs, table(spark, data_dir, "labels"), "toxic", kept_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", kept_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, kept_out = table(spark, data_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    # Joined with the labels as statistics: the texts stay where they are.
    judged = docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    model = quality.train(labelled_documents(judged, table(spark, data_dir, "labels"), "quality", kept_out))
    return quality.score_quality(docs, model).select("doc_id", kept_out.alias("held_out"), "score", "predicted")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per known form, and the place of each one."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    # "format", the learned kind, comes after the known kinds at equal starts; no learned span touches a known one.
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined_spans(F.col("known")), 256).alias("base_sha256"),
        joined_spans(F.array_sort(
            F.concat("known", "learned"),
            lambda a, b: F.when(a["start"] == b["start"], 0).when(a["start"] < b["start"], -1).otherwise(1),
        )).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pieces of every document, under the word vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A curriculum over all documents, 1.5 times their words long, sorted by training position.

    Odd-numbered sources fade out over the run and even-numbered ones fade in.
    """
    counted = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = materialize(counted, "sizes")
    mixed = mixing.mix_sources(docs, cycled_schedules(docs))
    return mixed.withColumn("position", F.try_element_at("positions", F.lit(1))).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def cycled_schedules(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in code-point order, null last."""
    names = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1)
    tilt = F.when(place % 2 == 0, 0.5).otherwise(-0.5)
    knots = F.array(*(
        F.struct(F.lit(at).alias("at"), (weight * (1 + sign * tilt)).alias("weight")) for at, sign in ((0.0, 1), (1.0, -1))
    ))
    return names.select("source", knots.alias("knots"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and whether that contaminates it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_search.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents that the key and the shard count alone decide."""
    text = F.col("text").cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document among those that share most five-word runs."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 200 bytes that occur again are removed."""
    parted = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"))
    return parted.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan.license_digests(license_scan.find_licenses(table(spark, data_dir, "documents")), "doc_id")
