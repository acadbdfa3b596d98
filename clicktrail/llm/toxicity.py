"""Toxicity of a text: a linear classifier over character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_LENGTHS = range(3, 8)
BUCKETS = 1 << 20
# Labelled rows used for training, about; and n-grams kept, at most.
TRAINING_ROWS = 20_000
FEATURES = 5_000
LEAST_ROWS_WITH_GRAM = 3
# N-grams less than e times as frequent with one label as with the other say little.
LEAST_RATIO = 1.0
# A toxic text that is missed counts as much as so many clean ones that are flagged.
MISS_COST = 4.0


def gram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the text's character n-grams, lower-cased, every word preceded by one blank."""
    codes = np.frombuffer(" ".join(("", *(text or "").lower().split(), "")).encode("utf-32-le"), np.uint32).astype(np.uint64)
    rolling, found = np.zeros(len(codes) + 1, np.uint64), []
    for length in range(1, GRAM_LENGTHS.stop):
        if length > len(codes):
            break
        rolling = rolling[: len(codes) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1 :] + np.uint64(1)
        if length in GRAM_LENGTHS:
            found.append((rolling * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44))
    return np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with each n-gram, by label, summed over the task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
            counts[label, np.unique(gram_buckets(text.as_py()))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(counts[0, part]), pa.array(counts[1, part])], ["gram", "clean", "toxic"]
        )


def fit_weights(rows: list[tuple[int, np.ndarray]], ratios: np.ndarray, penalty: float = 3e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratio-scaled features, by gradient steps of adapted length (Adam)."""
    labels = np.array([label for label, _ in rows], float)
    owner = np.repeat(np.arange(len(rows)), [len(grams) for _, grams in rows])
    gram = np.concatenate([np.zeros(0, np.int64), *(grams for _, grams in rows)]).astype(np.int64)
    scale = ratios[gram]
    cost = np.where(labels == 1, MISS_COST, 1.0)
    cost /= cost.sum()
    prior = (cost @ labels * len(rows) + 1) / (len(rows) + 2)
    # The intercept is the last weight.
    weights = np.append(np.zeros(len(ratios)), math.log(prior / (1 - prior)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        margin = np.bincount(owner, weights[gram] * scale, len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * cost
        slope = np.append(np.bincount(gram, error[owner] * scale, len(ratios)) + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1] * ratios, float(weights[-1])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> tuple[np.ndarray, float]:
    """Weight per n-gram bucket, and the intercept, from rows with ``key``, ``text`` and ``label`` (0 or 1).

    About ``rows`` of them are used, chosen by the key's hash. The n-grams'
    counts by label are summed by Spark. Their smoothed log-count ratios are the
    features' scale, as in Wang and Manning's NB-SVM (2012); the ``features``
    n-grams with the strongest evidence are kept. Only the kept n-grams of the
    chosen rows come to the driver, where the weights are fitted.
    """
    whole = labelled.where("label IN (0, 1)")
    kept_share = min(1.0, rows / max(whole.count(), 1))
    chosen = whole.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(kept_share * (1 << 20))).select("label", "text")
    sizes = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return np.zeros(BUCKETS, np.float32), -3.0 if clean or not toxic else 3.0
    counts = chosen.mapInArrow(_gram_counts, "gram int, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    strongest = (
        counts.where(F.col("toxic") + F.col("clean") >= LEAST_ROWS_WITH_GRAM)
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean"))).alias("evidence"))
        .where(F.abs("ratio") >= LEAST_RATIO)
        .orderBy(F.desc("evidence"), "gram").limit(features).collect()
    )
    place = np.full(BUCKETS, -1, np.int32)
    place[[row["gram"] for row in strongest]] = np.arange(len(strongest))
    shared = labelled.sparkSession.sparkContext.broadcast(place)

    @F.arrow_udf("binary")
    def kept_grams(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            places = shared.value[gram_buckets(text.as_py())]
            out.append(np.unique(places[places >= 0]).astype(np.int32).tobytes())
        return pa.array(out, pa.binary())

    examples = [
        (row["label"], np.frombuffer(row["grams"], np.int32))
        for row in chosen.select("label", kept_grams("text").alias("grams")).collect()
    ]
    fitted, intercept = fit_weights(examples, np.array([row["ratio"] for row in strongest]))
    weights = np.zeros(BUCKETS, np.float32)
    weights[[row["gram"] for row in strongest]] = fitted
    return weights, intercept


def score_toxicity(df: DataFrame, model: tuple[np.ndarray, float], text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Each text is scored whole, in the row's own task; each n-gram counts once.
    Null and empty texts get the score of a text without known n-grams.
    Existing columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        weights, intercept = shared.value
        margins = []
        for body in texts:
            grams = gram_buckets(body.as_py())
            margins.append(weights[np.unique(grams[weights[grams] != 0])].sum(dtype=float) + intercept)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))), pa.float64())

    return df.withColumn("score", scored(F.col(text))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
