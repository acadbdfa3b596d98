"""Text quality from document statistics: a random-feature kernel machine with calibrated scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import materialize

FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000

_KINDS = np.zeros((256, 8), np.float32)
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = (
        _byte < 128 and _char.isupper(), _byte < 128 and _char.islower(), _byte < 128 and _char.isdigit(),
        _char in " \t", _char in "\r\n", _char in ".,;:'\"()-?", _byte < 128 and _char in "!|#$%&*+/<=>@[\\]^_`{}~", _byte >= 128,
    )
N_STATISTICS = _KINDS.shape[1] + 7


def document_statistics(text: bytes | None) -> list[float]:
    """Shares of character kinds, and length, repetition and word-length figures of a whole text."""
    text = text or b""
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / max(len(text), 1)
    words = text.split()
    n, lengths = max(len(words), 1), np.fromiter(map(len, words), float, len(words))
    lines = text.splitlines()
    return [
        *kinds.tolist(),
        math.log1p(len(text)) / 4,
        math.log1p(len(words)) / 4,
        float(lengths.mean()) / 10 if words else 0.0,
        float(lengths.std()) / 10 if words else 0.0,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n**0.8,
        len(set(lines)) / max(len(lines), 1),
    ]


def statistics_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([document_statistics(t.as_py()) for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return statistics(text)


class QualityModel:
    """Ridge regression on random Fourier features, with an isotonic map from its output to a probability."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.centre, self.spread = centre, spread
        # Cosines of random projections: their inner products approximate a Gaussian kernel (Rahimi and Recht, 2007).
        self.directions = draw.normal(0, 1 / KERNEL_WIDTH, (len(centre), FEATURES - 1))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES - 1)
        self.weights = np.zeros(FEATURES)
        self.steps = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics.reshape(-1, len(self.centre)) - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * math.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.steps)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _normal_equations(examples: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Features' products with each other and with the label, summed in each task and then by Spark."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            if batch.num_rows:
                features = model.features(_matrix(batch, "statistics"))
                total += features.T @ np.hstack([features, batch["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = examples.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(FEATURES * (FEATURES + 1))
    total[cells["cell"]] = cells["value"]
    total = total.reshape(FEATURES, FEATURES + 1)
    return total[:, :-1], total[:, -1]


def isotonic(positions: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing rates nearest to the observed ones (pool adjacent violators), as points to interpolate."""
    pools: list[list[float]] = []
    for position, count, positive in zip(positions, counts, positives, strict=True):
        pools.append([position, position, count, positive])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, count, positive = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + count, pools[-1][3] + positive]
    edges = [edge for pool in pools for edge in pool[:2]]
    # Half a row of each label keeps every rate inside 0 and 1.
    rates = [(pool[3] + 0.5) / (pool[2] + 1) for pool in pools for _ in range(2)]
    return np.array(edges), np.maximum.accumulate(rates)


def train(labelled: DataFrame) -> QualityModel:
    """Fit on all rows with ``statistics`` (see ``statistics_of``) and ``label`` (0 or 1).

    The rows are computed once and kept; everything that reaches
    the driver is a sum of fixed size: the statistics' moments, the normal
    equations, and label counts in 1000 bins of the regression's output, from
    which the calibration is fitted. Without labelled rows every score is 0.5.
    """
    whole = labelled.where("label IN (0, 1)").select(F.col("label").cast("double").alias("label"), "statistics")
    examples = materialize(whole, "quality")
    moments = examples.select(
        F.count("label").alias("n"),
        *(F.avg(F.get("statistics", F.lit(i))).alias(f"mean{i}") for i in range(N_STATISTICS)),
        *(F.stddev_pop(F.get("statistics", F.lit(i))).alias(f"spread{i}") for i in range(N_STATISTICS)),
    ).first()
    if not moments["n"]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    centre, spread = (np.array([moments[f"{name}{i}"] for i in range(N_STATISTICS)]) for name in ("mean", "spread"))
    model = QualityModel(centre, np.maximum(spread, 1e-3))
    products, targets = _normal_equations(examples, model)
    model.weights = np.linalg.solve(products + RIDGE * moments["n"] / FEATURES * np.eye(FEATURES), targets)

    @F.arrow_udf("int")
    def bin_of(statistics: pa.Array) -> pa.Array:
        raw = model.raw(statistics.flatten().to_numpy(zero_copy_only=False))
        return pa.array((np.clip(raw, -0.5, 1.5) * BINS / 2).astype(np.int32), pa.int32())

    bins = examples.groupBy(bin_of("statistics").alias("bin")).agg(F.count("label").alias("n"), F.sum("label").alias("good")).orderBy("bin").toPandas()
    model.steps = isotonic((bins["bin"].to_numpy() + 0.5) * 2 / BINS, bins["n"].to_numpy(), bins["good"].to_numpy())
    return model


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``threshold`` on).

    Each text is scored whole, in the row's own task. Null and empty texts have
    the statistics of no characters and are scored like any other. Existing
    columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        statistics = np.array([document_statistics(t.as_py()) for t in texts.cast(pa.binary())], float)
        return pa.array(shared.value.score(statistics) if len(statistics) else [], pa.float64())

    # Not to be evaluated again for a filter on the score.
    rated = df.withColumn("score", scored.asNondeterministic()(F.col(text)))
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
