"""Exact removal of long passages that occur more than once, anywhere in a corpus.

What a suffix array finds by sorting all positions is found here by bucket
refinement: positions share a bucket if their q-grams are equal, and a bucket
is refined by the buckets of later offsets until its members agree on the whole
length. Two things keep this small. Every string of the full length is filed
under the least q-gram hash inside it, so that neighbouring strings travel as
one run; and only runs whose bucket has other members are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.near_duplicates import by_group, mixed
from clicktrail.session import materialize

LENGTH = 200
GRAM = 64
GRAMS_INSIDE = LENGTH - GRAM + 1
# Runs of one bucket that are refined in one task; larger buckets are counted string by string.
BUCKET_RUNS = 20_000
# Bytes refined at once inside a task.
BYTES_AT_ONCE = 4_000_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class Hashes:
    """Hashes of any substrings of a text, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(1 << max(len(data), 1 << 16).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:count]) * self.down[:count])


def least_inside(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of ``width``."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def runs_of(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same bucket: bucket, first start, number, hash of all their bytes, places of the q-gram (1 or 2: more)."""
    data = np.frombuffer(text, np.uint8)
    hashes = Hashes(data)
    grams = hashes.grams(GRAM)
    bucket = least_inside(grams, GRAMS_INSIDE)
    first = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
    last = np.append(first[1:], len(bucket)) - 1
    own, inside = bucket[first], np.arange(GRAMS_INSIDE)
    from_left = first + (grams[first[:, None] + inside] == own[:, None]).argmax(axis=1)
    from_right = last + GRAMS_INSIDE - 1 - (grams[last[:, None] + inside[::-1]] == own[:, None]).argmax(axis=1)
    return own, first, last - first + 1, hashes.of(first, last + LENGTH), 1 + (from_right > from_left)


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            found, owners = [], []
            part = batch.slice(start, 1000)
            for owner, text in zip(part["id"].to_pylist(), part["text"], strict=True):
                text = text.as_py()
                if len(text) >= LENGTH:
                    found.append(runs_of(text))
                    owners.append(np.full(len(found[-1][0]), owner))
            if found:
                bucket, first, number, whole, places = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(owners)), pa.array(bucket.view(np.int64)), pa.array(first.astype(np.int32)),
                     pa.array(number.astype(np.int32)), pa.array(whole.view(np.int64)), pa.array(places.astype(np.int32))],
                    ["id", "bucket", "first", "number", "whole", "places"],
                )


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings of full length at ``starts`` equal another one of them.

    Buckets of equal q-grams are refined by the bucket at the offset one q-gram
    later, and the refined buckets, used again, by those at the offset that
    completes the length. Strings alone in their bucket leave early.
    """
    grams = Hashes(data).grams(GRAM)
    alike = np.arange(len(starts))
    for offset in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
        later = grams[starts[alike] + offset]
        key = later if not offset else mixed(refined[alike] + later)
        _, place, seen = np.unique(key, return_inverse=True, return_counts=True)
        refined = np.zeros(len(starts), np.uint64)
        refined[alike] = key
        alike = alike[seen[place] > 1]
    repeated = np.zeros(len(starts), bool)
    repeated[alike] = True
    return repeated


def _refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among the runs of whole buckets, as runs again."""

    def refine(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups)
        texts, number = table["bytes"].to_pylist(), table["number"].to_numpy()
        offset = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(number)), number)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        kept = np.flatnonzero(repeated_starts(np.frombuffer(b"".join(texts), np.uint8), offset[owner] + inner))
        breaks = np.append(True, (np.diff(kept) > 1) | (np.diff(owner[kept]) > 0))[: len(kept)]
        begin = np.flatnonzero(breaks)
        size = np.diff(np.append(begin, len(kept)))
        rows = owner[kept[begin]]
        first = table["first"].to_numpy()[rows] + inner[kept[begin]]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["id"].to_numpy()[rows]), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32))], ["id", "first", "number"]
        )

    held, size = [], 0
    for bucket in by_group(batches, "bucket"):
        held.append(bucket)
        size += bucket["bytes"].nbytes
        if size > BYTES_AT_ONCE:
            yield refine(held)
            held, size = [], 0
    if held:
        yield refine(held)


def _bytes_of(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The bytes that the strings of each run span."""
    out = []
    for text, own in zip(texts, runs, strict=True):
        text = text.as_py()
        out.append([text[run["first"] : run["first"] + run["number"] - 1 + LENGTH] for run in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _strings_of(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The hash of every string of each run."""
    out = []
    for text, own in zip(texts, runs, strict=True):
        hashes = Hashes(np.frombuffer(text.as_py(), np.uint8))
        starts = [np.arange(run["first"], run["first"] + run["number"]) for run in own.as_py()]
        out.append([hashes.of(s, s + LENGTH).view(np.int64) for s in starts])
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


def _kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without its repeated strings, and the removed spans."""
    kept, spans = [], []
    for text, own in zip(texts, runs, strict=True):
        text, removed = text.as_py(), []
        for start, end in sorted((run["first"], run["first"] + run["number"] - 1 + LENGTH) for run in own.as_py() or ()):
            if removed and start <= removed[-1]["end"]:
                removed[-1]["end"] = max(end, removed[-1]["end"])
            else:
                removed.append({"start": start, "end": end})
        edges = [0, *(edge for span in removed for edge in (span["start"], span["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        spans.append(removed)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["kept", "removed"]
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``id``, ``first`` and ``number`` of the runs of strings that occur again; ``docs`` has ``id`` and ``text`` as bytes."""
    runs = materialize(docs.mapInArrow(_all_runs, "id bigint, bucket bigint, first int, number int, whole bigint, places int"), "runs")
    members = runs.groupBy("bucket").agg(F.sum("places").alias("members")).where("members > 1").select("bucket")
    shared = materialize(runs.drop("places").join(members, "bucket"), "runs")
    # Runs with the same bytes: all their strings occur again, and one of them can stand for the others.
    run = F.struct("id", "first", "number")
    wholes = materialize(shared.groupBy("bucket", "whole").agg(F.count("id").alias("equal"), F.min(run).alias("run")), "wholes")
    copied = shared.join(wholes.where("equal > 1").select("bucket", "whole"), ["bucket", "whole"]).select("id", "first", "number")
    # A run without an equal one may still share some of its strings with the others of its bucket.
    open_buckets = wholes.groupBy("bucket").agg(F.count("whole").alias("kinds"), F.min("equal").alias("least")).where("least = 1")
    compared = materialize(wholes.join(open_buckets, "bucket").select("bucket", "run.*", "kinds"), "runs")
    found = copied.union(_refined_runs(docs, compared.where(F.col("kinds") <= BUCKET_RUNS)))
    large = compared.where(F.col("kinds") > BUCKET_RUNS)
    return found if large.isEmpty() else found.union(_counted_strings(docs, large))


def _with_text(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per document with its runs, which its own length bounds."""
    own = runs.groupBy("id").agg(F.collect_list(F.struct("bucket", "first", "number")).alias("runs"))
    return docs.join(own, "id")


def _refined_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    cut = _with_text(docs, runs).select("id", "runs", F.arrow_udf(_bytes_of, "array<binary>")("text", "runs").alias("bytes"))
    rows = cut.select("id", F.explode(F.arrays_zip("runs", "bytes")).alias("r")).select("id", "r.runs.*", "r.bytes")
    together = rows.repartition("bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(_refined, "id bigint, first int, number int")


def _counted_strings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """For buckets beyond one task: every string is a row, counted before and after the shuffle."""
    cut = _with_text(docs, runs).select("id", "runs", F.arrow_udf(_strings_of, "array<array<bigint>>")("text", "runs").alias("strings"))
    rows = cut.select("id", F.explode(F.arrays_zip("runs", "strings")).alias("r"))
    strings = materialize(
        rows.select("id", F.col("r.runs.first").alias("from"), F.posexplode("r.strings").alias("place", "string"))
        .select("id", (F.col("from") + F.col("place")).alias("first"), "string"), "strings",
    )
    again = strings.groupBy("string").agg(F.count("id").alias("n")).where("n > 1").select("string")
    return strings.join(again, "string").select("id", "first", F.lit(1).alias("number"))


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    Every byte covered by a string of 200 bytes that also starts anywhere else,
    in the same text or in another, is removed; all strings are judged on the
    input. Offsets count UTF-8 bytes. Null texts are empty, texts shorter than
    200 bytes are kept whole, repeated rows are copies like any other, and an
    empty table gives an empty result.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    docs = df.select(F.col(key).alias("key"), body.alias("text")).withColumn("id", F.xxhash64("key", "text"))
    own = repeated_runs(docs.select("id", "text")).groupBy("id").agg(F.collect_list(F.struct("first", "number")).alias("runs"))
    split = F.arrow_udf(_kept, "struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    parted = docs.join(own, "id", "left").select("key", F.octet_length("text").cast("long").alias("n_bytes"), split("text", "runs").alias("_p"))
    return parted.select(F.col("key").alias(key), "n_bytes", "_p.removed", "_p.kept")
