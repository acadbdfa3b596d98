"""Near-duplicate documents: a similarity join on word shingles by chosen paths.

Documents are sets of five-word shingles, and two of them are linked if at
least 80% of their shingles are common (Jaccard similarity). The join follows
Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(2018): all sets start in one bucket, a bucket is split by tokens drawn at
random among those of its sets, small buckets are compared by brute force, and
independent runs are added until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.benchmark_search import words_of
from clicktrail.llm.components import connected_components
from clicktrail.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Minimum hashes per set: the tokens by which buckets are split and sets are first compared.
TOKENS = 128
# Expected common tokens that a split draws for two sets at the similarity bound.
BRANCHING = 2.0
SMALL_BUCKET = 1000
# Estimated similarities (their error is about 0.035) from which sets are put together for the exact comparison.
CANDIDATE = 0.65
# A set this close to its bucket's leader needs no further split: whatever is linked to it is at most 0.2 farther
# from the leader, and so reaches LEADER_LINK even where both similarities are underestimated.
SETTLED, LEADER_LINK = 0.7, 0.4
# Members among which a large bucket's leader is chosen, about.
LEADER_SAMPLE = 16
# Sets with many copies that are sent to all tasks, at most.
MANY_SETS = 1000
# Sets, and shingles, compared exactly in one task.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_DRAW = np.random.default_rng(11)
_PLACES = np.arange(TOKENS, dtype=np.uint64) << np.uint64(16)
_MULTIPLIERS = _DRAW.integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles_of(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of five words; a shorter text is one shingle."""
    words = words_of(text)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    if not width:
        return codes
    rolled = np.full(len(codes) - width + 1, width, np.uint64)
    for place in range(width):
        rolled = rolled * _MIX + codes[place : len(codes) - width + 1 + place]
    return np.unique(mixed(rolled))


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a shingle under each of the hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096, None] * _MULTIPLIERS).min(axis=0))
    return mixed(least + _PLACES)


def entered(tokens: np.ndarray, path: int | np.ndarray) -> list[np.ndarray]:
    """The buckets that each set (a row of tokens) enters from bucket ``path``: one for every own token that the bucket draws."""
    drawn = mixed(tokens * _MIX + mixed(np.asarray(path, np.uint64).reshape(-1, 1)))
    chosen = drawn < np.uint64(BRANCHING / SIMILARITY / TOKENS * 2.0**64)
    return [row[own].view(np.int64) for row, own in zip(mixed(drawn + np.uint64(1)), chosen, strict=True)]


def set_id(shingles: bytes) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


def _sketches(runs: int) -> Callable[[pa.Array], pa.Array]:
    """For each text: its set, the set's size and tokens (16 bits each), and the first buckets of every run."""

    def sketches(texts: pa.Array) -> pa.Array:
        hashes, rows = WordHashes(), []
        for text in texts.cast(pa.binary()):
            shingles = shingles_of(text.as_py(), hashes)
            if not len(shingles):
                rows.append(None)
                continue
            # Whole hashes here: in a large corpus, 16 bits would bring unrelated sets together.
            least = least_hashes(shingles)
            paths = np.concatenate([entered(least[None, :], run)[0] for run in range(runs)])
            rows.append({"set": set_id(shingles.tobytes()), "size": len(shingles), "tokens": least.astype(np.uint16).tobytes(), "paths": paths})
        fields = [("set", pa.int64()), ("size", pa.int64()), ("tokens", pa.binary()), ("paths", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(fields))

    return sketches


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _drawn(paths: pa.Array, tokens: pa.Array) -> pa.Array:
    out: list[np.ndarray] = []
    for start in range(0, len(paths), 2000):
        own = _rows(tokens.slice(start, 2000)).astype(np.uint64) + _PLACES
        out += entered(own, paths.slice(start, 2000).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    return pa.array(out, pa.list_(pa.int64()))


def _most_typical(members: pa.Array) -> pa.Array:
    """Of each list of sets, the one that is most similar to the others."""
    out = []
    for sample in members.to_pylist():
        tokens = np.frombuffer(b"".join(s["tokens"] for s in sample), np.uint16).reshape(-1, TOKENS)
        out.append(sample[int((tokens[:, None] == tokens).mean(axis=2).sum(axis=1).argmax())])
    return pa.array(out, pa.struct([("set", pa.int64()), ("tokens", pa.binary())]))


def _estimated(tokens: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array((_rows(tokens) == _rows(others)).mean(axis=1), pa.float64())


def spanning_edges(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Edges of a spanning forest: ``near`` tells which of the places not reached yet are linked to a place."""
    rest = np.arange(size)
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        place = queue.pop()
        linked = near(place, rest)
        if linked.any():
            yield place, rest[linked]
            queue += rest[linked].tolist()
            rest = rest[~linked]


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``key``, one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()] if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if held and held[0][key][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force inside small buckets; of the pairs found, those that connect their sets."""
    a, b = [], []
    for bucket in by_group(batches, "path"):
        sets, tokens = bucket["set"].to_numpy(), _rows(bucket["tokens"])
        for place, linked in spanning_edges(len(sets), lambda i, rest, t=tokens: (t[rest] == t[i]).mean(axis=1) >= CANDIDATE):
            a.append(np.full(len(linked), sets[place]))
            b.append(sets[linked])
        if len(a) > 5000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def runs_for(recall: float) -> int:
    """Runs after which a pair at the similarity bound has met with probability ``recall``, however deep the splits."""
    survives = 1.0
    for _ in range(50):
        survives = 1 - math.exp(-BRANCHING * survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all sets whose estimated similarity makes them candidates."""
    drawn, estimated = F.arrow_udf(_drawn, "array<bigint>"), F.arrow_udf(_estimated, "double")
    typical = F.arrow_udf(_most_typical, "struct<set:bigint,tokens:binary>")
    members, small, edges = sets.select("set", F.explode("paths").alias("path")), [], []
    while True:
        sizes = members.groupBy("path").agg(F.count("set").alias("n")).where("n > 1")
        known = materialize(members.join(sizes, "path"), "buckets")
        small.append(known.where(F.col("n") <= SMALL_BUCKET).select("path", "set"))
        large = known.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        compared_with = F.pmod(F.xxhash64("set", "path"), F.col("n")) < LEADER_SAMPLE
        sampled = large.where(compared_with).join(sets.select("set", "tokens"), "set")
        leaders = sampled.groupBy("path").agg(typical(F.collect_list(F.struct("set", "tokens"))).alias("leader"))
        # A bucket whose sample happens to be empty is split without a leader.
        similarity = F.when(F.col("leader").isNull(), 0.0).otherwise(estimated("tokens", F.coalesce("leader.tokens", "tokens")))
        compared = materialize(
            large.join(sets.select("set", "tokens"), "set").join(leaders, "path", "left")
            .select("path", "set", "tokens", F.col("leader.set").alias("leader"), similarity.alias("similarity"))
            .where("NOT set <=> leader"), "buckets",
        )
        edges.append(compared.where(F.col("similarity") >= LEADER_LINK).select(F.col("leader").alias("a"), F.col("set").alias("b")))
        rest = compared.where(F.col("similarity") < SETTLED)
        members = materialize(rest.select("set", F.explode(drawn("path", "tokens")).alias("path")), "buckets")
    buckets = reduce(DataFrame.union, small).join(sets.select("set", "tokens"), "set").repartition("path").sortWithinPartitions("path")
    return reduce(DataFrame.union, edges, buckets.mapInArrow(_bucket_edges, "a bigint, b bigint"))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of the sets' incidence with the shingles that several have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, (start, start + 2048))
        held = np.zeros((len(sets), min(2048, int(column[-1]) + 1 - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set, the documents linked to it in this pair of blocks, and one linked set that connects it."""
    for group in by_group(batches, "blocks"):
        # Repeated rows bring a set more than once.
        group = group.take(np.unique(group["set"].to_numpy(), return_index=True)[1])
        sets, copies, side = (group[c].to_numpy() for c in ("set", "copies", "block"))
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in shingles])
        common = common_counts(shingles)
        # At least 4/5 of the union, in whole numbers.
        linked = 5 * common >= 4 * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, False)
        if side.min() != side.max():
            linked &= side[:, None] != side
        parent = sets.copy()
        for place, reached in spanning_edges(len(sets), lambda i, rest, m=linked: m[i, rest]):
            parent[reached] = sets[place]
        yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array((linked @ copies).astype(np.int64)), pa.array(parent)], ["set", "links", "parent"])


def exact_links(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``set``, ``links`` and ``parent`` by comparing the whole sets of every candidate group.

    A group too large for one task is cut into blocks, and every two of its
    blocks are compared in a task of their own.
    """

    def whole(texts: pa.Array, own: pa.Array) -> pa.Array:
        """The text's shingles, or null where a repeated key has brought the text of another set."""
        hashes = WordHashes()
        found = [shingles_of(t.as_py(), hashes).tobytes() for t in texts.cast(pa.binary())]
        return pa.array([f if set_id(f) == s else None for f, s in zip(found, own.to_pylist(), strict=True)], pa.binary())

    grouped = groups.select(F.col("node").alias("set"), "component").join(sets.drop("tokens", "paths"), "set")
    cuts = grouped.groupBy("component").agg(
        F.ceil(F.greatest(F.count("set") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("cuts")
    )
    placed = grouped.join(cuts, "component").withColumn("block", F.pmod(F.xxhash64("set"), "cuts").cast("int"))
    read = docs.join(placed, F.col("key") == F.col("first_key")).select(
        "set", "copies", "component", "cuts", "block", F.arrow_udf(whole, "binary").asNondeterministic()("text", "set").alias("shingles")
    ).where("shingles IS NOT NULL")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    pairs = read.select("*", other.alias("other")).select(
        "set", "copies", "block", "shingles",
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("blocks"),
    )
    return pairs.repartition("blocks").sortWithinPartitions("blocks").mapInArrow(_exact_links, "set bigint, links bigint, parent bigint")


def _of_rows(rows: DataFrame, of_set: DataFrame) -> DataFrame:
    """Every row with what is known of its set.

    All copies of a text have the same set, so the sets of many rows are sent
    to the rows instead: those with at least one in ``MANY_SETS`` of all copies,
    of which there are ``MANY_SETS`` at most. Rows without a set stay where they
    are as well.
    """
    of_set = materialize(of_set, "sets")
    total = of_set.agg(F.sum("copies")).first()[0] or 0
    many = F.col("copies") * MANY_SETS >= total
    frequent = rows.join(F.broadcast(of_set.where(many).withColumn("frequent", F.lit(True))), "set", "left")
    settled = F.col("frequent").isNotNull() | F.col("set").isNull()
    rest = frequent.where(~settled).select(*rows.columns).join(of_set, "set")
    return frequent.where(settled).drop("frequent").unionByName(rest)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", recall: float = 0.999) -> DataFrame:
    """Per row: its key, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other rows that share at least 80% of the
    five-word shingles; rows connected by links, over any number of steps, form
    a class, named by its smallest key. Words are compared without case and
    punctuation, a text of fewer than five words is one shingle, and rows
    without words are linked to nothing. Rows with the same shingles are one
    set from the start, so copies are counted and never paired.

    A linked pair is met with probability ``recall`` at least; everything met is
    compared exactly. Keys are whole numbers. Rows with a null key take part;
    they name their class, by a number above 2^62 made from the text, only if
    all its rows are without a key, and have none if they have no words. An
    empty table gives an empty result.
    """
    stand_in = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62))
    docs = df.select(
        F.coalesce(F.col(key).cast("long"), stand_in).alias("key"), F.col(key).cast("long").alias("name"), F.col(text).alias("text")
    )
    sketch = F.arrow_udf(_sketches(runs_for(recall)), "struct<set:bigint,size:bigint,tokens:binary,paths:array<bigint>>")
    sketched = docs.select("key", "name", sketch("text").alias("_s"))
    stored = materialize(sketched.select("key", "name", "_s.*"), "sketches")
    sets = materialize(
        stored.where("set IS NOT NULL").groupBy("set").agg(
            F.count("key").alias("copies"), F.min("key").alias("first_key"),
            *(F.first(c).alias(c) for c in ("size", "tokens", "paths")),
        ), "sets",
    )
    groups = connected_components(candidate_edges(sets))
    links = materialize(exact_links(docs, sets, groups), "links")
    classes = connected_components(links.where("parent <> set").select(F.col("set").alias("a"), F.col("parent").alias("b")))
    counted = links.groupBy("set").agg(F.sum("links").alias("links"))
    named = classes.withColumnRenamed("node", "set").join(sets.select("set", "first_key"), "set")
    names = named.groupBy("component").agg(F.min("first_key").alias("class_id"))
    of_set = (
        sets.select("set", "copies", "first_key").join(counted, "set", "left")
        .join(named.select("set", "component").join(names, "component"), "set", "left")
        .select("set", "copies", F.coalesce("class_id", "first_key").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return _of_rows(stored.select("name", "set"), of_set).select(
        F.col("name").alias(key), F.coalesce("class_id", "name").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
