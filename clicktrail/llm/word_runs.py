"""Finding and collapsing stretches of text in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import materialize

# A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# The first scale holds the periods up to 8, every further one those up to twice the last.
FIRST_SCALE = 8
# Every run repeats this many words at the distance of its period; at larger scales, as many as the scale.
LEAST_REPEATED = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
TILE = "struct<scale:int,at:int>"
EXAMINED = f"struct<plain:string,words:array<int>,tiles:array<{TILE}>>"
EXAMINED_TYPE = pa.struct([
    ("plain", pa.string()), ("words", pa.list_(pa.int32())),
    ("tiles", pa.list_(pa.struct([("scale", pa.int32()), ("at", pa.int32())]))),
])
FRAGMENT = "array<struct<period:int,start:int,end:int>>"
FRAGMENT_TYPE = pa.list_(pa.struct([("period", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
RUNS = "array<struct<start:int,length:int,period:int>>"


def tiles_of(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(scale, boundary) of every tile that can hold a part of a run.

    The tiles of scale P stand around every P-th word and look for periods in
    (P/2, P]. A run of such a period repeats P words at exactly this distance
    and nowhere nearer, so tiles without such a repetition are left out.
    """
    grams = words.astype(np.uint64)
    width, scale = 1, FIRST_SCALE
    while scale == FIRST_SCALE or LEAST_PERIODS * (scale // 2 + 1) <= len(words):
        while width < max(scale, LEAST_REPEATED):
            if len(grams) <= width:
                return
            grams = (grams[:-width] * _MIX) ^ (grams[width:] + (grams[:-width] >> np.uint64(29)))
            grams = (grams ^ (grams >> np.uint64(32))) * _MIX
            width *= 2
        order = np.argsort(grams, kind="stable")
        repeated = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(repeated):
            return
        start, distance = order[repeated], order[repeated + 1] - order[repeated]
        start = start[(distance <= scale) & ((distance > scale // 2) | (scale == FIRST_SCALE))]
        first = -(-start // scale) * scale
        boundaries = np.concatenate([first + step for step in range(0, width, scale)])
        for at in np.unique(boundaries[boundaries < np.tile(start + width, width // scale)]).tolist():
            yield scale, at
        scale *= 2


def examined(texts: pa.Array) -> pa.Array:
    """Words as numbers and the tiles to solve; where there are none, the words joined by spaces instead."""
    out = []
    for text in texts.cast(pa.binary()):
        words, numbers = (text.as_py() or b"").split(), {}
        tiles = []
        if len(words) >= LEAST_WORDS:
            coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            tiles = list(tiles_of(coded))
        if tiles:
            out.append({"words": coded, "tiles": [{"scale": scale, "at": at} for scale, at in tiles]})
        else:
            out.append({"plain": b" ".join(words).decode()})
    return pa.array(out, EXAMINED_TYPE)


def z_function(values: list[int]) -> list[int]:
    """For every place, how many values from there on equal those from the beginning on."""
    size = len(values)
    found = [size] + [0] * (size - 1) if size else []
    left = right = 0
    for place in range(1, size):
        same = min(right - place, found[place - left]) if place < right else 0
        while place + same < size and values[same] == values[place + same]:
            same += 1
        if place + same > right:
            left, right = place, place + same
        found[place] = same
    return found


def is_power(values: list[int]) -> bool:
    """Whether the values are a shorter list, repeated."""
    size = len(values)
    return any(size % part == 0 and values == values[:part] * (size // part) for part in range(1, size // 2 + 1))


def tile_fragments(words: list[int], boundary: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the words around the boundary that equal the word one period later.

    One Z-function reads from the boundary on, the other one back from it; for
    each period they tell how far the equality reaches to either side.
    """
    after = z_function(words[boundary:])
    reach = min(scale, len(words) - boundary)
    back = words[: boundary + reach][::-1]
    before = z_function([*back[reach:], -1, *back])
    for period in range(1 if scale == FIRST_SCALE else scale // 2 + 1, min(scale, len(after) - 1) + 1):
        left, right = before[boundary + 1 + reach - period] if boundary else 0, after[period]
        if left + right < max((LEAST_PERIODS - 1) * period, LEAST_WORDS - period):
            continue
        if not is_power(words[boundary - left : boundary - left + period]):
            yield period, boundary - left, boundary + right


def tile_around(tile: Column, words: Column) -> Column:
    """The words around a tile's boundary: two of its longest periods on either side, and one more to compare with."""
    side = F.greatest(2 * tile["scale"], F.lit(LEAST_WORDS))
    start = F.greatest(tile["at"] - side, F.lit(0))
    return F.struct(
        tile["scale"].alias("scale"), tile["at"].alias("at"), start.alias("start"),
        F.slice(words, start + 1, tile["at"] - start + side + tile["scale"]).alias("words"),
    )


def solved(tiles: pa.Array) -> pa.Array:
    """The fragments of every tile, placed in its document."""
    return pa.array([
        [{"period": p, "start": tile["start"] + a, "end": tile["start"] + b}
         for p, a, b in tile_fragments(tile["words"], tile["at"] - tile["start"], tile["scale"])]
        for tile in tiles.to_pylist()
    ], FRAGMENT_TYPE)


def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts' words, joined by spaces, without what repeats the first period of a run."""
    out = []
    for text, own in zip(texts.cast(pa.binary()), runs, strict=True):
        words = (text.as_py() or b"").split()
        kept = np.ones(len(words), bool)
        for run in own.as_py():
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        out.append(b" ".join(words[i] for i in np.flatnonzero(kept)).decode())
    return pa.array(out, pa.string())


def stitched(fragments: DataFrame) -> DataFrame:
    """``id``, ``period``, ``start`` and ``length`` of the runs whose fragments (``start``, ``end``) touch."""
    earlier = Window.partitionBy("id", "period").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = fragments.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "period", "run").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length")
    ).drop("run")


def collapse_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    A run is a longest stretch of words in which every word equals the one a
    period later, at least 24 words and three periods long; of several periods
    the smallest counts. ``runs`` lists (start, length, period) in words,
    numbered from 0, in order of start and period. ``collapsed`` is the text
    with the first period of every run and all words outside runs, joined by
    single spaces. Words are separated by ASCII white space.

    Each octave of periods has its own tiles, a few of its longest periods wide
    and overlapping, so the work per word grows with the logarithm of the text's
    length and a very long text is spread over many tasks. Tiles are solved on
    their own; what they find is joined by document and period. Texts in which
    nothing repeats are never shuffled.

    Null and empty texts have no runs and the collapsed text "". Repeated rows
    are kept. Existing columns of the two names are replaced.
    """
    names = [c for c in df.columns if c not in ("runs", "collapsed")]
    own = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    seen = df.select(own, F.col(text).alias("text"), F.arrow_udf(examined, EXAMINED).asNondeterministic()(F.col(text)).alias("seen"))
    columns = [F.col("row")[c].alias(c) for c in names]
    plain = seen.where("seen.plain IS NOT NULL").select(
        *columns, F.array().cast(RUNS).alias("runs"), F.col("seen.plain").alias("collapsed")
    )
    suspects = materialize(
        seen.where("seen.plain IS NULL").select(F.monotonically_increasing_id().alias("id"), "row", "text", "seen.words", "seen.tiles"), "suspects"
    )
    tiles = suspects.select("id", F.explode(F.transform("tiles", lambda t: tile_around(t, F.col("words")))).alias("tile"))
    tiles = tiles.repartition("id", "tile.scale", "tile.at")
    found = tiles.select("id", F.explode(F.arrow_udf(solved, FRAGMENT)("tile")).alias("part")).select("id", "part.*")
    runs = stitched(found).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    joined = suspects.select("id", "row", "text").join(runs, "id", "left").withColumn(
        "runs", F.coalesce("runs", F.array().cast(RUNS))
    )
    return plain.unionByName(joined.select(*columns, "runs", F.arrow_udf(collapsed, "string")("text", "runs").alias("collapsed")))


def run_digests(df: DataFrame, key: str) -> DataFrame:
    """Per row of ``collapse_runs``: its key, number of runs and strongest run, and hashes of runs and text.

    The strongest run has the most periods (``length / period``, compared
    exactly), then the smallest start and period; without runs its columns are null.
    """
    strongest = F.try_element_at(F.array_sort("runs", lambda a, b: F.when(
        a["length"].cast("long") * b["period"] != b["length"].cast("long") * a["period"],
        F.when(a["length"].cast("long") * b["period"] > b["length"].cast("long") * a["period"], -1).otherwise(1),
    ).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return df.select(key, "runs", "collapsed", strongest.alias("best")).select(
        key, F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[c].cast("long").alias(c) for c in ("start", "length", "period")),
        F.expr("1000L * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
