"""A training order that mixes sources by weights that change over the run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.running_totals import with_running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _schedule_segments(schedules: DataFrame) -> DataFrame:
    """Per source, its weight curve as segments with the area before each one, and the whole area."""
    knots = F.array_sort("knots")
    pairs = F.arrays_zip(
        F.slice(knots, 1, F.size(knots) - 1).alias("a"), F.slice(knots, 2, F.size(knots) - 1).alias("b")
    )
    empty = F.array().cast("array<struct<at:double,span:double,low:double,rise:double,before:double,area:double>>")

    def step(done: Column, pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        span = b["at"] - a["at"]
        last = F.try_element_at(done, F.lit(-1))
        return F.concat(done, F.array(F.struct(
            a["at"].alias("at"),
            span.alias("span"),
            a["weight"].alias("low"),
            (b["weight"] - a["weight"]).alias("rise"),
            F.coalesce(last["before"] + last["area"], F.lit(0.0)).alias("before"),
            (span * (a["weight"] + b["weight"]) / 2).alias("area"),
        )))

    segments = F.aggregate(pairs, empty, step)
    end = F.element_at("segments", -1)
    return schedules.select("source", segments.alias("segments")).withColumn("weight", end["before"] + end["area"])


def _time_of(demand: Column) -> Column:
    """When the area under the source's weight curve reaches ``demand`` (inverse of the integral)."""
    segment = F.element_at(F.filter("segments", lambda s: (s["before"] <= demand) & (s["area"] > 0)), -1)
    rest = F.least(demand - segment["before"], segment["area"]) / segment["span"]
    # Solves low * x + rise * x^2 / 2 = rest for x in [0, 1], in the form that stays exact for a flat curve.
    root = F.sqrt(F.greatest(segment["low"] * segment["low"] + 2 * segment["rise"] * rest, F.lit(0.0)))
    share = F.when(rest <= 0, 0.0).otherwise(2 * rest / (segment["low"] + root))
    return segment["at"] + segment["span"] * F.least(share, F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: DataFrame, volume: float, repeats: int) -> DataFrame:
    """Words that each source gives: shares by weight, none above ``repeats`` times its size.

    ``sizes`` has one row per source. The targets are the weights times one
    common level, cut at each source's limit. Ordering the sources by the level
    at which they reach their limit finds that common level in one pass over
    this small table.
    """
    curves = _schedule_segments(schedules)
    known = sizes.join(curves.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    weighed = known.drop("_s").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    limit = F.col("source_size") * float(repeats)
    full_at = F.when(F.col("weight") > 0, limit / F.when(F.col("weight") > 0, F.col("weight")))
    by_level = Window.orderBy(F.col("_full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_weight = F.sum("weight").over(onward)
    level = (F.sum("source_size").over(everything) * volume - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
    levels = weighed.withColumns({"_limit": F.when(F.col("weight") > 0, limit).otherwise(0.0), "_full_at": full_at})
    levels = levels.withColumn("_level", F.when(open_weight > 0, level / F.when(open_weight > 0, open_weight)))
    common = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)
    return levels.withColumn("_common", common["_level"]).select(
        "source", "source_size", "segments", "weight",
        F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("weight"), F.col("_limit"))).alias("target"),
    )


def mix_sources(
    df: DataFrame,
    schedules: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    volume: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """Add how much of each row the mix takes, and when in the run each pass over it is trained on.

    ``schedules`` has one row per source: ``source`` and ``knots``, an array of
    (``at``, ``weight``) from time 0 to 1 joined by straight lines. A source's
    share of all words taken is the area under its curve; the mix takes
    ``volume`` times all words, and none of a source more than ``repeats``
    times. Where in the run a word is due follows from inverting the area: a
    source whose weight falls is used mostly early.

    Adds ``source_size``, ``target``, ``taken`` (words taken, repeats counted;
    the row at which a target ends is taken in part) and ``positions``, an
    array with the time, from 0 to 1, of every pass that takes the row. The
    order inside a source is by the key's hash. Null sources are one source,
    sources without a schedule give nothing, rows of size 0 are never taken
    but stay in the result, and an empty table gives an empty result.
    """
    rows = df.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.struct(F.col(source).alias("s")).alias("of"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
    )
    sizes = rows.groupBy("of").agg(F.sum("size").alias("source_size")).select(F.col("of.s").alias("source"), "source_size")
    # One row per source: Spark broadcasts it only below its size limit.
    targets = source_targets(sizes, schedules, volume, repeats).withColumn("of", F.struct(F.col("source").alias("s"))).drop("source")
    joined = with_running_total(rows, F.col("of"), "key", F.col("size"), "from").join(targets, "of")
    whole = F.floor("target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: F.col("from") + i.cast("long") * F.col("source_size"))

    def part(start: Column) -> Column:
        return F.greatest(F.least(whole - start, F.col("size")), F.lit(0))

    taken = F.aggregate(passes, F.lit(0).cast("long"), lambda total, start: total + part(start))
    due = F.filter(passes, lambda start: part(start) > 0)
    positions = F.transform(due, lambda start: _time_of(start / F.col("target") * F.col("weight")))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("source_size", "target", "taken", "positions")]
    return joined.select(
        *kept, "source_size", "target", taken.alias("taken"),
        F.when(F.col("target") > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(mixed: DataFrame, *ties: str) -> DataFrame:
    """One row per pass that takes a document, range-sorted by ``position`` and then ``ties``; untaken rows go."""
    passes = mixed.select("*", F.explode("positions").alias("position")).drop("positions")
    return passes.orderBy("position", *ties)
