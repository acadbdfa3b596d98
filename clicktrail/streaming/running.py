"""Running totals over a click stream.

These are the batch aggregates restated for Structured Streaming: every
micro-batch is reduced to what it adds per key, and the published totals are the
sums of that (see :mod:`clicktrail.streaming.publish`). Plain counts need no
state. Distinct counts keep their pairs in the state store of the checkpoint,
without a watermark: a pair seen once is never counted again, however late it
recurs. Pairs are combined in each task before they are shuffled, so a user
who opens one page a million times sends a few rows.

That state grows with the number of distinct pairs; on a large cluster use the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that it is kept off the
JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.agents import browser_engine
from clicktrail.operators.transforms import language_preferences, video_events


class RunningTotal(NamedTuple):
    """A stream, and what a micro-batch of it adds: the key's columns, then the value."""

    rows: DataFrame
    added: Callable[[DataFrame], DataFrame]


def _dated_pairs(rows: DataFrame) -> DataFrame:
    """Distinct rows of a stream, with the times of the first and the latest batch that held them.

    The current time is fixed for a batch and kept in the checkpoint, so a
    replayed batch finds the same rows to be new.
    """
    dated = rows.withColumn("_batch_time", F.current_timestamp())
    return dated.groupBy(*rows.columns).agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_latest"))


def _new(pairs: DataFrame) -> DataFrame:
    return pairs.where("_first = _latest").drop("_first", "_latest")


def running_user_activity(clicks: DataFrame) -> RunningTotal:
    """``username, event_count`` over the whole stream."""
    return RunningTotal(
        clicks.select("username"),
        lambda batch: batch.groupBy("username").agg(F.count(F.lit(1)).alias("event_count")),
    )


def running_video_viewers(clicks: DataFrame) -> RunningTotal:
    """``page_url, viewer_count``: each (video, viewer) pair counts once over the stream."""
    return RunningTotal(
        _dated_pairs(video_events(clicks).select("page_url", "username")),
        lambda batch: _new(batch).groupBy("page_url").agg(F.count(F.lit(1)).alias("viewer_count")),
    )


def running_browser_usage(clicks: DataFrame) -> RunningTotal:
    """``engine, pair_count``: each (user, agent) pair counts once over the stream."""

    def added(batch: DataFrame) -> DataFrame:
        engines = _new(batch).select(browser_engine(F.col("user_agent")).alias("engine"))
        return engines.groupBy("engine").agg(F.count(F.lit(1)).alias("pair_count"))

    return RunningTotal(_dated_pairs(clicks.select("username", "user_agent")), added)


def running_language_score_sums(clicks: DataFrame) -> RunningTotal:
    """``lang, score`` (exact decimal): each (user, header) pair adds its entries once."""
    return RunningTotal(
        _dated_pairs(clicks.select("username", "language")),
        lambda batch: language_preferences(_new(batch)).groupBy("lang").agg(F.sum("q").alias("score")),
    )
