"""Learners' visits to the course, kept up to date while export lines arrive.

A visit is an interval of time. What a batch adds are the visits among its own
events; joining them with those known so far, wherever they come within half an
hour of each other, gives the same visits however the events fall into batches.
Late events need no special case, and no event is held in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.plans.convert import LOAD_CLICKS_TABLE_SQL
from clicktrail.sources.export import typed_export
from clicktrail.streaming import publish

# Seconds without an event after which the next one starts a new visit.
GAP = 1800


def joined_visits(parts: DataFrame) -> DataFrame:
    """Visits from parts of visits: those of a learner that begin less than the gap after another one's end are one."""
    ordered = Window.partitionBy("username").orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_seconds("visit_start") - F.unix_seconds(reached) >= GAP, F.lit(True)).cast("int")
    numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(ordered))
    return numbered.groupBy("username", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("event_count").alias("event_count")
    ).drop("_visit")


def visits_of(events: DataFrame) -> DataFrame:
    """``username, visit_start, visit_end, event_count`` of events with a ``username`` and a ``timestamp``.

    Events in the same half hour of the clock belong together. They are reduced
    to one part before the shuffle, so the busiest learner sends a row per half
    hour and task.
    """
    slot = F.floor(F.unix_seconds("timestamp") / GAP).alias("slot")
    parts = events.groupBy("username", slot).agg(
        F.min("timestamp").alias("visit_start"), F.max("timestamp").alias("visit_end"), F.count(F.lit(1)).alias("event_count")
    )
    return joined_visits(parts.drop("slot"))


def _merged(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    added = changes.drop(publish.BATCH_COLUMN)
    return joined_visits(added if before is None else before.unionByName(added))


def start_visits(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the visits in a stream of export lines in ``out_dir``; bad lines are dropped. Read them with :func:`read_visits`."""
    events = typed_export(lines, on_bad="drop").select("username", "timestamp")
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: publish.add_batch(visits_of(batch), batch_id, out_dir, _merged)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits after all batches so far."""
    return publish.read_state(spark, out_dir, _merged)


# Reference SQL (DuckDB) over the export_lines table.
STREAM_LEARNER_VISITS_SQL = f"""
SELECT username, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS event_count
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY username ORDER BY "timestamp") AS visit
  FROM (
    SELECT username, "timestamp", CASE WHEN epoch("timestamp") - epoch(
      lag("timestamp") OVER (PARTITION BY username ORDER BY "timestamp")) < {GAP} THEN 0 ELSE 1 END AS begins
    FROM ({LOAD_CLICKS_TABLE_SQL})
  )
)
GROUP BY username, visit
"""
