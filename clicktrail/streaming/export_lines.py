"""Streaming jobs over arriving export lines.

Conversion and quarantine append to Spark's file sink, whose metadata log
(``_spark_metadata`` in the output folder) lists the files of committed batches
only; readers of the folder see each line exactly once across restarts.
The typed clicks table is upserted by ``line_id`` with ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.quality import quarantine_bad_json_lines
from clicktrail.plans.convert import converted_lines
from clicktrail.schema import FIELDS
from clicktrail.sources.export import typed_export
from clicktrail.streaming.publish import BATCH_COLUMN, add_batch, read_state


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_convert(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    on_bad: str = "drop",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Convert a stream of export lines into tab-separated text files in ``out_dir``."""
    out = converted_lines(lines, on_bad)
    writer = out.writeStream.format("text").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def start_quarantine(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every bad line of a stream of export lines, with its reason, to ``out_dir``."""
    bad = quarantine_bad_json_lines(lines)
    writer = bad.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def start_load_clicks(
    lines: DataFrame,
    table_dir: str,
    checkpoint: str,
    on_bad: str = "drop",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert good export lines into a typed clicks table keyed by ``line_id``.

    A line delivered again replaces its row instead of adding one, and a batch
    replayed after a failure replaces its earlier attempt. Read the table with
    :func:`read_clicks_table`; :func:`compact_clicks_table` writes a plain copy.
    """
    typed = typed_export(lines, on_bad, keep=("line_id", "source_file", "received_at"))
    writer = typed.writeStream.foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, table_dir, _upserted)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _upserted(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    """One row per ``line_id``, from its latest batch.

    Only the changes are grouped; earlier rows are merely checked against
    their ids.
    """
    values = ["source_file", "received_at", *FIELDS]
    latest = changes.groupBy("line_id").agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    rows = latest.select("line_id", *[F.col(f"_row.{c}").alias(c) for c in values])
    if before is None:
        return rows
    replaced = changes.select(F.col("line_id").alias("_replaced"))
    return before.join(replaced, F.col("line_id").eqNullSafe(F.col("_replaced")), "left_anti").unionByName(rows)


def read_clicks_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged clicks table: one row per ``line_id``, from its latest batch."""
    return read_state(spark, table_dir, _upserted)


def compact_clicks_table(spark: SparkSession, table_dir: str, dst: str, mode: str = "errorifexists") -> None:
    """Write the merged table to ``dst``, one row per ``line_id``, partitioned by source file."""
    read_clicks_table(spark, table_dir).write.mode(mode).partitionBy("source_file").parquet(dst)
