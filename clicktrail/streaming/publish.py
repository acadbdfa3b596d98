"""Publishing what every micro-batch adds, exactly once.

Each batch writes its own folder, ``changes/batch_id=N``. Spark replays an
unfinished batch with the same id and the same input, and the replay replaces
that folder, so a failure between writing and committing changes nothing.

After every ``MERGE_EVERY`` batches their changes are also written as one table,
``merged/first_batch=F/batch_id=N``; after as many of these tables, they are
merged in turn, and so on. So a row is rewritten a few times however long the
stream runs, and a read covers few folders. Readers leave out every folder whose
batches a longer merge holds as well. Nothing is deleted: such folders are the
operator's to expire. An output folder belongs to one checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.session import matching_paths
from clicktrail.streaming.running import RunningTotal

BATCH_COLUMN = "batch_id"
MERGE_EVERY = 20

# The state after some changes: from the state before them (None at the start) and the changes.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def write_part(rows: DataFrame, out_dir: str, part: str, batch_id: int) -> None:
    """Write one batch's folder of a part of the output, replacing an earlier attempt."""
    # Readers know a finished folder by its marker, whatever the session's setting is.
    writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{out_dir.rstrip('/')}/{part}/{BATCH_COLUMN}={batch_id}")


def finished_batches(spark: SparkSession, out_dir: str, part: str) -> list[int]:
    """The batches whose folder of this part is complete, in order."""
    markers = matching_paths(spark, f"{out_dir.rstrip('/')}/{part}/{BATCH_COLUMN}=*/_SUCCESS")
    return sorted(int(re.search(rf"{BATCH_COLUMN}=(\d+)/_SUCCESS$", path)[1]) for path in markers)


def read_parts(spark: SparkSession, out_dir: str, part: str, batch_ids: list[int]) -> DataFrame:
    """What these batches wrote in a part of the output, with their ``batch_id``."""
    folder = f"{out_dir.rstrip('/')}/{part}"
    return spark.read.option("basePath", folder).parquet(*(f"{folder}/{BATCH_COLUMN}={i}" for i in batch_ids))


class Part(NamedTuple):
    """A complete folder with the changes of some batches, the first to the last."""

    first: int
    last: int
    name: str


def batches_to_merge(batch_id: int) -> int:
    """How many of the latest batches are merged after this one."""
    size, longer = 0, MERGE_EVERY
    while longer > size and (batch_id + 1) % longer == 0:
        size, longer = longer, longer * MERGE_EVERY
    return size


def current_parts(spark: SparkSession, out_dir: str, merging: int | None = None) -> list[Part]:
    """The folders that together hold every batch once, in order; ``merging`` is a batch whose own merge is not to be read."""
    parts = [Part(i, i, "changes") for i in finished_batches(spark, out_dir, "changes")]
    for path in matching_paths(spark, f"{out_dir.rstrip('/')}/merged/first_batch=*/{BATCH_COLUMN}=*/_SUCCESS"):
        first, last = map(int, re.search(rf"first_batch=(\d+)/{BATCH_COLUMN}=(\d+)/_SUCCESS$", path).groups())
        if merging is None or last < merging:
            parts.append(Part(first, last, f"merged/first_batch={first}"))
    current: list[Part] = []
    for part in sorted(parts, key=lambda p: (p.first, -p.last, p.name == "changes")):
        if not current or part.last > current[-1].last:
            current.append(part)
    return current


def merged_parts(spark: SparkSession, out_dir: str, merge: Merge, parts: list[Part]) -> DataFrame:
    """The state after the changes in ``parts``."""
    before = None
    if parts[0].name != "changes":
        before = read_parts(spark, out_dir, parts[0].name, [parts[0].last]).drop(BATCH_COLUMN)
        parts = parts[1:]
    batches: dict[str, list[int]] = {}
    for part in parts:
        batches.setdefault(part.name, []).append(part.last)
    if not batches:
        return before
    return merge(before, reduce(DataFrame.unionByName, (read_parts(spark, out_dir, name, ids) for name, ids in batches.items())))


def add_batch(batch: DataFrame, batch_id: int, out_dir: str, merge: Merge) -> None:
    """Write what a batch adds, and merge the latest batches when that is due."""
    spark = batch.sparkSession
    write_part(batch, out_dir, "changes", batch_id)
    size = batches_to_merge(batch_id)
    if size:
        latest = [part for part in current_parts(spark, out_dir, batch_id) if part.last > batch_id - size]
        write_part(merged_parts(spark, out_dir, merge, latest), out_dir, f"merged/first_batch={latest[0].first}", batch_id)


def read_state(spark: SparkSession, out_dir: str, merge: Merge) -> DataFrame:
    """The state after all published batches."""
    return merged_parts(spark, out_dir, merge, current_parts(spark, out_dir))


def _summed(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals per key; the last column is the value and the others are the key."""
    added = changes.drop(BATCH_COLUMN)
    *keys, value = added.columns
    rows = added if before is None else before.unionByName(added)
    return rows.groupBy(*keys).agg(F.sum(value).cast(added.schema[value].dataType).alias(value))


def start_totals(
    total: RunningTotal,
    out_dir: str,
    checkpoint: str,
    rank: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a running total in ``out_dir``; with ``rank``, publish ``rank(totals)`` after every batch as well."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_batch(total.added(batch), batch_id, out_dir, _summed)
        if rank:
            write_part(rank(read_totals(batch.sparkSession, out_dir)), out_dir, "ranking", batch_id)

    writer = total.rows.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running total of every key."""
    return read_state(spark, out_dir, _summed)


def read_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking published after the latest batch."""
    return read_parts(spark, out_dir, "ranking", finished_batches(spark, out_dir, "ranking")[-1:]).drop(BATCH_COLUMN)
