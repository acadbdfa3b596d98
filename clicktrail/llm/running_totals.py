"""Running totals inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is cut into this many slices of its hashed order.
SLICE_BITS = 12
# With an order of its own, a group is cut wherever the order enters another 1024 numbers.
ORDER_BITS = 10


def with_running_total(df: DataFrame, group: Column, key: str, value: Column, name: str, order: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    The order inside a group is that of the key's hash, then the key, then the
    value, so reruns agree and the order is unrelated to the key. A group is
    cut into 4096 slices of the hash range; totals of the slices give each
    slice its start, and a window inside a slice does the rest. A group with a
    third of all rows is therefore spread over thousands of slices.

    With ``order``, a column of whole numbers, rows come in that order instead,
    null first, and equal numbers in the order above. The numbers are best
    dense, such as positions in the whole table: every 1024 of them make a slice.

    Null groups and null keys count as values of their own; a null value adds 0.
    """
    hashed = F.xxhash64(F.col(key))
    place, own_slice = [], F.shiftright(hashed, 64 - SLICE_BITS).cast("int")
    if order is not None:
        number = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
        place, own_slice = [number.alias("n")], F.shiftright(number, ORDER_BITS)
    # The row travels as one column, so that its own names cannot clash with the ones used here. Structs
    # compare their nulls as equal, which lets the window and the join share one shuffle.
    rows = df.select(
        F.struct("*").alias("row"),
        F.struct(group.alias("g")).alias("group"),
        own_slice.alias("slice"),
        F.struct(*place, hashed.alias("h"), F.col(key).alias("k")).alias("order"),
        F.coalesce(value.cast("long"), F.lit(0)).alias("value"),
    )
    before = (Window.unboundedPreceding, -1)
    slices = rows.groupBy("group", "slice").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(*before)
    starts = slices.select("group", "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("group", "slice").orderBy("order", "value").rowsBetween(*before)
    located = rows.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != name]
    return located.join(starts, ["group", "slice"]).select(*kept, (F.col("start") + F.col("inside")).alias(name))
