"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in the pairs (``a``, ``b``); equal for connected nodes.

    Every round replaces each node by the first of itself and its neighbours in
    a random order, which shrinks the graph by a constant share, until no edge
    between different nodes is left. The random order keeps long chains from
    shrinking one node at a time. Rounds are minima and joins by node, written
    to the shared folder, so no component is gathered and a lost executor costs
    one round. The component is named by one of its nodes. Repeated edges and
    loops are allowed; without edges the result is empty.
    """
    edges = materialize(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).distinct(), "edges")
    renamed: DataFrame | None = None
    turn = 0
    while renamed is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)), "b")).alias("near")).select(
            F.col("a").alias("node"),
            F.least(F.struct(F.xxhash64("a", F.lit(turn)).alias("h"), F.col("a").alias("n")),
                    F.struct(F.col("near.col1").alias("h"), F.col("near.b").alias("n")))["n"].alias("into"),
        )
        step = materialize(first, "contraction")
        shrunk = (
            edges.join(step, F.col("a") == F.col("node")).select(F.col("into").alias("a"), "b")
            .join(step, F.col("b") == F.col("node")).select("a", F.col("into").alias("b"))
            .where("a <> b").distinct()
        )
        edges = materialize(shrunk, "edges")
        if renamed is None:
            renamed = step.select("node", F.col("into").alias("component"))
        else:
            later = step.withColumnRenamed("node", "component")
            renamed = renamed.join(later, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        renamed = materialize(renamed, "components")
        turn += 1
    return renamed
