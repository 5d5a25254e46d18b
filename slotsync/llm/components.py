"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.session import materialize


def _hook(links: DataFrame) -> DataFrame:
    """Ties each neighbour of a node, and the node itself, to the least of them all.

    ``links`` holds (node, other) pairs. The least neighbour of each node is a map-side
    combined aggregate, so a node with very many links is no hot spot there; the join that
    carries it back is an ordinary one, whose large keys adaptive execution can split."""
    least = links.groupBy("node").agg(F.min("other").alias("__least")).withColumn(
        "__least", F.least("node", "__least"))
    tied = links.join(least, "node").select(F.col("other").alias("node"), F.col("__least").alias("other"))
    return tied.union(least.select("node", F.col("__least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected graph; ``root`` is the least node it reaches.

    ``links`` has two columns of one orderable type. Nulls, loops and repeated links are
    allowed. Larger neighbours and then smaller ones are tied to the least neighbour, turn
    about, until nothing changes: each component is then a star around its least node. The
    number of turns grows with the logarithm of the graph's size. A graph without links has no rows."""
    a, b = links.columns
    now = materialize(links.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                      .filter("node <> other").distinct())
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select("other", "node"))
        larger = _hook(both).filter("node > other").distinct()
        now = materialize(_hook(larger).filter("node > other").distinct())
    return now.select("node", F.col("other").alias("root")).union(
        now.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
