"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.corpora import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows (node, component), component the smallest node.

    ``links`` has two columns of one comparable type; direction, repeats and loops don't matter,
    and links with a null end are left out. Alternates two steps until nothing changes: each
    node's larger neighbours move to its smallest neighbour, then each node and its smaller
    neighbours do. That takes a number of steps that grows with the logarithm of the graph.
    Neighbours are never gathered: a group's minimum is a plain aggregate, joined back.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    now = ends
    state = None
    while True:
        both = now.where("node != low")
        both = both.union(both.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        # Larger neighbours to the smallest of the node and its neighbours.
        moved = both.where("low > node").join(least, "node").select(
            F.col("low").alias("node"), F.least("node", "least").alias("low")
        ).distinct()
        # The node and its smaller neighbours to the smallest of them.
        least = moved.groupBy("node").agg(F.min("low").alias("least"))
        moved = moved.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("x")
        ).select("x.*").where("node != low").distinct()
        now = stored(moved, "links")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    alone = ends.where("node = low").select("node", F.col("low").alias("component"))
    found = now.select("node", F.col("low").alias("component")).union(roots)
    return found.union(alone.distinct().join(found, "node", "left_anti"))
