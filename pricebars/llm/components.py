"""Connected components of an undirected graph, by star contraction.

Each round first links every larger neighbour of a node to the smallest node
around it, then every smaller neighbour.  Both steps keep the components and
shorten paths, so the edges end as stars around the smallest node of each
component after about log(n) rounds, whatever the shape of the graph.  All
work is joins and grouped minima: no component meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import large_side, release, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (node, other): ``larger`` picks which neighbours move."""
    around = edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))
    joined = edges.join(large_side(around), "node")
    if larger:
        moved = joined.filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        ends = F.array("node", "other")
        moved = joined.select(F.explode(ends).alias("node"), F.col("low").alias("other"))
    return moved.filter("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``, a table of node
    pairs (node, other); ``component`` is the smallest node reachable.

    Pairs may repeat, come in either direction or link a node to itself
    (ignored).  An empty table gives an empty one.
    """
    now = stored(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .filter("node > other")
        .distinct()
    )
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(node, other) as decimal(20,0)))")).first()
        if tuple(found) == state or not found[0]:
            return now.select("node", F.col("other").alias("component")).unionByName(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        state = tuple(found)
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        after = stored(_star(_star(both, larger=True), larger=False))
        release(now)
        now = after
