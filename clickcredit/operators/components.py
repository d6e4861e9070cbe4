"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.session import written


def _with_smallest(arcs: DataFrame) -> DataFrame:
    """Arcs (a, b) with m, the smallest of a and all its b.

    The minimum is aggregated before the shuffle and joined back, so that a
    node with very many links is no single task's group. Both sides are dealt by
    node already; merging them spares the driver a broadcast in every round.
    """
    smallest = arcs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return arcs.join(smallest.hint("merge"), "a")


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns (node, component) for each node that a link names. Links may
    repeat, point either way or join a node with itself; links with a null end
    are left out. A node without links is not returned.
    """
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    size = None
    while True:
        # Every node hands its larger neighbours to its smallest one ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... then its smaller neighbours and itself.
        small = _with_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        edges_next = written(small.where("a <> b").distinct(), "links")
        # Stable once the links are the same as before: each node points at its component.
        marks = edges_next.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        edges = edges_next
        if tuple(marks) == size:
            break
        size = tuple(marks)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti")
    return found.unionByName(roots.select("node", F.col("node").alias("component")))
