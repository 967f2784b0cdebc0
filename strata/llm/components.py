"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that an edge of ``edges(a, b)`` links to another one.

    A component is named by its smallest node. Stars are contracted in turns:
    every node hangs its larger neighbours on the smallest node it knows, then its
    smaller ones; the number of turns grows with the logarithm of the longest
    chain. Only grouped minima and joins are used, so a node with very many edges
    is merged in partial sums and split joins. Edges with a null end, and edges
    from a node to itself, say nothing and are left out.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = links.agg(F.count("*"), digest).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = stored(_hang_smaller(_hang_larger(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest node around it, itself included."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, links.b == least.node, "left")
    return moved.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and the node itself, move to the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, links.a == least.node).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(least.select("node", "least")).distinct()
