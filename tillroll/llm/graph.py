"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Attach the neighbours of every node to the smallest node among them and itself.

    ``larger``: move only neighbours above the node; otherwise those below it and the node itself.
    Both halves work on aggregates and joins, so a node with very many neighbours is split.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another one.

    ``edges`` has node columns ``a`` and ``b`` in any direction, repeats and loops allowed.
    Returns ``id`` and ``component``; the smallest node of a component is not listed.  The loop ends
    when a round changes nothing, after a number of rounds that grows with the logarithm of the size.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = edges.agg(digest).first()
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        now = edges.agg(digest).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
