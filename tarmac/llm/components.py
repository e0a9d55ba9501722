"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the least node at or next to its node ``a``.

    Only counts per node meet in one task; a node with very many edges is joined, never gathered.
    """
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = edges.join(least, F.col("a") == F.col("node"))
    return joined.select("a", "b", F.least("a", "least").alias("least"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked to over any path.

    Least nodes themselves aren't listed. ``edges`` has two columns of
    comparable ids, in any order; loops, repeats and both directions are fine.
    Edges with a null are left out. Raises RuntimeError if ``max_rounds`` don't
    suffice, which takes more than 2^max_rounds nodes in one chain.
    """
    left, right = edges.columns
    links = _distinct(edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).dropna())
    links = stored(links, "links")
    previous = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: neighbours above a node move to the least node around it.
        large = _distinct(_with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Small star: a node and its neighbours below it move to the least of them.
        small = _with_least(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(_distinct(small), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        previous = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
