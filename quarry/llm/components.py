"""Connected components of a graph too large for one machine.

Large-star and small-star steps alternate: each node's larger neighbours are
linked to its smallest one, then its smaller neighbours are. Both keep the
components and shorten all paths, until every node hangs on the smallest
node of its component. No step gathers a node's neighbours in one place:
the smallest neighbour is an aggregate, combined before the shuffle, and it
reaches the edges by a join that deals a node's edges to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spread import join_spread
from quarry.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge, roots excepted.

    ``edges`` has bigint columns ``a`` and ``b``; direction, repeated edges,
    loops and nulls do not matter. ``root`` is the smallest node of the
    component. Each round is written to the shared work folder.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    ordered = edges.filter("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    current, before = materialize(ordered, "components"), None
    while (state := _fingerprint(current)) != before:
        before = state
        current = materialize(_small_star(_large_star(current)), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """A count and checksums of the edges, to see whether a round changed any."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(hashed, 32))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = join_spread(both.filter("b > a"), least, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = join_spread(edges, least, ["a"], "b").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
