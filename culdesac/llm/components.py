"""Connected components of a graph given as a table of links."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, component)``, without that node itself.

    ``links`` has the long columns ``a`` and ``b``.  Two steps take turns until nothing
    changes: every node links its larger neighbours to its smallest one, then its smaller
    neighbours and itself.  Each keeps the components whole, and the turns needed grow with the
    logarithm of a component's size.  The state is a table of links; nothing is collected.
    """
    edges = stored(_pointing_down(links), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
