"""Connected components of a graph too large for one machine.

Alternates large-star and small-star steps: every node links its larger (then
its smaller) neighbours to the smallest one it knows, until each component is
a star around its smallest node.  A node's links are never gathered in one
row; hot nodes are only aggregated and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.unionByName(turned)


def _large_star(edges: DataFrame) -> DataFrame:
    near = _both_ways(edges)
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (near.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"),
                                                           F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b: long).

    ``component`` is the smallest node that can be reached.  Links with a null
    end, to the node itself or repeated make no difference.  Links are read
    several times: pass stored rows.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"),
                                          F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
