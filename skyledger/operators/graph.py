"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame) -> DataFrame:
    """One round on edges that point from the larger node ``src`` to the smaller ``dst``.

    The first step joins each node's larger neighbours to its smallest neighbour, the second its
    smaller ones. Together they keep all components and bring every path closer to a star.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    large = (both.join(least, "src").where("dst > src")
             .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())
    least = large.groupBy("src").agg(F.min("dst").alias("least"))
    joined = large.join(least, "src")
    return (joined.where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(least.select("src", F.col("least").alias("dst"))).distinct())


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for an undirected edge list ``src, dst``; the label is the smallest node.

    Rounds go on until the edges no longer change; their number grows with the logarithm of the
    longest path. Minima combine map-side, so a node with very many neighbours costs one partial
    minimum per task, and lineage is cut with a reliable checkpoint every round.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    stars = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src", F.lit(1))))
    before = None
    while True:
        stars = stars.checkpoint()
        now = stars.agg(digest.alias("digest")).first()[0]
        if now == before:
            return nodes.join(stars, nodes.node == stars.src, "left").select("node", F.coalesce("dst", "node").alias("component"))
        before, stars = now, _stars(stars)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component, component_size`` for an undirected edge list ``src, dst``."""
    labels = component_labels(edges).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", F.col("component_size").cast("bigint"))
