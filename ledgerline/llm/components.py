"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _edge_digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(node, root)`` to the smallest node it reaches.

    Alternates the large-star and small-star steps: each hangs a node's
    neighbours under the smallest node seen next to it, until the edges form
    stars. The number of rounds grows with the logarithm of the longest path.
    Every round is checkpointed, so a lost executor costs one round at most.
    An empty edge table gives an empty result.
    """
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).where("node != root")
    edges = cut_lineage(edges.distinct())
    digest = _edge_digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("low").alias("root")),
                        F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                    )
                ).alias("edge")
            )
            .select("edge.node", "edge.root")
            .where("node != root")
            .distinct()
        )
        edges = cut_lineage(small)
        previous, digest = digest, _edge_digest(edges)
        if digest == previous:
            return edges
