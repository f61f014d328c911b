"""Connected components of a large, sparse graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest neighbour of its node as ``least``.

    A partial aggregate and a join, not a window: a hub with very many
    neighbours is summed up map-side and its edges can be split between tasks.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _to_smallest(both)
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    joined = _to_smallest(edges)
    return (
        joined.select("node", F.col("least").alias("other"))
        .union(joined.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other")))
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest node that each linked node can reach.

    ``edges`` holds undirected links between two columns of one orderable type.
    Links with a null end and links of a node to itself say nothing and are
    ignored; nodes without links, and an empty input, give no rows.  Each round
    is written to the session's checkpoint folder, so a lost executor costs one
    round, and only a count and a checksum reach the driver.
    """
    a, b = F.col(left), F.col(right)
    stars = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("other").alias("component"))
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()
