"""Connected components of a graph given as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star steps
alternate until every component is a star centred on its minimum node. This takes about log(n) iterations even for
a long chain, and no step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup_join
from doorplate.storage.scratch import iterate_until, reuse


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) rows, where component is the minimum reachable node.

    Nodes may be of any orderable type. The minimum node of each component has no row of its own.
    """
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    stars = iterate_until(
        oriented_edges.where("high != low").distinct(), _contract, until=_has_converged
    )
    return stars.selectExpr("high AS node", "low AS component")


def _contract(edges: DataFrame) -> DataFrame:
    return _small_star(reuse(_large_star(edges)))


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
