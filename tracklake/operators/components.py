"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically and the number of edges never grows. High-degree nodes are only used as keys in a
partially aggregated minimum or in a join whose skewed partitions can be split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup_join
from tracklake.scratch import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no row of their own.
    """
    endpoints = ", ".join(edges.columns)
    oriented = edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    )
    state = IterationState()
    edges = state.advance(oriented.filter("high > low").distinct())
    while not _has_converged(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_parents = lookup_join(
        edges, _find_parents(edges).toDF("low", "parent"), ["low"], "left"
    )
    return with_parents.selectExpr("high", "coalesce(parent, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_parents = lookup_join(edges, _find_parents(edges), ["high"])
    return with_parents.selectExpr(
        "IF(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
