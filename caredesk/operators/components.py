"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink by
a constant factor in every iteration, and a node's neighbours are only aggregated to their
minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node reachable over the undirected edges `(a, b)`.

    Returns `(node, component)` for every node except the smallest in each component.
    """
    oriented_edges = materialize(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = lookup_join(
        edges, min_neighbours.toDF("low", "lowest"), "low", spread_by=["high"]
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node, and its smaller neighbours, to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup_join(edges, min_neighbours, "high", spread_by=["low"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(1) > 1 AS unsettled")
    )
    return degrees.where("unsettled").isEmpty()
