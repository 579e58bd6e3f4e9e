"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has columns ``a`` and ``b`` of any orderable type. The number of iterations is logarithmic
    in the longest path length, and the edge count never grows. A node's neighbours are only ever
    aggregated or joined with salting, so a very large component does not cause skew.
    """
    ordered_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize(ordered_edges.distinct(), "components")
    while not (
        non_star_nodes := materialize(
            _find_non_star_nodes(current_edges), "tangled-nodes"
        )
    ).isEmpty():
        contracted = _small_star(
            _large_star(current_edges, non_star_nodes), non_star_nodes
        )
        current_edges, previous_edges = (
            materialize(contracted.distinct(), "components"),
            current_edges,
        )
        release(previous_edges, non_star_nodes)
    release(non_star_nodes)
    return current_edges.selectExpr("high AS node", "low AS root")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that violate the star structure: those with a lower neighbour and degree above one."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    neighbour_stats = endpoints.groupBy("node").agg(
        F.min("lower").alias("least"), F.count("*").alias("copies")
    )
    return neighbour_stats.filter("least IS NOT NULL AND copies > 1")


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = non_star_nodes.withColumnRenamed("node", "low")
    return join_salted(
        edges, min_neighbours, "low", min_neighbours, "high", "left"
    ).selectExpr("high", "nvl(least, low) AS low")


def _small_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_salted(
        edges,
        min_neighbours,
        "high",
        non_star_nodes.withColumnRenamed("node", "high"),
        "low",
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
