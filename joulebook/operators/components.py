"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and a chain of n nodes converges in about log n steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from joulebook.operators.joins import prepare_skew_lookup
from joulebook.operators.reshape import stack
from joulebook.sources.scratch import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to the smallest node in its component, its `root`.

    Root nodes have no row of their own in the output.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = checkpoint_rows(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_rows(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = edges.join(
        prepare_skew_lookup(_min_neighbours(edges, "low")), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(prepare_skew_lookup(_min_neighbours(edges, "high")), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = stack(
        edges, [], ["node", "points_down"], [["high", "true"], ["low", "false"]]
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points_down) AND count(*) > 1 AS inside"))
        .filter("inside")
        .isEmpty()
    )
