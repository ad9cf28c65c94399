"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, long paths shrink geometrically, and a node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from musterbook.operators.frames import join_per_key
from musterbook.runtime import materialize


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour id of each edge's ``endpoint``, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return join_per_key(edges, min_neighbours, [endpoint], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf whose only edge leads to a root with a lower id."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Roots and isolated nodes are omitted.
    """
    oriented_edges = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def with_component(
    df: DataFrame, components: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the minimum id of the component containing each row's ``id_column``."""
    joined = df.join(components, col(id_column) == col("node"), "left")
    return joined.withColumn(output_column, coalesce("root", id_column)).drop(
        "node", "root"
    )


def link_to_group_min(
    memberships: DataFrame, id_column: str, group_key: str
) -> DataFrame:
    """Build an edge from each member to its group's minimum id, connecting the group without generating all pairs."""
    id_bounds = memberships.groupBy(group_key).agg(
        F.min(id_column).alias("left_id"), F.max(id_column).alias("highest")
    )
    joined = join_per_key(
        memberships, id_bounds.filter("left_id < highest"), [group_key]
    )
    return joined.selectExpr("left_id", f"{id_column} AS right_id").filter(
        "left_id < right_id"
    )
