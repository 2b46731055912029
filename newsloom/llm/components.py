"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from newsloom.llm.skew import with_group_minimum
from newsloom.runtime import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to the local minimum."""
    adjacency = with_group_minimum(_symmetrize_edges(edges), "node", "other", "least")
    large_star = adjacency.filter("other > node").select(
        adjacency["other"].alias("node"), least("node", "least").alias("other")
    )
    smaller_neighbours = with_group_minimum(large_star, "node", "other", "least")
    return smaller_neighbours.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each non-root node to its ``root``, the smallest node in its component.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014). The edge count never grows, even
    long chains converge in a few iterations, and each iteration is checkpointed.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(oriented.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))
    return edges.withColumnRenamed("other", "root")


def with_component_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` in each node's component as ``output_col``. Nodes must be distinct."""
    components = connected_components(edges)
    members = components.unionByName(
        components.selectExpr("root AS node", "root").distinct()
    )
    minimums = with_group_minimum(
        members.join(nodes.select("node", value_col), "node"),
        "root",
        value_col,
        output_col,
        "node",
    )
    return nodes.join(minimums.select("node", output_col), "node", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )
