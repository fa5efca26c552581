"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from rowyard.llm.execution import materialise
from rowyard.llm.groups import with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute (node, component) from edges (left, right).

    A component is labelled by its smallest node, which has no output row of its own. Large-star
    and small-star steps alternate until every component is a star. The number of steps is
    polylogarithmic in the component size.
    """
    edges = input_edges.filter("left != right").select(
        greatest("left", "right").alias("node"), least("left", "right").alias("other")
    )
    edges = materialise(edges)
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", smallest=(F.min, "other")
    )
    new_edges = neighbours.filter("other > node").select(
        "other", least("node", "smallest")
    )
    return new_edges.toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, "node", "other", smallest=(F.min, "other")
    )
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return neighbours.select(source, "smallest").toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("other").alias("smallest"), count("*").alias("degree")
    )
    return node_stats.filter("smallest < node AND degree > 1").isEmpty()
