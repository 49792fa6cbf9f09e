"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from ledgerstar.llm.batches import checkpoint_to_storage
from ledgerstar.operators.lookup import splittable_join


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (vertex, hangs)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        bool_or("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter("hangs AND degree > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step.

    Partial aggregation and splittable joins keep high-degree nodes from causing task skew.
    """

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("component").alias("lowest"))

    large_star = splittable_join(
        edges,
        get_min_neighbours(edges).withColumnRenamed("node", "component"),
        "component",
        "left",
    )
    large_star = large_star.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    return (
        splittable_join(large_star, get_min_neighbours(large_star), "node")
        .select(source_node, "lowest")
        .toDF("node", "component")
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column numeric edge list to its ``component``, the smallest node ID connected to it.

    The smallest node of each component is omitted. Every iteration is checkpointed, so losing an executor only
    requires recomputing the current one.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("component"),
    )
    edges = checkpoint_to_storage(edges.filter("node != component").distinct(), "links")
    while not _has_converged(edges):
        edges = checkpoint_to_storage(_contract_edges(edges).distinct(), "links")
    return edges
