"""Distributed connected components, for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskward.llm.corpus import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component has no output row.

    In each iteration a node takes its smallest neighbour as parent, the edge to a parent is redirected to the
    grandparent, and every other edge is moved to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths
    halve and the edge count never grows. Both sides of every join are materialised, so Spark can split the skewed
    join key of a high-degree node.
    """
    current_edges = store(_orient_edges(edges.toDF("a", "b"), col("a"), col("b")))
    while True:
        parents = store(
            current_edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        with_parents = current_edges.join(parents, "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        if not with_parents.filter(
            ~is_parent_edge | col("other_parent").isNotNull()
        ).count():
            return parents.toDF("node", "component")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        current_edges = store(
            _orient_edges(with_parents, new_src, coalesce("other_parent", "other"))
        )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id."""
    joined = df.join(components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(df.columns)


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return (
        df.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("other"))
        .distinct()
    )
