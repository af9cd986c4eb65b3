"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and each iteration roughly halves the length of a path. An edge always points
from the higher id, ``node``, to the lower one, ``parent``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cellarmart.operators.joins import skew_join
from cellarmart.workspace import materialize, materialize_if_large


def connected_components_by_trait(
    df: DataFrame, node_col: str, trait_cols: Sequence[str], component_col: str
) -> DataFrame:
    """Find the components of nodes connected transitively by shared ``trait_cols`` values.

    Returns each component's minimum id as ``component_col``, with one row for each of its other nodes. Nodes sharing
    a trait are linked to their minimum id rather than pairwise, so a common trait costs only one edge per node.
    """
    min_ids = df.groupBy(*trait_cols).agg(F.min(node_col).alias("parent"))
    return connected_components(
        skew_join(df, min_ids, trait_cols).select(node_col, "parent"),
        node_col,
        component_col,
    )


def connected_components(
    edge_list: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Find the connected components of an undirected, two-column ``edge_list``.

    Returns each component's minimum id as ``component_col``, with one row for each of its other nodes in ``node_col``.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges.toDF(node_col, component_col)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = skew_join(edges, _min_parents(edges), "node")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
