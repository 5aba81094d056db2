"""Connected components, computed in memory within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shelfpulse.llm.frames import checkpoint_small


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest id in its component.

    ``raw_edges`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes a logarithmic number of steps even on a
    long chain. Neighbours are reduced to their minimum before the shuffle, so adjacency lists are
    never materialised.
    """
    edges = _canonical_edges(raw_edges, *raw_edges.columns)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component_id")


def with_components(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id connected to each row's ``id_col`` through ``edges``.

    Also adds ``kept``, which is true if the row's id equals its component id or is null.
    """
    row_id = col(id_col)
    components = connected_components(edges).toDF(id_col, "component_id")
    root_id = coalesce("component_id", row_id)
    joined = df.join(components, id_col, "left")
    return joined.withColumns(
        {"component_id": root_id, "kept": row_id.eqNullSafe(root_id)}
    )


def _canonical_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return checkpoint_small(oriented.filter("high > low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return nodes.filter("is_leaf AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Checkpoint because AQE only splits a skewed join when both inputs are plain shuffles.
    return checkpoint_small(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges).toDF("low", "least"), "low", "left")
    return checkpoint_small(
        joined.select("high", coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return _canonical_edges(joined.withColumn("moved", relinked_node), "moved", "least")
