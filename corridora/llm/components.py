"""Connected components over 64-bit nodes, with edges stored as ``(high, low)`` and high > low."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.operators.joins import join_lookup
from corridora.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star in a
    number of iterations polylogarithmic in its size. Neither step adds edges or collects a node's
    adjacency list: minima are pre-aggregated and the joins can split a skewed key.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def compute_local_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to at most one per node while preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    (left, right), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if smaller."""
    joined_df = join_lookup(
        edges, _get_min_neighbours(edges).toDF("low", "smallest"), ["low"], "left"
    )
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    return joined_df.select(
        high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every high endpoint appears in exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("is_open"))
        .where("is_open")
        .isEmpty()
    )
