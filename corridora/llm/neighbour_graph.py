"""Build a k-nearest-neighbour graph with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round emits a "visit" row for every
forward and reverse neighbour of a node, keyed by that neighbour (the ``host``). Nodes that share a
host are compared in a local join, and each keeps its nearest candidates so far. A vector is
therefore shuffled once per edge, not once per comparison.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.llm.batches import (
    as_list,
    flatten_list_array,
    build_list_array,
    sizes_to_offsets,
    build_struct_array,
)
from corridora.operators.joins import join_lookup
from corridora.session import checkpoint

DEGREE = 24
MAX_ROUNDS = 8

_INITIAL_VISITS = 3
_NODES_PER_CALL = 256
_CONVERGENCE_THRESHOLD = 0.05
_CANDIDATE_SCHEMA = (
    "node bigint, neighbours array<bigint>, scores array<float>, fresh array<boolean>"
)


def build_graph(
    nodes: DataFrame, degree: int = DEGREE, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Return each ``node`` with its approximate top ``degree`` ``neighbours`` by inner product.

    ``nodes`` has ``node``, ``vector``, ``shard`` and ``shard_size``. The first round compares
    random groups within a shard, so edges never cross shards and the shard size bounds each local
    join. Iteration stops once fewer than 5% of edges are new. Isolated nodes are omitted.
    """
    encoded_vector = F.arrow_udf(
        _to_half_unit_vectors, "struct<direction: binary, norm: double>"
    )("vector")
    encoded_nodes = nodes.select(
        "node", "shard", "shard_size", encoded_vector.alias("compact")
    )
    encoded_nodes = checkpoint(
        encoded_nodes.select("node", "shard", "shard_size", "compact.*")
    )
    num_nodes, max_norm = encoded_nodes.agg(F.count("*"), F.max("norm")).first()
    encoded_nodes = encoded_nodes.withColumn(
        "norm", (F.col("norm") / (max_norm or 1.0)).cast("float")
    )
    num_buckets = num_nodes // _NODES_PER_CALL + 1

    def apply_by_bucket(df: DataFrame, key: str, func: Callable) -> DataFrame:
        bucketed = df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
        return bucketed.groupBy("bucket").applyInArrow(
            lambda table: func(table), _CANDIDATE_SCHEMA
        )

    local_join = partial(_local_join, degree)
    merge_candidates = partial(_merge_candidates, degree)
    candidates = apply_by_bucket(
        _build_random_visits(encoded_nodes, degree), "host", local_join
    )
    graph = checkpoint(apply_by_bucket(candidates, "node", merge_candidates))
    for _ in range(max_rounds):
        candidates = apply_by_bucket(
            _build_neighbour_visits(graph, encoded_nodes, degree), "host", local_join
        )
        previous_graph = graph.withColumn(
            "fresh", F.array_repeat(F.lit(False), F.size("neighbours"))
        )
        graph = checkpoint(
            apply_by_bucket(previous_graph.union(candidates), "node", merge_candidates)
        )
        new_edge_ratio = F.avg(F.size(F.array_remove("fresh", False)) / F.size("fresh"))
        if (graph.agg(new_edge_ratio).first()[0] or 0) < _CONVERGENCE_THRESHOLD:
            break
    return graph.select("node", "neighbours")


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, scaling first to avoid overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=-1, keepdims=True)
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms)[..., 0]


def _to_half_unit_vectors(vectors: pa.Array) -> pa.Array:
    """Encode each vector as a float16 unit vector and its norm.

    Half precision is enough to select edges, and cuts the shuffled bytes to a quarter.
    """
    values, sizes = flatten_list_array(vectors)
    normalised = [
        normalize_rows(vector)
        for vector in np.split(values, sizes_to_offsets(sizes)[1:])[:-1]
    ]
    directions = pa.array(
        [direction.astype("<f2").tobytes() for direction, _ in normalised], pa.binary()
    )
    norms = pa.array([float(norm) for _, norm in normalised], pa.float64())
    return build_struct_array(direction=directions, norm=norms)


def _build_visit_columns(
    host: Column, threshold: Column, is_new: Column
) -> list[Column | str]:
    """Build the visit columns. Candidates must exceed ``threshold``; ``is_new`` flags new edges."""
    threshold = F.coalesce(threshold, F.lit(float("-inf"))).cast("float").alias("floor")
    return [
        host.alias("host"),
        "node",
        "direction",
        "norm",
        threshold,
        is_new.alias("fresh"),
    ]


def _build_random_visits(encoded_nodes: DataFrame, degree: int) -> DataFrame:
    draws = encoded_nodes.withColumn(
        "draw", F.explode(F.lit(list(range(_INITIAL_VISITS))))
    )
    group = F.pmod(
        F.xxhash64("draw", "node"), F.ceil(F.col("shard_size") / (3 * degree))
    )
    return draws.select(
        *_build_visit_columns(
            F.xxhash64("shard", "draw", group), F.lit(None), F.lit(True)
        )
    )


def _build_neighbour_visits(
    graph: DataFrame, encoded_nodes: DataFrame, degree: int
) -> DataFrame:
    """Join the graph with its reverse and emit one visit per forward or reverse neighbour."""
    outgoing = F.arrays_zip("neighbours", "fresh").cast(
        "array<struct<host:bigint, fresh:boolean>>"
    )
    threshold = F.get("scores", degree - 1).alias("last")
    graph = graph.select("node", outgoing.alias("outgoing"), threshold)
    edges = graph.select(
        F.col("node").alias("host"), F.inline("outgoing").alias("node", "fresh")
    )
    reverse_graph = edges.groupBy("node").agg(
        F.collect_list(F.struct("host", "fresh")).alias("incoming")
    )
    adjacency = join_lookup(graph, reverse_graph, ["node"], "left").withColumn(
        "own", F.col("outgoing.host")
    )
    incoming_only = F.filter(
        "incoming", lambda edge: ~F.array_contains("own", edge["host"])
    )
    hosts = F.concat("outgoing", F.coalesce(incoming_only, F.array()))
    visits = join_lookup(adjacency, encoded_nodes, ["node"]).select(
        "*", F.inline(hosts)
    )
    return visits.select(
        *_build_visit_columns(F.col("host"), F.col("last"), F.col("fresh"))
    )


def _local_join(degree: int, visits: pa.Table) -> pa.Table:
    """Compare nodes that share a host and return each node's top candidates above its threshold.

    Pairs where both edges are old have already been compared and are excluded. Hosts with many
    nodes are split into several groups to keep the work linear in the number of edges.
    """
    visits = visits.sort_by([("host", "ascending"), ("node", "ascending")])
    hosts, nodes, norms, thresholds, is_new = (
        visits[name].to_numpy() for name in ("host", "node", "norm", "floor", "fresh")
    )
    directions = as_list(visits["direction"])
    bounds = [0, *(np.flatnonzero(hosts[1:] != hosts[:-1]) + 1).tolist(), len(hosts)]
    candidates = []
    for host_start, host_end in zip(bounds, bounds[1:]):
        num_groups = -((host_start - host_end) // (4 * degree))
        for start in range(host_start, host_start + num_groups):
            group = slice(start, host_end, num_groups)
            new_mask = is_new[group]
            matrix = np.frombuffer(b"".join(directions[group]), "<f2").reshape(
                len(new_mask), -1
            )
            matrix = matrix.astype(np.float32)
            scores = matrix @ (matrix * norms[group, None]).T
            is_candidate = (scores > thresholds[group, None]) & (
                new_mask[:, None] | new_mask
            )
            np.fill_diagonal(is_candidate, False)
            sources, targets = np.nonzero(is_candidate)
            candidates.append(
                (nodes[group][sources], nodes[group][targets], scores[is_candidate])
            )
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    return _select_top_neighbours(
        degree, sources, targets, scores, np.ones(len(scores), bool)
    )


def _merge_candidates(degree: int, offers: pa.Table) -> pa.Table:
    neighbours, sizes = flatten_list_array(offers["neighbours"])
    scores, is_new = (
        flatten_list_array(offers[name])[0] for name in ("scores", "fresh")
    )
    nodes = np.repeat(offers["node"].to_numpy(), sizes)
    return _select_top_neighbours(degree, nodes, neighbours, scores, is_new)


def _select_top_neighbours(
    degree: int,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
) -> pa.Table:
    """Deduplicate edges and keep the top ``degree`` per node. Rediscovered edges stay old."""
    edges = pa.table(
        {"node": nodes, "neighbour": neighbours, "score": scores, "fresh": is_new}
    )
    by_pair = edges.group_by(["node", "neighbour"], use_threads=False)
    edges = by_pair.aggregate([("score", "max"), ("fresh", "all")]).sort_by(
        [("node", "ascending"), ("score_max", "descending"), ("neighbour", "ascending")]
    )
    sources = edges["node"].to_numpy()
    nodes, starts, sizes = np.unique(sources, return_index=True, return_counts=True)
    edges = edges.filter(np.arange(len(edges)) - np.repeat(starts, sizes) < degree)
    offsets = sizes_to_offsets(np.minimum(sizes, degree))
    column_map = {
        "neighbours": "neighbour",
        "scores": "score_max",
        "fresh": "fresh_all",
    }
    columns = {
        name: build_list_array(edges[field].combine_chunks(), offsets)
        for name, field in column_map.items()
    }
    return pa.table({"node": nodes, **columns})
