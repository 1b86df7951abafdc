"""Approximate nearest neighbours by inner product, using greedy search on neighbour graphs.

Vectors are partitioned into regions by direction, and regions into shards that fit in one task's
memory, each with its own graph. A query searches the graphs of its nearest regions. The number of
regions to probe is calibrated against brute force: few for clustered data, all for unclustered.

Rows are dropped if the id is null or the vector is null, all zero, or has a null or non-finite
component. Vectors are compared only with those of the same dimension.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridora.llm.batches import flatten_list_array, sizes_to_offsets, concat_ranges
from corridora.llm.neighbour_graph import (
    DEGREE,
    MAX_ROUNDS,
    build_graph,
    normalize_rows,
)
from corridora.llm.regions import MIN_REGION_SIZE, MAX_REGIONS, Regions, fit_regions
from corridora.operators.joins import join_lookup
from corridora.session import checkpoint

SHARD_SIZE = 32_768
BEAM_WIDTH = 384
TRIAL_QUERIES = 256

_REGION_KEY = ["width", "region"]
_TARGET_RECALL = 0.99
_VALUES_PER_SHARD = 16 << 20
_FEWEST_QUERIES_PER_TASK = 64
_MOST_QUERIES_PER_TASK = 8_192
_EXPANSION_BATCH_SIZE = 16


@dataclass(frozen=True)
class VectorIndex:
    """A vector index: the ``regions`` and two ordinary DataFrames that can be saved and reloaded.

    ``nodes`` has ``node``, ``width``, ``region``, ``shard``, ``first_id``, ``vector`` and
    ``neighbours`` for each distinct vector. ``members`` maps each ``vec_id`` to its ``node``.
    """

    nodes: DataFrame
    members: DataFrame
    regions: Regions


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_rounds: int = MAX_ROUNDS,
    shard_size: int = SHARD_SIZE,
    max_regions: int = MAX_REGIONS,
) -> VectorIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``.

    Identical vectors share one node, so they cannot fill each other's neighbour lists. Rows are
    deduplicated, and other columns are ignored. Only the regions are fitted on a sample.
    """
    vectors = _filter_valid_embeddings(embeddings)
    distinct_vectors = vectors.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    distinct_vectors = checkpoint(
        distinct_vectors.withColumn("node", F.xxhash64("first_id", "vector"))
    )
    members = (
        join_lookup(vectors, distinct_vectors, ["vector"])
        .select("node", "vec_id")
        .distinct()
    )
    regions = fit_regions(distinct_vectors, shard_size, max_regions)
    region_columns = {
        "width": F.size("vector"),
        "region": regions.nearest("vector", 1)[0],
    }
    assigned = checkpoint(distinct_vectors.withColumns(region_columns))
    max_shard_size = F.least(
        F.lit(shard_size), F.ceil(_VALUES_PER_SHARD / F.col("width"))
    )
    shard_counts = (
        assigned.groupBy(*_REGION_KEY)
        .count()
        .withColumn("shards", F.ceil(F.col("count") / max_shard_size))
    )
    nodes = join_lookup(assigned, shard_counts, _REGION_KEY).withColumns(
        {
            "shard": F.xxhash64(*_REGION_KEY, F.pmod("node", "shards")),
            "shard_size": F.col("count") / F.col("shards"),
        }
    )
    nodes_with_neighbours = (
        nodes.select("node", *_REGION_KEY, "shard", "first_id", "vector")
        .join(build_graph(nodes, degree, max_rounds), "node", "left")
        .withColumn("neighbours", F.coalesce("neighbours", F.array()))
    )
    return VectorIndex(checkpoint(nodes_with_neighbours), checkpoint(members), regions)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int = BEAM_WIDTH,
    visits: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found.

    ``queries`` has ``vec_id`` and ``embedding``; the row with a query's own id is excluded. Scores
    are exact inner products in double precision, and ties go to the smaller id. Queries with the
    same id share one result list. To improve recall, increase ``beam`` or set ``visits``, the
    number of regions to probe, above the result of :func:`estimate_regions_to_probe`.
    """
    visits = max(
        visits or estimate_regions_to_probe(index, queries, k),
        math.ceil((k + 1) / MIN_REGION_SIZE),
    )
    nearest_nodes = _find_nearest_nodes(
        index, _prepare_queries(queries), k + 1, visits, max(beam, k + 1)
    )
    return _rank_members(index, nearest_nodes, k)


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force :func:`search`, scanning every shard in full for each block of queries."""
    nearest_nodes = _find_nearest_nodes(
        index, _prepare_queries(queries), k + 1, len(index.regions), beam=None
    )
    return _rank_members(index, nearest_nodes, k)


def measure_recall(approx_results: DataFrame, exact_results: DataFrame) -> float:
    """Return the recall of :func:`search` against :func:`exact_search` (1 if that is empty)."""
    join_keys = ["query_id", "vec_id"]
    hits = approx_results.select(*join_keys, F.lit(1).alias("hit")).distinct()
    num_expected, num_hits = (
        exact_results.join(hits, join_keys, "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0


def estimate_regions_to_probe(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    sample_size: int = TRIAL_QUERIES,
) -> int:
    """Estimate how many of a query's nearest regions contain 99% of the true neighbours.

    The estimate comes from a brute-force search of all rows for ``sample_size`` of the queries.
    """
    num_regions = len(index.regions)
    if num_regions == 1:
        return 1
    sample_key = F.xxhash64("query_id", "vector")
    sample = checkpoint(
        _prepare_queries(queries).orderBy(sample_key).limit(sample_size)
    )
    routes = sample.select(
        "query_id", index.regions.nearest("vector", num_regions).alias("route")
    )
    (num_probes,) = (
        _find_nearest_nodes(index, sample, k + 1, num_regions, beam=None)
        .join(index.nodes.select("node", "region"), "node")
        .join(routes, "query_id")
        .agg(F.percentile(F.array_position("route", F.col("region")), _TARGET_RECALL))
        .first()
    )
    return math.ceil(num_probes or num_regions)


def _find_nearest_nodes(
    index: VectorIndex, queries: DataFrame, top_k: int, visits: int, beam: int | None
) -> DataFrame:
    """Search the shards of each query's nearest regions, replicating hot shards across tasks."""
    route = index.regions.nearest("vector", min(visits, len(index.regions)))
    routed_queries = queries.withColumn("width", F.size("vector")).withColumn(
        "region", F.explode(route)
    )
    routed_queries = checkpoint(routed_queries)
    tasks_per_region = (
        2 * queries.sparkSession.sparkContext.defaultParallelism / len(index.regions)
    )
    target_blocks = F.least(
        F.lit(tasks_per_region), F.count("*") / _FEWEST_QUERIES_PER_TASK
    )
    num_blocks = F.ceil(
        F.greatest(target_blocks, F.count("*") / _MOST_QUERIES_PER_TASK)
    )
    block_counts = routed_queries.groupBy(*_REGION_KEY).agg(num_blocks.alias("blocks"))
    shards = join_lookup(
        index.nodes.select("shard", *_REGION_KEY).distinct(), block_counts, _REGION_KEY
    )
    block = F.pmod(F.xxhash64("query_id"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    replicated_nodes = join_lookup(index.nodes, block_counts, _REGION_KEY).select(
        "shard", all_blocks, "node", "first_id", "vector", "neighbours"
    )
    candidates = (
        join_lookup(routed_queries, shards, _REGION_KEY)
        .select("shard", block, "query_id", "vector")
        .groupBy("shard", "block")
        .cogroup(
            replicated_nodes.toDF(*replicated_nodes.columns).groupBy("shard", "block")
        )
        .applyInArrow(
            lambda query_block, shard: _search_shard(query_block, shard, top_k, beam),
            "query_id bigint, node bigint, first_id bigint, score double",
        )
    )
    return _top_n_per_key(
        candidates, "query_id", [F.desc("score"), "first_id"], top_k
    ).drop("rank")


def _rank_members(index: VectorIndex, nearest_nodes: DataFrame, k: int) -> DataFrame:
    # Keep k + 1 nodes, and k + 1 members per node, because one may be the query itself.
    members = _top_n_per_key(index.members, "node", ["vec_id"], k + 1).drop("rank")
    candidates = join_lookup(nearest_nodes, members, ["node"]).where(
        F.col("vec_id") != F.col("query_id")
    )
    ranked = _top_n_per_key(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return _filter_valid_embeddings(queries).distinct().toDF("query_id", "vector")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _top_n_per_key(df: DataFrame, key: str, order_by: list, limit: int) -> DataFrame:
    """Keep the top ``limit`` rows per key. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


class _ShardGraph:
    """In-memory neighbour graph for one shard, with edges made bidirectional."""

    def __init__(
        self, nodes: np.ndarray, vectors: np.ndarray, neighbours: pa.ChunkedArray
    ):
        num_nodes = len(nodes)
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        targets, sizes = flatten_list_array(neighbours)
        sources = np.repeat(np.arange(num_nodes), sizes)
        targets = np.searchsorted(nodes, targets)
        edges = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        sources, self._targets = np.divmod(
            edges[np.diff(edges, prepend=-1) > 0], num_nodes
        )
        self._sizes = np.bincount(sources, minlength=num_nodes)
        self._starts = sizes_to_offsets(self._sizes)
        self._entries = self._cover()
        self._entry_vectors = self._vectors[self._entries]

    def walk(self, direction: np.ndarray, beam: int) -> np.ndarray:
        """Run beam search until the top ``beam`` candidates are all expanded, then return them."""
        visited = np.zeros(len(self._vectors), bool)
        expanded = visited.copy()
        last_position = np.empty(len(visited), np.int64)
        candidates = self._entries
        scores = self._entry_vectors @ direction
        visited[candidates] = True
        while True:
            if len(candidates) > beam:
                top_indices = np.argpartition(-scores, beam)[:beam]
                candidates = candidates[top_indices]
                scores = scores[top_indices]
            frontier = np.flatnonzero(~expanded[candidates])
            if not len(frontier):
                return candidates
            to_expand = candidates[
                frontier[np.argsort(-scores[frontier])[:_EXPANSION_BATCH_SIZE]]
            ]
            expanded[to_expand] = True
            neighbours = self._targets[
                concat_ranges(self._starts[to_expand], self._sizes[to_expand])
            ]
            neighbours = neighbours[~visited[neighbours]]
            last_position[neighbours] = positions = np.arange(len(neighbours))
            neighbours = neighbours[last_position[neighbours] == positions]
            visited[neighbours] = True
            candidates = np.concatenate([candidates, neighbours])
            scores = np.concatenate(
                [scores, self._vectors.take(neighbours, axis=0) @ direction]
            )

    def _cover(self) -> np.ndarray:
        """Choose a greedy dominating set, so every node is an entry point or adjacent to one."""
        covered = np.zeros(len(self._sizes), bool)
        entry_points = []
        for node in np.argsort(-self._sizes, kind="stable").tolist():
            if not covered[node]:
                entry_points.append(node)
                covered[self._targets[self._starts[node] : self._starts[node + 1]]] = (
                    True
                )
        return np.array(entry_points)


def _top_indices_with_ties(scores: np.ndarray, top_k: int) -> np.ndarray:
    """Return the indices of the ``top_k`` highest scores, including ties within rounding error."""
    kth = -min(top_k, len(scores))
    return np.flatnonzero(
        scores >= np.partition(scores, kth)[kth] - 1e-9 * np.abs(scores).max()
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, top_k: int, beam: int | None
) -> pa.Table:
    """Search the shard's graph for each query, or use brute force if ``beam`` is not set."""
    empty_ids = np.empty(0, np.int64)
    results = [(empty_ids, empty_ids, empty_ids, np.empty(0))]
    if len(queries):
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        first_ids = shard["first_id"].to_numpy()
        vectors, query_vectors = (
            flatten_list_array(t["vector"])[0].reshape(len(t), -1)
            for t in (shard, queries)
        )
        graph = _ShardGraph(nodes, vectors, shard["neighbours"]) if beam else None
        for query_id, query in zip(queries["query_id"].to_numpy(), query_vectors):
            direction = normalize_rows(query)[0]
            if graph:
                candidates = graph.walk(direction.astype(np.float32), beam)
            else:
                candidates = _top_indices_with_ties(vectors @ direction, top_k)
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1] + 0.0
            order = np.lexsort((first_ids[candidates], -scores))[:top_k]
            candidates = candidates[order]
            scores = scores[order]
            results.append(
                (
                    np.full(len(candidates), query_id),
                    nodes[candidates],
                    first_ids[candidates],
                    scores,
                )
            )
    columns = list(map(np.concatenate, zip(*results)))
    return pa.table(columns, names=["query_id", "node", "first_id", "score"])
