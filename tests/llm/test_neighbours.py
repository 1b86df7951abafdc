import math

import numpy as np
import pytest

from corridora.llm import queries
from corridora.llm.neighbours import (
    build_index,
    exact_search,
    measure_recall,
    search,
    estimate_regions_to_probe,
)
from tests.support.compare import assert_rows, collect_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids, k: int = 20
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            i: vec
            for i, vec in vectors.items()
            if i != query_id and len(vec) == len(query)
        }
        nearest = sorted(
            (-math.sumprod(query, vec), i) for i, vec in candidates.items()
        )[:k]
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    return result


def assert_recall(actual: list[tuple], vectors: dict[int, list]) -> None:
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0])
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), 1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {row["vec_id"]: row["embedding"] for row in table(data_dir, "embeddings")}
    assert_recall(collect_rows(queries.nearest_neighbours(spark, data_dir)), vectors)


def test_recall_across_shards_with_clusters_varying_norms_and_duplicates(frame):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16)).repeat(60, axis=0) + rng.normal(
        0, 0.1, (2400, 16)
    )
    points *= rng.lognormal(0, 0.5, (2400, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = frame(vectors.items(), SCHEMA)
    index = build_index(embeddings_df, degree=10, shard_size=900)
    assert (
        index.nodes.select("shard").distinct().count() == 2
        and index.members.count() == 2400
    )
    assert_recall(
        collect_rows(search(index, embeddings_df.where("vec_id % 20 = 0"), beam=60)),
        vectors,
    )


@pytest.mark.parametrize(
    "scatter, expected_visits", [(0.1, range(1, 4)), (100, range(7, 11))]
)
def test_search_probes_only_enough_regions_for_target_recall(
    frame, scatter, expected_visits
):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(50, 32)).repeat(40, axis=0) + rng.normal(
        0, scatter, (2000, 32)
    )
    vectors = {**dict(enumerate(points.tolist())), 5_000: [1.0, 2.0], 5_001: [3.0, 4.0]}
    embeddings_df = frame(vectors.items(), SCHEMA)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    index = build_index(embeddings_df, max_rounds=1, shard_size=200)
    assert (
        len(index.regions) == 10
        and estimate_regions_to_probe(index, queries_df) in expected_visits
    )
    assert_recall(collect_rows(search(index, queries_df)), vectors)
    exact_df = exact_search(index, queries_df)
    single_probe_df = search(index, queries_df, visits=1)
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0])
    assert_rows(exact_df, expected)
    true_positives = {row[::2] for row in collect_rows(single_probe_df)} & {
        row[::2] for row in expected
    }
    assert measure_recall(single_probe_df, exact_df) == len(true_positives) / len(
        expected
    )


def test_nn_descent_converges_from_random_graph_to_knn_graph(frame):
    points = np.random.default_rng(4).normal(size=(1500, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-points @ points.T)[:, 1:9].tolist()

    def measure_graph_recall(rounds: int) -> float:
        nodes = build_index(
            frame(enumerate(points.tolist()), SCHEMA), 8, rounds
        ).nodes.collect()
        vec_ids = {node.node: node.first_id for node in nodes}
        return np.mean(
            [
                vec_ids[neighbour] in nearest[node.first_id]
                for node in nodes
                for neighbour in node.neighbours
            ]
        )

    assert measure_graph_recall(0) < 0.1 and measure_graph_recall(8) > 0.95


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(frame):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 5.0],
        2: [1.0, -5.0],
        3: [1.0, 0.0],
        -4: [-2.0, 0.0],
    }
    valid_vectors |= {5: [1e30, 0.0], 6: [1e-30, 0.0], 7: [1.0, 2.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 20),
        (None, [9.0, 9.0]),
        (1, valid_vectors[1]),
    ]
    embeddings_df = frame([*valid_vectors.items(), *edge_case_rows], SCHEMA)
    index = build_index(embeddings_df)
    for search_fn in (search, exact_search):
        assert_rows(
            search_fn(index, embeddings_df),
            brute_force_neighbours(valid_vectors, valid_vectors),
        )


def test_empty_index_returns_no_neighbours(frame):
    assert search(build_index(frame([], SCHEMA)), frame([(0, [1.0])], SCHEMA)).isEmpty()
