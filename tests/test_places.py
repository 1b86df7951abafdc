"""Test hierarchy and graph operators against NumPy and pure-Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corridora.operators import hierarchy, network
from corridora.operators.sparse import SparseMatrix, create_iteration_session
from corridora.plans import places
from corridora.plans.sql_fragments import CORRIDOR_YEAR_TOTALS
from tests.support.builders import make_figures_df
from tests.support.compare import assert_rows, collect_rows, run_sql

LINKS_SQL = f"""
SELECT origin_code, destination_code, total FROM {CORRIDOR_YEAR_TOTALS}
WHERE year = 2024 AND origin_code <> destination_code AND total > 0
"""


def make_links_df(spark, edges):
    return network.links(
        make_figures_df(spark, [(o, d, 2024, total) for o, d, total in edges]), 2024
    )


def exact_page_rank(edges):
    codes = sorted({code for edge in edges for code in edge[:2]})
    weights = np.zeros((len(codes), len(codes)))
    for origin, destination, total in edges:
        weights[codes.index(destination), codes.index(origin)] = total
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(codes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            codes, np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes)))
        )
    )


def reference_connected_components(edges):
    top_destinations = {
        o: d
        for o, d, _ in sorted(edges, key=lambda edge: (-edge[2], edge[1]), reverse=True)
    }
    components = {code: {code} for edge in edges for code in edge[:2]}
    for origin, destination in top_destinations.items():
        merged = components[origin] | components[destination]
        components |= dict.fromkeys(merged, merged)
    return [
        (code, top_destinations.get(code), min(nodes), len(nodes))
        for code, nodes in components.items()
    ]


def reference_cell_estimates(cells, iterations):
    estimates = [cell[2] for cell in cells]
    for axis in (0, 1) * iterations:
        margins, targets = Counter(), Counter()
        for cell, estimate in zip(cells, estimates):
            margins[cell[axis]] += estimate
            targets[cell[axis]] += cell[3]
        estimates = [
            e * targets[cell[axis]] / margins[cell[axis]]
            for cell, e in zip(cells, estimates)
        ]
    return [(*cell, estimate) for cell, estimate in zip(cells, estimates)]


def test_find_ancestors_traverses_long_chains_and_stops_at_cycles(spark):
    parents = {f"c{n}": f"c{n + 1}" for n in range(20)}
    parents |= {"tail": "a", "a": "b", "b": "c", "c": "a", "self": "self", "top": None}
    primary_df = spark.createDataFrame(
        list(parents.items()), ["location_code", "parent_code"]
    )
    fallback_df = spark.createDataFrame([("top", "a"), ("a", "top")], primary_df.schema)
    expected = set()
    for place in parents:
        path = [place]
        while (parent := parents.get(path[-1])) and parent not in path:
            path.append(parent)
            expected.add((place, parent))
    assert_rows(
        hierarchy.find_ancestors(hierarchy.get_place_parents(primary_df, fallback_df)),
        expected,
    )


def test_nested_places_are_not_double_counted(spark):
    edges = [
        ("town", "land"),
        ("city", "land"),
        ("land", "world"),
        ("x", "y"),
        ("y", "x"),
    ]
    parents_df = spark.createDataFrame(edges, ["place", "parent"])
    totals = {"town": 1, "city": 2, "world": 10, "unlisted": 100, "x": 1000, "y": 1000}
    stock_df = make_figures_df(
        spark, [("76", place, 2020, total) for place, total in totals.items()]
    )
    assert_rows(
        hierarchy.net_outflow(stock_df, parents_df), [("76", 2020, 2113, 110, 4)]
    )
    expected_rollup = [(place, "76", 2020, 3, 2) for place in ("land", "world")]
    assert_rows(hierarchy.roll_up(stock_df, parents_df), expected_rollup)


def test_page_rank_on_sample_data_is_within_tolerance(spark, rough_dir):
    scores = dict(collect_rows(places.rank_places_by_pull(spark, rough_dir)))
    assert scores == pytest.approx(
        exact_page_rank(run_sql(rough_dir, LINKS_SQL).fetchall()), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_with_sharded_hub_dangling_nodes_and_cycle(spark):
    edges = [("hub", str(n), n + 1) for n in range(30)] + [
        (str(n), "hub", 1) for n in range(9)
    ]
    edges += [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("0", "a", 5)]
    scores_df = network.page_rank(make_links_df(spark, edges), entries_per_task=20)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    assert scores_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


def test_skewed_source_is_spread_across_partitions(spark):
    entries_df = spark.range(4000).selectExpr("'hub'", "string(id)", "1.0D")
    vector_df = spark.createDataFrame([("hub", 2.0)], ["place", "value"])
    with SparseMatrix(
        create_iteration_session(entries_df, 250), entries_df, 250
    ) as matrix:
        assert max(matrix._entries.rdd.glom().map(len).collect()) < 1300
        product_df = matrix.times(vector_df, F.expr("sum(value * weight) AS value"))
        assert_rows(product_df.groupBy("value").count(), [(2, 4000)])


def test_migration_systems_on_sample_data_match_reference(spark, data_dir):
    expected = reference_connected_components(run_sql(data_dir, LINKS_SQL).fetchall())
    assert_rows(places.migration_systems(spark, data_dir), expected)


def test_migration_systems_with_long_chains_cycles_and_ties(spark):
    codes = [str(n) for n in random.Random(3).sample(range(1000), 150)]
    chain = codes[:70]
    cyclic_path = [*codes[70:], codes[113]]
    edges = [(o, d, 5) for path in (chain, cyclic_path) for o, d in zip(path, path[1:])]
    edges += [(chain[0], "lonely", 1), ("torn", "y", 2), ("torn", "x", 2)]
    assert_rows(
        network.find_migration_systems(make_links_df(spark, edges)),
        reference_connected_components(edges),
    )


def test_matrix_balancing_on_sample_data_matches_reference(spark, rough_dir):
    cells_sql = f"""
        SELECT origin_code, destination_code, a.total, b.total
        FROM {CORRIDOR_YEAR_TOTALS} a JOIN {CORRIDOR_YEAR_TOTALS} b USING (origin_code, destination_code)
        WHERE a.year = 2020 AND b.year = 2024 AND a.total > 0 AND b.total > 0
    """
    expected = reference_cell_estimates(run_sql(rough_dir, cells_sql).fetchall(), 20)
    assert_rows(places.balance_stock_matrix(spark, rough_dir), expected)


def test_matrix_balancing_with_sharded_origins(spark):
    cells = [
        (o, str(n), n + ord(o), 1 + n * ord(o) % 7) for o in "ab" for n in range(12)
    ]
    rows = [
        (o, d, year, t) for o, d, *totals in cells for year, t in zip((1, 2), totals)
    ]
    balanced_df = network.balance_matrix(
        make_figures_df(spark, rows), 1, 2, 2, entries_per_task=8
    )
    assert_rows(balanced_df, reference_cell_estimates(cells, 2))


@pytest.mark.parametrize(
    "query", [places.rank_places_by_pull, places.migration_systems]
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
