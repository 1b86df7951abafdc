from bisect import bisect_left, bisect_right

import pytest

from corridora.operators.sketches import (
    estimate_distinct_destinations,
    estimate_size_quantiles,
)
from corridora.plans import corridors
from corridora.plans.sql_fragments import HAS_FULL_KEY
from tests.support.builders import make_figures_df
from tests.support.compare import assert_rows, collect_rows, run_sql


def test_approx_distinct_destinations_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT origin_code, year, count(*), count(DISTINCT destination_code) FROM stock_rows
        WHERE {HAS_FULL_KEY} AND total > 0 GROUP BY origin_code, ROLLUP (year)
    """
    expected = {row[:3]: row[3] for row in run_sql(data_dir, exact_sql).fetchall()}
    estimates_df = corridors.approx_distinct_destinations(spark, data_dir)
    actual = {row[:3]: row[3] for row in collect_rows(estimates_df)}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_empty_string_code_counts_as_a_destination(spark):
    estimates_df = estimate_distinct_destinations(
        make_figures_df(spark, [("76", "", 2020, 1)] * 2)
    )
    assert_rows(estimates_df, [("76", 2020, 2, 1), ("76", None, 2, 1)])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, rough_dir):
    exact_sql = """
        SELECT year, coalesce(data_type, 'unknown'), count(*), list(total ORDER BY total)
        FROM stock_rows WHERE year IS NOT NULL AND total IS NOT NULL GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in run_sql(rough_dir, exact_sql).fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(corridors.approx_stock_quantiles(spark, rough_dir))
    }
    assert actual.keys() == groups.keys()
    for key, totals in groups.items():
        tolerance = 0.001 * len(totals) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), actual[key]):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_sketches_stay_within_error_bounds_on_one_large_group(spark):
    stock_df = spark.range(1, 200_001).selectExpr(
        "'76' AS origin_code",
        "string(id) AS destination_code",
        "2020 AS year",
        "double(id) AS total",
        "'B' AS data_type",
    )
    assert estimate_distinct_destinations(stock_df).first()[-1] == pytest.approx(
        200_000, rel=0.05
    )
    assert estimate_size_quantiles(stock_df).first()[-3:] == pytest.approx(
        (100_000, 180_000, 198_000), abs=201
    )
