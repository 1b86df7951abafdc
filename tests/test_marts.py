"""Test marts, top-N rankings, totals and growth on small inputs with hand-computed results."""

import pytest

from corridora.jobs import names
from corridora.jobs.models import build_model
from corridora.jobs.summaries import summarize_census
from corridora.operators import marts, ranking
from corridora.operators.growth import growth_report
from corridora.operators.quality import validate_stock
from corridora.operators.roles import conform_summary
from corridora.operators.staging import stage_census, stage_stock
from corridora.operators.totals import grand_total, sum_by_all_columns
from corridora.sources.tables import read_table
from corridora.storage.quarantine import filter_valid, filter_rejected
from tests.support.builders import make_figures_df
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def stock(spark):
    return spark.createDataFrame(
        [
            ("Portugal", "620", "Brazil", "76", "B", 2020, 100, 40, 60),
            ("Portugal", "620", "Brazil", "76", "B", 2024, 200, 90, 110),
            ("Japan", "392", "BRAZIL*", "76", "C", 2020, 60, 40, None),
            ("Japan", "392", "Brazil", "76", "C", 2024, 0, 0, 0),
            ("Italy", "380", "Brazil", "76", None, 2020, None, 8, 4),
            ("Spain", "724", "Brasil", "BRA", "unknown", 2020, 30, 10, 20),
            ("Spain", "724", "Peru", "604", "B", 2020, 500, 200, 300),
            (None, None, "Brazil", "76", "B", 2020, 7, 3, 4),
        ],
        "destination string, destination_code string, origin string, origin_code string, "
        "data_type string, year int, total int, male int, female int",
    )


def test_stock_features_are_null_when_total_is_null_or_zero(stock):
    features_df = marts.stock_features(stage_stock(stock))
    assert_rows(
        features_df.select("total", *features_df.columns[-4:]),
        [
            (100, 0.4, 0.6, -20, -0.2),
            (200, 0.45, 0.55, -20, -0.1),
            (60, 2 / 3, None, None, None),
            (0, None, None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_yearly_ratios_are_ratios_of_sums(stock):
    expected = [(2020, 160, 88, 64, 0.55, 0.4), (2024, 200, 90, 110, 0.45, 0.55)]
    assert_rows(marts.outflow_by_year(stage_stock(stock)), expected, ordered=True)
    peru_outflow_df = marts.outflow_by_year(stage_stock(stock), "PERU")
    assert_rows(peru_outflow_df, [(2020, 500, 200, 300, 0.4, 0.6)])


def test_destination_with_null_total_sorts_last_within_year(stock):
    rows = marts.outflow_by_destination(stage_stock(stock)).collect()
    assert [
        row.destination for row in rows
    ] == "Portugal Japan Italy Portugal Japan".split()


def test_null_data_type_is_grouped_with_unknown(stock):
    totals_df = marts.sex_totals_by_type(stage_stock(stock))
    assert totals_df.count() == 5
    assert_rows(
        totals_df.where("total_migrants = 30"), [(2020, 30, 18, 24, 2, 0.6, 0.8)]
    )


def test_top_n_rankings_match_origin_by_name_or_code(stock):
    summary_df = conform_summary(stock)
    assert [row.total for row in ranking.top_flows(summary_df, 2).collect()] == [
        500,
        200,
    ]
    overall_df = ranking.top_destinations(summary_df).select("destination", "total")
    assert_rows(
        overall_df,
        [("Portugal", 300), ("Japan", 60), ("Spain", 30), (None, 7)],
        ordered=True,
    )
    latest_df = ranking.top_destinations_in_year(summary_df, 2024).select(
        "destination", "total", "year"
    )
    assert_rows(latest_df, [("Portugal", 200, 2024), ("Japan", 0, 2024)], ordered=True)
    assert ranking.top_destinations_in_year(summary_df, 1900).isEmpty()


def test_census_sums_distinguish_null_from_empty_and_quarantine_invalid_counts(
    spark, warehouse
):
    records = [
        ("", "10"),
        ("", "-1 "),
        (None, " "),
        ("a", ".."),
        ("a", ".."),
        ("", None),
    ]
    census_df = spark.createDataFrame(records, ["coub", "number"])
    sums_df = sum_by_all_columns(census_df)
    assert_rows(filter_valid(sums_df), [("", 9), (None, None)])
    assert_rows(
        filter_rejected(sums_df).drop("total"), [("a", "unreadable_number", "..", 2)]
    )
    assert_rows(grand_total(census_df), [(9, 2, 2, 2)])
    with pytest.raises(ValueError, match="number"):
        summarize_census(census_df.toDF("coub", "Number"), warehouse)


def test_education_features_match_exactly_where_census_features_match_loosely(
    spark, warehouse
):
    census_df = spark.createDataFrame(
        [
            ("BRA", "Tertiary", "Male", "3", "2005-06"),
            ("Brazil", "TERTIARY", "female", "1", "2005"),
            ("BRA", "Tertiary", "Male", "", "undated"),
            ("BRA", "Primary", "Male", "<5", "2005"),
            ("Gibraltar", "Tertiary", "Male", "9", "2005"),
        ],
        ["coub", "edu_lfs", "sex", "number", "data_period"],
    )
    assert marts.census_features(stage_census(census_df)).count() == 5
    assert_rows(
        build_model("mart_education_features", census_df, warehouse),
        [
            (2005, "high education", 4, 3, 1, 2, 0.75, 0.25),
            (None, "high education", None, None, None, 1, None, None),
        ],
    )
    rejected_df = warehouse.table(
        names.mart_table_name("mart_education_features")
    ).quarantined()
    assert_rows(
        rejected_df.select("reason", "record.total_migrants"),
        [("unreadable_number", "<5")],
    )


def test_growth_rate_is_null_when_previous_total_is_zero_or_null(spark):
    high, low = "high education", "low education"
    totals = [(2015, high, 100), (2024, high, 150), (None, high, 30)]
    totals += [(2010, low, 0), (2015, low, 40), (2020, low, None), (2024, low, 90)]
    features_df = spark.createDataFrame(
        totals, ["year", "education_group", "total_migrants"]
    )
    assert_rows(
        growth_report(features_df),
        [
            (2024, high, 150, 100, 50, 0.5, 1),
            (2024, low, 90, None, None, None, 0),
            (2020, low, None, 40, None, None, 0),
            (2015, high, 100, None, None, None, 1),
            (2015, low, 40, 0, 40, None, 0),
            (2010, low, 0, None, None, None, 0),
            (None, high, 30, 150, -120, -0.8, 1),
        ],
        ordered=True,
    )


def test_destinations_for_half_handles_tied_and_near_equal_totals(spark):
    sizes = {
        "equal": [5] * 8,
        "close": [10_003, 10_002, 10_001, 10_000, 5],
        "one": [4, 2, 2, -9],
    }
    stock_df = make_figures_df(
        spark,
        [
            (name, str(i), 2020, size)
            for name in sizes
            for i, size in enumerate(sizes[name])
        ],
    )
    concentration_df = ranking.destination_concentration(stock_df)
    assert_rows(
        concentration_df.select(
            "origin_code", "destination_count", "destinations_for_half"
        ),
        [("equal", 8, 4), ("close", 5, 3), ("one", 3, 1)],
    )


def test_concentration_sums_duplicate_keys_and_skips_incomplete_rows(spark):
    duplicates = [("a", "x", 2020, 3)] * 2 + [
        ("a", "y", 2020, total) for total in (5, -3, None)
    ]
    incomplete = [("a", None, 2020, 9), (None, "x", 2020, 9), ("a", "x", None, 9)]
    non_positive = [("a", "z", 2020, 0), ("b", "x", 2020, -1)]
    sizes = [1000.5, 1000.25, 1000.25, 1000, 0.5]
    fractional = [("", str(i), 2020, size) for i, size in enumerate(sizes)]
    stock_df = make_figures_df(
        spark, duplicates + incomplete + non_positive + fractional
    )
    shares = [size / sum(sizes) for size in sizes]
    assert_rows(
        ranking.destination_concentration(stock_df),
        [
            ("a", 2020, 2, 8.0, 0.75, 0.625, 1),
            (
                "",
                2020,
                5,
                sum(sizes),
                max(shares),
                sum(share**2 for share in shares),
                2,
            ),
        ],
    )
    assert ranking.destination_concentration(stock_df.limit(0)).isEmpty()


def test_validation_lists_all_violations_and_preserves_row_count(spark):
    rows = [("a", "other", 2020, total) for total in (2, -1, None)]
    rows += [("a", "same", 2020, 2), ("a", "same", 2020, 2), ("a", None, 2020, 2)]
    stock_df = make_figures_df(spark, rows).selectExpr("*", "1 male", "1 female")
    validated_df = validate_stock(stock_df)
    assert filter_valid(validated_df).count() == 2
    assert sorted(row.reason for row in filter_rejected(validated_df).collect()) == [
        "conflict",
        "missing_key",
        "missing_total",
        "negative,sex_mismatch,conflict",
    ]


def test_totals_reconcile_across_aggregation_levels(spark, rough_dir):
    staged_df = stage_stock(read_table(spark, rough_dir, "stock_rows"))
    rollup_df = (
        marts.outflow_by_destination(staged_df).groupBy("year").sum(*marts.SEX_TOTALS)
    )
    assert_rows(
        rollup_df, marts.outflow_by_year(staged_df).select("year", *marts.SEX_TOTALS)
    )
    census_df = read_table(spark, rough_dir, "census_records")
    census_total_df = filter_valid(sum_by_all_columns(census_df)).groupBy().sum("total")
    assert_rows(census_total_df, grand_total(census_df).select("total"))
