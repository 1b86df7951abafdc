"""Test time series, balances, rates and reconciliations against hand-calculated results."""

import pytest

from corridora.operators import audits, census, corridors, hierarchy
from corridora.operators.joins import join_lookup
from corridora.operators.totals import grand_total, sum_by_all_columns
from corridora.storage.quarantine import filter_valid
from tests.support.builders import make_figures_df
from tests.support.compare import assert_rows


def make_census_df(spark, records):
    """Build census rows from (birth country, residence, period, education, overqualified, count)."""
    columns = [
        "coub",
        "country",
        "data_period",
        "edu_lfs",
        "overqualified",
        "number",
        "sex",
    ]
    return spark.createDataFrame([(*record, "Female") for record in records], columns)


def test_interpolates_linearly_between_snapshot_years(spark):
    stock = [
        ("a", "b", 2020, 4),
        ("a", "b", 2020, 6),
        ("a", "b", 2024, 0),
        ("a", "c", 1990, 7),
    ]
    assert_rows(
        corridors.interpolate_years(make_figures_df(spark, stock)).drop("origin_code"),
        [
            ("b", 2020, 10, True),
            ("b", 2021, 7.5, False),
            ("b", 2022, 5, False),
            ("b", 2023, 2.5, False),
            ("b", 2024, 0, True),
            ("c", 1990, 7, True),
        ],
    )


def test_forecast_requires_three_years_and_clamps_at_zero(spark):
    series = {
        "bumpy": (0, 30, 30),
        "falling": (20, 10, 0),
        "flat": (5, 5, 5),
        "short": (1, 2),
    }
    stock = [
        ("a", name, year, total)
        for name, totals in series.items()
        for year, total in zip((2000, 2010, 2020), totals)
    ]
    assert_rows(
        corridors.forecast_trend(make_figures_df(spark, stock)).drop("origin_code"),
        [
            ("bumpy", 3, 1.5, 50, 0.75),
            ("falling", 3, -1, 0, 1),
            ("flat", 3, 0, 5, None),
        ],
    )


def test_bilateral_balance_nets_corridor_against_its_reverse(spark):
    stock = [
        ("a", "b", 1, 30),
        ("a", "b", 1, 10),
        ("b", "a", 1, 10),
        ("c", "a", 1, 5),
        ("c", "c", 1, 9),
    ]
    assert_rows(
        corridors.bilateral_balance(make_figures_df(spark, stock)),
        [("a", "b", 1, 40, 10, 30, 0.25), ("a", "c", 1, None, 5, -5, None)],
    )


def test_reconciles_parent_against_direct_children_only(spark):
    edges = [("town", "land"), ("land", "world"), ("isle", "world")]
    parents_df = spark.createDataFrame(edges, ["place", "parent"])
    totals = {
        1: {"town": 4, "land": 10, "isle": 2, "world": 11},
        2: {"town": 3, "land": 3.5},
    }
    stock = [
        ("a", place, year, total)
        for year in totals
        for place, total in totals[year].items()
    ]
    assert_rows(
        hierarchy.reconcile_parents(make_figures_df(spark, stock), parents_df).drop(
            "origin_code"
        ),
        [
            ("land", 1, 10, 4, 1, 6, "unallocated"),
            ("world", 1, 11, 12, 2, -1, "exceeded"),
            ("land", 2, 3.5, 3, 1, 0.5, "match"),
        ],
    )


def test_reconciles_stock_and_census_across_country_aliases(spark):
    countries = [("76", "BRA", "Brazil", "country"), ("604", "PER", "Peru", "country")]
    locations_df = spark.createDataFrame(
        countries, ["location_code", "alpha_code", "name", "kind"]
    )
    stock = [("76", "604", 2010, 30), ("bra", "x", 2010, 10), ("76", "BRA", 2010, 99)]
    records = [
        ("Brazil", "PER", "2010-11", "", "", "50"),
        ("BRA", "brazil", "2010", "", "", "99"),
        ("PER", "BRA", "2015", "", "", "7"),
        ("PER", "BRA", "undated", "", "", "99"),
    ]
    assert_rows(
        audits.reconcile_sources(
            make_figures_df(spark, stock), make_census_df(spark, records), locations_df
        ),
        [("76", 2010, 40, 50, 10, 1.25), ("604", 2015, None, 7, None, None)],
    )


def test_overqualification_gap_compares_migrants_with_native_born(spark):
    counts = [
        ("BRA", "PRT", "Yes", "30"),
        ("bra", "PRT", "No", "10"),
        ("BRA", "PRT", "", "99"),
        ("PRT", "PRT", "Yes", "10"),
        ("PRT", "PRT", "No", "90"),
        ("BRA", "PER", "No", "5"),
    ]
    records = [
        (origin, residence, "2010", "", flag, n)
        for origin, residence, flag, n in counts
    ]
    assert_rows(
        census.overqualification_gap(make_census_df(spark, records)),
        [
            ("2010", "prt", "bra", 40, 0.75, 0.1, 0.65),
            ("2010", "per", "bra", 5, 0, None, None),
        ],
    )


def test_emigration_rate_is_null_without_resident_population(spark):
    counts = [
        ("BRA", "Tertiary", "75"),
        ("PRT", "tertiary", "20"),
        ("PER", "Tertiary", "5"),
        ("PER", "Tertiary", ".."),
        ("BRA", "Primary", "8"),
        ("PRT", "None", "3"),
    ]
    records = [
        ("BRA", residence, "2010", level, "", n) for residence, level, n in counts
    ]
    assert_rows(
        census.emigration_rates(make_census_df(spark, records)).drop("origin", "year"),
        [
            ("high education", 75, 25, 0.25),
            ("low education", 8, None, 0),
            ("unknown", None, 3, None),
        ],
    )


@pytest.mark.parametrize("name", ["people", "Text", "n", "home language"])
def test_sums_accept_any_key_name(spark, name):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "2")], [name, "number"])
    assert_rows(filter_valid(sum_by_all_columns(df)), [("a", 3), ("b", 2)])
    assert_rows(grand_total(df, name), [(None, 0, 0, 3)])
    with pytest.raises(ValueError, match="Rename"):
        sum_by_all_columns(df.toDF("total", "number"))


@pytest.mark.parametrize("key", ["home language", "income.band", "other_key_0"])
def test_joins_accept_any_key_name(spark, key):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], [key, "n"])
    lookup_df = spark.createDataFrame([("a", "x"), (None, "y")], [key, "fact"])
    assert_rows(join_lookup(df, lookup_df, [key]), [("a", 1, "x"), (None, 2, "y")])
