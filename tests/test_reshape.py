import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from corridora.operators import reshape
from corridora.operators.roles import (
    conform_summary,
    resolve_role_positions,
    select_by_role,
)
from corridora.operators.staging import stage_census, stage_stock
from tests.support.compare import assert_rows
from tests.support.plain_readers import match_role_columns

HEADERS = [
    " Destination_Region",
    "DESTINATION",
    "Location code of destination",
    "origin_code",
    "Place of origin",
    "Origin",
    "release date",
    "Period",
    "Total Migrants",
    "total_migrants",
    "Subtotal",
    "Female migrants",
    "Male migrants",
    "female and male",
    "",
]


def test_strip_headers_preserves_case(spark):
    assert reshape.strip_headers(spark.range(1).toDF("\t Year ")).columns == ["Year"]


def test_rename_by_position_ignores_headers_and_extra_columns(spark):
    header = ["", "2020", "2020", "id", "file"]
    sheet_df = spark.createDataFrame([("a", "1", "2", "x", "f")]).toDF(*header)
    renamed_df = reshape.rename_by_position(
        sheet_df, ["id"], ["m", "f"], [2020], carry=["file"]
    )
    assert renamed_df.first().asDict() == {
        "id": "a",
        "m_2020": "1",
        "f_2020": "2",
        "file": "f",
    }
    with pytest.raises(ValueError, match="31 columns"):
        reshape.rename_by_position(sheet_df)


@given(
    st.lists(st.tuples(*[st.none() | st.integers(-9, 9)] * 4), min_size=20, max_size=20)
)
def test_unpivot_pivot_round_trip_preserves_years_with_null_measures(spark, measures):
    layout = (["id"], ["a", "b"], [1, 2])
    rows = [(row_id, *row) for row_id, row in enumerate(measures)]
    wide_df = spark.createDataFrame(rows, "id int, a_1 int, a_2 int, b_1 int, b_2 int")
    long_df = reshape.unpivot_measures(wide_df, *layout)
    assert long_df.count() == 2 * len(rows)
    assert_rows(reshape.pivot_measures(long_df, *layout), rows)


def test_union_by_name_preserves_first_seen_column_order_and_duplicates(spark):
    first_df = spark.createDataFrame([("USA", "10")] * 2, ["country", "number"])
    second_df = spark.createDataFrame([("3", "F")], ["number", "sex"])
    third_df = spark.createDataFrame([("30", "NA")], ["age", "country"])
    union_df = reshape.union_by_name([first_df, second_df, third_df])
    assert union_df.columns == ["country", "number", "sex", "age"]
    expected = [("USA", "10", None, None)] * 2 + [
        (None, "3", "F", None),
        ("NA", None, None, "30"),
    ]
    assert_rows(union_df, expected)
    with pytest.raises(ValueError):
        reshape.union_by_name([])


@given(
    st.lists(st.lists(st.sampled_from(HEADERS), max_size=9), min_size=50, max_size=50)
)
def test_resolve_role_positions_matches_reference(spark, headers):
    df = spark.createDataFrame(
        [(header,) for header in headers], "header array<string>"
    )
    for header, positions in df.select(
        "header", resolve_role_positions("header")
    ).collect():
        assert {
            role: pos and pos - 1 for role, pos in positions.items()
        } == match_role_columns(header)


@given(st.permutations(HEADERS))
def test_select_by_role_matches_reference(spark, header):
    df = spark.createDataFrame([tuple(range(len(header)))]).toDF(*header)
    assert select_by_role(df).first().asDict() == match_role_columns(header)


def test_conform_summary_casts_columns_and_does_not_match_female_as_male(spark):
    header = [
        "Destination_Region",
        "Origin_Region",
        "Period",
        "Total Migrants",
        "Female",
    ]
    df = spark.createDataFrame(
        [("A", "", "2020.0", "5", "2"), ("A", "B", "bad", None, "")], header
    )
    summary_df = conform_summary(df)
    assert [dtype for _, dtype in summary_df.dtypes] == ["string"] * 4 + ["int"] + [
        "double"
    ] * 3
    assert_rows(summary_df, [("A", None, "", None, 2020, 5.0, None, 2.0)])
    with pytest.raises(ValueError, match="year"):
        conform_summary(df.drop("Period"))
    with pytest.raises(PySparkException, match="Cannot read 'bad'"):
        conform_summary(df.fillna("1")).collect()


def test_staging_adds_missing_columns_and_is_idempotent(spark):
    columns = [
        "destination",
        "origin",
        "destination_code",
        "origin_code",
        "year",
        "total",
    ]
    stock_df = spark.createDataFrame(
        [("", " ", 620, 76, "2020", 3, 1, 2)], [*columns, "male", "female"]
    )
    expected = [("", " ", "620", "76", 2020, 3.0, 1.0, 2.0, None, None)]
    assert_rows(stage_stock(stage_stock(stock_df)), expected)
    census_df = stage_census(
        spark.createDataFrame([("BRA", ""), ("BRA", None)], ["coub", "number"])
    )
    assert_rows(
        census_df.select("origin_country_code", "total_migrants", "sex"),
        [("BRA", "", None)],
    )
