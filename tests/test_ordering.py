import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.jobs.reports import publish_sorted
from corridora.operators.ordering import with_row_number_and_lead, number_rows, preview
from corridora.sources.tables import read_table
from tests.support.compare import assert_rows


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_nulls_sort_last_in_both_directions_and_strings_sort_by_code_point(spark):
    labels = ["B", "a", "\uffff", "\U0001f30e"]
    df = spark.createDataFrame([(label,) for label in [None, *labels]], ["x"])
    assert [row.x for row in preview(df, ["x"]).collect()] == [*labels, None]
    assert [row.x for row in preview(df, ["-x"], 4).collect()] == labels[::-1]


def test_rows_are_numbered_across_range_partitions(spark):
    numbered_df = number_rows(spark.range(1000), ["-id"])
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_rows(numbered_df, [(n + 1, 999 - n) for n in range(1000)], ordered=True)


def test_row_number_and_lead_match_window_when_groups_span_partitions(spark):
    rng = random.Random(1)
    groups = [None] * 90 + ["hot"] * 300 + [str(rng.randrange(30)) for _ in range(200)]
    rows = [(group, rng.choice([None, 1, 2, 3]), n) for n, group in enumerate(groups)]
    df = spark.createDataFrame(rows, "key string, at int, id int")
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("at"), "id")
    expected_df = df.select("*", F.row_number().over(window), F.lead("at").over(window))
    assert_rows(
        with_row_number_and_lead(df, ["key"], ["at", "id"], "number", "next_at"),
        expected_df,
    )


def test_report_preserves_order_and_spreads_tied_rows_across_files(
    spark, tiny_dir, warehouse
):
    stock_df = read_table(spark, tiny_dir, "stock_rows")
    tied_values = {"year": 2020, "total": 1.0, "destination": "A", "origin": "B"}
    tied_df = stock_df.withColumns(
        {name: F.lit(value) for name, value in tied_values.items()}
    )
    row_count = publish_sorted(stock_df.union(tied_df), warehouse).count()
    report_path = warehouse.table(names.SORTED_REPORT).location()
    metadata_columns = ["_metadata.file_name", "_metadata.row_index"]
    stored_df = spark.read.parquet(report_path).select(*metadata_columns, "position")
    assert [row.position for row in sorted(stored_df.collect())] == list(
        range(1, row_count + 1)
    )
    assert (
        stored_df.groupBy("file_name").count().agg(F.max("count")).first()[0]
        < row_count / 4
    )
