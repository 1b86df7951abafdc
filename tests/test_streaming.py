"""Test streaming parity with batch results, incremental updates and restart recovery."""

import os
from datetime import date

import pytest

from corridora.plans import models, streams
from corridora.plans.sql_fragments import NUMBER
from corridora.streaming import arrivals, corrections
from tests.support.builders import (
    make_files_df,
    make_revision,
    make_revisions_df,
    make_sheet_row,
    stopped_before_publishing,
    make_workbook,
    write_tree,
)
from tests.support.compare import assert_matches_sql, assert_rows


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_input_batch(df, input_dir, table_name):
    df.coalesce(1).write.mode("append").parquet(f"{input_dir}/{table_name}.parquet")


def test_streamed_sample_census_matches_batch_totals(spark, data_dir, loaded_dir):
    totals_sql = f"""
        SELECT data_period, coub, count(*) AS record_count, sum({NUMBER}) AS total
        FROM census_records GROUP BY ALL
    """
    assert_matches_sql(
        streams.stream_census_files(spark, data_dir), loaded_dir, totals_sql
    )


def test_streamed_sample_workbooks_match_batch_mart(spark, data_dir, loaded_dir):
    totals_df = streams.stream_workbook_outflow(spark, data_dir)
    assert_matches_sql(totals_df, loaded_dir, models.OUTFLOW_BY_YEAR_SQL)


def test_census_folder_loads_exactly_once_despite_restart_and_old_mtime(
    spark, warehouse, tmp_path
):
    def run_stream():
        arrivals.start_folder_stream(tmp_path / "drops", warehouse).awaitTermination()

    first_batch = {
        "1/2000 01/a.csv": "coub,number\nBRA,1\n,..",
        "1/2000 01/b.csv": "number\n2\n3,4",
    }
    write_tree(tmp_path / "drops", first_batch)
    run_stream()
    write_tree(tmp_path / "drops", {"2/2000 01/a.csv": "new,number,coub\nx,10,BRA"})
    os.utime(tmp_path / "drops/2/2000 01/a.csv", (1e8, 1e8))
    with stopped_before_publishing(arrivals.CENSUS_TOTALS_TABLE):
        run_stream()
    run_stream()
    expected_totals = [
        ("2000 01", "BRA", 2, 11),
        ("2000 01", "", 1, None),
        ("2000 01", None, 1, 2),
    ]
    assert_rows(warehouse.table(arrivals.CENSUS_TOTALS_TABLE).read(), expected_totals)
    census_table = warehouse.table(arrivals.CENSUS_TABLE)
    assert (census_table.read().count(), census_table.quarantined().count()) == (4, 1)


def test_folder_stream_processes_files_regardless_of_name_or_size(warehouse, tmp_path):
    files = {
        path: "number\n1" for path in ("1/a.csv", "1/_b.csv", "_2015/c.csv", "1/.d.csv")
    }
    root = write_tree(
        tmp_path / "in", files | {"1/empty.csv": "", "1/big.csv": "number" + "\n1" * 30}
    )
    for _ in range(2):
        arrivals.start_folder_stream(root, warehouse, split_above=20).awaitTermination()
    census_table = warehouse.table(arrivals.CENSUS_TABLE)
    expected_counts = [
        ("a.csv", 1),
        ("_b.csv", 1),
        ("c.csv", 1),
        (".d.csv", 1),
        ("big.csv", 30),
    ]
    assert_rows(census_table.read().groupBy("source_file").count(), expected_counts)
    assert_rows(
        census_table.quarantined().select("source_file", "reason"),
        [("empty.csv", "no_header")],
    )


def test_rows_read_per_batch_do_not_grow_with_stream_history(spark, warehouse, inbox):
    origins = [f"origin {number}" for number in range(40)]
    first_batch = [
        make_revision(i, "a", 1.0, day=0, origin=origin)
        for i, origin in enumerate(origins)
    ]
    write_input_batch(make_revisions_df(spark, first_batch), inbox, "stock_revisions")
    streams.stream_revised_outflow(spark, inbox, warehouse.root)
    figures_table = warehouse.table(corrections.REVISED_FIGURES_TABLE)
    rewritten_row_counts = []
    for day in (1, 2, 3):
        files_before = set(figures_table.read().inputFiles())
        correction = make_revision(100 + day, "a", 2.0, day, origin=origins[0])
        write_input_batch(
            make_revisions_df(spark, [correction]), inbox, "stock_revisions"
        )
        assert (
            streams.stream_revised_outflow(spark, inbox, warehouse.root).count() == 40
        )
        assert len(files_before - set(figures_table.read().inputFiles())) == 1
        affected_buckets = figures_table.buckets_of(
            make_revisions_df(spark, [correction])
        )
        rewritten_row_counts.append(figures_table.read(affected_buckets).count())
    assert rewritten_row_counts[0] == rewritten_row_counts[-1] < 15


def test_unreadable_workbook_is_quarantined_without_stopping_stream(
    spark, warehouse, inbox
):
    brazil_row = make_sheet_row(measures=[4] * 8 + [1] * 8 + [3] * 8)
    workbook = make_workbook({12: brazil_row, 13: make_sheet_row(origin="Peru")})
    # The truncated workbook is synthetic test data.
    for files in ({"a": workbook, "cut": workbook[:99]}, {"b": workbook}):
        write_input_batch(make_files_df(spark, files), inbox, "stock_workbooks")
        totals_df = streams.stream_workbook_outflow(spark, inbox, warehouse.root)
    assert_rows(totals_df.drop("year"), [(8, 2, 6, 0.25, 0.75)] * 8)
    quarantined_df = warehouse.table(arrivals.STOCK_TABLE).quarantined()
    assert_rows(quarantined_df.select("path", "reason"), [("cut", "unreadable")])


def test_revised_outflow_drops_superseded_values_and_empty_groups(
    spark, warehouse, inbox
):
    first_batch = [
        make_revision(1, "a", 1e30, day=5),
        make_revision(2, "b", 0.25, day=5),
        make_revision(3, "a", 7.0, day=5, origin="emptied"),
        make_revision(4, "a", 9.0, day=5, origin="quiet"),
    ]
    second_batch = [
        make_revision(5, "a", 1.0, day=6),
        make_revision(6, "b", 99.0, day=-300),
        make_revision(7, "a", None, day=6, origin="emptied", withdrawn=True),
        make_revision(8, "a", 1.0, day=6, year=None),
        first_batch[0],
    ]
    write_input_batch(make_revisions_df(spark, first_batch), inbox, "stock_revisions")
    assert streams.stream_revised_outflow(spark, inbox, warehouse.root).count() == 3
    write_input_batch(make_revisions_df(spark, second_batch), inbox, "stock_revisions")
    with stopped_before_publishing(corrections.REVISED_OUTFLOW_TABLE):
        streams.stream_revised_outflow(spark, inbox, warehouse.root)
    totals_df = streams.stream_revised_outflow(spark, inbox, warehouse.root)
    assert_rows(
        totals_df.drop("male", "female"), [("76", 2020, 2, 1.25), ("quiet", 2020, 1, 9)]
    )
    assert warehouse.table(corrections.UNKEYED_REVISIONS_TABLE).read().count() == 1


def test_daily_activity_includes_late_revisions_and_deduplicates(
    spark, warehouse, inbox, configure
):
    # The DST transition in this time zone on day 88 must not affect timezone-naive timestamps.
    configure("spark.sql.session.timeZone", "Europe/Lisbon")
    first_batch = [
        make_revision(1, "a", 1.0, day=0, delay=86_400.9),
        make_revision(2, None, 1.0, 88, delay=86_401),
    ]
    second_batch = [
        first_batch[0],
        make_revision(3, "a", None, day=0, withdrawn=True, delay=9e6),
    ]
    second_batch.append(make_revision(4, "a", 1.0, day=1, delay=-0.5))
    write_input_batch(make_revisions_df(spark, first_batch), inbox, "stock_revisions")
    streams.stream_revision_activity(spark, inbox, warehouse.root)
    write_input_batch(make_revisions_df(spark, second_batch), inbox, "stock_revisions")
    with stopped_before_publishing(corrections.REVISION_ACTIVITY_TABLE):
        streams.stream_revision_activity(spark, inbox, warehouse.root)
    assert_rows(
        streams.stream_revision_activity(spark, inbox, warehouse.root),
        [
            (date(2025, 1, 1), 2, 1, 1, 9_000_000),
            (date(2025, 1, 2), 1, 0, 0, -1),
            (date(2025, 3, 30), 1, 0, 1, 86_401),
        ],
    )
