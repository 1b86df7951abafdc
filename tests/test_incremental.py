"""Test upserts of revisions and redelivered files across orderings, batches and interrupted runs."""

from collections import defaultdict
from datetime import timedelta
from unittest import mock

import pytest

from corridora.jobs import names
from corridora.jobs.deliveries import build_delivery_report, load_deliveries
from corridora.jobs.restatement import publish_baseline, restate
from corridora.jobs.revisions import (
    merge_revisions,
    initialize_revised_stock,
    write_history,
)
from corridora.operators.marts import outflow_by_year
from corridora.operators.revisions import get_active_figures
from corridora.operators.roles import conform_summary
from corridora.operators.staging import stage_stock
from corridora.plans import loading
from corridora.sources.tables import read_table
from corridora.storage.table import Table
from tests.support import plain_readers
from tests.support.builders import (
    START_TIME,
    make_files_df,
    make_revision,
    make_revisions_df,
    stopped_before_publishing,
)
from tests.support.compare import assert_rows, table

EARLY_REVISIONS = [
    make_revision(1, "a", 10.0, day=1),
    make_revision(2, "b", 20.0, day=1),
    make_revision(7, None, 1.0, day=1),
]
LATE_REVISIONS = [
    make_revision(4, "a", None, day=2),
    make_revision(3, "a", 12.0, day=2),
    make_revision(5, "b", None, day=2, withdrawn=True),
    make_revision(6, "new", 30.0, day=2),
    make_revision(6, "new", 30.0, day=2),
]
EXPECTED_MERGED_ROWS = [
    ("a", None, 4),
    ("new", 30, 6),
    ("c", 1, None),
    ("c", 1, None),
    (None, 1, None),
]

# Synthetic deliveries; one record and one file are intentionally malformed.
FIRST_BATCH_FILES = {
    "1/2010/a.csv": "number\n1\n2\n1,too long",
    "1/2010/b.csv": "number\n5",
    "1/2015/c.csv": "number\n7",
    "1/2020/d.csv": "number\n8",
}
SECOND_BATCH_FILES = {
    "2/2010/a.csv": "number\n10",
    "3/2010/a.csv": "number\n20\nNA",
    "2/2015/c.csv": "number",
    "2/2020/d.csv": 'number\n"never closed',
}
EXPECTED_DELIVERIES = [
    ("2010", "a.csv", "3/2010/a.csv", 3, 2, 20),
    ("2010", "b.csv", "1/2010/b.csv", 1, 1, 5),
    ("2015", "c.csv", "2/2015/c.csv", 2, 0, None),
    ("2020", "d.csv", "1/2020/d.csv", 1, 1, 8),
]


@pytest.fixture
def stocked(spark, warehouse):
    baseline_rows = [
        make_revision(0, code, 1.0, day=0) for code in ("a", "a", "b", "c", "c", None)
    ]
    initialize_revised_stock(make_revisions_df(spark, baseline_rows), warehouse)
    return warehouse


@pytest.mark.parametrize(
    "batches",
    [
        [EARLY_REVISIONS, LATE_REVISIONS],
        [LATE_REVISIONS, EARLY_REVISIONS],
        [EARLY_REVISIONS + LATE_REVISIONS] * 2,
    ],
)
def test_merge_is_independent_of_batching_and_order(spark, stocked, batches):
    for batch in batches:
        merged_df = merge_revisions(make_revisions_df(spark, batch), stocked)
    assert_rows(
        merged_df.select("destination_code", "total", "revision_id"),
        EXPECTED_MERGED_ROWS,
    )
    rejected_df = stocked.table(names.UNKEYED_REVISIONS).read()
    assert_rows(rejected_df.select("revision_id", "reason"), [(7, "missing_key")])


def test_interrupted_merge_leaves_table_unchanged(spark, stocked):
    revisions_df = make_revisions_df(spark, EARLY_REVISIONS + LATE_REVISIONS)
    with stopped_before_publishing(names.REVISED_STOCK):
        merge_revisions(revisions_df, stocked)
    assert (
        get_active_figures(stocked.table(names.REVISED_STOCK).read())
        .where("total = 1")
        .count()
        == 6
    )
    merged_df = merge_revisions(revisions_df, stocked)
    assert_rows(
        merged_df.select("destination_code", "total", "revision_id"),
        EXPECTED_MERGED_ROWS,
    )


def test_single_revision_reads_and_rewrites_only_its_bucket(spark, tiny_dir, warehouse):
    shuffled_df = read_table(spark, tiny_dir, "stock_rows").repartition(16)
    initial_files = set(
        initialize_revised_stock(
            shuffled_df, warehouse, rows_per_bucket=100
        ).inputFiles()
    )
    with mock.patch.object(Table, "replace_buckets", autospec=True) as spy:
        merge_revisions(make_revisions_df(spark, EARLY_REVISIONS[:1]), warehouse)
    merged_df = merge_revisions(
        make_revisions_df(spark, EARLY_REVISIONS[:1]), warehouse
    )
    rewritten_files = initial_files - set(merged_df.inputFiles())
    assert len(initial_files) >= 16 and len(rewritten_files) == 1
    assert set(spy.call_args.args[1].inputFiles()) == rewritten_files


def test_restate_recovers_from_interruption_and_matches_full_rebuild(spark, warehouse):
    def make_brazil_revisions_df(revisions):
        return make_revisions_df(spark, revisions).replace("Place 76", "Brazil")

    publish_baseline(
        make_brazil_revisions_df(
            [make_revision(0, code, 1.0, day=0) for code in "aabc"]
        ),
        warehouse,
    )
    with stopped_before_publishing(names.RESTATED_SUMMARY):
        restate(make_brazil_revisions_df(EARLY_REVISIONS + LATE_REVISIONS), warehouse)
    report_df = restate(
        make_brazil_revisions_df([make_revision(9, "c", 5.0, day=3, year=2025)]),
        warehouse,
    )
    assert_rows(
        report_df.drop("total_male", "total_female"),
        [
            ("Place a", 2020, 2, None, "revised"),
            ("Place b", 2020, 1, None, "removed"),
            ("Place c", 2020, 1, 1, "unchanged"),
            ("Place new", 2020, None, 30, "added"),
            ("Place c", 2025, None, 5, "added"),
        ],
    )
    merged_df = get_active_figures(warehouse.table(names.REVISED_STOCK).read())
    assert_rows(
        warehouse.table(names.RESTATED_SUMMARY).read(), conform_summary(merged_df)
    )
    by_year_df = outflow_by_year(stage_stock(merged_df))
    assert_rows(warehouse.table(names.RESTATED_BY_YEAR).read(), by_year_df)


def test_history_has_no_gaps_and_only_latest_active_versions_are_current(
    spark, warehouse
):
    history_df = write_history(
        make_revisions_df(spark, LATE_REVISIONS + EARLY_REVISIONS), warehouse
    )
    day_1, day_2 = (START_TIME + timedelta(days=day) for day in (1, 2))
    assert_rows(
        history_df.select(
            "revision_id", "version", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 1, day_1, day_2, False),
            (3, 2, day_2, day_2, False),
            (4, 3, day_2, None, True),
            (2, 1, day_1, day_2, False),
            (5, 2, day_2, None, False),
            (6, 1, day_2, None, True),
        ],
    )


def test_redelivery_replaces_rows_without_rewriting_other_periods(spark, warehouse):
    load_deliveries(make_files_df(spark, FIRST_BATCH_FILES), warehouse)
    census_table = warehouse.table(names.DELIVERED_CENSUS)

    def get_2020_files():
        return (
            census_table.read()
            .where("data_period = '2020'")
            .selectExpr("input_file_name()")
            .collect()
        )

    initial_files = get_2020_files()
    assert census_table.quarantined().count() == 1
    with stopped_before_publishing(names.DELIVERY_LEDGER):
        load_deliveries(make_files_df(spark, SECOND_BATCH_FILES, day=1), warehouse)
    load_deliveries(make_files_df(spark, SECOND_BATCH_FILES, day=1), warehouse)
    assert_rows(build_delivery_report(warehouse), EXPECTED_DELIVERIES)
    assert get_2020_files() == initial_files
    assert census_table.quarantined().isEmpty()


def test_load_deliveries_is_idempotent_and_order_independent(spark, warehouse):
    for batch, day in [
        (SECOND_BATCH_FILES, 1),
        (FIRST_BATCH_FILES, 0),
        (FIRST_BATCH_FILES, 0),
    ]:
        load_deliveries(make_files_df(spark, batch, day), warehouse)
    assert_rows(build_delivery_report(warehouse), EXPECTED_DELIVERIES)


def test_upserted_deliveries_match_reference(spark, data_dir):
    versions = defaultdict(list)
    for file in table(data_dir, "census_files"):
        if plain_readers.parse_census_file(file["path"], file["content"]):
            versions[tuple(file["path"].split("/")[-2:])].append(file)
    expected = []
    for delivery_key, files in versions.items():
        latest_file = max(files, key=lambda file: (file["modified_at"], file["path"]))
        records = plain_readers.reference_census_rows([latest_file])
        total = plain_readers.total(
            plain_readers.number(row["number"]) for row in records
        )
        expected.append(
            (*delivery_key, latest_file["path"], len(files), len(records), total)
        )
    assert_rows(loading.upsert_census_deliveries(spark, data_dir), expected)
