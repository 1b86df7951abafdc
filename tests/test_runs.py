"""End-to-end tests: source files to models, reruns after failures, and command-line runs."""

from dataclasses import replace

import pytest
from corridora.jobs import names
from corridora.jobs.models import MODELS, build_models
from corridora.plans import loading, models, summaries
from corridora.sources.tables import read_table
from tests.support import plain_readers
from tests.support.builders import (
    make_files_df,
    make_sheet_row,
    make_workbook,
    write_tree,
)
from tests.support.compare import assert_matches_sql, assert_rows, run_sql, table

RELATIONS = {
    "ingest_census_tree": "FROM census_records",
    "ingest_stock_workbooks": "FROM stock_rows",
    "build_stock_summary": summaries.STOCK_SUMMARY_SQL,
    "build_census_summary": summaries.CENSUS_SUMMARY_SQL,
    "stage_stock": models.STAGED_STOCK_SQL,
    "stage_census": models.STAGED_CENSUS_SQL,
    "mart_stock_features": models.STOCK_FEATURES_SQL,
    "mart_census_features": models.CENSUS_FEATURES_SQL,
    "mart_outflow_by_year": models.OUTFLOW_BY_YEAR_SQL,
    "mart_outflow_by_destination": models.OUTFLOW_BY_DESTINATION_SQL,
    "mart_sex_totals_by_type": models.SEX_TOTALS_BY_TYPE_SQL,
    "mart_education_features": models.EDUCATION_FEATURES_SQL,
}


@pytest.fixture
def folder(tmp_path):
    csv_template = (
        "coub,edu_lfs,sex,number\nBRA,Tertiary,Male,{}\nBRA,Tertiary,Female,10\n"
    )
    files = {
        f"{year}/people.csv": csv_template.format(year - 2000)
        for year in (2010, 2015, 2020)
    }
    return write_tree(
        tmp_path / "data", files | {"stock.xlsx": make_workbook({12: make_sheet_row()})}
    )


def test_ingest_report_on_sample_data_matches_sql(spark, data_dir, loaded_dir):
    report_sql = """
        SELECT 'census' AS table_name, data_period AS period, count(*) AS row_count,
               count(nullif(number, '')) AS value_count
        FROM census_records GROUP BY ALL
        UNION ALL SELECT 'stock', year::TEXT, count(*), count(total) FROM stock_rows GROUP BY ALL
    """
    assert_matches_sql(
        loading.ingest_all_sources(spark, data_dir), loaded_dir, report_sql
    )


def test_top_flows_from_sample_files_match_sql(spark, data_dir, loaded_dir):
    flows_df = loading.run_all_top_flows(spark, data_dir)
    assert_matches_sql(flows_df, loaded_dir, summaries.TOP_FLOWS_SQL, ordered=True)


def test_outflow_mart_from_sample_workbooks_matches_sql(spark, data_dir, loaded_dir):
    mart_df = loading.workbooks_to_outflow_mart(spark, data_dir)
    assert_matches_sql(mart_df, loaded_dir, models.OUTFLOW_BY_DESTINATION_SQL)


def test_full_refresh_on_sample_data_reports_expected_row_counts(
    spark, data_dir, loaded_dir
):
    expected = {name: len(run_sql(loaded_dir, sql)) for name, sql in RELATIONS.items()}
    group_keys = set()
    for file in table(data_dir, "census_files"):
        header, records = plain_readers.parse_census_file(
            file["path"], file["content"]
        ) or ([], [])
        for row in (dict(zip(header, record)) for record in records):
            raw_count = row.pop("number", "").strip(" ")
            if not raw_count or plain_readers.number(raw_count) is not None:
                group_keys.add((*file["path"].split("/")[-2:], frozenset(row.items())))
    expected["build_census_summary"] = len(group_keys)
    assert_rows(loading.full_refresh(spark, data_dir), expected.items())


def test_rejected_input_is_counted_by_source_and_reason(spark, tmp_path):
    # Synthetic files with intentionally malformed input for each source.
    files_by_source = {
        "census_files": {
            "1/a.csv": "sex\n1,2\n3,4\nok",
            "1/b.csv": "sex\n1,2",
            "1/c.csv": "",
        },
        "stock_workbooks": {
            "cut": b"PK",
            "good": make_workbook({12: make_sheet_row()}),
        },
        "stock_exports": {"d.csv": "origin,destination,year,total\na,b,2020,.."},
    }
    for name, files in files_by_source.items():
        make_files_df(spark, files).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows(
        loading.refused_input(spark, tmp_path),
        [
            ("census_files", "too_many_cells", 3, 2, "1/a.csv"),
            ("census_files", "no_header", 1, 1, "1/c.csv"),
            ("stock_workbooks", "unreadable", 1, 1, "cut"),
            ("stock_exports", "unreadable_total", 1, 1, "d.csv"),
        ],
    )


def test_downstream_models_are_skipped_on_failure_and_built_on_rerun(
    spark, tiny_dir, warehouse
):
    source_dfs = [
        read_table(spark, tiny_dir, name) for name in ("stock_rows", "census_records")
    ]
    models_with_failure = [
        (
            replace(model, transform=lambda df: df.select("absent"))
            if model.name == "stage_stock"
            else model
        )
        for model in MODELS
    ]
    with pytest.raises(
        ExceptionGroup, match="stage_stock, mart_stock_features"
    ) as exc_info:
        build_models(*source_dfs, warehouse, models=models_with_failure)
    assert len(exc_info.value.exceptions) == 1
    assert warehouse.holds(names.mart_table_name("mart_census_features"))
    assert not spark.catalog.tableExists("mart_outflow_by_year")
    build_models(*source_dfs, warehouse)
    assert not any(
        spark.sql(f"SELECT * FROM {model.name}").isEmpty() for model in MODELS
    )
