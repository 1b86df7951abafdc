"""Test that a second session can query published catalog tables and views by name."""

import pytest

from corridora.jobs import catalog, names
from corridora.jobs.models import MODELS, register_models
from corridora.operators.staging import select_known_census_columns
from corridora.plans import models
from corridora.storage.warehouse import Warehouse
from tests.support.builders import stopped_before_publishing
from tests.support.compare import assert_rows, get_executed_plan, run_sql
from tests.test_runs import RELATIONS

EXPECTED_SQL = {
    **dict.fromkeys(("stock", "raw_stock"), "FROM stock_rows"),
    **dict.fromkeys(("census", "raw_census"), "FROM census_records"),
    "migration_summary": RELATIONS["build_stock_summary"],
    "year_migration_summary": RELATIONS["build_census_summary"],
    **{model.name: RELATIONS[model.name] for model in MODELS if model.layer != "raw"},
}
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
}


def expected_report(data_dir):
    models_by_name = {model.name: model for model in MODELS}
    for name, sql in EXPECTED_SQL.items():
        model, relation = models_by_name.get(name), run_sql(data_dir, sql)
        schema = f"analytics_{model.layer}" if model else "analytics"
        kind, rows = model.materialization if model else "table", relation.fetchall()
        for index, (column, data_type) in enumerate(
            zip(relation.columns, relation.types)
        ):
            non_null_count = sum(row[index] is not None for row in rows)
            yield schema, name, column, kind, DUCKDB_TO_SPARK_TYPES[
                str(data_type)
            ], len(rows), non_null_count


def recount_report_rows(spark, report):
    """Yield the report rows with counts recomputed by reading each relation directly."""
    row_cache = {}
    for schema, relation, column, kind, data_type, *_ in report:
        if relation not in row_cache:
            row_cache[relation] = spark.table(f"{schema}.{relation}").collect()
        non_null_count = sum(row[column] is not None for row in row_cache[relation])
        yield schema, relation, column, kind, data_type, len(
            row_cache[relation]
        ), non_null_count


@pytest.fixture
def second_session(spark, warehouse):
    """Publish synthetic rows with nulls, empty strings and duplicates, and return a new session."""
    stock_df = spark.createDataFrame(
        [
            *[("Peru", "604", "Brazil", "76", None, "B", 2020, 5.0, 2.0, 3.0)] * 2,
            ("", None, "BRAZIL*", "76", "", None, None, None, 1.0, None),
            ("Chile", "152", "Brazil", None, None, "C", 2015, 0.0, 0.0, 0.0),
            (None, "604", "Brazil", "76", "partial", "B", 2020, 7.0, 3.0, 4.0),
            ("Peru", "604", None, "BRA", None, "B", 2020, 1.0, None, None),
            ("Peru", "604", "Chile", "152", None, "unknown", 2020, 9.0, 4.0, 5.0),
        ],
        "destination string, destination_code string, origin string, origin_code string, "
        "coverage string, data_type string, year int, total double, male double, female double",
    )
    records = [("BRA", "male", "4")] * 2 + [
        ("BRA", "male", None),
        (None, "", ""),
        ("", None, ".."),
    ]
    census_df = spark.createDataFrame(
        [(*cells, "2020", "2020/a.csv") for cells in records],
        "coub string, sex string, number string, data_period string, source_file string",
    )
    catalog.build_and_publish(
        stock_df, select_known_census_columns(census_df), warehouse
    )
    return spark.newSession()


def test_counts_table_and_its_raw_and_staging_views_in_one_scan(second_session):
    report_df = catalog.describe_catalog(second_session)
    assert (
        get_executed_plan(report_df).count(
            "FileScan parquet spark_catalog.analytics.census["
        )
        == 1
    )
    assert_rows(report_df, recount_report_rows(second_session, report_df.collect()))


def test_counts_redefined_view_using_current_catalog_definition(second_session):
    for name, query in {
        "analytics_raw.raw_stock": "SELECT * FROM analytics.stock WHERE year = 2020",
        "analytics_staging.stage_census": "SELECT DISTINCT sex FROM analytics_raw.raw_census",
    }.items():
        second_session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    report_rows = catalog.describe_catalog(second_session).collect()
    assert_rows(report_rows, recount_report_rows(second_session, report_rows))


def test_outflow_views_read_only_materialized_brazil_rows(
    spark, second_session, warehouse
):
    model_dfs = register_models(Warehouse(spark.newSession(), warehouse.root))
    for name in ("mart_outflow_by_year", "mart_outflow_by_destination"):
        view_df = second_session.table(f"analytics_marts.{name}")
        assert set(view_df.inputFiles()) == set(
            model_dfs["mart_stock_features"].inputFiles()
        )
        assert_rows(view_df, model_dfs[name])


def test_publish_overwrites_previous_catalog_after_interrupted_run(
    spark, empty_dir, rough_dir, warehouse
):
    assert_rows(
        models.publish_sql_catalog(spark, empty_dir), expected_report(empty_dir)
    )
    with stopped_before_publishing(names.CENSUS_SUMMARY):
        models.publish_sql_catalog(spark, rough_dir, warehouse.root, "monday")
    report_df = models.publish_sql_catalog(spark, rough_dir, warehouse.root, "monday")
    assert_rows(report_df, expected_report(rough_dir))
    model_dfs = register_models(Warehouse(spark.newSession(), warehouse.root))
    new_session = spark.newSession()
    for model in MODELS:
        if model.materialization == "view":
            assert_rows(
                new_session.table(f"analytics_{model.layer}.{model.name}"),
                model_dfs[model.name],
            )
