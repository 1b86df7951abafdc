"""Compare every query that has a SQL equivalent with DuckDB on sample, dirty and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from corridora.plans import (
    audits,
    census,
    corridors,
    learning,
    models,
    places,
    revisions,
    sheets,
    steps,
    streams,
    summaries,
)
from tests.support.compare import assert_matches_sql

ORDERED_QUERIES = {
    summaries.top_flows: summaries.TOP_FLOWS_SQL,
    summaries.outflow_top_destinations: summaries.TOP_DESTINATIONS_SQL,
    summaries.outflow_top_destinations_in_year: summaries.TOP_DESTINATIONS_IN_2020_SQL,
    models.mart_outflow_by_year: models.OUTFLOW_BY_YEAR_SQL,
    models.mart_outflow_by_destination: models.OUTFLOW_BY_DESTINATION_SQL,
    models.mart_sex_totals_by_type: models.SEX_TOTALS_BY_TYPE_SQL,
    models.education_growth_report: models.EDUCATION_GROWTH_SQL,
    sheets.sorted_stock_report: sheets.SORTED_REPORT_SQL,
    learning.preview_education_features: learning.FEATURE_PREVIEW_SQL,
}

UNORDERED_QUERIES = {
    summaries.build_stock_summary: summaries.STOCK_SUMMARY_SQL,
    summaries.build_census_summary: summaries.CENSUS_SUMMARY_SQL,
    summaries.census_grand_total: summaries.CENSUS_GRAND_TOTAL_SQL,
    models.stage_stock: models.STAGED_STOCK_SQL,
    models.stage_census: models.STAGED_CENSUS_SQL,
    models.mart_stock_features: models.STOCK_FEATURES_SQL,
    models.mart_census_features: models.CENSUS_FEATURES_SQL,
    models.mart_education_features: models.EDUCATION_FEATURES_SQL,
    models.build_model_layers: models.MODEL_LAYERS_SQL,
    models.check_model_quality: models.MODEL_QUALITY_SQL,
    sheets.tidy_wide_stock: sheets.TIDY_STOCK_SQL,
    sheets.compare_stock_editions: sheets.EDITION_CHANGES_SQL,
    sheets.audit_unparsed_cells: sheets.UNPARSED_CELLS_SQL,
    sheets.export_wide_stock_report: sheets.WIDE_REPORT_SQL,
    corridors.top_destinations_per_origin: corridors.TOP_DESTINATIONS_PER_ORIGIN_SQL,
    corridors.destination_concentration: corridors.DESTINATION_CONCENTRATION_SQL,
    corridors.corridor_growth: corridors.CORRIDOR_GROWTH_SQL,
    corridors.annual_stock_interpolation: corridors.ANNUAL_STOCK_SQL,
    corridors.corridor_trend_forecast: corridors.CORRIDOR_TREND_SQL,
    corridors.net_stock_by_place: corridors.NET_STOCK_SQL,
    corridors.bilateral_balance: corridors.BILATERAL_BALANCE_SQL,
    places.rollup_stock_hierarchy: places.HIERARCHY_ROLLUP_SQL,
    places.outflow_without_double_counting: places.NET_OUTFLOW_SQL,
    places.reconcile_parent_totals: places.PARENT_TOTALS_SQL,
    census.education_growth_by_corridor: census.CORRIDOR_EDUCATION_GROWTH_SQL,
    census.census_outflow_cube: census.CENSUS_CUBE_SQL,
    census.emigration_rate_by_education: census.EMIGRATION_RATE_SQL,
    census.overqualification_gap: census.OVERQUALIFICATION_GAP_SQL,
    census.census_column_profile: census.COLUMN_PROFILE_SQL,
    census.approx_heavy_census_corridors: census.HEAVY_CORRIDORS_SQL,
    audits.validate_stock_rows: audits.INVALID_STOCK_ROWS_SQL,
    audits.audit_origin_matches: audits.ORIGIN_MATCHES_SQL,
    audits.reconcile_stock_with_census: audits.SOURCE_RECONCILIATION_SQL,
    revisions.merge_stock_revisions: revisions.MERGED_STOCK_SQL,
    revisions.stock_revision_history: revisions.REVISION_HISTORY_SQL,
    revisions.restate_outflow_marts: revisions.RESTATED_OUTFLOW_SQL,
    revisions.past_stock: revisions.STOCK_AT_MID_2025_SQL,
    streams.stream_revised_outflow: streams.REVISED_OUTFLOW_SQL,
    streams.stream_revision_activity: streams.REVISION_ACTIVITY_SQL,
    learning.prepare_training_set: learning.FEATURE_MATRIX_SQL,
    learning.encode_scenario_labels: learning.CODED_REQUESTS_SQL,
    steps.census_file_lineage: steps.FILE_LINEAGE_SQL,
    steps.rows_per_sheet: steps.ROWS_PER_SHEET_SQL,
    steps.numeric_sheet: steps.NUMERIC_SHEET_SQL,
    steps.unparsed_long_rows: steps.UNPARSED_LONG_ROWS_SQL,
    steps.complete_stock_rows: steps.COMPLETE_STOCK_ROWS_SQL,
    steps.rows_from_brazil: steps.ROWS_FROM_BRAZIL_SQL,
    steps.previous_figures: steps.PREVIOUS_FIGURES_SQL,
    steps.figure_deltas: steps.FIGURE_DELTAS_SQL,
    steps.all_published_rows: steps.ALL_PUBLISHED_ROWS_SQL,
    steps.stripped_destinations: steps.STRIPPED_DESTINATIONS_SQL,
    steps.origin_name_matches: steps.ORIGIN_NAME_MATCHES_SQL,
    steps.typed_census_counts: steps.TYPED_CENSUS_COUNTS_SQL,
    steps.rows_per_data_type: steps.ROWS_PER_DATA_TYPE_SQL,
    steps.female_shares: steps.FEMALE_SHARES_SQL,
    steps.sex_differences: steps.SEX_DIFFERENCES_SQL,
    steps.high_education_flags: steps.HIGH_EDUCATION_FLAGS_SQL,
    steps.labelled_cohorts: steps.LABELLED_COHORTS_SQL,
}

ALL_QUERIES = ORDERED_QUERIES | UNORDERED_QUERIES
DATA_DIR_FIXTURES = ("data_dir", "rough_dir", "empty_dir")


@pytest.fixture(scope="module")
def inputs(spark, request):
    """Create a separate session per dataset so that their temp views cannot collide."""
    return {
        dataset: (spark.newSession(), request.getfixturevalue(dataset))
        for dataset in DATA_DIR_FIXTURES
    }


@pytest.fixture(scope="module", params=ALL_QUERIES, ids=lambda query: query.__name__)
def query(request):
    return request.param


@pytest.fixture(scope="module")
def results(query, inputs):
    """Run the query on all datasets concurrently."""

    def run_query(session, data_dir):
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(run_query, *inputs[dataset])
            for dataset in DATA_DIR_FIXTURES
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(query, folder, inputs, results):
    _, data_dir = inputs[folder]
    assert_matches_sql(
        results[folder].result(), data_dir, ALL_QUERIES[query], query in ORDERED_QUERIES
    )
