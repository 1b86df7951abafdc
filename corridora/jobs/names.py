"""Names of the job outputs in the warehouse."""

CENSUS = "analytics.census"
STOCK = "analytics.stock"
STOCK_SUMMARY = "analytics.stock_summary"
CENSUS_SUMMARY = "analytics.census_summary"
WIDE_CENSUS = "analytics.wide_census"
CENSUS_HEADERS = "analytics.census_headers"
SHEET_CELLS = "analytics.sheet_cells"
VALID_STOCK = "analytics.valid_stock"

EXPORT_RECORDS = "exports.records"
EXPORT_HEADERS = "exports.headers"
EXPORT_SUMMARY = "exports.stock_summary"
PLACE_SPELLINGS = "exports.place_spellings"
LINKED_EXPORTS = "exports.linked_stock"
ARCHIVE_REPORT = "exports.archives"
EXTRACTED_FILES = "exports.extracted_files"
CLEANING_REPORT = "exports.cleaned"
CLEANED_FILES = "exports.cleaned_files"

DELIVERED_CENSUS = "deliveries.census"
DELIVERY_LEDGER = "deliveries.ledger"

REVISED_STOCK = "revisions.stock"
REVISION_HISTORY = "revisions.history"
UNKEYED_REVISIONS = "revisions.quarantine"

RESTATED_SUMMARY = "restated.stock_summary"
RESTATED_BY_YEAR = "restated.outflow_by_year"
RESTATED_BY_DESTINATION = "restated.outflow_by_destination"
ORIGINAL_BY_DESTINATION = "restated.original_outflow"
OUTFLOW_PARTIAL_SUMS = "restated.outflow_parts"
PENDING_BUCKETS = "restated.pending_buckets"

RESTATEMENT = "reports.restatement"
CATALOG_REPORT = "reports.catalog"
SORTED_REPORT = "reports.sorted_stock"
WIDE_REPORT = "reports.wide_stock"
TEST_RESULTS = "reports.test_results"

OUTFLOW_FOREST = "models.outflow_forest"
ORIGIN_FORESTS = "models.origin_forests"

CODED_REQUESTS = "predictions.coded_requests"
SCORED_REQUESTS = "predictions.requests"
SCORED_GRID = "predictions.grid"
BACKTEST = "predictions.backtest"


def mart_table_name(model_name: str) -> str:
    """Return the warehouse table name for a mart model."""
    return f"marts.{model_name}"
