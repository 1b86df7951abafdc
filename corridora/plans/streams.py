"""Streaming jobs that process all available input, then stop. Reuse a ``root`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from corridora.jobs import names, training
from corridora.operators.marts import with_sex_ratios
from corridora.plans.revisions import LATEST_REVISIONS_SQL
from corridora.schemas import (
    BINARY_FILES_SCHEMA,
    REQUESTS_SCHEMA,
    REVISIONS_SCHEMA,
    TEXT_FILES_SCHEMA,
)
from corridora.sources.tables import read_table, stream_table
from corridora.storage.warehouse import Warehouse
from corridora.streaming import arrivals, corrections, requests


def stream_census_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest census files incrementally and return the totals per period and birth country."""
    warehouse = Warehouse(spark, root)
    files_df = stream_table(spark, data_dir, "census_files", TEXT_FILES_SCHEMA)
    arrivals.start_census_stream(files_df, warehouse).awaitTermination()
    return warehouse.table(arrivals.CENSUS_TOTALS_TABLE).read()


def stream_workbook_outflow(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest workbooks incrementally and return the yearly totals of migrants from Brazil."""
    warehouse = Warehouse(spark, root)
    files_df = stream_table(spark, data_dir, "stock_workbooks", BINARY_FILES_SCHEMA)
    arrivals.start_workbook_stream(files_df, warehouse).awaitTermination()
    return with_sex_ratios(warehouse.table(arrivals.YEARLY_OUTFLOW_TABLE).read())


REVISED_OUTFLOW_SQL = f"""
SELECT origin_code, year, count(*) AS destination_count,
       sum(total) AS total, sum(male) AS male, sum(female) AS female
FROM ({LATEST_REVISIONS_SQL}) WHERE NOT withdrawn GROUP BY ALL
"""


def stream_revised_outflow(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream revisions and sum the latest values per origin and year, excluding withdrawals."""
    warehouse = Warehouse(spark, root)
    revisions_df = stream_table(spark, data_dir, "stock_revisions", REVISIONS_SCHEMA)
    corrections.start_revised_outflow_stream(revisions_df, warehouse).awaitTermination()
    return warehouse.table(corrections.REVISED_OUTFLOW_TABLE).read()


REVISION_ACTIVITY_SQL = """
SELECT published_at::DATE AS published_on, count(*) AS revision_count,
       count(*) FILTER (withdrawn) AS withdrawn_count,
       count(*) FILTER (delay > 86400) AS late_count, max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT revision_id, withdrawn, published_at,
           floor((epoch_us(received_at) - epoch_us(published_at)) / 1000000)::BIGINT AS delay
    FROM stock_revisions
)
GROUP BY ALL
"""


def stream_revision_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream revisions and return daily volume, withdrawal and late-arrival metrics."""
    warehouse = Warehouse(spark, root)
    revisions_df = stream_table(spark, data_dir, "stock_revisions", REVISIONS_SCHEMA)
    corrections.start_revision_activity_stream(
        revisions_df, warehouse
    ).awaitTermination()
    return warehouse.table(corrections.REVISION_ACTIVITY_TABLE).read()


def stream_score_scenarios(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score streaming requests and summarize by day, training the model first if none is saved."""
    warehouse = Warehouse(spark, root)
    if warehouse.holds(names.OUTFLOW_FOREST):
        model = training.load_model(warehouse)
    else:
        cohorts_df = read_table(spark, data_dir, "education_cohorts")
        model = training.train(training.hold_out(cohorts_df, ["cohort_id"]), warehouse)
    requests_df = stream_table(spark, data_dir, "scenario_requests", REQUESTS_SCHEMA)
    requests.start_scoring_stream(model, requests_df, warehouse).awaitTermination()
    return requests.summarize_daily_requests(warehouse)
