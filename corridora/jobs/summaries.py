"""Build the stock and census summary tables and the reports derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.operators.ranking import (
    DEFAULT_LIMIT,
    top_destinations,
    top_destinations_in_year,
)
from corridora.operators.roles import conform_summary
from corridora.operators.staging import select_known_census_columns
from corridora.operators.totals import require_column, sum_by_all_columns
from corridora.schemas import LINEAGE_COLUMNS
from corridora.session import CONCURRENT_WRITER_SETTINGS, preferring
from corridora.storage.warehouse import Warehouse


def summarize_stock(
    stock: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Overwrite the stock summary, partitioned by year to support single-snapshot queries."""
    # Rebalance by year, or every task would write a file for every year.
    summary_df = conform_summary(stock).hint("rebalance", "year")
    return warehouse.table(names.STOCK_SUMMARY, ["year"]).replace(summary_df, run_id)


def summarize_census(
    census: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Overwrite the census summary with counts summed by the dimension columns.

    With ``all_columns``, unrecognized columns are also part of the grouping key.
    """
    passthrough_columns = ["other_columns"] if all_columns else []
    records_df = select_known_census_columns(
        require_column(census, "number"), passthrough_columns
    )
    if all_columns:
        # A null value and a column missing from the source file must fall in the same group.
        non_null_entries = F.map_filter(
            "other_columns",
            lambda name, value: value.isNotNull() & ~name.isin(*LINEAGE_COLUMNS),
        )
        records_df = records_df.withColumn("other_columns", non_null_entries)
    with preferring(census.sparkSession, CONCURRENT_WRITER_SETTINGS):
        return warehouse.table(names.CENSUS_SUMMARY).replace(
            sum_by_all_columns(records_df), run_id
        )


def build_outflow_report(
    stock: DataFrame,
    warehouse: Warehouse,
    limit: int = DEFAULT_LIMIT,
    year: int | None = None,
) -> DataFrame:
    """Rebuild the stock summary and return the top destinations for migrants from Brazil."""
    summary_df = summarize_stock(stock, warehouse)
    if year is None:
        return top_destinations(summary_df, limit)
    return top_destinations_in_year(summary_df, year, limit)
