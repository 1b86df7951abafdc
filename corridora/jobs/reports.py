"""Publish the stock table sorted, pivoted to wide format, or split into valid and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.operators.ordering import number_rows
from corridora.operators.quality import validate_stock
from corridora.operators.reshape import pivot_measures
from corridora.operators.staging import stage_stock
from corridora.schemas import PLACE_COLUMNS
from corridora.session import CONCURRENT_WRITER_SETTINGS, preferring
from corridora.storage.files import read_csv, write_csv
from corridora.storage.warehouse import Warehouse


def publish_sorted(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sort and number the staged stock, then write it to files whose names follow the sort order.

    ``stock`` should be a stored table: a row's scan position breaks ties between duplicates, which
    spreads even heavily duplicated rows across tasks and avoids skew.
    """
    staged_df = stage_stock(stock).select(
        "year",
        "total",
        "destination",
        "origin",
        F.monotonically_increasing_id().alias("copy"),
    )
    report = number_rows(
        staged_df, ["year", "-total", "destination", "origin", "copy"]
    ).drop("copy")
    warehouse.table(names.SORTED_REPORT).replace(report)
    return report


def publish_wide(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Pivot the stock to the worksheet's wide format, overwrite the CSV report and read it back."""
    wide_df = pivot_measures(stage_stock(stock), PLACE_COLUMNS)
    with warehouse.publishing(names.WIDE_REPORT) as output_dir:
        write_csv(wide_df, output_dir)
    return read_csv(warehouse.spark, output_dir, wide_df.schema)


def quarantine_invalid_rows(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid stock rows; quarantine invalid rows and return them with the rejection reason."""
    table = warehouse.table(names.VALID_STOCK)
    # Use concurrent output writers; otherwise each task would sort all the rows it has scanned.
    with preferring(stock.sparkSession, CONCURRENT_WRITER_SETTINGS):
        table.replace(validate_stock(stock))
    return table.quarantined()
