"""Streaming ingestion of census files and workbooks.

Each micro-batch is decoded once and appended along with its rejected rows, then the totals are
updated from the stored rows. Both writes use the batch label as an idempotency key, so a failure
between them causes no data loss or double counting.
"""

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridora.functions.numbers import parse_decimal
from corridora.operators.marts import filter_origin, sex_totals
from corridora.schemas import DEFAULT_ORIGIN_NAME
from corridora.sources.census_tree import (
    census_files,
    census_records,
    is_census_file,
    listed_census_records,
)
from corridora.sources.files import FileListing, list_files
from corridora.sources.large_csv import SPLIT_THRESHOLD_BYTES
from corridora.sources.workbooks import stock_rows
from corridora.storage.warehouse import Warehouse
from corridora.streaming.sinks import add_to_totals, start

CENSUS_TABLE = "live.census"
CENSUS_TOTALS_TABLE = "live.census_totals"
STOCK_TABLE = "live.stock"
YEARLY_OUTFLOW_TABLE = "live.yearly_outflow"
SEEN_FILES_TABLE = "live.seen_files"


def start_census_stream(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of census files and maintain totals by period and country of birth."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _write_census_batch(census_records(batch_df), warehouse, label)

    return start(
        census_files(files_df), warehouse, "census_files", process_batch, interval
    )


def start_workbook_stream(
    files_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    origin: str = DEFAULT_ORIGIN_NAME,
) -> StreamingQuery:
    """Ingest a stream of workbooks and maintain yearly totals for ``origin``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _write_stock_batch(stock_rows(batch_df), warehouse, label, origin)

    return start(files_df, warehouse, "workbooks", process_batch, interval)


def start_folder_stream(
    root: str,
    warehouse: Warehouse,
    interval: str | None = None,
    origin: str = DEFAULT_ORIGIN_NAME,
    split_above: int = SPLIT_THRESHOLD_BYTES,
    file_system: FileSystem | None = None,
) -> StreamingQuery:
    """Poll ``root`` for census files and workbooks, ingest each path once, and maintain totals.

    Spark's file source skips some file names and fails on very large files. Instead, a rate source
    acts as a timer: each trigger lists the folder and filters out previously seen paths.
    """
    spark = warehouse.spark
    seen_table = warehouse.table(SEEN_FILES_TABLE)
    is_workbook = F.lower("path").endswith(".xlsx")

    def process_batch(_: DataFrame, label: str) -> None:
        listing = list_files(spark, root, file_system=file_system)
        new_files_df = listing.files.where(is_census_file() | is_workbook)
        if seen_table.exists():
            new_files_df = new_files_df.join(seen_table.read(), "path", "left_anti")
        if seen_table.version().label != label and new_files_df.isEmpty():
            return
        batch_listing = FileListing(
            listing.folder, seen_table.append(new_files_df, label)
        )
        census = batch_listing.where(is_census_file())
        workbooks = batch_listing.where(is_workbook)
        if not census.files.isEmpty():
            _write_census_batch(
                listed_census_records(census, split_above), warehouse, label
            )
        if not workbooks.files.isEmpty():
            _write_stock_batch(
                stock_rows(workbooks.contents()), warehouse, label, origin
            )

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(trigger_df, warehouse, "folder", process_batch, interval)


def _write_census_batch(census_df: DataFrame, warehouse: Warehouse, label: str) -> None:
    keys = ["data_period", "coub"]
    grouped = warehouse.table(CENSUS_TABLE).append(census_df, label).groupBy(*keys)
    total = F.sum(parse_decimal("number")).alias("total")
    batch_totals_df = grouped.agg(F.count("*").alias("record_count"), total)
    add_to_totals(warehouse.table(CENSUS_TOTALS_TABLE), batch_totals_df, keys, label)


def _write_stock_batch(
    stock_df: DataFrame, warehouse: Warehouse, label: str, origin: str
) -> None:
    stored_df = warehouse.table(STOCK_TABLE).append(stock_df, label)
    batch_totals_df = (
        filter_origin(stored_df, origin).groupBy("year").agg(*sex_totals())
    )
    add_to_totals(
        warehouse.table(YEARLY_OUTFLOW_TABLE), batch_totals_df, ["year"], label
    )
