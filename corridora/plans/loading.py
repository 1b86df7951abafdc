"""Ingestion of census files and stock workbooks into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.jobs import deliveries, ingest, names, wide_census
from corridora.jobs.models import count_rows
from corridora.jobs.refresh import refresh, run_all
from corridora.operators.marts import outflow_by_destination
from corridora.operators.ranking import DEFAULT_LIMIT
from corridora.operators.reshape import union_by_name
from corridora.operators.staging import select_known_census_columns, stage_stock
from corridora.sources.census_tree import census_files, header_union
from corridora.sources.exports import build_export_summary
from corridora.sources.inputs import packed_census, packed_sources, packed_stock
from corridora.sources.tables import read_table
from corridora.storage.quarantine import count_rejections
from corridora.storage.warehouse import Warehouse


def ingest_stock_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the wide-format stock workbooks into the long-format stock table and return its rows."""
    return ingest.load_stock(packed_stock(spark, data_dir), Warehouse(spark, root))


def scan_workbook_sheet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the raw cells and headers of each workbook's table, for any number of columns."""
    workbooks = read_table(spark, data_dir, "stock_workbooks")
    return ingest.load_sheet_cells(workbooks, Warehouse(spark, root))


def ingest_census_tree(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each census file using its own header and return the known and lineage columns."""
    census = ingest.load_census(packed_census(spark, data_dir), Warehouse(spark, root))
    return select_known_census_columns(census)


def census_header_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged schema of all census files and where each column occurs."""
    return header_union(census_files(read_table(spark, data_dir, "census_files")))


def widen_census_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load validated and unvalidated census files with all columns; summarize the extra columns."""
    warehouse = Warehouse(spark, root)
    tables = [
        read_table(spark, data_dir, name) for name in ("census_files", "census_inbox")
    ]
    wide_census.widen_census(union_by_name(tables), warehouse)
    return wide_census.summarize_extra_columns(warehouse)


def upsert_census_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the census deliveries in two batches and return the delivery report.

    Redelivered files replace their earlier versions.
    """
    warehouse = Warehouse(spark, root)
    deliveries.backfill_deliveries(
        read_table(spark, data_dir, "census_files"), warehouse
    )
    return deliveries.build_delivery_report(warehouse)


def ingest_all_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest both sources, overwriting the previous load, and return counts per period."""
    warehouse = Warehouse(spark, root)
    ingest.ingest(*packed_sources(spark, data_dir), warehouse)
    return ingest.load_report(warehouse)


def run_all_top_flows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Reload both sources, build the stock summary and return its largest flows."""
    return run_all(*packed_sources(spark, data_dir), Warehouse(spark, root), limit)


def workbooks_to_outflow_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the workbooks and rebuild the mart of Brazilian emigrants by destination and year."""
    warehouse = Warehouse(spark, root)
    stock = ingest.load_stock(packed_stock(spark, data_dir), warehouse)
    mart = warehouse.table(names.mart_table_name("mart_outflow_by_destination"))
    return mart.replace(outflow_by_destination(stage_stock(stock)))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild every table and model from the raw files and return their row counts."""
    relations = refresh(
        *packed_sources(spark, data_dir), Warehouse(spark, root), run_id
    )
    return count_rows(relations, "relation")


def refused_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return rejection counts by source and reason. Nothing is written."""
    census, workbooks = packed_sources(spark, data_dir)
    exports = build_export_summary(read_table(spark, data_dir, "stock_exports"))
    sources = {
        "census_files": census,
        "stock_workbooks": workbooks,
        "stock_exports": exports,
    }
    return union_by_name(
        [
            count_rejections(sources[name]).select(F.lit(name).alias("source"), "*")
            for name in sources
        ]
    )
