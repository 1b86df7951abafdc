"""Ingestion and inspection of stock exports delivered as plain or zipped CSV files."""

from pyspark.sql import DataFrame, SparkSession

from corridora.jobs import exports
from corridora.operators.inference import infer_types
from corridora.operators.linking import union_places
from corridora.sources.exports import read_column_values, map_header_roles
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse


def ingest_stock_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the exports with inferred types, without reshaping them, and return their cells."""
    cells = exports.load_exports(_read_exports(spark, data_dir), Warehouse(spark, root))
    return cells.select("path", "record_no", "position", "column_name", "value")


def summarize_stock_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Normalize exports with varying column names into a single typed summary table."""
    return exports.summarize_exports(
        _read_exports(spark, data_dir), Warehouse(spark, root)
    )


def link_exports_to_places(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the export rows with canonical place codes and report how each label was resolved."""
    places = union_places(
        *(read_table(spark, data_dir, name) for name in ("locations", "districts"))
    )
    return exports.link_exports(
        _read_exports(spark, data_dir), places, Warehouse(spark, root)
    )


def unpack_export_archives(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract the data file from each archive and report its name, size and checksum."""
    report = exports.extract_archives(
        _read_exports(spark, data_dir), Warehouse(spark, root)
    )
    return report.drop("stored_at")


def clean_export_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the plain CSV exports without preambles or empty lines and return a per-file report."""
    report = exports.clean_exports(
        _read_exports(spark, data_dir), Warehouse(spark, root)
    )
    return report.drop("modified_at", "stored_at")


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export from all values, without sampling."""
    values = read_column_values(_read_exports(spark, data_dir))
    return infer_types(values, ["path", "position", "column_name"])


def resolve_header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's columns to the eight canonical stock fields."""
    return map_header_roles(_read_exports(spark, data_dir))


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_exports")
