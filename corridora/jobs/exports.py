"""Jobs for stock deliveries in plain or zipped CSV format."""

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.paths import build_copy_file_name
from corridora.jobs import names
from corridora.operators.inference import inferred_type, with_typed_values
from corridora.operators.joins import join_lookup, broadcast_if_small, semi_join
from corridora.operators.linking import link_places, resolve_places
from corridora.session import cached
from corridora.sources.archives import extract, is_archive
from corridora.sources.exports import (
    LargeFileOptions,
    clean_csv_files,
    read_export_records,
    build_export_summary,
    explode_cells,
)
from corridora.storage.files import ExecutorFolder, write_files
from corridora.storage.table import hash_bucket_sql
from corridora.storage.warehouse import Warehouse

_REPORT_BUCKETS = 16


def load_exports(
    files: DataFrame,
    warehouse: Warehouse,
    large_file_options: LargeFileOptions = LargeFileOptions(),
) -> DataFrame:
    """Overwrite the stored deliveries and return their cells via :func:`read_export_cells`.

    Files are decoded once into a records table. A second table stores each file's header and the
    column types inferred from all its values.
    """
    first_record_header = F.when(F.col("record_no") == 1, F.col("header"))
    records = read_export_records(files, large_file_options).withColumn(
        "header", first_record_header
    )
    # Drop the old headers first so they cannot be joined to the new records.
    warehouse.discard(names.EXPORT_HEADERS)
    records = warehouse.table(names.EXPORT_RECORDS).replace(records)
    values = records.select("path", F.posexplode("cells").alias("index", "value"))
    non_empty_by_column = values.where("value <> ''").groupBy("path", "index")
    column_types = non_empty_by_column.agg(inferred_type("value").alias("type"))
    types_by_position = F.map_from_entries(
        F.collect_list(F.struct(F.col("index") + 1, "type"))
    )
    types_by_file = column_types.groupBy("path").agg(types_by_position.alias("types"))
    headers = records.where("record_no = 1").select("path", "header")
    warehouse.table(names.EXPORT_HEADERS).replace(
        headers.join(types_by_file, "path", "left")
    )
    return read_export_cells(warehouse)


def read_export_cells(warehouse: Warehouse) -> DataFrame:
    """Return one row per cell of the stored deliveries, with its text and its typed value."""
    headers = broadcast_if_small(warehouse.table(names.EXPORT_HEADERS).read())
    records = warehouse.table(names.EXPORT_RECORDS).read().drop("header")
    cells = explode_cells(join_lookup(records, headers, ["path"]))
    column_type = F.coalesce(F.col("types")[F.col("position")], F.lit("string"))
    return with_typed_values(
        cells.withColumn("inferred_type", column_type).drop("types")
    )


def summarize_exports(
    files: DataFrame,
    warehouse: Warehouse,
    large_file_options: LargeFileOptions = LargeFileOptions(),
) -> DataFrame:
    """Overwrite the export summary with all delivered records, conformed to the summary schema."""
    return warehouse.table(names.EXPORT_SUMMARY).replace(
        build_export_summary(files, large_file_options)
    )


def link_exports(
    files: DataFrame, places: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the delivered rows with canonical place codes and return how each place was resolved.

    Rows with an ambiguous or unknown place are quarantined.
    """
    summary = summarize_exports(files, warehouse)
    resolved_df = warehouse.table(names.PLACE_SPELLINGS).replace(
        resolve_places(summary, places)
    )
    warehouse.table(names.LINKED_EXPORTS).replace(link_places(summary, resolved_df))
    return resolved_df


def extract_archives(
    files: DataFrame, warehouse: Warehouse, file_system: FileSystem | None = None
) -> DataFrame:
    """Replace the directory of extracted data files and report the results for each archive.

    Pass ``file_system`` if tasks need settings or credentials to write to the warehouse.
    """
    with warehouse.publishing(names.EXTRACTED_FILES) as output_dir:
        target = ExecutorFolder(warehouse.spark, output_dir, file_system)
        report = (
            extract(files.where(is_archive()), target)
            .withColumn("name", F.concat(F.lit(f"{output_dir}/"), "name"))
            .withColumnsRenamed({"length": "member_bytes", "name": "stored_at"})
        )
        return warehouse.table(names.ARCHIVE_REPORT).replace(report)


def clean_exports(
    files: DataFrame, warehouse: Warehouse, file_system: FileSystem | None = None
) -> DataFrame:
    """Incrementally refresh the cleaned copies of the plain CSV files and report on each file.

    A copy is committed once the report records its path in ``stored_at``; orphaned copies from
    interrupted runs are never used. A file is reprocessed only if it is newer than its copy's source.
    """
    report = warehouse.table(
        names.CLEANING_REPORT, bucket=hash_bucket_sql(["path"], _REPORT_BUCKETS)
    )
    if not report.exists():
        with warehouse.publishing(names.CLEANED_FILES) as output_dir:
            return report.replace(_write_copies(files, output_dir, file_system))
    processed_df = report.read().select("path", F.col("modified_at").alias("copied_at"))
    file_status = files.select("path", "modified_at").join(processed_df, "path", "left")
    with cached(
        file_status.where("copied_at IS NULL OR copied_at < modified_at")
    ) as stale_df:
        if stale_df.count():
            with warehouse.publishing(names.CLEANED_FILES) as output_dir:
                copies = _write_copies(
                    semi_join(files, stale_df, ["path"]), output_dir, file_system
                )
                report.upsert(copies, ["path"], replacing=stale_df)
    return semi_join(report.read(), files, ["path"])


def _write_copies(
    files: DataFrame, output_dir: str, file_system: FileSystem | None
) -> DataFrame:
    copies = clean_csv_files(files.where(~is_archive()))
    return write_files(
        copies.withColumn("target", build_copy_file_name("path")),
        output_dir,
        file_system,
    )
