"""Read plain or zipped CSV files into one table, taking column names from their headers."""

from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.operators.inference import (
    first_compatible_type,
    parse_as_each_type,
    check_type_compatibility,
)
from corridora.sources.archives import is_archive
from corridora.sources.exports import (
    LargeFileOptions,
    explode_and_split_records,
    parse_listed_exports,
    explode_cells,
)
from corridora.sources.files import list_files, require_files
from corridora.storage.quarantine import build_rejection

MAX_COLUMNS = 2_000


@dataclass(frozen=True)
class ScanOptions:
    """Scan settings, including ``large`` file handling and an optional executor ``file_system``.

    A scan fails on more than ``max_columns`` distinct header names, which usually means that files
    are missing a header. ``None`` disables the limit.
    """

    large: LargeFileOptions = LargeFileOptions()
    file_system: FileSystem | None = None
    max_columns: int | None = MAX_COLUMNS


def scan_zipped_csv(
    spark: SparkSession, path: str, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Read the first CSV member of each archive at ``path``, with all values as strings."""
    return _scan(spark, path, is_archive(), options)


def scan_csv_skip_blanks(
    spark: SparkSession, path: str, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Read the plain CSV files at ``path`` as strings, skipping blank preambles and empty lines."""
    return _scan(spark, path, ~is_archive(), options)


def scan_csv_inferred(
    spark: SparkSession, path: str, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Read the plain and zipped CSV files at ``path``, with types inferred from all values."""
    return _scan(spark, path, F.lit(True), options, infer=True)


def build_csv_table(
    parsed_df: DataFrame, infer: bool = False, max_columns: int | None = MAX_COLUMNS
) -> DataFrame:
    """Union the records of parsed files by case-insensitive column name.

    Columns appear in first-seen order. Empty cells and missing columns are null. Blank or duplicate
    names are suffixed with their position. A file that could not be parsed produces a rejection.
    """
    parsed_df = parsed_df.withColumn(
        "header", F.transform("header", _deduplicate_column_name)
    )
    columns = _resolve_columns(parsed_df, infer, max_columns)
    lowercase_header = F.transform("header", lambda name: F.lower(name))
    column_names = F.lit([name for name, _ in columns]).cast("array<string>")
    positions = F.transform(
        column_names, lambda name: F.array_position(lowercase_header, F.lower(name)) - 1
    )
    records_df = explode_and_split_records(
        parsed_df.withColumn("positions", positions.cast("array<int>"))
    )
    value_cols = []
    for index, (name, data_type) in enumerate(columns):
        text = F.nullif(F.get("cells", F.col("positions")[index]), F.lit(""))
        value_cols.append(
            (
                text if data_type == "string" else parse_as_each_type(text)[data_type]
            ).alias(name)
        )
    return records_df.select(*value_cols, build_rejection("problem", file="path"))


def _scan(
    spark: SparkSession,
    path: str,
    file_filter: Column,
    options: ScanOptions,
    infer: bool = False,
) -> DataFrame:
    listing = list_files(spark, path, file_system=options.file_system)
    listing = listing.where(F.col("name").rlike(r"(?i)\.(?:csv|zip)\z"))
    require_files(
        listing.contents(first_bytes=2).where(file_filter), "CSV files of this kind"
    )
    parsed_df = parse_listed_exports(listing, file_filter, options.large)
    return build_csv_table(parsed_df, infer, options.max_columns)


def _deduplicate_column_name(name: Column, index: Column) -> Column:
    preceding_names = F.slice("header", 1, index)
    is_duplicate = F.exists(
        preceding_names, lambda other: F.lower(other) == F.lower(name)
    )
    suffixed_name = F.concat(
        F.when(name == "", "column").otherwise(name), F.lit("_"), index + 1
    )
    return F.when((name == "") | is_duplicate, suffixed_name).otherwise(name)


def _resolve_columns(
    parsed_df: DataFrame, infer: bool, max_columns: int | None
) -> list[tuple[str, str]]:
    """Return the name and type of each column. Without ``infer``, only headers are inspected."""
    headers_df = parsed_df.withColumn("cells", F.array().cast("array<string>"))
    records_df = (
        explode_and_split_records(parsed_df, keep_empty=True) if infer else headers_df
    )
    type_checks = check_type_compatibility("value")
    # Finding a name's first occurrence requires a sort, so pre-aggregate by file and column.
    columns_df = (
        explode_cells(records_df.select("path", "header", "cells"))
        .groupBy("path", "position", "column_name")
        .agg(*(check.alias(name) for name, check in type_checks.items()))
        .groupBy(F.lower("column_name"))
        .agg(
            F.min(F.struct("path", "position", "column_name")).alias("first_seen"),
            first_compatible_type(
                {name: F.bool_and(name) for name in type_checks}
            ).alias("type"),
        )
        .orderBy("first_seen")
        .select("first_seen.column_name", "type")
    )
    rows = (
        columns_df.collect()
        if max_columns is None
        else columns_df.take(max_columns + 1)
    )
    if max_columns is not None and len(rows) > max_columns:
        raise ValueError(
            f"The files have over {max_columns} column names; raise max_columns to load them"
        )
    return [tuple(row) for row in rows]
