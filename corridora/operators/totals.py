"""Aggregations over a count column ingested as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import column, make_unique_name
from corridora.functions.numbers import is_missing, parse_decimal
from corridora.operators.compact import aggregate_with_packed_keys
from corridora.storage.quarantine import REJECTION_COLUMN, build_rejection


def sum_by_all_columns(df: DataFrame, measure: str = "number") -> DataFrame:
    """Sum ``measure`` as ``total``, grouping by all other columns.

    Null and ``''`` are distinct keys, and a blank count is treated as null. Rows with an
    unparseable count are excluded from the totals and emitted in the same pass as rejections,
    with their raw value and row count. If there are no other columns, use :func:`grand_total`.
    """
    key_names = [
        name for name in require_column(df, measure).columns if name != measure
    ]
    if conflicts := {"total", REJECTION_COLUMN} & {name.lower() for name in key_names}:
        raise ValueError(
            f"Rename {sorted(conflicts)} first: the result has such a column itself"
        )
    keys = list(map(column, key_names))
    value_col, raw_col, count_col = (
        make_unique_name(name, df.columns) for name in ("people", "text", "n")
    )
    invalid_text = F.when(
        F.col(value_col).isNull() & ~is_missing(measure), column(measure)
    )
    parsed = df.withColumn(value_col, parse_decimal(measure)).withColumn(
        raw_col, invalid_text
    )
    aggregations = {"total": F.sum(value_col), count_col: F.count("*")}
    totals = aggregate_with_packed_keys(parsed, [*key_names, raw_col], **aggregations)
    reason = F.when(F.col(raw_col).isNotNull(), "unreadable_number")
    return totals.select(
        *keys, "total", build_rejection(reason, text=raw_col, copies=count_col)
    )


def grand_total(df: DataFrame, measure: str = "number") -> DataFrame:
    """Return one row with the sum of ``measure`` and the valid, missing and rejected row counts."""
    valid_count = F.count("people")
    missing_count = F.count_if("missing")
    parsed = require_column(df, measure).select(
        parse_decimal(measure), is_missing(measure)
    )
    return parsed.toDF("people", "missing").agg(
        F.sum("people").alias("total"),
        valid_count.alias("counted_rows"),
        missing_count.alias("missing_rows"),
        (F.count("*") - valid_count - missing_count).alias("rejected_rows"),
    )


def cube_totals(
    df: DataFrame, dimensions: Sequence[str], measure: str = "number"
) -> DataFrame:
    """Sum the parseable counts for every subset of ``dimensions``.

    ``level`` is the grouping ID, which distinguishes subtotals from null dimension values. It has
    a bit set for each rolled-up dimension, with the last dimension as the least significant bit.
    Rows are pre-aggregated at the finest grain, so the cube expands only those totals.
    """
    value_col = make_unique_name("people", df.columns)
    base_totals = (
        require_column(df, measure)
        .withColumn(value_col, parse_decimal(measure))
        .groupBy(*dimensions)
        .agg(F.sum(value_col).alias("total"), F.count(value_col).alias("record_count"))
        .where(F.col("record_count") > 0)
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("total").alias("total"),
        F.sum("record_count").alias("record_count"),
    )
    return cube.select("level", *dimensions, "total", "record_count")


def require_column(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if column ``name`` is missing (case-sensitive)."""
    if name not in df.columns:
        raise ValueError(f"No column is named {name!r} among {df.columns}")
    return df
