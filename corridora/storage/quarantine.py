"""Helpers for keeping valid and rejected rows in the same DataFrame.

A step that can reject input adds a ``rejection`` struct column. It is null for valid rows and
otherwise holds the reason and any details needed to locate and fix the row. This lets the input be
decoded once, with a single write separating valid rows from rejected ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column, build_struct

REJECTION_COLUMN = "rejection"


def build_rejection(reason: ColumnLike, **details: ColumnLike) -> Column:
    """Build the ``rejection`` column from a reason that is null for valid rows."""
    return F.when(
        column(reason).isNotNull(), build_struct(reason=reason, **details)
    ).alias(REJECTION_COLUMN)


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``rejection`` column."""
    return df.where(F.col(REJECTION_COLUMN).isNull()).drop(REJECTION_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows, with the reason and details flattened into trailing columns."""
    return (
        df.where(F.col(REJECTION_COLUMN).isNotNull())
        .select("*", f"{REJECTION_COLUMN}.*")
        .drop(REJECTION_COLUMN)
    )


def require_valid(df: DataFrame) -> DataFrame:
    """Return the valid rows, failing the job at execution time if any row is rejected."""
    message = F.concat(F.lit("Refused input: "), F.to_json(REJECTION_COLUMN))
    return df.where(
        F.assert_true(F.col(REJECTION_COLUMN).isNull(), message).isNull()
    ).drop(REJECTION_COLUMN)


def count_rejections(df: DataFrame) -> DataFrame:
    """Count a reader's rejected rows and affected files per reason, with the first ``path``."""
    by_reason = filter_rejected(df).groupBy("reason")
    return by_reason.agg(
        F.count("*").alias("rejection_count"),
        F.count_distinct("path").alias("file_count"),
        F.min("path").alias("first_path"),
    )
