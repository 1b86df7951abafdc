"""Distributed sorting and row numbering that never forces a table or group into one partition.

Sort keys are column names; a leading ``-`` means descending. Nulls sort last in both directions
and strings sort by code point.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridora.functions.columns import column, build_struct
from corridora.functions.numbers import coalesce_zero
from corridora.session import checkpoint


def sort_order(keys: Sequence[str]) -> list[Column]:
    """Convert sort keys to sort expressions."""
    return [
        (
            column(key[1:]).desc_nulls_last()
            if key.startswith("-")
            else column(key).asc_nulls_last()
        )
        for key in keys
    ]


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a DataFrame globally by ``keys``."""
    return df.orderBy(*sort_order(keys))


def preview(df: DataFrame, keys: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows in sort order. Each task keeps only its local top N."""
    return sort_report(df, keys).limit(limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Sort a DataFrame and add a 1-based row number. Output partitions follow the sort order.

    Rows that tie on all keys share a partition, so end ``keys`` with a tie-breaker to avoid skew.
    """
    sorted_df = _range_partition_and_sort(df, sort_order(keys))
    row_counts = dict(sorted_df.groupBy("range_id").count().collect())
    ordered_counts = (
        row_counts.get(range_id, 0) for range_id in range(max(row_counts, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_counts, initial=0))).cast("array<bigint>")
    position = F.get(offsets, F.col("range_id")) + F.col("range_row") + 1
    return sorted_df.select(position.alias(output_col), *map(column, df.columns))


def with_row_number_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    row_number_col: str,
    lead_col: str,
) -> DataFrame:
    """Add a 1-based row number and the next row's first sort column value within each group.

    Equivalent to ``row_number`` and ``lead`` over a window, but large groups are split across
    tasks: the windows run within range partitions, and the results are then corrected for groups
    that span partition boundaries. Each partition has at most two such groups.
    """
    sort_exprs = [*map(column, group_cols), *sort_order(sort_keys)]
    sorted_df = _range_partition_and_sort(df, sort_exprs).withColumn(
        "group_key", F.struct(*group_cols)
    )
    value_col = sort_keys[0].removeprefix("-")
    window = Window.partitionBy("range_id", *group_cols).orderBy("range_row")
    numbered_df = sorted_df.withColumns(
        {
            row_number_col: F.row_number().over(window),
            lead_col: F.lead(F.struct(value_col)).over(window),
        }
    )
    boundary_groups = F.broadcast(_summarize_boundary_groups(sorted_df, value_col))
    return numbered_df.join(boundary_groups, ["range_id", "group_key"], "left").select(
        *df.columns,
        (F.col(row_number_col) + coalesce_zero("earlier_rows").cast("bigint")).alias(
            row_number_col
        ),
        F.coalesce(lead_col, "next_head")[value_col].alias(lead_col),
    )


def _range_partition_and_sort(df: DataFrame, sort_exprs: Sequence[Column]) -> DataFrame:
    """Sort ``df`` and add the partition ID (``range_id``) and 0-based index in it (``range_row``).

    Range boundaries are sampled. Checkpointing pins them, so every later pass sees the same
    partitions even after executor loss.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    position_cols = {"range_id": F.spark_partition_id(), "range_row": row_in_partition}
    return checkpoint(df.orderBy(*sort_exprs).withColumns(position_cols))


def _summarize_boundary_groups(sorted_df: DataFrame, value_col: str) -> DataFrame:
    """Compute the row offset and next-partition lead for each partition's first and last group."""
    partition_stats = sorted_df.groupBy("range_id").agg(
        F.count("*").alias("size"),
        F.min_by(
            build_struct(key="group_key", head=F.struct(value_col)), "range_row"
        ).alias("first"),
        F.max(build_struct(key="group_key", minus_start=-F.col("range_row"))).alias(
            "last"
        ),
    )
    last_group_size = F.col("size") + F.col("last.minus_start")
    boundaries = F.array(
        build_struct(
            group_key=F.col("first.key"), head=F.col("first.head"), rows=F.lit(None)
        ),
        build_struct(
            group_key=F.col("last.key"), head=F.lit(None), rows=last_group_size
        ),
    )
    boundary_groups = (
        partition_stats.select("range_id", F.inline(boundaries))
        .groupBy("range_id", "group_key")
        .agg(F.max("head").alias("head"), F.max("rows").alias("rows"))
    )
    group_window = Window.partitionBy("group_key").orderBy("range_id")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return boundary_groups.select(
        "range_id",
        "group_key",
        F.sum("rows").over(preceding_window).alias("earlier_rows"),
        F.lead("head").over(group_window).alias("next_head"),
    )
