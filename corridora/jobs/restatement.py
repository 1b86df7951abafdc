"""Propagate revisions to the published summary and outflow marts.

The summary and the marts' partial sums use the same bucketing as the revised stock, so a batch of
revisions only recomputes the affected buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.jobs.revisions import (
    ROWS_PER_BUCKET,
    merge_revisions,
    initialize_revised_stock,
)
from corridora.operators import marts
from corridora.operators.quality import has_full_key
from corridora.operators.revisions import get_active_figures
from corridora.operators.roles import conform_summary
from corridora.operators.staging import stage_stock
from corridora.schemas import MEASURES
from corridora.storage.warehouse import Warehouse

_TOLERANCE = 1e-6


def publish_baseline(
    stock: DataFrame, warehouse: Warehouse, rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Store the stock, publish its summary and marts, and save a baseline for later comparison."""
    active_df = get_active_figures(
        initialize_revised_stock(stock, warehouse, rows_per_bucket)
    )
    bucket_expr = warehouse.table(names.REVISED_STOCK).version().bucket
    warehouse.table(names.RESTATED_SUMMARY, bucket=bucket_expr).replace(
        conform_summary(active_df)
    )
    warehouse.table(names.OUTFLOW_PARTIAL_SUMS, bucket="part").replace(
        _compute_partial_sums(active_df, bucket_expr)
    )
    warehouse.table(names.ORIGINAL_BY_DESTINATION).replace(_publish_marts(warehouse))


def restate(revisions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply revisions, refresh the published tables, and compare each total with the baseline.

    Affected buckets are marked as pending first and cleared last. If a run fails in between, the
    next run also refreshes those buckets, regardless of which revisions it receives.
    """
    stock_table = warehouse.table(names.REVISED_STOCK)
    pending_table = warehouse.table(names.PENDING_BUCKETS)
    baseline_df = warehouse.table(names.ORIGINAL_BY_DESTINATION).read()
    bucket_expr = stock_table.version().bucket
    affected_df = revisions.where(has_full_key()).selectExpr(f"{bucket_expr} AS bucket")
    affected_df = (
        affected_df.union(pending_table.read())
        if pending_table.exists()
        else affected_df
    )
    buckets = {
        row.bucket for row in pending_table.replace(affected_df.distinct()).collect()
    }
    merge_revisions(revisions, warehouse)
    active_df = get_active_figures(stock_table.read(buckets))
    warehouse.table(names.RESTATED_SUMMARY).replace_buckets(
        conform_summary(active_df), buckets
    )
    warehouse.table(names.OUTFLOW_PARTIAL_SUMS).replace_buckets(
        _compute_partial_sums(active_df, bucket_expr), buckets
    )
    report_df = warehouse.table(names.RESTATEMENT).replace(
        _compare_totals(baseline_df, _publish_marts(warehouse))
    )
    warehouse.discard(names.PENDING_BUCKETS)
    return report_df


def _compute_partial_sums(active_df: DataFrame, bucket_expr: str) -> DataFrame:
    outflow_df = marts.filter_origin(stage_stock(active_df))
    grouped = outflow_df.groupBy(
        F.expr(bucket_expr).alias("part"), "origin", "destination", "year"
    )
    return grouped.agg(*(F.sum(measure).alias(measure) for measure in MEASURES))


def _publish_marts(warehouse: Warehouse) -> DataFrame:
    """Aggregate the partial sums into both marts and return the by-destination mart."""
    partial_sums_df = warehouse.table(names.OUTFLOW_PARTIAL_SUMS).read()
    warehouse.table(names.RESTATED_BY_YEAR).replace(
        marts.outflow_by_year(partial_sums_df)
    )
    by_destination_df = marts.outflow_by_destination(partial_sums_df)
    return warehouse.table(names.RESTATED_BY_DESTINATION).replace(by_destination_df)


def _compare_totals(baseline_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    join_key = F.struct("destination", "year").alias("key")
    totals = F.struct(*marts.SEX_TOTALS)
    joined_df = baseline_df.select(join_key, totals.alias("old")).join(
        restated_df.select(join_key, totals.alias("new")), "key", "full"
    )
    old_total = F.col("old.total_migrants")
    new_total = F.col("new.total_migrants")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            (old_total.isNull() != new_total.isNull())
            | (F.abs(old_total - new_total) > _TOLERANCE),
            "revised",
        )
        .otherwise("unchanged")
    )
    return joined_df.select(
        "key.*", old_total.alias("previous_total"), "new.*", change_type.alias("change")
    )
