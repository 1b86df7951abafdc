"""Apply revisions to stored figures and maintain the revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.operators.joins import semi_join, anti_join
from corridora.operators.reshape import drop_null_rows
from corridora.operators.revisions import (
    with_revision_columns,
    get_latest_revisions,
    get_active_figures,
    build_revision_history,
    find_unkeyed_revisions,
)
from corridora.schemas import CORRIDOR_KEY, FIGURE_KEY
from corridora.session import cached
from corridora.storage.table import hash_bucket_sql
from corridora.storage.warehouse import Warehouse

ROWS_PER_BUCKET = 40_000_000

# Revision IDs increase over time, so a batch usually affects only the most recent buckets.
_REVISION_ID_BUCKET_EXPR = "pmod(revision_id DIV 1000000, 1024)"


def initialize_revised_stock(
    stock: DataFrame, warehouse: Warehouse, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Overwrite the revised stock table with unrevised rows.

    Each year is hash-bucketed by corridor, with at most about ``rows_per_bucket`` rows per bucket.
    """
    max_rows_per_year = (
        stock.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    )
    buckets_per_year = max_rows_per_year // rows_per_bucket + 1
    bucket_expr = f"coalesce(year, 0) * {buckets_per_year}L + {hash_bucket_sql(CORRIDOR_KEY, buckets_per_year)}"
    return warehouse.table(names.REVISED_STOCK, bucket=bucket_expr).replace(
        with_revision_columns(stock)
    )


def merge_revisions(revisions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge revisions into the revised stock table and return its active rows.

    The rows of a revised figure are replaced by its latest revision, whether incoming or already
    stored, so the merge is idempotent and independent of batch order. Affected buckets are derived
    from the incoming revisions alone, and the merge reads and writes only those buckets.
    """
    quarantine_unkeyed_revisions(revisions, warehouse, names.UNKEYED_REVISIONS)
    table = warehouse.table(names.REVISED_STOCK)
    with cached(get_latest_revisions(revisions)) as incoming_df:
        if buckets := table.buckets_of(incoming_df):
            existing_df = table.read(buckets)
            applied_df = semi_join(
                drop_null_rows(existing_df, ["revision_id"]), incoming_df, FIGURE_KEY
            )
            latest_df = get_latest_revisions(applied_df.union(incoming_df))
            table.replace_buckets(
                anti_join(existing_df, incoming_df, FIGURE_KEY).union(latest_df),
                buckets,
            )
    return get_active_figures(table.read())


def write_history(revisions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the history table with all versions of the revised figures."""
    quarantine_unkeyed_revisions(revisions, warehouse, names.UNKEYED_REVISIONS)
    return warehouse.table(names.REVISION_HISTORY).replace(
        build_revision_history(revisions)
    )


def quarantine_unkeyed_revisions(
    revisions: DataFrame, warehouse: Warehouse, table_name: str
) -> None:
    """Quarantine revisions that lack a figure key, upserting by ID to deduplicate redeliveries."""
    warehouse.table(table_name, bucket=_REVISION_ID_BUCKET_EXPR).upsert(
        find_unkeyed_revisions(revisions), ["revision_id"]
    )
