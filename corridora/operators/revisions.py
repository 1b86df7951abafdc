"""Corrections to published figures.

Revisions of a figure are ordered by ``published_at`` and then ``revision_id``, never by arrival
time. Rows that share a ``revision_id`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.operators.joins import anti_join
from corridora.operators.ordering import with_row_number_and_lead
from corridora.operators.quality import has_full_key
from corridora.schemas import FIGURE_KEY, MEASURES, SUMMARY_COLUMNS

# A revised table keeps withdrawn figures as tombstones, so that a late-arriving older revision
# cannot restore them.
REVISED_COLUMNS = (*SUMMARY_COLUMNS, "revision_id", "published_at", "withdrawn")

LATE_AFTER_SECONDS = 86_400


def find_unkeyed_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions with an incomplete key, with ``missing_key`` as ``reason``."""
    return (
        revisions.where(~has_full_key())
        .distinct()
        .withColumn("reason", F.lit("missing_key"))
    )


def with_revision_columns(stock: DataFrame) -> DataFrame:
    """Conform stock rows to the revised table schema, with default revision metadata."""
    return stock.select(
        *SUMMARY_COLUMNS,
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(None).cast("timestamp_ntz").alias("published_at"),
        F.lit(False).alias("withdrawn"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each figure, using partial aggregation before the shuffle."""
    value_cols = [name for name in REVISED_COLUMNS if name not in FIGURE_KEY]
    latest = F.max_by(
        F.struct(*value_cols), F.struct("published_at", "revision_id")
    ).alias("latest")
    latest_df = revisions.where(has_full_key()).groupBy(*FIGURE_KEY).agg(latest)
    return latest_df.select(*FIGURE_KEY, "latest.*").select(*REVISED_COLUMNS)


def get_active_figures(revised: DataFrame) -> DataFrame:
    """Filter out withdrawn figures and select the summary columns and ``revision_id``."""
    return revised.where(~F.col("withdrawn")).select(*SUMMARY_COLUMNS, "revision_id")


def revised_outflow(revised: DataFrame) -> DataFrame:
    """Count and sum the active figures of a revised table by origin and year."""
    sums = [F.sum(measure).alias(measure) for measure in MEASURES]
    grouped = get_active_figures(revised).groupBy("origin_code", "year")
    return grouped.agg(F.count("*").alias("destination_count"), *sums)


def build_revision_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each figure, with version numbers and validity intervals."""
    id_cols = ["revision_id", "destination_code", "origin_code", "year"]
    versions = revisions.where(has_full_key()).select(
        *id_cols, "total", "withdrawn", "published_at"
    )
    sort_keys = ["published_at", "revision_id"]
    return with_row_number_and_lead(
        versions.distinct(), FIGURE_KEY, sort_keys, "version", "valid_to"
    ).select(
        *id_cols,
        F.col("version").cast("int"),
        "total",
        "withdrawn",
        F.col("published_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & ~F.col("withdrawn")).alias("is_current"),
    )


def stock_as_of(stock: DataFrame, revisions: DataFrame, timestamp: str) -> DataFrame:
    """Return the stock as of ``timestamp``, a UTC time such as ``2025-07-01 12:00``."""
    published = revisions.where(
        F.col("published_at") <= F.to_timestamp_ntz(F.lit(timestamp))
    )
    latest_df = get_latest_revisions(published)
    return get_active_figures(
        with_revision_columns(anti_join(stock, latest_df, FIGURE_KEY)).union(latest_df)
    )


def daily_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions, withdrawals and late arrivals by publication date (batch or streaming)."""
    delay_seconds = (F.col("received_at") - F.col("published_at")).cast(
        "decimal(24, 6)"
    )
    deduplicated_df = revisions.select(
        "revision_id",
        "withdrawn",
        F.col("published_at").cast("date").alias("published_on"),
        F.floor(delay_seconds).cast("bigint").alias("delay"),
    ).dropDuplicates(["revision_id"])
    return deduplicated_df.groupBy("published_on").agg(
        F.count("*").alias("revision_count"),
        F.count_if("withdrawn").alias("withdrawn_count"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_count"),
        F.max("delay").alias("max_delay_seconds"),
    )
