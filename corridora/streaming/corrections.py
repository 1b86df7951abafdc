"""Streaming jobs that consume the corrections feed.

Corrections can arrive months late and must never be dropped, so these jobs use no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corridora.jobs.revisions import quarantine_unkeyed_revisions
from corridora.operators.joins import semi_join
from corridora.operators.revisions import (
    daily_activity,
    get_latest_revisions,
    revised_outflow,
)
from corridora.session import cached
from corridora.storage.table import hash_bucket_sql
from corridora.storage.warehouse import Warehouse
from corridora.streaming.sinks import start

REVISED_FIGURES_TABLE = "live.revised_figures"
REVISED_OUTFLOW_TABLE = "live.revised_outflow"
UNKEYED_REVISIONS_TABLE = "live.unkeyed_revisions"
REVISION_ACTIVITY_TABLE = "live.revision_activity"


def start_revised_outflow_stream(
    revisions_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    num_buckets: int | None = None,
) -> StreamingQuery:
    """Maintain totals of the currently valid figures by origin and year.

    The latest revision of each figure is stored in one of ``num_buckets`` hash buckets. The count
    is fixed on the first run and defaults to the number of shuffle partitions. A micro-batch reads
    and writes only the affected buckets, regardless of the stream's age. Totals are recomputed
    rather than adjusted by deltas, so superseded values leave no rounding error and replays are
    idempotent.
    """
    keys = ["origin_code", "year"]
    num_buckets = num_buckets or int(
        warehouse.spark.conf.get("spark.sql.shuffle.partitions")
    )
    figures_table, totals_table = (
        warehouse.table(name, bucket=hash_bucket_sql(keys, num_buckets))
        for name in (REVISED_FIGURES_TABLE, REVISED_OUTFLOW_TABLE)
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        quarantine_unkeyed_revisions(batch_df, warehouse, UNKEYED_REVISIONS_TABLE)
        with cached(get_latest_revisions(batch_df)) as updates_df:
            affected_buckets = figures_table.buckets_of(updates_df)
            if not figures_table.exists():
                figures_table.replace(updates_df)
            elif affected_buckets:
                latest_df = get_latest_revisions(
                    figures_table.read(affected_buckets).union(updates_df)
                )
                figures_table.replace_buckets(latest_df, affected_buckets)
            current_df = semi_join(
                figures_table.read(affected_buckets), updates_df, keys
            )
            totals_table.upsert(revised_outflow(current_df), keys, replacing=updates_df)

    return start(revisions_df, warehouse, "revised_outflow", process_batch, interval)


def start_revision_activity_stream(
    revisions_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain volume, withdrawal and lateness metrics by publication date, including late data."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df) as updates_df:
            activity_table = warehouse.table(
                REVISION_ACTIVITY_TABLE, bucket="year(published_on)"
            )
            activity_table.upsert(updates_df, ["published_on"])

    return start(
        daily_activity(revisions_df),
        warehouse,
        "revision_activity",
        process_batch,
        interval,
    )
