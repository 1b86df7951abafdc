"""Helpers for streaming into a warehouse and updating running totals idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridora.session import preferring
from corridora.storage.table import Table
from corridora.storage.warehouse import Warehouse

# Late rows must not be dropped, so deduplication state never expires and can outgrow the heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

    Each batch comes with a label that is stable across replays. ``interval`` is the trigger
    interval, such as ``"1 minute"``. If omitted, the query processes all available data and stops.
    The checkpoint is stored in the warehouse under ``name``.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, f"{name}-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", warehouse.folder(f"checkpoints.{name}"))
        .trigger(**trigger)
    )
    with preferring(stream_df.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS):
        return writer.start()


def add_to_totals(
    table: Table, batch_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Add a batch's sums to the running totals, once per ``label``, and return the new totals."""
    combined_df = table.read().unionByName(batch_df) if table.exists() else batch_df
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_df.columns if name not in keys
    ]
    return table.replace(combined_df.groupBy(*keys).agg(*sum_exprs), label)
