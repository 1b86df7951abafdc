"""Incremental census loads, in which a redelivered file replaces its earlier version.

Files with the same period and name are versions of one delivery. The latest valid version is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.numbers import coalesce_zero, parse_decimal
from corridora.jobs import names
from corridora.schemas import LINEAGE_COLUMNS
from corridora.session import cached, checkpoint
from corridora.sources.census_tree import census_files, census_records, open_files
from corridora.storage.table import hash_bucket_sql
from corridora.storage.warehouse import Warehouse

_DELIVERY_KEY = list(LINEAGE_COLUMNS)
_VERSION_COLUMNS = ["modified_at", "path"]


def load_deliveries(
    files: DataFrame, warehouse: Warehouse, buckets_per_period: int = 4
) -> None:
    """Upsert the census files that are not yet recorded in the ledger.

    The table is written before the ledger. If a run fails between the two writes, a retry upserts
    the same files idempotently. Rejected files are recorded with their ``problem``.
    The first load sets ``buckets_per_period``; later loads rewrite only the affected buckets.
    """
    ledger = warehouse.table(names.DELIVERY_LEDGER)
    # Period names are free text, so derive the bucket directory names from a checksum.
    file_bucket = hash_bucket_sql(["source_file"], buckets_per_period)
    bucket = f"crc32(data_period) * {buckets_per_period} + {file_bucket}"
    census = warehouse.table(names.DELIVERED_CENSUS, bucket=bucket)
    new_files = census_files(files)
    if ledger.exists():
        new_files = new_files.join(ledger.read(), _VERSION_COLUMNS, "left_anti")
    new_entries = checkpoint(
        open_files(new_files).select(*_DELIVERY_KEY, *_VERSION_COLUMNS, "problem")
    )
    all_entries = new_entries.union(ledger.read()) if ledger.exists() else new_entries
    with cached(
        _get_latest_versions(all_entries).join(
            new_entries, _VERSION_COLUMNS, "left_semi"
        )
    ) as latest_df:
        if latest_df.count() or not census.exists():
            records = census_records(
                files.join(latest_df, _VERSION_COLUMNS, "left_semi")
            )
            census.upsert(records, _DELIVERY_KEY, replacing=latest_df)
    ledger.append(new_entries)


def backfill_deliveries(
    files: DataFrame, warehouse: Warehouse, num_batches: int = 2
) -> None:
    """Backfill files oldest first in similarly sized batches, so a failure loses only one batch."""
    quantiles = F.percentile_approx(
        "modified_at", [i / num_batches for i in range(1, num_batches + 1)]
    )
    # Collect the timestamps as strings to avoid time zone conversion on the driver.
    cutoffs = files.agg(quantiles.cast("array<string>")).first()[0] or []
    for cutoff in cutoffs[:-1]:
        load_deliveries(files.where(F.col("modified_at") <= cutoff), warehouse)
    load_deliveries(files, warehouse)


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return each delivery's latest valid file with the count and total of its stored records."""
    grouped = warehouse.table(names.DELIVERED_CENSUS).read().groupBy(*_DELIVERY_KEY)
    totals = grouped.agg(
        F.count("*").alias("rows"), F.sum(parse_decimal("number")).alias("total")
    )
    latest_df = _get_latest_versions(warehouse.table(names.DELIVERY_LEDGER).read())
    return latest_df.join(totals, _DELIVERY_KEY, "left").select(
        *_DELIVERY_KEY,
        "path",
        "version_count",
        coalesce_zero("rows").alias("record_count"),
        "total",
    )


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    versions = entries.where(F.col("problem").isNull()).groupBy(*_DELIVERY_KEY)
    max_version = F.max(F.struct(*_VERSION_COLUMNS))
    latest_df = versions.agg(
        max_version.alias("best"), F.count("*").alias("version_count")
    )
    return latest_df.select(*_DELIVERY_KEY, "best.*", "version_count")
