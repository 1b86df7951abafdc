"""Parquet tables with atomic writes: full overwrite, batch append or per-bucket overwrite."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corridora.functions.columns import quoted
from corridora.operators.joins import anti_join
from corridora.storage.quarantine import REJECTION_COLUMN, filter_rejected
from corridora.storage.versions import WRITES_DIR, Version, VersionLog, new_write_path

# Partition columns within a write directory.
_BATCH = "batch_id"
_BUCKET = "bucket_id"
_QUARANTINED = "quarantined"

RESERVED_COLUMNS = ("write_id", _BATCH, _BUCKET, _QUARANTINED, REJECTION_COLUMN)


class Table:
    """A versioned Parquet table stored under one directory. Supports one writer at a time.

    Rows with a non-null ``rejection`` go to a quarantine partition in the same write and can be
    read with :meth:`quarantined`. A write may have a ``label``, such as a run or batch id: retrying
    the latest write with the same label is a no-op, which makes restarts idempotent.

    ``bucket`` is a non-null integer SQL expression, fixed when the table is created. Rows are
    partitioned by its value, and an update reads and writes only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        bucket: str | None = None,
    ):
        self.spark, self.folder = spark, folder
        self._partition_by = tuple(partition_by)
        self._bucket = bucket
        self._versions = VersionLog(spark, folder)

    def version(self) -> Version:
        """Return the latest committed version."""
        return self._versions.current()

    def exists(self) -> bool:
        """Return whether the table has a committed write that has not been discarded."""
        return bool(self.version().paths)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of the current valid rows, optionally limited to ``buckets``."""
        return _drop_quarantine_columns(self._scan(self.version(), buckets))

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, each with its ``reason``."""
        stored_df = self._scan(self.version())
        if REJECTION_COLUMN not in stored_df.columns:
            raise ValueError(f"The table at {self.folder} has no quarantine")
        return filter_rejected(stored_df.where(_QUARANTINED).drop(_QUARANTINED))

    def location(self) -> str:
        """Return the directory of the current valid rows. Raises for bucketed or append tables."""
        version = self.version()
        if version.bucket or version.batches:
            raise ValueError(f"The table at {self.folder} is written in parts")
        valid_subdir = f"/{_QUARANTINED}=false" * (
            REJECTION_COLUMN in self._scan(version).columns
        )
        return f"{self.folder}/{version.paths[0]}{valid_subdir}"

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket ids of the rows in ``df``."""
        buckets_df = df.selectExpr(
            self.version().bucket or self._bucket or "0"
        ).distinct()
        return {bucket for (bucket,) in buckets_df.collect()}

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the valid rows as stored."""
        version = self.version()
        if label is None or label != version.label:
            version = self._write(
                Version(version.number, label=label, bucket=self._bucket), df
            )
        return _drop_quarantine_columns(self._scan(version))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Add a batch to an append-only table and return the batch's valid rows as stored."""
        version = self.version()
        if version.paths and not version.batches:
            raise ValueError(f"The table at {self.folder} was not started by appending")
        if label is None or label != version.label:
            (root,) = version.paths or [new_write_path()]
            *earlier, (first, last) = version.batches or [(1, 0)]
            # Batch ids are tracked as ranges; the id of an aborted batch is never reused.
            batch = last + 1
            while self._versions.exists(f"{root}/{_BATCH}={batch}"):
                batch += 1
            latest = (
                [[first, batch]]
                if batch == last + 1
                else [[first, last], [batch, batch]]
            )
            updated = replace(
                version, paths=[root], label=label, batches=[*earlier, *latest]
            )
            version = self._write(updated, df, f"{root}/{_BATCH}={batch}")
        batch_path = f"{version.paths[0]}/{_BATCH}={version.batches[-1][1]}"
        return _drop_quarantine_columns(
            self._scan(replace(version, paths=[batch_path], batches=[]))
        )

    def replace_buckets(self, df: DataFrame, buckets: Collection[int]) -> None:
        """Overwrite ``buckets`` with ``df``. Every row must belong to one of those buckets."""
        version = self.version()
        if not version.bucket:
            raise ValueError(f"The table at {self.folder} has no buckets")
        replaced = {None, *buckets}
        retained_paths = [
            path for path in version.paths if _parse_bucket_id(path) not in replaced
        ]
        self._write(replace(version, paths=retained_paths, label=None), df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Delete the stored rows whose keys appear in ``replacing``, and insert ``df``.

        The keys must determine the bucket. ``replacing`` defaults to ``df`` and must contain every
        key in ``df``. Keys that appear only in ``replacing`` are treated as deletes.
        """
        version = self.version()
        keys_df = (df if replacing is None else replacing).select(*keys)
        if not version.paths:
            self.replace(df)
        elif buckets := self.buckets_of(keys_df):
            unchanged_df = anti_join(
                self._scan(version, buckets).drop(_QUARANTINED), keys_df, keys
            )
            self.replace_buckets(unchanged_df.unionByName(df), buckets)

    def _write(
        self, version: Version, df: DataFrame, batch_path: str | None = None
    ) -> Version:
        """Write ``df`` and commit a new version that also includes the paths in ``version``."""
        partition_cols = self._partition_by
        path = batch_path or new_write_path()
        if REJECTION_COLUMN in df.columns:
            df = df.withColumn(_QUARANTINED, F.col(REJECTION_COLUMN).isNotNull())
            partition_cols = (_QUARANTINED, *partition_cols)
        schema = df.schema.jsonValue()
        if version.schema and set(df.columns) != set(
            StructType.fromJson(version.schema).names
        ):
            raise ValueError(
                f"The table at {self.folder} has other columns than {df.columns}"
            )
        if version.bucket:
            df = df.withColumn(_BUCKET, F.expr(version.bucket)).hint(
                "rebalance", _BUCKET
            )
            partition_cols = (_BUCKET, *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(f"{self.folder}/{path}")
        bucket_dirs = (
            self._versions.names(f"{path}/{_BUCKET}=*") if version.bucket else []
        )
        paths = [*version.paths, *(f"{path}/{name}" for name in bucket_dirs)] or [path]
        version = replace(
            version, number=version.number + 1, paths=paths, schema=schema
        )
        self._versions.publish(version)
        return version

    def _scan(
        self, version: Version, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not version.paths:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        schema = StructType.fromJson(version.schema)
        paths = [
            path
            for path in version.paths
            if buckets is None or _parse_bucket_id(path) in buckets
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{WRITES_DIR}"
        )
        stored_df = reader.parquet(*(f"{self.folder}/{path}" for path in paths))
        if version.batches and _BATCH in stored_df.columns:
            predicates = (
                f"{_BATCH} BETWEEN {first} AND {last}"
                for first, last in version.batches
            )
            stored_df = stored_df.where(" OR ".join(predicates))
        return stored_df.selectExpr(*map(quoted, schema.names))


def hash_bucket_sql(columns: Sequence[str], num_buckets: int) -> str:
    """Return a SQL expression that hashes ``columns`` into one of ``num_buckets`` buckets."""
    return f"pmod(xxhash64({', '.join(map(quoted, columns))}), {num_buckets})"


def _parse_bucket_id(path: str) -> int | None:
    _, found, bucket_id = path.partition(f"/{_BUCKET}=")
    return int(bucket_id) if found else None


def _drop_quarantine_columns(df: DataFrame) -> DataFrame:
    if REJECTION_COLUMN in df.columns:
        df = df.where(~F.col(_QUARANTINED))
    return df.drop(_QUARANTINED, REJECTION_COLUMN)
