"""Root storage location for tables, models, exports and streaming checkpoints."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.session import qualified, new_scratch_path
from corridora.storage.table import Table
from corridora.storage.versions import WRITES_DIR, Version, VersionLog, new_write_path


class Warehouse:
    """A collection of outputs named ``schema.name`` and stored under ``root/schema/name``.

    A schema is created implicitly with its first output. If ``root`` is omitted, the warehouse uses
    a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualified(spark, str(root or new_scratch_path(spark)))

    def folder(self, name: str) -> str:
        """Return the folder path of the named output."""
        if not re.fullmatch(r"[a-z]\w*\.[a-z]\w*", name, re.ASCII):
            raise ValueError(f"Expected a name of the form schema.name, got {name!r}")
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self, name: str, partition_by: Sequence[str] = (), bucket: str | None = None
    ) -> Table:
        """Return a handle to a table, which need not exist yet. The options only affect writes."""
        return Table(self.spark, self.folder(name), partition_by, bucket)

    def holds(self, name: str) -> bool:
        """Return whether the output has been committed and not discarded since."""
        return bool(VersionLog(self.spark, self.folder(name)).current().paths)

    def discard(self, name: str) -> None:
        """Soft-delete an output. Its files remain until the owner of the folder removes them."""
        version_log = VersionLog(self.spark, self.folder(name))
        current = version_log.current()
        if current.paths:
            version_log.publish(Version(current.number + 1))

    def source_view(self, name: str, view_name: str) -> DataFrame:
        """Register a stored table, unchanged, as a temporary view in this session."""
        return register_view(self.table(name).read(), view_name)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a new output folder and commit it as the current version if the block succeeds."""
        version_log = VersionLog(self.spark, self.folder(name))
        version = Version(version_log.current().number + 1, [new_write_path()])
        yield f"{self.folder(name)}/{version.paths[0]}"
        version_log.publish(version)

    def published(self, name: str) -> str:
        """Return the folder most recently committed by :meth:`publishing`."""
        paths = VersionLog(self.spark, self.folder(name)).current().paths
        if not paths:
            raise FileNotFoundError(f"Nothing has been saved as {name} in {self.root}")
        return f"{self.folder(name)}/{paths[0]}"

    def unused_files(self, name: str) -> DataFrame:
        """List files not referenced by the current version, with modification time and size.

        These come from earlier versions and from interrupted or in-progress writes. The library
        never deletes them; any cleanup should retain files newer than the longest-running job.
        """
        folder = self.folder(name)
        active_paths = zip(VersionLog(self.spark, folder).current().paths)
        active_paths_df = self.spark.createDataFrame(active_paths, "listed string")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{folder}/{WRITES_DIR}/*").drop("content")
        relative_path = F.substr("path", F.lit(len(folder) + 2))
        for depth in (2, 3):
            path_prefix = F.substring_index(relative_path, "/", depth)
            files_df = files_df.join(
                active_paths_df, path_prefix == F.col("listed"), "left_anti"
            )
        return files_df


def register_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(view_name)
    return df
