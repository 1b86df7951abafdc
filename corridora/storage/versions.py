"""Commit log that tracks which folders make up the current version of an output.

Data is always written to a new folder and committed with a small numbered JSON pointer file once
complete. Readers see either the old or the new version, and an interrupted job corrupts nothing.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

# Readers skip underscore-prefixed folders, so reading an output directly cannot mix its versions.
WRITES_DIR = "_writes"


@dataclass(frozen=True)
class Version:
    """Snapshot metadata, with paths relative to the output folder. Version 0 means no commits."""

    number: int = 0
    paths: list[str] = field(default_factory=list)
    schema: dict | None = None
    label: str | None = None
    bucket: str | None = None
    batches: list[list[int]] = field(default_factory=list)


class VersionLog:
    """The numbered pointer files of one output, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self.exists(_pointer_path(upper_bound)):
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self.exists(_pointer_path(n)),
        )
        if next_number == 1:
            return Version()
        stream = self._files.open(self._path(_pointer_path(next_number - 1)))
        try:
            return Version(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def publish(self, version: Version) -> None:
        """Commit ``version``, raising if a concurrent writer has already used its number."""
        temp_path = self._path(f"_versions/{uuid.uuid4().hex}.draft")
        target = _pointer_path(version.number)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        if self.exists(target) or not self._files.rename(temp_path, self._path(target)):
            raise RuntimeError(
                f"Another job has written {self.folder}/{target} in the meantime"
            )

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists, relative to the output folder."""
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path in the output folder matching the glob ``pattern``."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path(pattern))
        ]

    def _path(self, path: str):
        return self._hadoop_path(f"{self.folder}/{path}")


def new_write_path() -> str:
    """Return a unique relative path for a new write."""
    return f"{WRITES_DIR}/write_id={uuid.uuid4().hex}"


def _pointer_path(version_number: int) -> str:
    return f"_versions/{version_number:012d}.json"
