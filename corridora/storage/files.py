"""Plain file I/O: direct file access from executors and lossless CSV round trips."""

import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corridora.session import qualified

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_AHEAD_BYTES = 1 << 20
_BYTES_PER_BATCH = 4 << 20


class ExecutorFolder:
    """A folder accessed directly by Python tasks, bypassing Spark's readers and writers.

    Python tasks cannot use Hadoop's configuration or credentials. If the folder requires them, pass
    a configured Arrow ``file_system``. Access is checked on construction so that a job fails fast
    if the folder is unreachable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_system: arrow_fs.FileSystem | None = None,
    ):
        self.uri = qualified(spark, str(folder))
        scheme, bucket, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", self.uri
        ).groups("")
        try:
            if file_system is None:
                uri = quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe="/:@")
                file_system, path = arrow_fs.FileSystem.from_uri(uri)
            elif scheme.startswith(("s3", "gs", "abfs")):
                path = bucket.partition("@")[0] + path
            file_system.get_file_info(path)
        except (OSError, pa.ArrowException) as error:
            raise OSError(
                f"Tasks cannot open {self.uri}; pass a file system: {error}"
            ) from error
        self._files = file_system
        self._root = path.rstrip("/")

    def make_new(self) -> None:
        """Create the folder, raising ``FileExistsError`` if it exists and is not empty."""
        if self._files.get_file_info(
            arrow_fs.FileSelector(self._root, allow_not_found=True)
        ):
            raise FileExistsError(f"{self.uri} is not empty")
        self._files.create_dir(self._root)

    def list(
        self, relative_path: str, recursive: bool
    ) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Yield the root-relative path and info of a file, or of each entry in a subfolder."""
        path = f"{self._root}/{relative_path}".rstrip("/") or "/"
        entries = [self._files.get_file_info(path)]
        if not entries[0].is_file:
            entries = self._files.get_file_info(
                arrow_fs.FileSelector(path, True, recursive)
            )
        return (
            (entry.path.removeprefix(self._root).lstrip("/"), entry)
            for entry in entries
        )

    def open(self, relative_path: str) -> io.BufferedReader:
        """Open the file at ``relative_path`` for random-access reads."""
        return io.BufferedReader(
            self._files.open_input_file(self._path(relative_path)), _READ_AHEAD_BYTES
        )

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so task retries are safe."""
        path = self._path(relative_path)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        self._files.create_dir(parent)
        stream = self._files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, path)

    def _path(self, relative_path: str) -> str:
        path = posixpath.normpath(f"{self._root}/{relative_path}")
        if not path.startswith(f"{self._root}/"):
            raise ValueError(f"{relative_path!r} points outside {self.uri}")
        return path


def flat_map_rows(
    df: DataFrame, function: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Flat-map ``function`` over rows that each represent a file or a file split.

    Results are batched by output size, which can be many times the input size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(
        partial(_flat_map_batches, function, to_arrow_schema(schema)), schema
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, encoding null as an empty field and ``''`` as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of CSV files written by :func:`write_csv`."""
    # With the default nullValue, Spark also reads "" as null. Use a sentinel that matches no field.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(folder)


def write_files(
    df: DataFrame, folder: str, file_system: arrow_fs.FileSystem | None = None
) -> DataFrame:
    """Write each row's ``content``, byte for byte, to the relative path in ``target``.

    Files are written lazily, when the returned DataFrame is evaluated. It contains the remaining
    columns plus the full path in ``stored_at``. Rows with null content pass through with a null
    ``stored_at``. See :class:`ExecutorFolder` for ``file_system``.
    """
    out_dir = ExecutorFolder(df.sparkSession, folder, file_system)
    stored_at = F.when(
        F.col("content").isNotNull(), F.concat(F.lit(f"{out_dir.uri}/"), "target")
    )
    df = df.withColumns(
        {"content": F.col("content").cast("binary"), "stored_at": stored_at}
    )
    return flat_map_rows(
        df, partial(_write_file, out_dir), df.drop("content", "target").schema
    )


def _write_file(folder: ExecutorFolder, file: dict) -> Iterator[dict]:
    if (content := file.pop("content")) is not None:
        with folder.create(file["target"]) as stream:
            stream.write(content)
    yield file


def _flat_map_batches(
    function: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            for result in function(row):
                buffer.append(result)
                buffered_bytes += sum(map(_estimate_size, result.values()))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _estimate_size(value: object) -> int:
    if isinstance(value, list):
        return sum(map(len, value))
    return len(value) if isinstance(value, bytes | str) else 64
