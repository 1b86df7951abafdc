"""Read directories of input files as file tables.

Spark's file sources silently skip empty files and names that start with ``_`` or ``.``. Input
files can have any name, so they are listed and read by custom tasks instead.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial
from typing import Self

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from corridora.functions.columns import ColumnLike, build_struct
from corridora.functions.delimited import decode_utf8
from corridora.functions.paths import file_name, parent_name, input_file_path
from corridora.session import (
    checkpoint,
    prevent_auto_broadcast,
    repartition_if_small,
    compute_task_count,
)
from corridora.storage.files import ExecutorFolder, flat_map_rows

BYTES_PER_BATCH = 64 << 30
RECORDS_PER_BUNDLE = 2_000

_DIR_ENTRIES_SCHEMA = (
    "name string, is_folder boolean, length bigint, modified_at timestamp_ntz"
)
_FILE_OPEN_COST_BYTES = 256 << 10
_BYTES_PER_LINE_BATCH = 1 << 20
# A single task sorts all lines of a block, and as rows they take several times their on-disk size.
_MAX_BYTES_PER_BLOCK = 16 << 20


@dataclass(frozen=True)
class FileListing:
    """A listing of ``files``: ``length``, ``name`` relative to ``folder`` and reported ``path``."""

    folder: ExecutorFolder
    files: DataFrame

    def where(self, condition: Column) -> Self:
        """Return a listing of the files that match ``condition``."""
        return replace(self, files=self.files.where(condition))

    def contents(self, first_bytes: int = -1) -> DataFrame:
        """Add each file's ``content`` (at most 2 GiB), optionally truncated to ``first_bytes``."""
        files_df = self._shared_out(
            self.files, F.lit(first_bytes) if first_bytes >= 0 else F.col("length")
        )
        schema = files_df.withColumn("content", F.lit(b"")).schema
        return flat_map_rows(
            files_df, partial(_read_file_content, self.folder, first_bytes), schema
        )

    def lines(self) -> DataFrame:
        """Read files of any size in blocks, returning ``path``, ``block``, ``line`` and ``text``.

        ``line`` is the index within a block. ``text`` includes the line terminator and is null if
        it is not valid UTF-8.
        """
        block_size = min(
            _get_max_partition_bytes(self.files.sparkSession), _MAX_BYTES_PER_BLOCK
        )
        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_size)
        )
        blocks_df = self.files.select(
            "path", "name", "length", F.explode(offsets).alias("block")
        )
        blocks_df = self._shared_out(
            blocks_df, F.least(F.col("length") - F.col("block"), F.lit(block_size))
        )
        schema = "path string, block bigint, first bigint, texts array<binary>"
        lines_df = flat_map_rows(
            blocks_df, partial(_read_block_lines, self.folder, block_size), schema
        )
        lines_df = lines_df.select("*", F.posexplode("texts")).withColumn(
            "line", F.expr("first + pos")
        )
        validated_text = F.try_validate_utf8(F.col("col").cast("string"))
        text = F.when(F.expr("block + line = 0"), decode_utf8("col")).otherwise(
            validated_text
        )
        return lines_df.select("path", "block", "line", text.alias("text"))

    @staticmethod
    def _shared_out(df: DataFrame, size: Column) -> DataFrame:
        spark = df.sparkSession
        total_bytes = df.agg(F.sum(size + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        max_task_bytes = max(
            _get_max_partition_bytes(spark), 64 * _FILE_OPEN_COST_BYTES
        )
        parallelism = spark.sparkContext.defaultParallelism
        df = prevent_auto_broadcast(df) if total_bytes > max_task_bytes else df
        return df.repartition(
            compute_task_count(
                total_bytes, parallelism, _FILE_OPEN_COST_BYTES, max_task_bytes
            )
        )


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    file_system: FileSystem | None = None,
) -> FileListing:
    """Recursively list the files under ``root`` whose names match ``pattern``.

    ``root`` may also be a file or a glob. See :class:`ExecutorFolder` for ``file_system``.
    """
    literal_prefix = re.split(r"[*?\[]", str(root))[0]
    glob_suffix = str(root)[len(literal_prefix) :]
    parent, basename = posixpath.split(
        literal_prefix if glob_suffix else ExecutorFolder(spark, root, file_system).uri
    )
    folder = ExecutorFolder(spark, parent or ".", file_system)
    glob_segments = re.findall("[^/]+", basename + glob_suffix)
    entries_df = spark.range(0, 1, 1, 1).selectExpr("'' AS name", "true AS is_folder")
    # Repartition after each intermediate level so that the next is listed in parallel.
    for is_last in [False] * len(glob_segments) + [True]:
        entries_df = flat_map_rows(
            entries_df,
            partial(_entries, folder, glob_segments, is_last),
            _DIR_ENTRIES_SCHEMA,
        )
        entries_df = (
            entries_df
            if is_last
            else entries_df.repartition(spark.sparkContext.defaultParallelism)
        )
    path = F.concat(F.lit(folder.uri.rstrip("/") + "/"), "name").alias("path")
    matched_df = entries_df.where(file_name("name").rlike(_glob_to_regex(pattern)))
    return FileListing(
        folder, checkpoint(matched_df.select(path, "name", "length", "modified_at"))
    )


def read_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Read the files found by :func:`list_files` into a file table."""
    files_df = list_files(spark, root, pattern, file_system).contents()
    return files_df.select("path", "modified_at", "content")


def build_file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that ingests every new file in size-limited micro-batches."""
    # By default Spark ignores a new file that is over a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema)


def require_files(files_df: DataFrame, description: str) -> DataFrame:
    """Return ``files_df``, or raise ``FileNotFoundError`` if it is empty."""
    if files_df.isEmpty():
        raise FileNotFoundError(f"There are no {description} to load")
    return files_df


def with_lineage(df: DataFrame, path: ColumnLike | None = None) -> DataFrame:
    """Add each row's parent directory name as ``data_period`` and file name as ``source_file``.

    Without a ``path`` column, ``df`` must come directly from a file scan.
    """
    path = input_file_path() if path is None else path
    return df.withColumns(
        {"data_period": parent_name(path), "source_file": file_name(path)}
    )


def explode_file_records(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each file's ``records`` into rows of ``record_no`` (1-based) and ``record``.

    A file with a ``problem`` produces one row with both columns null, as does a file without
    records if ``keep_empty`` is set. Records are repartitioned in batches to avoid skew when a
    single file holds much of the input.
    """
    records = F.when(F.col("problem").isNull(), F.col("records"))
    last_position = F.greatest(F.array_size(records), F.lit(1))
    batches = F.transform(
        F.sequence(F.lit(1), last_position, F.lit(RECORDS_PER_BUNDLE)),
        lambda start: build_struct(
            first_no=start, bundle=F.slice(records, start, RECORDS_PER_BUNDLE)
        ),
    )
    passthrough_cols = [name for name in parsed_df.columns if name != "records"]
    record_offset_sql = (
        "coalesce(earlier_records, 0)"
        if "earlier_records" in passthrough_cols
        else "0L"
    )
    records_df = (
        repartition_if_small(parsed_df.select(*passthrough_cols, F.inline(batches)))
        .select("*", F.posexplode_outer("bundle").alias("offset", "record"))
        .selectExpr(
            *passthrough_cols,
            f"{record_offset_sql} + first_no + offset AS record_no",
            "record",
        )
    )
    return (
        records_df
        if keep_empty
        else records_df.where("coalesce(record, problem) IS NOT NULL")
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _glob_to_regex(pattern: str) -> str:
    return (
        "(?s)^"
        + pattern.replace(".", r"\.").replace("*", ".*").replace("?", ".")
        + r"\z"
    )


def _entries(
    folder: ExecutorFolder, wanted: list[str], is_last: bool, entry: dict
) -> Iterable[dict]:
    """Expand a directory into its matching children, listing recursively at the last level."""
    if not entry["is_folder"]:
        return [entry]
    is_literal_root = (
        wanted and not entry["name"] and not re.search(r"[*?\[]", wanted[0])
    )
    return (
        {
            "name": name,
            "is_folder": not file_info.is_file,
            "length": file_info.size,
            "modified_at": file_info.mtime,
        }
        for name, file_info in folder.list(
            wanted[0] if is_literal_root else entry["name"], is_last
        )
        if all(map(fnmatchcase, name.split("/"), wanted))
        and (name.count("/") + 1 >= len(wanted) if file_info.is_file else not is_last)
    )


def _read_file_content(
    folder: ExecutorFolder, first_bytes: int, file: dict
) -> Iterator[dict]:
    with folder.open(file["name"]) as stream:
        yield {**file, "content": stream.read(first_bytes)}


def _read_block_lines(folder: ExecutorFolder, size: int, block: dict) -> Iterator[dict]:
    """Yield batches of the lines that start within a block. An empty file yields one empty line."""
    with folder.open(block["name"]) as stream:
        if block["block"]:
            stream.seek(block["block"] - 1)
            stream.readline(size + 1)
        line_offset, block_end = 0, min(block["block"] + size, block["length"])
        while (remaining_bytes := block_end - stream.tell()) > 0 or (
            block_end,
            line_offset,
        ) == (0, 0):
            data = stream.read(min(remaining_bytes, _BYTES_PER_LINE_BATCH))
            if remaining_bytes and not data:
                raise EOFError(
                    f"{block['path']} has become shorter since it was listed"
                )
            data += b"" if data.endswith(b"\n") else stream.readline()
            lines = re.findall(rb"[^\n]*+\n|[^\n]++", data) or [b""]
            yield {**block, "first": line_offset, "texts": lines}
            line_offset += len(lines)
