"""Extract CSV files from ZIP archives, using the first ``.csv`` member in archive order."""

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.paths import build_copy_file_name
from corridora.storage.files import ExecutorFolder, flat_map_rows

# Errors the standard library raises for truncated, corrupt, encrypted or unsupported archives.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_BYTES_PER_CHUNK = 4 << 20
_EXTRACTED_SCHEMA = "path string, status string, member_name string, length bigint, sha256 string, name string"


class _ArchiveError(Exception):
    """Raised when an archive has no readable CSV member. The argument is the status to report."""


def is_archive() -> Column:
    """Return whether a file table row is a ZIP archive, based on its extension or magic bytes."""
    has_signature = F.substring(F.col("content").cast("binary"), 1, 2) == F.lit(b"PK")
    return F.lower("path").endswith(".zip") | has_signature


def unpack_archives(files_df: DataFrame, up_to: int) -> DataFrame:
    """Replace each archive's content with its CSV member. Other files pass through unchanged.

    Returns ``path``, ``status`` (``ok``, ``no_csv`` or ``unreadable``) and ``content``, which is
    null unless the status is ``ok``. Members larger than ``up_to`` bytes produce no row and must
    be handled by :func:`extract`.
    """
    flagged_df = files_df.select(
        "path", F.col("content").cast("binary"), is_archive().alias("zipped")
    )
    return flat_map_rows(
        flagged_df,
        partial(_unpacked, up_to),
        "path string, status string, content binary",
    )


def extract(
    archives_df: DataFrame,
    target: ExecutorFolder,
    source: ExecutorFolder | None = None,
    above: int = -1,
) -> DataFrame:
    """Extract CSV members of any size to the ``target`` directory, streaming them in chunks.

    Archives are read from ``content``, or by ``name`` from the ``source`` directory. Returns
    ``path`` and ``status``, plus ``member_name``, ``length``, ``sha256`` and the extracted file's
    ``name`` when the status is ``ok``. With ``above``, only members larger than that many bytes
    produce a row, i.e. those that :func:`unpack_archives` skips.
    """
    input_col = F.col("name") if source else F.col("content").cast("binary")
    archives_df = archives_df.select(
        "path", input_col, build_copy_file_name("path").alias("copy")
    )
    return flat_map_rows(
        archives_df, partial(_extract_archive, target, source, above), _EXTRACTED_SCHEMA
    )


class _ArchiveMember:
    """The first CSV member of an open archive."""

    def __init__(self, file: BinaryIO):
        with _wrap_archive_errors():
            self._archive = ZipFile(file)
        csv_members = (
            info
            for info in self._archive.infolist()
            if info.filename.lower().endswith(".csv")
        )
        self.member = next(csv_members, None)
        if self.member is None:
            raise _ArchiveError("no_csv")

    def chunks(self) -> Iterator[bytes]:
        """Yield the decompressed content in chunks."""
        with _wrap_archive_errors(), self._archive.open(self.member) as stream:
            yield from iter(partial(stream.read, _BYTES_PER_CHUNK), b"")


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except CORRUPT_FILE_ERRORS as error:
        raise _ArchiveError("unreadable") from error


def _unpacked(up_to: int, file: dict) -> Iterator[dict]:
    try:
        if not file["zipped"]:
            yield {**file, "status": "ok"}
        elif (
            reader := _ArchiveMember(io.BytesIO(file["content"]))
        ).member.file_size <= up_to:
            yield {**file, "status": "ok", "content": b"".join(reader.chunks())}
    except _ArchiveError as error:
        yield {"path": file["path"], "status": error.args[0]}


def _extract_archive(
    target: ExecutorFolder, source: ExecutorFolder | None, above: int, archive: dict
) -> Iterator[dict]:
    declared_size = 0
    bytes_written = 0
    digest = hashlib.sha256()
    with (
        source.open(archive["name"]) if source else io.BytesIO(archive["content"])
    ) as file:
        try:
            reader = _ArchiveMember(file)
            if (declared_size := reader.member.file_size) > above:
                with target.create(archive["copy"]) as output_file:
                    for chunk in reader.chunks():
                        digest.update(chunk)
                        bytes_written += output_file.write(chunk)
            metadata = {
                "member_name": reader.member.filename,
                "length": bytes_written,
                "name": archive["copy"],
            }
            result = {"status": "ok", "sha256": digest.hexdigest(), **metadata}
        except _ArchiveError as error:
            result = {"status": error.args[0]}
    if declared_size > above:
        yield {"path": archive["path"], **result}
