"""Read the records that start within a byte range of a gzip-compressed WARC file.

The three gzip magic bytes can also occur by chance, so a candidate member is accepted only if it
decompresses to well-formed records with a valid checksum. False positives are still possible: a
crawled archive is incompressible, so it is stored verbatim inside its record. Deflate splits such
data into stored blocks of at most 64 KiB, so any longer run of contiguous members is top-level.
"""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 16 << 10
_HEADER = re.compile(rb"WARC/\d+\.\d+\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r]*)\r$", re.MULTILINE)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id"}
_BLANK_LINE = b"\r\n\r\n"


class _GzipMember(NamedTuple):
    start: int
    end: int
    records: list[dict]


def read_range(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """Yield ``offset``, ``headers`` and ``payload`` for records whose member starts in the range.

    A corrupt section yields a row with only an ``offset``. It is reported by the range that owns
    the preceding member, or by the first range if there is none.
    """
    member = _find_sync_member(file, start, end)
    if start == 0 and (member.start > 0 if member else not _is_eof(file, 0)):
        yield {"offset": 0}
    while member and member.start < end:
        next_member = _read_member_at(file, member.end)
        if member.start >= start:
            yield from ({"offset": member.start, **record} for record in member.records)
            if not next_member and not _is_eof(file, member.end):
                yield {"offset": member.end}
        member = next_member or _find_first_member(file, member.end + 1, end)


def _find_sync_member(file: BinaryIO, start: int, end: int) -> _GzipMember | None:
    """Find a top-level member to start reading from, searching before the range if ambiguous."""
    lookback = _MAX_STORED_BLOCK_BYTES
    while (
        (member := _find_first_member(file, start, end))
        and start
        and not _is_valid_member(file, member)
    ):
        start = max(0, start - lookback)
        lookback = 2 * lookback
    return member


def _is_valid_member(file: BinaryIO, candidate: _GzipMember) -> bool:
    member = candidate
    while member and member.end - candidate.start <= _MAX_STORED_BLOCK_BYTES:
        if _is_eof(file, member.end):
            return True
        member = _read_member_at(file, member.end)
    return member is not None


def _find_first_member(file: BinaryIO, start: int, end: int) -> _GzipMember | None:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        chunk = file.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        if not chunk:
            break
        for candidate in re.finditer(_GZIP_MAGIC, chunk):
            if member := _read_member_at(file, offset + candidate.start()):
                return member
    return None


def _read_member_at(file: BinaryIO, start: int) -> _GzipMember | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    content = bytearray()
    file.seek(start)
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not b"WARC/".startswith(content[:5]):
            return None
    records = _parse_records(bytes(content))
    return (
        _GzipMember(start, file.tell() - len(decompressor.unused_data), records)
        if records
        else None
    )


def _parse_records(content: bytes) -> list[dict]:
    """Parse the WARC records in ``content``, returning an empty list if any part is malformed."""
    records, offset = [], 0
    while header := _HEADER.match(content, offset):
        unfolded = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace"))
        fields = {
            name.lower(): value.rstrip(" \t")
            for name, value in _FIELD.findall(unfolded)
        }
        length = fields.get("content-length", "")
        if not re.fullmatch(r"[0-9]{1,18}", length) or not _REQUIRED_FIELDS <= set(
            fields
        ):
            return []
        block = content[header.end() : header.end() + int(length)]
        offset = header.end() + int(length) + len(_BLANK_LINE)
        if content[offset - len(_BLANK_LINE) : offset] != _BLANK_LINE:
            return []
        if fields.get("content-type", "").startswith("application/http"):
            block = b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
        records.append({"headers": fields, "payload": block})
    return records if offset == len(content) else []


def _is_eof(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    return not file.read(1)
