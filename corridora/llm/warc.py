"""Read and write WARC web archives with one gzip member per record."""

import gzip
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corridora.functions.columns import ColumnLike, column, build_struct
from corridora.llm.batches import iter_record_batches
from corridora.llm.expressions import let
from corridora.llm.warc_ranges import RECORDS, read_range
from corridora.operators.joins import join_lookup, broadcast_if_small
from corridora.session import checkpoint, prevent_auto_broadcast
from corridora.storage.files import ExecutorFolder

_SMALLEST_RANGE = 64 << 10
_LARGEST_RANGE = 128 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_system: FileSystem | None = None,
) -> None:
    """Write pages to a new folder as WARC, with one record per row and one file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the smallest
    ``page_id`` (nulls last) become response records, and the rest become revisit records that refer
    to them. A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``.
    Other columns are ignored.
    """
    archive = ExecutorFolder(pages.sparkSession, folder, file_system)
    archive.make_new()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    # Compare payloads by SHA-256, since SHA-1 collisions can be crafted.
    content_hash = F.unhex(F.sha2("payload", 256))
    pages = pages.select("page_id", _escape_uri("url").alias("url"), payload)
    pages = pages.withColumn("content", content_hash)
    duplicates = _find_duplicate_pages(
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    with_originals = join_lookup(
        pages,
        broadcast_if_small(checkpoint(duplicates)),
        ["page_id", "content"],
        "left",
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = with_originals.select(_record(warc_date).alias("record"))
    files = records.mapInArrow(partial(_write_file, archive), "file string")
    files.write.parquet(f"{archive.uri}/_manifest")


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int | None = None,
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Recursively read a folder's ``*.warc.gz`` files in parallel byte ranges, without an index.

    Each task reads the records that start within its range of ``range_bytes``; by default ranges
    are sized to keep all cores busy. Rows contain ``file``, ``offset``, ``record_type``,
    ``record_id``, ``url``, ``refers_to``, all ``headers`` keyed by lowercase name, and ``payload``
    (the raw HTTP body, or the whole block for non-HTTP records). Each run of unparseable bytes
    produces one row of type ``damaged``.
    """
    archive = ExecutorFolder(spark, folder, file_system)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    relative_path = F.substr("path", F.lit(len(archive.uri) + 2)).alias("file")
    files = (
        reader.format("binaryFile").load(archive.uri).select(relative_path, "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    bytes_per_task = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    range_size = range_bytes or min(
        max(bytes_per_task, _SMALLEST_RANGE), _LARGEST_RANGE
    )
    start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_size))
    ).alias("start")
    ranges = prevent_auto_broadcast(files.select("file", start))
    ranges = ranges.repartition(total_bytes // max(range_size, _SMALLEST_RANGE) + 1)
    headers = F.col("headers")
    return ranges.mapInArrow(
        partial(_read_ranges, archive, range_size), from_arrow_schema(RECORDS)
    ).select(
        "file",
        "offset",
        F.coalesce(headers["warc-type"], F.lit("damaged")).alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
    )


def resolve_revisits(
    records: DataFrame, copy_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``copy_cols`` from the referenced response, or null if it is missing."""
    original = F.min(F.struct(*map(column, copy_cols))).alias("original")
    responses = records.where(F.col("record_type") == "response")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(original)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop(*copy_cols)
    resolved = join_lookup(
        revisits, originals.select("refers_to", "original.*"), ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def payload_digest(payload: ColumnLike) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        let(F.sha1(column(payload)), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def extract_page_id(record_id: ColumnLike) -> Column:
    """Return the page id from a record id generated by :func:`write_warc`, or null otherwise."""
    return F.regexp_extract(column(record_id), r"^<urn:page:(-?\d+):", 1).try_cast(
        "bigint"
    )


def _find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return duplicate pages with their ``original``, the lowest-id page with the same content."""
    digests = checkpoint(pages.select("page_id", "url", "content"))
    page = build_struct(unnamed=F.isnull("page_id"), page_id="page_id", url="url")
    originals = digests.groupBy("content").agg(F.min(page).alias("original"))
    pairs = join_lookup(digests, originals, ["content"])
    duplicates = pairs.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    return duplicates.select("page_id", "content", "original").distinct()


def _escape_uri(url_col: str) -> Column:
    """Percent-encode whitespace that would terminate or fold a header line."""
    uri = F.coalesce(
        F.nullif(F.col(url_col).cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record(warc_date: str) -> Column:
    """Serialize a page as a WARC record. Revisit records keep the HTTP header but omit the body."""

    def build_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast(
            "binary"
        )

    def build_record_id(id_col: str) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", id_col, F.left(F.hex("content"), F.lit(16))
        )

    is_revisit = F.col("original").isNotNull()
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        build_header("WARC/1.1", warc_fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _write_file(
    folder: ExecutorFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file named by partition id, so task retries are idempotent."""
    records = (value.as_buffer() for batch in batches for value in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
    with folder.create(file_name) as file:
        for record in chain([first_record], records):
            file.write(gzip.compress(record, compresslevel=6, mtime=0))
    yield pa.record_batch({"file": [file_name]})


def _read_ranges(
    folder: ExecutorFolder, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, start in zip(*batch.to_pydict().values()):
            with folder.open(file_name) as file:
                rows = (
                    {"file": file_name, **row}
                    for row in read_range(file, start, start + size)
                )
                yield from iter_record_batches(rows, RECORDS, "payload")
