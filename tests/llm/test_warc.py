import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from corridora.llm import queries, warc
from corridora.llm.warc_ranges import read_range
from tests.support.compare import assert_rows, table


def member(record_id: str, block: bytes, level: int = 6) -> bytes:
    headers = f"warc-type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\nContent-Length: {len(block)}"
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n", level
    )


def read_in_ranges(data: bytes, range_bytes: int) -> list[str]:
    rows_by_range = (
        read_range(io.BytesIO(data), start, start + range_bytes)
        for start in range(0, len(data), range_bytes)
    )
    return [
        row.get("headers", {}).get("warc-record-id", "damage")
        for rows in rows_by_range
        for row in rows
    ]


def build_expected_rows(pages: list[dict]) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"])
    ):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_ref))
    return expected


@pytest.fixture(scope="module")
def pages(frame, odd_rows):
    # The forged headers are synthetic test data.
    forged_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        *odd_rows,
        (1, forged_headers),
        *((page_id, "copy") for page_id in range(300, 2, -1)),
    ]
    urls = [None, "", "http://a.example/ x\r\nWARC-Type: forged", "http://é.example/"]
    rows_with_urls = [
        (page_id, urls[i % 4], html) for i, (page_id, html) in enumerate(rows)
    ]
    return frame(rows_with_urls, "page_id bigint, url string, html string")


def test_archives_sample_pages(spark, data_dir):
    assert_rows(
        queries.archive_pages(spark, data_dir),
        build_expected_rows(table(data_dir, "pages")),
    )


@pytest.mark.parametrize("kept", ["true", "false"])
def test_archives_edge_case_pages_and_empty_input(spark, pages, tmp_path, kept):
    pages.where(kept).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        queries.archive_pages(spark, tmp_path),
        build_expected_rows(table(tmp_path, "pages")),
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, pages, tmp_path
):
    archive_dir = tmp_path / "web archive"
    warc.write_warc(pages, archive_dir, min_revisit_bytes=5)
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, archive_dir, range_bytes=700)
    )
    assert_rows(
        records_df.select(
            warc.extract_page_id("record_id"), F.col("payload").cast("string")
        ),
        pages.fillna({"html": ""}).select("page_id", "html"),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\nWARC-Type: revisit") == 1
        and b"\nWARC-Type: forged" not in decompressed
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, archive_dir)


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_records_are_read_exactly_once_despite_false_boundaries_and_corruption(size):
    # The false record boundaries and the corruption are synthetic test data.
    nested_archive = member("inner 1", b"x") + member("inner 2", b"y")
    parts = [
        b"junk",
        member("a", b"\x1f\x8b\x08" * 5 + gzip.compress(b"no record"), level=0),
        member("b", nested_archive, level=0),
        member("c", b""),
        member("cut off", b"z" * 99)[:-9],
        member("d", b"last"),
    ]
    assert read_in_ranges(b"".join(parts), size) == [
        "damage",
        "a",
        "b",
        "c",
        "damage",
        "d",
    ]


def test_large_nested_archive_is_read_as_single_record():
    rng = random.Random(1)
    nested_archive = b"".join(member("inner", rng.randbytes(3_000)) for _ in range(100))
    data = (
        member("before", b"") + member("outer", nested_archive) + member("after", b"")
    )
    assert read_in_ranges(data, 20_000) == ["before", "outer", "after"]
