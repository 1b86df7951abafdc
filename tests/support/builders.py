"""Builders for synthetic test files and rows."""

import io
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import pytest

from corridora.schemas import BINARY_FILES_SCHEMA, REVISIONS_SCHEMA
from corridora.storage.versions import VersionLog

START_TIME = datetime(2025, 1, 1)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def make_files_df(spark, files: dict, day: int = 0):
    modified_at = START_TIME + timedelta(days=day)
    rows = [(path, modified_at, as_bytes(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, BINARY_FILES_SCHEMA)


def write_tree(root: Path, files: dict) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(as_bytes(content))
    return str(root)


def make_archive(members: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_raw_workbook(
    sheet_data: str, shared_strings: str = "", sheet: str = "Table 1"
) -> bytes:
    """Build a workbook from raw row XML, with the target sheet in second position."""

    def build_relationships(*targets):
        elements = "".join(
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="urn:links">{elements}</Relationships>'

    sheets = f'<sheet name="Notes" r:id="r0"/><sheet name="{sheet}" r:id="r1"/>'
    return make_archive(
        {
            "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": build_relationships(
                ("worksheet", "notes.xml"),
                ("worksheet", "/xl/data.xml"),
                ("sharedStrings", "s.xml"),
            ),
            "xl/notes.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
            "xl/data.xml": (
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
            ),
            "xl/s.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        }
    )


def make_workbook(
    rows: dict[int, list], sheet: str = "Table 1", shared: bool = False
) -> bytes:
    """Build a workbook from cell values keyed by row number; ``None`` is an empty cell."""
    shared_strings = []

    def render_cell(value):
        if value is None:
            return "<c/>"
        if not isinstance(value, str):
            return f"<c><v>{value}</v></c>"
        if not shared:
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = "".join(
        f'<row r="{n}">{"".join(map(render_cell, cells))}</row>'
        for n, cells in rows.items()
    )
    return make_raw_workbook(sheet_data, "".join(shared_strings), sheet)


def make_sheet_row(destination="Portugal", origin="Brazil", measures=range(24)) -> list:
    return [1, destination, None, "B", 620, origin, 76, *measures]


def make_figures_df(spark, figures):
    schema = "origin_code string, destination_code string, year int, total double"
    rows = [(*key, None if total is None else float(total)) for *key, total in figures]
    return spark.createDataFrame(rows, schema)


def make_revision(
    revision_id,
    destination,
    total,
    day,
    origin="76",
    year=2020,
    withdrawn=False,
    delay=0.0,
):
    published_at = START_TIME + timedelta(days=day)
    location_fields = (f"Place {destination}", destination, f"Place {origin}", origin)
    received_at = published_at + timedelta(seconds=delay)
    return (
        revision_id,
        *location_fields,
        year,
        total,
        None,
        None,
        withdrawn,
        published_at,
        received_at,
    )


def make_revisions_df(spark, revisions):
    return spark.createDataFrame(revisions, REVISIONS_SCHEMA)


@contextmanager
def stopped_before_publishing(name: str):
    """Inject a failure between writing and publishing output ``name``; assert the block raises it."""
    original_publish = VersionLog.publish

    def failing_publish(version_log, version):
        if version.paths and version_log.folder.endswith(f"/{name.replace('.', '/')}"):
            raise RuntimeError("stopped by the test")
        original_publish(version_log, version)

    with mock.patch.object(VersionLog, "publish", failing_publish), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "stopped by the test" in f"{exc_info.value} {exc_info.value!r}"
