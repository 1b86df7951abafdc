"""Pure-Python reference readers that parse files sequentially, character by character."""

import csv
import io
import math
import posixpath
import re
import zipfile
from datetime import date
from xml.dom import minidom

from corridora.operators.roles import STOCK_ROLES
from corridora.schemas import CENSUS_COLUMNS, SNAPSHOT_YEARS


def number(text: str | None) -> float | None:
    if text is None or set(text) - set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def total(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def split_csv_records(text: str, delimiter: str = ",", skip_spaces: bool = False):
    """Return the records as (raw text, cells) pairs, and whether a quote is unterminated."""
    records, cells, raw, state = [], [""], "", "start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL):
        if state != "quoted" and token in ("\n", "\r\n"):
            records.append((raw, cells))
            cells, raw, state = [""], "", "start"
            continue
        raw += token
        if state == "quoted":
            state = "closed" if token == '"' else state
            cells[-1] += token.strip('"')
        elif token == '"' and state in ("start", "closed"):
            cells[-1] += token if state == "closed" else ""
            state = "quoted"
        elif token == delimiter:
            cells.append("")
            state = "start"
        elif not (token == " " and state == "start" and skip_spaces):
            cells[-1] += token
            state = "plain"
    return records + [(raw, cells)] * bool(raw), state == "quoted"


def parse_census_file(path: str, text: str):
    """Return the header and records with no extra fields, or ``None`` if the file is unusable."""
    if not path.endswith(".csv") or posixpath.basename(path).startswith("migration_"):
        return None
    records, has_unclosed_quote = split_csv_records(
        text.removeprefix("\ufeff"), skip_spaces=True
    )
    records = [cells for raw, cells in records if raw.strip()]
    if has_unclosed_quote or not records:
        return None
    header = [name.strip() for name in records[0]]
    return header, [cells for cells in records[1:] if len(cells) <= len(header)]


def reference_census_rows(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        header, records = parse_census_file(file["path"], file["content"]) or ([], [])
        lineage = dict(
            zip(("data_period", "source_file"), file["path"].split("/")[-2:])
        )
        for cells in records:
            values_by_column = dict(
                reversed(list(zip(header, cells + [None] * len(header))))
            )
            rows.append(
                {name: values_by_column.get(name) for name in CENSUS_COLUMNS} | lineage
            )
    return rows


def is_archive(file: dict) -> bool:
    return file["path"].lower().endswith(".zip") or file["content"].startswith(b"PK")


def read_first_member(content: bytes):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", None, None
    name = next(filter(re.compile(r"(?i)\.csv$").search, archive.namelist()), None)
    return ("ok", name, archive.read(name)) if name else ("no_csv", None, None)


def parse_export_file(file: dict):
    """Return a usable export's preamble length, header and data rows (``[]`` for an empty line)."""
    content = (
        read_first_member(file["content"])[2] if is_archive(file) else file["content"]
    )
    lines = re.findall(r"[^\n]*\n|[^\n]+", (content or b"").decode("utf-8-sig"))
    start = next(
        (i for i, line in enumerate(lines) if line.replace(",", "").strip()), None
    )
    if start is None:
        return None
    header, *records = csv.reader(
        lines[start:], delimiter=max(",;\t", key=lines[start].count)
    )
    return start, [name.strip() for name in header], records


def iter_export_tables(files: list[dict]):
    """Yield (path, header, records) per usable export, truncated or padded to the header width."""
    for file in files:
        if parsed := parse_export_file(file):
            _, header, records = parsed
            padded = [
                (cells + [""] * len(header))[: len(header)]
                for cells in records
                if cells
            ]
            yield file["path"], header, [
                [cell or None for cell in cells] for cells in padded
            ]


def infer_narrowest_type(values: list[str]) -> str:
    def get_compatible_types(text):
        if text.lower() in ("true", "false"):
            return {"boolean"}
        if number(text) is not None:
            if re.match(r"[+-]?0\d", text):
                return set()
            is_bigint = text.lstrip("+-").isdigit() and -(2**63) <= int(text) < 2**63
            return {"bigint", "double"} if is_bigint else {"double"}
        try:
            return {"date"} if date.fromisoformat(text).isoformat() == text else set()
        except ValueError:
            return set()

    type_sets = [get_compatible_types(value.strip(" ")) for value in values]
    dtypes = ("boolean", "bigint", "double", "date")
    return next(
        (t for t in dtypes if type_sets and all(t in types for types in type_sets)),
        "string",
    )


def sheet(content: bytes) -> dict[tuple[int, int], str]:
    """Map (row, column) to cell text for sheet ``Table 1``; return ``{}`` if it is missing."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag):
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for parent in matches for node in parent.childNodes)

    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target") for rel in rels
    }
    sheets = find_elements("xl/workbook.xml", "sheet")
    paths = {
        entry.getAttribute("name"): targets[entry.getAttribute("r:id")]
        for entry in sheets
    }
    strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(paths.get("Table 1"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters))
        )
        value = extract_text(cell, "v") or extract_text(cell, "t")
        cells[int(row), column] = (
            strings[int(value)] if cell.getAttribute("t") == "s" else value
        )
    return {position: value for position, value in cells.items() if value}


def stock_rows(files: list[dict]) -> list[dict]:
    rows = []
    for cells in (sheet(file["content"]) for file in files):
        if not any(column > 30 for _, column in cells):
            continue
        rows_with_names = {
            row for row, _ in cells if (row, 2) in cells and (row, 6) in cells
        }
        for row in rows_with_names - set(range(12)):
            for offset, year in enumerate(SNAPSHOT_YEARS):
                rows.append(
                    {
                        "destination": cells[row, 2].strip(),
                        "destination_code": cells.get((row, 5)),
                        "origin": cells[row, 6].strip(),
                        "origin_code": cells.get((row, 7)),
                        "coverage": cells.get((row, 3)),
                        "data_type": cells.get((row, 4)),
                        "year": year,
                        "total": number(cells.get((row, 8 + offset))),
                        "male": number(cells.get((row, 16 + offset))),
                        "female": number(cells.get((row, 24 + offset))),
                        "sheet_name": "Table 1",
                    }
                )
    return rows


def match_role_columns(header: list[str]) -> dict[str, int | None]:
    """Score every (candidate, column) pair and map each role to its best-matching column index."""
    names = [" ".join(name.strip().lower().split("_")) for name in header]
    index_by_role = {}
    for role in STOCK_ROLES:
        scores = [
            (candidate != name, priority, names.index(name), -index)
            for priority, candidate in enumerate(role.candidates)
            for index, name in enumerate(names)
            if candidate
            in (name.replace("female", "#") if role.name == "male" else name)
        ]
        index_by_role[role.name] = -min(scores)[-1] if scores else None
    return index_by_role
