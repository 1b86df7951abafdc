"""Parse the cell values of one sheet from the bytes of an XLSX file. Runs on executors."""

import io
import posixpath
import re
from collections.abc import Iterator
from functools import cache
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser
from zipfile import ZipFile

_CHUNK_BYTES = 16_384
_MAX_COLUMNS = 16_384
_MAX_ROWS = 1_048_576
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class MissingSheetError(Exception):
    """Raised when the workbook has no sheet with the requested name."""


def iter_sheet_rows(
    content: bytes, sheet_name: str, normalize_integers: bool
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_number, cells)`` for each non-empty row, omitting trailing empty cells.

    With ``normalize_integers``, an integer stored as ``76.0`` or ``7.6E1`` is returned as ``76``.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet_name)
        items = _iter_children(archive, strings_part, "{*}sst") if strings_part else ()
        shared_strings = [_parse_rich_text(item) for item in items]
        row_number, column_index = 0, cache(_column_index)
        for row in _iter_children(archive, sheet_part, "{*}worksheet/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"Row {row_number} lies outside the sheet")
            values, index = {}, -1
            for cell in row:
                address = cell.get("r")
                index = (
                    column_index(address.rstrip("0123456789")) if address else index + 1
                )
                if text := _parse_cell_text(cell, shared_strings, normalize_integers):
                    values[index] = text
            if values:
                yield row_number, [
                    values.get(index) for index in range(max(values) + 1)
                ]


def _locate_parts(archive: ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Resolve the sheet part and the optional shared strings part from package relationships."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    for entry in _iter_children(archive, workbook_part, "{*}workbook/{*}sheets"):
        if entry.get("name") == sheet_name:
            (rel_id,) = (value for key, value in entry.items() if key.endswith("}id"))
            return parts[rel_id], parts.get("sharedStrings")
    raise MissingSheetError(sheet_name)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {}
    for rel in _iter_children(archive, rels_part, "{*}Relationships"):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_children(archive: ZipFile, part: str, parent_path: str) -> Iterator[Element]:
    """Stream the children of the element at ``parent_path``, keeping only a few in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _parse_cell_text(
    cell: Element, shared_strings: list[str], normalize_integers: bool
) -> str | None:
    cell_type = cell.get("t", "n")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
    value = cell.findtext(namespace + "v")
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if (
        cell_type == "n"
        and normalize_integers
        and not value.isdigit()
        and float(value).is_integer()
    ):
        return str(int(float(value)))
    return value


def _parse_rich_text(item: Element) -> str:
    """Concatenate the rich text runs of a string item, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = (item, *item.findall(namespace + "r"))
    text = "".join(run.findtext(namespace + "t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters.upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"Column {letters} lies outside the sheet")
    return column_number - 1
