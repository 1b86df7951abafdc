"""Read workbooks as sheet rows, individual cells, or long-format stock rows.

Python tasks only decode each file into rows of strings. Column mapping, cleaning and reshaping use
native Spark operations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corridora.functions.text import strip_text
from corridora.operators.reshape import rename_by_position, measure_columns, tidy_stock
from corridora.schemas import MEASURES, SHEET_ID_COLUMNS, SNAPSHOT_YEARS
from corridora.session import repartition_if_small
from corridora.sources.archives import CORRUPT_FILE_ERRORS
from corridora.sources.files import read_files, require_files
from corridora.sources.xlsx import MissingSheetError, iter_sheet_rows
from corridora.storage.quarantine import REJECTION_COLUMN, build_rejection

WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"

_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_row": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """Location of the table within a workbook. ``header_row`` is 1-based, as in Excel."""

    sheet: str = "Table 1"
    header_row: int = 11
    years: Sequence[int] = SNAPSHOT_YEARS

    @property
    def width(self) -> int:
        """Return the number of columns required in a stock sheet."""
        return len(SHEET_ID_COLUMNS) + len(measure_columns(MEASURES, self.years))


def scan_workbooks(
    spark: SparkSession,
    root: str,
    layout: SheetLayout = SheetLayout(),
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Apply :func:`read_sheet_cells` to all workbooks under ``root``."""
    return read_sheet_cells(
        read_files(spark, root, WORKBOOK_PATTERN, file_system), layout
    )


def read_sheet_cells(
    files_df: DataFrame, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Return the raw value and trimmed column header of each non-empty cell below the header row.

    A workbook that is unreadable or lacks the sheet produces a single rejected row instead.
    """
    decoded_df = _decode_workbooks(files_df, layout, raw=True)
    cells_df = decoded_df.select(
        "*", F.posexplode_outer("cells").alias("index", "value")
    )
    return cells_df.where(F.coalesce("value", "problem").isNotNull()).select(
        "path",
        "sheet_row",
        (F.col("index") + 1).alias("column_no"),
        F.coalesce(strip_text(F.get("header", F.col("index"))), F.lit("")).alias(
            "header"
        ),
        "value",
        build_rejection("problem"),
    )


def read_stock(files_df: DataFrame, layout: SheetLayout = SheetLayout()) -> DataFrame:
    """Apply :func:`stock_rows`, raising ``FileNotFoundError`` if there are no files."""
    return stock_rows(require_files(files_df, "stock workbooks"), layout)


def stock_rows(files_df: DataFrame, layout: SheetLayout = SheetLayout()) -> DataFrame:
    """Parse stock workbooks into long format, mapping columns by position rather than by header.

    A workbook that is unreadable, lacks the sheet or has too few columns produces a single rejected
    row instead.
    """
    decoded_df = _decode_workbooks(files_df, layout, raw=False)
    # Represent a rejected workbook as one row of blank cells so it is retained by the unpivot.
    cells = F.coalesce("cells", F.array_repeat(F.lit(""), layout.width))
    positional_df = decoded_df.withColumn("cells", cells).selectExpr(
        *(f"get(cells, {index})" for index in range(layout.width)), "path", "problem"
    )
    wide_df = rename_by_position(
        positional_df, years=layout.years, carry=["path", "problem"]
    )
    long_df = tidy_stock(wide_df, ["path", "problem"], layout.years)
    return (
        long_df.where(F.col("problem").isNull() | (F.col("year") == layout.years[0]))
        .withColumn("sheet_name", F.lit(layout.sheet))
        .withColumn(REJECTION_COLUMN, build_rejection("problem", path="path"))
        .drop("path", "problem")
    )


def _decode_workbooks(files_df: DataFrame, layout: SheetLayout, raw: bool) -> DataFrame:
    decode = partial(_decode_batches, layout, raw)
    return repartition_if_small(files_df.select("path", "content")).mapInArrow(
        decode, from_arrow_schema(_DECODED_SCHEMA)
    )


def _decode_batches(
    layout: SheetLayout, raw: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                decoded_batches, width = _decode_file(
                    path, content.as_py(), layout, raw
                )
                rejection_reason = (
                    None if raw or width >= layout.width else "too_narrow"
                )
            except MissingSheetError:
                rejection_reason = "missing_sheet"
            except (*CORRUPT_FILE_ERRORS, SyntaxError):
                rejection_reason = "unreadable"
            if rejection_reason:
                rejected_row = {"path": path, "problem": rejection_reason}
                decoded_batches = [
                    pa.RecordBatch.from_pylist([rejected_row], _DECODED_SCHEMA)
                ]
            yield from decoded_batches


def _decode_file(
    path: str, content: bytes, layout: SheetLayout, raw: bool
) -> tuple[list[pa.RecordBatch], int]:
    """Decode the entire sheet eagerly, since corruption may only be detected at the end."""
    batches, header, width = [], None, 0
    for chunk in batched(
        iter_sheet_rows(content, layout.sheet, not raw), _ROWS_PER_BATCH
    ):
        width = max(width, *(len(cells) for _, cells in chunk))
        if raw:
            header = header or dict(chunk).get(layout.header_row)
        rows = [
            {"path": path, "sheet_row": row_number, "header": header, "cells": cells}
            for row_number, cells in chunk
            if row_number > layout.header_row
        ]
        batches.append(pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA))
    return batches, width
