"""Expressions that parse delimited text into records and cells.

``spark.read.csv`` and ``from_csv`` need one schema for all input and cannot distinguish an empty
cell from a missing one. Each delivery has its own header, so records are parsed into arrays.

A double quote opens a quoted cell only at the start of a cell. Quoted cells may contain delimiters,
line breaks and doubled quotes. Lines end in LF or CRLF. The patterns use possessive quantifiers, so
matching takes linear time and constant stack space regardless of cell length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LINE_END = r"(?:\r?\n|\z)"


def decode_utf8(content: ColumnLike) -> Column:
    """Decode bytes as UTF-8 and strip any leading byte-order mark; return null if invalid."""
    return F.ltrim(
        F.try_validate_utf8(column(content).cast("string")), F.lit(BYTE_ORDER_MARK)
    )


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options: the delimiter and whether to skip spaces before a cell."""

    delimiter: str = ","
    skip_leading_spaces: bool = False

    def records(self, text: ColumnLike) -> Column:
        """Split text into records without line terminators. Empty lines become ``''``."""
        unquoted_line = rf'[^"\r\n]*+(?={_LINE_END})'
        pattern = rf"(?!\z)({unquoted_line}|{self._record(closed=False)}){_LINE_END}"
        return F.regexp_extract_all(column(text), F.lit(pattern))

    def cells(self, record: ColumnLike) -> Column:
        """Split a record into cells and unquote them."""
        record = column(record)
        boundary = self._separator + self._padding
        pattern = (
            rf'{boundary}((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{self._separator}]*+)'
        )
        quoted = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), record), F.lit(pattern)
        )
        plain = F.split(
            F.ltrim(record) if self.skip_leading_spaces else record, boundary
        )
        return F.when(record.contains('"'), F.transform(quoted, _unquote)).otherwise(
            plain
        )

    def has_open_quote(self, record: ColumnLike) -> Column:
        """Check whether a record ends inside an unterminated quoted cell."""
        return ~column(record).rlike(rf"\A{self._record(closed=True)}\z")

    @property
    def _separator(self) -> str:
        return rf"\x{{{ord(self.delimiter):x}}}"

    @property
    def _padding(self) -> str:
        return " *+" if self.skip_leading_spaces else ""

    def _record(self, closed: bool) -> str:
        closing_quote = '"' if closed else '"?+'
        rest = rf"(?:[^{self._separator}\r\n]++|\r(?!\n))*+"
        cell = (
            rf'{self._padding}(?>"{_QUOTED_CONTENT_PATTERN}{closing_quote}|(?!")){rest}'
        )
        return rf"{cell}(?:{self._separator}{cell})*+"


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
