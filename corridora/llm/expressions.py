"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column


def sanitize_text(text: ColumnLike) -> Column:
    """Replace null text with ``''`` and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation in Spark lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive scan (e.g. running sum or maximum) of a non-negative integer array.

    Each pass doubles the lookback distance. Appending to an array element by element would take
    quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)
