"""Expressions for numeric parsing and safe arithmetic.

None of them depends on the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column

# Spark's cast also accepts "NaN", "Infinity", "12d" and hexadecimal, which are not valid counts.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path: nearly all cells are unsigned integers, which are cheaper to match and always finite.
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}+\z"


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A sign, a fraction, an exponent and surrounding spaces are allowed.
    """
    text = column(text).cast("string")
    number = text.try_cast("double")
    is_finite_decimal = F.rlike(text, F.lit(_DECIMAL_PATTERN)) & (
        F.abs(number) < float("inf")
    )
    return F.when(
        F.rlike(text, F.lit(_UNSIGNED_INT_PATTERN)) | is_finite_decimal, number
    )


def is_missing(text: ColumnLike) -> Column:
    """Check whether a cell is null, empty or only spaces."""
    return F.coalesce(F.trim(column(text)), F.lit("")) == ""


def is_invalid_decimal(text: ColumnLike) -> Column:
    """Check whether a cell is non-blank and not a finite decimal number."""
    return ~is_missing(text) & parse_decimal(text).isNull()


def round_to_int(number: ColumnLike) -> Column:
    """Round half away from zero to an int, returning null on overflow."""
    return F.round(column(number)).try_cast("int")


def strict_cast(value: ColumnLike | None, data_type: str) -> Column:
    """Cast to ``int``, ``double`` or ``string``, failing the job on invalid or overflowing values.

    Ints are rounded, so ``'2020.0'`` becomes 2020. Pass ``None`` for a missing column to get a
    typed null.
    """
    if data_type not in ("int", "double", "string"):
        raise ValueError(f"Cannot cast to {data_type!r}: choose int, double or string")
    if value is None:
        return F.lit(None).cast(data_type)
    text = column(value).cast("string")
    if data_type == "string":
        return text
    number = (
        round_to_int(parse_decimal(text)) if data_type == "int" else parse_decimal(text)
    )
    cast_error = F.raise_error(
        F.format_string(f"Cannot read '%s' as {data_type}", text)
    )
    return F.when(text.isNotNull(), F.coalesce(number, cast_error))


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning null if the denominator is null or zero."""
    return F.try_divide(column(numerator), column(denominator))


def guarded_difference(
    left: ColumnLike, right: ColumnLike, total: ColumnLike
) -> Column:
    """Return ``left - right``, or null if a null or zero ``total`` makes them meaningless."""
    return F.when(column(total) != 0, column(left) - column(right))


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning null if none match."""
    return F.sum(F.when(condition, column(value)))


def coalesce_zero(value: ColumnLike) -> Column:
    """Replace null with zero."""
    return F.coalesce(column(value), F.lit(0))
