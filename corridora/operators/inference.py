"""Column type inference based on all values in a column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column
from corridora.functions.numbers import parse_decimal


def parse_as_each_type(value_col: ColumnLike) -> dict[str, Column]:
    """Parse a string as each candidate type, narrowest first, with null where parsing fails.

    Digits with a leading zero, such as ``076``, are treated as a code rather than a number.
    """
    text = F.trim(column(value_col))
    is_integer = text.rlike(r"\A[+-]?(?:0|[1-9][0-9]*)\z")
    is_date = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return {
        "boolean": F.when(
            text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean")
        ),
        "bigint": F.when(is_integer, text.try_cast("bigint")),
        "double": F.when(~text.rlike(r"\A[+-]?0[0-9]"), parse_decimal(text)),
        "date": F.when(is_date, text.try_cast("date")),
    }


def check_type_compatibility(value_col: str) -> dict[str, Column]:
    """Build per-type aggregates that check all non-null values parse; null if there are none."""
    return {
        dtype: F.bool_and(F.when(F.col(value_col).isNotNull(), parsed.isNotNull()))
        for dtype, parsed in parse_as_each_type(value_col).items()
    }


def first_compatible_type(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first compatible type, defaulting to ``string``."""
    return F.coalesce(
        *(F.when(check, dtype) for dtype, check in checks.items()), F.lit("string")
    )


def inferred_type(value_col: str) -> Column:
    """Aggregate to the name of the first type compatible with all values, or ``string`` if none."""
    return first_compatible_type(check_type_compatibility(value_col))


def infer_types(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return the ``inferred_type`` and non-null value count of each group."""
    return df.groupBy(*keys).agg(
        inferred_type(value_col).alias("inferred_type"),
        F.count(value_col).alias("value_count"),
    )


def with_typed_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add a ``<type>_value`` column per type, populating only the one for ``inferred_type``."""
    return df.withColumns(
        {
            f"{dtype}_value": F.when(F.col("inferred_type") == dtype, parsed)
            for dtype, parsed in parse_as_each_type(value_col).items()
        }
    )
