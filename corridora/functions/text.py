"""String expressions for names and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column, map_lookup
from corridora.schemas import EDUCATION_LEVELS, UNKNOWN

# The lookbehind keeps matching linear on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_text(value: ColumnLike) -> Column:
    """Cast to string and strip all leading and trailing Unicode whitespace, not just spaces."""
    return F.regexp_replace(column(value).cast("string"), _OUTER_WHITESPACE_PATTERN, "")


def has_text(value: ColumnLike) -> Column:
    """Check whether ``value`` contains a non-whitespace character."""
    return column(value).rlike(r"(?U)\S")


def contains_ci(value: ColumnLike, substring: str) -> Column:
    """Check whether ``value`` contains ``substring``, ignoring case. ``%`` and ``_`` are literal."""
    return F.lower(column(value).cast("string")).contains(substring.lower())


def fill_null_label(value: ColumnLike, label: str = UNKNOWN) -> Column:
    """Replace nulls with ``label``, making them indistinguishable from existing uses of it."""
    return F.coalesce(column(value), F.lit(label))


def indicator(value: ColumnLike, target: object) -> Column:
    """Return 1 if ``value`` equals ``target`` exactly and 0 otherwise, including for null."""
    return F.when(column(value) == target, 1).otherwise(0)


def extract_period_year(period: ColumnLike) -> Column:
    """Extract the first four consecutive digits of a period name as its year, or null if absent."""
    return F.regexp_substr(column(period), F.lit("[0-9]{4}")).cast("int")


def education_group(
    level: ColumnLike, level_map: Mapping[str, str] = EDUCATION_LEVELS
) -> Column:
    """Map an education level to its group, ignoring case. Unmapped levels become ``unknown``."""
    groups = {name.lower(): group for name, group in level_map.items()}
    return fill_null_label(map_lookup(F.lower(column(level)), groups))
