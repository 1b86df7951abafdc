"""Helpers for referencing, combining and adding columns."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Return a Column unchanged, or resolve a name, treating dots and backticks literally."""
    return value if isinstance(value, Column) else F.expr(quoted(value))


def quoted(name: str) -> str:
    """Quote a column name for SQL."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def map_lookup(value: ColumnLike, mapping: Mapping) -> Column:
    """Look up ``value`` in a small constant mapping, returning null for missing keys."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), column(value))


def build_struct(**fields: ColumnLike) -> Column:
    """Build a struct with one named field per keyword argument."""
    pairs = ((F.lit(name), column(value)) for name, value in fields.items())
    return F.named_struct(*chain.from_iterable(pairs))


def with_costly(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    With ``withColumns``, predicate pushdown copies an expression into every later filter on it.
    Wrapping the expressions in a generator that yields exactly one row prevents this.
    """
    return df.select("*", F.inline(F.array(build_struct(**columns))))
