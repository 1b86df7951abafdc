"""Expressions over file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column


def split_path(path: ColumnLike) -> Column:
    """Split a path into its directories and file name. The arrays sort segment by segment."""
    return F.split(column(path), "/")


def file_name(path: ColumnLike) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(column(path), "/", -1)


def parent_name(path: ColumnLike) -> Column:
    """Return the name of the parent directory, or ``''`` if the path has none."""
    return F.coalesce(F.try_element_at(split_path(path), F.lit(-2)), F.lit(""))


def input_file_path() -> Column:
    """Return the URL-decoded source file path for each row of a file scan."""
    # Spark reports a URI with literal "+" characters. Escape them so they don't decode to spaces.
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def build_copy_file_name(path: ColumnLike) -> Column:
    """Build a unique file name for a delivery's CSV copy from its path hash and sanitized stem."""
    stem = F.regexp_replace(file_name(path), r"\.[^.]*\z|[^A-Za-z0-9_-]", "")
    return F.concat(
        F.sha2(column(path), 224), F.lit("-"), F.left(stem, F.lit(80)), F.lit(".csv")
    )
