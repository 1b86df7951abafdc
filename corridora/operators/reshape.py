"""Column renaming, schema alignment and reshaping between wide and long layouts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import column, build_struct
from corridora.functions.numbers import parse_decimal, sum_if
from corridora.functions.text import strip_text
from corridora.schemas import MEASURES, SHEET_ID_COLUMNS, SNAPSHOT_YEARS, STOCK_COLUMNS


def measure_columns(
    measures: Sequence[str] = MEASURES, years: Sequence[int] = SNAPSHOT_YEARS
) -> list[str]:
    """Return the wide layout's measure column names, ordered by measure and then year."""
    return [f"{measure}_{year}" for measure in measures for year in years]


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names, preserving case."""
    return df.toDF(*(name.strip() for name in df.columns))


def rename_by_position(
    df: DataFrame,
    id_cols: Sequence[str] = SHEET_ID_COLUMNS,
    measures: Sequence[str] = MEASURES,
    years: Sequence[int] = SNAPSHOT_YEARS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rename the leading columns by position to match the wide layout, ignoring their headers.

    Trailing columns are dropped, except the passthrough columns in ``carry``.
    """
    names = [*id_cols, *measure_columns(measures, years)]
    if len(df.columns) < len(names):
        raise ValueError(
            f"The wide layout needs {len(names)} columns, found {len(df.columns)}"
        )
    trailing_names = [
        name if name in carry else "surplus" for name in df.columns[len(names) :]
    ]
    return df.toDF(*names, *trailing_names).select(*names, *carry)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given columns as doubles; values that are not finite decimals become null."""
    return df.withColumns({name: parse_decimal(name) for name in columns})


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns; empty strings are kept.

    Unlike ``dropna``, this supports predicate pushdown to the file scan.
    """
    return reduce(lambda acc, name: acc.where(column(name).isNotNull()), columns, df)


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any of ``columns`` missing from ``df`` as null string columns."""
    missing = [name for name in columns if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else df
    )


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str] = MEASURES,
    years: Sequence[int] = SNAPSHOT_YEARS,
) -> DataFrame:
    """Unpivot each wide row into one row per year, without a shuffle. All-null years are kept."""
    year_structs = [
        build_struct(
            year=F.lit(year), **{measure: f"{measure}_{year}" for measure in measures}
        )
        for year in years
    ]
    return df.select(*map(column, id_cols), F.inline(F.array(*year_structs)))


def pivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str] = MEASURES,
    years: Sequence[int] = SNAPSHOT_YEARS,
) -> DataFrame:
    """Pivot long rows into one wide row of sums per ``id_cols``, ignoring rows outside ``years``."""
    year_filters = {year: F.col("year") == year for year in years}
    sums = [
        sum_if(year_filters[year], measure).alias(f"{measure}_{year}")
        for measure in measures
        for year in years
    ]
    return df.where(F.col("year").isin(*years)).groupBy(*id_cols).agg(*sums)


def tidy_stock(
    wide_df: DataFrame, carry: Sequence[str] = (), years: Sequence[int] = SNAPSHOT_YEARS
) -> DataFrame:
    """Unpivot sheet rows that have an origin and destination into stock rows with numeric measures.

    Names are stripped after the null check, so a blank name is kept as ``''``. The columns in
    ``carry`` are passed through unchanged after the stock columns.
    """
    name_cols = ("destination", "origin")
    cleaned_df = drop_null_rows(wide_df, name_cols).withColumns(
        {name: strip_text(name) for name in name_cols}
    )
    id_cols = [name for name in STOCK_COLUMNS if name in SHEET_ID_COLUMNS]
    long_df = unpivot_measures(cleaned_df, [*id_cols, *carry], MEASURES, years)
    return coerce_numeric(long_df, MEASURES).select(*STOCK_COLUMNS, *carry)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    Columns appear in first-seen order, and missing columns are filled with nulls.
    """
    if not dfs:
        raise ValueError("There is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow when there are many inputs.
    mid = len(dfs) // 2
    left = union_by_name(dfs[:mid])
    right = union_by_name(dfs[mid:])
    return left.unionByName(right, allowMissingColumns=True)
