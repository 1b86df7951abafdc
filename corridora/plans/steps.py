"""Individual transformations from the larger jobs, run in isolation to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.functions.numbers import (
    guarded_difference,
    is_missing,
    is_invalid_decimal,
    safe_ratio,
    strict_cast,
)
from corridora.functions.text import contains_ci, fill_null_label, indicator, strip_text
from corridora.jobs import names
from corridora.jobs.ingest import load_stock
from corridora.ml.features import GROUP, build_training_set
from corridora.operators import growth, reshape
from corridora.operators.corridors import sum_by_corridor_year
from corridora.operators.marts import filter_origin
from corridora.plans.sheets import LONG_CELLS_SQL
from corridora.plans.sql_fragments import (
    CORRIDOR_YEAR_TOTALS,
    HAS_FULL_KEY,
    NUMBER,
    parse_decimal_sql,
    strip_whitespace_sql,
)
from corridora.schemas import (
    CORRIDOR_KEY,
    FIGURE_KEY,
    HIGH_EDUCATION,
    DEFAULT_ORIGIN_CODE,
    DEFAULT_ORIGIN_NAME,
    LINEAGE_COLUMNS,
    PLACE_COLUMNS,
)
from corridora.sources.files import with_lineage
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

FILE_LINEAGE_SQL = """
SELECT path, modified_at, coalesce(split(path, '/')[-2], '') AS data_period,
       split(path, '/')[-1] AS source_file
FROM census_files
"""


def census_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the data period and source file name from each census file's path."""
    return with_lineage(
        read_table(spark, data_dir, "census_files").drop("content"), "path"
    )


ROWS_PER_SHEET_SQL = (
    "SELECT sheet_name, year, count(*) AS row_count FROM stock_rows GROUP BY ALL"
)


def rows_per_sheet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the stock table and count its rows per sheet and year using Spark SQL."""
    warehouse = Warehouse(spark, root)
    load_stock(_read_stock(spark, data_dir), warehouse)
    warehouse.source_view(names.STOCK, "raw_stock")
    return spark.sql(
        "SELECT sheet_name, year, count(*) AS row_count FROM raw_stock GROUP BY ALL"
    )


NUMERIC_SHEET_SQL = f"""
SELECT * REPLACE ({", ".join(f"{parse_decimal_sql(name)} AS {name}" for name in reshape.measure_columns())})
FROM stock_wide
"""


def numeric_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide sheet rows with measure columns coerced to numeric."""
    return reshape.coerce_numeric(
        _read_wide_stock(spark, data_dir), reshape.measure_columns()
    )


UNPARSED_LONG_ROWS_SQL = LONG_CELLS_SQL


def unparsed_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sheet rows into one row per year, leaving cell values unparsed."""
    id_cols = [*PLACE_COLUMNS, "coverage", "data_type", "edition", "source_file"]
    return reshape.unpivot_measures(_read_wide_stock(spark, data_dir), id_cols)


STRIPPED_DESTINATIONS_SQL = f"""
SELECT destination, {strip_whitespace_sql("destination")} AS loaded_as, count(*) AS row_count
FROM stock_wide GROUP BY ALL
"""


def stripped_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sheet rows per raw destination name, alongside the trimmed name used on load."""
    trimmed_name = strip_text("destination").alias("loaded_as")
    by_destination = _read_wide_stock(spark, data_dir).groupBy(
        "destination", trimmed_name
    )
    return by_destination.agg(F.count("*").alias("row_count"))


COMPLETE_STOCK_ROWS_SQL = f"FROM stock_rows WHERE {HAS_FULL_KEY} AND total IS NOT NULL"


def complete_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows with non-null place codes, year and total, as used by corridor reports."""
    return reshape.drop_null_rows(_read_stock(spark, data_dir), [*FIGURE_KEY, "total"])


ROWS_FROM_BRAZIL_SQL = """
FROM stock_rows WHERE lower(origin) LIKE '%brazil%' OR lower(origin_code) = 'bra'
"""


def rows_from_brazil(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return stock rows matching the Brazil origin filter used by the top-destination reports."""
    return filter_origin(
        _read_stock(spark, data_dir), DEFAULT_ORIGIN_NAME, DEFAULT_ORIGIN_CODE, year
    )


ORIGIN_NAME_MATCHES_SQL = """
SELECT origin, lower(origin) LIKE '%brazil%' AS in_marts, count(*) AS row_count
FROM stock_rows GROUP BY ALL
"""


def origin_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per origin name and flag names that match the marts' Brazil filter."""
    is_brazil = contains_ci("origin", DEFAULT_ORIGIN_NAME).alias("in_marts")
    return (
        _read_stock(spark, data_dir)
        .groupBy("origin", is_brazil)
        .agg(F.count("*").alias("row_count"))
    )


ROWS_PER_DATA_TYPE_SQL = """
SELECT coalesce(data_type, 'unknown') AS data_type, count(*) AS row_count
FROM stock_rows GROUP BY 1
"""


def rows_per_data_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock rows per ``data_type``, grouping nulls under ``unknown``."""
    by_type = _read_stock(spark, data_dir).groupBy(
        fill_null_label("data_type").alias("data_type")
    )
    return by_type.agg(F.count("*").alias("row_count"))


FEMALE_SHARES_SQL = """
SELECT origin_code, destination_code, year, female / nullif(total, 0) AS female_ratio
FROM stock_rows
"""


def female_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female share of the total for each stock row, across all origins."""
    female_ratio = safe_ratio("female", "total")
    return _read_stock(spark, data_dir).select(
        *FIGURE_KEY, female_ratio.alias("female_ratio")
    )


SEX_DIFFERENCES_SQL = """
SELECT origin_code, destination_code, year,
       CASE WHEN total <> 0 THEN male - female END AS sex_difference
FROM stock_rows
"""


def sex_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``male - female`` per stock row for all origins; null if the total is 0 or null."""
    difference = guarded_difference("male", "female", "total")
    return _read_stock(spark, data_dir).select(
        *FIGURE_KEY, difference.alias("sex_difference")
    )


TYPED_CENSUS_COUNTS_SQL = f"""
SELECT data_period, source_file, {NUMBER} AS people FROM census_records WHERE people IS NOT NULL
"""


def typed_census_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop missing or invalid census counts and cast the rest to double, raising on failure."""
    census_df = read_table(spark, data_dir, "census_records")
    valid_df = census_df.where(~is_missing("number") & ~is_invalid_decimal("number"))
    return valid_df.select(
        *LINEAGE_COLUMNS, strict_cast("number", "double").alias("people")
    )


ALL_PUBLISHED_ROWS_SQL = "FROM stock_rows UNION ALL BY NAME FROM stock_revisions"


def all_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stock rows and revisions by column name."""
    revisions_df = read_table(spark, data_dir, "stock_revisions")
    return reshape.union_by_name([_read_stock(spark, data_dir), revisions_df])


PREVIOUS_FIGURES_SQL = f"""
SELECT origin_code, destination_code, year, total,
       lag(total) OVER (PARTITION BY origin_code, destination_code ORDER BY year)
           AS previous_year_total
FROM {CORRIDOR_YEAR_TOTALS}
"""


def previous_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor-year total with the corridor's total for the previous available year."""
    return growth.with_previous_value(
        sum_by_corridor_year(_read_stock(spark, data_dir)),
        CORRIDOR_KEY,
        "year",
        "total",
    )


FIGURE_DELTAS_SQL = f"""
SELECT *, total - previous_year_total AS year_delta FROM ({PREVIOUS_FIGURES_SQL})
"""


def figure_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each corridor's total since the previous available year."""
    return growth.with_period_delta(
        sum_by_corridor_year(_read_stock(spark, data_dir)),
        CORRIDOR_KEY,
        "year",
        "total",
    )


LABELLED_COHORTS_SQL = """
SELECT cohort_id, education_group, male_ratio, female_ratio, total_migrants
FROM education_cohorts WHERE total_migrants IS NOT NULL
"""


def labelled_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each cohort eligible for random forest training."""
    return build_training_set(
        read_table(spark, data_dir, "education_cohorts"), ["cohort_id"]
    )


HIGH_EDUCATION_FLAGS_SQL = """
SELECT cohort_id, education_group,
       (education_group IS NOT DISTINCT FROM 'high education')::INTEGER AS high_education_flag
FROM education_cohorts
"""


def high_education_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-education cohorts with 1 and all others with 0."""
    flag = indicator(GROUP, HIGH_EDUCATION).alias("high_education_flag")
    return read_table(spark, data_dir, "education_cohorts").select(
        "cohort_id", GROUP, flag
    )


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_rows")


def _read_wide_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_wide")
