"""Conversions between wide stock sheets and the long stock table, plus audits and reports."""

from pyspark.sql import DataFrame, SparkSession

from corridora.jobs import reports
from corridora.operators import audits
from corridora.operators.reshape import tidy_stock
from corridora.plans.sql_fragments import (
    STAGED_STOCK,
    parse_decimal_sql,
    strip_whitespace_sql,
)
from corridora.schemas import MEASURES, SNAPSHOT_YEARS
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

LONG_CELLS_SQL = " UNION ALL ".join(f"""
    SELECT destination, destination_code, origin, origin_code, coverage, data_type,
           edition, source_file, {year} AS year,
           total_{year} AS total, male_{year} AS male, female_{year} AS female
    FROM stock_wide
    """ for year in SNAPSHOT_YEARS)

TIDY_STOCK_SQL = f"""
SELECT {strip_whitespace_sql("destination")} AS destination, destination_code, {strip_whitespace_sql("origin")} AS origin,
       origin_code, coverage, data_type, year, {parse_decimal_sql("total")} AS total,
       {parse_decimal_sql("male")} AS male, {parse_decimal_sql("female")} AS female, edition, source_file
FROM ({LONG_CELLS_SQL}) WHERE destination IS NOT NULL AND origin IS NOT NULL
"""


def tidy_wide_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sheet rows into one row per year with three numeric measures."""
    return tidy_stock(
        read_table(spark, data_dir, "stock_wide"), ["edition", "source_file"]
    )


EDITION_CHANGES_SQL = f"""
SELECT *, CASE WHEN provisional_total IS NULL THEN 'added' WHEN final_total IS NULL THEN 'removed'
               ELSE 'revised' END AS change,
       final_total - provisional_total AS delta
FROM (
    SELECT destination_code, origin_code, year,
           sum({parse_decimal_sql("total")}) FILTER (edition = 'provisional') AS provisional_total,
           sum({parse_decimal_sql("total")}) FILTER (edition = 'final') AS final_total
    FROM ({LONG_CELLS_SQL}) WHERE destination_code IS NOT NULL AND origin_code IS NOT NULL
    GROUP BY ALL
)
WHERE (provisional_total IS NULL) <> (final_total IS NULL) OR abs(delta) > 0.000001
"""


def compare_stock_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the totals added, removed or revised between the provisional and final editions."""
    return audits.compare_editions(read_table(spark, data_dir, "stock_wide"))


UNPARSED_CELLS_SQL = f"""
SELECT edition, measure, year, regexp_replace(cell, '[0-9]+', '9', 'g') AS pattern,
       count(*) AS cell_count, count(DISTINCT source_file) AS file_count, min(cell) AS example
FROM ({LONG_CELLS_SQL}) UNPIVOT (cell FOR measure IN (total, male, female))
WHERE {parse_decimal_sql("cell")} IS NULL GROUP BY ALL
"""


def audit_unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize non-null measure cells in the wide sheets that fail numeric parsing."""
    return audits.count_unparsed_cells(read_table(spark, data_dir, "stock_wide"))


_WIDE_SUMS = ", ".join(
    f"sum({measure}) FILTER (year = {year}) AS {measure}_{year}"
    for measure in MEASURES
    for year in SNAPSHOT_YEARS
)

WIDE_REPORT_SQL = f"""
SELECT destination, destination_code, origin, origin_code, {_WIDE_SUMS}
FROM {STAGED_STOCK} WHERE year IN {SNAPSHOT_YEARS} GROUP BY ALL
"""


def export_wide_stock_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Pivot the stock table to wide format, export it as CSV and read it back."""
    return reports.publish_wide(
        read_table(spark, data_dir, "stock_rows"), Warehouse(spark, root)
    )


SORTED_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY year, total DESC, destination, origin) AS position,
       year, total, destination, origin
FROM {STAGED_STOCK} ORDER BY position
"""


def sorted_stock_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all staged stock with global row numbers, sorted by year, then total descending."""
    return reports.publish_sorted(
        read_table(spark, data_dir, "stock_rows"), Warehouse(spark, root)
    )
