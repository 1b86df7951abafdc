"""Data quality checks and cross-source reconciliation for ingested tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.jobs import reports
from corridora.operators import audits
from corridora.plans.sql_fragments import HAS_FULL_KEY, NUMBER, PERIOD_YEAR
from corridora.schemas import SUMMARY_COLUMNS
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

INVALID_STOCK_ROWS_SQL = f"""
SELECT destination, destination_code, origin, origin_code, year, total, male, female,
       concat_ws(',',
           CASE WHEN NOT ({HAS_FULL_KEY}) THEN 'missing_key' END,
           CASE WHEN total IS NULL THEN 'missing_total' END,
           CASE WHEN total < 0 OR male < 0 OR female < 0 THEN 'negative' END,
           CASE WHEN abs(male + female - total) > 0.5 THEN 'sex_mismatch' END,
           CASE WHEN EXISTS (
               FROM stock_rows other
               WHERE other.origin_code = s.origin_code AND other.year = s.year
                 AND other.destination_code = s.destination_code AND other.total <> s.total
           ) THEN 'conflict' END
       ) AS reasons
FROM stock_rows s WHERE reasons <> ''
"""


def validate_stock_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the valid stock rows and return the quarantined rows with all their rule violations."""
    stock = read_table(spark, data_dir, "stock_rows")
    quarantined = reports.quarantine_invalid_rows(stock, Warehouse(spark, root))
    return quarantined.select(*SUMMARY_COLUMNS, F.col("reason").alias("reasons"))


ORIGIN_MATCHES_SQL = """
SELECT 'stock' AS source, origin AS label, origin_code AS code,
       coalesce(lower(origin) LIKE '%brazil%', false) AS narrow_match, count(*) AS row_count
FROM stock_rows WHERE narrow_match OR lower(origin_code) = 'bra' GROUP BY ALL
UNION ALL
SELECT 'census', coub, NULL, lower(coub) IN ('bra', 'brazil'), count(*)
FROM census_records WHERE lower(coub) LIKE '%bra%' GROUP BY coub
"""


def audit_origin_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the origin labels matched by the Brazil filters, to explain report discrepancies."""
    tables = (
        read_table(spark, data_dir, name) for name in ("stock_rows", "census_records")
    )
    return audits.find_origin_matches(*tables)


SOURCE_RECONCILIATION_SQL = f"""
WITH countries AS (
    SELECT lower(spelling) AS label, min(location_code) AS code
    FROM (
        SELECT location_code, unnest([location_code, alpha_code, name]) AS spelling
        FROM locations WHERE kind = 'country'
    )
    GROUP BY ALL
),
stock AS (
    SELECT born.code AS location_code, year, sum(total) AS stock_total
    FROM stock_rows JOIN countries born ON born.label = lower(origin_code)
    LEFT JOIN countries lives ON lives.label = lower(destination_code)
    WHERE year IS NOT NULL AND total IS NOT NULL AND lives.code IS DISTINCT FROM born.code
    GROUP BY ALL
),
census AS (
    SELECT born.code AS location_code, {PERIOD_YEAR} AS year, sum({NUMBER}) AS census_total
    FROM census_records JOIN countries born ON born.label = lower(coub)
    LEFT JOIN countries lives ON lives.label = lower(country)
    WHERE year IS NOT NULL AND {NUMBER} IS NOT NULL AND lives.code IS DISTINCT FROM born.code
    GROUP BY ALL
)
SELECT location_code, year, stock_total, census_total, census_total - stock_total AS difference,
       census_total / nullif(stock_total, 0) AS ratio
FROM stock FULL JOIN census USING (location_code, year)
"""


def reconcile_stock_with_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock and census migrant totals by origin country and year."""
    table_names = ("stock_rows", "census_records", "locations")
    return audits.reconcile_sources(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
