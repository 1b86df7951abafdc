"""Stock and census summaries, and the top-N reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from corridora.jobs import summaries
from corridora.operators import ranking
from corridora.operators.ranking import DEFAULT_LIMIT
from corridora.operators.roles import conform_summary
from corridora.operators.totals import grand_total
from corridora.plans.sql_fragments import NUMBER, NUMBER_IS_MISSING
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

STOCK_SUMMARY_SQL = """
SELECT destination, destination_code, origin, origin_code, year, total, male, female
FROM stock_rows WHERE total IS NOT NULL
"""


def build_stock_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the stock rows with a non-null total, using canonical column names."""
    stock_df = read_table(spark, data_dir, "stock_rows")
    return summaries.summarize_stock(stock_df, Warehouse(spark, root))


CENSUS_SUMMARY_SQL = f"""
SELECT * EXCLUDE (number), sum({NUMBER}) AS total
FROM census_records WHERE {NUMBER_IS_MISSING} OR {NUMBER} IS NOT NULL GROUP BY ALL
"""


def build_census_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sum census counts grouped by all other columns and write the result."""
    census_df = read_table(spark, data_dir, "census_records")
    return summaries.summarize_census(census_df, Warehouse(spark, root))


CENSUS_GRAND_TOTAL_SQL = f"""
SELECT sum(people) AS total, count(people) AS counted_rows,
       count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (people IS NULL AND NOT missing) AS rejected_rows
FROM (SELECT {NUMBER} AS people, {NUMBER_IS_MISSING} AS missing FROM census_records)
"""


def census_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all census counts and report the number of valid, missing and unparseable values."""
    return grand_total(read_table(spark, data_dir, "census_records"))


TOP_FLOWS_SQL = """
SELECT destination, origin, year, total FROM stock_rows WHERE total IS NOT NULL
ORDER BY total DESC, destination, origin, year LIMIT 20
"""


def top_flows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """List the largest individual flows across all origins and years."""
    return ranking.top_flows(
        conform_summary(read_table(spark, data_dir, "stock_rows")), limit
    )


_TOP_DESTINATIONS = """
SELECT destination, destination_code, sum(total) AS total, sum(male) AS male, sum(female) AS female
FROM {rows}
WHERE total IS NOT NULL AND (lower(origin) LIKE '%brazil%' OR lower(origin_code) = 'bra')
GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 20
"""

TOP_DESTINATIONS_SQL = _TOP_DESTINATIONS.format(rows="stock_rows")


def outflow_top_destinations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Rebuild the summary and list the top destinations of migrants from Brazil over all years."""
    stock_df = read_table(spark, data_dir, "stock_rows")
    return summaries.build_outflow_report(stock_df, Warehouse(spark, root), limit)


TOP_DESTINATIONS_IN_2020_SQL = f"""
SELECT *, 2020 AS year
FROM ({_TOP_DESTINATIONS.format(rows="(FROM stock_rows WHERE year = 2020)")})
"""


def outflow_top_destinations_in_year(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    limit: int = DEFAULT_LIMIT,
    year: int = 2020,
) -> DataFrame:
    """Rebuild the summary and list the top destinations of migrants from Brazil for ``year``."""
    stock_df = read_table(spark, data_dir, "stock_rows")
    return summaries.build_outflow_report(stock_df, Warehouse(spark, root), limit, year)
