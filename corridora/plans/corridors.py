"""Rankings, growth, balances and distributions over all corridors of the stock table."""

from pyspark.sql import DataFrame, SparkSession

from corridora.operators import corridors, ranking, sketches
from corridora.plans.sql_fragments import CORRIDOR_YEAR_TOTALS
from corridora.sources.tables import read_table

TOP_DESTINATIONS_PER_ORIGIN_SQL = f"""
SELECT origin_code, year,
       (row_number() OVER (origin ORDER BY total DESC, destination_code))::INTEGER AS rank,
       destination_code, total, male, female, total / nullif(sum(total) OVER origin, 0) AS share
FROM {CORRIDOR_YEAR_TOTALS} WINDOW origin AS (PARTITION BY origin_code, year) QUALIFY rank <= 20
"""


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 destinations by migrant stock for each origin and year."""
    return ranking.top_destinations_per_origin(_read_stock(spark, data_dir))


DESTINATION_CONCENTRATION_SQL = f"""
SELECT origin_code, year, count(*) AS destination_count, sum(people) AS total,
       max(people / everyone) AS top_share, sum(pow(people / everyone, 2)) AS concentration,
       count(*) FILTER (so_far < everyone / 2) + 1 AS destinations_for_half
FROM (
    SELECT origin_code, year, total AS people, sum(total) OVER origin AS everyone,
           sum(total) OVER (origin ORDER BY total DESC, destination_code) AS so_far
    FROM {CORRIDOR_YEAR_TOTALS} WHERE total > 0 WINDOW origin AS (PARTITION BY origin_code, year)
)
GROUP BY ALL
"""


def destination_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute destination concentration metrics for each origin and year."""
    return ranking.destination_concentration(_read_stock(spark, data_dir))


CORRIDOR_GROWTH_SQL = f"""
SELECT *, total - previous_total AS delta, delta / nullif(previous_total, 0) AS growth_rate,
       CASE WHEN previous_total > 0 AND total >= 0
            THEN pow(total / previous_total, 1 / (year - previous_year)) - 1 END AS annual_rate
FROM (
    SELECT origin_code, destination_code, year, total,
           lag(year) OVER corridor AS previous_year, lag(total) OVER corridor AS previous_total
    FROM {CORRIDOR_YEAR_TOTALS} WINDOW corridor AS (PARTITION BY origin_code, destination_code ORDER BY year)
)
"""


def corridor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corridor's growth between snapshots, including the annualized rate."""
    return corridors.corridor_growth(_read_stock(spark, data_dir))


ANNUAL_STOCK_SQL = f"""
WITH figures AS {CORRIDOR_YEAR_TOTALS},
years AS (
    SELECT origin_code, destination_code, unnest(generate_series(earliest, latest))::INTEGER AS year
    FROM (
        SELECT origin_code, destination_code, min(year) AS earliest, max(year) AS latest
        FROM figures GROUP BY ALL
    )
)
SELECT y.*,
       CASE WHEN a.year = y.year THEN a.total
            ELSE a.total + (b.total - a.total) * (y.year - a.year) / (b.year - a.year) END AS total,
       a.year = y.year AS observed
FROM years y
ASOF JOIN figures a
  ON y.origin_code = a.origin_code AND y.destination_code = a.destination_code AND y.year >= a.year
ASOF JOIN figures b
  ON y.origin_code = b.origin_code AND y.destination_code = b.destination_code AND y.year <= b.year
"""


def annual_stock_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each corridor's irregular snapshots into an annual time series."""
    return corridors.interpolate_years(_read_stock(spark, data_dir))


CORRIDOR_TREND_SQL = f"""
SELECT origin_code, destination_code, count(*)::INTEGER AS year_count,
       regr_slope(total, year) AS slope,
       greatest(regr_intercept(total, year - 2030), 0) AS forecast_2030,
       CASE WHEN min(total) < max(total) THEN regr_r2(total, year) END AS r_squared
FROM {CORRIDOR_YEAR_TOTALS} GROUP BY ALL HAVING count(*) >= 3
"""


def corridor_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each corridor with at least three snapshots and extrapolate to 2030."""
    return corridors.forecast_trend(_read_stock(spark, data_dir))


NET_STOCK_SQL = f"""
WITH moves AS (FROM {CORRIDOR_YEAR_TOTALS} WHERE origin_code <> destination_code),
came AS (SELECT destination_code AS location_code, year, sum(total) AS n FROM moves GROUP BY ALL),
gone AS (SELECT origin_code AS location_code, year, sum(total) AS n FROM moves GROUP BY ALL)
SELECT location_code, year, coalesce(came.n, 0) AS immigrants, coalesce(gone.n, 0) AS emigrants,
       immigrants - emigrants AS net_stock
FROM came FULL JOIN gone USING (location_code, year)
"""


def net_stock_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute immigrant, emigrant and net migrant stock for each location and year."""
    return corridors.net_stock(_read_stock(spark, data_dir))


BILATERAL_BALANCE_SQL = f"""
WITH figures AS {CORRIDOR_YEAR_TOTALS},
there AS (
    SELECT origin_code AS place_a, destination_code AS place_b, year, total AS a_to_b
    FROM figures WHERE origin_code < destination_code
),
back AS (
    SELECT destination_code AS place_a, origin_code AS place_b, year, total AS b_to_a
    FROM figures WHERE origin_code > destination_code
)
SELECT place_a, place_b, year, a_to_b, b_to_a,
       coalesce(a_to_b, 0) - coalesce(b_to_a, 0) AS net_to_b,
       CASE WHEN a_to_b > 0 AND b_to_a > 0
            THEN least(a_to_b, b_to_a) / greatest(a_to_b, b_to_a) END AS reciprocity
FROM there FULL JOIN back USING (place_a, place_b, year)
"""


def bilateral_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net balance and reciprocity between each corridor and its reverse."""
    return corridors.bilateral_balance(_read_stock(spark, data_dir))


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations for each origin, per year and overall."""
    return sketches.estimate_distinct_destinations(_read_stock(spark, data_dir))


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of corridor sizes by year and ``data_type``."""
    return sketches.estimate_size_quantiles(_read_stock(spark, data_dir))


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_rows")
