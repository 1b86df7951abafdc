"""Census queries on the education, employment and size of migrant communities."""

from pyspark.sql import DataFrame, SparkSession

from corridora.ml.clustering import cluster_rows
from corridora.operators import census
from corridora.operators.totals import cube_totals
from corridora.plans.sql_fragments import VALID_CENSUS_COUNTS, NUMBER
from corridora.sources.tables import read_table

CORRIDOR_EDUCATION_GROWTH_SQL = f"""
SELECT *, (total_migrants - previous_year_total) / nullif(previous_year_total, 0) AS growth_rate
FROM (
    SELECT origin, destination, education_group, year, sum(people) AS total_migrants,
           sum(people) FILTER (sex = 'male') / nullif(total_migrants, 0) AS male_ratio,
           sum(people) FILTER (sex = 'female') / nullif(total_migrants, 0) AS female_ratio,
           lag(sum(people)) OVER (PARTITION BY origin, destination, education_group ORDER BY year)
               AS previous_year_total
    FROM {VALID_CENSUS_COUNTS} WHERE year IS NOT NULL GROUP BY 1, 2, 3, 4
)
"""


def education_growth_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute education features and growth rates for each origin-destination pair."""
    return census.education_growth(_read_census_records(spark, data_dir))


CENSUS_CUBE_SQL = f"""
SELECT grouping(data_period, coub, sex, edu_lfs)::INTEGER AS level, data_period, coub, sex, edu_lfs,
       sum({NUMBER}) AS total, count(*) AS record_count
FROM census_records WHERE {NUMBER} IS NOT NULL
GROUP BY CUBE (data_period, coub, sex, edu_lfs) HAVING count(*) > 0
"""


def census_outflow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate census counts by period, birth country, sex and education, with all subtotals."""
    return cube_totals(
        _read_census_records(spark, data_dir), ["data_period", "coub", "sex", "edu_lfs"]
    )


EMIGRATION_RATE_SQL = f"""
SELECT origin, year, education_group,
       sum(people) FILTER (origin = destination) AS at_home,
       sum(people) FILTER (origin <> destination) AS abroad,
       coalesce(abroad, 0) / nullif(coalesce(abroad, 0) + at_home, 0) AS emigration_rate
FROM {VALID_CENSUS_COUNTS} WHERE year IS NOT NULL GROUP BY 1, 2, 3
"""


def emigration_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's emigration rate (share living abroad) by education group and year."""
    return census.emigration_rates(_read_census_records(spark, data_dir))


OVERQUALIFICATION_GAP_SQL = f"""
SELECT *, rate - native_rate AS gap
FROM (
    SELECT *, max(rate) FILTER (origin = destination) OVER (PARTITION BY data_period, destination)
              AS native_rate
    FROM (
        SELECT data_period, destination, origin, sum(people) AS workers,
               coalesce(sum(people) FILTER (overqualified = 'yes'), 0) / workers AS rate
        FROM {VALID_CENSUS_COUNTS} WHERE overqualified IN ('yes', 'no') AND people > 0 GROUP BY 1, 2, 3
    )
)
WHERE origin <> destination
"""


def overqualification_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in overqualification rates between migrant and native-born workers."""
    return census.overqualification_gap(_read_census_records(spark, data_dir))


COLUMN_PROFILE_SQL = """
SELECT data_period, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_count,
       count(*) FILTER (cell <> '') AS distinct_count,
       first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
       coalesce(max(n) FILTER (cell <> ''), 0) AS top_count,
       (max(length(cell)) FILTER (cell <> ''))::INTEGER AS max_length
FROM (
    SELECT data_period, column_name, cell, count(*) AS n
    FROM census_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (data_period, source_file))))
    GROUP BY ALL
)
GROUP BY ALL
"""


def census_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and values of each census column per period."""
    return census.profile_columns(_read_census_records(spark, data_dir))


HEAVY_CORRIDORS_SQL = f"""
SELECT origin, destination, sum(people) AS people_estimate
FROM {VALID_CENSUS_COUNTS} WHERE origin <> destination AND people > 0
GROUP BY 1, 2 QUALIFY people_estimate >= 0.002 * sum(people_estimate) OVER ()
"""


def approx_heavy_census_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: corridors accounting for at least 0.2% of all migrants."""
    return census.find_heavy_corridors(_read_census_records(spark, data_dir))


def cluster_corridor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign migrant communities to four clusters based on their education and sex shares."""
    profiles = census.community_profiles(_read_census_records(spark, data_dir))
    return cluster_rows(profiles, ["high_share", "low_share", "female_share"])


def _read_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")
