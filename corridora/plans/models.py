"""Staging and mart models, built individually or together, plus data tests and a growth report."""

from pyspark.sql import DataFrame, SparkSession

from corridora.functions.columns import map_lookup
from corridora.jobs import catalog, names
from corridora.jobs.models import (
    MODELS,
    build_model,
    build_models,
    run_data_tests,
    count_rows,
)
from corridora.operators import staging
from corridora.operators.growth import growth_report
from corridora.operators.marts import education_features
from corridora.operators.reshape import union_by_name
from corridora.plans.sql_fragments import (
    EDUCATION_GROUP,
    HAS_FULL_KEY,
    NUMBER,
    NUMBER_IS_MISSING,
    PERIOD_YEAR,
    STAGED_STOCK,
)
from corridora.schemas import CENSUS_COLUMN_MAPPING
from corridora.sources.tables import read_table
from corridora.storage.quarantine import filter_valid
from corridora.storage.warehouse import Warehouse

_FROM_BRAZIL = f"FROM {STAGED_STOCK} WHERE lower(origin) LIKE '%brazil%'"
_SEX_TOTALS = (
    "sum(total) AS total_migrants, sum(male) AS total_male, sum(female) AS total_female"
)
_SEX_RATIOS = """
total_male / nullif(total_migrants, 0) AS male_ratio,
total_female / nullif(total_migrants, 0) AS female_ratio
"""

STAGED_STOCK_SQL = f"""
SELECT destination, origin, destination_code, origin_code, year, total, male, female,
       coverage, data_type
FROM {STAGED_STOCK}
"""


def stage_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of typed stock rows with a non-null origin and destination."""
    return _build_model_from_table(spark, data_dir, "stock_rows", "stage_stock")


STAGED_CENSUS_SQL = f"""
SELECT {", ".join(f'"{raw}" AS "{staged}"' for raw, staged in CENSUS_COLUMN_MAPPING.items())},
       data_period, source_file
FROM census_records WHERE number IS NOT NULL
"""


def stage_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of census records with non-null counts and renamed columns."""
    return _build_model_from_table(spark, data_dir, "census_records", "stage_census")


STOCK_FEATURES_SQL = f"""
SELECT destination, origin, destination_code, origin_code, coverage, data_type, year,
       total, male, female,
       male / nullif(total, 0) AS male_ratio, female / nullif(total, 0) AS female_ratio,
       CASE WHEN total <> 0 THEN male - female END AS sex_difference,
       sex_difference / total AS sex_difference_ratio
{_FROM_BRAZIL}
"""


def mart_stock_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize Brazil-origin stock rows with ratios and differences by sex."""
    return _build_model_from_table(
        spark, data_dir, "stock_rows", "mart_stock_features", root
    )


CENSUS_FEATURES_SQL = """
SELECT * EXCLUDE (data_period, source_file)
FROM census_records WHERE number IS NOT NULL AND lower(coub) LIKE '%bra%'
"""


def mart_census_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize census records whose birth country contains ``bra`` (case-insensitive)."""
    return _build_model_from_table(
        spark, data_dir, "census_records", "mart_census_features", root
    )


OUTFLOW_BY_YEAR_SQL = f"""
SELECT year, {_SEX_TOTALS}, {_SEX_RATIOS} {_FROM_BRAZIL} GROUP BY year ORDER BY year
"""


def mart_outflow_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of migrants from Brazil per year, with ratios by sex."""
    return _build_model_from_table(
        spark, data_dir, "stock_rows", "mart_outflow_by_year"
    )


OUTFLOW_BY_DESTINATION_SQL = f"""
SELECT destination, year, {_SEX_TOTALS}, {_SEX_RATIOS} {_FROM_BRAZIL}
GROUP BY destination, year ORDER BY year, total_migrants DESC, destination
"""


def mart_outflow_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of migrants from Brazil per destination and year."""
    return _build_model_from_table(
        spark, data_dir, "stock_rows", "mart_outflow_by_destination"
    )


SEX_TOTALS_BY_TYPE_SQL = f"""
SELECT year, {_SEX_TOTALS}, count(*) AS row_count, {_SEX_RATIOS}
FROM (SELECT *, coalesce(data_type, 'unknown') AS kind FROM {STAGED_STOCK})
GROUP BY kind, year ORDER BY year, total_migrants DESC, kind
"""


def mart_sex_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of totals by sex per data type and year, across all origins."""
    return _build_model_from_table(
        spark, data_dir, "stock_rows", "mart_sex_totals_by_type"
    )


EDUCATION_FEATURES_SQL = f"""
SELECT {PERIOD_YEAR} AS year, {EDUCATION_GROUP} AS education_group, sum(people) AS total_migrants,
       sum(people) FILTER (lower(sex) = 'male') AS total_male,
       sum(people) FILTER (lower(sex) = 'female') AS total_female,
       count(*) AS row_count, {_SEX_RATIOS}
FROM (SELECT *, {NUMBER} AS people FROM census_records)
WHERE lower(coub) IN ('bra', 'brazil') AND number IS NOT NULL
  AND (people IS NOT NULL OR {NUMBER_IS_MISSING})
GROUP BY 1, 2
"""


def mart_education_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize census totals of migrants from Brazil per year and education group."""
    return _build_model_from_table(
        spark, data_dir, "census_records", "mart_education_features", root
    )


EDUCATION_GROWTH_SQL = f"""
SELECT year, education_group, total_migrants, previous_year_total,
       total_migrants - previous_year_total AS year_delta,
       year_delta / nullif(previous_year_total, 0) AS growth_rate,
       (education_group = 'high education')::INTEGER AS high_education_flag
FROM (
    SELECT *, lag(total_migrants) OVER (PARTITION BY education_group ORDER BY year)
              AS previous_year_total
    FROM ({EDUCATION_FEATURES_SQL})
)
ORDER BY year DESC, growth_rate DESC, education_group
"""


def education_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report period-over-period growth in migrants from Brazil by education group."""
    census_df = staging.stage_census(read_table(spark, data_dir, "census_records"))
    return growth_report(filter_valid(education_features(census_df)))


MODEL_LAYERS_SQL = f"""
SELECT 'raw_stock' AS model, 'raw' AS layer, 'view' AS materialization, count(*) AS row_count
FROM stock_rows
UNION ALL SELECT 'raw_census', 'raw', 'view', count(*) FROM census_records
UNION ALL SELECT 'stage_stock', 'staging', 'view', count(*) FROM ({STAGED_STOCK_SQL})
UNION ALL SELECT 'stage_census', 'staging', 'view', count(*) FROM ({STAGED_CENSUS_SQL})
UNION ALL SELECT 'mart_stock_features', 'marts', 'table', count(*) FROM ({STOCK_FEATURES_SQL})
UNION ALL SELECT 'mart_census_features', 'marts', 'table', count(*) FROM ({CENSUS_FEATURES_SQL})
UNION ALL SELECT 'mart_education_features', 'marts', 'table', count(*)
          FROM ({EDUCATION_FEATURES_SQL})
UNION ALL SELECT 'mart_outflow_by_year', 'marts', 'view', count(*) FROM ({OUTFLOW_BY_YEAR_SQL})
UNION ALL SELECT 'mart_outflow_by_destination', 'marts', 'view', count(*)
          FROM ({OUTFLOW_BY_DESTINATION_SQL})
UNION ALL SELECT 'mart_sex_totals_by_type', 'marts', 'view', count(*)
          FROM ({SEX_TOTALS_BY_TYPE_SQL})
"""


def build_model_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all ten models for SQL access and list their layers, materializations and row counts."""
    stock_df, census_df = (
        read_table(spark, data_dir, name) for name in ("stock_rows", "census_records")
    )
    model_dfs = build_models(stock_df, census_df, Warehouse(spark, root))
    metadata_cols = [
        map_lookup(
            "model", {model.name: getattr(model, attr) for model in MODELS}
        ).alias(attr)
        for attr in ("layer", "materialization")
    ]
    return count_rows(model_dfs, "model").select("model", *metadata_cols, "row_count")


def publish_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish sources, summaries and models to the catalog, then describe it from a new session."""
    warehouse = Warehouse(spark, root)
    stock_df, census_df = (
        read_table(spark, data_dir, name) for name in ("stock_rows", "census_records")
    )
    catalog.build_and_publish(stock_df, census_df, warehouse, run_id)
    catalog_df = catalog.describe_catalog(spark.newSession())
    return warehouse.table(names.CATALOG_REPORT).replace(catalog_df)


MODEL_QUALITY_SQL = f"""
WITH codes AS (SELECT location_code FROM locations UNION SELECT location_code FROM districts),
stock AS (
    SELECT *, count(*) OVER (PARTITION BY origin_code, destination_code, year) AS copies
    FROM {STAGED_STOCK}
),
census AS (FROM census_records WHERE number IS NOT NULL),
results (test, rows_checked, rows_failed) AS (
    SELECT 'stock_year_present', count(*), count(*) FILTER (year IS NULL) FROM stock
    UNION ALL SELECT 'stock_key_unique', count(*), count(*) FILTER (copies > 1 AND {HAS_FULL_KEY})
              FROM stock
    UNION ALL SELECT 'stock_destination_known', count(*),
                     count(destination_code) FILTER (destination_code NOT IN (FROM codes))
              FROM stock
    UNION ALL SELECT 'stock_origin_known', count(*),
                     count(origin_code) FILTER (origin_code NOT IN (FROM codes))
              FROM stock
    UNION ALL SELECT 'census_number_readable', count(*), count(*) - count({NUMBER}) FROM census
    UNION ALL SELECT 'census_period_dated', count(*), count(*) - count({PERIOD_YEAR}) FROM census
)
SELECT *, rows_failed = 0 AS passed FROM results
"""


def check_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data tests on the staged models and report how many rows fail each."""
    table_names = ("stock_rows", "census_records", "locations", "districts")
    stock_df, census_df, *place_dfs = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return run_data_tests(stock_df, census_df, union_by_name(place_dfs))


def _build_model_from_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    model_name: str,
    root: str | None = None,
) -> DataFrame:
    return build_model(
        model_name, read_table(spark, data_dir, table_name), Warehouse(spark, root)
    )
