"""Analyses of census records by birth country and country of residence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct, with_costly
from corridora.functions.numbers import coalesce_zero, parse_decimal, safe_ratio, sum_if
from corridora.functions.text import education_group, extract_period_year
from corridora.operators.growth import with_period_growth
from corridora.operators.joins import join_lookup
from corridora.operators.marts import sum_people_by_sex, with_sex_ratios
from corridora.schemas import CENSUS_COLUMNS, EDUCATION_LEVELS, UNKNOWN


def select_valid_counts(census: DataFrame) -> DataFrame:
    """Select and normalize the records that have both countries and a parseable count.

    Labels are lowercased but not trimmed. Spark prunes any columns the caller does not use.
    """
    with_countries = census.where((F.col("coub") != "") & (F.col("country") != ""))
    valid_df = with_costly(with_countries, people=parse_decimal("number")).where(
        "people IS NOT NULL"
    )
    return valid_df.select(
        F.lower("coub").alias("origin"),
        F.lower("country").alias("destination"),
        "data_period",
        education_group("edu_lfs").alias("education_group"),
        F.lower("sex").alias("sex"),
        F.lower("overqualified").alias("overqualified"),
        "people",
    )


def filter_migrants(census: DataFrame) -> DataFrame:
    """Keep records with a positive count of people living outside their birth country."""
    is_migrant = F.col("origin") != F.col("destination")
    return select_valid_counts(census).where(is_migrant & (F.col("people") > 0))


def education_growth(census: DataFrame) -> DataFrame:
    """Compute totals, shares by sex and growth per country pair and education group."""
    keys = ["origin", "destination", "education_group"]
    totals = (
        _filter_dated_records(census).groupBy(*keys, "year").agg(*sum_people_by_sex())
    )
    growth = with_period_growth(with_sex_ratios(totals), keys, "year", "total_migrants")
    return growth.drop("total_male", "total_female", "year_delta")


def emigration_rates(census: DataFrame) -> DataFrame:
    """Compute the share of people living abroad per birth country, year and education group."""
    is_native = F.col("origin") == F.col("destination")
    totals = (
        _filter_dated_records(census)
        .groupBy("origin", "year", "education_group")
        .agg(
            sum_if(is_native, "people").alias("at_home"),
            sum_if(~is_native, "people").alias("abroad"),
        )
    )
    emigrants = coalesce_zero("abroad")
    return totals.withColumn(
        "emigration_rate", safe_ratio(emigrants, emigrants + F.col("at_home"))
    )


def overqualification_gap(census: DataFrame) -> DataFrame:
    """Compare the overqualification rates of migrant and native-born workers in each country."""
    is_employed = F.col("overqualified").isin("yes", "no") & (F.col("people") > 0)
    overqualified_count = coalesce_zero(
        sum_if(F.col("overqualified") == "yes", "people")
    )
    keys = ["data_period", "destination"]
    # Aggregating the native flag prevents predicate pushdown, so both join sides share one scan.
    rates = (
        select_valid_counts(census)
        .where(is_employed)
        .groupBy(*keys, "origin")
        .agg(
            F.sum("people").alias("workers"),
            overqualified_count.alias("overqualified"),
            F.bool_and(F.col("origin") == F.col("destination")).alias("native"),
        )
        .withColumn("rate", safe_ratio("overqualified", "workers"))
    )
    native_rates = rates.where("native").select(
        *keys, F.col("rate").alias("native_rate")
    )
    return (
        join_lookup(rates.where("NOT native"), native_rates, keys, "left")
        .drop("native", "overqualified")
        .withColumn("gap", F.col("rate") - F.col("native_rate"))
    )


def find_heavy_corridors(census: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the country pairs that account for at least ``min_share`` of all migrants.

    Map-side aggregation already reduces the data as much as a sketch would, so the estimates are
    exact. The threshold allows for floating-point error, so a pair on the boundary is kept.
    """
    pairs = filter_migrants(census).groupBy("origin", "destination")
    pair_totals = pairs.agg(F.sum("people").alias("people_estimate"))
    grand_total = pair_totals.agg(F.sum("people_estimate")).scalar()
    return pair_totals.where(
        F.col("people_estimate") >= grand_total * min_share * (1 - 1e-9)
    )


def community_profiles(census: DataFrame) -> DataFrame:
    """Compute the high-education, low-education and female shares of each migrant community."""
    group = F.col("education_group")
    conditions = {
        "high_share": group == EDUCATION_LEVELS["tertiary"],
        "low_share": group == EDUCATION_LEVELS["primary"],
        "female_share": F.col("sex") == "female",
    }
    shares = [
        safe_ratio(coalesce_zero(sum_if(condition, "people")), F.sum("people")).alias(
            name
        )
        for name, condition in conditions.items()
    ]
    valid_df = filter_migrants(census).where(
        (group != UNKNOWN) & F.col("sex").isin("male", "female")
    )
    return valid_df.groupBy("origin", "destination").agg(*shares)


def profile_columns(
    census: DataFrame, columns: Sequence[str] = CENSUS_COLUMNS
) -> DataFrame:
    """Profile each string column per period to detect schema and label drift.

    All statistics, including the exact distinct count, derive from the value counts of one scan.
    """
    value_counts = (
        census.select(
            "data_period", F.posexplode(F.array(*columns)).alias("position", "value")
        )
        .groupBy("data_period", "position", "value")
        .agg(F.count("*").alias("rows"))
    )
    is_non_empty = F.col("value") != ""
    mode = F.min(
        F.when(is_non_empty, build_struct(minus_rows=-F.col("rows"), value="value"))
    )
    column_name = F.get(F.lit(list(columns)), F.col("position")).alias("column_name")
    return value_counts.groupBy("data_period", column_name).agg(
        F.sum("rows").alias("row_count"),
        coalesce_zero(sum_if(F.col("value").isNull(), "rows")).alias("null_count"),
        coalesce_zero(sum_if(~is_non_empty, "rows")).alias("empty_count"),
        F.count_if(is_non_empty).alias("distinct_count"),
        mode["value"].alias("top_value"),
        coalesce_zero(-mode["minus_rows"]).alias("top_count"),
        F.max(F.when(is_non_empty, F.length("value"))).alias("max_length"),
    )


def _filter_dated_records(census: DataFrame) -> DataFrame:
    dated_df = with_costly(
        select_valid_counts(census), year=extract_period_year("data_period")
    )
    return dated_df.where("year IS NOT NULL")
