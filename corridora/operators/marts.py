"""The mart layer: per-origin migrant features and aggregates, built on staged tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.numbers import (
    guarded_difference,
    is_missing,
    parse_decimal,
    safe_ratio,
    sum_if,
)
from corridora.functions.text import (
    contains_ci,
    fill_null_label,
    education_group,
    extract_period_year,
)
from corridora.operators.ordering import sort_report
from corridora.operators.reshape import drop_null_rows
from corridora.schemas import (
    CENSUS_COLUMNS,
    EDUCATION_LEVELS,
    DEFAULT_ORIGIN_CODE,
    DEFAULT_ORIGIN_NAME,
    LINEAGE_COLUMNS,
    MEASURES,
    CENSUS_COLUMN_MAPPING,
)
from corridora.storage.quarantine import REJECTION_COLUMN, build_rejection

SEX_TOTALS = ("total_migrants", "total_male", "total_female")


def matches_origin(name: str = DEFAULT_ORIGIN_NAME, code: str | None = None) -> Column:
    """Build a case-insensitive predicate: the origin contains ``name`` or its code is ``code``."""
    name_matches = contains_ci("origin", name)
    return (
        name_matches
        if code is None
        else name_matches | (F.lower("origin_code") == code.lower())
    )


def filter_origin(
    stock: DataFrame,
    name: str = DEFAULT_ORIGIN_NAME,
    code: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Filter rows by :func:`matches_origin` and, optionally, by year."""
    origin_df = stock.where(matches_origin(name, code))
    return origin_df if year is None else origin_df.where(F.col("year") == year)


def sex_totals() -> list[Column]:
    """Sum the three stock measures. Each sum ignores nulls independently."""
    return [F.sum(measure).alias(name) for measure, name in zip(MEASURES, SEX_TOTALS)]


def with_sex_ratios(totals: DataFrame) -> DataFrame:
    """Add male and female ratios. These are ratios of sums and need not add up to 1."""
    return totals.withColumns(
        {
            "male_ratio": safe_ratio("total_male", "total_migrants"),
            "female_ratio": safe_ratio("total_female", "total_migrants"),
        }
    )


def stock_features(stock: DataFrame, origin: str = DEFAULT_ORIGIN_NAME) -> DataFrame:
    """Compute sex ratios and differences for each stock row of an origin."""
    difference = guarded_difference("male", "female", "total")
    return filter_origin(stock, origin).select(
        "destination",
        "origin",
        "destination_code",
        "origin_code",
        "coverage",
        "data_type",
        "year",
        *MEASURES,
        safe_ratio("male", "total").alias("male_ratio"),
        safe_ratio("female", "total").alias("female_ratio"),
        difference.alias("sex_difference"),
        safe_ratio(difference, "total").alias("sex_difference_ratio"),
    )


def outflow_by_year(stock: DataFrame, origin: str = DEFAULT_ORIGIN_NAME) -> DataFrame:
    """Sum an origin's migrants by year. Regions and their members are both counted."""
    totals = filter_origin(stock, origin).groupBy("year").agg(*sex_totals())
    return sort_report(with_sex_ratios(totals), ["year"])


def outflow_by_destination(
    stock: DataFrame, origin: str = DEFAULT_ORIGIN_NAME
) -> DataFrame:
    """Sum an origin's migrants by destination name and year, largest first within a year."""
    origin_df = drop_null_rows(filter_origin(stock, origin), ["destination"])
    totals = origin_df.groupBy("destination", "year").agg(*sex_totals())
    return sort_report(
        with_sex_ratios(totals), ["year", "-total_migrants", "destination"]
    )


def sex_totals_by_type(stock: DataFrame) -> DataFrame:
    """Sum all origins by ``data_type`` and year. ``data_type`` is dropped, so years can repeat."""
    grouped = stock.groupBy(fill_null_label("data_type").alias("data_type"), "year")
    totals = grouped.agg(*sex_totals(), F.count("*").alias("row_count"))
    ordered = sort_report(
        with_sex_ratios(totals), ["year", "-total_migrants", "data_type"]
    )
    return ordered.drop("data_type")


def census_features(
    census: DataFrame, needles: Sequence[str] = (DEFAULT_ORIGIN_CODE,)
) -> DataFrame:
    """Filter staged records by birth country and restore the source column names.

    A record matches if its birth country contains any substring in ``needles``. This is
    intentionally loose: ``bra`` matches ``BRA `` and ``Brasil``, but also ``Gibraltar``.
    """
    origin_matches = reduce(
        or_, (contains_ci("origin_country_code", term) for term in needles)
    )
    return (
        census.where(origin_matches)
        .select(*CENSUS_COLUMN_MAPPING.values())
        .toDF(*CENSUS_COLUMNS)
    )


def education_features(
    census: DataFrame,
    level_map: Mapping[str, str] = EDUCATION_LEVELS,
    origins: Sequence[str] = (DEFAULT_ORIGIN_CODE, DEFAULT_ORIGIN_NAME),
) -> DataFrame:
    """Aggregate the staged records of one birth country by year and education group.

    ``origins`` lists that country's aliases, matched case-insensitively. Blank counts are treated
    as null. Records with an unparseable count are emitted as rejections in the same pass, with
    their source file and the fields read here; ``row_count`` then counts their occurrences.
    """
    origin_df = census.where(
        F.lower("origin_country_code").isin(*map(str.lower, origins))
    )
    reason = F.when(
        F.col("people").isNull() & ~is_missing("total_migrants"), "unreadable_number"
    )
    fields = (
        "origin_country_code",
        "education_level",
        "sex",
        "total_migrants",
        *LINEAGE_COLUMNS,
    )
    parsed_df = origin_df.withColumn("people", parse_decimal("total_migrants")).select(
        extract_period_year("data_period").alias("year"),
        education_group("education_level", level_map).alias("education_group"),
        build_rejection(reason, record=F.struct(*fields)),
        F.lower("sex").alias("sex"),
        "people",
    )
    grouped = parsed_df.groupBy("year", "education_group", REJECTION_COLUMN)
    return with_sex_ratios(
        grouped.agg(*sum_people_by_sex(), F.count("*").alias("row_count"))
    )


def sum_people_by_sex() -> list[Column]:
    """Sum ``people`` overall and by sex. Expects a lowercase ``sex`` column."""
    return [
        F.sum("people").alias("total_migrants"),
        sum_if(F.col("sex") == "male", "people").alias("total_male"),
        sum_if(F.col("sex") == "female", "people").alias("total_female"),
    ]
