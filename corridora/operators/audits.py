"""Audit reports that explain discrepancies between sources, editions and filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.numbers import parse_decimal, safe_ratio, sum_if
from corridora.functions.text import contains_ci, extract_period_year
from corridora.operators.joins import join_lookup
from corridora.operators.marts import matches_origin
from corridora.operators.reshape import drop_null_rows, unpivot_measures
from corridora.schemas import DEFAULT_ORIGIN_CODE, DEFAULT_ORIGIN_NAME, MEASURES


def compare_editions(wide_df: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """List the totals added, removed or revised between the provisional and the final edition."""
    keys = ["destination_code", "origin_code"]
    editions = ("provisional", "final")
    valid_df = drop_null_rows(wide_df, keys).where(F.col("edition").isin(*editions))
    sums = [
        sum_if(F.col("edition") == name, "total").alias(f"{name}_total")
        for name in editions
    ]
    totals = (
        unpivot_measures(valid_df, [*keys, "edition"], ["total"])
        .withColumn("total", parse_decimal("total"))
        .groupBy(*keys, "year")
        .agg(*sums)
    )
    provisional = F.col("provisional_total")
    final = F.col("final_total")
    change_type = (
        F.when(provisional.isNull() & final.isNotNull(), "added")
        .when(provisional.isNotNull() & final.isNull(), "removed")
        .when(F.abs(final - provisional) > tolerance, "revised")
    )
    comparison = totals.withColumns(
        {"change": change_type, "delta": final - provisional}
    )
    return drop_null_rows(comparison, ["change"])


def count_unparsed_cells(wide_df: DataFrame) -> DataFrame:
    """Count non-null measure values that fail numeric parsing, grouped by format pattern."""
    ids = ["edition", "source_file"]
    long_df = unpivot_measures(wide_df, ids).unpivot(
        [*ids, "year"], list(MEASURES), "measure", "text"
    )
    unparsed_df = long_df.where(
        F.col("text").isNotNull() & parse_decimal("text").isNull()
    )
    pattern = F.regexp_replace("text", "[0-9]+", "9").alias("pattern")
    return unparsed_df.groupBy("edition", "measure", "year", pattern).agg(
        F.count("*").alias("cell_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("text").alias("example"),
    )


def find_origin_matches(
    stock: DataFrame,
    census: DataFrame,
    name: str = DEFAULT_ORIGIN_NAME,
    code: str = DEFAULT_ORIGIN_CODE,
) -> DataFrame:
    """List labels matching the broad origin filters, and flag those matching the narrow ones."""
    stock_matches = stock.where(matches_origin(name, code)).select(
        F.lit("stock").alias("source"),
        F.col("origin").alias("label"),
        F.col("origin_code").alias("code"),
        F.coalesce(matches_origin(name), F.lit(False)).alias("narrow_match"),
    )
    census_matches = census.where(contains_ci("coub", code)).select(
        F.lit("census"),
        "coub",
        F.lit(None),
        F.lower("coub").isin(code.lower(), name.lower()),
    )
    grouped_matches = stock_matches.union(census_matches).groupBy(
        *stock_matches.columns
    )
    return grouped_matches.agg(F.count("*").alias("row_count"))


def reconcile_sources(
    stock: DataFrame, census: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compare stock and census emigrant totals per origin country and year."""
    total_cols = ["stock_total", "census_total"]
    null_double = F.lit(None).cast("double")
    stock_counts = stock.select(
        F.lower("origin_code"),
        F.lower("destination_code"),
        "year",
        "total",
        null_double,
    )
    census_counts = census.select(
        F.lower("coub"),
        F.lower("country"),
        extract_period_year("data_period"),
        null_double,
        parse_decimal("number"),
    )
    combined_df = stock_counts.union(census_counts).toDF(
        "origin", "destination", "year", *total_cols
    )
    countries = _build_country_lookup(locations)
    dated_df = drop_null_rows(combined_df, ["year"])
    with_origin = join_lookup(
        dated_df, countries.toDF("origin", "location_code"), ["origin"]
    )
    resolved_df = join_lookup(
        with_origin, countries.toDF("destination", "lives_in"), ["destination"], "left"
    )
    totals = (
        resolved_df.where(~F.col("location_code").eqNullSafe(F.col("lives_in")))
        .groupBy("location_code", "year")
        .agg(*(F.sum(name).alias(name) for name in total_cols))
    )
    return totals.where(F.coalesce(*total_cols).isNotNull()).withColumns(
        {
            "difference": F.col("census_total") - F.col("stock_total"),
            "ratio": safe_ratio("census_total", "stock_total"),
        }
    )


def _build_country_lookup(locations: DataFrame) -> DataFrame:
    """Map each lowercased country code and name to a single location code."""
    aliases = F.array(
        *(F.lower(name) for name in ("location_code", "alpha_code", "name"))
    )
    return (
        locations.where(F.col("kind") == "country")
        .select(F.explode(aliases).alias("label"), "location_code")
        .where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("location_code"))
    )
