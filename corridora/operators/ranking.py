"""Top-N rankings of flows and destinations, and destination concentration metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from corridora.functions.numbers import coalesce_zero, safe_ratio
from corridora.operators.corridors import sum_by_corridor_year
from corridora.operators.marts import filter_origin
from corridora.operators.ordering import preview
from corridora.operators.reshape import drop_null_rows
from corridora.schemas import (
    FIGURE_KEY,
    DEFAULT_ORIGIN_CODE,
    DEFAULT_ORIGIN_NAME,
    MEASURES,
)

DEFAULT_LIMIT = 20

_ORIGIN_YEAR = ["origin_code", "year"]
_ORIGIN_YEAR_BAND = [*_ORIGIN_YEAR, "band"]
_BANDS_PER_DOUBLING = 256


def top_flows(summary: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the individual summary rows with the largest totals across all origins and years."""
    flows = summary.select("destination", "origin", "year", "total")
    return preview(flows, ["-total", "destination", "origin", "year"], limit)


def top_destinations(
    summary: DataFrame,
    limit: int = DEFAULT_LIMIT,
    name: str = DEFAULT_ORIGIN_NAME,
    code: str = DEFAULT_ORIGIN_CODE,
) -> DataFrame:
    """Return the top destinations by migrant total for an origin matched by name or code.

    Snapshots are summed across all years and regions are ranked alongside their members, so the
    totals are suitable for ranking but double-count migrants.
    """
    grouped = filter_origin(summary, name, code).groupBy(
        "destination", "destination_code"
    )
    totals = grouped.agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
    return preview(totals, ["-total", "destination", "destination_code"], limit)


def top_destinations_in_year(
    summary: DataFrame,
    year: int,
    limit: int = DEFAULT_LIMIT,
    name: str = DEFAULT_ORIGIN_NAME,
    code: str = DEFAULT_ORIGIN_CODE,
) -> DataFrame:
    """Return :func:`top_destinations` for one snapshot, with a ``year`` column appended."""
    snapshot = summary.where(F.col("year") == year)
    return top_destinations(snapshot, limit, name, code).withColumn("year", F.lit(year))


def top_destinations_per_origin(
    stock: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank the top destinations per origin and year, with their share of the origin's total.

    Grouping sets compute the destination totals and a subtotal row (null destination) in one
    aggregation. Spark applies the rank limit in each task before the window shuffle, so a large
    origin shuffles only about ``limit`` rows per task.
    """
    valid_df = drop_null_rows(stock, [*FIGURE_KEY, "total"])
    grouped = valid_df.groupingSets([FIGURE_KEY, _ORIGIN_YEAR], *FIGURE_KEY)
    totals = grouped.agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
    sort_exprs = [
        F.col("destination_code").isNotNull(),
        F.desc("total"),
        "destination_code",
    ]
    subtotal_first_window = Window.partitionBy(*_ORIGIN_YEAR).orderBy(*sort_exprs)
    return (
        totals.withColumn("place", F.row_number().over(subtotal_first_window))
        .where(F.col("place") <= limit + 1)
        .withColumn(
            "share", safe_ratio("total", F.first("total").over(subtotal_first_window))
        )
        .where(F.col("place") > 1)
        .selectExpr(
            *_ORIGIN_YEAR, "place - 1 AS rank", "destination_code", *MEASURES, "share"
        )
    )


def destination_concentration(stock: DataFrame) -> DataFrame:
    """Compute destination concentration metrics per origin and year.

    Finding the fewest destinations that cover half the total would require a full sort per origin.
    To avoid that for large origins, destinations are first aggregated into narrow size bands; only
    the distinct sizes in the median band, where the running total reaches half, are then sorted.
    """
    size_counts = (
        sum_by_corridor_year(stock)
        .where(F.col("total") > 0)
        .groupBy(*_ORIGIN_YEAR, F.col("total").alias("size"))
        .agg(F.count("*").alias("places"))
        # This shuffle is reused by the per-band sums, the join and the sort within each band.
        .repartition(*_ORIGIN_YEAR, _size_band())
        .withColumn("band", _size_band())
    )
    median_band_df = size_counts.join(
        _find_median_bands(size_counts), _ORIGIN_YEAR_BAND
    )
    size_window = Window.partitionBy(*_ORIGIN_YEAR_BAND).orderBy(F.desc("size"))
    remaining = F.col("short_of_half") - _sum_preceding(
        F.col("size") * F.col("places"), size_window
    )
    num_needed = F.least(
        F.ceil(F.greatest(remaining, F.lit(0.0)) / F.col("size")), F.col("places")
    )
    return _sum_per_band(
        median_band_df.withColumn("needed", num_needed), "needed"
    ).select(
        *_ORIGIN_YEAR,
        "destination_count",
        "total",
        "top_share",
        "concentration",
        (F.col("larger_places") + F.col("needed")).alias("destinations_for_half"),
    )


def _find_median_bands(size_counts: DataFrame) -> DataFrame:
    """Return the overall metrics and the weighted median band for each origin and year."""
    migrant_count = F.col("size") * F.col("places")
    terms = {"people": migrant_count, "squares": migrant_count * F.col("size")}
    # To reduce shuffle size, omit values derivable from a band's maximum size and recompute them
    # afterwards: the band index, and its sums if it has only one distinct size.
    bands = (
        _sum_per_band(size_counts.withColumns(terms), "places", *terms)
        .withColumns({name: F.nullif(name, term) for name, term in terms.items()})
        .repartition(*_ORIGIN_YEAR)
        .withColumns({name: F.coalesce(name, term) for name, term in terms.items()})
        .withColumn("band", _size_band())
    )
    # Windows with the same ordering share one sort.
    band_window = Window.partitionBy(*_ORIGIN_YEAR).orderBy(F.desc("band"))
    origin_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("people").over(origin_window)
    metrics = bands.select(
        *_ORIGIN_YEAR_BAND,
        F.sum("places").over(origin_window).alias("destination_count"),
        total.alias("total"),
        safe_ratio(F.max("size").over(origin_window), total).alias("top_share"),
        safe_ratio(F.sum("squares").over(origin_window), total * total).alias(
            "concentration"
        ),
        _sum_preceding(F.col("places"), band_window).alias("larger_places"),
        (total / 2 - _sum_preceding(F.col("people"), band_window)).alias(
            "short_of_half"
        ),
    )
    candidate_bands = metrics.where(F.col("short_of_half") > 0)
    with_median_band = candidate_bands.withColumn(
        "last_band", F.min("band").over(origin_window)
    )
    return with_median_band.where(F.col("band") == F.col("last_band"))


def _size_band() -> Column:
    # Sizes are positive, so this is never null. The coalesce marks it non-nullable; otherwise Spark
    # adds a null filter to one side of the join, which prevents shuffle exchange reuse.
    return coalesce_zero(F.floor(F.log2("size") * _BANDS_PER_DOUBLING))


def _sum_per_band(size_counts: DataFrame, *columns: str) -> DataFrame:
    """Keep the row with the largest size in each band, with ``columns`` summed over the band.

    Rows are already partitioned by band, so one sort uses less memory than a hash aggregation.
    """
    band_window = Window.partitionBy(*_ORIGIN_YEAR_BAND)
    sums = {name: F.sum(name).over(band_window) for name in columns}
    band_totals = size_counts.withColumns(
        {**sums, "largest": F.max("size").over(band_window)}
    )
    return band_totals.where(F.col("size") == F.col("largest"))


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
