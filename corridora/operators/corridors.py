"""Time series and balances of migration corridors.

Stock rows are always aggregated before any window is applied, so map-side aggregation reduces a
skewed corridor to one row per year in each task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.functions.numbers import coalesce_zero, safe_ratio, sum_if
from corridora.operators.reshape import drop_null_rows
from corridora.schemas import CORRIDOR_KEY, FIGURE_KEY


def sum_by_corridor_year(
    stock: DataFrame, measures: Sequence[str] = ("total",)
) -> DataFrame:
    """Sum ``measures`` per corridor and year, skipping rows with a null code, year or total."""
    groups = drop_null_rows(stock, [*FIGURE_KEY, "total"]).groupBy(*FIGURE_KEY)
    return groups.agg(*(F.sum(measure).alias(measure) for measure in measures))


def filter_between_places(stock: DataFrame) -> DataFrame:
    """Keep stock rows that have a year, a total and different origin and destination codes."""
    valid_df = drop_null_rows(stock, [*FIGURE_KEY, "total"])
    return valid_df.where(F.col("origin_code") != F.col("destination_code"))


def corridor_growth(stock: DataFrame) -> DataFrame:
    """Compute corridor growth between snapshots, plus an annual rate since intervals are uneven."""
    total = F.col("total")
    previous = F.col("previous_total")
    elapsed_years = F.col("year").cast("double") - F.col("previous_year")
    annual_rate = (
        F.pow(safe_ratio(total, previous), safe_ratio(F.lit(1), elapsed_years)) - 1
    )
    lagged_df = sum_by_corridor_year(stock).withColumns(
        {
            f"previous_{name}": F.lag(name).over(_corridor_window())
            for name in ("year", "total")
        }
    )
    return lagged_df.withColumns(
        {
            "delta": total - previous,
            "growth_rate": safe_ratio(total - previous, previous),
            "annual_rate": F.when((previous > 0) & (total >= 0), annual_rate),
        }
    )


def interpolate_years(stock: DataFrame) -> DataFrame:
    """Linearly interpolate totals for the years between a corridor's snapshots."""
    intervals = sum_by_corridor_year(stock).select(
        "*",
        (F.lead("year").over(_corridor_window()) - F.col("year")).alias("span"),
        (F.lead("total").over(_corridor_window()) - F.col("total")).alias("rise"),
    )
    year_offsets = F.sequence(F.lit(0), F.coalesce(F.col("span") - 1, F.lit(0)))
    is_observed = F.col("step") == 0
    interpolated_total = F.col("total") + F.col("rise") * F.col("step") / F.col("span")
    return intervals.withColumn("step", F.explode(year_offsets)).select(
        *CORRIDOR_KEY,
        (F.col("year") + F.col("step")).alias("year"),
        F.when(is_observed, F.col("total"))
        .otherwise(interpolated_total)
        .alias("total"),
        is_observed.alias("observed"),
    )


def forecast_trend(
    stock: DataFrame, horizon: int = 2030, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares line per corridor and extrapolate to ``horizon``, clipped at zero."""
    slope = F.regr_slope("total", "year")
    forecast = F.avg("total") + slope * (horizon - F.avg("year"))
    has_variance = F.min("total") < F.max("total")
    trends = (
        sum_by_corridor_year(stock)
        .groupBy(*CORRIDOR_KEY)
        .agg(
            F.count("*").cast("int").alias("year_count"),
            slope.alias("slope"),
            F.greatest(forecast, F.lit(0.0)).alias(f"forecast_{horizon}"),
            F.when(has_variance, F.regr_r2("total", "year")).alias("r_squared"),
        )
    )
    return trends.where(F.col("year_count") >= min_years)


def net_stock(stock: DataFrame) -> DataFrame:
    """Compute immigrants, emigrants and net migrant stock per place and year."""
    zero = F.lit(0.0)
    contributions = F.array(
        build_struct(
            location_code="destination_code", immigrants="total", emigrants=zero
        ),
        build_struct(location_code="origin_code", immigrants=zero, emigrants="total"),
    )
    return (
        filter_between_places(stock)
        .select("year", F.inline(contributions))
        .groupBy("location_code", "year")
        .agg(
            F.sum("immigrants").alias("immigrants"),
            F.sum("emigrants").alias("emigrants"),
        )
        .withColumn("net_stock", F.col("immigrants") - F.col("emigrants"))
    )


def bilateral_balance(stock: DataFrame) -> DataFrame:
    """Compare each corridor with its reverse, grouping by unordered pair to avoid a self-join."""
    is_forward = F.col("origin_code") < F.col("destination_code")
    pairs = filter_between_places(stock).groupBy(
        F.least(*CORRIDOR_KEY).alias("place_a"),
        F.greatest(*CORRIDOR_KEY).alias("place_b"),
        "year",
    )
    pair_totals = pairs.agg(
        sum_if(is_forward, "total").alias("a_to_b"),
        sum_if(~is_forward, "total").alias("b_to_a"),
    )
    a_to_b, b_to_a = F.col("a_to_b"), F.col("b_to_a")
    reciprocity = safe_ratio(F.least(a_to_b, b_to_a), F.greatest(a_to_b, b_to_a))
    return pair_totals.withColumns(
        {
            "net_to_b": coalesce_zero(a_to_b) - coalesce_zero(b_to_a),
            "reciprocity": F.when((a_to_b > 0) & (b_to_a > 0), reciprocity),
        }
    )


def _corridor_window() -> WindowSpec:
    return Window.partitionBy(*CORRIDOR_KEY).orderBy("year")
