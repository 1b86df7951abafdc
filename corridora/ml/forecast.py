"""Forecast each cohort's next total from historical cohort growth."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridora.functions.numbers import coalesce_zero, safe_ratio
from corridora.ml.features import GROUP, LABEL
from corridora.operators.joins import join_lookup
from corridora.operators.reshape import drop_null_rows
from corridora.session import checkpoint

SERIES_KEYS = ("origin", "destination_code", GROUP)

_PREDICTORS = ["gap", "own_trend", "last_growth", "above_average", "group_trend"]


def forecast_latest_year(cohorts_df: DataFrame) -> DataFrame:
    """Return the latest year's forecast and actual total for each series with an earlier value.

    One ridge regression, pooled across all series, predicts log growth between observations from
    lagged features. It is trained only on periods ending before the latest year. Without training
    data, the forecast falls back to the previous total.
    """
    valid_df = drop_null_rows(cohorts_df, [*SERIES_KEYS, "year"]).where(
        F.col(LABEL) > 0
    )
    max_year = F.lit(valid_df.agg(F.max("year")).first()[0])
    growth_df = checkpoint(_build_growth_features(valid_df))
    train_df = growth_df.where(F.col("year") < max_year)
    test_df = growth_df.where(F.col("year") == max_year)
    min_growth, max_growth = train_df.agg(F.min("growth"), F.max("growth")).first()
    if min_growth is None:
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        rates_df = train_df.groupBy(GROUP).agg(
            (F.sum("growth") / F.sum("gap")).alias("group_rate")
        )
        regression = LinearRegression(labelCol="growth", regParam=1e-6, solver="normal")
        scored_df = regression.fit(_assemble_features(train_df, rates_df)).transform(
            _assemble_features(test_df, rates_df)
        )
    clipped_growth = F.least(
        F.greatest("prediction", F.lit(min_growth)), F.lit(max_growth)
    )
    forecast = (F.col("previous_total") * F.exp(clipped_growth)).alias("forecast")
    return scored_df.select(
        *SERIES_KEYS, "year", "previous_total", "actual_total", forecast
    )


def _build_growth_features(df: DataFrame) -> DataFrame:
    """Return log ``growth`` and lagged features per consecutive observation pair in a series."""
    yearly_df = df.groupBy(*SERIES_KEYS, "year").agg(F.avg(LABEL).alias("actual_total"))
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    year = F.col("year").cast("double")
    log_total = F.log("actual_total")
    prev_year = F.lag(year).over(series_window)
    prev_log_total = F.lag(log_total).over(series_window)
    series_rate = safe_ratio(
        prev_log_total - F.first(log_total).over(history_window),
        prev_year - F.first(year).over(history_window),
    )
    growth_df = yearly_df.withColumns(
        {
            "previous_total": F.lag("actual_total").over(series_window),
            "growth": log_total - prev_log_total,
            "gap": year - prev_year,
            "own_trend": coalesce_zero(series_rate) * (year - prev_year),
            "last_growth": coalesce_zero(
                prev_log_total - F.lag(log_total, 2).over(series_window)
            ),
            "above_average": prev_log_total - F.avg(log_total).over(history_window),
        }
    )
    return drop_null_rows(growth_df, ["previous_total"])


def _assemble_features(growth_df: DataFrame, group_rates_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(growth_df, group_rates_df, [GROUP], "left")
    features_df = joined_df.withColumn(
        "group_trend", coalesce_zero("group_rate") * F.col("gap")
    )
    return VectorAssembler(inputCols=_PREDICTORS, outputCol="features").transform(
        features_df
    )
