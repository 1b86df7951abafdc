"""Period-over-period change.

These window functions expect one row per series and period. Each window partition is then bounded
by the number of periods, regardless of the number of underlying records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridora.functions.numbers import safe_ratio
from corridora.functions.text import indicator
from corridora.operators.ordering import sort_order, sort_report
from corridora.schemas import HIGH_EDUCATION


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str = "previous_year_total",
) -> DataFrame:
    """Add the previous row's value in each series, regardless of gaps. Null periods sort last."""
    window = Window.partitionBy(*keys).orderBy(*sort_order([order_col]))
    return df.withColumn(output_col, F.lag(value_col).over(window))


def with_period_delta(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``previous_year_total`` and ``year_delta``, the change from the previous period."""
    lagged_df = with_previous_value(df, keys, order_col, value_col)
    return lagged_df.withColumn(
        "year_delta", F.col(value_col) - F.col("previous_year_total")
    )


def with_period_growth(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Extend :func:`with_period_delta` with a non-annualized ``growth_rate``, null after a zero."""
    growth_rate = safe_ratio("year_delta", "previous_year_total")
    return with_period_delta(df, keys, order_col, value_col).withColumn(
        "growth_rate", growth_rate
    )


def growth_report(features: DataFrame) -> DataFrame:
    """Report period-over-period growth per education group, by descending year and growth rate."""
    totals = features.select("year", "education_group", "total_migrants")
    growth = with_period_growth(totals, ["education_group"], "year", "total_migrants")
    report = growth.withColumn(
        "high_education_flag", indicator("education_group", HIGH_EDUCATION)
    )
    return sort_report(report, ["-year", "-growth_rate", "education_group"])
