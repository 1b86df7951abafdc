"""Approximate statistics from fixed-size sketches that are built per partition and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.text import fill_null_label
from corridora.operators.reshape import drop_null_rows
from corridora.schemas import FIGURE_KEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_destinations(stock: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate each origin's distinct destination count, per year and overall (null year).

    The overall estimate merges the yearly HyperLogLog sketches instead of rescanning the data.
    The relative error is about ``1.04 / sqrt(2 ** precision)``.
    """
    # Hash the codes first: sketches ignore empty strings, which are valid codes here.
    sketch = F.hll_sketch_agg(F.xxhash64("destination_code"), precision)
    yearly_sketches = (
        drop_null_rows(stock, FIGURE_KEY)
        .where(F.col("total") > 0)
        .groupBy("origin_code", "year")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    return (
        yearly_sketches.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("origin_code", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "destination_estimate"
            ),
        )
    )


def estimate_size_quantiles(stock: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate quantiles of ``total`` by year and data type, with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("total", list(_QUANTILES.values()), accuracy)
    return (
        drop_null_rows(stock, ["year", "total"])
        .groupBy("year", fill_null_label("data_type").alias("data_type"))
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
