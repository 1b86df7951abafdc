"""Validation, enumeration and scoring of what-if scenarios for the outflow forest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.ml.features import FEATURES, GROUP, RATIOS
from corridora.ml.forest import OutflowForest
from corridora.schemas import EDUCATION_GROUPS

# Education group codes used by request forms. The model uses its own encoding.
FORM_CODES = {"high education": 1, "medium education": 0, "low education": 2}


def scenario_status() -> Column:
    """Classify a scenario as ``unknown_group``, ``bad_ratio`` or ``ok``, checked in that order."""
    male_valid, female_valid = (F.col(ratio).between(0, 1) for ratio in RATIOS)
    ratio_status = F.when(male_valid & female_valid, "ok").otherwise("bad_ratio")
    return F.when(F.col(GROUP).isin(*EDUCATION_GROUPS), ratio_status).otherwise(
        "unknown_group"
    )


def score_scenarios(model: OutflowForest, scenarios: DataFrame) -> DataFrame:
    """Add ``status`` and an unrounded ``prediction``, which is null unless the status is ``ok``."""
    scored_df = model.predict(scenarios.withColumn("status", scenario_status()))
    return scored_df.withColumn(
        "prediction", F.when(F.col("status") == "ok", F.col("prediction"))
    )


def predict_totals(model: OutflowForest, scenarios: DataFrame) -> DataFrame:
    """Add ``status`` and ``predicted_total``, an integer count of people rounded half to even."""
    total = F.bround("prediction").cast("bigint")
    return (
        score_scenarios(model, scenarios)
        .withColumn("predicted_total", total)
        .drop("prediction")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate retried requests on ``request_id`` and the feature columns."""
    return requests.select("request_id", *FEATURES).distinct()


def build_scenario_grid(spark: SparkSession) -> DataFrame:
    """Build all request form inputs: each group with every integer male and female percentage."""
    grid = spark.range(101 * 101).select(
        F.explode(F.lit(list(EDUCATION_GROUPS))).alias(GROUP),
        F.floor(F.col("id") / 101).cast("int").alias("male_percent"),
        (F.col("id") % 101).cast("int").alias("female_percent"),
    )
    return grid.withColumns(
        {f"{sex}_ratio": F.col(f"{sex}_percent") / 100 for sex in ("male", "female")}
    )
