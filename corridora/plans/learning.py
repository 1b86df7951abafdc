"""Feature preparation, training, evaluation and scoring for the outflow models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.jobs import scoring, training
from corridora.jobs.ingest import load_census
from corridora.jobs.models import build_model
from corridora.ml.evaluation import feature_importance
from corridora.ml.features import (
    CODE,
    GROUP,
    HISTORY_COLUMNS,
    LABEL,
    RATIOS,
    encode_alphabetical,
    build_training_set,
)
from corridora.ml.forecast import forecast_latest_year
from corridora.ml.forest import ForestSettings, EmptyTrainingSetError
from corridora.operators.ordering import preview
from corridora.schemas import HIGH_EDUCATION
from corridora.session import cached
from corridora.sources.inputs import packed_census
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse

FEATURE_PREVIEW_SQL = """
SELECT year, education_group, total_migrants, male_ratio, female_ratio
FROM education_cohorts ORDER BY ALL LIMIT 20
"""


def preview_education_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the model's historical data in a deterministic order."""
    return preview(
        _read_cohorts(spark, data_dir).select(*HISTORY_COLUMNS), HISTORY_COLUMNS
    )


FEATURE_MATRIX_SQL = """
SELECT cohort_id,
       CASE WHEN education_group IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY education_group) - 1 END::INTEGER AS education_code,
       male_ratio, female_ratio, total_migrants
FROM education_cohorts WHERE total_migrants IS NOT NULL
"""


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for labelled cohorts, encoding education groups alphabetically."""
    labelled = build_training_set(_read_cohorts(spark, data_dir), ["cohort_id"])
    return encode_alphabetical(labelled).select("cohort_id", CODE, *RATIOS, LABEL)


CODED_REQUESTS_SQL = """
SELECT request_id,
       CASE education_group WHEN 'high education' THEN 1 WHEN 'medium education' THEN 0
                            WHEN 'low education' THEN 2 END AS education_code,
       male_ratio, female_ratio
FROM scenario_requests WHERE education_code IS NOT NULL
"""


def encode_scenario_labels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Encode education groups using the request form's mapping, quarantining unknown labels."""
    requests = read_table(spark, data_dir, "scenario_requests")
    encoded = scoring.encode_requests(requests, Warehouse(spark, root))
    return encoded.select("request_id", CODE, *RATIOS)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled cohorts."""
    return _split_cohorts(spark, data_dir).select("cohort_id", "split")


def train_outflow_forest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the random forest, then score all labelled cohorts with the reloaded model.

    If no training row has both ratios, no model is saved and all predictions are null.
    """
    with cached(
        build_training_set(_read_cohorts(spark, data_dir), ["cohort_id"])
    ) as labelled:
        split_df = training.hold_out(labelled, ["cohort_id"])
        try:
            scored = training.train(split_df, Warehouse(spark, root), settings).predict(
                split_df
            )
        except EmptyTrainingSetError:
            scored = split_df.withColumn("prediction", F.lit(None).cast("double"))
    return scored.select("cohort_id", LABEL, "split", "prediction")


def train_forest_from_census(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save a random forest from raw census files, then score an example cohort.

    The example has high education and equal male and female ratios. Returns a single row with
    the prediction, the labelled and held-out row counts, and the label range.
    """
    warehouse = Warehouse(spark, root)
    census = load_census(packed_census(spark, data_dir), warehouse, settings)
    features = build_model("mart_education_features", census, warehouse)
    split_df = training.hold_out(features, ["year", GROUP])
    stats = split_df.agg(
        F.count("*").alias("labelled_rows"),
        F.count_if(F.col("split") == "test").alias("held_out_rows"),
        F.min(LABEL).alias("label_min"),
        F.max(LABEL).alias("label_max"),
    )
    try:
        model = training.train(split_df, warehouse, settings)
    except EmptyTrainingSetError:
        return stats.withColumn("prediction", F.lit(None).cast("double"))
    example = {GROUP: F.lit(HIGH_EDUCATION), **dict.fromkeys(RATIOS, F.lit(0.5))}
    return model.predict(stats.withColumns(example)).drop(*example)


def score_scenario_requests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the random forest, then score all scenario requests with the saved model."""
    warehouse = Warehouse(spark, root)
    model = training.train(_split_cohorts(spark, data_dir), warehouse, settings)
    requests = read_table(spark, data_dir, "scenario_requests")
    return scoring.score_requests(model, requests, warehouse)


def score_scenario_grid(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the random forest, then write predictions for all user-selectable inputs."""
    warehouse = Warehouse(spark, root)
    model = training.train(_split_cohorts(spark, data_dir), warehouse, settings)
    return scoring.score_grid(model, warehouse)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the random forest, then compute feature importance on the test set."""
    split_df = _split_cohorts(spark, data_dir)
    model = training.train(split_df, Warehouse(spark, root), settings)
    return feature_importance(model, split_df.where(F.col("split") == "test"))


def evaluate_outflow_forest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Backtest the random forest on the latest year, per group, against a mean baseline."""
    return training.backtest(
        _read_cohorts(spark, data_dir), Warehouse(spark, root), settings
    )


def tune_outflow_forest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Tune the random forest's depth and leaf size by cross-validation and save the best model."""
    return training.tune(
        _read_cohorts(spark, data_dir), ["cohort_id"], Warehouse(spark, root)
    )


def forest_per_origin(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save one random forest per origin, then predict each origin's latest year."""
    cohorts = _read_cohorts(spark, data_dir)
    predictions = training.train_per_origin(cohorts, Warehouse(spark, root), settings)
    return predictions.select("cohort_id", "origin", "train_rows", LABEL, "prediction")


def forecast_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cohort's latest total from past growth and return it with the actual value."""
    return forecast_latest_year(_read_cohorts(spark, data_dir))


def _read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "education_cohorts")


def _split_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.hold_out(_read_cohorts(spark, data_dir), ["cohort_id"])
