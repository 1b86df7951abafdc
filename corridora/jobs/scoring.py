"""Score what-if requests with the saved forest model."""

from pyspark.sql import DataFrame

from corridora.jobs import names
from corridora.ml.features import GROUP, encode_with_map
from corridora.ml.forest import OutflowForest
from corridora.ml.scenarios import (
    FORM_CODES,
    deduplicate_requests,
    predict_totals,
    build_scenario_grid,
)
from corridora.storage.warehouse import Warehouse


def score_requests(
    model: OutflowForest, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the scored requests table with one status and predicted total per request."""
    scored_df = predict_totals(model, deduplicate_requests(requests))
    return warehouse.table(names.SCORED_REQUESTS).replace(scored_df)


def score_grid(model: OutflowForest, warehouse: Warehouse) -> DataFrame:
    """Overwrite the lookup table that lets a front end serve any prediction without Spark."""
    scored_df = predict_totals(model, build_scenario_grid(warehouse.spark))
    lookup_df = scored_df.select(
        GROUP, "male_percent", "female_percent", "predicted_total"
    )
    return warehouse.table(names.SCORED_GRID).replace(lookup_df)


def encode_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the requests with their form codes, and quarantine those with an unknown group."""
    return warehouse.table(names.CODED_REQUESTS).replace(
        encode_with_map(requests, FORM_CODES)
    )
