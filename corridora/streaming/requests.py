"""Streaming inference for what-if requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridora.functions.numbers import safe_ratio
from corridora.ml.features import GROUP
from corridora.ml.forest import OutflowForest
from corridora.ml.scenarios import score_scenarios
from corridora.session import cached
from corridora.storage.quarantine import build_rejection
from corridora.storage.warehouse import Warehouse
from corridora.streaming.sinks import add_to_totals, start

PREDICTIONS_TABLE = "live.predictions"
DAILY_REQUESTS_TABLE = "live.daily_requests"


def start_scoring_stream(
    model: OutflowForest,
    requests_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests and maintain totals by day and group.

    Requests are deduplicated by ID with no watermark, so even late retries are not scored again.
    """
    keys = ["requested_on", GROUP]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(score_scenarios(model, batch_df)) as scored_df:
            rejection = build_rejection(F.nullif("status", F.lit("ok")))
            warehouse.table(PREDICTIONS_TABLE).append(
                scored_df.select("*", rejection).drop("status"), label
            )
            batch_totals_df = (
                scored_df.where(F.col("status") != "unknown_group")
                .withColumn("requested_on", F.col("requested_at").cast("date"))
                .groupBy(*keys)
                .agg(
                    F.count("*").alias("request_count"),
                    F.count("prediction").alias("scored_count"),
                    F.sum("prediction").alias("prediction_sum"),
                )
            )
            add_to_totals(
                warehouse.table(DAILY_REQUESTS_TABLE), batch_totals_df, keys, label
            )

    return start(
        requests_df.dropDuplicates(["request_id"]),
        warehouse,
        "requests",
        process_batch,
        interval,
    )


def summarize_daily_requests(warehouse: Warehouse) -> DataFrame:
    """Return the request count, scored count and mean prediction by day and group."""
    totals_df = warehouse.table(DAILY_REQUESTS_TABLE).read()
    mean = safe_ratio("prediction_sum", "scored_count")
    return totals_df.withColumn("mean_prediction", mean).drop("prediction_sum")
