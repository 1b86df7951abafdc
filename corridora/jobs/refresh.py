"""End-to-end pipeline runs, starting from the raw files."""

from pyspark.sql import DataFrame

from corridora.jobs.ingest import ingest, load_both
from corridora.jobs.models import MODELS, build_models
from corridora.jobs.summaries import summarize_census, summarize_stock
from corridora.operators.ranking import DEFAULT_LIMIT, top_flows
from corridora.session import run_concurrently
from corridora.storage.warehouse import Warehouse


def run_all(
    census: DataFrame,
    stock: DataFrame,
    warehouse: Warehouse,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Reload both sources, build the stock summary, and return its largest flows."""
    _, loaded_stock = ingest(census, stock, warehouse)
    return top_flows(summarize_stock(loaded_stock, warehouse), limit)


def refresh(
    census: DataFrame, stock: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Load both sources, build summaries and models, and return the results keyed by job name.

    Nothing is built until both loads are complete. Rerunning with the same ``run_id`` resumes an
    interrupted run and reuses its completed tables; without one, all tables are rebuilt. The census
    summary deduplicates records on all delivered columns, including unrecognized ones.
    """
    census, stock = load_both(census, stock, warehouse, run_id)
    stock_summary, census_summary, models = run_concurrently(
        warehouse.spark,
        [
            lambda: summarize_stock(stock, warehouse, run_id),
            lambda: summarize_census(census, warehouse, run_id, all_columns=True),
            lambda: build_models(stock, census, warehouse, run_id),
        ],
    )
    return {
        "ingest_census_tree": census,
        "ingest_stock_workbooks": stock,
        "build_stock_summary": stock_summary,
        "build_census_summary": census_summary,
        **{model.name: models[model.name] for model in MODELS if model.layer != "raw"},
    }
