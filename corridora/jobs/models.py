"""Build the raw, staging and mart models in dependency order and register them as SQL views."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.operators import marts
from corridora.operators.quality import check_census, check_stock
from corridora.operators.reshape import union_by_name
from corridora.operators.staging import stage_census, stage_stock
from corridora.session import run_concurrently
from corridora.storage.warehouse import Warehouse, register_view


@dataclass(frozen=True)
class Model:
    """A named transformation of one upstream relation, materialized as a ``view`` or ``table``."""

    name: str
    layer: str
    materialization: str
    source: str
    transform: Callable[[DataFrame], DataFrame]

    def build(
        self, source: DataFrame, warehouse: Warehouse, run_id: str | None = None
    ) -> DataFrame:
        """Apply the transform, write the result for a table model, and register it as a view."""
        df = self.transform(source)
        if self.materialization == "table":
            df = warehouse.table(names.mart_table_name(self.name)).replace(df, run_id)
        return register_view(df, self.name)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


MODELS = (
    Model("raw_stock", "raw", "view", "stock", _identity),
    Model("raw_census", "raw", "view", "census", _identity),
    Model("stage_stock", "staging", "view", "raw_stock", stage_stock),
    Model("stage_census", "staging", "view", "raw_census", stage_census),
    Model("mart_stock_features", "marts", "table", "stage_stock", marts.stock_features),
    Model(
        "mart_census_features", "marts", "table", "stage_census", marts.census_features
    ),
    Model(
        "mart_education_features",
        "marts",
        "table",
        "stage_census",
        marts.education_features,
    ),
    Model(
        "mart_outflow_by_year", "marts", "view", "stage_stock", marts.outflow_by_year
    ),
    Model(
        "mart_outflow_by_destination",
        "marts",
        "view",
        "stage_stock",
        marts.outflow_by_destination,
    ),
    Model(
        "mart_sex_totals_by_type",
        "marts",
        "view",
        "stage_stock",
        marts.sex_totals_by_type,
    ),
)


def build_model(name: str, base_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build a model and its upstream dependencies from the loaded table ``base_df``."""
    model = {model.name: model for model in MODELS}[name]
    source = (
        base_df
        if model.layer == "raw"
        else build_model(model.source, base_df, warehouse)
    )
    return model.build(source, warehouse)


def build_models(
    stock: DataFrame,
    census: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    models: Sequence[Model] = MODELS,
) -> dict[str, DataFrame]:
    """Build all models, layer by layer, and return them keyed by name.

    If a model fails, only its downstream models are skipped. All failures are raised together at
    the end as an ``ExceptionGroup``.
    """
    relations = {"stock": stock, "census": census}
    failures = []

    def try_build(model: Model) -> None:
        warehouse.spark.catalog.dropTempView(model.name)
        if model.source not in relations:
            return
        try:
            relations[model.name] = model.build(
                relations[model.source], warehouse, run_id
            )
        except Exception as error:
            error.add_note(f"while building {model.name}")
            failures.append(error)

    for _, layer in groupby(models, lambda model: model.layer):
        run_concurrently(
            warehouse.spark, [partial(try_build, model) for model in layer]
        )
    if failures:
        missing = ", ".join(
            model.name for model in models if model.name not in relations
        )
        raise ExceptionGroup(f"Failed or skipped: {missing}", failures)
    return {model.name: relations[model.name] for model in models}


def register_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the last built summaries and models as views in a new session, without writing data.

    Tables that have not been built are skipped, along with the views that depend on them.
    """
    relations = {}
    for table in (names.STOCK, names.CENSUS, names.STOCK_SUMMARY, names.CENSUS_SUMMARY):
        if warehouse.holds(table):
            view = table.partition(".")[2]
            relations[view] = warehouse.source_view(table, view)
    for model in MODELS:
        if model.materialization == "view" and model.source in relations:
            relations[model.name] = model.build(relations[model.source], warehouse)
        elif warehouse.holds(names.mart_table_name(model.name)):
            relations[model.name] = warehouse.source_view(
                names.mart_table_name(model.name), model.name
            )
    return relations


def run_data_tests(
    stock: DataFrame, census: DataFrame, places: DataFrame | None = None
) -> DataFrame:
    """Stage both tables and run all data quality tests. Failures are returned as rows, not raised."""
    return check_stock(stage_stock(stock), places).union(
        check_census(stage_census(census))
    )


def count_rows(relations: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the row count of each relation, with its name in the ``name_col`` column."""
    return union_by_name(
        [
            df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
            for name, df in relations.items()
        ]
    )
