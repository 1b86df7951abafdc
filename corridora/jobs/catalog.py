"""Persistent catalog entries for the sources, summaries and models, with one schema per layer.

Any session that shares the catalog can query them without this library. The tables are external:
each entry points to a table's current data directory, and dropping it deletes no data.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.functions.columns import column, quoted, build_struct
from corridora.jobs import names
from corridora.jobs.ingest import load_both
from corridora.jobs.models import MODELS, build_models
from corridora.jobs.summaries import summarize_census, summarize_stock
from corridora.operators.reshape import union_by_name
from corridora.operators.staging import STAGED_STOCK_TYPES
from corridora.schemas import (
    CENSUS_COLUMNS,
    DEFAULT_ORIGIN_NAME,
    LINEAGE_COLUMNS,
    CENSUS_COLUMN_MAPPING,
)
from corridora.session import run_concurrently
from corridora.storage.warehouse import Warehouse

SCHEMAS = ("analytics", "analytics_raw", "analytics_staging", "analytics_marts")

# Maps each catalog name to its warehouse table and partition columns.
_TABLES = {
    "analytics.stock": (names.STOCK, ()),
    "analytics.census": (names.CENSUS, ()),
    "analytics.migration_summary": (names.STOCK_SUMMARY, ("year",)),
    "analytics.year_migration_summary": (names.CENSUS_SUMMARY, ()),
    **{
        f"analytics_marts.{model.name}": (names.mart_table_name(model.name), ())
        for model in MODELS
        if model.materialization == "table"
    },
}


@dataclass(frozen=True)
class _Selection:
    """A query that filters ``source`` by ``condition`` and optionally projects ``columns``.

    ``columns`` maps output column names to source column names.
    """

    source: str
    columns: Mapping[str, str] = field(default_factory=dict)
    condition: str = "true"

    def sql(self) -> str:
        columns = ", ".join(
            f"{quoted(old)} AS {quoted(new)}" for new, old in self.columns.items()
        )
        return f"SELECT {columns or '*'} FROM {self.source} WHERE {self.condition}"


# Views that only filter and project a loaded table.
_RAW_STOCK = "analytics_raw.raw_stock"
_STAGE_STOCK = "analytics_staging.stage_stock"
_RAW_CENSUS = "analytics_raw.raw_census"
_STAGE_CENSUS = "analytics_staging.stage_census"
_SELECTIONS = {
    _RAW_STOCK: _Selection("analytics.stock"),
    _RAW_CENSUS: _Selection("analytics.census"),
    _STAGE_STOCK: _Selection(
        _RAW_STOCK,
        {name: name for name in STAGED_STOCK_TYPES},
        "destination IS NOT NULL AND origin IS NOT NULL",
    ),
    _STAGE_CENSUS: _Selection(
        _RAW_CENSUS,
        {
            CENSUS_COLUMN_MAPPING.get(raw, raw): raw
            for raw in (*CENSUS_COLUMNS, *LINEAGE_COLUMNS)
        },
        "number IS NOT NULL",
    ),
}

_TOTALS = (
    "sum(total) AS total_migrants, sum(male) AS total_male, sum(female) AS total_female"
)
_RATIOS = """
    try_divide(sum(male), sum(total)) AS male_ratio,
    try_divide(sum(female), sum(total)) AS female_ratio
"""
_HOME_ORIGIN_SOURCE = (
    f"{_STAGE_STOCK} WHERE contains(lower(origin), '{DEFAULT_ORIGIN_NAME}')"
)
_HOME_ORIGIN_TABLE = "analytics_marts.mart_stock_features"


def _build_outflow_views(source_sql: str) -> dict[str, str]:
    return {
        f"analytics_marts.{mart}": f"""
            SELECT {keys}, {_TOTALS}, {_RATIOS} FROM {source_sql} GROUP BY {keys}
        """
        for mart, keys in (
            ("mart_outflow_by_year", "year"),
            ("mart_outflow_by_destination", "destination, year"),
        )
    }


# The catalog stores views as SQL text, so these queries mirror the models' DataFrame logic.
_STOCK_VIEWS = {
    _STAGE_STOCK: _SELECTIONS[_STAGE_STOCK].sql(),
    **_build_outflow_views(_HOME_ORIGIN_SOURCE),
    "analytics_marts.mart_sex_totals_by_type": f"""
        SELECT year, {_TOTALS}, count(*) AS row_count, {_RATIOS}
        FROM analytics_staging.stage_stock GROUP BY coalesce(data_type, 'unknown'), year
    """,
}
_CENSUS_VIEWS = {name: _SELECTIONS[name].sql() for name in (_RAW_CENSUS, _STAGE_CENSUS)}


def build_and_publish(
    stock: DataFrame, census: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Write both sources, their summaries and their models, then :func:`publish` them.

    Rerunning with the same ``run_id`` resumes an interrupted run and reuses its completed tables.
    """
    census, stock = load_both(census, stock, warehouse, run_id)
    steps = [
        partial(summarize_stock, stock, warehouse, run_id),
        partial(summarize_census, census, warehouse, run_id),
        partial(build_models, stock, census, warehouse, run_id),
    ]
    run_concurrently(warehouse.spark, steps)
    publish(warehouse, models_are_current=True)


def publish(warehouse: Warehouse, models_are_current: bool = False) -> None:
    """Sync the catalog with the warehouse. This is an idempotent, metadata-only operation.

    Entries whose table has not been built or was discarded are dropped. So are the staged stock
    view and its mart views if the stock came from a CSV file with an incompatible schema.

    Set ``models_are_current`` if the models were built from the current stock. The outflow views
    then read the Brazil-origin rows in ``mart_stock_features`` instead of the full stock table.
    """
    spark = warehouse.spark
    for schema in SCHEMAS:
        location = _quote_sql_string(f"{warehouse.root}/_schemas/{schema}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    for name, (table_name, partition_cols) in _TABLES.items():
        _drop_external_table(spark, name)
        if warehouse.holds(table_name):
            table = warehouse.table(table_name)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_cols)})"
                if partition_cols
                else ""
            )
            ddl = table.read().schema.toDDL()
            location = _quote_sql_string(table.location())
            spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet {partition_clause} LOCATION {location}"
            )
            if partition_cols:
                spark.catalog.recoverPartitions(name)
    stock_dtypes = (
        spark.table("analytics.stock").dtypes if warehouse.holds(names.STOCK) else []
    )
    outflow_views = (
        _build_outflow_views(_HOME_ORIGIN_TABLE) if models_are_current else {}
    )
    for views, can_create in (
        ({_RAW_STOCK: _SELECTIONS[_RAW_STOCK].sql()}, bool(stock_dtypes)),
        (_STOCK_VIEWS | outflow_views, set(stock_dtypes) >= STAGED_STOCK_TYPES.items()),
        (_CENSUS_VIEWS, warehouse.holds(names.CENSUS)),
    ):
        for name, query in views.items():
            if can_create:
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
            else:
                spark.sql(f"DROP VIEW IF EXISTS {name}")


def describe_catalog(spark: SparkSession) -> DataFrame:
    """List every published column with row and non-null counts, using only catalog names.

    A loaded table and the views that only filter and project it are counted in a single scan.
    """
    relation_names = [*_TABLES, _RAW_STOCK, *_STOCK_VIEWS, *_CENSUS_VIEWS]
    by_source = defaultdict(dict)
    for name in filter(spark.catalog.tableExists, relation_names):
        selection = _resolve_selection(spark, name)
        by_source[selection.source][name] = selection
    if not by_source:
        raise FileNotFoundError("Nothing has been published in this catalog")
    return union_by_name(
        [
            _describe_relations(spark, source, relations)
            for source, relations in by_source.items()
        ]
    )


def _resolve_selection(spark: SparkSession, name: str) -> _Selection:
    """Resolve a view to its source if it matches ``_SELECTIONS``; otherwise select from ``name``."""
    selection = _SELECTIONS.get(name)
    if selection is None or not spark.table(name).sameSemantics(
        spark.sql(selection.sql())
    ):
        return _Selection(name)
    # Any intermediate view is a pass-through raw view, so it is safe to skip.
    return replace(selection, source=_resolve_selection(spark, selection.source).source)


def _describe_relations(
    spark: SparkSession, source: str, relations: Mapping[str, _Selection]
) -> DataFrame:
    counts = [
        _build_counts_expr(spark, name, selection)
        for name, selection in relations.items()
    ]
    counts_df = (
        spark.table(source)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )
    column_stats = F.inline("columns").alias(
        "column_name", "column_type", "value_count"
    )
    return counts_df.select("*", column_stats).select(
        "schema_name",
        "relation",
        "column_name",
        "materialization",
        "column_type",
        "row_count",
        "value_count",
    )


def _build_counts_expr(spark: SparkSession, name: str, selection: _Selection) -> Column:
    """Build an aggregate over the source that counts a relation's rows and non-null values."""
    dtypes, (schema, relation) = spark.table(name).dtypes, name.split(".")
    is_view = spark.catalog.getTable(name).tableType == "VIEW"
    predicate = F.expr(selection.condition)
    values = (
        F.when(predicate, column(selection.columns.get(col, col))) for col, _ in dtypes
    )
    counts = F.array(*map(F.count, values))
    return build_struct(
        schema_name=F.lit(schema),
        relation=F.lit(relation),
        materialization=F.lit("view" if is_view else "table"),
        row_count=F.count_if(predicate),
        columns=F.arrays_zip(*(F.lit(list(part)) for part in zip(*dtypes)), counts),
    )


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could delete data"
            )
        spark.sql(f"DROP TABLE {name}")


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
