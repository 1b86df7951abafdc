"""Staging layer: standardize the column names and types of ingested tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corridora.functions.numbers import strict_cast
from corridora.operators.reshape import drop_null_rows, add_missing_columns
from corridora.schemas import CENSUS_COLUMNS, LINEAGE_COLUMNS, CENSUS_COLUMN_MAPPING

STAGED_STOCK_TYPES = {
    "destination": "string",
    "origin": "string",
    "destination_code": "string",
    "origin_code": "string",
    "year": "int",
    "total": "double",
    "male": "double",
    "female": "double",
    "coverage": "string",
    "data_type": "string",
}


def stage_stock(stock: DataFrame) -> DataFrame:
    """Drop rows with a null origin or destination and cast to the staging schema.

    Rows with a null total are kept.
    """
    stock = add_missing_columns(stock, ["coverage", "data_type"])
    dtypes = dict(stock.dtypes)
    typed_columns = [
        (
            name
            if dtypes.get(name) == target_type
            else strict_cast(name, target_type).alias(name)
        )
        for name, target_type in STAGED_STOCK_TYPES.items()
    ]
    return drop_null_rows(stock, ["destination", "origin"]).select(*typed_columns)


def select_known_census_columns(
    census: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the known census columns, the lineage columns and ``extra_columns``.

    Missing census and lineage columns are filled with nulls.
    """
    known_columns = (*CENSUS_COLUMNS, *LINEAGE_COLUMNS)
    return add_missing_columns(census, known_columns).select(
        *known_columns, *extra_columns
    )


def stage_census(census: DataFrame) -> DataFrame:
    """Drop census records with a null count and rename the columns. Values remain strings."""
    filtered = drop_null_rows(select_known_census_columns(census), ["number"])
    return filtered.toDF(*CENSUS_COLUMN_MAPPING.values(), *LINEAGE_COLUMNS)
