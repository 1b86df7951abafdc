"""Build a wide census table with one column per source header, including unrecognized ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct, make_unique_name
from corridora.functions.numbers import parse_decimal
from corridora.jobs import names
from corridora.schemas import CENSUS_COLUMNS, LINEAGE_COLUMNS
from corridora.sources.census_tree import census_files, census_records, open_files
from corridora.storage.quarantine import REJECTION_COLUMN
from corridora.storage.table import RESERVED_COLUMNS
from corridora.storage.warehouse import Warehouse

_KNOWN_COLUMNS = (*CENSUS_COLUMNS, *LINEAGE_COLUMNS)


def widen_census(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the wide census table and return it.

    SQL column names are case-insensitive, so colliding headers such as ``remark`` and ``Remark``
    are disambiguated with trailing underscores. A second table maps each extra ``column_name`` to
    its source ``header``. Only header names are collected to the driver, as they define the schema.
    """
    files = census_files(files)
    extra_headers = F.when(
        F.col("problem").isNull(), F.array_except("header", F.lit(list(_KNOWN_COLUMNS)))
    )
    headers = [
        name
        for (name,) in open_files(files)
        .select(F.explode(extra_headers))
        .distinct()
        .collect()
    ]
    header_map: dict[str, str] = {}
    for header in sorted(headers, key=lambda name: (not name.islower(), name)):
        header_map[
            make_unique_name(
                header or "blank", [*_KNOWN_COLUMNS, *RESERVED_COLUMNS, *header_map]
            )
        ] = header
    extra_columns = (
        F.col("other_columns")[header].alias(name)
        for name, header in header_map.items()
    )
    # Drop the old header mapping first so that it is never applied to the new table.
    warehouse.discard(names.CENSUS_HEADERS)
    wide_df = census_records(files).select(
        *_KNOWN_COLUMNS, *extra_columns, REJECTION_COLUMN
    )
    stored_df = warehouse.table(names.WIDE_CENSUS).replace(wide_df)
    mapping_df = warehouse.spark.createDataFrame(
        header_map.items(), "column_name string, header string"
    )
    warehouse.table(names.CENSUS_HEADERS).replace(mapping_df.repartition(1))
    return stored_df


def summarize_extra_columns(warehouse: Warehouse) -> DataFrame:
    """Return wide census counts and totals by extra column, period and value, including nulls."""
    header_rows = warehouse.table(names.CENSUS_HEADERS).read().collect()
    cells = F.array(
        *(
            build_struct(column_name=F.lit(header), value=name)
            for name, header in header_rows
        )
    )
    cells = cells.cast("array<struct<column_name: string, value: string>>")
    wide_df = warehouse.table(names.WIDE_CENSUS).read()
    parsed_df = wide_df.select(
        "data_period", parse_decimal("number").alias("people"), cells.alias("cells")
    )
    grouped = parsed_df.select("*", F.inline("cells")).groupBy(
        "column_name", "data_period", "value"
    )
    return grouped.agg(
        F.count("*").alias("record_count"), F.sum("people").alias("total")
    )
