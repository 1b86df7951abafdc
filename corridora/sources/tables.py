"""Read Parquet tables from a data directory, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from corridora.sources.files import BYTES_PER_BATCH, build_file_stream_reader


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and new files as a stream with an explicit schema."""
    # Using a glob lets the path refer to either a single file or a directory.
    return build_file_stream_reader(spark, schema, bytes_per_batch).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
