"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that write output accept an optional warehouse ``root``. If it is omitted, each call writes
to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have an
accompanying DuckDB SQL constant, and the tests check that both produce the same result.
"""
