"""Result comparison helpers with floating-point tolerance for sums of doubles."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.default_connection()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE OR REPLACE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def assert_rows(actual, expected, ordered: bool = False) -> None:
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else [tuple(row) for row in rows]
        )
        for rows in (actual, expected)
    )
    if not ordered:
        cells = (cell for row in actual + expected for cell in enumerate(row))
        float_indices = {index for index, value in cells if isinstance(value, float)}
        actual, expected = (
            sorted(rows, key=lambda row: _sort_key(row, float_indices))
            for rows in (actual, expected)
        )
    assert len(actual) == len(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert mismatches[:3] == []


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, ordered: bool = False
) -> None:
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.columns
    assert_rows(collect_rows(actual), expected.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple, float_indices: set[int]) -> list:
    exact = [value for i, value in enumerate(row) if i not in float_indices]
    rounded = [row[i] and round(row[i], 5) for i in sorted(float_indices)]
    return [(True, 0) if value is None else (False, value) for value in exact + rounded]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
