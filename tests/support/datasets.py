"""Test datasets derived from the sample tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_readers
from tests.support.compare import table

_SKEWED_FIGURE_KEY = {"origin_code": "76", "destination_code": "900", "year": 2024}

# Table name -> (non-nullable columns, whether duplicates are allowed, skewed key).
_TABLES = {
    "census_records": (
        {"data_period", "source_file"},
        True,
        {"coub": "BRA", "country": "XGM"},
    ),
    "stock_rows": (set(), True, _SKEWED_FIGURE_KEY),
    "stock_wide": ({"edition", "source_file"}, True, {"origin_code": "76"}),
    "stock_revisions": (
        {"revision_id", "withdrawn", "published_at", "received_at"},
        True,
        _SKEWED_FIGURE_KEY,
    ),
    "education_cohorts": ({"cohort_id"}, False, {"origin": "BRA"}),
    "scenario_requests": ({"request_id", "requested_at"}, True, {}),
    "locations": ({"location_code", "name", "kind"}, False, {}),
    "districts": ({"location_code", "name"}, False, {}),
    "census_files": ({"path", "modified_at", "content"}, False, {}),
}


def write_dirty_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting nulls, duplicates and skew (a third of the rows on one key)."""
    rng = random.Random(7)
    for name, (non_nullable, allow_duplicates, skewed_key) in _TABLES.items():
        rows = []
        for row in table(source_dir, name):
            row |= skewed_key if rng.random() < 1 / 3 else {}
            row |= {
                key: None
                for key in row
                if key not in non_nullable and rng.random() < 0.06
            }
            rows += [row] * (3 if allow_duplicates and rng.random() < 0.1 else 1)
        rng.shuffle(rows)
        _write(rows, source_dir, output_dir, name)
    return str(output_dir)


def write_empty_dataset(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the source schemas."""
    for name in _TABLES:
        _write([], source_dir, output_dir, name)
    return str(output_dir)


def write_reference_dataset(source_dir: str, output_dir: Path) -> str:
    """Parse the sample files with the reference readers and write the census and stock tables."""
    census = plain_readers.reference_census_rows(table(source_dir, "census_files"))
    stock = plain_readers.stock_rows(table(source_dir, "stock_workbooks"))
    _write(census, source_dir, output_dir, "census_records")
    _write(stock, source_dir, output_dir, "stock_rows")
    return str(output_dir)


def _write(rows: list[dict], source_dir: str, output_dir: Path, name: str) -> None:
    schema = pq.read_schema(f"{source_dir}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")
