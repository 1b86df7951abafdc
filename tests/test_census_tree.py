from collections import defaultdict

import pytest

from corridora.jobs import names, wide_census
from corridora.plans import loading
from corridora.schemas import CENSUS_COLUMNS, LINEAGE_COLUMNS
from corridora.sources.files import list_files, with_lineage
from tests.support import plain_readers
from tests.support.builders import make_files_df, write_tree
from tests.support.compare import assert_matches_sql, assert_rows, table

# Synthetic files, several of them intentionally malformed.
EDGE_CASE_FILES = {
    "2000 01/a.csv": (
        '\ufeff\n country, coub ,number\r\nUSA, "B,""R""\r\nA",10 \r\n \t\r\nPRT,,NA\r\n'
    ),
    "x/y/a+b/b.csv": "number,Sex,sex,number,remark\n1,F,M,2,hello\n3\n4,a,b,c,d,e\n",
    "2010/header only.csv": "number,country",
    "2010/blank.csv": "\n  \n",
    "2010/open.csv": 'number,country\n1,USA\n2,"USA\n',
    "2010/latin.csv": b"number,country\n1,Per\xfa\n",
    "2010/migration_cleaned.csv": "number\n99\n",
    "2010/loud.CSV": "number\n99\n",
}


def test_sample_ingestion_matches_reference_reader(spark, data_dir, loaded_dir):
    census_df = loading.ingest_census_tree(spark, data_dir)
    assert_matches_sql(census_df, loaded_dir, "FROM census_records")


def test_list_files_accepts_directory_file_or_glob(spark, tmp_path):
    write_tree(
        tmp_path,
        dict.fromkeys(["a/x.csv", "a/deep/er/y.csv", "ab/z.csv", "ab/z.txt"], "1"),
    )
    for root, expected in {
        "a": "xy",
        "a/x.csv": "x",
        "a*/*.csv": "xz",
        "a?": "z",
        "b": "",
    }.items():
        files = list_files(spark, tmp_path / root, "*.csv").files.collect()
        assert sorted(row.path[-5] for row in files) == list(expected)


def test_every_header_maps_to_unambiguous_sql_column(spark, warehouse):
    # The unclosed quote is synthetic test data.
    files = {
        "1/a.csv": 'Remark,remark,income.band,number,quarantined\nA,a,5" wide,1,q\nB,,,2',
        "1/b.csv": "only,source_file",
        "1/c.csv": 'never\n"',
    }
    wide_df = wide_census.widen_census(make_files_df(spark, files), warehouse)
    result_df = spark.sql(
        "SELECT remark, Remark_, `income.band`, quarantined_ FROM {w}", w=wide_df
    )
    assert_rows(result_df, [("a", "A", '5" wide', "q"), ("", "B", "", None)])
    totals_df = wide_census.summarize_extra_columns(warehouse)
    assert_rows(
        totals_df.where("column_name IN ('only', 'never')"), [("only", "1", None, 2, 3)]
    )
    wide_census.widen_census(make_files_df(spark, {"1/a.csv": "number\n1"}), warehouse)
    assert wide_census.summarize_extra_columns(warehouse).isEmpty()


def test_sample_totals_by_unknown_columns(spark, data_dir):
    extra_columns, records = set(), []
    for file in table(data_dir, "census_files") + table(data_dir, "census_inbox"):
        header, rows = plain_readers.parse_census_file(
            file["path"], file["content"]
        ) or ([], [])
        extra_columns |= set(header) - {*CENSUS_COLUMNS, *LINEAGE_COLUMNS}
        records += [
            (file["path"].split("/")[-2], dict(zip(header, cells))) for cells in rows
        ]
    counts = defaultdict(list)
    for period, cells in records:
        for name in extra_columns:
            counts[name, period, cells.get(name)].append(
                plain_readers.number(cells.get("number"))
            )
    expected = [
        (*key, len(values), plain_readers.total(values))
        for key, values in counts.items()
    ]
    assert_rows(loading.widen_census_table(spark, data_dir), expected)


def test_file_scan_lineage_is_not_url_encoded(spark, tmp_path):
    root = write_tree(tmp_path, {"2015+rev 100%/a b.txt": "line"})
    lines_df = spark.read.option("recursiveFileLookup", True).text(root)
    assert_rows(with_lineage(lines_df), [("line", "2015+rev 100%", "a b.txt")])


def test_sample_header_union(spark, data_dir):
    paths_by_column = defaultdict(list)
    for file in sorted(
        table(data_dir, "census_files"), key=lambda file: file["path"].split("/")
    ):
        if parsed := plain_readers.parse_census_file(file["path"], file["content"]):
            for name in dict.fromkeys([*parsed[0], *LINEAGE_COLUMNS]):
                paths_by_column[name].append(file["path"])
    expected = [
        (
            name,
            position,
            paths[0],
            len(paths),
            len({path.split("/")[-2] for path in paths}),
        )
        for position, (name, paths) in enumerate(paths_by_column.items(), 1)
    ]
    assert_rows(loading.census_header_union(spark, data_dir), expected)
