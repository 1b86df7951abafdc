import hashlib
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from corridora.jobs import exports as jobs
from corridora.jobs import names
from corridora.operators.inference import infer_types
from corridora.operators.linking import union_places
from corridora.operators.roles import STOCK_ROLES
from corridora.plans import exports
from corridora.sources import csv_tables
from corridora.sources.csv_tables import ScanOptions
from corridora.sources.exports import LargeFileOptions, read_export_records
from corridora.sources.files import list_files, read_files
from corridora.storage.quarantine import filter_valid, require_valid, filter_rejected
from tests.support import plain_readers
from tests.support.builders import (
    make_archive,
    make_files_df,
    stopped_before_publishing,
    write_tree,
)
from tests.support.compare import assert_rows, table
from tests.support.metrics import stages_run
from tests.support.plain_readers import number, match_role_columns

ALWAYS_SPLIT_OPTIONS = LargeFileOptions(split_above=0)


@pytest.fixture(scope="module")
def deliveries(data_dir):
    return table(data_dir, "stock_exports")


def get_stored_paths(report_df) -> dict[str, Path]:
    rows = report_df.where("stored_at IS NOT NULL").collect()
    return {row.path: Path(row.stored_at.removeprefix("file:")) for row in rows}


def has_required_roles(role_columns):
    return all(
        role_columns[role.name] is not None for role in STOCK_ROLES if role.required
    )


def test_ingested_cells_match_reference(spark, data_dir, deliveries):
    expected = [
        (path, record_no, position, name, value)
        for path, header, records in plain_readers.iter_export_tables(deliveries)
        for record_no, cells in enumerate(records, 1)
        for position, (name, value) in enumerate(zip(header, cells), 1)
    ]
    assert_rows(exports.ingest_stock_exports(spark, data_dir), expected)


def test_inferred_types_match_reference(spark, data_dir, deliveries):
    expected = []
    for path, header, records in plain_readers.iter_export_tables(deliveries):
        for index, name in enumerate(header):
            values = [cells[index] for cells in records if cells[index]]
            data_type = plain_readers.infer_narrowest_type(values)
            expected.append((path, index + 1, name, data_type, len(values)))
    assert_rows(exports.infer_export_types(spark, data_dir), expected)


def test_header_roles_match_reference(spark, data_dir, deliveries):
    expected = []
    for path, header, _ in plain_readers.iter_export_tables(deliveries):
        role_columns = match_role_columns(header)
        for role, index in role_columns.items():
            matched_column = (
                (None, None) if index is None else (index + 1, header[index])
            )
            expected.append(
                (path, role, *matched_column, has_required_roles(role_columns))
            )
    assert_rows(exports.resolve_header_roles(spark, data_dir), expected)


def test_export_summary_matches_reference(spark, data_dir, deliveries):
    expected = []
    for path, header, records in plain_readers.iter_export_tables(deliveries):
        role_columns = match_role_columns(header)
        for cells in records if has_required_roles(role_columns) else []:
            values = [
                None if index is None else cells[index]
                for index in role_columns.values()
            ]
            if values[5] and all(
                raw is None or number(raw) is not None for raw in values[4:]
            ):
                year, *measures = map(number, values[4:])
                expected.append(
                    (path, *values[:4], year and int(year + 0.5), *measures)
                )
    assert_rows(exports.summarize_stock_exports(spark, data_dir), expected)


def test_unpacked_archives_match_reference(spark, data_dir, deliveries):
    expected = []
    for file in filter(plain_readers.is_archive, deliveries):
        status, name, data = plain_readers.read_first_member(file["content"])
        size_and_hash = (
            (len(data), hashlib.sha256(data).hexdigest()) if name else (None, None)
        )
        expected.append((file["path"], status, name, *size_and_hash))
    assert_rows(exports.unpack_export_archives(spark, data_dir), expected)


def test_cleaning_report_matches_reference(spark, data_dir, deliveries):
    expected = []
    for file in deliveries:
        if plain_readers.is_archive(file):
            continue
        if parsed := plain_readers.parse_export_file(file):
            preamble, _, lines = parsed
            empty_count = lines.count([])
            expected.append(
                (file["path"], "ok", preamble, empty_count, len(lines) - empty_count)
            )
        else:
            expected.append((file["path"], "no_header", None, None, None))
    assert_rows(exports.clean_export_files(spark, data_dir), expected)


def test_detects_header_delimiter_and_archive_member_per_file(spark):
    archive = make_archive({"r.txt": "read me", "B.CSV": "b\n1", "a.csv": "a\n2"})
    # The last four files are synthetic malformed inputs.
    files = {
        "semi": '\ufeff\r\n ,\u00a0\r\n a ;"b,c";d\r\n1;" x;\ny"\r\n\r\n;;\r\n \r\n1;2;3;4',
        "tie": "a;b,c\n1;2,3\n",
        "zipped.csv": archive,
        "blank": ",,\n \n,",
        "no member.ZIP": make_archive({"r.txt": "read me"}),
        "cut.zip": archive[:60],
        "latin": b"a\n\xe9",
    }
    records_df = read_export_records(make_files_df(spark, files))
    header = ["a", "b,c", "d"]
    assert_rows(
        filter_valid(records_df),
        [
            ("semi", 1, header, ["1", " x;\ny"]),
            ("semi", 2, header, ["", "", ""]),
            ("semi", 3, header, [" "]),
            ("semi", 4, header, ["1", "2", "3", "4"]),
            ("tie", 1, ["a;b", "c"], ["1;2", "3"]),
            ("zipped.csv", 1, ["b"], ["1"]),
        ],
    )
    assert_rows(
        filter_rejected(records_df).select("path", "reason"),
        [
            ("blank", "no_header"),
            ("no member.ZIP", "no_csv"),
            ("cut.zip", "unreadable"),
            ("latin", "unreadable"),
        ],
    )


def test_large_file_is_partitioned_and_preserves_record_numbers(spark, tmp_path):
    content = "n\n" + "".join(f"{number}\n" for number in range(1, 6002))
    records_df = read_export_records(
        read_files(spark, write_tree(tmp_path, {"long.csv": content}))
    )
    partition_ids = (
        records_df.where("record_no = cells[0]")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 6001 and len(set(partition_ids)) == 3


def test_inferred_type_fits_all_values(spark):
    cases = [
        ("boolean", ["TRUE", " false "]),
        ("bigint", ["+1", "-0", "9223372036854775807", None]),
        ("double", ["1", "9223372036854775808"]),
        ("double", ["0.5", "1e3"]),
        ("date", ["2024-02-29", "0999-01-01"]),
        ("string", ["2023-02-29"]),
        ("string", ["1", "076"]),
        ("string", ["-00.5"]),
        ("string", ["1", "true"]),
        ("string", ["NaN"]),
        ("string", ["1", " "]),
        ("string", [None]),
    ]
    cells = [(i, value) for i, (_, values) in enumerate(cases) for value in values]
    inferred_df = infer_types(
        spark.createDataFrame(cells, "id int, value string"), ["id"]
    )
    assert_rows(
        inferred_df.drop("value_count"),
        [(i, dtype) for i, (dtype, _) in enumerate(cases)],
    )


def test_stored_cells_include_typed_values(spark, warehouse):
    cells_df = jobs.load_exports(
        make_files_df(spark, {"a": "n,code\n7,076\n1.5,1\n"}), warehouse
    )
    assert_rows(
        cells_df.select("value", "inferred_type", "bigint_value", "double_value"),
        [
            ("7", "double", None, 7.0),
            ("1.5", "double", None, 1.5),
            ("076", "string", None, None),
            ("1", "string", None, None),
        ],
    )


def test_summary_quarantines_files_and_records(spark, warehouse):
    records = [
        "A,B,2020.5,5,2",
        "A,B,,1e1,",
        "A,B,bad,,",
        "A,B,3e9,1,1",
        "A,B,2020,1,..",
    ]
    files = {
        "a": "\n".join(
            ["Destination_Region,Origin,Period,Total Migrants,Female", *records]
        ),
        "b": "Host,Origin,Year,People\nA,B,2020,1",
    }
    summary_df = jobs.summarize_exports(make_files_df(spark, files), warehouse)
    assert_rows(
        summary_df.select("year", "total", "male", "female"),
        [(2021, 5, None, 2), (None, 10, None, None)],
    )
    assert_rows(
        warehouse.table(names.EXPORT_SUMMARY).quarantined().select("reason", "record"),
        [
            ("unreadable_year", records[3]),
            ("unreadable_female", records[4]),
            ("missing_role:destination,total", None),
        ],
    )


def test_extraction_preserves_bytes_and_overwrites_previous_output(spark, warehouse):
    # The invalid bytes and path traversal attempts are synthetic.
    data = b"\xef\xbb\xbfa,b\r\n\xff\x00"
    jobs.extract_archives(
        make_files_df(spark, {"old.zip": make_archive({"a.csv": "old"})}), warehouse
    )
    files = {
        "../../up.zip": make_archive({"../x.csv": data}),
        "e.zip": make_archive({"e.csv": b""}),
        "plain.csv": "a",
        "bad checksum.zip": make_archive({"a.csv": "x"}).replace(
            b"\x83\x16\xdc\x8c", b"\0" * 4
        ),
    }
    stored_paths = get_stored_paths(
        jobs.extract_archives(make_files_df(spark, files), warehouse)
    )
    assert {
        path: stored_path.read_bytes() for path, stored_path in stored_paths.items()
    } == {
        "../../up.zip": data,
        "e.zip": b"",
    }
    landing_dir = Path(warehouse.published(names.EXTRACTED_FILES).removeprefix("file:"))
    assert set(landing_dir.iterdir()) == set(stored_paths.values())


def test_cleaning_reprocesses_only_changed_files(spark, warehouse):
    # The non-UTF-8 file is synthetic.
    unchanged_df = make_files_df(
        spark, {"kept": '\n,\na,b\n\n"x\n\ny",2\n,\n\n', "latin": b"\xe9"}
    )
    first_paths = get_stored_paths(
        jobs.clean_exports(
            unchanged_df.union(make_files_df(spark, {"new": "a\n1"})), warehouse
        )
    )
    updated_df = unchanged_df.union(make_files_df(spark, {"new": "a\n1\n2"}, day=1))
    with stopped_before_publishing(names.CLEANING_REPORT):
        jobs.clean_exports(updated_df, warehouse)
    report_df = jobs.clean_exports(updated_df, warehouse)
    assert_rows(
        report_df.drop("modified_at", "stored_at"),
        [
            ("kept", "ok", 2, 2, 2),
            ("new", "ok", 0, 0, 2),
            ("latin", "unreadable", *[None] * 3),
        ],
    )
    second_paths = get_stored_paths(report_df)
    assert second_paths["kept"] == first_paths["kept"]
    assert second_paths["kept"].read_bytes() == b'a,b\r\n"x\n\ny",2\r\n,\r\n'
    assert second_paths["new"].read_bytes() == b"a\r\n1\r\n2\r\n"
    assert get_stored_paths(jobs.clean_exports(updated_df, warehouse)) == second_paths


def test_scan_unions_csv_files_into_typed_table(spark, tmp_path):
    files = {
        "a.csv": "\n,,\nCode,n.o,,code\n076,1,x,2024-01-31\n\n,,,\n",
        "b.zip": make_archive({"b.csv": "N.O;flag\n2.5;true"}),
    }
    root = write_tree(tmp_path, files)
    typed_df = require_valid(csv_tables.scan_csv_inferred(spark, root))
    assert typed_df.columns == ["Code", "n.o", "column_3", "code_4", "flag"]
    assert_rows(
        typed_df,
        [
            ("076", 1.0, "x", date(2024, 1, 31), None),
            (None,) * 5,
            (None, 2.5, None, None, True),
        ],
    )
    assert_rows(
        require_valid(csv_tables.scan_zipped_csv(spark, root)), [("2.5", "true")]
    )
    assert require_valid(csv_tables.scan_csv_skip_blanks(spark, root)).count() == 2


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    files = {
        "a.csv": "a,b,c,d\n1,true,,",
        "b.csv": "D,C,B,A\n,7,1,0.5",
        "c.csv": "a,b,c,d",
    }
    typed_df = filter_valid(
        csv_tables.scan_csv_inferred(spark, write_tree(tmp_path, files))
    )
    assert typed_df.dtypes == [
        ("a", "double"),
        ("b", "string"),
        ("c", "bigint"),
        ("d", "string"),
    ]


def test_type_inference_memory_does_not_grow_with_record_count(spark, tmp_path):
    def measure_peak_memory(num_records):
        root = write_tree(
            tmp_path / str(num_records), {"a.csv": "a,b,c,d\n" + "1,,,\n" * num_records}
        )
        with stages_run(spark) as stages:
            csv_tables.scan_csv_inferred(spark, root)
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(400_000) < 1.5 * measure_peak_memory(20_000)


def test_block_size_is_capped_when_max_partition_bytes_is_large(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1g")
    root = write_tree(tmp_path, {"a.csv": ("x" * 1023 + "\n") * 20_000})
    block_counts_df = list_files(spark, root).lines().groupBy("block").count()
    assert_rows(block_counts_df, [(0, 16_384), (16 << 20, 3_616)])


def test_split_read_matches_whole_file_read(spark, tmp_path, configure):
    records = "".join(
        f'{number};"a;\r\n""b"" ,";5",x\r\n\r\n;;\r\n' for number in range(20)
    )
    content = f"\ufeff\n , \nn;note;size\r\n{records}"
    root = write_tree(
        tmp_path, {"a.csv": content, "b.csv": "only\tnames", "c.csv": ",\n"}
    )
    whole_file_df = csv_tables.scan_csv_inferred(spark, root)
    configure("spark.sql.files.maxPartitionBytes", "50")
    split_df = csv_tables.scan_csv_inferred(
        spark, root, ScanOptions(ALWAYS_SPLIT_OPTIONS)
    )
    assert (
        split_df.dtypes == whole_file_df.dtypes
        and filter_valid(whole_file_df).count() == 40
    )
    assert_rows(filter_valid(split_df), filter_valid(whole_file_df))
    assert_rows(filter_rejected(split_df), filter_rejected(whole_file_df))


def test_split_threshold_does_not_affect_parsed_rows(
    spark, tmp_path, data_dir, deliveries
):
    # These edge cases are synthetic.
    edge_cases = {
        "open.csv": 'origin,year\na,1\nb,2\nc,"3\r\n',
        "zipped.csv": make_archive({"a.csv": "origin\n" + "a\n" * 50}),
        "marks.csv": "\ufefforigin\n\ufeffa\nb\r",
        "_hidden.csv": "origin\na",
        "empty.csv": "",
        "empty.zip": make_archive({"a.csv": ""}),
    }
    samples = deliveries + table(data_dir, "export_inbox")
    root = write_tree(
        tmp_path, {file["path"]: file["content"] for file in samples} | edge_cases
    )
    split_df = csv_tables.scan_csv_inferred(
        spark, root, ScanOptions(ALWAYS_SPLIT_OPTIONS)
    )
    assert Counter(split_df.collect()) == Counter(
        csv_tables.scan_csv_inferred(spark, root).collect()
    )


def test_split_read_of_archive_member_preserves_record_numbers(spark, configure):
    content = "\nn\n" + "".join(f"{number}\n\n" for number in range(1, 5001))
    configure("spark.sql.files.maxPartitionBytes", "9000")
    records_df = read_export_records(
        make_files_df(spark, {"a.zip": make_archive({"a.csv": content})}),
        ALWAYS_SPLIT_OPTIONS,
    )
    assert_rows(
        records_df.select("record_no", "cells"), [(n, [str(n)]) for n in range(1, 5001)]
    )


def test_max_columns_limit_can_be_disabled(spark, tmp_path):
    root = write_tree(tmp_path, {"a.csv": "a,b,c\n1,2,3"})
    with pytest.raises(ValueError, match="max_columns"):
        csv_tables.scan_csv_skip_blanks(spark, root, ScanOptions(max_columns=2))
    assert (
        csv_tables.scan_csv_skip_blanks(
            spark, root, ScanOptions(max_columns=None)
        ).count()
        == 1
    )


def test_linking_prefers_code_to_name_and_avoids_join_fanout(spark, warehouse):
    locations_df = spark.createDataFrame(
        [("76", "Brazil", "BRA"), ("604", "Perú", None)],
        ["location_code", "name", "alpha_code"],
    )
    towns = [("76", "Shadow"), ("8", "Twin"), ("9", "twin*"), ("0", "")]
    places_df = union_places(
        locations_df, spark.createDataFrame(towns, ["location_code", "name"])
    )
    destinations = ["Twin,076", " PERÚ**,", " PERÚ**,", "Twin,x", "Peru,00", "Shadow,"]
    lines = ["Destination,Destination Code,Origin,Origin Code,Year,Total"]
    files_df = make_files_df(
        spark,
        {"a": "\n".join(lines + [f"{dest},,bra,2020,1" for dest in destinations])},
    )
    assert_rows(
        jobs.link_exports(files_df, places_df, warehouse),
        [
            ("origin", None, "bra", 6, 1, "by_code", "76"),
            ("destination", "Twin", "076", 1, 1, "by_code", "76"),
            ("destination", " PERÚ**", None, 2, 1, "by_name", "604"),
            ("destination", "Twin", "x", 1, 2, "ambiguous", None),
            ("destination", "Peru", "00", 1, 0, "unknown", None),
            ("destination", "Shadow", None, 1, 0, "unknown", None),
        ],
    )
    linked_table = warehouse.table(names.LINKED_EXPORTS)
    codes_df = linked_table.read().select("destination_code", "origin_code")
    assert_rows(codes_df, [("76", "76"), ("604", "76"), ("604", "76")])
    reason_counts_df = linked_table.quarantined().groupBy("reason").count()
    assert_rows(
        reason_counts_df, [("ambiguous_destination", 1), ("unknown_destination", 2)]
    )


def test_link_counts_per_side_reconcile_with_summary(spark, data_dir, warehouse):
    resolved_df = exports.link_exports_to_places(spark, data_dir, warehouse.root)
    row_count = warehouse.table(names.EXPORT_SUMMARY).read().count()
    assert_rows(
        resolved_df.groupBy("side").sum("row_count"),
        [("destination", row_count), ("origin", row_count)],
    )
    linked_table = warehouse.table(names.LINKED_EXPORTS)
    assert linked_table.read().count() + linked_table.quarantined().count() == row_count


@pytest.mark.parametrize(
    "files, reason",
    [
        ({"a.zip": make_archive({"r.txt": "x"})}, "no_csv"),
        ({"a.csv": ",\n"}, "no_header"),
    ],
)
def test_strict_scan_raises_on_invalid_file(spark, tmp_path, files, reason):
    root = write_tree(tmp_path, files | {"good.csv": "a\n1"})
    with pytest.raises(PySparkException, match=reason):
        require_valid(csv_tables.scan_csv_inferred(spark, root)).collect()
