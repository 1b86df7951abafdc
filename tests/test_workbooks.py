import pytest

from corridora.jobs import names
from corridora.plans import loading
from corridora.schemas import SNAPSHOT_YEARS
from corridora.sources.workbooks import (
    SheetLayout,
    read_stock,
    scan_workbooks,
    read_sheet_cells,
    stock_rows,
)
from corridora.storage.quarantine import filter_valid
from tests.support import plain_readers
from tests.support.builders import (
    make_files_df,
    make_raw_workbook,
    make_sheet_row,
    make_workbook,
    write_tree,
)
from tests.support.compare import assert_matches_sql, assert_rows, table


def parse_valid_stock_rows(spark, rows, **options):
    return filter_valid(
        stock_rows(make_files_df(spark, {"a.xlsx": make_workbook(rows, **options)}))
    )


def test_sample_stock_rows_match_reference_reader(spark, data_dir, loaded_dir):
    stock_df = loading.ingest_stock_workbooks(spark, data_dir)
    assert_matches_sql(stock_df, loaded_dir, "FROM stock_rows")


def test_sample_cells_match_reference_reader(spark, data_dir):
    expected = []
    for file in table(data_dir, "stock_workbooks"):
        cells = plain_readers.sheet(file["content"])
        expected += [
            (file["path"], row, column, cells.get((11, column), "").strip(), value)
            for (row, column), value in cells.items()
            if row > 11
        ]
    assert_rows(loading.scan_workbook_sheet(spark, data_dir), expected)


@pytest.mark.parametrize("shared", [True, False])
def test_sheet_row_is_unpivoted_to_one_row_per_year(spark, shared):
    rows = {
        3: make_sheet_row("preamble"),
        11: make_sheet_row("header"),
        12: [*make_sheet_row(), "a 32nd column"],
    }
    expected = [
        (
            "Portugal",
            "620",
            "Brazil",
            "76",
            None,
            "B",
            year,
            i,
            i + 8,
            i + 16,
            "Table 1",
        )
        for i, year in enumerate(SNAPSHOT_YEARS)
    ]
    assert_rows(parse_valid_stock_rows(spark, rows, shared=shared), expected)


def test_required_names_are_validated_before_trimming(spark):
    rows = {
        12: make_sheet_row(None),
        13: make_sheet_row(origin=""),
        14: make_sheet_row("  "),
        20: make_sheet_row("\tPeru\u00a0", measures=[]),
        21: ["Footnote"],
    }
    assert_rows(
        parse_valid_stock_rows(spark, rows).groupBy("destination").count(),
        [("", 8), ("Peru", 8)],
    )


def test_numeric_codes_drop_decimals_and_text_codes_are_preserved(spark):
    row = [
        1,
        "Peru",
        2.5,
        " B ",
        604.0,
        "Brazil",
        "76.0",
        "..",
        "1 234",
        " 12 ",
        *[None] * 20,
        1,
    ]
    stock_df = (
        parse_valid_stock_rows(spark, {12: row}).where("year <= 2000").orderBy("year")
    )
    assert_rows(
        stock_df.select(
            "coverage", "data_type", "destination_code", "origin_code", "total"
        ),
        [("2.5", " B ", "604", "76.0", total) for total in (None, None, 12)],
        ordered=True,
    )


def test_read_sheet_cells_preserves_coordinates_and_raw_text(spark):
    sheet_xml = (
        '<row r="11"><c r="B11" t="s"><v>0</v></c></row>'
        '<row><c r="B12" t="s"><v>1</v></c><c><v>7.6E1</v></c><c r="AA12" t="b"><v>1</v></c></row>'
        '<row r="40"><c r="A40" t="str"><f>A1</f><v> </v></c><c r="B40" t="s"><v>2</v></c></row>'
    )
    shared_strings_xml = (
        "<si><t> Name </t></si>"
        "<si><r><t>A &amp; </t></r><r><t>B_x000D_</t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    )
    cells_df = filter_valid(
        read_sheet_cells(
            make_files_df(
                spark, {"a": make_raw_workbook(sheet_xml, shared_strings_xml)}
            )
        )
    )
    assert_rows(
        cells_df.drop("path"),
        [
            (12, 2, "Name", "A & B\r"),
            (12, 3, "", "7.6E1"),
            (12, 27, "", "TRUE"),
            (40, 1, "", " "),
        ],
    )


def test_reads_all_rows_of_large_sheet(spark):
    rows = {11: ["n"]} | {row_number: [row_number] for row_number in range(12, 25_012)}
    cells_df = filter_valid(
        read_sheet_cells(make_files_df(spark, {"a": make_workbook(rows)}))
    )
    assert cells_df.where("header = 'n' AND value = sheet_row").count() == 25_000


def test_read_stock_raises_without_workbooks(spark):
    with pytest.raises(FileNotFoundError):
        read_stock(make_files_df(spark, {}))


def test_reads_custom_layout_from_folder(spark, tmp_path):
    layout = SheetLayout("Data", header_row=1, years=(2030,))
    content = make_workbook(
        {1: ["No."], 2: make_sheet_row(measures=[3, 1, 2])}, sheet="Data"
    )
    root = write_tree(
        tmp_path, {"deep/down/a.XLSX": content, "notes.txt": "not a workbook"}
    )
    assert scan_workbooks(spark, root, layout).count() == 9
    stock_df = filter_valid(stock_rows(make_files_df(spark, {"a": content}), layout))
    assert_rows(stock_df.select("year", "total", "male", "female"), [(2030, 3, 1, 2)])
