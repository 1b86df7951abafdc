import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corridora.functions import numbers, paths, text
from corridora.functions.columns import column, map_lookup, with_costly
from corridora.functions.delimited import Dialect, decode_utf8
from tests.support import plain_readers
from tests.support.compare import get_executed_plan


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_accepts_only_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "12": 12,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "3.": 3,
        "12e1": 120,
        "076": 76,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        "",
        " ",
        "..",
        "-",
        "1 234",
        "1,234",
        "12d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "1e999",
    ]
    invalid_cases = dict.fromkeys(
        [*invalid_inputs, "9" * 400, "12\n", "\t12", "١٢", None]
    )
    check(spark, numbers.parse_decimal("x"), valid_cases | invalid_cases)


@given(st.lists(st.text("0123456789+-.eE d", max_size=6), min_size=200, max_size=200))
def test_parse_decimal_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, numbers.parse_decimal("x"), texts) == list(
        map(plain_readers.number, texts)
    )


def test_blank_cells_are_missing_not_invalid(spark):
    check(
        spark, numbers.is_missing("x"), {None: True, "": True, "  ": True, "\t": False}
    )
    check(
        spark,
        numbers.is_invalid_decimal("x"),
        {None: False, " ": False, "1": False, "NA": True},
    )


def test_strict_cast_rounds_ints_and_casts_missing_columns(spark):
    years = {"2020.0": 2020, "2020.5": 2021, "-0.5": -1, None: None}
    check(spark, numbers.strict_cast("x", "int"), years)
    assert (
        spark.range(1).select(numbers.strict_cast(None, "double")).dtypes[0][1]
        == "double"
    )


@pytest.mark.parametrize(
    "value, data_type", [("2020/21", "int"), ("3e9", "int"), ("NaN", "double")]
)
def test_strict_cast_fails_even_without_ansi_mode(spark, configure, value, data_type):
    configure("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match=f"Cannot read '{value}'"):
        evaluate_expression(spark, numbers.strict_cast("x", data_type), [value])


def test_ratio_and_difference_are_null_for_zero_or_null_total(spark):
    check(
        spark,
        numbers.safe_ratio(F.lit(1.0), "x"),
        {4.0: 0.25, 0.0: None, None: None},
        "double",
    )
    difference = numbers.guarded_difference(F.lit(3.0), F.lit(1.0), "x")
    check(spark, difference, {-4.0: 2.0, 0.0: None, None: None}, "double")


def test_strip_text_trims_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t a  b\u00a0\u2003\n": "a  b", "  ": "", "a\n\nb": "a\n\nb", None: None}
    check(spark, text.strip_text("x"), cases)


def test_contains_ci_treats_wildcards_as_literals(spark):
    check(
        spark, text.contains_ci("x", "A_%"), {"ba_%c": True, "abc": False, None: None}
    )


def test_label_functions(spark):
    check(spark, text.fill_null_label("x"), {None: "unknown", "": "", "B": "B"})
    check(spark, text.indicator("x", "high"), {"high": 1, "High": 0, None: 0})
    check(spark, map_lookup("x", {"a": 1}), {"a": 1, "b": None, None: None})
    groups = {"TERTIARY": "high education", "Primary ": "unknown", None: "unknown"}
    check(spark, text.education_group("x"), groups)
    years = {"2005-06": 2005, "wave_20245": 2024, "201 2015": 2015, "undated": None}
    check(spark, text.extract_period_year("x"), years)


def test_path_functions(spark):
    check(spark, paths.parent_name("x"), {"a/2015+rev/b.csv": "2015+rev", "b.csv": ""})
    check(spark, paths.file_name("x"), {"a/b c.csv": "b c.csv", "b.csv": "b.csv"})
    file_names = evaluate_expression(
        spark, paths.build_copy_file_name("x"), ["a/x.zip", "b/x.zip", "../../x y.csv"]
    )
    assert len(set(file_names)) == 3 and not any("/" in name for name in file_names)


def test_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(column("a.b`c")).first()[0] == 0


def test_expensive_expressions_are_not_inlined_into_filters(spark):
    hashed_df = with_costly(spark.range(3), digest=F.sha1(F.col("id").cast("string")))
    assert get_executed_plan(hashed_df.where("digest > 'a'")).count("sha1(") == 1


def test_decode_utf8_strips_bom_and_returns_null_for_invalid_bytes(spark):
    # The invalid byte is synthetic.
    check(
        spark,
        decode_utf8("x"),
        {b"\xef\xbb\xbfa\xc3\xa9": "aé", b"\xff": None, b"": ""},
        "binary",
    )


@pytest.mark.parametrize(
    "dialect", [Dialect(",", True), Dialect(";"), Dialect("\t")], ids=repr
)
@given(st.lists(st.text('a ,;\t""\r\n\n', max_size=14), min_size=200, max_size=200))
def test_dialect_matches_reference_parser(spark, dialect, texts):
    records = dialect.records("x")
    last_record = F.try_element_at(records, F.lit(-1))
    has_open_quote = F.coalesce(dialect.has_open_quote(last_record), F.lit(False))
    results = evaluate_expression(
        spark,
        F.struct(records, F.transform(records, dialect.cells), has_open_quote),
        texts,
    )
    for csv_text, (raw_records, cells, is_unterminated) in zip(texts, results):
        expected = plain_readers.split_csv_records(
            csv_text, dialect.delimiter, dialect.skip_leading_spaces
        )
        assert (list(zip(raw_records, cells)), is_unterminated) == expected


def test_dialect_handles_large_cells_and_records(spark):
    dialect, cell = Dialect(), 'a"\n,' * 200_000
    csv_text = '"' + cell.replace('"', '""') + '"' + ",x" * 100_000
    (cells,) = evaluate_expression(
        spark, dialect.cells(dialect.records("x")[0]), [csv_text]
    )
    assert cells == [cell] + ["x"] * 100_000
