"""Pieces of DuckDB SQL that the statements beside the queries share."""


def parse_decimal_sql(text: str) -> str:
    """Return SQL that reads ``text`` as a finite decimal number, or as null."""
    grammar = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{grammar}') AND isfinite({value}), {value}, NULL)"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips Unicode white space around ``text``."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


NUMBER = parse_decimal_sql("number")
NUMBER_IS_MISSING = "coalesce(trim(number, ' '), '') = ''"
PERIOD_YEAR = "try_cast(regexp_extract(data_period, '[0-9]{4}') AS INTEGER)"

EDUCATION_GROUP = """
CASE lower(edu_lfs) WHEN 'tertiary' THEN 'high education' WHEN 'secondary' THEN 'medium education'
                    WHEN 'primary' THEN 'low education' ELSE 'unknown' END
"""

HAS_FULL_KEY = (
    "origin_code IS NOT NULL AND destination_code IS NOT NULL AND year IS NOT NULL"
)

STAGED_STOCK = (
    "(SELECT * FROM stock_rows WHERE destination IS NOT NULL AND origin IS NOT NULL)"
)

CORRIDOR_YEAR_TOTALS = f"""(
SELECT origin_code, destination_code, year,
       sum(total) AS total, sum(male) AS male, sum(female) AS female
FROM stock_rows WHERE {HAS_FULL_KEY} AND total IS NOT NULL GROUP BY ALL
)"""

VALID_CENSUS_COUNTS = f"""(
SELECT lower(coub) AS origin, lower(country) AS destination, data_period, {PERIOD_YEAR} AS year,
       {EDUCATION_GROUP} AS education_group, lower(sex) AS sex,
       lower(overqualified) AS overqualified, {NUMBER} AS people
FROM census_records WHERE coub <> '' AND country <> '' AND people IS NOT NULL
)"""
