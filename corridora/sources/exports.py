"""Parse stock exports: plain or zipped CSV files with blank preambles and inconsistent headers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, build_struct, with_costly
from corridora.functions.delimited import Dialect, decode_utf8
from corridora.functions.numbers import round_to_int, parse_decimal
from corridora.functions.text import strip_text
from corridora.operators.joins import join_lookup, broadcast_if_small
from corridora.operators.reshape import union_by_name
from corridora.operators.roles import (
    STOCK_ROLES,
    find_missing_roles,
    resolve_role_positions,
)
from corridora.schemas import MEASURES, PLACE_COLUMNS
from corridora.session import checkpoint, new_scratch_path
from corridora.sources.archives import extract, is_archive, unpack_archives
from corridora.sources.files import FileListing, explode_file_records
from corridora.sources.large_csv import SPLIT_THRESHOLD_BYTES, bundle_records
from corridora.storage.files import ExecutorFolder
from corridora.storage.quarantine import build_rejection

# Candidate delimiters to detect in the header line, in tie-breaking order.
DELIMITERS = (",", ";", "\t")

_PARSED_COLUMNS = (
    "path",
    "delimiter",
    "header",
    "records",
    "earlier_records",
    "problem",
)

# Leading lines that contain only commas and whitespace.
_PREAMBLE_PATTERN = r"(?U)\A(?:[,\s&&[^\n]]*+(?:\n|\z))*+"


@dataclass(frozen=True)
class LargeFileOptions:
    """Options for CSV files larger than ``split_above`` bytes. They do not affect the output rows.

    Large files are read in parallel blocks. Zipped ones are first extracted to the shared
    directory, using ``shared_file_system`` if executors need one to access it.
    """

    split_above: int = SPLIT_THRESHOLD_BYTES
    shared_file_system: FileSystem | None = None


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Replace each CSV file's content with its parsed fields, setting ``problem`` on failure.

    The fields are ``preamble_lines``, ``delimiter``, ``header_line``, the stripped ``header``
    names, the ``records`` after the header and the number of ``empty_lines`` skipped between them.
    """
    body, lines = F.col("body"), F.col("lines")
    trimmed_df = (
        files_df.withColumn("text", decode_utf8("content"))
        .withColumn("preamble", F.regexp_extract("text", _PREAMBLE_PATTERN, 0))
        .withColumn("body", F.substr("text", F.length("preamble") + 1))
    )
    problem = F.when(body.isNull(), "unreadable").when(body == "", "no_header")
    with_delimiter_df = with_costly(
        trimmed_df, delimiter=_detect_delimiter(body), problem=problem
    )
    records = F.array_remove(F.slice(lines, 2, F.array_size(lines)), "")
    return (
        with_delimiter_df.withColumn(
            "lines", _dispatch_by_delimiter(lambda dialect: dialect.records(body))
        )
        .withColumns({"header_line": F.get(lines, 0), "records": records})
        .withColumns(
            {
                "header": _parse_header_names(),
                "preamble_lines": F.regexp_count("preamble", F.lit("\n")),
                "empty_lines": F.size(lines) - F.size("records") - 1,
            }
        )
        .drop("content", "text", "preamble", "body", "lines")
    )


def parse_exports(
    files_df: DataFrame, options: LargeFileOptions = LargeFileOptions()
) -> DataFrame:
    """Unpack the archives in a file table and parse all files as in :func:`parse_csv_files`.

    Returns ``path``, ``delimiter``, ``header``, ``records`` and ``problem``. The records of a large
    archive member are batched into additional rows, with ``earlier_records`` as the record offset.
    """
    parsed_df = parse_csv_files(
        unpack_archives(files_df, options.split_above)
    ).withColumns(
        {
            "problem": F.coalesce(F.nullif("status", F.lit("ok")), "problem"),
            "earlier_records": F.lit(None).cast("bigint"),
        }
    )
    extracted_dfs = _extract_and_parse(
        files_df.where(is_archive()), options, above=options.split_above
    )
    return union_by_name([parsed_df.select(*_PARSED_COLUMNS), *extracted_dfs])


def parse_listed_exports(
    listing: FileListing,
    file_filter: Column,
    options: LargeFileOptions = LargeFileOptions(),
) -> DataFrame:
    """Like :func:`parse_exports`, for listed files that match ``file_filter``.

    The filter should depend only on a file's name and first two bytes.
    """
    is_large = F.col("length") > options.split_above
    parsed_dfs = [
        parse_exports(listing.where(~is_large).contents().where(file_filter), options)
    ]
    if not listing.files.where(is_large).isEmpty():
        large_files_df = checkpoint(
            listing.where(is_large).contents(first_bytes=2).where(file_filter)
        )
        parsed_dfs += _parse_in_blocks(
            FileListing(listing.folder, large_files_df.where(~is_archive()))
        )
        parsed_dfs += _extract_and_parse(
            large_files_df.where(is_archive()), options, source=listing.folder
        )
    return union_by_name(parsed_dfs)


def read_export_records(
    files_df: DataFrame, options: LargeFileOptions = LargeFileOptions()
) -> DataFrame:
    """Return each record as ``path``, ``record_no``, ``header`` and ``cells``.

    A file that cannot be parsed produces a single rejection instead.
    """
    records_df = explode_and_split_records(parse_exports(files_df, options))
    return records_df.select(
        "path", "record_no", "header", "cells", build_rejection("problem")
    )


def explode_cells(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per header column: ``position``, ``column_name``, ``value``.

    Empty and missing cells are null, and cells beyond the header are ignored.
    """
    passthrough_cols = [
        name for name in records_df.columns if name not in ("header", "cells")
    ]
    # posexplode_outer stops Spark from inferring a filter that would evaluate each header twice.
    exploded_df = records_df.select(
        "*", F.posexplode_outer("header").alias("index", "column_name")
    )
    return exploded_df.where("index IS NOT NULL").select(
        *passthrough_cols,
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.nullif(F.get("cells", F.col("index")), F.lit("")).alias("value"),
    )


def read_column_values(files_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_cells` to all usable files; files without records yield null values."""
    records_df = explode_and_split_records(parse_exports(files_df), keep_empty=True)
    return explode_cells(records_df.select("path", "header", "cells"))


def map_header_roles(files_df: DataFrame) -> DataFrame:
    """Return the role-to-column mapping and a ``usable`` flag for each file with a header."""
    headers_df = parse_exports(files_df).where("earlier_records IS NULL")
    mapped_df = headers_df.withColumn("roles", resolve_role_positions("header"))
    roles = F.when(F.col("problem").isNull(), F.col("roles"))
    return mapped_df.select("*", F.explode(roles).alias("role", "position")).select(
        "path",
        "role",
        "position",
        F.get("header", F.col("position") - 1).alias("column_name"),
        (F.size(find_missing_roles("roles")) == 0).alias("usable"),
    )


def build_export_summary(
    files_df: DataFrame, options: LargeFileOptions = LargeFileOptions()
) -> DataFrame:
    """Map each file's columns to the stock roles and return typed records that have a total.

    Rejections are produced for files that cannot be parsed or are missing a required role, and for
    records with an unparseable number.
    """
    missing_roles = F.array_join(find_missing_roles("roles"), ",")
    missing_role_error = F.when(
        missing_roles != "", F.concat(F.lit("missing_role:"), missing_roles)
    )
    mapped_df = (
        parse_exports(files_df, options)
        .withColumn("roles", resolve_role_positions("header"))
        .withColumn("problem", F.coalesce("problem", missing_role_error))
    )
    raw_values_df = explode_and_split_records(mapped_df).withColumns(
        {
            role.name: F.nullif(
                F.get("cells", F.col("roles")[role.name] - 1), F.lit("")
            )
            for role in STOCK_ROLES
        }
    )
    numeric_cols = {"year": round_to_int(parse_decimal("year"))} | {
        m: parse_decimal(m) for m in MEASURES
    }
    parse_errors = [
        F.when(
            F.col(name).isNotNull() & F.col(f"read.{name}").isNull(),
            f"unreadable_{name}",
        )
        for name in numeric_cols
    ]
    return (
        raw_values_df.where(F.coalesce("total", "problem").isNotNull())
        .transform(with_costly, read=build_struct(**numeric_cols))
        .select(
            "path",
            *PLACE_COLUMNS,
            "read.*",
            build_rejection(F.coalesce("problem", *parse_errors), record="record"),
        )
    )


def clean_csv_files(files_df: DataFrame) -> DataFrame:
    """Remove the preamble and empty lines from each CSV file's ``content`` and report the counts.

    ``status`` is ``ok``, ``no_header`` or ``unreadable``. Content and counts are null unless it is
    ``ok``.
    """
    lines = F.concat(F.array("header_line"), "records", F.array(F.lit("")))
    output_cols = {
        "preamble_lines": F.col("preamble_lines").cast("bigint"),
        "empty_lines": F.col("empty_lines").cast("bigint"),
        "record_count": F.size("records").cast("bigint"),
        "content": F.array_join(lines, "\r\n"),
    }
    return parse_csv_files(files_df).select(
        "path",
        "modified_at",
        F.coalesce("problem", F.lit("ok")).alias("status"),
        *(
            F.when(F.col("problem").isNull(), value).alias(name)
            for name, value in output_cols.items()
        ),
    )


def explode_and_split_records(
    parsed_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Apply :func:`explode_file_records` and split each record into ``cells``."""
    return with_costly(
        explode_file_records(parsed_df, keep_empty), cells=_split_cells("record")
    )


def _extract_and_parse(
    archives_df: DataFrame,
    options: LargeFileOptions,
    source: ExecutorFolder | None = None,
    above: int = -1,
) -> list[DataFrame]:
    """Extract CSV members to the shared directory and parse them, or return ``[]`` if none."""
    spark = archives_df.sparkSession
    target = ExecutorFolder(spark, new_scratch_path(spark), options.shared_file_system)
    extracted_df = checkpoint(extract(archives_df, target, source, above))
    if extracted_df.isEmpty():
        return []
    rejected_df = extracted_df.where("status <> 'ok'").selectExpr(
        "path", "status AS problem"
    )
    return [
        *_parse_in_blocks(FileListing(target, extracted_df.where("status = 'ok'"))),
        rejected_df,
    ]


def _parse_in_blocks(listing: FileListing) -> list[DataFrame]:
    """Parse plain CSV files in blocks of lines, or return ``[]`` if the listing is empty."""

    def is_header_candidate(text: Column) -> Column:
        return text.rlike(r"(?U)[^,\s]")

    def has_open_quote(text: Column) -> Column:
        return _dispatch_by_delimiter(lambda dialect: dialect.has_open_quote(text))

    if listing.files.isEmpty():
        return []
    lines_df = listing.lines()
    first_line = F.min_by("text", F.struct("block", "line"))
    candidates_by_file = lines_df.where(is_header_candidate(F.col("text"))).groupBy(
        "path"
    )
    delimiters_df = broadcast_if_small(
        checkpoint(
            candidates_by_file.agg(_detect_delimiter(first_line).alias("delimiter"))
        )
    )
    lines_df = join_lookup(lines_df, delimiters_df, ["path"], "left")
    batches_df = bundle_records(
        lines_df, has_open_quote, is_header_candidate, lambda text: text != "", False
    )
    with_delimiter_df = batches_df.withColumn(
        "delimiter", _detect_delimiter(F.col("header_line"))
    )
    return [
        with_delimiter_df.withColumn("header", _parse_header_names()).select(
            *_PARSED_COLUMNS
        )
    ]


def _detect_delimiter(text: Column) -> Column:
    """Return the most frequent delimiter in the first line of ``text``."""
    first_line = F.substring_index(text, "\n", 1)
    counts = F.array(*(F.regexp_count(first_line, F.lit(sep)) for sep in DELIMITERS))
    max_position = F.array_position(counts, F.array_max(counts)).cast("int")
    return F.element_at(F.lit(list(DELIMITERS)), max_position)


def _parse_header_names() -> Column:
    return F.transform(_split_cells("header_line"), strip_text)


def _split_cells(line: ColumnLike) -> Column:
    return _dispatch_by_delimiter(lambda dialect: dialect.cells(line))


def _dispatch_by_delimiter(build_expr: Callable[[Dialect], Column]) -> Column:
    """Select the expression for each row's delimiter, so that all regex patterns stay literals."""
    return F.coalesce(
        *(
            F.when(F.col("delimiter") == sep, build_expr(Dialect(sep)))
            for sep in DELIMITERS
        )
    )
