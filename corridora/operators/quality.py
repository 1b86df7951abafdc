"""Row-level validation rules and model-level data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.functions.numbers import coalesce_zero, parse_decimal, sum_if
from corridora.functions.text import extract_period_year
from corridora.operators.joins import join_lookup, join_sparse_lookup
from corridora.operators.reshape import drop_null_rows
from corridora.schemas import FIGURE_KEY, MEASURES
from corridora.session import checkpoint
from corridora.storage.quarantine import build_rejection


def validate_stock(stock: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Flag invalid and conflicting stock rows with a rejection that lists every violated rule.

    Conflicts are detected by aggregation and only conflicting keys are joined back, so a skewed key
    never has to fit in one window partition. Those keys are checkpointed eagerly, so rows that
    cannot be in conflict can skip the join's shuffle.
    """
    conflicts = checkpoint(
        drop_null_rows(stock, [*FIGURE_KEY, "total"])
        .groupBy(*FIGURE_KEY)
        .agg((F.min("total") < F.max("total")).alias("in_conflict"))
        .where("in_conflict")
    )
    rules = {
        "missing_key": ~has_full_key(),
        "missing_total": F.col("total").isNull(),
        "negative": F.least(*MEASURES) < 0,
        "sex_mismatch": F.abs(F.col("male") + F.col("female") - F.col("total"))
        > tolerance,
        "conflict": F.col("in_conflict") & F.col("total").isNotNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in rules.items())
    )
    return (
        join_sparse_lookup(stock, conflicts, FIGURE_KEY)
        .withColumn("reasons", F.nullif(reasons, F.lit("")))
        .select(*stock.columns, build_rejection("reasons"))
    )


def has_full_key() -> Column:
    """Build a predicate that is true when both location codes and the year are non-null."""
    has_origin, has_destination, has_year = (
        F.col(name).isNotNull() for name in FIGURE_KEY
    )
    return has_origin & has_destination & has_year


def check_stock(staged: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Run the data quality checks on staged stock in one pass.

    Referential integrity is checked only if ``locations``, a ``location_code`` lookup, is given.
    """
    key_counts = staged.groupBy(*FIGURE_KEY).agg(F.count("*").alias("rows"))
    checks = {
        "stock_year_present": F.col("year").isNull(),
        "stock_key_unique": has_full_key() & (F.col("rows") > 1),
    }
    if locations is not None:
        codes = locations.select("location_code", F.lit(True)).distinct()
        for endpoint in ("destination", "origin"):
            code_col = f"{endpoint}_code"
            known_col = f"stock_{endpoint}_known"
            key_counts = join_lookup(
                key_counts, codes.toDF(code_col, known_col), [code_col], "left"
            )
            checks[known_col] = F.col(code_col).isNotNull() & F.col(known_col).isNull()
    return count_failures(key_counts, checks, F.col("rows"))


def check_census(staged: DataFrame) -> DataFrame:
    """Run the data quality checks on the staged census in one pass."""
    checks = {
        "census_number_readable": parse_decimal("total_migrants").isNull(),
        "census_period_dated": extract_period_year("data_period").isNull(),
    }
    return count_failures(staged, checks, F.lit(1))


def count_failures(
    df: DataFrame, checks: Mapping[str, Column], row_weight: Column
) -> DataFrame:
    """Count the rows matching each named failure condition, weighted by ``row_weight``."""
    results = [
        build_struct(
            test=F.lit(name),
            rows_checked=coalesce_zero(F.sum(row_weight)),
            rows_failed=coalesce_zero(sum_if(failure_condition, row_weight)),
        )
        for name, failure_condition in checks.items()
    ]
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("rows_failed") == 0)
