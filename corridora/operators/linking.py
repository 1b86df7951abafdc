"""Resolve place names, zero-padded codes and alpha codes in source rows to location codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.functions.text import strip_text
from corridora.operators.joins import join_lookup
from corridora.storage.quarantine import build_rejection

SIDES = ("destination", "origin")


def union_places(locations: DataFrame, districts: DataFrame) -> DataFrame:
    """Union the two place tables. For a code in both, ``locations`` takes precedence."""
    unmatched_districts = districts.select("location_code", "name").join(
        locations, "location_code", "left_anti"
    )
    places = locations.select("location_code", "name", "alpha_code")
    return places.unionByName(unmatched_districts, allowMissingColumns=True)


def resolve_places(df: DataFrame, places: DataFrame) -> DataFrame:
    """Count each distinct name and code pair per ``side`` and resolve it to a location code.

    Candidates are matched by code, falling back to name if there are none. Matching ignores case,
    surrounding whitespace, trailing asterisks in names and leading zeros in codes. ``status`` is
    ``by_code`` or ``by_name`` for exactly one candidate, ``ambiguous`` for several and ``unknown``
    for none.
    """
    sides = F.array(
        *(
            build_struct(side=F.lit(side), name=side, code=f"{side}_code")
            for side in SIDES
        )
    )
    variants = df.select(F.inline(sides)).groupBy("side", "name", "code").count()
    match_rules = {
        "by_code": (
            _code_key("code"),
            [_code_key("location_code"), _code_key("alpha_code")],
        ),
        "by_name": (_name_key("name"), [_name_key("name")]),
    }
    for rule, (source_key, place_keys) in match_rules.items():
        keys = F.explode(F.array_distinct(F.array_compact(F.array(*place_keys)))).alias(
            "key"
        )
        match = build_struct(
            count=F.count("*"), code=F.min("location_code"), way=F.lit(rule)
        ).alias(rule)
        candidates = places.select("location_code", keys).groupBy("key").agg(match)
        variants = join_lookup(
            variants.withColumn("key", source_key), candidates, ["key"], "left"
        )
    best_match = F.coalesce(*match_rules)
    is_unique = best_match["count"] == 1
    status = (
        F.when(is_unique, best_match["way"])
        .when(best_match.isNull(), "unknown")
        .otherwise("ambiguous")
    )
    return variants.select(
        "side",
        "name",
        "code",
        F.col("count").alias("row_count"),
        F.coalesce(best_match["count"], F.lit(0)).alias("candidate_count"),
        status.alias("status"),
        F.when(is_unique, best_match["code"]).alias("location_code"),
    )


def link_places(df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Replace both codes with those from :func:`resolve_places`, or mark the row as rejected."""
    linked_df, reasons = df, []
    for side in SIDES:
        code_col = f"{side}_code"
        status_col = f"{side}_status"
        lookup_df = resolved_df.where(F.col("side") == side).select(
            "name", "code", "status", "location_code"
        )
        linked_df = join_lookup(
            linked_df,
            lookup_df.toDF(side, code_col, status_col, "found"),
            [side, code_col],
            "left",
        )
        linked_df = linked_df.withColumn(code_col, F.coalesce("found", code_col)).drop(
            "found"
        )
        is_unresolved = F.col(status_col).isin("ambiguous", "unknown")
        reasons.append(F.when(is_unresolved, F.concat(status_col, F.lit(f"_{side}"))))
    return linked_df.select(*df.columns, build_rejection(F.coalesce(*reasons)))


def _name_key(name_col: str) -> Column:
    return F.nullif(F.rtrim(F.lower(strip_text(name_col)), F.lit("*")), F.lit(""))


def _code_key(code_col: str) -> Column:
    return F.nullif(F.ltrim(F.lower(strip_text(code_col)), F.lit("0")), F.lit(""))
