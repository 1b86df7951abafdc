"""Map inconsistently named source columns to the stock summary's canonical columns (roles).

Headers are normalised by trimming, lowercasing and replacing ``_`` with a space. Each role resolves
to the first exact match among its candidates, falling back to the first substring match. If several
columns share the matched name, the last one is used.

Matching is implemented as a Spark expression because each source file has its own header. DataFrame
column names are resolved with the same expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column, build_struct
from corridora.functions.numbers import strict_cast
from corridora.functions.text import strip_text
from corridora.operators.reshape import drop_null_rows


@dataclass(frozen=True)
class ColumnRole:
    """A canonical column and its normalised candidate headers, in priority order.

    Substring matches inside the word ``not_inside`` are ignored, e.g. ``male`` in ``female``.
    """

    name: str
    candidates: tuple[str, ...]
    data_type: str = "string"
    required: bool = False
    not_inside: str = ""


# Header aliases that publishers use for each stock column.
STOCK_ROLES = (
    ColumnRole("destination", ("destination", "destination region"), required=True),
    ColumnRole(
        "destination_code", ("location code of destination", "destination code")
    ),
    ColumnRole("origin", ("origin", "origin region"), required=True),
    ColumnRole("origin_code", ("location code of origin", "origin code")),
    ColumnRole("year", ("year", "period", "date"), "int", required=True),
    ColumnRole(
        "total",
        (
            "total",
            "total migrants",
            "total number of migrants",
            "total number of international migrants",
        ),
        "double",
        required=True,
    ),
    ColumnRole("male", ("male",), "double", not_inside="female"),
    ColumnRole("female", ("female",), "double"),
)


def resolve_role_positions(
    header: ColumnLike, roles: Sequence[ColumnRole] = STOCK_ROLES
) -> Column:
    """Map each role name to its 1-based position in the header array, or null if unmatched."""
    rules = F.array(
        *(
            build_struct(
                candidates=F.lit(list(role.candidates)),
                not_inside=F.lit(role.not_inside),
            )
            for role in roles
        )
    )

    def find_positions(names: Column) -> Column:
        return F.transform(
            rules,
            lambda rule: _last_position(names, _best_matching_header(names, rule)),
        )

    # Wrap the names in a one-element array so they are normalised once, not once per use.
    positions = F.transform(
        F.array(F.transform(column(header), _normalise)), find_positions
    )[0]
    return F.map_from_arrays(F.lit([role.name for role in roles]), positions)


def find_missing_roles(
    positions: ColumnLike, roles: Sequence[ColumnRole] = STOCK_ROLES
) -> Column:
    """Return the required roles that :func:`resolve_role_positions` could not match."""
    required = F.lit([role.name for role in roles if role.required])
    return F.filter(
        required, lambda name: F.try_element_at(column(positions), name).isNull()
    )


def select_by_role(
    df: DataFrame, roles: Sequence[ColumnRole] = STOCK_ROLES
) -> DataFrame:
    """Select the column matching each role and rename it to the canonical name.

    An unmatched optional role becomes a typed null; a required one raises ``ValueError``.
    """
    # Spark evaluates constant expressions during planning, so this does not trigger a job.
    positions_df = df.sparkSession.sql("VALUES (1)").select(
        resolve_role_positions(F.lit(df.columns), roles)
    )
    ((positions,),) = positions_df.collect()
    selected = []
    for role in roles:
        if positions[role.name]:
            selected.append(column(f"column_{positions[role.name]}"))
        elif role.required:
            raise ValueError(
                f"No column of {df.columns} holds the required {role.name}"
            )
        else:
            selected.append(strict_cast(None, role.data_type))
    positional_df = df.toDF(
        *(f"column_{position}" for position, _ in enumerate(df.columns, 1))
    )
    return positional_df.select(*selected).toDF(*(role.name for role in roles))


def conform_summary(df: DataFrame) -> DataFrame:
    """Conform a stock table to the summary schema, dropping rows with a null total.

    Rows are not aggregated. A value that cannot be cast to its target type fails the job.
    """
    renamed_df = drop_null_rows(select_by_role(df), ["total"])
    dtypes = dict(renamed_df.dtypes)
    roles_to_cast = [
        role for role in STOCK_ROLES if dtypes[role.name] != role.data_type
    ]
    casts = {
        role.name: strict_cast(role.name, role.data_type) for role in roles_to_cast
    }
    return renamed_df.withColumns(casts)


def _normalise(name: Column) -> Column:
    return F.translate(F.lower(strip_text(name)), "_", " ")


def _best_matching_header(names: Column, rule: Column) -> Column:
    def find_substring_matches(candidate: Column) -> Column:
        def contains_candidate(name: Column) -> Column:
            return F.contains(
                F.replace(name, rule["not_inside"], F.lit("_")), candidate
            )

        return F.filter(names, contains_candidate)

    exact_matches = F.array_intersect(rule["candidates"], names)
    substring_matches = F.flatten(
        F.transform(rule["candidates"], find_substring_matches)
    )
    return F.coalesce(F.get(exact_matches, 0), F.get(substring_matches, 0))


def _last_position(names: Column, name: Column) -> Column:
    return (F.size(names) + 1 - F.array_position(F.reverse(names), name)).cast("int")
