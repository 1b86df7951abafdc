"""Place hierarchies of arbitrary depth, such as districts within countries within regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.functions.numbers import coalesce_zero, sum_if
from corridora.operators.corridors import sum_by_corridor_year
from corridora.operators.joins import join_lookup, semi_join
from corridora.schemas import FIGURE_KEY
from corridora.session import checkpoint


def get_place_parents(locations: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the edges of the hierarchy as ``place`` and ``parent`` pairs.

    For a code in both tables, ``locations`` takes precedence, even if its parent is null.
    """
    columns = ["location_code", "parent_code"]
    unmatched_districts = districts.select(*columns).join(
        locations, "location_code", "left_anti"
    )
    edges = (
        locations.select(*columns).union(unmatched_districts).toDF("place", "parent")
    )
    return edges.where(F.col("place") != F.col("parent"))


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Compute the transitive closure as ``place`` and ``ancestor`` pairs, excluding self-pairs.

    Each iteration doubles the distance covered, so depth ``d`` takes about ``log2(d)`` iterations.
    Traversal stops at a root or on a cycle.
    """
    closure = parents.select(
        "place", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    max_distance = 1
    while not (frontier := closure.where(F.col("distance") == max_distance)).isEmpty():
        next_hops = closure.toDF("via", "ancestor", "distance")
        extended_paths = (
            frontier.select("place", F.col("ancestor").alias("via"))
            .join(next_hops, "via")
            .where(F.col("place") != F.col("ancestor"))
            .select("place", "ancestor", F.col("distance") + max_distance)
        )
        pairs = closure.union(extended_paths).groupBy("place", "ancestor")
        closure = checkpoint(pairs.agg(F.min("distance").alias("distance")))
        max_distance *= 2
    return closure.select("place", "ancestor")


def roll_up(stock: DataFrame, parents: DataFrame) -> DataFrame:
    """Roll up the totals of leaf destinations to all of their ancestors.

    Totals published for non-leaf places are ignored to avoid double counting.
    """
    non_leaves = parents.select(F.col("parent").alias("place")).distinct()
    leaf_ancestors = find_ancestors(parents).join(non_leaves, "place", "left_anti")
    return (
        _join_on_destination(sum_by_corridor_year(stock), leaf_ancestors)
        .groupBy(F.col("ancestor").alias("location_code"), "origin_code", "year")
        .agg(F.sum("total").alias("total"), F.count("*").alias("leaf_count"))
    )


def net_outflow(stock: DataFrame, parents: DataFrame) -> DataFrame:
    """Sum each origin's emigrants per year, with and without double counting.

    A destination is covered, and excluded from ``net_total``, if one of its ancestors also has a
    total for the same origin and year.
    """
    # This no-op filter prevents pruning of the total column, so all branches can share one scan.
    totals = sum_by_corridor_year(stock).where(F.col("total").isNotNull())
    join_keys = ["origin_code", "ancestor", "year"]
    keys_df = totals.select(*FIGURE_KEY)
    with_ancestors = _join_on_destination(keys_df, find_ancestors(parents))
    covered_df = semi_join(with_ancestors, keys_df.toDF(*join_keys), join_keys)
    covered_keys = (
        covered_df.select(*FIGURE_KEY).distinct().withColumn("covered", F.lit(True))
    )
    flagged_df = totals.join(covered_keys, list(FIGURE_KEY), "left").fillna(
        {"covered": False}
    )
    return flagged_df.groupBy("origin_code", "year").agg(
        F.sum("total").alias("plain_total"),
        coalesce_zero(sum_if(~F.col("covered"), "total")).alias("net_total"),
        F.count_if("covered").alias("covered_destinations"),
    )


def reconcile_parents(
    stock: DataFrame, parents: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare each parent's published total with the sum of its direct children."""
    null_double = F.lit(None).cast("double")
    contributions = F.array(
        build_struct(
            destination_code="destination_code", own="total", member=null_double
        ),
        build_struct(destination_code="parent", own=null_double, member="total"),
    )
    comparison = (
        _join_on_destination(sum_by_corridor_year(stock), parents, "left")
        .select("origin_code", "year", F.inline(contributions))
        .where(F.col("destination_code").isNotNull())
        .groupBy(*FIGURE_KEY)
        .agg(
            F.sum("own").alias("published"),
            F.sum("member").alias("members_total"),
            F.count("member").alias("member_count"),
        )
        .withColumn("difference", F.col("published") - F.col("members_total"))
    )
    difference = F.col("difference")
    status = (
        F.when(difference > tolerance, "unallocated")
        .when(difference < -tolerance, "exceeded")
        .otherwise("match")
    )
    return comparison.where(difference.isNotNull()).withColumn("status", status)


def _join_on_destination(
    df: DataFrame, places: DataFrame, how: str = "inner"
) -> DataFrame:
    join_key = "destination_code"
    return join_lookup(df, places.withColumnRenamed("place", join_key), [join_key], how)
