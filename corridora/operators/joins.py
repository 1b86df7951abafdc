"""Skew-tolerant, null-safe joins.

Adaptive query execution splits a hot key across tasks, but only if both sides of the join come
directly from a shuffle. A side that was just aggregated by the join key needs no new shuffle, so
the hot key ends up in a single task. Null-safe keys are hashed differently from grouping keys,
which forces a cheap reshuffle of that side and enables the skew join optimization.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import column, make_unique_name

MAX_BROADCAST_BYTES = 16 << 20
KEY_BUCKETS = 1 << 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, appending its non-key columns."""
    used_names = [*df.columns, *lookup_df.columns]
    aliases = {
        key: make_unique_name(f"other_key_{index}", used_names)
        for index, key in enumerate(keys)
    }
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Left-join a materialized lookup that few rows match. Key types must match on both sides.

    Keys are hashed into ``num_buckets`` buckets, and only rows sharing a bucket with a lookup row
    are shuffled. Only bucket IDs are broadcast, so the broadcast is bounded for any lookup size.
    The benefit diminishes as the lookup row count approaches ``num_buckets``.
    """
    bucket = F.pmod(F.xxhash64(*map(column, keys)), num_buckets)
    bucket_col = make_unique_name("bucket", df.columns)
    lookup_buckets = F.broadcast(lookup_df.select(bucket.alias(bucket_col)).distinct())
    candidates = df.join(lookup_buckets, bucket == column(bucket_col), "left_semi")
    unmatched_df = df.join(lookup_buckets, bucket == column(bucket_col), "left_anti")
    return join_lookup(candidates, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in ``other``."""
    return join_lookup(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys do not occur in ``other``."""
    return join_lookup(df, other.select(*keys), keys, "left_anti")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its JSON size is at most ``max_bytes``.

    Spark estimates the size of an aggregate from its input. With only that estimate, it shuffles
    the large side of a join before detecting that a broadcast would have been enough.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df
