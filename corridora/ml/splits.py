"""Exact-size random splits that depend only on the row keys and a seed.

Rows are ranked by key hash, so results are independent of row order, partitioning and retries. Cut
points are found from histograms of the hash, which avoids sorting or shuffling the rows. Rows with
equal keys are assigned to the same split, so sizes are exact when the keys are unique.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42

_BITS_PER_PASS = 12


def split_train_test(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_size`` of the rows, rounded up, otherwise ``train``."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    split_index = _split_index(df, keys, [Fraction(str(test_size))], seed)
    return df.withColumn("split", F.when(split_index == 0, "test").otherwise("train"))


def assign_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("At least two folds are needed")
    quantiles = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    return df.withColumn("fold", _split_index(df, keys, quantiles, seed))


def _split_index(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[Fraction], seed: int
) -> Column:
    """Return each row's split index: the number of quantile cut points below its key hash."""
    # xxhash64 skips nulls, so include a null flag for each key in the hash.
    null_flags = [F.col(key).isNull() for key in keys]
    key_hash = F.xxhash64(F.lit(seed), *null_flags, *keys)
    hashes = df.select(key_hash.alias("ticket"))
    shift = 64 - _BITS_PER_PASS
    histogram = _build_histogram(hashes, shift)
    row_count = sum(count for _, _, count in histogram)
    ranks = [math.ceil(quantile * row_count) for quantile in quantiles if row_count]
    cut_points = [_find_hash_at_rank(hashes, histogram, rank, shift) for rank in ranks]
    return sum(
        ((key_hash > cut_point).cast("int") for cut_point in cut_points), F.lit(0)
    )


def _find_hash_at_rank(
    hashes: DataFrame, histogram: list, rank: int, shift: int
) -> int:
    """Return the ``rank``-th smallest hash by recursively refining the bucket that contains it."""
    for min_hash, max_hash, count in histogram:
        if rank <= count:
            break
        rank -= count
    if rank == 1 or min_hash == max_hash:
        return min_hash
    if rank == count:
        return max_hash
    bucket_hashes = hashes.where(F.col("ticket").between(min_hash, max_hash))
    shift = max(0, shift - _BITS_PER_PASS)
    return _find_hash_at_rank(
        bucket_hashes, _build_histogram(bucket_hashes, shift), rank, shift
    )


def _build_histogram(hashes: DataFrame, shift: int) -> list:
    """Return sorted (min hash, max hash, count) rows for at most 4,096 buckets."""
    buckets = hashes.groupBy(F.shiftright("ticket", shift).alias("bucket"))
    bucket_stats = buckets.agg(F.min("ticket"), F.max("ticket"), F.count("*"))
    return sorted(bucket_stats.drop("bucket").collect())
