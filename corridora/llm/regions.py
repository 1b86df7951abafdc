"""Partition a vector space into regions by cosine similarity so that queries avoid a full scan."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, column
from corridora.llm.batches import flatten_list_array, build_list_array
from corridora.llm.neighbour_graph import normalize_rows

MAX_REGIONS = 2_048
SAMPLE_VALUES = 16 << 20
MIN_REGION_SIZE = 32

_SAMPLES_PER_REGION = 128
_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Regions:
    """Unit-length region centroids. Each vector is assigned to the nearest by cosine distance."""

    centres: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    def nearest(self, vector: ColumnLike, k: int) -> Column:
        """Return the ``k`` nearest region ids, nearest first, or ``[0]`` on dimension mismatch."""
        if len(self) == 1:
            return F.array(F.lit(0))
        dim = self.centres.shape[1]

        def find_region_ids(vectors: pa.Array) -> pa.Array:
            values, sizes = flatten_list_array(vectors)
            has_valid_dim = sizes == dim
            region_ids = np.zeros((len(sizes), k), np.int32)
            points = _to_unit_vectors(values[np.repeat(has_valid_dim, sizes)], dim)
            region_ids[has_valid_dim] = _find_nearest_centres(points, self.centres, k)
            return build_list_array(region_ids.ravel(), np.arange(len(sizes) + 1) * k)

        return F.array_distinct(
            F.arrow_udf(find_region_ids, "array<int>")(column(vector))
        )


def fit_regions(
    distinct_df: DataFrame,
    region_size: int,
    max_regions: int = MAX_REGIONS,
    max_sample_values: int = SAMPLE_VALUES,
) -> Regions:
    """Cluster ``vector`` values of the most common dimension into regions of about ``region_size``.

    Fits spherical k-means on a sample of about 128 vectors per region, capped at roughly
    ``max_sample_values`` scalar values. If there are multiple regions, each has at least
    ``MIN_REGION_SIZE`` vectors.
    """
    dim_counts_df = distinct_df.groupBy(F.size("vector").alias("width")).count()
    dim, num_vectors = dim_counts_df.orderBy(F.desc("count"), "width").first() or (1, 0)
    max_regions_for_sample = (
        min(num_vectors, max_sample_values // dim) // _SAMPLES_PER_REGION
    )
    k = min(math.ceil(num_vectors / region_size), max_regions, max_regions_for_sample)
    if k < 2:
        return Regions(np.eye(1, dim, dtype=np.float32))
    hash_bucket = F.pmod(F.xxhash64("vector"), F.lit(num_vectors)).alias("lot")
    hashed_df = distinct_df.where(F.size("vector") == dim).select(hash_bucket, "vector")
    sample_df = hashed_df.where(F.col("lot") < k * _SAMPLES_PER_REGION).orderBy(
        "lot", "vector"
    )
    points = _to_unit_vectors(flatten_list_array(sample_df.toArrow()["vector"])[0], dim)
    centres = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, _find_nearest_centres(points, centres, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    cluster_sizes = np.bincount(
        _find_nearest_centres(points, centres, 1)[:, 0], minlength=k
    )
    return Regions(centres[cluster_sizes >= MIN_REGION_SIZE])


def _to_unit_vectors(values: np.ndarray, dim: int) -> np.ndarray:
    return normalize_rows(values.reshape(-1, dim))[0].astype(np.float32)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    nearest_ids = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        dists = -points[batch] @ centres.T
        order = (
            dists.argmin(axis=1, keepdims=True)
            if k == 1
            else dists.argsort(stable=True)
        )
        nearest_ids[batch] = order[:, :k]
    return nearest_ids
