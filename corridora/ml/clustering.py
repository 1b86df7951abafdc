"""K-means clustering of DataFrame rows."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.ml.splits import SEED
from corridora.session import cached, checkpoint

_MAX_ATTEMPTS = 10


def cluster_rows(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``cluster`` column using Euclidean distance over ``feature_cols``.

    All rows have equal weight. Identical feature vectors are first deduplicated into one weighted
    point, so they add no training cost and cannot be chosen twice as initial centroids.
    """
    checkpointed_df = checkpoint(df)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    with cached(
        assembler.transform(checkpointed_df.groupBy(*feature_cols).count())
    ) as points_df:
        num_clusters = min(num_clusters, points_df.count())
        if num_clusters < 2:
            return checkpointed_df.withColumn("cluster", F.lit(0))
        model = _fit_kmeans_with_retries(points_df, num_clusters, seed)
    return model.transform(assembler.transform(checkpointed_df)).drop("features")


def _fit_kmeans_with_retries(
    points_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster",
            maxIter=100,
            seed=seed + attempt,
        )
        model = kmeans.fit(points_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"The rows could not be told apart into {num_clusters} clusters")
