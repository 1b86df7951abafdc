"""Outflow random forest that predicts total migrants from education group and sex ratios."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.ml.features import (
    CODE,
    LABEL,
    RATIOS,
    build_alphabetical_codes,
    apply_codes,
)
from corridora.ml.splits import SEED
from corridora.operators.reshape import drop_null_rows
from corridora.session import cached, compute_task_count

# Each task sends a histogram per active node, so partitions should be neither too small nor large.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 1_000_000


class EmptyTrainingSetError(ValueError):
    """Raised when too few rows have a label and both ratios."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The depth limit bounds model size regardless of data size."""

    trees: int = 50
    max_depth: int = 8
    min_leaf_rows: int = 1
    seed: int = SEED
    bins: int = 32

    def regressor(self, num_groups: int = 0) -> RandomForestRegressor:
        """Build an estimator using bootstrap samples, squared error and all features per split.

        ``maxBins`` is raised to ``num_groups`` if needed, so that each group has its own bin.
        """
        return RandomForestRegressor(
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=max(self.bins, num_groups),
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            # Cache each row's node IDs to avoid sending the partial trees with every task.
            cacheNodeIds=True,
            seed=self.seed,
        )


@dataclass(frozen=True)
class OutflowForest:
    """A fitted forest with its training-time group codes, which keep the encoding consistent."""

    codes: DataFrame
    trees: RandomForestRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction``, null if either ratio is null. Supports streaming."""
        has_ratios = F.col(RATIOS[0]).isNotNull() & F.col(RATIOS[1]).isNotNull()
        scored_df = self.trees.transform(assemble_features(df, self.codes))
        prediction = F.when(has_ratios, F.col("prediction"))
        return scored_df.select(*df.columns, prediction.alias("prediction"))

    def save(self, path: str) -> None:
        """Save the group codes and fitted forest to a new directory."""
        self.codes.write.parquet(f"{path}/codes")
        self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        trees = RandomForestRegressionModel.read().session(spark).load(f"{path}/trees")
        return cls(spark.read.parquet(f"{path}/codes"), trees)


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    codes: DataFrame | None = None,
) -> OutflowForest:
    """Fit a forest on rows with a label and both ratios. Null groups form a separate category.

    ``codes`` defaults to the alphabetical codes of the groups in ``df``.
    """
    codes = build_alphabetical_codes(df) if codes is None else codes
    with examples(df, codes) as train_df:
        return OutflowForest(
            codes, settings.regressor(count_groups(codes)).fit(train_df)
        )


def count_groups(codes: DataFrame) -> int:
    """Return the number of encoded groups, plus one for null."""
    return codes.count() + 1


@contextmanager
def examples(
    df: DataFrame, codes: DataFrame, carry: Sequence[str] = (), fits_at_once: int = 1
) -> Iterator[DataFrame]:
    """Cache the ``features``, label and ``carry`` columns of complete rows, evenly partitioned.

    Bootstrap weights depend on a row's position in its partition. Hash partitioning and sorting by
    all columns, including IDs, makes that position deterministic regardless of input partitioning,
    even when a partition is recomputed after executor loss.
    """
    complete_df = drop_null_rows(df, [LABEL, *RATIOS])
    num_rows = complete_df.count()
    if not num_rows:
        raise EmptyTrainingSetError("No row has a label and both ratios to train on")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = compute_task_count(
        num_rows, parallelism / fits_at_once, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    # Spark rejects more categories than rows, and a fold may contain only half of the rows. For
    # such small inputs, treat the codes as continuous; each still gets its own bin.
    num_groups = count_groups(codes)
    num_categories = num_groups if 2 * num_groups <= num_rows else None
    partitioned_df = assemble_features(complete_df, codes, num_categories).repartition(
        num_partitions, *df.columns
    )
    sorted_df = partitioned_df.sortWithinPartitions(*df.columns)
    with cached(sorted_df.select("features", LABEL, *carry)) as cached_df:
        yield cached_df


def assemble_features(
    df: DataFrame, codes: DataFrame, num_categories: int | None = None
) -> DataFrame:
    """Add the ``features`` vector: the group code (shifted so that null is 0) and both ratios.

    If ``num_categories`` is given, the code is marked as categorical, so trees can split on any
    subset of groups rather than a range.
    """
    metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
        if num_categories
        else {}
    )
    encoded_df = apply_codes(df, codes).withColumn(
        CODE, (F.col(CODE) + 1).cast("double")
    )
    input_cols = [CODE, *RATIOS]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(encoded_df.withMetadata(CODE, metadata))
