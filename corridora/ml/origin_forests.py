"""Per-origin random forests for outflow prediction, trained together with Spark aggregations.

Features are binned, and bootstrap-weighted rows are aggregated per bin combination into sufficient
statistics for squared error. Each level of all trees then takes one histogram aggregation and one
join to assign child nodes, so no task has to hold an entire origin or tree.
"""

import math
from dataclasses import dataclass, fields
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.ml.features import CODE, GROUP, LABEL, RATIOS
from corridora.ml.forest import ForestSettings
from corridora.operators.joins import join_lookup
from corridora.operators.reshape import drop_null_rows, union_by_name
from corridora.session import checkpoint

_NODE_KEYS = ["origin", "tree", "node"]
_LABEL_BITS = 30


@dataclass(frozen=True)
class OriginForests:
    """Forests stored as three tables: group ``codes``, ``origins`` with bin edges, and ``nodes``.

    The root of a tree is node 1. Node ``n`` routes bins up to its ``threshold`` to node ``2 n`` and
    the rest to ``2 n + 1``. Leaf nodes have a null ``feature``.
    """

    codes: DataFrame
    origins: DataFrame
    nodes: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``train_rows`` and ``prediction`` to the rows that have both ratios and a forest.

        Groups not seen in training for an origin fall back to its most frequent group.
        """
        binned_df = _bin_features(drop_null_rows(df, RATIOS), self.codes, self.origins)
        node_entries = F.collect_list(
            F.struct("node", F.struct("feature", "threshold", "value"))
        )
        trees = self.nodes.groupBy("origin", "tree").agg(
            F.map_from_entries(F.sort_array(node_entries)).alias("nodes"),
            F.max("depth").alias("depth"),
        )

        def descend(node_id: Column, _: Column) -> Column:
            node = F.col("nodes")[node_id]
            return F.coalesce(
                _child_node_id(node_id, node["feature"], node["threshold"]), node_id
            )

        leaf_id = F.aggregate(
            F.array_repeat(F.lit(0), "depth"), F.lit(1).cast("bigint"), descend
        )
        tree_inputs = join_lookup(
            binned_df.select("origin", "bins").distinct(), trees, ["origin"]
        )
        means = tree_inputs.groupBy("origin", "bins").agg(
            F.avg(F.col("nodes")[leaf_id]["value"]).alias("mean")
        )
        prediction = F.least(
            F.greatest(F.col("mean") * F.col("unit"), "lowest"), "highest"
        )
        scored_df = join_lookup(binned_df, means, ["origin", "bins"])
        return scored_df.select(
            *df.columns, "train_rows", prediction.alias("prediction")
        )

    def save(self, path: str) -> None:
        """Write the three model tables to a new directory as Parquet."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{path}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )


def fit_origin_forests(
    df: DataFrame,
    key: str = "cohort_id",
    min_rows: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> OriginForests:
    """Fit a separate forest on the complete rows of each origin that has at least ``min_rows``.

    Groups are ordinal-encoded within each origin, ordered by mean label.
    """
    train_df = drop_null_rows(df, ["origin", LABEL, *RATIOS])
    # Quantize labels to whole units so that sums, and therefore ties, do not depend on row order.
    unit = F.pow(
        2, F.coalesce(F.ceil(F.log2(F.max(F.abs(LABEL)))), F.lit(0)) - _LABEL_BITS
    )
    scaled_label = F.rint(F.col(LABEL) / F.col("unit"))
    quantiles = [edge / settings.bins for edge in range(1, settings.bins)]
    origins = train_df.groupBy("origin").agg(
        F.count("*").alias("train_rows"),
        F.min(LABEL).alias("lowest"),
        F.max(LABEL).alias("highest"),
        unit.alias("unit"),
        *(
            F.percentile_approx(ratio, quantiles).alias(f"{ratio}_edges")
            for ratio in RATIOS
        ),
    )
    origins = checkpoint(origins.where(F.col("train_rows") >= min_rows))
    groups = join_lookup(train_df, origins, ["origin"]).groupBy("origin", GROUP)
    groups = groups.agg(F.avg(scaled_label).alias("mean"), F.count("*").alias("rows"))
    code = F.row_number().over(Window.partitionBy("origin").orderBy("mean", GROUP))
    codes = checkpoint(groups.select("origin", GROUP, "rows", code.alias(CODE)))
    mode_codes = codes.groupBy("origin").agg(
        F.max(F.struct("rows", CODE))[CODE].alias("commonest")
    )
    codes = codes.drop("rows")
    origins = origins.join(mode_codes, "origin")
    bin_stats = (
        bootstrap(_bin_features(train_df, codes, origins), key, settings)
        .groupBy("origin", "tree", "bins")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * scaled_label).alias("sum"),
        )
    )
    return OriginForests(codes, origins, grow_trees(bin_stats, settings))


def grow_trees(stats: DataFrame, settings: ForestSettings) -> DataFrame:
    """Grow a tree per ``origin`` and ``tree`` from ``weight`` and ``sum`` totals by ``bins``."""
    stats = stats.withColumn("node", F.lit(1).cast("bigint"))
    levels = []
    for depth in range(settings.max_depth):
        stats = checkpoint(stats)
        level = checkpoint(_find_best_splits(stats, settings.min_leaf_rows))
        levels.append(level.withColumn("depth", F.lit(depth)))
        splits = level.where(F.col("feature").isNotNull())
        child_id = _child_node_id(*map(F.col, ("node", "feature", "threshold")))
        stats = (
            join_lookup(stats, splits, _NODE_KEYS)
            .withColumn("node", child_id)
            .select(*stats.columns)
        )
        if splits.isEmpty():
            break
    leaves = stats.groupBy(*_NODE_KEYS).agg(
        (F.sum("sum") / F.sum("weight")).alias("value")
    )
    no_split = dict.fromkeys(("feature", "threshold"), F.lit(None).cast("int"))
    return union_by_name(
        [*levels, leaves.withColumns({**no_split, "depth": F.lit(len(levels))})]
    )


def _find_best_splits(stats: DataFrame, min_leaf_rows: int) -> DataFrame:
    """Return each node's mean label and the split that most reduces its squared error, if any."""
    by_feature = stats.select("*", F.posexplode("bins").alias("feature", "threshold"))
    histograms = by_feature.groupBy(*_NODE_KEYS, "feature", "threshold").agg(
        F.sum("weight").cast("double").alias("weight"), F.sum("sum").alias("sum")
    )
    window = Window.partitionBy(*_NODE_KEYS, "feature").orderBy("threshold")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_stats = histograms.repartition(*_NODE_KEYS).withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(frame)
            for prefix, frame in (("left", cumulative_window), ("all", full_window))
            for name in ("weight", "sum")
        }
    )
    n_left = F.col("left_weight")
    n_right = F.col("all_weight") - F.col("left_weight")
    mean_diff = F.col("left_sum") / n_left - F.try_divide(
        F.col("all_sum") - F.col("left_sum"), n_right
    )
    split = build_struct(
        loss=-mean_diff * mean_diff * n_left * n_right,
        feature="feature",
        threshold="threshold",
    )
    best_split = F.min(
        F.when((F.least(n_left, n_right) >= min_leaf_rows) & (mean_diff != 0), split)
    )
    mean = F.max(F.col("all_sum") / F.col("all_weight"))
    nodes = split_stats.groupBy(*_NODE_KEYS).agg(
        best_split.alias("best"), mean.alias("value")
    )
    return nodes.select(*_NODE_KEYS, "best.feature", "best.threshold", "value")


def _child_node_id(node_id: Column, feature: Column, threshold: Column) -> Column:
    return 2 * node_id + (F.get("bins", feature) > threshold).cast("int")


def _bin_features(df: DataFrame, codes: DataFrame, origins: DataFrame) -> DataFrame:
    def get_bin_index(ratio: str) -> Column:
        return F.size(F.filter(f"{ratio}_edges", lambda edge: edge < F.col(ratio)))

    encoded_df = join_lookup(
        join_lookup(df, codes, ["origin", GROUP], "left"), origins, ["origin"]
    )
    return encoded_df.withColumn(
        "bins", F.array(F.coalesce(CODE, "commonest"), *map(get_bin_index, RATIOS))
    )


def bootstrap(df: DataFrame, key: str, settings: ForestSettings) -> DataFrame:
    """Replicate each row for every ``tree`` that samples it, with the sample count as ``weight``.

    Counts are Poisson(1) and derived from a hash of the row key, so task retries are deterministic.
    """
    poisson_cdf = list(
        accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
    )
    uniform = F.xxhash64(F.lit(settings.seed), "tree", key) / 2.0**64 + 0.5
    return (
        df.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(settings.trees))))
        .withColumn("draw", uniform)
        .where(F.col("draw") >= poisson_cdf[0])
        .withColumn(
            "weight", sum((F.col("draw") >= prob).cast("int") for prob in poisson_cdf)
        )
    )
