"""Random forest cross-validation on per-cell aggregates, for inputs with far more rows than cells.

A cell is a combination of a group and one bin per ratio. Trees cannot separate rows within a cell,
so the total weight and label sum are sufficient statistics under squared error. Spark aggregates
them once for all depths and leaf sizes. Each tree is then fitted within a single task, with time
and memory that scale with the number of cells rather than the number of rows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.ml.features import CODE, FEATURES, LABEL, RATIOS, apply_codes
from corridora.ml.forest import ForestSettings, EmptyTrainingSetError
from corridora.ml.origin_forests import bootstrap
from corridora.session import repartition_if_small

_MAX_CELLS = 1 << 17
_MIN_ROWS_PER_CELL = 10
# MLlib samples 10,000 rows for bin edges, and each forest trains on at least half of this sample.
_BIN_EDGE_SAMPLE_ROWS = 20_000


def has_few_cells(num_rows: int, num_groups: int, settings: ForestSettings) -> bool:
    """Return whether there are far fewer cells than rows, and few enough to fit in one task."""
    return math.prod(_grid_shape(num_groups, settings)) <= min(
        _MAX_CELLS, num_rows / _MIN_ROWS_PER_CELL
    )


def compute_held_out_errors(
    folds_df: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[ForestSettings],
    codes: DataFrame,
    num_groups: int,
    num_folds: int,
) -> dict[ForestSettings, float]:
    """Return the sum of squared out-of-fold errors for each candidate."""
    is_finite = F.greatest(*(F.abs(name) for name in (LABEL, *RATIOS))) < math.inf
    valid_df = folds_df.where(
        F.assert_true(is_finite, "Labels and ratios must be finite").isNull()
    )
    row_hash = F.xxhash64(*keys, *FEATURES, LABEL).alias("identity")
    encoded_df = apply_codes(repartition_if_small(valid_df), codes).select(
        row_hash, "fold", CODE, *RATIOS, LABEL
    )
    sample = (
        encoded_df.orderBy("identity")
        .select("fold", *RATIOS)
        .limit(_BIN_EDGE_SAMPLE_ROWS)
        .toPandas()
    )
    if sample["fold"].nunique() < 2:
        raise EmptyTrainingSetError("Cross-validation needs rows in at least two folds")
    batches, errors = {}, {}
    for settings in candidates:
        batches.setdefault((settings.trees, settings.seed, settings.bins), []).append(
            settings
        )
    for batch in batches.values():
        shape = _grid_shape(num_groups, batch[0])
        cells = [
            _cell_index(sample[sample["fold"] != fold], shape)
            for fold in range(num_folds)
        ]
        binned_df = encoded_df.select(
            "*", F.posexplode(F.array(*cells)).alias("held_out", "cell")
        )
        errors.update(zip(batch, _compute_squared_errors(binned_df, batch, shape)))
    return errors


def fit_predict_tree(
    weights: np.ndarray, label_sums: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Fit a tree on a grid of cells, one axis per feature, and return its prediction per cell.

    The first axis is categorical, so a split may select any subset of groups. The rest are ordered.
    """
    shape, weights, label_sums = weights.shape, weights.ravel(), label_sums.ravel()
    features = np.indices(shape).reshape(len(shape), -1)
    nodes = np.zeros(weights.size, int)
    for _ in range(settings.max_depth):
        gains, right_masks = zip(
            *(
                _find_best_splits(
                    nodes, bins, weights, label_sums, settings.min_leaf_rows, axis > 0
                )
                for axis, bins in enumerate(features)
            )
        )
        goes_right = np.choose(np.argmax(gains, axis=0)[nodes], right_masks)
        nodes = np.unique(2 * nodes + goes_right, return_inverse=True)[1]
    return _mean(np.bincount(nodes, label_sums), np.bincount(nodes, weights))[
        nodes
    ].reshape(shape)


def _grid_shape(num_groups: int, settings: ForestSettings) -> tuple[int, ...]:
    return (num_groups, *[max(settings.bins, num_groups)] * len(RATIOS))


def _cell_index(sample: pd.DataFrame, shape: Sequence[int]) -> Column:
    """Return each row's flat cell index, using approximate quantile bins from ``sample``."""
    cell = F.col(CODE) + 1
    for ratio_col, num_bins in zip(RATIOS, shape[1:]):
        values, counts = np.unique(sample[ratio_col].astype(float), return_counts=True)
        edges = (values[:-1] + values[1:]) / 2
        if len(values) > num_bins:
            ends = np.searchsorted(
                counts.cumsum(), np.arange(1, num_bins) * len(sample) / num_bins
            )
            edges = np.unique(edges.take(ends, mode="clip"))
        cell = cell * num_bins + _bin_index(ratio_col, edges.tolist())
    return cell


def _bin_index(ratio_col: str, edges: list[float]) -> Column:
    return F.size(
        F.filter(
            F.lit(edges).cast("array<double>"), lambda edge: edge < F.col(ratio_col)
        )
    )


def _compute_squared_errors(
    binned_df: DataFrame, candidates: Sequence[ForestSettings], shape: Sequence[int]
) -> Sequence[float]:
    """Fit and evaluate forests for candidates that share the same bins and bootstrap samples."""
    is_held_out = F.col("fold") == F.col("held_out")
    settings_by_col = {
        f"prediction_{index}": settings for index, settings in enumerate(candidates)
    }
    schema = ", ".join(
        ["held_out int, cell int", *(f"{name} double" for name in settings_by_col)]
    )
    parallelism = binned_df.sparkSession.sparkContext.defaultParallelism

    def fit_predict(cell_stats: pd.DataFrame) -> pd.DataFrame:
        return _predict_cells(settings_by_col, shape, cell_stats)

    predictions_df = (
        bootstrap(binned_df.where(~is_held_out), "identity", candidates[0])
        .groupBy("held_out", "tree", "cell")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col(LABEL)).alias("sum"),
        )
        .repartition(parallelism, "held_out", "tree")
        .groupBy("held_out", "tree")
        .applyInPandas(fit_predict, schema)
        .groupBy("held_out", "cell")
        .agg(*(F.avg(name).alias(name) for name in settings_by_col))
    )
    held_out_by_cell = binned_df.where(is_held_out).groupBy("held_out", "cell")
    label_stats_df = held_out_by_cell.agg(
        F.count("*").alias("rows"),
        F.avg(LABEL).alias("mean"),
        F.var_pop(LABEL).alias("variance"),
    )
    error_exprs = [
        F.sum(
            F.col("rows") * (F.col("variance") + F.pow(F.col(name) - F.col("mean"), 2))
        )
        for name in settings_by_col
    ]
    return (
        label_stats_df.join(predictions_df, ["held_out", "cell"])
        .agg(*error_exprs)
        .first()
    )


def _predict_cells(
    settings_by_col: dict[str, ForestSettings],
    shape: Sequence[int],
    cell_stats: pd.DataFrame,
) -> pd.DataFrame:
    """Fit one tree per candidate on an aggregated bootstrap sample and predict every cell."""
    size = math.prod(shape)
    grids = [
        np.bincount(cell_stats["cell"], cell_stats[name], size).reshape(shape)
        for name in ("weight", "sum")
    ]
    predictions = {
        name: fit_predict_tree(*grids, settings).ravel()
        for name, settings in settings_by_col.items()
    }
    return pd.DataFrame(
        {
            "held_out": cell_stats["held_out"].iloc[0],
            "cell": np.arange(size),
            **predictions,
        }
    )


def _find_best_splits(
    nodes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
    min_leaf_rows: int,
    is_ordered: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split gain for one feature, and a mask of right-child cells."""
    shape = (nodes.max() + 1, bins.max() + 1)
    bin_weights, bin_sums = (
        np.bincount(nodes * shape[1] + bins, values, math.prod(shape)).reshape(shape)
        for values in (weights, label_sums)
    )
    if not is_ordered:
        order = np.where(bin_weights > 0, _mean(bin_sums, bin_weights), np.inf).argsort(
            axis=1, kind="stable"
        )
        bin_weights, bin_sums = (
            np.take_along_axis(values, order, axis=1)
            for values in (bin_weights, bin_sums)
        )
        bins = order.argsort(axis=1)[nodes, bins]
    left_weight = bin_weights.cumsum(axis=1)
    left_sum = bin_sums.cumsum(axis=1)
    right_weight = left_weight[:, -1:] - left_weight
    right_sum = left_sum[:, -1:] - left_sum
    diff = _mean(left_sum, left_weight) - _mean(right_sum, right_weight)
    gains = np.where(
        np.minimum(left_weight, right_weight) >= min_leaf_rows,
        diff * diff * left_weight * right_weight,
        0,
    )
    best_gains = gains.max(axis=1)
    return best_gains, (best_gains > 0)[nodes] & (bins > gains.argmax(axis=1)[nodes])


def _mean(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sums / np.maximum(weights, 1)
