"""Error metrics, cross-validation and feature importance for the outflow random forest."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import map_lookup, build_struct
from corridora.ml.cell_forests import has_few_cells, compute_held_out_errors
from corridora.ml.features import FEATURES, GROUP, LABEL, RATIOS
from corridora.ml.forest import (
    ForestSettings,
    EmptyTrainingSetError,
    OutflowForest,
    examples,
    count_groups,
)
from corridora.ml.splits import assign_folds
from corridora.operators.ordering import preview
from corridora.operators.reshape import drop_null_rows
from corridora.session import run_concurrently

_MAX_CONCURRENT_FITS = 8


def split_at_latest_year(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete rows into a training set (earlier years) and a test set (the latest year)."""
    complete_df = drop_null_rows(df, ["year", LABEL, *RATIOS])
    max_year = F.lit(complete_df.agg(F.max("year")).first()[0])
    return complete_df.where(F.col("year") < max_year), complete_df.where(
        F.col("year") == max_year
    )


def error_report(predictions_df: DataFrame) -> DataFrame:
    """Compute per-group error metrics for ``prediction`` and a constant ``baseline``."""
    error = F.col("prediction") - F.col(LABEL)
    return predictions_df.groupBy(GROUP).agg(
        F.count("*").alias("test_rows"),
        _rmse("baseline").alias("baseline_rmse"),
        _rmse("prediction").alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[ForestSettings],
    codes: DataFrame,
    num_folds: int = 3,
) -> dict[ForestSettings, float]:
    """Return each candidate's out-of-fold RMSE over all complete rows.

    When many rows share a group and bins, forests are trained on per-cell aggregates. Otherwise
    aggregation saves nothing, so they are trained on individual rows. Both paths fit the same
    kind of forest, but draw different bootstrap samples.
    """
    complete_df = drop_null_rows(df, [LABEL, *RATIOS])
    folds_df = assign_folds(complete_df, keys, num_folds)
    num_rows = complete_df.count()
    num_groups = count_groups(codes)
    if num_rows < 2:
        raise EmptyTrainingSetError("Cross-validation needs at least two complete rows")
    if all(has_few_cells(num_rows, num_groups, settings) for settings in candidates):
        errors = compute_held_out_errors(
            folds_df, keys, candidates, codes, num_groups, num_folds
        )
    else:
        errors = _cross_validate_on_rows(
            folds_df, candidates, codes, num_groups, num_folds
        )
    return {settings: math.sqrt(errors[settings] / num_rows) for settings in candidates}


def feature_importance(model: OutflowForest, df: DataFrame) -> DataFrame:
    """Compute impurity-based and ablation-based importance for each feature.

    ``importance`` is the feature's share of the variance reduction across all splits.
    ``rmse_increase`` is the increase in RMSE on ``df`` when the feature is replaced with a
    constant: the mode for the group, or the mean for a ratio.
    """
    rows = drop_null_rows(df, [LABEL, *RATIOS])
    mode_row = preview(rows.groupBy(GROUP).count(), ["-count", GROUP], 1).first()
    means = rows.agg(*map(F.avg, RATIOS)).first()
    fill_values = dict(zip(FEATURES, [mode_row and mode_row[GROUP], *means]))
    ablations = [
        build_struct(
            feature=F.lit(ablated),
            **{
                name: F.lit(fill_values[name]) if name == ablated else name
                for name in FEATURES
            },
        )
        for ablated in FEATURES
    ]
    baseline_df = model.predict(rows).withColumnRenamed("prediction", "unchanged")
    scored_df = model.predict(
        baseline_df.select(LABEL, "unchanged", F.inline(F.array(*ablations)))
    )
    importances = dict(zip(FEATURES, model.trees.featureImportances.toArray().tolist()))
    return scored_df.groupBy("feature").agg(
        map_lookup("feature", importances).alias("importance"),
        (_rmse("prediction") - _rmse("unchanged")).alias("rmse_increase"),
    )


def _cross_validate_on_rows(
    folds_df: DataFrame,
    candidates: Sequence[ForestSettings],
    codes: DataFrame,
    groups: int,
    num_folds: int,
) -> dict[ForestSettings, float]:
    """Sum each candidate's squared errors, fitting forests concurrently on cached folds."""
    # Schedule the deepest forests first because they take longest to train.
    trials = sorted(
        product(candidates, range(num_folds)), key=lambda trial: -trial[0].max_depth
    )
    with examples(folds_df, codes, ["fold"], _MAX_CONCURRENT_FITS) as rows:
        rows.count()
        fit_jobs = [partial(_held_out_error, rows, groups, *trial) for trial in trials]
        errors = dict(
            zip(
                trials,
                run_concurrently(folds_df.sparkSession, fit_jobs, _MAX_CONCURRENT_FITS),
            )
        )
    return {
        candidate: sum(errors[candidate, fold] for fold in range(num_folds))
        for candidate in candidates
    }


def _held_out_error(
    rows: DataFrame, groups: int, settings: ForestSettings, fold: int
) -> float:
    model = settings.regressor(groups).fit(rows.where(F.col("fold") != fold))
    scored_df = model.transform(rows.where(F.col("fold") == fold))
    return scored_df.agg(F.sum(_squared_error("prediction"))).first()[0] or 0.0


def _squared_error(prediction_col: str) -> Column:
    return F.pow(F.col(prediction_col) - F.col(LABEL), 2)


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg(_squared_error(prediction_col)))
