"""Train, evaluate, tune and save the outflow models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.jobs import names
from corridora.ml.evaluation import cross_validate, error_report, split_at_latest_year
from corridora.ml.features import LABEL, RATIOS, build_alphabetical_codes
from corridora.ml.forest import ForestSettings, OutflowForest, fit_forest
from corridora.ml.origin_forests import OriginForests, fit_origin_forests
from corridora.ml.splits import split_train_test
from corridora.operators.reshape import drop_null_rows
from corridora.storage.warehouse import Warehouse

TUNING_GRID = tuple(
    ForestSettings(max_depth=depth, min_leaf_rows=leaf_size)
    for depth in (4, 8, 12)
    for leaf_size in (1, 20)
)


def persist_model(model: OutflowForest, warehouse: Warehouse) -> OutflowForest:
    """Overwrite the saved model and return it reloaded from storage."""
    with warehouse.publishing(names.OUTFLOW_FOREST) as model_dir:
        model.save(model_dir)
    return load_model(warehouse)


def load_model(warehouse: Warehouse) -> OutflowForest:
    """Load the saved model, raising ``FileNotFoundError`` if none has been trained yet."""
    return OutflowForest.load(
        warehouse.spark, warehouse.published(names.OUTFLOW_FOREST)
    )


def hold_out(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop unlabelled rows and set ``split`` to ``test`` for 20% of the remaining rows."""
    return split_train_test(drop_null_rows(examples, [LABEL]), keys)


def train(
    split_df: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
) -> OutflowForest:
    """Fit the model on the training split from :func:`hold_out`, then save and reload it."""
    train_df = split_df.where(F.col("split") == "train")
    return persist_model(
        fit_forest(train_df, settings, build_alphabetical_codes(split_df)), warehouse
    )


def backtest(
    cohorts: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on earlier years, store predictions for the latest year, and return error metrics."""
    train_df, test_df = split_at_latest_year(cohorts)
    label_mean = train_df.agg(F.avg(LABEL)).first()[0]
    test_df = test_df.withColumn("baseline", F.lit(label_mean).cast("double"))
    if label_mean is None:
        predictions_df = test_df.withColumn("prediction", F.col("baseline")).where(
            F.lit(False)
        )
    else:
        predictions_df = fit_forest(train_df, settings).predict(test_df)
    return error_report(warehouse.table(names.BACKTEST).replace(predictions_df))


def tune(
    cohorts: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    grid: Sequence[ForestSettings] = TUNING_GRID,
) -> DataFrame:
    """Cross-validate the grid, save the best model refitted on all rows, and return all results.

    Ties are broken in favour of the simpler model: smaller depth, then larger minimum leaf size.
    """
    train_df = drop_null_rows(cohorts, [LABEL, *RATIOS])
    codes = build_alphabetical_codes(train_df)
    cv_rmse = cross_validate(train_df, keys, grid, codes)
    best_settings = min(
        cv_rmse,
        key=lambda params: (cv_rmse[params], params.max_depth, -params.min_leaf_rows),
    )
    with warehouse.publishing(names.OUTFLOW_FOREST) as model_dir:
        fit_forest(train_df, best_settings, codes).save(model_dir)
    results = [
        build_struct(
            max_depth=F.lit(settings.max_depth),
            min_leaf_rows=F.lit(settings.min_leaf_rows),
            row_count=F.count("*"),
            label_stddev=F.stddev_pop(LABEL),
            cv_rmse=F.lit(rmse),
            is_best=F.lit(settings == best_settings),
        )
        for settings, rmse in cv_rmse.items()
    ]
    return train_df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def train_per_origin(
    cohorts: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save one forest per origin on earlier years, then predict the latest year."""
    train_df, test_df = split_at_latest_year(drop_null_rows(cohorts, ["origin"]))
    with warehouse.publishing(names.ORIGIN_FORESTS) as model_dir:
        fit_origin_forests(train_df, settings=settings).save(model_dir)
    return OriginForests.load(warehouse.spark, model_dir).predict(test_df)
