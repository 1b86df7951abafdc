"""Compare cross-validation on per-cell aggregates with MLlib trees trained on individual rows."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corridora.ml import evaluation
from corridora.ml.cell_forests import (
    has_few_cells,
    compute_held_out_errors,
    fit_predict_tree,
)
from corridora.ml.features import FEATURES, LABEL, build_alphabetical_codes
from corridora.ml.forest import ForestSettings, assemble_features
from corridora.ml.splits import assign_folds

COARSE_FOREST = ForestSettings(trees=5, max_depth=5, bins=8)


@pytest.fixture(scope="module")
def cohorts(spark):
    return spark.range(9_000).selectExpr(
        "id",
        "get(array('a', 'b', 'c'), int(id % 4)) AS education_group",
        "pmod(hash(id, 1), 1000) / 1000 AS male_ratio",
        "pmod(hash(id, 2), 5) / 5 AS female_ratio",
        "id % 2 * 300 + 90 * male_ratio - 60 * female_ratio + pmod(hash(id), 99) AS total_migrants",
    )


@pytest.fixture(scope="module")
def codes(cohorts):
    return build_alphabetical_codes(cohorts)


@pytest.mark.parametrize("depth, leaf", [(2, 1), (6, 1), (6, 20)])
def test_cell_tree_matches_mllib_tree_trained_on_rows(spark, codes, depth, leaf):
    rng, shape = np.random.default_rng(3), (4, 6, 6)
    cells = rng.integers(0, shape, (400, 3))
    labels = rng.random(400)
    settings = ForestSettings(trees=1, max_depth=depth, min_leaf_rows=leaf)
    weights, sums = np.zeros(shape), np.zeros(shape)
    np.add.at(weights, tuple(cells.T), 1)
    np.add.at(sums, tuple(cells.T), labels)
    rows = [
        ([None, "a", "b", "c"][group], male / 6, female / 6, label)
        for (group, male, female), label in zip(cells.tolist(), labels.tolist())
    ]
    rows = assemble_features(spark.createDataFrame(rows, [*FEATURES, LABEL]), codes, 4)
    tree = settings.regressor(4).setBootstrap(False).fit(rows)
    expected = dict(tree.transform(rows).select(LABEL, "prediction").collect())
    predicted = fit_predict_tree(weights, sums, settings)[tuple(cells.T)]
    assert predicted == pytest.approx([expected[label] for label in labels])


def test_cell_cross_validation_matches_row_errors_without_mllib_fits(
    cohorts, codes, monkeypatch
):
    grid = [ForestSettings(trees=3, max_depth=1, bins=8), COARSE_FOREST]
    with monkeypatch.context() as patch:
        patch.delattr(ForestSettings, "regressor")
        cell_errors = evaluation.cross_validate(cohorts, ["id"], grid, codes)
        repartitioned_errors = evaluation.cross_validate(
            cohorts.repartition(5), ["id"], [COARSE_FOREST], codes
        )
    assert repartitioned_errors[COARSE_FOREST] == pytest.approx(
        cell_errors[COARSE_FOREST]
    )
    monkeypatch.setattr(evaluation, "has_few_cells", lambda *_: False)
    row_errors = evaluation.cross_validate(cohorts, ["id"], grid, codes)
    assert cell_errors == pytest.approx(row_errors, rel=0.01)


def test_every_row_is_scored_out_of_fold(cohorts, codes):
    folds_df = assign_folds(cohorts, ["id"], 2).withColumn(LABEL, F.col("fold") * 10.0)
    errors = compute_held_out_errors(folds_df, ["id"], [COARSE_FOREST], codes, 4, 2)
    assert errors == {COARSE_FOREST: pytest.approx(9_000 * 10**2)}


def test_rejects_nan_label(cohorts, codes):
    invalid_df = cohorts.withColumn(
        LABEL, F.when(F.col("id") > 0, F.col(LABEL)).otherwise(math.nan)
    )
    with pytest.raises(PySparkException, match="must be finite"):
        evaluation.cross_validate(invalid_df, ["id"], [COARSE_FOREST], codes)


def test_cell_aggregation_requires_low_cell_count():
    assert has_few_cells(10**6, 4, ForestSettings())
    assert not has_few_cells(10**3, 4, ForestSettings())
    assert not has_few_cells(10**12, 500, ForestSettings())
