import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corridora.jobs import names, scoring, training
from corridora.ml.clustering import cluster_rows
from corridora.ml.features import FEATURES, GROUP, LABEL, RATIOS, encode_alphabetical
from corridora.ml.forecast import forecast_latest_year
from corridora.ml.forest import ForestSettings, EmptyTrainingSetError, fit_forest
from corridora.ml.origin_forests import OriginForests, fit_origin_forests, grow_trees
from corridora.ml.scenarios import predict_totals, score_scenarios
from corridora.ml.splits import assign_folds, split_train_test
from corridora.plans import census, learning, models, streams
from corridora.plans.sql_fragments import VALID_CENSUS_COUNTS
from corridora.schemas import EDUCATION_GROUPS
from corridora.sources.tables import read_table
from corridora.storage.warehouse import Warehouse
from corridora.streaming import requests as request_stream
from tests.support.builders import make_files_df, stopped_before_publishing
from tests.support.compare import assert_rows, collect_rows, run_sql

SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


def rmse(errors) -> float:
    return math.sqrt((errors**2).mean())


def perturb_labels(df, condition):
    return df.withColumn(
        LABEL, F.when(condition, F.col(LABEL) * 9).otherwise(F.col(LABEL))
    )


@pytest.fixture(scope="module")
def cohorts(data_dir):
    return pd.read_parquet(f"{data_dir}/education_cohorts.parquet").dropna(subset=LABEL)


@pytest.fixture(scope="module")
def rough_cohorts(spark, rough_dir):
    return read_table(spark, rough_dir, "education_cohorts")


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    warehouse = Warehouse(spark)
    return (
        warehouse,
        learning.train_outflow_forest(spark, data_dir, warehouse.root).toPandas(),
    )


@pytest.fixture(scope="module")
def model(trained):
    return training.load_model(trained[0])


def test_encoding_uses_code_point_order_and_maps_null_to_minus_one(spark):
    codes = {
        None: -1,
        "": 0,
        "Low": 1,
        "high": 2,
        "high ": 3,
        "\uffff": 4,
        "\U0001f393": 5,
    }
    labels_df = spark.createDataFrame([(label,) for label in reversed(codes)], [GROUP])
    assert dict(collect_rows(encode_alphabetical(labels_df))) == codes


def test_encoded_and_quarantined_requests_reconcile_with_input(
    spark, rough_dir, warehouse
):
    requests_df = read_table(spark, rough_dir, "scenario_requests")
    encoded_df = scoring.encode_requests(requests_df, warehouse).select(
        *requests_df.columns
    )
    rejected_df = (
        warehouse.table(names.CODED_REQUESTS).quarantined().select(*requests_df.columns)
    )
    assert_rows(encoded_df.union(rejected_df), requests_df)


@pytest.mark.parametrize("size", [0, 1, 5, 7, 15, 200_001])
def test_holdout_size_is_20_percent_rounded_up(spark, size):
    split_df = split_train_test(spark.range(size), ["id"])
    assert split_df.where("split = 'test'").count() == -(-size // 5)


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_rows(df, seed=42):
        return set(
            collect_rows(
                split_train_test(df, ["id"], seed=seed).where("split = 'test'")
            )
        )

    shuffled_df = spark.range(500).repartition(7).sortWithinPartitions(F.desc("id"))
    assert (
        get_test_rows(spark.range(500))
        == get_test_rows(shuffled_df)
        != get_test_rows(shuffled_df, seed=1)
    )


def test_split_is_unbiased_by_group_year_and_id(spark, data_dir, cohorts):
    split = cohorts.merge(
        learning.split_train_test(spark, data_dir).toPandas(), validate="1:1"
    )
    assert len(split) == len(cohorts)
    for key in (
        split[GROUP],
        split["year"],
        split["cohort_id"] < split["cohort_id"].median(),
    ):
        for _, is_test in (split["split"] == "test").groupby(key):
            assert abs(is_test.mean() - 0.2) <= 2 / math.sqrt(len(is_test))


def test_folds_differ_in_size_by_at_most_one(spark):
    sizes = Counter(
        fold for _, fold in collect_rows(assign_folds(spark.range(20_000), ["id"], 3))
    )
    assert sizes == {0: 6667, 1: 6667, 2: 6666}


def test_saved_forest_outperforms_mean_baseline_on_test_set(trained, model, cohorts):
    scored = cohorts.merge(trained[1], validate="1:1")
    assert len(scored) == len(cohorts) and model.trees.getNumTrees == 50
    assert scored["prediction"].isna().equals(scored[list(RATIOS)].isna().any(axis=1))
    test, train = (
        subset for _, subset in scored.dropna(subset="prediction").groupby("split")
    )
    assert test["prediction"].between(train[LABEL].min(), train[LABEL].max()).all()
    assert rmse(test["prediction"] - test[LABEL]) <= 0.75 * rmse(
        train[LABEL].mean() - test[LABEL]
    )


def test_training_is_independent_of_test_labels_and_partitioning(
    rough_cohorts, warehouse
):
    split_df = training.hold_out(rough_cohorts, ["cohort_id"])
    perturbed_df = perturb_labels(split_df, F.col("split") == "test").repartition(5)
    original_model, perturbed_model = (
        training.train(df, warehouse, SMALL_FOREST) for df in (split_df, perturbed_df)
    )
    assert_rows(
        original_model.predict(rough_cohorts), perturbed_model.predict(rough_cohorts)
    )


def test_reloaded_forest_matches_original_predictions(rough_cohorts, warehouse):
    fitted_model = fit_forest(rough_cohorts, SMALL_FOREST)
    reloaded_model = training.persist_model(fitted_model, warehouse)
    assert_rows(
        reloaded_model.predict(rough_cohorts), fitted_model.predict(rough_cohorts)
    )
    with pytest.raises(EmptyTrainingSetError):
        fit_forest(rough_cohorts.where("male_ratio IS NULL"))


def test_scenario_validation_checks_group_before_ratios(spark, model):
    statuses = {
        ("high education", 0.0, 1.0): "ok",
        ("low education", 0.9, 0.9): "ok",
        ("low education", None, 0.5): "bad_ratio",
        ("low education", 0.5, 50.0): "bad_ratio",
        ("High Education", -1.0, 0.5): "unknown_group",
        (None, 0.5, 0.5): "unknown_group",
    }
    predictions = collect_rows(
        predict_totals(model, spark.createDataFrame(list(statuses), list(FEATURES)))
    )
    assert {row[:3]: row[3] for row in predictions} == statuses
    assert all(
        (status == "ok") == (total is not None) for *_, status, total in predictions
    )


def test_group_encoding_is_consistent_between_training_and_scoring(
    spark, data_dir, cohorts
):
    predictions = learning.score_scenario_requests(spark, data_dir).toPandas()
    request_ids = pd.read_parquet(f"{data_dir}/scenario_requests.parquet")["request_id"]
    assert sorted(predictions["request_id"]) == sorted(set(request_ids))
    group_means = predictions.groupby(GROUP)["predicted_total"].mean().dropna()
    assert group_means.rank().equals(
        cohorts.groupby(GROUP)[LABEL].mean()[group_means.index].rank()
    )


def test_scenario_grid_scores_all_inputs_and_fits_cohorts(spark, data_dir, cohorts):
    grid = learning.score_scenario_grid(spark, data_dir).toPandas()
    assert len(grid) == 30_603
    assert (
        grid["predicted_total"]
        .between(cohorts[LABEL].min(), cohorts[LABEL].max())
        .all()
    )
    percent_columns = {
        f"{sex}_percent": (cohorts[f"{sex}_ratio"] * 100).round()
        for sex in ("male", "female")
    }
    joined = cohorts.assign(**percent_columns).merge(grid, validate="m:1")
    assert rmse(joined["predicted_total"] - joined[LABEL]) <= 0.75 * joined[LABEL].std()


def test_stream_scoring_matches_batch_after_interruption(
    spark, trained, model, rough_dir, tmp_path
):
    warehouse = trained[0]
    requests_df = read_table(spark, rough_dir, "scenario_requests")
    input_path = f"{tmp_path}/scenario_requests.parquet"
    requests_df.where("request_id > 80").write.parquet(input_path)
    streams.stream_score_scenarios(spark, tmp_path, warehouse.root)
    requests_df.where("request_id < 120").write.mode("append").parquet(input_path)
    with stopped_before_publishing(request_stream.DAILY_REQUESTS_TABLE):
        streams.stream_score_scenarios(spark, tmp_path, warehouse.root)
    streamed_df = streams.stream_score_scenarios(spark, tmp_path, warehouse.root)
    scored_df = score_scenarios(model, requests_df.distinct())
    known_groups_df = scored_df.where(F.col(GROUP).isin(*EDUCATION_GROUPS))
    daily_groups = known_groups_df.groupBy(F.to_date("requested_at"), GROUP)
    assert_rows(
        streamed_df,
        daily_groups.agg(F.count("*"), F.count("prediction"), F.avg("prediction")),
    )
    predictions_table = warehouse.table(request_stream.PREDICTIONS_TABLE)
    assert_rows(
        predictions_table.read(), scored_df.where("status = 'ok'").drop("status")
    )
    assert (
        predictions_table.quarantined().count()
        == scored_df.where("status <> 'ok'").count()
    )


def test_training_from_census_files(spark, data_dir, loaded_dir):
    *stats, prediction = learning.train_forest_from_census(spark, data_dir).first()
    expected_sql = f"""
        SELECT count(total_migrants), ceil(count(total_migrants) / 5),
               min(total_migrants), max(total_migrants)
        FROM ({models.EDUCATION_FEATURES_SQL})
    """
    assert_rows([stats], run_sql(loaded_dir, expected_sql).fetchall())
    assert stats[2] <= prediction <= stats[3]


def test_insufficient_census_data_yields_null_prediction(spark, tmp_path):
    files_df = make_files_df(spark, {"2020/a.csv": "coub,number\nBRA,5"})
    files_df.write.parquet(f"{tmp_path}/census_files.parquet")
    assert_rows(
        learning.train_forest_from_census(spark, tmp_path), [(1, 1, 5, 5, None)]
    )


def test_education_group_has_highest_feature_importance(spark, data_dir):
    report = (
        learning.forest_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert set(report.index) == set(FEATURES) and report[
        "importance"
    ].sum() == pytest.approx(1)
    assert set(report.idxmax()) == {GROUP}


def test_backtest_outperforms_historical_mean_baseline(
    spark, data_dir, cohorts, warehouse
):
    report = learning.evaluate_outflow_forest(
        spark, data_dir, warehouse.root
    ).toPandas()
    valid = cohorts.dropna(subset=["year", *RATIOS])
    train, test = (
        subset for _, subset in valid.groupby(valid["year"] == valid["year"].max())
    )
    squared_error_sums = (
        (report[["rmse", "baseline_rmse"]] ** 2).mul(report["test_rows"], axis=0).sum()
    )
    baseline_errors = test[LABEL] - train[LABEL].mean()
    assert squared_error_sums["baseline_rmse"] == pytest.approx(
        (baseline_errors**2).sum()
    )
    assert squared_error_sums["rmse"] < squared_error_sums["baseline_rmse"]
    assert report["mae"].between(report["bias"].abs(), report["rmse"]).all()
    assert warehouse.table(names.BACKTEST).read().count() == len(test)


def test_single_year_yields_empty_backtest_results(rough_cohorts, warehouse):
    single_year_df = rough_cohorts.where("year = 2020")
    assert training.backtest(single_year_df, warehouse).isEmpty()
    assert training.train_per_origin(single_year_df, warehouse).isEmpty()
    assert forecast_latest_year(single_year_df).isEmpty()


def test_tuning_saves_model_with_lowest_cv_rmse(spark, tiny_dir, warehouse):
    report = learning.tune_outflow_forest(spark, tiny_dir, warehouse.root).collect()
    assert {row[:2] for row in report} == set(product((4, 8, 12), (1, 20)))
    (best,) = (row for row in report if row.is_best)
    assert best == min(
        report, key=lambda row: (row.cv_rmse, row.max_depth, -row.min_leaf_rows)
    )
    assert best.cv_rmse <= 0.75 * best.label_stddev
    valid = pd.read_parquet(f"{tiny_dir}/education_cohorts.parquet").dropna(
        subset=[LABEL, *RATIOS]
    )
    stats = [(row.row_count, row.label_stddev) for row in report]
    assert_rows(stats, [(len(valid), valid[LABEL].std(ddof=0))] * 6)
    saved_forest = training.load_model(warehouse).trees
    assert (saved_forest.getMaxDepth(), saved_forest.getMinInstancesPerNode()) == best[
        :2
    ]


def test_binned_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 32, (80, 3))
    labels = rng.random(80)
    weights = rng.integers(1, 4, 80)

    def fit_predict_reference(node_mask, depth):
        mean = np.average(labels[node_mask], weights=weights[node_mask])
        left_masks = (
            [column <= threshold for column, threshold in product(bins.T, range(32))]
            if depth
            else []
        )
        splits = [
            (node_mask & left_mask, node_mask & ~left_mask) for left_mask in left_masks
        ]
        valid_splits = [
            split for split in splits if min(weights[mask].sum() for mask in split) >= 4
        ]
        if not valid_splits:
            return node_mask * mean
        best_split = max(
            valid_splits,
            key=lambda split: sum(
                weights @ fit_predict_reference(mask, 0) ** 2 for mask in split
            ),
        )
        return sum(fit_predict_reference(mask, depth - 1) for mask in best_split)

    def predict_row(row_bins, node_id=1):
        node = nodes[node_id]
        if node.feature is None:
            return node.value
        return predict_row(
            row_bins, 2 * node_id + (row_bins[node.feature] > node.threshold)
        )

    binned_rows = zip(
        ["a"] * 80,
        [1] * 80,
        bins.tolist(),
        weights.tolist(),
        (weights * labels).tolist(),
    )
    binned_rows = spark.createDataFrame(
        binned_rows, "origin string, tree int, bins array<int>, weight int, sum double"
    )
    nodes_df = grow_trees(binned_rows, ForestSettings(max_depth=3, min_leaf_rows=4))
    nodes = {node.node: node for node in nodes_df.collect()}
    assert list(map(predict_row, bins)) == pytest.approx(
        fit_predict_reference(np.ones(80, bool), 3)
    )


def make_separable_cohorts(spark, origin, num_groups):
    """Build 12 cohorts per group, with labels alternating between 10 and 1000."""
    return spark.range(12 * num_groups).select(
        F.xxhash64(F.lit(origin), "id").alias("cohort_id"),
        F.lit(origin).alias("origin"),
        F.format_string("group %03d", F.col("id") % num_groups).alias(GROUP),
        (10.0 + 990 * (F.col("id") % 2)).alias(LABEL),
        *(F.lit(0.5).alias(ratio) for ratio in RATIOS),
    )


@pytest.mark.parametrize("fit", [fit_forest, fit_origin_forests])
def test_forest_separates_high_cardinality_groups(spark, fit):
    cohorts_df = make_separable_cohorts(spark, "BRA", 60)
    predictions_df = fit(cohorts_df, settings=SMALL_FOREST).predict(cohorts_df)
    assert_rows(
        predictions_df.select(LABEL, "prediction").distinct(), [(10, 10), (1000, 1000)]
    )


def test_high_cardinality_origin_does_not_affect_other_origins(spark):
    brazil_df = make_separable_cohorts(spark, "BRA", 2)
    forests = fit_origin_forests(
        brazil_df.union(make_separable_cohorts(spark, "PER", 100)),
        settings=SMALL_FOREST,
    )
    predictions_df = forests.predict(brazil_df).select(LABEL, "prediction")
    assert_rows(predictions_df.distinct(), [(10, 10), (1000, 1000)])
    assert (
        forests.predict(brazil_df.withColumn(GROUP, F.lit("new"))).dropna().count()
        == 24
    )


def test_empty_training_set_yields_no_predictions(spark, empty_dir, tmp_path):
    assert learning.train_outflow_forest(spark, empty_dir).isEmpty()
    cohorts_df = make_separable_cohorts(spark, "BRA", 1).withColumn(
        RATIOS[0], F.lit(None).cast("double")
    )
    cohorts_df.write.parquet(f"{tmp_path}/education_cohorts.parquet")
    assert_rows(
        learning.train_outflow_forest(spark, tmp_path).select("prediction"),
        [(None,)] * 12,
    )


def test_origin_forests_outperform_per_origin_mean_baseline(
    spark, data_dir, cohorts, warehouse
):
    predictions = learning.forest_per_origin(spark, data_dir, warehouse.root).toPandas()
    valid = cohorts.dropna(subset=["origin", "year", *RATIOS])
    train, test = (
        subset for _, subset in valid.groupby(valid["year"] == valid["year"].max())
    )
    origin_stats = train.groupby("origin")[LABEL].describe().query("count >= 10")
    expected = test.join(origin_stats, "origin", "inner")
    assert sorted(predictions["cohort_id"]) == sorted(expected["cohort_id"])
    joined = predictions.join(origin_stats, "origin")
    assert (joined["train_rows"] == joined["count"]).all()
    assert joined["prediction"].between(joined["min"], joined["max"]).all()
    assert rmse(joined["prediction"] - joined[LABEL]) < 0.5 * rmse(
        joined["mean"] - joined[LABEL]
    )
    saved_forests = OriginForests.load(spark, warehouse.published(names.ORIGIN_FORESTS))
    assert saved_forests.nodes.where("depth = 0").count() == 50 * len(origin_stats)


def test_origin_forest_ignores_labels_from_other_origins_and_latest_year(
    rough_cohorts, warehouse
):
    perturbed_df = perturb_labels(
        rough_cohorts, F.expr("origin <> 'BRA' OR year = 2024")
    )
    original_predictions_df, perturbed_predictions_df = (
        training.train_per_origin(df, warehouse, SMALL_FOREST)
        .where("origin = 'BRA'")
        .drop(LABEL)
        for df in (rough_cohorts, perturbed_df)
    )
    assert not original_predictions_df.isEmpty()
    assert_rows(original_predictions_df, perturbed_predictions_df)


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    forecast_df = learning.forecast_cohort_totals(spark, data_dir)
    expected_sql = """
        SELECT origin, destination_code, education_group, year,
               lag(avg(total_migrants)) OVER series AS previous, avg(total_migrants)
        FROM education_cohorts
        WHERE total_migrants > 0 AND origin || destination_code || education_group || year NOTNULL
        GROUP BY 1, 2, 3, 4
        WINDOW series AS (PARTITION BY origin, destination_code, education_group ORDER BY year)
        QUALIFY year = max(year) OVER () AND previous IS NOT NULL
    """
    assert_rows(
        forecast_df.drop("forecast"), run_sql(data_dir, expected_sql).fetchall()
    )
    prediction_cols = (F.col("forecast"), F.col("previous_total"))
    mae_exprs = [
        F.avg(F.abs(prediction - F.col("actual_total")))
        for prediction in prediction_cols
    ]
    model_mae, naive_mae = forecast_df.agg(*mae_exprs).first()
    assert model_mae < naive_mae


def test_latest_year_labels_do_not_leak_into_forecast(rough_cohorts):
    perturbed_df = perturb_labels(rough_cohorts, F.col("year") == 2024)
    assert_rows(
        *(
            forecast_latest_year(df).drop("actual_total")
            for df in (rough_cohorts, perturbed_df)
        )
    )


@pytest.mark.parametrize("since", [2015, 2020])
def test_forecast_handles_short_history(rough_cohorts, since):
    forecasts = collect_rows(
        forecast_latest_year(rough_cohorts.where(F.col("year") >= since))
    )
    assert forecasts and all(0 < row[-1] < math.inf for row in forecasts)


def test_corridor_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles = census.cluster_corridor_profiles(spark, data_dir).toPandas()
    expected_sql = f"""
        SELECT origin, destination,
               sum(people * (education_group = 'high education')::INTEGER) / sum(people),
               sum(people * (education_group = 'low education')::INTEGER) / sum(people),
               sum(people * (sex = 'female')::INTEGER) / sum(people)
        FROM {VALID_CENSUS_COUNTS}
        WHERE origin <> destination AND people > 0 AND education_group <> 'unknown'
          AND sex IN ('male', 'female')
        GROUP BY ALL
    """
    actual_rows = profiles.drop(columns="cluster").itertuples(index=False)
    assert_rows(actual_rows, run_sql(data_dir, expected_sql).fetchall())
    shares = profiles.filter(like="_share")
    centroids = shares.groupby(profiles["cluster"]).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == profiles["cluster"]).mean() >= 0.97
    within_cluster_sse = squared_distances[profiles.index, profiles["cluster"]].sum()
    assert within_cluster_sse < 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_distinct_profiles_get_separate_clusters_despite_skew(spark, distinct):
    points = [(float(n),) for n in range(distinct) for _ in range(1 if n else 500)]
    clustered_df = cluster_rows(
        spark.createDataFrame(points, "x double"), ["x"]
    ).distinct()
    assert sorted(row.cluster for row in clustered_df.collect()) == list(
        range(distinct)
    )
