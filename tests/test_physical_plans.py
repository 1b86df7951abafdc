"""Check physical plans for scan pruning, shuffle counts and skew handling, which matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from corridora.jobs import names
from corridora.jobs.reports import quarantine_invalid_rows
from corridora.jobs.summaries import summarize_stock
from corridora.ml.features import GROUP, encode_alphabetical
from corridora.operators import hierarchy, quality
from corridora.operators.joins import (
    KEY_BUCKETS,
    join_lookup,
    join_sparse_lookup,
    broadcast_if_small,
)
from corridora.plans import (
    census,
    corridors,
    exports,
    models,
    places,
    sheets,
    summaries,
)
from corridora.session import repartition_if_small
from corridora.sources.files import read_files
from corridora.sources.tables import read_table
from tests.support.builders import write_tree
from tests.support.compare import assert_rows, get_executed_plan
from tests.support.metrics import stages_run


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.fixture
def as_if_large(configure):
    """Simulate large data by disabling auto-broadcast and lowering AQE size thresholds to 8 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")


@pytest.fixture
def crowded(spark):
    """Return skewed stock data in which a third of the rows share one destination."""
    return spark.range(0, 60_000, numPartitions=6).selectExpr(
        "string(id) AS origin_code",
        "string(if(id % 3 = 0, 0, id)) AS destination_code",
        "2020 AS year",
        "sqrt(id) AS total",
        "ln(id + 1) AS male",
        "cbrt(id) AS female",
    )


def test_mart_scan_prunes_unused_columns(spark, tiny_dir):
    plan = get_executed_plan(models.mart_outflow_by_year(spark, tiny_dir))
    assert (
        "IsNotNull(destination)" in plan
        and "origin_code" not in plan
        and "coverage" not in plan
    )


def test_single_year_top_n_prunes_partitions_and_avoids_global_sort(spark, tiny_dir):
    plan = get_executed_plan(
        summaries.outflow_top_destinations_in_year(spark, tiny_dir)
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2020", plan)
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 1


def test_rank_limits_apply_before_the_shuffle(spark, tiny_dir):
    plan = get_executed_plan(corridors.top_destinations_per_origin(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query, expected",
    [
        (sheets.tidy_wide_stock, 0),
        (summaries.top_flows, 0),
        (corridors.bilateral_balance, 1),
        (corridors.net_stock_by_place, 1),
        (corridors.top_destinations_per_origin, 2),
        (sheets.compare_stock_editions, 1),
        (census.census_outflow_cube, 2),
        (census.census_column_profile, 2),
    ],
)
def test_query_has_one_scan_and_expected_shuffle_count(
    spark, tiny_dir, query, expected
):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)


@pytest.mark.parametrize(
    "query",
    [
        census.overqualification_gap,
        corridors.destination_concentration,
        places.outflow_without_double_counting,
    ],
)
def test_both_sides_of_a_self_join_share_one_scan(spark, tiny_dir, query):
    assert get_executed_plan(query(spark, tiny_dir)).count("FileScan") == 1


def test_concentration_reuses_shuffle_for_both_join_sides(spark, tiny_dir, as_if_large):
    assert (
        count_shuffles(
            get_executed_plan(corridors.destination_concentration(spark, tiny_dir))
        )
        == 5
    )


def test_summary_writes_one_file_per_year_regardless_of_partitioning(
    spark, tiny_dir, warehouse
):
    summary_df = summarize_stock(
        read_table(spark, tiny_dir, "stock_rows").repartition(16), warehouse
    )
    assert len(summary_df.inputFiles()) == summary_df.select("year").distinct().count()


def test_export_cells_are_a_view_of_the_stored_records(spark, tiny_dir):
    plan = get_executed_plan(exports.ingest_stock_exports(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Generate"), count_shuffles(plan)) == (
        2,
        1,
        0,
    )


def test_large_directory_is_not_repartitioned_based_on_listing_size(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    files_df = read_files(
        spark, write_tree(tmp_path, {f"{n}.csv": "a" for n in range(400)})
    )
    assert (
        repartition_if_small(files_df) is files_df
        and files_df.rdd.getNumPartitions() > 3
    )


def test_join_lookup_uses_skew_join_against_an_aggregate(crowded, as_if_large):
    counts_df = crowded.groupBy("destination_code").count()
    assert "skew=true" not in get_executed_plan(
        crowded.join(counts_df, "destination_code")
    )
    assert "skew=true" in get_executed_plan(
        join_lookup(crowded, counts_df, ["destination_code"])
    )


def test_validation_uses_skew_join_for_hot_key(crowded, as_if_large):
    skewed_df = crowded.withColumn("origin_code", F.col("destination_code"))
    assert "skew=true" in get_executed_plan(quality.validate_stock(skewed_df))


def test_validation_shuffles_for_conflict_check_but_not_for_valid_rows(
    spark, crowded, warehouse, as_if_large
):
    conflict_df = crowded.where("origin_code = '1'").withColumn("total", F.lit(2.0))
    stock_df = crowded.union(conflict_df).withColumns(
        {"male": F.col("total"), "female": F.lit(0.0)}
    )
    with stages_run(spark) as stages:
        invalid_df = quarantine_invalid_rows(stock_df, warehouse)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * stock_df.count()
    assert_rows(
        invalid_df.select("total", "reason"), [(1.0, "conflict"), (2.0, "conflict")]
    )
    assert_rows(
        warehouse.table(names.VALID_STOCK).read(), stock_df.where("origin_code != '1'")
    )


@pytest.mark.parametrize("buckets", [1, 3, KEY_BUCKETS])
def test_sparse_lookup_matches_left_join_despite_bucket_collisions(spark, buckets):
    pairs = [(code, bucket) for code in ("a", "", None) for bucket in ("a", "b", None)]
    df = spark.createDataFrame(pairs * 2, "code string, bucket string")
    lookup_df = spark.createDataFrame(
        [("a", None, 1), ("", "b", 2), ("", "b", 3), ("z", "z", 4)],
        "code string, bucket string, fact int",
    )
    for join_inputs in (
        (df, lookup_df),
        (df, lookup_df.limit(0)),
        (df.limit(0), lookup_df),
    ):
        expected_df = join_lookup(*join_inputs, df.columns, "left")
        assert_rows(join_sparse_lookup(*join_inputs, df.columns, buckets), expected_df)


@pytest.mark.parametrize("operator", [hierarchy.roll_up, hierarchy.net_outflow])
def test_hierarchy_uses_skew_join_for_hot_destination(
    spark, crowded, as_if_large, operator
):
    parents_df = spark.range(100).selectExpr("string(id) AS place", "'world' AS parent")
    # Without a "world" row, the joins would be empty and get optimized out of the final plan.
    world_df = crowded.where("origin_code = '0'").withColumn(
        "destination_code", F.lit("world")
    )
    assert "skew=true" in get_executed_plan(
        operator(crowded.union(world_df), parents_df)
    )


def test_broadcasts_only_inputs_measured_as_small(spark, crowded, as_if_large):
    years_df = crowded.select("year").distinct()
    assert "Broadcast" not in get_executed_plan(
        join_lookup(crowded, broadcast_if_small(years_df, 5), ["year"])
    )
    groups_df = spark.range(100).select((F.col("id") % 4).cast("string").alias(GROUP))
    assert count_shuffles(get_executed_plan(encode_alphabetical(groups_df))) == 0
