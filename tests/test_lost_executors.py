"""Multi-action jobs return the same result when executors are lost between actions."""

from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from corridora.plans import places, revisions, sheets
from tests.support.compare import assert_matches_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query, sql",
    [
        (sheets.sorted_stock_report, sheets.SORTED_REPORT_SQL),
        (revisions.stock_revision_history, revisions.REVISION_HISTORY_SQL),
        (revisions.merge_stock_revisions, revisions.MERGED_STOCK_SQL),
        (places.rollup_stock_hierarchy, places.HIERARCHY_ROLLUP_SQL),
    ],
    ids=["numbering", "history", "merge", "loop"],
)
def test_results_match_sql_with_executor_loss_after_each_action(
    spark, rough_dir, configure, query, sql
):
    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actions = ("checkpoint", "collect", "count")
    patched = {name: with_executor_loss(getattr(DataFrame, name)) for name in actions}
    with mock.patch.multiple(DataFrame, **patched):
        assert_matches_sql(query(spark, rough_dir), rough_dir, sql)
