"""Test that packing string grouping keys preserves results and reduces shuffle size."""

from itertools import product

from pyspark.sql import functions as F

from corridora.jobs.summaries import summarize_census
from corridora.operators.compact import aggregate_with_packed_keys
from corridora.operators.totals import sum_by_all_columns
from tests.support.metrics import stages_run


def test_packed_key_aggregation_matches_group_by_for_arbitrary_strings(spark):
    # The control characters and invalid UTF-8 bytes are synthetic test data.
    values = [
        None,
        b"",
        b"a",
        b"\x1e",
        b"\x1f",
        b"a\x1f",
        b"\x1fa",
        b"\xc3",
        b"\xa9",
        "é".encode(),
    ]
    duplicated_rows = list(product(values, [1, None], values)) * 2
    binary_df = spark.createDataFrame(duplicated_rows, "a binary, n int, b binary")
    df = binary_df.selectExpr("string(a) AS joined", "n", "string(b) AS apart")
    for keys in (df.columns, ["apart"], ["n"]):
        actual_df = aggregate_with_packed_keys(df, keys, count=F.count("*"))
        expected_df = df.groupBy(*keys).count()
        assert actual_df.dtypes == expected_df.dtypes
        assert (
            actual_df.exceptAll(expected_df)
            .union(expected_df.exceptAll(actual_df))
            .count()
            == 0
        )


def test_summing_wide_rows_shuffles_fewer_bytes_than_group_by(spark):
    def measure_shuffle_bytes(df):
        with stages_run(spark) as stages:
            df.write.format("noop").mode("append").save()
        return sum(stage.shuffleWriteBytes() for stage in stages)

    key_exprs = [
        f"get(array('a', 'bc'), pmod(hash(id, {n}), 4)) AS c{n}" for n in range(36)
    ]
    wide_df = spark.range(20_000).selectExpr(*key_exprs, "'1' AS number")
    baseline_df = wide_df.groupBy(*wide_df.columns[:-1]).count()
    assert measure_shuffle_bytes(
        sum_by_all_columns(wide_df)
    ) < 0.5 * measure_shuffle_bytes(baseline_df)


def test_census_summary_avoids_sort_with_default_session_config(
    spark, warehouse, configure
):
    def measure_peak_memory():
        with stages_run(spark) as stages:
            summarize_census(census_df, warehouse)
        return max(
            stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
        )

    census_df = spark.range(1_000).selectExpr("string(id) AS country", "'1' AS number")
    configure("spark.sql.maxConcurrentOutputFileWriters", "0")
    peak_memory_with_sort = measure_peak_memory()
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    assert measure_peak_memory() < peak_memory_with_sort
