from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from corridora.llm import queries
from tests.support.compare import assert_rows, collect_rows, table
from tests.test_lost_executors import simulate_executor_loss


def run_stages(spark, docs_df, data_dir, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_drops_only_expected_rows(
    spark, frame, odd_rows, data_dir, tmp_path
):
    # The insult and the email address are synthetic test data.
    benchmark_text = table(data_dir, "benchmark")[0]["text"]
    synthetic_docs = {
        1: "a quiet morning by the river",
        2: "A quiet  morning by the RIVER",
        3: "you stupid, worthless idiot",
        4: f"As the test says: {benchmark_text} And so on.",
        5: "write to jo@example.org today",
    }
    docs_df = frame([*synthetic_docs.items(), *odd_rows]).withColumn(
        "n_chars", F.lit(-1)
    )
    *filtered_dfs, packed_df = run_stages(spark, docs_df, data_dir, tmp_path).values()
    dropped_ids_by_stage = [[3], [2, 9_001, 9_002, 9_005, 9_006, None], [4], []]
    for input_df, output_df, ids in zip(
        [docs_df, *filtered_dfs], filtered_dfs, dropped_ids_by_stage
    ):
        assert output_df.dtypes == docs_df.dtypes
        assert_rows(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id")), zip(ids)
        )
    changed_df = filtered_dfs[-1].exceptAll(docs_df).select("doc_id", "text", "n_chars")
    assert_rows(changed_df, [(5, "write to [EMAIL] today", 22)])
    assert_rows(
        packed_df.where("piece = 0").select("doc_id"), filtered_dfs[-1].select("doc_id")
    )


def test_empty_tables_produce_empty_output(spark, tiny_dir, tokenizer_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{tiny_dir}/{name}.parquet").where("false")
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, tmp_path).isEmpty()


def test_pipeline_drops_most_toxic_and_retains_most_clean_sample_documents(
    spark, data_dir, tokenizer_dir
):
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    }
    clean_retained, toxic_retained = (
        [
            label["doc_id"] in retained_ids
            for label in table(data_dir, "labels")
            if label["toxic"] == is_toxic
        ]
        for is_toxic in (0, 1)
    )
    assert sum(toxic_retained) < 0.15 * len(toxic_retained) and sum(
        clean_retained
    ) > 0.85 * len(clean_retained)


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.near_duplicates,
        queries.packed_documents,
        queries.stored_tokens,
    ],
)
def test_recovers_from_executor_loss_after_every_action(
    spark, tiny_dir, tokenizer_dir, query
):
    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    expected = collect_rows(query(spark, tiny_dir))
    actions = ("checkpoint", "collect", "count")
    patched_actions = {
        name: with_executor_loss(getattr(DataFrame, name)) for name in actions
    }
    with mock.patch.multiple(DataFrame, **patched_actions):
        assert_rows(query(spark, tiny_dir), expected)
