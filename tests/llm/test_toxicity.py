import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corridora.llm import queries
from corridora.llm.crf import forward_backward
from corridora.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from corridora.llm.words import Words
from corridora.sources.tables import read_table

FILLER_WORDS = [f"plain{i}" for i in range(40)]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.toxicity_model(spark, data_dir)


def test_words_are_case_folded_and_preserve_original_offsets():
    texts = ["", "Große—GROSSE 🙂 日本 é!", "grosse"]
    words = Words(texts)
    starts, ends = words.offsets(np.arange(5), np.arange(5))
    original_words = [texts[1][start:end] for start, end in zip(starts, ends)]
    assert original_words == ["Große", "GROSSE", "日", "本", "é"]
    assert words.bounds.tolist() == [0, 0, 5, 6]
    assert {*words.hashes[[0, 1, 5]]} == {*Words(["x" * 5000, "Grosse"]).hashes[1:]}


@pytest.mark.parametrize("size", [1, 2, 5, 8, 11])
def test_marginals_match_brute_force_enumeration(size):
    scores = np.random.default_rng(size).normal(0, 3, size)
    has_previous = np.arange(size) % 4 > 0
    tag_sequences = np.array(list(product((0, 1), repeat=size)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ scores + 1.7 * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, 1.7, has_previous)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_meets_target_f1_on_held_out_sample_documents(spark, data_dir):
    scored_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(pd.read_parquet(f"{data_dir}/documents.parquet"))
    folds = [zlib.crc32(str(doc_id).encode()) % 4 for doc_id in scored_pdf["doc_id"]]
    assert (scored_pdf["held_out"] == (np.array(folds) == 2)).all()
    assert (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.3)).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        2
        * true_positives
        / (held_out_pdf["predicted"].sum() + held_out_pdf["toxic"].sum())
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, model, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").drop("lang", "source")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    retrained_model = queries.toxicity_model(spark, tmp_path)
    assert np.array_equal(retrained_model.tagger.weights, model.tagger.weights)
    assert np.array_equal(retrained_model.coefficients, model.coefficients)


def test_retains_edge_case_rows_and_detects_insult_at_end_of_long_text(
    frame, odd_rows, model
):
    # The insult is synthetic test data.
    text = "Maße the and of " * 20_000 + "you STUPID, worthless idiot"
    docs_df = frame([*odd_rows, (1, text)])
    assert drop_toxic(docs_df, model).collect() == frame(odd_rows).collect()
    spans = docs_df.where("doc_id = 1").select(score_toxicity(model)).first()[0].spans
    assert [text[span.start : span.end] for span in spans] == [
        "STUPID, worthless idiot"
    ]
    assert drop_toxic(frame([]), model).isEmpty()


def test_learns_toxic_phrase_of_benign_words_from_annotated_spans(spark, frame):
    rng, docs, labels = random.Random(2), [], []
    for doc_id in range(200):
        prefix, suffix = (" ".join(rng.choices(FILLER_WORDS, k=10)) for _ in range(2))
        is_toxic = doc_id % 2
        text = (
            f"{prefix} wet blanket {suffix}"
            if is_toxic
            else f"{prefix} wet {suffix} blanket"
        )
        docs.append((doc_id, text))
        labels.append(
            (doc_id, is_toxic, [(len(prefix) + 1, len(prefix) + 12)] * is_toxic)
        )
    schema = "doc_id bigint, toxic int, spans array<struct<start: int, end: int>>"
    model = fit_toxicity(
        frame(docs), spark.createDataFrame(labels, schema), spans="spans"
    )
    test_df = frame([(1, "a wet blanket here"), (2, "wet paint on a blanket")])
    phrase_result, separated_result = (
        row[0] for row in test_df.select(score_toxicity(model)).collect()
    )
    assert [span[:2] for span in phrase_result.spans] == [
        (2, 13)
    ] and separated_result.spans == []
    assert separated_result.score < THRESHOLD < phrase_result.score


def test_long_texts_do_not_dominate_training_sample(frame):
    # The insult is synthetic test data.
    rng, docs = random.Random(6), []
    for doc_id in range(400):
        words = rng.choices(FILLER_WORDS, k=12 if doc_id < 80 else 1_200)
        docs.append((doc_id, " ".join(words + ["blockhead"] * (doc_id % 2))))
    labels_df = frame(
        [(doc_id, doc_id % 2) for doc_id, _ in docs], "doc_id bigint, toxic int"
    )
    model = fit_toxicity(frame(docs), labels_df, sample_characters=10_000)
    test_df = frame([(1, "plain1 blockhead plain2"), (2, "plain1 plain2")])
    assert [row.doc_id for row in drop_toxic(test_df, model).collect()] == [2]


@pytest.mark.parametrize(
    "labels", [[], [(9_000, 0), (9_001, None), (9_003, 0), (None, 1)] * 2]
)
def test_drops_nothing_when_trained_without_toxic_examples(frame, odd_rows, labels):
    docs_df = frame(odd_rows)
    model = fit_toxicity(docs_df, frame(labels, "doc_id bigint, toxic int"))
    assert drop_toxic(docs_df, model).count() == len(odd_rows)
