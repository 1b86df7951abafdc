import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corridora.llm import queries
from corridora.llm.language_model import (
    ModelSettings,
    fit_language_model,
    compute_pseudo_likelihoods,
)
from corridora.llm.window_network import WindowNetwork, build_huffman_tree


def collect_scores(model, docs_df) -> list:
    """Return the scores in ``docs_df`` order, asserting exactly one score per input row."""
    scored_df = compute_pseudo_likelihoods(docs_df, model)
    score_rows = scored_df.select("doc_id", F.struct(*scored_df.columns[1:])).collect()
    doc_ids = [row.doc_id for row in docs_df.collect()]
    assert Counter(doc_id for doc_id, _ in score_rows) == Counter(doc_ids)
    return list(map(dict(score_rows).get, doc_ids))


@pytest.fixture
def network():
    return WindowNetwork.initial(
        build_huffman_tree([40, 30, 20, 5, 3, 2]), 2, 4, 5, seed=1
    )


def test_untrained_network_predicts_unigram_frequencies(network):
    stream, positions = network.padded(np.arange(6), np.zeros(6, int))
    probabilities = np.exp(network.log_probabilities(stream, positions))
    assert probabilities == pytest.approx([0.4, 0.3, 0.2, 0.05, 0.03, 0.02], 1e-5)


def test_predictions_sum_to_one_and_use_bidirectional_context_within_document(network):
    network.weights[:] = np.random.default_rng(1).normal(0, 0.5, network.weights.size)

    def predict(left, right, text_ids=(0, 0, 0)):
        streams = [
            network.padded(np.array([left, word, right]), np.array(text_ids))
            for word in range(6)
        ]
        return np.exp([network.log_probabilities(*stream)[1] for stream in streams])

    assert predict(0, 0).sum() == pytest.approx(1, 1e-5)
    assert not np.allclose(predict(0, 0), predict(1, 0))
    assert not np.allclose(predict(0, 0), predict(0, 1))
    assert np.array_equal(predict(0, 0, (0, 0, 1)), predict(0, 1, (0, 0, 1)))


def test_held_out_text_has_lower_perplexity_than_shuffled_text(frame):
    rng = random.Random(3)

    def generate_random_walk() -> list[str]:
        steps = [rng.randrange(60), *rng.choices([1, 7], k=300)]
        return [f"w{position % 60}" for position in np.cumsum(steps)]

    model = fit_language_model(
        frame((doc_id, " ".join(generate_random_walk())) for doc_id in range(600))
    )
    held_out = generate_random_walk()
    texts = [held_out, rng.sample(held_out, len(held_out)), ["unseen"] * 9]
    fluent, shuffled, unknown = collect_scores(
        model, frame(enumerate(map(" ".join, texts)))
    )
    assert fluent.perplexity < 10 and 60 < shuffled.perplexity < unknown.perplexity


def test_out_of_vocabulary_words_split_class_probability_by_count(frame):
    counts = {"the": 40, "mill": 6, "weir": 3, "sluice": 1}
    corpus_df = frame((1, f"{word} " * count) for word, count in counts.items())
    model = fit_language_model(corpus_df, ModelSettings(vocabulary=1, rounds=0))
    texts = [*counts, "unseen", "mill the weir mill"]
    actual = [
        math.exp(score.log_likelihood)
        for score in collect_scores(model, frame(enumerate(texts)))
    ]
    expected = [count / 51 for count in (40, 6, 3, 1, 1)] + [6 * 40 * 3 * 6 / 51**4]
    assert actual == pytest.approx(expected, 1e-5)


def test_sample_documents_have_consistent_scores(spark, tiny_dir):
    scored_pdf = queries.language_scores(spark, tiny_dir).toPandas()
    docs_pdf = pd.read_parquet(f"{tiny_dir}/documents.parquet").merge(
        scored_pdf, "left", validate="1:1"
    )
    assert (docs_pdf["n_words"] == docs_pdf["text"].str.count(r"[^\W_]+")).all()
    assert np.allclose(
        np.log(docs_pdf["perplexity"]) * docs_pdf["n_words"],
        -docs_pdf["log_likelihood"],
    )


def test_scores_edge_case_rows(frame, odd_rows):
    docs_df = frame(odd_rows)
    scores = collect_scores(
        fit_language_model(docs_df, ModelSettings(vocabulary=100, rounds=2)), docs_df
    )
    assert [tuple(score) for score in scores[:3]] == [(0, 0, None)] * 3
    assert scores[3].n_words == 60_000 and math.isfinite(scores[3].perplexity)
    assert scores[5] == pytest.approx(scores[6])


def test_empty_corpus_produces_model_with_empty_vocabulary(frame):
    model = fit_language_model(frame([]))
    assert collect_scores(model, frame([])) == [] and collect_scores(
        model, frame([(1, "a b")])
    ) == [(2, 0, 1)]
