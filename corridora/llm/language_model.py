"""Score documents by masked pseudo-likelihood, using a model trained on the corpus itself.

Every document contributes to the word counts and to training. Each task trains a copy of the
network on its partition, and Spark averages the weight deltas between rounds. The network has a
fixed size, so it predicts rare words as a single class whose probability is split by word count.
The count table grows with the corpus, so it is joined rather than collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.llm.batches import (
    as_list,
    build_list_array,
    map_texts,
    set_default_arrow_batch_size,
    build_struct_array,
    slice_texts,
)
from corridora.llm.expressions import sanitize_text
from corridora.llm.window_network import (
    AdaGradTrainer,
    WindowNetwork,
    build_huffman_tree,
)
from corridora.llm.words import Words
from corridora.session import checkpoint, materialize_to_disk

_PREDICTION_SCHEMA = "n_words bigint, log_likelihood double, rare array<struct<word: bigint, times: int>>"
_WEIGHT_DELTA_SCHEMA = "block bigint, examples bigint, change binary"
_WEIGHTS_PER_BLOCK = 8_192
_TASKS_PER_AVERAGE = 1_024
_EXAMPLES_PER_STEP = 512
_MAX_MASKS_PER_WORD = 2.0


@dataclass(frozen=True)
class ModelSettings:
    """Network dimensions and training hyperparameters.

    Each document is used in one of the ``rounds``, with a ``masked`` fraction of its words masked
    one at a time. The fraction is increased if the corpus is too small to yield ``least_examples``.
    """

    vocabulary: int = 32_768
    reach: int = 3
    width: int = 16
    hidden: int = 24
    rounds: int = 4
    masked: float = 0.15
    least_examples: int = 2_000_000
    rate: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Predictor:
    """Hashes of the ``known`` words, and a network with one extra out-of-vocabulary class."""

    known: np.ndarray
    network: WindowNetwork

    def ids(self, words: Words) -> np.ndarray:
        """Return the vocabulary index of each word."""
        indices = pc.index_in(words.hashes.view(np.int64), pa.array(self.known))
        return indices.fill_null(len(self.known)).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A ``predictor`` and the ``counts`` of words seen more than once, keyed by ``word`` hash.

    An out-of-vocabulary word gets ``count / rare_total`` of the probability of its class. Words
    missing from the table default to a count of 1.
    """

    predictor: Predictor
    counts: DataFrame
    rare_total: int


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Compute word counts and train a language model on the full corpus.

    Words seen only once are excluded from the vocabulary, and ties at the size limit are broken by
    hash. The weights vary slightly with the partitioning of ``docs``. An empty corpus produces an
    empty vocabulary.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    repeated_words = counts.where("count > 1")
    top_words = repeated_words.orderBy(F.desc("count"), "word").limit(
        settings.vocabulary
    )
    # Aggregate first so the driver collects only the final list, not one list per partition.
    (vocabulary,) = top_words.agg(
        F.sort_array(F.collect_list(F.struct("word", "count")))
    ).first()
    hashes, frequencies = np.array(vocabulary, np.int64).reshape(-1, 2).T
    rare_total = total_words - int(frequencies.sum()) + 1
    tree = build_huffman_tree([*frequencies.tolist(), rare_total])
    shape = (settings.reach, settings.width, settings.hidden)
    predictor = Predictor(
        hashes.copy(), WindowNetwork.initial(tree, *shape, settings.seed)
    )
    if vocabulary:
        mask_ratio = max(
            settings.masked,
            min(settings.least_examples / total_words, _MAX_MASKS_PER_WORD),
        )
        predictor = _train_predictor(predictor, texts, mask_ratio, settings)
    return LanguageModel(predictor, repeated_words, rare_total)


def compute_pseudo_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for every row.

    The log-likelihood sums the natural log-probability of each word given its left and right
    context. Perplexity is per word, and lower for more typical text. A null text or one without
    words has 0 words, a log-likelihood of 0 and a null perplexity. Rows with duplicate or null ids
    are scored independently, and other columns are ignored.
    """
    prediction = map_texts(
        "text", partial(_predict, model.predictor, model.rare_total), _PREDICTION_SCHEMA
    )
    scored_docs = docs.select("doc_id", prediction.alias("predicted")).select(
        "doc_id", "predicted.*"
    )
    # Materialise the generated row ids so they stay stable across task retries.
    scored_docs = materialize_to_disk(
        scored_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_word_adjustments = (
        scored_docs.select("serial", F.inline("rare"))
        .join(model.counts, "word")
        .groupBy("serial")
        .agg(F.sum(F.col("times") * F.log("count")).alias("gain"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scored_docs.join(rare_word_adjustments, "serial", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_words")).alias("perplexity"),
    )


def _predict(predictor: Predictor, rare_total: int, texts: pa.Array) -> pa.Array:
    """Score each text, assuming a corpus count of 1 for rare words, and list its rare words."""
    words = Words(as_list(texts))
    network = predictor.network
    word_ids = predictor.ids(words)
    text_indices = words.text_numbers()
    is_rare = word_ids == len(predictor.known)
    log_probs = network.log_probabilities(*network.padded(word_ids, text_indices))
    log_likelihoods = np.bincount(
        text_indices, log_probs - is_rare * math.log(rare_total), len(texts)
    )
    occurrences = pa.table(
        {"text": text_indices[is_rare], "word": words.hashes[is_rare].view(np.int64)}
    )
    rare_counts = occurrences.group_by(["text", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rare_text_indices, hashes, counts = (
        column.to_numpy() for column in rare_counts.sort_by("text").columns
    )
    rare_words = build_struct_array(word=hashes, times=counts.astype(np.int32))
    return build_struct_array(
        n_words=np.diff(words.bounds),
        log_likelihood=log_likelihoods.astype(float),
        rare=build_list_array(
            rare_words, np.searchsorted(rare_text_indices, np.arange(len(texts) + 1))
        ),
    )


def _train_predictor(
    predictor: Predictor, texts: DataFrame, masked: float, settings: ModelSettings
) -> Predictor:
    for round_index in range(settings.rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(settings.rounds)) == round_index
        )
        learning_rate = settings.rate / math.sqrt(round_index + 1)
        train = partial(
            _train_partition,
            predictor,
            masked,
            learning_rate,
            (settings.seed, round_index),
        )
        weights = predictor.network.weights + _average_weight_deltas(
            round_texts.mapInArrow(train, _WEIGHT_DELTA_SCHEMA)
        )
        predictor = replace(
            predictor, network=replace(predictor.network, weights=weights)
        )
    return predictor


def _iter_word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words(as_list(texts))
        for batch in batches
        for texts in slice_texts(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = pa.chunked_array(
            [words.hashes.view(np.int64) for words in _iter_word_slices([batch])]
        )
        yield pa.record_batch(
            pc.value_counts(hashes).flatten(), names=["word", "count"]
        )


def _train_partition(
    predictor: Predictor,
    masked: float,
    rate: float,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weight deltas in blocks."""
    network = replace(predictor.network, weights=predictor.network.weights.copy())
    trainer, num_examples = AdaGradTrainer(network, rate), 0
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for words in _iter_word_slices(batches):
        padded_ids, positions = network.padded(
            predictor.ids(words), words.text_numbers()
        )
        masked_positions = np.resize(
            rng.permutation(positions), math.ceil(len(words) * masked)
        )
        for start in range(0, len(masked_positions), _EXAMPLES_PER_STEP):
            trainer.step(
                padded_ids, masked_positions[start : start + _EXAMPLES_PER_STEP]
            )
        num_examples += len(masked_positions)
    if num_examples:
        deltas = (network.weights - predictor.network.weights).astype("<f2")
        blocks = np.split(
            deltas, range(_WEIGHTS_PER_BLOCK, len(deltas), _WEIGHTS_PER_BLOCK)
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block_index,
                    "examples": num_examples,
                    "change": block.tobytes(),
                }
                for block_index, block in enumerate(blocks)
            ]
        )


def _average_weight_deltas(changes: DataFrame) -> np.ndarray | float:
    """Average per-task weight deltas in two stages to keep groups small as the task count grows."""
    batched = changes.withColumn(
        "batch", F.floor(F.spark_partition_id() / _TASKS_PER_AVERAGE)
    )
    partial_means = batched.groupBy("block", "batch").applyInArrow(
        _weighted_mean, _WEIGHT_DELTA_SCHEMA
    )
    blocks = sorted(
        partial_means.groupBy("block")
        .applyInArrow(_weighted_mean, _WEIGHT_DELTA_SCHEMA)
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.change for row in blocks), "<f2") if blocks else 0.0
    )


def _weighted_mean(changes: pa.Table) -> pa.Table:
    example_counts = changes["examples"].to_numpy()
    deltas = np.frombuffer(b"".join(as_list(changes["change"])), "<f2").reshape(
        len(example_counts), -1
    )
    mean = np.average(deltas.astype(float), axis=0, weights=example_counts).astype(
        "<f2"
    )
    return pa.table(
        {
            "block": changes["block"][:1],
            "examples": [example_counts.sum()],
            "change": [mean.tobytes()],
        }
    )
