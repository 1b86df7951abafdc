"""Toxic span detection and document scoring based on a word tagger's marginal probabilities.

The tagger is trained on word-level labels. These come from span annotations where available, and
are otherwise inferred from document labels by finding words and stems associated with toxicity.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike
from corridora.llm.batches import (
    as_list,
    build_list_array,
    map_texts,
    build_struct_array,
)
from corridora.llm.crf import STEM_SIZES, Tagger, fit_tagger, has_previous_word
from corridora.llm.expressions import sanitize_text
from corridora.llm.logistic import fit_logistic, sigmoid
from corridora.llm.words import Words, slots

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 2_500_000

_TOXICITY_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)
_PASSAGE_WORDS = 200
_LONG_TEXT_SHARE = 0.05
# Minimum toxic document frequency and minimum lift over clean text for a word or stem to be a cue.
_CUE_DOCUMENTS, _CUE_LIFT = 3, 8
_EXPECTED_FALSE_CUES = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic regression coefficients that map its marginals to a score."""

    tagger: Tagger
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_characters: int = SAMPLE_CHARACTERS,
    spans: str | None = None,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    Texts are sampled without truncation, up to ``sample_documents`` and ``sample_characters`` per
    class. ``spans`` optionally names a column of ``labels`` with arrays of ``start``/``end``
    structs. Null labels are ignored and conflicting labels resolve to toxic. A model trained
    without toxic examples flags nothing.
    """
    spans_col = F.col(spans) if spans else F.lit(None).cast("string")
    labels = labels.select("doc_id", "toxic", spans_col.alias("spans"))
    sample, class_sizes = _sample_labelled_texts(
        docs, labels, sample_documents, sample_characters
    )
    sample = _drop_near_duplicates(sample)
    words = Words([row.text for row in sample])
    is_toxic = np.array([row.toxic for row in sample], bool)
    tagger = fit_tagger(
        words, _apply_span_annotations(words, sample, _infer_tags(words, is_toxic))
    )
    # Sampling roughly balances the classes, so reweight to restore the original distribution.
    sizes = np.where(is_toxic, class_sizes.get(True, 0), class_sizes.get(False, 0))
    weights = sizes / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    # Anchor the score scale with two synthetic 50-word texts containing zero and five toxic words.
    anchors = _summarize_marginals(
        np.repeat([0.0, 0.99], [95, 5]), np.array([0, 50, 100])
    )
    coefficients = fit_logistic(
        np.vstack(
            [_summarize_marginals(tagger.marginals(words), words.bounds), anchors]
        ),
        np.append(is_toxic, [0, 1]),
        np.append(weights * len(weights) / max(weights.sum(), 1), [5, 5]),
        penalty=0.05,
    )
    return ToxicityModel(tagger, coefficients)


def score_toxicity(model: ToxicityModel, text: ColumnLike = "text") -> Column:
    """Return a struct with a text's toxicity ``score`` (0 to 1) and its toxic ``spans``.

    A span is a run of words whose toxicity probabilities exceed 0.5, with ``start`` and ``end``
    offsets in code points and the words' mean ``probability``. Null, empty and wordless texts
    score as clean.
    """
    return map_texts(text, partial(_score_texts, model), _TOXICITY_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(score_toxicity(model)["score"] < threshold)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = Words(as_list(texts))
    marginals = model.tagger.marginals(words)
    flagged = marginals > 0.5
    continues_span = flagged & np.roll(flagged, 1) & has_previous_word(words)
    first_word = np.flatnonzero(flagged & ~continues_span)
    last_word = np.flatnonzero(flagged & ~np.roll(continues_span, -1))
    start, end = words.offsets(first_word, last_word)
    mean_prob = np.add.reduceat(marginals * flagged, first_word) / (
        last_word - first_word + 1
    )
    spans = build_struct_array(start=start, end=end, probability=mean_prob)
    # Round off floating-point noise that depends on the other texts in the slice.
    scores = sigmoid(
        _summarize_marginals(marginals, words.bounds) @ model.coefficients
    ).round(6)
    return build_struct_array(
        score=scores,
        spans=build_list_array(spans, np.searchsorted(first_word, words.bounds)),
    )


def _summarize_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max and mean passage score, and max word confidence.

    A passage is scored by its expected number of toxic words. Using the maximum keeps a toxic
    passage from being diluted in a long text.
    """
    sizes = np.diff(bounds)
    prefix_sums = np.append(0, np.cumsum(marginals))
    ends = np.minimum(
        np.arange(len(marginals)) + _PASSAGE_WORDS, np.repeat(bounds[1:], sizes)
    )
    passage_max, word_max = (
        np.maximum.reduceat(np.append(values, 0), bounds[:-1]) * (sizes > 0)
        for values in (prefix_sums[ends] - prefix_sums[:-1], marginals)
    )
    passage_mean = (
        np.diff(prefix_sums[bounds]) * _PASSAGE_WORDS / (sizes + _PASSAGE_WORDS / 10)
    )
    confidence = -np.log10(1.001 - word_max)
    return np.column_stack(
        [np.ones(len(sizes)), np.log1p(passage_max), np.log1p(passage_mean), confidence]
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> tuple[list[Row], dict[bool, int]]:
    """Return a hash-ordered sample of labelled texts and the label count for each class.

    Very long texts sort last so that a few of them cannot exhaust the character budget.
    """
    valid_labels = (
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic"),
            F.max("spans").alias("spans"),
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), F.xxhash64("text")]
    clean_labels, toxic_labels = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(sort_keys[0])
        .limit(max_documents)
        for label in (False, True)
    )
    is_long = F.length("text") > _LONG_TEXT_SHARE * max_characters
    running_total = F.sum(F.length("text") + 1).over(
        Window.partitionBy("toxic").orderBy(is_long, *sort_keys)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .withColumn("text", sanitize_text("text"))
        .distinct()
        .where(F.length("text") < max_characters)
        .withColumn("so_far", running_total)
        .where(F.col("so_far") <= max_characters)
    )
    rows = sorted(sample.collect(), key=lambda row: (row.toxic, row.so_far))
    return rows, dict(valid_labels.groupBy("toxic").count().collect())


def _drop_near_duplicates(sample: list[Row]) -> list[Row]:
    """Deduplicate by class and MinHash, so repeated texts don't turn all their words into cues."""
    unique_rows = {}
    for row in sample:
        hashes = Words([row.text]).hashes
        shingles = sum(slots(np.roll(hashes, shift), 60, shift) for shift in range(5))
        unique_rows.setdefault((row.toxic, (shingles % (1 << 60)).max(initial=0)), row)
    return list(unique_rows.values())


def _infer_tags(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the cues in toxic texts: words and stems that are significantly overrepresented there.

    Cues are selected greedily by G-test score. Words already tagged are excluded when testing later
    cues, so a short stem cannot qualify on a longer one's evidence. Each word counts once per text.
    """
    text_ids = words.text_numbers()
    features = [words.hashes, *map(words.affix_hashes, STEM_SIZES)]
    unique_idx = np.unique(
        words.hashes + slots(text_ids.view(np.uint64), 63).view(np.uint64), True
    )[1]
    base_rate = (is_toxic[text_ids[unique_idx]].sum() + 0.5) / (len(unique_idx) + 1)

    def score_cues(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
        cells = ((hits, total * base_rate), (total - hits, total * (1 - base_rate)))
        llr = sum(
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
            for observed, expected in cells
        )
        return llr * (hits * (1 - base_rate) >= _CUE_LIFT * base_rate * (total - hits))

    cue_stats = [
        np.unique(feature[unique_idx], return_inverse=True, return_counts=True)
        for feature in features
    ]
    # Correct for multiple testing: the threshold rises with the number of cues tested.
    n_tests = sum((totals >= _CUE_DOCUMENTS).sum() for _, _, totals in cue_stats)
    min_score = np.log((n_tests + 1) / _EXPECTED_FALSE_CUES)
    candidates = []
    for feature, (cues, inverse, totals) in zip(features, cue_stats):
        scores = score_cues(
            np.bincount(inverse, is_toxic[text_ids[unique_idx]]), totals
        )
        significant = np.flatnonzero((scores >= min_score) & (cues != 0))
        candidates += [
            (scores[i], feature, cues[i], unique_idx[inverse == i]) for i in significant
        ]
    tags = np.zeros(len(words), bool)
    for _, feature, cue, occurrences in sorted(
        candidates, key=lambda candidate: -candidate[0]
    ):
        matched_texts = text_ids[occurrences[~tags[occurrences]]]
        hits = matched_texts[is_toxic[matched_texts]]
        if (
            len(set(hits)) >= _CUE_DOCUMENTS
            and score_cues(len(hits), len(matched_texts)) >= min_score
        ):
            tags |= feature == cue
    return tags & is_toxic[text_ids]


def _apply_span_annotations(
    words: Words, sample: list[Row], tags: np.ndarray
) -> np.ndarray:
    """Overwrite the inferred tags with span annotations for the texts that have them."""
    for row, start, stop in zip(sample, words.bounds, words.bounds[1:]):
        if row.spans is not None:
            word_idx = np.arange(start, stop)
            starts, ends = words.offsets(word_idx, word_idx)
            tags[word_idx] = sum(
                (starts < span["end"]) & (ends > span["start"]) for span in row.spans
            )
    return tags
