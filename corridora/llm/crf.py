"""A linear-chain conditional random field that tags each word as clean (0) or toxic (1).

Scores are relative to an all-clean sequence: a toxic word adds its feature weights, and a
toxic-to-toxic transition adds the transition weight ``cohesion``. With two tags, this is as
expressive as a full transition matrix.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from corridora.llm.logistic import sigmoid
from corridora.llm.words import Words, slots

STEM_SIZES = (3, 4, 5, 6, 7)

_SUFFIX_SIZES = (-4,)
_HASH_BITS = 22
_MAX_SCORE = 20.0
_TEXTS_PER_MASKED_TEXT = 5
_NUM_ITERATIONS = 60
_LEARNING_RATE = 0.6


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with sparse hashed feature weights, a bias and a transition weight."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its whole text."""
        scores = (
            sum(map(self._table.take, _extract_features(words))).astype(float)
            + self.bias
        )
        return forward_backward(scores, self.cohesion, has_previous_word(words))[0]

    @cached_property
    def _table(self) -> np.ndarray:
        weight_table = np.zeros(1 << _HASH_BITS, np.float32)
        weight_table[self.slots] = self.weights
        return weight_table

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_table"}


def fit_tagger(words: Words, tags: np.ndarray, l2_penalty: float = 0.3) -> Tagger:
    """Fit on one boolean tag per word, maximizing the L2-regularized likelihood with AdaGrad."""
    tags = tags.astype(float)
    has_previous = has_previous_word(words)
    features = np.array(
        [feature.astype(np.int32) for feature in _extract_features(words)]
    )
    is_used = np.zeros(1 << _HASH_BITS, bool)
    # Only features of toxic words and their neighbours get weights, which keeps the model small.
    is_used[features[:, np.roll(tags, 1) + tags + np.roll(tags, -1) > 0]] = True
    used_slots = np.flatnonzero(is_used)
    features = np.where(
        is_used, np.cumsum(is_used, dtype=np.int32) - 1, len(used_slots)
    )[features]
    # Mask the features of clean words in some texts so toxic spans do not extend over unseen words.
    features[:, (words.text_numbers() % _TEXTS_PER_MASKED_TEXT == 0) & (tags == 0)] = (
        len(used_slots)
    )
    initial_bias = np.log((tags.sum() + 0.5) / (len(tags) + 1000))
    weights, sum_squared_grads = np.zeros((2, len(used_slots) + 2))
    for _ in range(_NUM_ITERATIONS):
        weight_table, (bias, transition_weight) = (
            np.append(weights[:-2], 0),
            weights[-2:],
        )
        scores = (
            sum(weight_table.take(feature) for feature in features)
            + initial_bias
            + bias
        )
        marginals, pair_marginals = forward_backward(
            scores, transition_weight, has_previous
        )
        residuals = marginals - tags
        grads = sum(
            np.bincount(feature, residuals, len(weight_table)) for feature in features
        )[:-1]
        transition_grad = (
            pair_marginals.sum() - (tags[:-1] * tags[1:])[has_previous[1:]].sum()
        )
        grads = (
            np.append(grads, [residuals.sum(), transition_grad]) + l2_penalty * weights
        )
        sum_squared_grads += grads**2
        weights -= _LEARNING_RATE * grads / np.sqrt(sum_squared_grads + 1)
    return Tagger(
        used_slots,
        weights[:-2].astype(np.float32),
        initial_bias + weights[-2],
        weights[-1],
    )


def forward_backward(
    scores: np.ndarray, transition_weight: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each word is toxic, and that both it and its predecessor are.

    The chain restarts wherever ``has_previous`` is false, so one call can process many texts.
    """
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition = np.where(has_previous, np.exp(transition_weight), 1.0)
    next_transition = np.append(transition[1:], 1.0)[: len(transition)]
    forward = _solve_odds_recurrence(
        emission, emission * transition, np.ones_like(emission)
    )
    backward = _solve_odds_recurrence(
        emission[::-1], (emission * next_transition)[::-1], np.ones_like(emission)
    )[::-1]
    marginals = sigmoid(np.log(forward * backward / emission))
    previous_odds = np.roll(forward, 1) * transition * has_previous
    return marginals, marginals * previous_odds / (1 + previous_odds)


def has_previous_word(words: Words) -> np.ndarray:
    """Return a mask of the words that have a predecessor in the same text."""
    has_previous = np.ones(len(words) + 1, bool)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _extract_features(words: Words) -> list[np.ndarray]:
    """Hash each word, its stems, its suffix, and its left and right bigrams."""
    has_previous = has_previous_word(words)
    neighbours = (
        np.roll(words.hashes, 1) * has_previous,
        np.roll(words.hashes * has_previous, -1),
    )
    bigrams = (
        words.hashes + slots(neighbour, 63).view(np.uint64) for neighbour in neighbours
    )
    feature_hashes = (
        words.hashes,
        *map(words.affix_hashes, STEM_SIZES + _SUFFIX_SIZES),
        *bigrams,
    )
    return [
        slots(hashes, _HASH_BITS, salt) for salt, hashes in enumerate(feature_hashes)
    ]


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``odds[t] = (a[t] + b[t] * odds[t - 1]) / (1 + c[t] * odds[t - 1])`` from odds of 0.

    Two steps compose into one of the same form, so recursive halving replaces a sequential loop.
    """
    if len(a) < 2:
        return a.copy()
    (a0, b0, c0), (a1, b1, c1) = (
        [x[indexer] for x in (a, b, c)] for indexer in np.s_[:-1:2, 1::2]
    )
    scale = 1 + c1 * a0
    odds = np.empty_like(a)
    odds[0] = a[0]
    odds[1::2] = _solve_odds_recurrence(
        (a1 + b1 * a0) / scale, (a1 * c0 + b1 * b0) / scale, (c0 + c1 * b0) / scale
    )
    previous_odds = odds[1:-1:2]
    odds[2::2] = (a[2::2] + b[2::2] * previous_odds) / (1 + c[2::2] * previous_odds)
    return odds
