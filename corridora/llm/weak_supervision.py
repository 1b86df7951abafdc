"""Estimate labeler accuracy from agreement between labelers, without ground truth."""

import numpy as np

from corridora.llm.logistic import sigmoid

_STEPS = 200
_PRIOR_VOTES = 20
_LOWEST, _HIGHEST = 0.55, 0.995


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy using expectation-maximisation.

    Each row of ``votes`` is a pattern of +1, -1 and 0 (abstain), observed ``counts`` times.
    Labelers are assumed to make independent errors and to be better than chance. ``priors`` act as
    small pseudo-counts, so they dominate only when the data is uninformative.
    """
    reliabilities = priors
    # Single-vote patterns say nothing about agreement and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(_STEPS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        accuracies = (correct + _PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        reliabilities = accuracies.clip(_LOWEST, _HIGHEST)
    return reliabilities


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that the true label is +1 for each vote pattern."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
