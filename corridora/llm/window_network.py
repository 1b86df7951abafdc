"""A small neural network that predicts a masked word from a symmetric context window.

The context embeddings feed one tanh layer. The output is a hierarchical softmax: each word is a
path through a Huffman tree, with a logistic classifier at each internal node. Probabilities sum to
one over the whole vocabulary, while a prediction costs only about a dozen dot products.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from corridora.llm.batches import sizes_to_offsets, concat_ranges
from corridora.llm.logistic import sigmoid

_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class HuffmanTree:
    """Huffman paths for all words, stored in flat arrays.

    The path of word ``i`` is the ``depths[i]`` entries at offset ``starts[i]`` in ``forks``
    (internal node indices) and ``signs`` (branch directions).
    """

    starts: np.ndarray
    depths: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray


def build_huffman_tree(counts: list[int]) -> HuffmanTree:
    """Build a Huffman tree whose internal-node log-odds reproduce the word frequencies."""
    vocab_size = len(counts)
    heap = sorted(zip(counts, range(vocab_size)))
    parents, branch_signs = np.zeros((2, 2 * vocab_size - 1), np.int64)
    log_odds = np.zeros(vocab_size - 1, np.float32)
    for parent in range(vocab_size - 1):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        branch_signs[left], branch_signs[right], log_odds[parent] = (
            -1,
            1,
            np.log(right_count / left_count),
        )
        heapq.heappush(heap, (left_count + right_count, vocab_size + parent))
    steps = [np.empty((2, 0), np.int64)]
    frontier = np.tile(np.arange(vocab_size), (2, 1))
    while (frontier := frontier[:, frontier[1] != 2 * vocab_size - 2]).size:
        steps.append(frontier)
        frontier = np.stack([frontier[0], vocab_size + parents[frontier[1]]])
    word_ids, nodes = np.hstack(steps)
    nodes = nodes[np.argsort(word_ids, kind="stable")]
    depths = np.bincount(word_ids, minlength=vocab_size)
    internal_nodes = parents[nodes].astype(np.int32)
    signs = branch_signs[nodes].astype(np.int8)
    return HuffmanTree(
        sizes_to_offsets(depths), depths, internal_nodes, signs, log_odds
    )


@dataclass(frozen=True)
class WindowNetwork:
    """A network with all ``weights`` in one flat vector. The padding ID is the vocabulary size."""

    tree: HuffmanTree
    reach: int
    width: int
    hidden: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, tree: HuffmanTree, radius: int, embed_dim: int, hidden_dim: int, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts the unigram distribution regardless of context."""
        vocab_size = len(tree.depths)
        size = (vocab_size + 1) * embed_dim + (
            2 * radius * embed_dim + vocab_size - 1
        ) * hidden_dim
        network = cls(tree, radius, embed_dim, hidden_dim, np.zeros(size, np.float32))
        embeddings, hidden_weights, output_weights = network.layers()
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.05, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        output_weights[:, -1] = tree.log_odds
        return network

    def layers(self) -> list[np.ndarray]:
        """Return views of the embedding, hidden and output (one row per internal node) weights."""
        num_embedding_weights = (len(self.tree.depths) + 1) * self.width
        num_hidden_weights = 2 * self.reach * self.width * self.hidden
        parts = np.split(
            self.weights,
            [num_embedding_weights, num_embedding_weights + num_hidden_weights],
        )
        widths = (self.width, self.hidden, self.hidden)
        return [part.reshape(-1, width) for part, width in zip(parts, widths)]

    def padded(
        self, word_ids: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both ends of each text and return the token sequence and each word's position."""
        positions = np.arange(len(word_ids)) + (text_indices + 1) * self.reach
        tokens = np.full(
            positions.max(initial=0) + self.reach + 1, len(self.tree.depths)
        )
        tokens[positions] = word_ids
        return tokens, positions

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the word at each position, given only its context."""
        layers = self.layers()
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _WORDS_PER_BATCH):
            batch = positions[start : start + _WORDS_PER_BATCH]
            state = _ForwardPass(self, layers, tokens, batch)
            losses = np.maximum(-state.margins, 0) + np.log(
                1 + np.exp(-np.abs(state.margins))
            )
            log_probs[start : start + len(batch)] = -np.bincount(
                state.owners, losses, len(batch)
            )
        return log_probs


class AdaGradTrainer:
    """Trains a network in place using AdaGrad, with one step size per row of each layer."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self._network, self._rate = network, learning_rate
        self._layers = network.layers()
        self._squares = [np.ones(len(layer), np.float32) for layer in self._layers]

    def step(self, tokens: np.ndarray, positions: np.ndarray) -> None:
        """Take one gradient ascent step on the log-likelihood of the words at ``positions``."""
        state = _ForwardPass(self._network, self._layers, tokens, positions)
        grad_logits = (state.signs * sigmoid(-state.margins))[:, None]
        grad_hidden = _sum_by_row(
            state.owners, grad_logits * state.fork_rows, len(positions)
        )
        grad_hidden *= 1 - state.hidden**2
        grad_inputs = (grad_hidden @ self._layers[1].T).reshape(-1, self._network.width)
        self._update(0, state.context.ravel(), grad_inputs)
        self._update(1, np.arange(len(self._layers[1])), state.inputs.T @ grad_hidden)
        self._update(2, state.forks, grad_logits * state.hidden_rows)

    def _update(self, layer: int, rows: np.ndarray, grads: np.ndarray) -> None:
        rows, inverse_indices = np.unique(rows, return_inverse=True)
        grads = _sum_by_row(inverse_indices, grads, len(rows))
        self._squares[layer][rows] += np.einsum("ij,ij->i", grads, grads)
        step_sizes = self._rate / np.sqrt(self._squares[layer][rows, None])
        self._layers[layer][rows] += step_sizes * grads


class _ForwardPass:
    """Forward pass for a batch of positions. The last hidden unit is fixed at 1 as a bias term."""

    def __init__(
        self,
        network: WindowNetwork,
        layers: list,
        tokens: np.ndarray,
        positions: np.ndarray,
    ):
        (embeddings, hidden_weights, output_weights), tree, radius = (
            layers,
            network.tree,
            network.reach,
        )
        self.context = tokens.take(
            positions[:, None] + [*range(-radius, 0), *range(1, radius + 1)]
        )
        self.inputs = embeddings.take(self.context, axis=0).reshape(len(positions), -1)
        self.hidden = np.tanh(self.inputs @ hidden_weights)
        self.hidden[:, -1] = 1
        targets = tokens[positions]
        path_indices = concat_ranges(tree.starts[targets], tree.depths[targets])
        self.owners = np.repeat(np.arange(len(positions)), tree.depths[targets])
        self.forks = tree.forks.take(path_indices)
        self.signs = tree.signs.take(path_indices)
        self.fork_rows = output_weights.take(self.forks, axis=0)
        self.hidden_rows = self.hidden.take(self.owners, axis=0)
        self.margins = self.signs * np.einsum(
            "ij,ij->i", self.fork_rows, self.hidden_rows
        )


def _sum_by_row(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    width = values.shape[1]
    sums = np.zeros(num_rows * width, np.float32)
    np.add.at(sums, (rows[:, None] * width + np.arange(width)).ravel(), values.ravel())
    return sums.reshape(num_rows, width)
