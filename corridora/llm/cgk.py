"""Locality-sensitive hashing (LSH) for the edit distance between word sequences.

At each step, the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) emits the word at a
pointer, and a random bit derived from the step and the word decides whether the pointer advances.
After an edit, two random walks diverge until they realign, so a small edit distance maps to a small
Hamming distance. Each LSH key samples a few positions of one walk; key collisions yield candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from corridora.llm.batches import sizes_to_offsets, concat_ranges
from corridora.llm.words import slots

_MAX_WINDOW_SIZE = 80
_SIZE_RATIO = 1.2
_KEYS_PER_WALK, _POSITIONS_PER_KEY = 4, 3
_TRIALS = 500
_WALK_COUNTS = (8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_FILTER_BITS = 20
_CELLS_PER_BATCH = 1 << 21


class Probe(NamedTuple):
    """An item's index in the caller's list (``number``), word ``hashes`` and maximum ``edits``."""

    number: int
    hashes: np.ndarray
    edits: int


def window_size(word_count: int) -> int:
    """Round an item's length down to a standard window size; long items span several windows."""
    chunk_size = word_count // math.ceil(word_count / _MAX_WINDOW_SIZE)
    return min(
        chunk_size,
        math.ceil(_SIZE_RATIO ** math.floor(math.log(chunk_size, _SIZE_RATIO))),
    )


class WindowIndex:
    """An LSH index of all items that share a window size.

    The number of walks is increased until the target ``recall`` is reached on synthetic passages,
    each an item with its maximum number of random edits. Recall is higher for passages with fewer
    edits, and exact matches are always found.
    """

    def __init__(self, size: int, probes: list[Probe], recall: float, seed: int):
        self.size = size
        rng = np.random.default_rng([seed, size])
        hashes = np.concatenate([probe.hashes for probe in probes])
        self._known_pairs = np.zeros(1 << _FILTER_BITS, bool)
        self._known_pairs[hash_bigrams(hashes)] = True
        # Some window of an item has at most the average edit count; an edit breaks up to two bigrams.
        max_edits = max(probe.edits // (len(probe.hashes) // size) for probe in probes)
        self._pairs_needed = size - 1 - 2 * max_edits
        anchors = [
            (probe.number, offset, start + offset)
            for probe, start in zip(
                probes, sizes_to_offsets([len(probe.hashes) for probe in probes])
            )
            for offset in (
                *range(0, len(probe.hashes) - size, size),
                len(probe.hashes) - size,
            )
        ]
        self._items, self._offsets, starts = np.array(anchors).T
        trials = [probes[i] for i in rng.integers(len(probes), size=_TRIALS)]
        passages = [_apply_random_edits(probe, rng) for probe in trials]
        for num_walks in _WALK_COUNTS:
            self._draw(num_walks, rng, hashes, starts)
            # Reserve half of the allowed miss rate as a margin for sampling error.
            if self._share_found(trials, passages) >= (1 + recall) / 2:
                return
        raise ValueError(f"A recall of {recall} is out of reach with so many edits")

    def candidates(
        self, hashes: np.ndarray, bigrams: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return candidate rows of text index, item index and estimated start word position.

        A window starts at every word. Windows with too few known bigrams to match any item are
        pruned before embedding, which introduces no false negatives.
        """
        hit_counts = np.zeros(len(hashes) + self.size, np.int32)
        hit_counts[1 : len(bigrams) + 1] = self._known_pairs.take(bigrams)
        hit_counts = np.cumsum(hit_counts, dtype=np.int32)
        window_hits = (
            hit_counts[self.size - 1 : self.size - 1 + len(hashes)]
            - hit_counts[: len(hashes)]
        )
        starts = np.flatnonzero(window_hits >= self._pairs_needed)
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        # Exclude bigrams from the next text, or results would depend on row order.
        has_enough_hits = (
            hit_counts[bounds[text_indices + 1] - 1] - hit_counts[starts]
            >= self._pairs_needed
        )
        starts = starts[has_enough_hits]
        text_indices = text_indices[has_enough_hits]
        results = [np.empty((0, 3), np.int64)]
        for batch_start, keys in self._keys(hashes, starts, bounds[text_indices + 1]):
            windows, columns = np.nonzero(
                self._known_keys.take(slots(keys, _FILTER_BITS))
            )
            keys = keys[windows, columns]
            low, high = (
                np.searchsorted(self._sorted_keys, keys, side)
                for side in ("left", "right")
            )
            anchors = self._key_anchors[concat_ranges(low, high - low)]
            num_anchors = len(self._items)
            collisions = np.unique(
                np.repeat(windows + batch_start, high - low) * num_anchors + anchors
            )
            windows, anchors = np.divmod(collisions, num_anchors)
            item_starts = starts[windows] - self._offsets[anchors]
            results.append(
                np.column_stack(
                    [text_indices[windows], self._items[anchors], item_starts]
                )
            )
        return np.vstack(results)

    def _draw(
        self,
        num_walks: int,
        rng: np.random.Generator,
        hashes: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        """Sample hash multipliers and key positions, then index the items' windows with them."""
        self.walks = num_walks
        num_steps = 2 * self.size
        sample_shape = (self.walks, _KEYS_PER_WALK, _POSITIONS_PER_KEY)
        self._coins = _random_odd_integers(rng, (num_steps, self.walks, 1))
        self._positions = rng.integers(num_steps, size=sample_shape)
        self._mixers = _random_odd_integers(rng, (*sample_shape, 1))
        keys = np.vstack(
            [keys for _, keys in self._keys(hashes, starts, starts + self.size)]
        )
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._key_anchors = (order // keys.shape[1]).astype(np.int32)
        self._known_keys = np.zeros(1 << _FILTER_BITS, bool)
        self._known_keys[slots(keys, _FILTER_BITS)] = True

    def _keys(
        self, hashes: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's first window index and its LSH keys, one row per window."""
        batch_size = _CELLS_PER_BATCH // (self._coins.size + self._positions.size) + 1
        stops = np.minimum(starts + self.size, text_ends)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            positions = starts[batch, None] + np.arange(self.size + 1)
            windows = hashes.take(positions, mode="clip") * (
                positions < stops[batch, None]
            )
            walk_indices = np.arange(self.walks)[:, None, None]
            keys = (
                self._embed(windows)[self._positions, walk_indices] * self._mixers
            ).sum(axis=2)
            yield batch_start, keys.reshape(-1, len(windows)).T

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window). Walks stop at a window's trailing 0."""
        pointers = np.tile(
            np.arange(0, windows.size, windows.shape[1]), (self.walks, 1)
        )
        embeddings = np.empty((len(self._coins), *pointers.shape), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embeddings[step] = windows.take(pointers)
            pointers += (embeddings[step] * multipliers).view(np.int64) < 0
        return embeddings

    def _share_found(self, trials: list[Probe], passages: list[np.ndarray]) -> float:
        hashes = np.concatenate(passages)
        bounds = sizes_to_offsets(list(map(len, passages)))
        text_indices, item_indices, _ = self.candidates(
            hashes, hash_bigrams(hashes), bounds
        ).T
        expected = np.array([probe.number for probe in trials])
        return len(
            np.unique(text_indices[item_indices == expected[text_indices]])
        ) / len(trials)


def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words."""
    return slots(hashes[:-1] ^ (hashes[1:] >> np.uint64(7)), _FILTER_BITS)


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...] | int
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(probe: Probe, rng: np.random.Generator) -> np.ndarray:
    """Insert, delete or substitute words at random, then pad both ends with random words."""
    words = probe.hashes.tolist()
    for position in sorted(
        rng.choice(len(words), probe.edits, replace=False), reverse=True
    ):
        num_deleted, num_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        words[position : position + num_deleted] = _random_odd_integers(
            rng, num_inserted
        ).tolist()
    prefix, suffix = _random_odd_integers(rng, (2, probe.edits + 1))
    return np.concatenate([prefix, np.array(words, np.uint64), suffix])
