"""Vectorised tokenisation into arrays of offsets and hashes, avoiding a Python object per word."""

import unicodedata

import numpy as np

from corridora.llm.batches import sizes_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xD6E8FEB86659FD93
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


class Words:
    """A batch of texts tokenised into case-folded runs of letters, digits and marks.

    Each CJK ideograph is a separate word. Words are indexed across the batch, with text ``i``
    spanning ``bounds[i]:bounds[i + 1]``. Equal words have equal 64-bit ``hashes`` across instances.
    """

    def __init__(self, texts: list[str]):
        casefolded = [text.casefold() for text in texts]
        self._texts = texts
        self._joined = " ".join(["", *casefolded, ""])
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in casefolded]) + 1
        codes = np.frombuffer(self._joined.encode("utf-32-le"), "<u4").astype(np.int64)
        class_lookup = np.bincount(codes).astype(bool).astype(np.uint8)
        class_lookup[class_lookup > 0] = [
            _classify_character(chr(code))
            for code in np.flatnonzero(class_lookup).tolist()
        ]
        char_classes = class_lookup.take(codes)
        is_boundary = (char_classes[:-1] != _LETTER) | (char_classes[1:] != _LETTER)
        self._starts = (
            np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR)) + 1
        )
        self._ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR)) + 1
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        # Prefix sums of code * BASE ** position allow hashing any substring in constant time.
        self._powers = _powers(len(codes))
        self._sums = codes.view(np.uint64)
        self._sums *= self._powers
        np.cumsum(self._sums, out=self._sums)
        self.hashes = self._hash(self._starts, self._ends)

    def __len__(self) -> int:
        return len(self.hashes)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self._texts)), np.diff(self.bounds))

    def affix_hashes(self, size: int) -> np.ndarray:
        """Hash each word's prefix of length ``size``, or its suffix if ``size`` is negative.

        Words no longer than the affix get 0.
        """
        hashes = np.zeros(len(self), np.uint64)
        word_indices = np.flatnonzero(self._ends - self._starts > abs(size))
        starts = (
            self._starts[word_indices] if size > 0 else self._ends[word_indices] + size
        )
        hashes[word_indices] = self._hash(starts, starts + abs(size))
        return hashes

    def spelled(self, first: int, stop: int) -> list[str]:
        """Return the words in the index range ``[first, stop)`` as case-folded strings."""
        spans = zip(self._starts[first:stop].tolist(), self._ends[first:stop].tolist())
        return [self._joined[start:end] for start, end in spans]

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word spans, in code points of the original text."""
        text_indices = np.searchsorted(self.bounds, first, "right") - 1
        base = self._text_starts[text_indices]
        starts = self._starts[first] - base
        ends = self._ends[last] - base
        for text_index in np.unique(text_indices).tolist():
            text = self._texts[text_index]
            if (
                len(text) + 1
                != self._text_starts[text_index + 1] - self._text_starts[text_index]
            ):
                # Case folding expanded the text (e.g. sharp s to "ss"), so remap the offsets.
                casefolded_offsets = sizes_to_offsets(
                    list(map(len, map(str.casefold, text)))
                )
                mask = text_indices == text_index
                starts[mask] = (
                    np.searchsorted(casefolded_offsets, starts[mask], "right") - 1
                )
                ends[mask] = np.searchsorted(casefolded_offsets, ends[mask])
        return starts, ends

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = len(self._powers) - 1
        span_sums = self._sums.take(ends - 1) - self._sums.take(starts - 1)
        return (
            span_sums
            * self._powers.take(last - starts)
            * np.uint64(pow(_HASH_BASE, 1 - last, 1 << 64))
        )


def slots(hashes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets, using a different mapping for each ``salt``."""
    multiplier = np.uint64(pow(_HASH_MIX_MULTIPLIER, salt + 1, 1 << 64))
    return ((hashes + np.uint64(1)) * multiplier >> np.uint64(64 - bits)).view(np.int64)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return _IDEOGRAPH if unicodedata.name(character, "").startswith("CJK") else _LETTER


def _powers(count: int) -> np.ndarray:
    offset_powers = np.uint64(_HASH_BASE) ** np.arange(1024, dtype=np.uint64)
    block_powers = np.uint64(_HASH_BASE) ** np.arange(0, count, 1024, dtype=np.uint64)
    return np.outer(block_powers, offset_powers).ravel()[:count]
