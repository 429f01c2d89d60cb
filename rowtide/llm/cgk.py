"""Approximate matching of word sequences under edit distance, using the CGK embedding.

At each step, a random walk emits the current word and advances if a random bit, determined by that
word and step, is set. Two walks misaligned by an edit soon resynchronize, so a small edit distance
maps to a small Hamming distance (Chakraborty, Goldenberg and Koucký, 2016). Sampling a few
coordinates of many walks gives locality-sensitive hash keys (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import expand_lengths
from rowtide.llm.minimisers import gram_hashes

MAX_WALKS = 1024
_KEYS_PER_WALK, _COORDINATES_PER_KEY = 8, 4
_TRIALS = 1000
_MAX_CELLS_PER_BATCH = 1 << 21


class RandomWalks:
    """Hash coefficients and sampled coordinates for `count` walks over `length`-word windows."""

    def __init__(self, length: int, count: int, seed: int):
        self.length, self.count = length, count

        # Use one RNG stream per array, so that adding walks does not change the earlier ones.
        def sample(stream_id: int, limit: int, *shape: int) -> np.ndarray:
            rng = np.random.default_rng([seed, length, stream_id])
            return rng.integers(limit, size=(count, *shape), dtype=np.uint64)

        # A walk takes two steps per word on average; further steps would mostly emit padding.
        self._coins = sample(0, 1 << 32, 2 * length).astype(np.uint32) | 1
        self._sampled = sample(1, 2 * length, _KEYS_PER_WALK, _COORDINATES_PER_KEY)
        self._weights = (
            sample(2, 1 << 32, *self._sampled.shape[1:], 1).astype(np.uint32) | 1
        )

    @classmethod
    def reaching(cls, recall: float, length: int, edits: int, seed: int) -> RandomWalks:
        """Return the fewest walks that reach `recall` on simulated windows with `edits` edits."""
        original, edited = _sample_edited_windows(
            length, edits, np.random.default_rng([seed, length])
        )
        count = 16
        while count <= MAX_WALKS:
            walks = cls(length, count, seed)
            hits = (
                (walks.keys(original) == walks.keys(edited))
                .reshape(_TRIALS, count, -1)
                .any(2)
            )
            recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recall_curve[-1] >= recall:
                return cls(length, int(np.argmax(recall_curve >= recall)) + 1, seed)
            count *= 2
        raise ValueError(
            f"a recall of {recall} is out of reach at {edits} edits in {length} words"
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted words, indexed by (step, walk, window), with 0 past a window's end."""
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(0, len(words), self.length + 1), (self.count, 1))
        embedded = np.empty((2 * self.length, *positions.shape), np.uint32)
        for emitted, multipliers in zip(embedded, self._coins.T):
            words.take(positions, out=emitted, mode="clip")
            positions += emitted * multipliers[:, None] >> 31
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of 32-bit LSH keys for each window."""
        walk_ids = np.arange(self.count)[:, None, None]
        num_batches = -(-windows.size * 2 * self.count // _MAX_CELLS_PER_BATCH)
        batch_keys = [
            (self.embed(batch)[self._sampled, walk_ids] * self._weights).sum(
                axis=2, dtype=np.uint32
            )
            for batch in np.array_split(windows, num_batches)
        ]
        return np.concatenate(batch_keys, axis=2).reshape(-1, len(windows)).T


class WindowIndex:
    """LSH index of equal-length windows of odd 32-bit word hashes, tolerating `max_edits` edits."""

    def __init__(
        self,
        windows: np.ndarray,
        bigrams: np.ndarray,
        max_edits: int,
        walks: RandomWalks,
    ):
        """Build the index. `bigrams` holds all bigram hashes of the passages the windows start."""
        self._walks = walks
        self._edits = max_edits
        self._grams = _BloomFilter(bigrams)
        keys = walks.keys(windows)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)
        self._known = _BloomFilter(self._keys)

    def collisions(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window starts in `words` and the ids of indexed windows they share a key with.

        An edit changes at most two bigrams. Windows with more unknown bigrams than the allowed
        edits can explain cannot match any indexed window, so they are pruned before embedding.
        """
        length = self._walks.length
        prefix_sums = np.append(
            0, np.cumsum(self._grams.may_hold(bigrams), dtype=np.int32)
        )
        bigram_hits = (
            prefix_sums[length - 1 :] - prefix_sums[: len(prefix_sums) - length + 1]
        )
        starts = np.flatnonzero(bigram_hits >= length - 1 - 2 * self._edits)
        batch_size = _MAX_CELLS_PER_BATCH // (self._walks.count * _KEYS_PER_WALK)
        for low in range(0, len(starts), batch_size):
            batch = starts[low : low + batch_size]
            keys = self._walks.keys(words[batch[:, None] + np.arange(length)])
            window, column = self._known.may_hold(keys).nonzero()
            keys = keys[window, column]
            first = self._keys.searchsorted(keys)
            hit, offset = expand_lengths(self._keys.searchsorted(keys, "right") - first)
            packed_pairs = np.unique(
                batch[window[hit]] << 32 | self._owners[first[hit] + offset]
            )
            yield packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def bigram_hashes(words: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each pair of consecutive words."""
    return (gram_hashes(words, 2) >> 32).astype(np.uint32)


class _BloomFilter:
    """An approximate set of 32-bit hashes, with false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 32 - bits
        self._marks = np.zeros(1 << bits, bool)
        self._marks[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._marks.take(hashes >> self._shift)


def _sample_edited_windows(
    length: int, edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows and copies with random word substitutions, insertions or deletions."""

    def sample_words(width: int) -> np.ndarray:
        return rng.integers(1 << 32, size=(_TRIALS, width), dtype=np.uint32) | 1

    original = edited = sample_words(length + edits)
    columns = np.arange(length + edits)
    for _ in range(edits):
        position, shift = (
            rng.integers(*span, (_TRIALS, 1)) for span in ((0, length), (-1, 2))
        )
        source_columns = np.clip(
            columns + shift * (columns >= position), 0, columns[-1]
        )
        edited = np.take_along_axis(edited, source_columns, axis=1)
        edited = np.where((columns == position) & (shift < 1), sample_words(1), edited)
    return original[:, :length], edited[:, :length]
