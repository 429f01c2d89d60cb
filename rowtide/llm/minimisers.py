"""Minimisers: sliding-window signatures shared by identical windows and by most adjacent ones.

A window's minimiser is the n-gram with the lowest hash in that window (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004).
"""

from collections.abc import Callable

import numpy as np

from rowtide.llm.arrays import HASH_MULTIPLIER, changes

# Periodic text keeps the same minimiser indefinitely, so split runs at about this many windows.
_MAX_RUN_LENGTH = 1024
# Number of windows processed at a time, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def gram_hashes(symbols: np.ndarray, gram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of `gram_size` symbols."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        combined = left * np.uint64(pow(int(HASH_MULTIPLIER), width, 1 << 64))
        combined += right
        return combined

    return _sliding_reduce(symbols * HASH_MULTIPLIER, gram_size, combine_hashes)


def minimiser_runs(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> dict[str, np.ndarray]:
    """Group consecutive windows into runs with the same `minimiser`. Requires at least one window.

    Each run belongs to one `text` and covers `count` windows starting at `first`. A run can contain
    duplicate windows only if its minimiser occurs at multiple positions (`places` > 1).
    """
    n_windows = len(symbols) - window_size + 1
    chunks = [
        _select_minimisers(symbols, i, window_size, gram_size)
        for i in range(0, n_windows, _CHUNK_SIZE)
    ]
    window_starts, gram_positions, minimisers = map(np.concatenate, zip(*chunks))
    position_changed = changes(gram_positions)
    window_starts = window_starts[position_changed]
    minimisers = minimisers[position_changed]

    starts = np.sort(np.append(window_starts, offsets[offsets < n_windows]))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], n_windows), offsets[text_idx + 1] - window_size + 1
        )
        - starts
    )
    starts = starts[counts > 0]
    text_idx = text_idx[counts > 0]
    counts = counts[counts > 0]
    minimisers = minimisers[np.searchsorted(window_starts, starts, "right") - 1]

    relative_starts = starts - offsets[text_idx]
    run_starts = np.flatnonzero(
        changes(text_idx, minimisers, relative_starts // _MAX_RUN_LENGTH)
    )
    return {
        "text": text_idx[run_starts],
        "minimiser": minimisers[run_starts].view(np.int64),
        "first": relative_starts[run_starts],
        "count": np.add.reduceat(counts, run_starts),
        "places": np.diff(run_starts, append=len(text_idx)),
    }


def _select_minimisers(
    symbols: np.ndarray, start: int, window_size: int, gram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, n-gram position and hash for each minimiser change in one chunk."""
    hashes = gram_hashes(
        symbols[start : start + _CHUNK_SIZE + window_size - 1], gram_size
    )
    keys = hashes & ~_POSITION_MASK
    keys |= np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(
        keys,
        window_size - gram_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    window_starts = np.flatnonzero(changes(min_keys))
    gram_positions = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
    return window_starts + start, gram_positions + start, hashes[gram_positions]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values
