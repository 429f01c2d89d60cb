"""Flat array representations of text batches for vectorized byte and word processing."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        yield from _split_by_key(batch, end_offsets // max_bytes)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches by the numeric column `key`. Rows must already be sorted by that column."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_by_key(batch, batch[key].to_numpy())
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item lengths, return each element's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        item_indices,
        np.arange(len(item_indices)) - lengths_to_offsets(lengths)[item_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * HASH_MULTIPLIER
    return (values ^ (values >> 29)) * HASH_MULTIPLIER


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive bounds."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


class ByteBatch:
    """A batch of texts flattened into a byte array. Text i starts at byte `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def symbols(self) -> np.ndarray:
        return self.data

    def strings(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return _slices(self.data.tobytes(), starts, stops)

    def keeping(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Filter each text's bytes by `mask`. `counts` is the number of selected bytes per text."""
        return binary_array(self.data[mask], lengths_to_offsets(counts))


class WordBatch:
    """A batch of texts flattened into a word sequence. Text i starts at word `bounds[i]`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        terminated = ByteBatch(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(terminated.data.tobytes().translate(to_spaces), np.uint8)
        in_word = data != ord(" ")
        is_terminator = np.zeros_like(in_word)
        is_terminator[1:] = in_word[:-1] > in_word[1:]
        self.bounds = np.searchsorted(np.flatnonzero(is_terminator), terminated.bounds)
        # Every word is followed by exactly one space, so consecutive words form a contiguous slice.
        self._data = data[in_word | is_terminator]
        self._starts = np.append(0, np.flatnonzero(self._data == ord(" ")) + 1)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self._data), "<u8", padded, strides=1)
        starts = self._starts[:-1]
        lengths = np.diff(self._starts) - 1

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (windows[offsets] << unused_bits >> unused_bits)
                + remaining.view(np.uint64) * HASH_MULTIPLIER
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        item_indices, chunk_indices = expand_lengths((lengths[long_words] - 1) // 8)
        word_indices = long_words[item_indices]
        chunk_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def strings(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each non-empty range, joined by single spaces."""
        return _slices(
            self._data.tobytes(), self._starts[starts], self._starts[stops] - 1
        )

    def keeping(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Filter each text's words by `mask` and join them with single spaces.

        `counts` is the number of selected words per text.
        """
        lengths = np.diff(self._starts)
        bounds = lengths_to_offsets(lengths[mask])[lengths_to_offsets(counts)]
        terminated = binary_array(self._data[np.repeat(mask, lengths)], bounds)
        return pc.binary_replace_slice(terminated, -1, len(self._data), b"")


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise([*np.flatnonzero(changes(keys)), len(batch)]):
        yield batch.slice(start, stop - start)


def _slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
