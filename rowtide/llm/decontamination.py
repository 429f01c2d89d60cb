"""Detect documents that contain an exact or approximate match of a benchmark item.

At every word position of every text, windows about as long as the items are looked up in a CGK
index. Each candidate is then verified by exact edit distance. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import WordBatch, changes, expand_lengths, split_batches_by_size
from rowtide.llm.cgk import RandomWalks, WindowIndex, bigram_hashes
from rowtide.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    map_texts,
    broadcast_object,
    select_texts,
)
from rowtide.toolkit.scratch import materialize

# Each item uses the longest window that fits. Longer items are indexed in segments; by the
# pigeonhole principle, at least one segment has no more than its share of the edits.
WINDOW_LENGTHS = (1, 2, 3, 4, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, item_words int, edits int, end_word int"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    target_recall: float = 0.99,
    min_words: int = 5,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each document and benchmark item that it contains.

    The output columns are `doc_id`, `item_id`, `item_words`, `edits` and `end_word`.

    Words are runs of letters and digits, or single characters in scripts without spaces; matching
    is case-insensitive. A document contains an item of `benchmark` (`item_id`, `text`) if the
    word-level edit distance to one of its passages is at most `max_edit_rate` times the item's
    word count. `edits` is the exact distance of the best passage found, the earliest on a tie, and
    `end_word` is that passage's exclusive end offset.

    Exact matches are always found. Matches at the maximum distance are found with a probability of
    roughly `target_recall` or higher. Items are processed in blocks, with one scan of the documents
    per block. A block holds at most `block_bytes` plus one item, which bounds the broadcast size.

    Null items and items with fewer than `min_words` words are not evidence of contamination and
    never match. Neither do null or empty texts. Rows and items with null or duplicate ids are each
    matched by their own text, and identical items are deduplicated.
    """
    settings = max_edit_rate, target_recall, min_words, seed
    return _find_matches(docs, benchmark, block_bytes, settings).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    target_recall: float = 0.99,
    min_words: int = 5,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    matches = _find_matches(
        docs, benchmark, block_bytes, (max_edit_rate, target_recall, min_words, seed)
    )
    return join_on_row_key(docs, matches.select(ROW_KEY), "left_anti")


def find_best_match(item: Sequence[bytes], words: Sequence[bytes]) -> tuple[int, int]:
    """Return the minimum edit distance from `item` to a passage of `words`, and its earliest end.

    Bit i of `vp` or `vn` marks a positive or negative vertical delta in the distance matrix at the
    item's word i; `hp` and `hn` hold the horizontal deltas, and `d0` the zero diagonal deltas
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    last_bit = len(item) - 1
    full_mask = (1 << len(item)) - 1
    vp = full_mask
    vn = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        eq = word_masks.get(word, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        best = min(best, (distance, end))
    return best


class _ItemIndex:
    """Index over one block of benchmark items, with a `WindowIndex` per window length."""

    def __init__(
        self,
        items: pa.Table,
        edit_rate: float,
        recall: float,
        min_words: int,
        seed: int,
    ):
        self.item_ids = items["item_id"].combine_chunks()
        words = _normalize_words(items["text"].combine_chunks())
        hashes = _hash_words(words)
        self.sizes = np.diff(words.bounds)
        self.allowed = (self.sizes * edit_rate + 1e-9).astype(np.int64)
        eligible = np.flatnonzero(self.sizes >= max(min_words, 1))
        normalized_texts = words.strings(
            words.bounds[eligible], words.bounds[eligible + 1]
        )
        self._spelled = dict(zip(eligible.tolist(), normalized_texts))

        num_segments = -(-self.sizes // WINDOW_LENGTHS[-1])
        eligible_idx, segment = expand_lengths(num_segments[eligible])
        item = eligible[eligible_idx]
        start, stop = (
            (segment + edge) * self.sizes[item] // num_segments[item] for edge in (0, 1)
        )
        lengths = np.take(
            WINDOW_LENGTHS, np.searchsorted(WINDOW_LENGTHS, stop - start, "right") - 1
        )
        first_word = words.bounds[item] + start
        edits = self.allowed[item] // num_segments[item]
        self._indexes = []
        for length in np.unique(lengths).tolist():
            mask = lengths == length
            max_edits = int(edits[mask].max())
            segment_idx, offset = expand_lengths((stop - start)[mask] - 1)
            bigrams = bigram_hashes(hashes)[first_word[mask][segment_idx] + offset]
            windows = hashes[first_word[mask, None] + np.arange(length)]
            index = WindowIndex(
                windows,
                bigrams,
                max_edits,
                RandomWalks.reaching(recall, length, max_edits, seed),
            )
            self._indexes.append((index, item[mask], start[mask]))

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching (row, item) to the edit distance and end offset of its best passage."""
        words, best_matches = _normalize_words(texts), {}
        rows, items, starts, stops = self._suspects(words)
        passages = map(bytes.split, words.strings(starts, stops))
        for row, item, start, passage in zip(
            rows.tolist(), items.tolist(), starts, passages
        ):
            item_words = self._spelled[item].split()
            # Each word missing from the passage costs an edit, which prunes most false positives.
            if len(set(item_words).difference(passage)) > self.allowed[item]:
                continue
            edits, end = find_best_match(item_words, passage)
            if edits <= self.allowed[item]:
                match = edits, int(start - words.bounds[row]) + end
                best_matches[row, item] = min(
                    best_matches.get((row, item), match), match
                )
        return best_matches

    def _suspects(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return the row, item and word range of each candidate, merging overlapping ranges."""
        # Pad the hashes: a match with deletions may be shorter than its window, even at the end.
        hashes = np.append(_hash_words(words), np.ones(WINDOW_LENGTHS[-1], np.uint32))
        bigrams = bigram_hashes(hashes)
        candidates = [np.zeros((3, 0), np.int64)]
        for index, items, offsets in self._indexes:
            for position, window in index.collisions(hashes, bigrams):
                candidates.append(
                    np.stack([position, items[window], position - offsets[window]])
                )
        candidates = np.hstack(candidates)
        position, item, item_start = candidates[:, candidates[0] < words.bounds[-1]]

        row = np.searchsorted(words.bounds, position, "right") - 1
        order = np.lexsort((item_start, item, row))
        row = row[order]
        item = item[order]
        item_start = item_start[order]
        margin = 2 * self.allowed[item]
        start = np.maximum(item_start - margin, words.bounds[row])
        stop = np.minimum(item_start + self.sizes[item] + margin, words.bounds[row + 1])
        is_first = changes(row, item) | (start > np.roll(stop, 1))
        return (
            row[is_first],
            item[is_first],
            start[is_first],
            stop[np.roll(is_first, -1)],
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int, settings: tuple
) -> DataFrame:
    valid_text = F.make_valid_utf8("text").alias("text")
    texts = select_texts(docs).select(*ROW_KEY, valid_text)
    items = benchmark.select(F.col("item_id").cast("bigint"), valid_text)
    items = items.dropna(subset="text").distinct()
    num_blocks = _count_blocks(items, block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(_block_id(num_blocks) == block_id)
        index_bc = broadcast_object(
            docs.sparkSession, _ItemIndex(block_items.toArrow(), *settings)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = index_bc.value
            for batch in split_batches_by_size(batches, "text"):
                if best_matches := index.search(batch["text"]):
                    (row, item), (edits, end) = np.transpose(
                        list(best_matches.items()), (1, 2, 0)
                    )
                    metrics = np.stack([index.sizes[item], edits, end]).astype(np.int32)
                    keys = [
                        *batch.select(ROW_KEY).take(row).columns,
                        index.item_ids.take(item),
                    ]
                    column_names = [
                        *ROW_KEY,
                        "item_id",
                        "item_words",
                        "edits",
                        "end_word",
                    ]
                    yield pa.record_batch([*keys, *metrics], column_names)

        matches = materialize(map_texts(texts, search_partition, _MATCH_SCHEMA))
        index_bc.destroy()
        return matches

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _count_blocks(items: DataFrame, block_bytes: int) -> int:
    size, num_blocks = F.octet_length("text") + 1, 1
    while True:
        loads = items.groupBy(_block_id(num_blocks)).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_load = loads.agg(F.max("load")).first()[0] or 0
        if max_load <= block_bytes:
            return num_blocks
        num_blocks = ceil(num_blocks * max_load / block_bytes)


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))


def _normalize_words(texts: pa.Array) -> WordBatch:
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    return WordBatch(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 "), _SEPARATORS
    )


def _hash_words(words: WordBatch) -> np.ndarray:
    return (words.symbols() >> 32).astype(np.uint32) | 1
