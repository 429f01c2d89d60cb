"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting (SA-IS).

A suffix is *S-type* if it is smaller than the next one, and *L-type* otherwise. An *LMS* suffix
(stored in `valleys`) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are
sorted, a forward pass over a priority queue sorts the L-type suffixes, and a backward pass the
S-type ones. The LMS order comes from the suffix array of a reduced text, at most half as long, in
which each LMS substring is replaced by its rank (Nong, Zhang and Chan, 2009; Bingmann, Fischer and
Osipov, "Inducing suffix and LCP arrays in external memory", 2013). Queues and arrays are allocated
in a `Workspace` and read one block at a time.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow.compute as pc

from rowtide.llm.arrays import binary_array, changes, expand_lengths
from rowtide.llm.external import PagedQueue, Workspace

# A suffix tuple is packed into one integer: the suffix's position in the high bits, and its LCP
# with the previous tuple's suffix in the low bits.
LCP_BITS = 16
MAX_DEPTH = (1 << LCP_BITS) - 1
MAX_SYMBOLS = (1 << 30) - 1
# LMS substrings are ranked in memory if the text length is at most this multiple of `memory_items`.
_SYMBOLS_PER_ITEM = 4

Blocks = Iterator[np.ndarray]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
) -> Blocks:
    """Return all suffix tuples in sorted order, with LCP values capped at `depth` symbols."""
    if depth > MAX_DEPTH or not 0 < len(text) <= MAX_SYMBOLS:
        raise ValueError(f"cannot sort {len(text)} symbols to a depth of {depth}")
    level = _RecursionLevel(text, alphabet_size, workspace)
    ranks, num_distinct = level.name_valleys()
    if num_distinct < len(ranks):
        # Each rank represents at least two symbols, so half the depth is enough.
        reduced = sort_suffixes(ranks, num_distinct, (depth + 1) // 2, workspace)
    else:
        by_rank = workspace.zeros(len(ranks), np.int64)
        for block in workspace.blocks(len(ranks)):
            by_rank[ranks[block]] = np.arange(block.start, block.stop) << LCP_BITS
        reduced = (by_rank[block] for block in workspace.blocks(len(ranks)))
    return level.induce(level.lift(reduced, depth), depth)


class _RecursionLevel:
    """The text at one recursion level, with each suffix assigned to a bucket.

    A bucket holds the suffixes with the same leading symbol, leading run length and type (L or S).
    This allows a whole run of a symbol to be induced at once from the suffix that follows it.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: Workspace):
        self.text, self.space = text, workspace
        self.bucket = runs = _signed_run_lengths(text, workspace)
        max_run = workspace.zeros(alphabet_size, np.int32)
        for block in workspace.blocks(len(text)):
            np.maximum.at(max_run, text[block], np.abs(runs[block]))
        first_bucket = _starts(
            (2 * max_run[b] for b in workspace.blocks(alphabet_size)), workspace
        )

        # Signed length of the preceding run at each run start and at the text's end; 0 elsewhere.
        self.before = workspace.zeros(len(text) + 1, np.int32)
        self.sizes = workspace.zeros(first_bucket[-1], np.int64)
        self.forward_sizes = workspace.zeros(first_bucket[-1], np.int64)
        for block in workspace.blocks(len(text)):
            run = runs[block].copy()
            symbol = text[block].astype(np.int64)
            run_starts = np.flatnonzero(symbol != _shift_symbols(text, block, -1))
            self.before[block.start + run_starts + np.abs(run[run_starts])] = run[
                run_starts
            ]
            bucket = self.bucket[block] = (
                first_bucket[symbol + (run > 0)] - run - (run < 0)
            )
            np.add.at(self.sizes, bucket, 1)
            np.add.at(
                self.forward_sizes, bucket[(run < 0) | (self.before[block] < 0)], 1
            )
        self.valleys = workspace.join(
            self._find_valleys(first_bucket, max_run), np.int32
        )

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        if not len(self.valleys):
            return self.valleys, 0
        fits_in_memory = len(self.text) <= _SYMBOLS_PER_ITEM * self.space.memory_items
        return self._name_in_memory() if fits_in_memory else self._name_by_induction()

    def _name_in_memory(self) -> tuple[np.ndarray, int]:
        """Encode each LMS substring as its suffixes' bucket ids and rank the distinct encodings."""
        encoded = np.insert(
            self.bucket, self.valleys, self.bucket[self.valleys]
        ).byteswap(True)
        starts = self.valleys + np.arange(1, len(self.valleys) + 1)
        substrings = binary_array(
            encoded, np.append(starts, len(encoded))
        ).dictionary_encode()
        ranks = pc.rank(substrings.dictionary).to_numpy().astype(np.int32) - 1
        return ranks[substrings.indices.to_numpy()], len(ranks)

    def _name_by_induction(self) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings by induced sorting, which works from LMS seeds in any order."""
        lms, workspace = self.valleys, self.space
        lms_index = workspace.zeros(len(self.text) // 2 + 1, np.int32)
        for block in workspace.blocks(len(lms)):
            lms_index[lms[block] >> 1] = np.arange(block.start, block.stop)
        ranks = workspace.zeros(len(lms), np.int32)
        num_distinct = 0
        previous = len(lms) - 1

        seeds = (
            lms[b].astype(np.int64) << LCP_BITS for b in workspace.blocks(len(lms))
        )
        for tuples in self.induce(seeds, 0):
            positions = tuples >> LCP_BITS
            indices = lms_index[positions >> 1]
            indices = np.append(previous, indices[lms[indices] == positions])
            # The last substring has no closing LMS position and is unique; it gets length 0.
            starts = lms[indices]
            ends = lms.take(indices + 1, mode="clip")
            lengths = ends - starts
            is_new = changes(lengths, self.bucket[ends])[1:] | (lengths[1:] == 0)
            limits = np.where(is_new, 0, lengths[1:])
            is_new |= self._common_prefix(starts[:-1], starts[1:], limits) < limits
            ranks[indices[1:]] = num_distinct - 1 + np.cumsum(is_new)
            num_distinct = num_distinct + int(is_new.sum())
            previous = indices[-1]
        return ranks, num_distinct

    def lift(self, reduced: Blocks, depth: int) -> Blocks:
        """Map the sorted suffix tuples of the reduced text back to LMS tuples of this text."""
        previous = len(self.text)
        for tuples in reduced:
            indices = tuples >> LCP_BITS
            reduced_lcp = tuples & MAX_DEPTH
            current = self.valleys[indices].astype(np.int64)
            preceding = np.append(previous, current[:-1])
            previous = current[-1]
            min_lcp = np.minimum(self.valleys[indices + reduced_lcp] - current, depth)
            extra_lcp = self._common_prefix(
                current + min_lcp, preceding + min_lcp, depth - min_lcp
            )
            yield current << LCP_BITS | min_lcp + extra_lcp

    def induce(self, lms_tuples: Blocks, depth: int) -> Blocks:
        """Return all suffix tuples in the order induced by `lms_tuples`."""
        return self._sweep(
            map(self._falling, self._sweep(lms_tuples, depth, True)), depth, False
        )

    def _sweep(self, seeds: Blocks, depth: int, forward: bool) -> Blocks:
        """Run one induction pass and return all popped tuples in reverse order.

        Tuples are popped in order, and each pushes its preceding run if that comes later in the pass.
        """
        sizes = self.forward_sizes if forward else self.sizes[::-1]
        next_slot = _starts(
            (sizes[block] for block in self.space.blocks(len(sizes))), self.space
        )
        queue = PagedQueue(int(next_slot[-1]), self.space)
        lcp_tracker = _LcpTracker(len(sizes), depth, self.space)

        def assign_slots(
            positions: np.ndarray, nearly_sorted: bool = False
        ) -> tuple[np.ndarray, ...]:
            """Stably sort by bucket; return the order, buckets, bucket-start mask and priorities."""
            buckets = self.bucket[positions].astype(np.int64)
            indices = np.arange(len(positions))
            keys = (buckets if forward else len(sizes) - 1 - buckets) << 32 | indices
            keys.sort(kind="stable" if nearly_sorted else None)
            buckets = keys >> 32
            is_first = changes(buckets)
            priorities = (
                next_slot[buckets] + indices - np.maximum.accumulate(indices * is_first)
            )
            next_slot[buckets] = priorities + 1
            return keys & 0xFFFFFFFF, buckets, is_first, priorities

        for tuples in seeds:
            order, _, _, priorities = assign_slots(
                tuples >> LCP_BITS, nearly_sorted=True
            )
            queue.push(priorities, tuples[order])

        empty_suffix = [np.array([len(self.text) << LCP_BITS])] if forward else []
        previous = len(self.text)
        for tuples in chain(empty_suffix, queue.drain()):
            positions = tuples >> LCP_BITS
            if depth:
                self._mend_bucket_edges(tuples, positions, previous, depth)
                previous = positions[-1]
                lcp_tracker.advance(tuples & MAX_DEPTH)
            run_lengths = -self.before[positions] if forward else self.before[positions]
            (source,) = (run_lengths > 0).nonzero()
            if len(source):
                steps = run_lengths[source]
                if steps.max() > 1:
                    run_idx, offset = expand_lengths(steps)
                    source, steps = source[run_idx], offset + 1
                induced = positions[source] - steps
                order, buckets, is_first, priorities = assign_slots(induced)
                new_tuples = induced[order] << LCP_BITS
                if depth:
                    lcp = lcp_tracker.since_last_push(buckets, is_first, source[order])
                    new_tuples |= np.where(
                        lcp < 0, 0, np.minimum(lcp + steps[order], depth)
                    )
                queue.push(priorities, new_tuples)
        return _reverse_tuples(queue.items, self.space)

    def _mend_bucket_edges(
        self, tuples: np.ndarray, positions: np.ndarray, previous: int, depth: int
    ) -> None:
        """Recompute the LCP values at bucket boundaries in place.

        A bucket's first tuple is pushed before its predecessor is known, but they may share a run.
        """
        (boundaries,) = (tuples & MAX_DEPTH == 0).nonzero()
        current = positions[boundaries]
        preceding = np.concatenate(([previous], positions))[boundaries]
        matches = self.text.take(current, mode="clip") == self.text.take(
            preceding, mode="clip"
        )
        if matches.any():
            tuples[boundaries[matches]] |= self._common_prefix(
                current[matches], preceding[matches], depth
            )

    def _falling(self, tuples: np.ndarray) -> np.ndarray:
        """Keep the L-type suffixes, resetting the LCP of any that may have followed an LMS suffix."""
        positions = tuples >> LCP_BITS
        is_l_type = self.bucket[positions] >= self.bucket.take(
            positions + 1, mode="clip"
        )
        return np.where(changes(is_l_type), tuples & ~MAX_DEPTH, tuples)[is_l_type]

    def _find_valleys(self, first_bucket: np.ndarray, max_run: np.ndarray) -> Blocks:
        for block in self.space.blocks(len(self.text)):
            positions = block.start + np.flatnonzero(self.before[block] < 0)
            symbol = self.text[positions]
            yield positions[
                self.bucket[positions] >= first_bucket[symbol] + max_run[symbol]
            ]

    def _common_prefix(self, a: np.ndarray, b: np.ndarray, limits) -> np.ndarray:
        """Compute the LCP of each suffix pair by comparing symbols, up to the pair's limit."""
        limits = np.minimum(limits, len(self.text) - np.maximum(a, b))
        lcp, (active,), step = np.zeros(len(a), np.int64), limits.nonzero(), 0
        while len(active):
            active = active[self.text[a[active] + step] == self.text[b[active] + step]]
            step += 1
            lcp[active] = step
            active = active[limits[active] > step]
        return lcp


class _LcpTracker:
    """Computes the LCP of two popped suffixes as the range minimum over the tuples between them.

    For earlier batches, it is enough to store where each LCP value last occurred.
    """

    def __init__(self, num_buckets: int, depth: int, workspace: Workspace):
        self._last_source = workspace.zeros(num_buckets if depth else 0, np.int32)
        self._last_at_most = np.zeros(depth + 1, np.int64)
        self._common = np.zeros(1, np.uint16)
        self._popped = 0

    def advance(self, lcp: np.ndarray) -> None:
        """Advance to the next batch of popped tuples, which are numbered from 1."""
        prev_lcp = self._common[:-1]
        self._last_at_most[prev_lcp] = np.arange(
            self._popped + 1, self._popped + 1 + len(prev_lcp)
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped += len(prev_lcp)
        self._common = np.zeros(len(lcp) + 1, np.uint16)
        self._common[:-1] = lcp

    def since_last_push(
        self, buckets: np.ndarray, is_first: np.ndarray, source: np.ndarray
    ) -> np.ndarray:
        """Return each `source`'s LCP with the last one to push into the same bucket, or -1."""
        lcp = np.empty(len(source), np.int64)
        lcp[1:] = np.minimum.reduceat(self._common, source + 1)[:-1]
        previous = self._last_source[buckets[is_first]]
        min_before_batch = np.where(
            previous, self._last_at_most.searchsorted(previous, "right"), -1
        )
        min_in_batch = np.minimum.accumulate(self._common)[source[is_first]]
        lcp[is_first] = np.minimum(min_before_batch, min_in_batch)
        self._last_source[buckets] = source + (self._popped + 1)
        return lcp


def _reverse_tuples(tuples: np.ndarray, workspace: Workspace) -> Blocks:
    """Yield the tuples in reverse order, with each LCP relative to its new predecessor."""
    carry = 0
    for block in reversed(workspace.blocks(len(tuples))):
        reversed_block = tuples[block][::-1]
        lcp = np.append(carry, reversed_block & MAX_DEPTH)
        carry = lcp[-1]
        yield reversed_block & ~MAX_DEPTH | lcp[:-1]


def _signed_run_lengths(text: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Return the remaining run length at each position, negated for L-type suffixes."""
    runs = workspace.zeros(len(text), np.int32)
    stop = len(text)
    sign = -1
    for block in reversed(workspace.blocks(len(text))):
        deltas = _shift_symbols(text, block, 1) - text[block]
        run_ends = np.flatnonzero(deltas)
        lengths = np.diff(run_ends, prepend=-1, append=len(deltas) - 1)
        stops = np.repeat(np.append(block.start + run_ends + 1, stop), lengths)
        signs = np.repeat(np.append(np.sign(deltas[run_ends]), sign), lengths)
        runs[block] = signs * (stops - np.arange(block.start, block.stop))
        stop, sign = stops[0], signs[0]
    return runs


def _shift_symbols(text: np.ndarray, block: slice, offset: int) -> np.ndarray:
    """Return the symbols at `block` shifted by `offset` (1 or -1), with -1 where out of bounds."""
    low = block.start + offset
    high = block.stop + offset
    symbols = text[max(low, 0) : high].astype(np.int64)
    return np.concatenate(
        [np.full(int(low < 0), -1), symbols, np.full(int(high > len(text)), -1)]
    )


def _starts(sizes: Blocks, workspace: Workspace) -> np.ndarray:
    """Return the exclusive prefix sums of `sizes`, followed by the total."""

    def iter_prefix_sums() -> Blocks:
        yield (totals := np.zeros(1, np.int64))
        for block in sizes:
            yield (totals := totals[-1] + np.cumsum(block))

    return workspace.join(iter_prefix_sums(), np.int32)
