"""Shared logic for both passage deduplication methods: co-locate equal windows in one task.

Windows are grouped by minimiser. Only narrow rows are shuffled to find the minimisers that occur
more than once, so the text of all other windows is not shuffled. First occurrences can be found in
stages, so a group that is too large for one task can be split arbitrarily: a duplicate within any
subgroup is also a global duplicate, and only each subgroup's first occurrences remain candidates
for the next stage, where they are regrouped by a longer minimiser.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    ByteBatch,
    WordBatch,
    lengths_to_offsets,
    changes,
    split_batches_by_size,
)
from rowtide.llm.corpus import hint_shuffle_hash, map_texts, select_texts
from rowtide.llm.minimisers import minimiser_runs
from rowtide.toolkit.scratch import materialize, materialize_and_release
from rowtide.toolkit.skew import HotKeys

# Each row covers `count` windows from `start`. Rows with `data` are first occurrences within one
# subgroup of a split group; rows with null `data` are duplicates.
VERDICT_SCHEMA = "doc_id bigint, start bigint, count bigint, data binary"

_RUN_SCHEMA = "doc_id bigint, start bigint, minimiser bigint, first bigint, count bigint, places bigint"
_PACKED_SCHEMA = (
    "bucket bigint, split boolean, doc_id bigint, start bigint, data binary"
)
_REMAINDER_SCHEMA = (
    "doc_id bigint, n_units bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>, kept binary"
)
# The fraction of documents sampled to detect hot minimisers (later stages scan all candidates), and
# the minimum run count for salting one. Both only affect load balancing.
_SAMPLED, _MIN_HOT_RUNS = 0.05, 256
# Candidates that fit in one task go straight to the final stage without further splitting.
_FINAL_BYTES = 16 << 20


@dataclass(frozen=True)
class DedupStage:
    """One deduplication stage over passages: `data` at unit offset `start` in document `doc_id`."""

    passages: DataFrame
    units: type[ByteBatch | WordBatch]
    window: int
    gram: int
    may_split: bool
    sampled: float

    def runs(self) -> tuple[DataFrame, WindowSpec, Column]:
        """Return all runs of windows, the spec that groups them, and a flag for salted groups.

        A run's `first` window offset is relative to the start of its document.
        """
        runs = self._runs_of(self.passages)
        if self.may_split:
            sample = self._runs_of(self.passages.sample(self.sampled, seed=0)).select(
                "minimiser"
            )
            min_runs = round(_MIN_HOT_RUNS * self.sampled)
            if hot_keys := HotKeys.of(
                materialize(sample), ["minimiser"], smallest=min_runs
            ):
                salt = F.pmod(F.xxhash64("doc_id"), hot_keys.slice_count())
                return runs, Window.partitionBy("minimiser", salt), hot_keys.is_hot()
        return runs, Window.partitionBy("minimiser"), F.lit(False)

    def pack(self, runs: DataFrame) -> DataFrame:
        """Pack each run into a string; return `bucket`, `split`, `doc_id`, `start` and `data`."""
        batch_cls, window = self.units, self.window

        def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "data"):
                text = batch_cls(batch["data"])
                row_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
                first, count, bucket, split = batch["runs"].flatten().flatten()
                starts = (
                    text.bounds[row_idx]
                    + first.to_numpy()
                    - batch["start"].to_numpy()[row_idx]
                )
                stops = starts + count.to_numpy() + window - 1
                in_bounds = stops <= text.bounds[row_idx + 1]
                metadata = [bucket, split, batch["doc_id"].take(row_idx), first]
                packed = pa.record_batch(
                    metadata, ["bucket", "split", "doc_id", "start"]
                )
                data = pa.array(
                    text.strings(starts[in_bounds], stops[in_bounds]), pa.binary()
                )
                yield packed.filter(in_bounds).append_column("data", data)

        run = F.struct("first", "count", "bucket", "split")
        runs_by_passage = runs.groupBy("doc_id", "start").agg(
            F.collect_set(run).alias("runs")
        )
        with_runs = self.passages.join(
            hint_shuffle_hash(runs_by_passage), ["doc_id", "start"]
        )
        return map_texts(with_runs, extract_runs, _PACKED_SCHEMA)

    def _runs_of(self, passages: DataFrame) -> DataFrame:
        batch_cls = self.units
        window = self.window
        gram = self.gram

        def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "data"):
                text = batch_cls(batch["data"])
                if np.diff(text.bounds).max() >= window:
                    runs = minimiser_runs(text.symbols(), text.bounds, window, gram)
                    rows = batch.select(["doc_id", "start"]).take(runs.pop("text"))
                    runs["first"] += rows["start"].to_numpy()
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"], "start": rows["start"]} | runs
                    )

        return map_texts(passages, find_runs, _RUN_SCHEMA)


def remove_repeats(
    docs: DataFrame,
    batch_cls: type[ByteBatch | WordBatch],
    window: int,
    find_duplicates: Callable[[DedupStage], DataFrame],
) -> DataFrame:
    """Remove the windows flagged by `find_duplicates`, which maps a stage to `VERDICT_SCHEMA` rows.

    Returns each row's `doc_id`, `n_units`, `n_removed`, removed `spans` and `kept` bytes.
    """
    if window < 1:
        raise ValueError("a window cannot be empty")
    texts = select_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )
    texts_with_id = texts.where("doc_id IS NOT NULL")
    passages = texts_with_id.withColumn("start", F.lit(0).cast("bigint"))
    stage = DedupStage(
        passages,
        batch_cls,
        window,
        max(window // 3, 1),
        may_split=True,
        sampled=_SAMPLED,
    )
    long_gram = window - window // 6
    duplicates = []
    remaining_grams = [long_gram, window]
    while True:
        verdicts = materialize_and_release(find_duplicates(stage))
        duplicates.append(verdicts.where("data IS NULL"))
        candidates = verdicts.where("data IS NOT NULL").drop("count")
        candidate_bytes = candidates.agg(F.sum(F.length("data"))).first()[0]
        if not candidate_bytes:
            break
        # An n-gram as long as the window produces one row per window, so it is the last resort.
        if candidate_bytes <= _FINAL_BYTES:
            gram, may_split = long_gram, False
        elif remaining_grams:
            gram, may_split = remaining_grams.pop(0), True
        else:
            gram, may_split = window, False
        stage = DedupStage(candidates, batch_cls, window, gram, may_split, sampled=1.0)

    span = F.struct(
        "start", (F.col("start") + F.col("count") + window - 1).alias("end")
    )
    spans_by_doc = reduce(DataFrame.union, duplicates).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(F.sort_array(F.collect_set(span)).alias("spans"))
    with_spans = texts_with_id.join(hint_shuffle_hash(spans_by_doc), "doc_id", "left")
    with_spans = with_spans.unionByName(
        texts.where("doc_id IS NULL"), allowMissingColumns=True
    )

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            yield _remove_spans(batch, batch_cls(batch["data"]))

    return map_texts(with_spans, remove_duplicate_spans, _REMAINDER_SCHEMA)


def build_verdict_batch(
    packed: pa.RecordBatch,
    text: ByteBatch | WordBatch,
    window: int,
    is_duplicate: np.ndarray,
) -> pa.RecordBatch:
    """Convert per-window duplicate flags for packed strings into `VERDICT_SCHEMA` rows."""
    window_offsets = lengths_to_offsets(np.diff(text.bounds) - window + 1)
    is_run_start = changes(is_duplicate)
    is_run_start[window_offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    row_idx = np.searchsorted(window_offsets, run_starts, "right") - 1
    offset = run_starts - window_offsets[row_idx]
    count = np.diff(run_starts, append=len(is_duplicate))

    is_candidate = (
        ~is_duplicate[run_starts]
        & packed["split"].to_numpy(zero_copy_only=False)[row_idx]
    )
    starts = (text.bounds[row_idx] + offset)[is_candidate]
    candidates = pa.array(
        text.strings(starts, starts + count[is_candidate] + window - 1), pa.binary()
    )
    verdicts = {
        "doc_id": packed["doc_id"].take(row_idx),
        "start": packed["start"].to_numpy()[row_idx] + offset,
        "count": count,
        "data": candidates.take(
            pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
        ),
    }
    return pa.record_batch(verdicts).filter(is_duplicate[run_starts] | is_candidate)


def _remove_spans(batch: pa.RecordBatch, text: ByteBatch | WordBatch) -> pa.RecordBatch:
    """Merge each text's sorted `spans` where they overlap or are adjacent, then remove them."""
    row_idx = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts, ends = (
        np.minimum(text.bounds[row_idx] + offsets.to_numpy(), text.bounds[row_idx + 1])
        for offsets in batch["spans"].flatten().flatten()
    )
    row_idx, starts, ends = (
        row_idx[starts < ends],
        starts[starts < ends],
        ends[starts < ends],
    )
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = changes(row_idx) | (starts > np.roll(running_max_end, 1))
    row_idx, starts, ends = (
        row_idx[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=text.bounds[-1]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_units = np.diff(text.bounds)
    n_removed = np.bincount(row_idx, ends - starts, len(batch)).astype(np.int64)
    spans = pc.make_struct(
        starts - text.bounds[row_idx],
        ends - text.bounds[row_idx],
        field_names=["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": n_units,
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(row_idx, range(len(batch) + 1)), spans
            ),
            "kept": text.keeping(keep_mask, n_units - n_removed),
        }
    )
