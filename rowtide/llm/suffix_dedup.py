"""Remove byte strings that occur earlier in the corpus, using one suffix array per shard.

In a suffix array, occurrences of a string are adjacent and share a long common prefix (Lee et al.,
"Deduplicating training data makes language models better", 2022). Text is partitioned so that no
match crosses shards: each minimiser takes one of the document blocks that contain it as its
partition key (`home`), and all text around that minimiser is shuffled to that key's shard. A copied
passage has the same key throughout, so it is shuffled as a single segment.
"""

from collections.abc import Iterator
from itertools import chain
from math import ceil
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    ByteBatch,
    group_batches_by_key,
    binary_array,
    expand_lengths,
    split_batches_by_size,
)
from rowtide.llm.corpus import shuffle_partitions
from rowtide.llm.external import Workspace
from rowtide.llm.induced_sort import LCP_BITS, MAX_DEPTH, Blocks, sort_suffixes
from rowtide.llm.repeats import (
    VERDICT_SCHEMA,
    DedupStage,
    remove_repeats,
    build_verdict_batch,
)
from rowtide.toolkit.scratch import materialize, materialize_and_release, shared_root
from rowtide.toolkit.skew import skew_join

WINDOW_BYTES = 100

# Approximate number of runs in a `home` block of a document, and in each segment shuffled to it.
_RUNS_PER_POSITION = 256
_SMALLEST_SHARD, _HOMES_PER_SHARD = 1 << 16, 4
_NO_WINDOW, _REPEAT, _FIRST = range(3)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = 4 << 20,
    memory_items: int = 1 << 21,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Occurrences may overlap, never cross documents, and are matched against the original input.
    Returns each row's `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes.
    Span boundaries may fall inside a multi-byte character.

    Each shard holds about `shard_bytes`, at most a gigabyte. Arrays and queues with more than
    `memory_items` items spill to `spill_dir`, which must be mounted on the executors. It defaults
    to the session's checkpoint directory if that is a mounted path; otherwise shards are sorted in
    memory.

    A null text has no bytes. Rows with a null id are excluded from matching and have nothing
    removed. Rows that share an id are treated as one document: each gets an output row, and the
    same positions are removed from all of them.
    """
    if window > MAX_DEPTH:
        raise ValueError(f"a window has at most {MAX_DEPTH} bytes")
    workspace = Workspace(
        spill_dir or _mounted_checkpoint_dir(docs.sparkSession), memory_items
    )
    deduplicated = remove_repeats(
        docs,
        ByteBatch,
        window,
        lambda stage: _find_duplicate_windows(stage, shard_bytes, workspace),
    )
    return deduplicated.withColumnRenamed("n_units", "n_bytes")


def _find_duplicate_windows(
    stage: DedupStage, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    segments = materialize_and_release(_candidate_segments(stage))
    window = stage.window
    sum_bytes = F.sum(F.col("count") + window - 1)
    total_bytes = segments.agg(sum_bytes).first()[0] or 1
    n_tasks = min(
        ceil(total_bytes / _SMALLEST_SHARD), shuffle_partitions(segments.sparkSession)
    )
    shards_per_task = ceil(total_bytes / n_tasks / shard_bytes)

    target_key_bytes = total_bytes / n_tasks / shards_per_task / _HOMES_PER_SHARD
    n_salts = F.ceil(
        sum_bytes / max(target_key_bytes, min(_SMALLEST_SHARD, shard_bytes))
    )
    salts_per_key = segments.groupBy("home").agg(n_salts.alias("slices"))
    hot_keys = materialize(
        salts_per_key.where(F.lit(stage.may_split) & (F.col("slices") > 1))
    )
    salt = F.pmod(F.xxhash64("home", "doc_id", "first"), "slices")
    bucketed = skew_join(segments, hot_keys, ["home"], "left").withColumns(
        {
            "bucket": F.xxhash64("home", salt),
            "split": F.col("split") | F.col("slices").isNotNull(),
        }
    )

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_batches_by_key(
            split_batches_by_size(batches, "data"), "shard"
        ):
            yield from _sort_shard(shard, window, workspace)

    return (
        _flag_duplicate_segments(stage.pack(bucketed).repartition(n_tasks, "bucket"))
        .withColumn("shard", F.pmod("bucket", F.lit(shards_per_task)))
        .sortWithinPartitions("shard", "is_copy", "doc_id", "start")
        .mapInArrow(sort_shards, VERDICT_SCHEMA)
    )


def _candidate_segments(stage: DedupStage) -> DataFrame:
    """Return runs whose minimiser recurs, merging adjacent runs with the same `home` key."""
    runs, group_spec, is_salted = stage.runs()
    expected_run_length = (stage.window - stage.gram + 2) / 2
    block_id = F.xxhash64(
        "doc_id", F.floor(F.col("first") / (_RUNS_PER_POSITION * expected_run_length))
    )
    keyed_runs = runs.withColumn("split", is_salted).withColumns(
        {
            "home": F.min(block_id).over(group_spec),
            "places": F.sum("places").over(group_spec),
        }
    )
    candidates = keyed_runs.where(F.col("split") | (F.col("places") > 1)).withColumn(
        "place", block_id
    )

    group_cols = ["doc_id", "start", "place", "home", "split"]
    # Gaps and islands: adjacent runs have the same cumulative number of skipped windows.
    ends = F.col("first") + F.col("count")
    skipped = ends - F.sum("count").over(
        Window.partitionBy(group_cols).orderBy("first")
    )
    distinct_runs = (
        candidates.select(*group_cols, "first", "count").repartition("place").distinct()
    )
    segments = distinct_runs.withColumn("skipped", skipped).groupBy(
        *group_cols, "skipped"
    )
    segments = segments.agg(
        F.min("first").alias("first"), F.sum("count").alias("count")
    )
    return segments.drop("place", "skipped")


def _flag_duplicate_segments(packed: DataFrame) -> DataFrame:
    """Add `is_copy`, which flags segments identical to an earlier one in the same bucket."""
    # Duplicate input rows produce the same segment twice, which must not count as a copy of itself.
    deduplicated = packed.groupBy("doc_id", "start", "bucket", "split").agg(
        F.min("data").alias("data")
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "data").orderBy("doc_id", "start")
    )
    return deduplicated.withColumn("is_copy", row_number > 1)


def _sort_shard(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate windows in a shard, relying on its segments arriving in corpus order.

    Exact segment copies arrive last and skip the suffix sort, as all their windows are duplicates.
    """
    batch_metadata, copies = [], []

    def read_original_segments() -> Iterator[np.ndarray]:
        while not copies and (packed := next(batches, None)):
            n_originals = packed["is_copy"].false_count
            if n_originals < len(packed):
                copies.append(packed.slice(n_originals))
            segments = ByteBatch(packed["data"][:n_originals])
            # Use take() rather than slice(), since a view would keep the batch's text in memory.
            batch_metadata.append(
                (
                    packed.drop_columns("data").take(np.arange(n_originals)),
                    segments.bounds,
                )
            )
            yield segments.data

    text = workspace.join(read_original_segments(), np.uint8)
    ends = np.cumsum([bounds[-1] for _, bounds in batch_metadata])
    states = workspace.zeros(len(text), np.uint8)
    for (_, bounds), state in zip(batch_metadata, np.split(states, ends)):
        row_idx, offset = expand_lengths(np.diff(bounds) - window + 1)
        state[bounds[row_idx] + offset] = _REPEAT
    _mark_first_occurrences(sort_suffixes(text, 256, window, workspace), states, window)

    for (packed, bounds), data, state in zip(
        batch_metadata, np.split(text, ends), np.split(states, ends)
    ):
        is_duplicate = state[state != _NO_WINDOW] == _REPEAT
        yield build_verdict_batch(
            packed, ByteBatch(binary_array(data, bounds)), window, is_duplicate
        )
    for packed in chain(copies, batches):
        segments = ByteBatch(packed["data"])
        n_windows = len(segments.data) - len(packed) * (window - 1)
        yield build_verdict_batch(packed, segments, window, np.ones(n_windows, bool))


def _mark_first_occurrences(suffixes: Blocks, states: np.ndarray, window: int) -> None:
    """Mark the earliest window in each group of suffixes with a common prefix of `window` bytes."""
    sentinel = pending_min = len(states)
    for entries in suffixes:
        positions = entries >> LCP_BITS
        window_starts = np.where(states[positions] == _NO_WINDOW, sentinel, positions)
        group_starts = np.flatnonzero(entries & MAX_DEPTH < window)
        group_mins = np.minimum.reduceat(
            np.append(pending_min, window_starts), np.append(0, group_starts + 1)
        )
        completed_mins = group_mins[:-1]
        pending_min = group_mins[-1]
        states[completed_mins[completed_mins != sentinel]] = _FIRST
    states[pending_min : pending_min + 1] = _FIRST


def _mounted_checkpoint_dir(spark: SparkSession) -> str | None:
    uri = urlparse(shared_root(spark))
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (
        unquote(uri.path)
        if (uri.scheme or urlparse(default_fs).scheme) == "file"
        else None
    )
