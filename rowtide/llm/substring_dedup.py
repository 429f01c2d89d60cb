"""Remove passages that occur in an earlier document, using super-k-mer partitioning.

Consecutive word windows with the same minimiser are packed into one string, a super-k-mer, and
shuffled to that minimiser's bucket. The windows are then unpacked and sorted by their words, so
hashes are used only for partitioning, never for equality (Deorowicz et al., "KMC 2: fast and
resource-frugal k-mer counting", 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import WordBatch, changes, expand_lengths, split_batches_by_size
from rowtide.llm.repeats import (
    VERDICT_SCHEMA,
    DedupStage,
    remove_repeats,
    build_verdict_batch,
)

WINDOW_WORDS = 50


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_size: int = 512
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. Returns each row's `doc_id`,
    `n_words`, `n_removed`, the removed word `spans` and the remaining words as `text`, joined by
    single spaces. Buckets with more than `bucket_size` super-k-mers are split, which does not
    change the result.

    Null and empty texts have no words. Rows with a null id are excluded from matching and have
    nothing removed. Rows that share an id are treated as one document: each gets an output row,
    and the same positions are removed from all of them.
    """
    deduplicated = remove_repeats(
        docs,
        WordBatch,
        window,
        lambda stage: _find_duplicate_windows(stage, bucket_size),
    )
    text = F.col("kept").cast("string").alias("text")
    return deduplicated.select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "spans", text
    )


def _find_duplicate_windows(stage: DedupStage, bucket_size: int) -> DataFrame:
    runs, group_spec, is_salted = stage.runs()
    n_salts = (
        F.ceil(F.count("*").over(group_spec) / bucket_size)
        if stage.may_split
        else F.lit(1)
    )
    min_doc_id = F.min("doc_id").over(group_spec)
    max_doc_id = F.max("doc_id").over(group_spec)
    salt = F.pmod(F.xxhash64("minimiser", "doc_id"), n_salts)
    bucketed = runs.withColumns(
        {
            "bucket": F.xxhash64("minimiser", min_doc_id, salt),
            "split": is_salted | (n_salts > 1),
            "shared": is_salted | (min_doc_id < max_doc_id),
        }
    )
    packed = stage.pack(bucketed.where("shared")).repartition("bucket")
    window = stage.window

    def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_windows(split_batches_by_size(batches, "data", 1 << 19), window)

    return packed.sortWithinPartitions("bucket", "doc_id").mapInArrow(
        sort_windows, VERDICT_SCHEMA
    )


def _sort_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate windows in super-k-mers sorted by bucket and document, one batch at a time.

    The first occurrences in a batch's last bucket are carried over to the next batch.
    """
    carryover = []
    for packed in batches:
        words = WordBatch(packed["data"])
        row_idx, offset = expand_lengths(np.diff(words.bounds) - window + 1)
        starts = words.bounds[row_idx] + offset
        unpacked = pa.array(words.strings(starts, starts + window), pa.large_binary())
        new_windows = (
            packed.select(["bucket", "doc_id"])
            .take(row_idx)
            .append_column("words", unpacked)
        )
        windows = pa.concat_batches([*carryover, new_windows])

        doc_id = windows["doc_id"].to_numpy()
        bucket = windows["bucket"].to_numpy()
        rank = (
            pc.rank(windows["words"], tiebreaker="dense").to_numpy().view(np.int64) - 1
        )
        order = np.lexsort((doc_id, rank))
        first_occurrences = order[changes(rank[order])]
        is_duplicate = doc_id > doc_id[first_occurrences][rank]
        yield build_verdict_batch(
            packed, words, window, is_duplicate[-len(new_windows) :]
        )

        carry_idx = first_occurrences[np.unique(rank[bucket == bucket[-1]])]
        carryover = [
            windows.take(carry_idx).set_column(
                0, "bucket", np.full(len(carry_idx), bucket[-1])
            )
        ]
