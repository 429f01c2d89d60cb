"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

The fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms", 2002.
They are deduplicated first, so exact copies enter the neighbour search as a single point.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm.arrays import WordBatch, lengths_to_offsets, split_batches_by_size
from rowtide.llm.corpus import (
    ROW_KEY,
    hint_shuffle_hash,
    join_on_row_key,
    map_texts,
    select_texts,
)
from rowtide.llm.vantage_tree import link_near_duplicates
from rowtide.toolkit.components import connected_components
from rowtide.toolkit.keyed import join_on
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join

SHINGLE_WORDS, MAX_BIT_DISTANCE, SEED = 4, 4, 42

_ROWS_AT_ONCE, _SHINGLES_AT_ONCE = 1024, 1 << 18


def compute_fingerprints(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `ROW_KEY` and its SimHash `fingerprint` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_size` words is
    hashed with XXH64; a shorter text is a single shingle. A bit is set if it is set in more than
    half of the hashes, so ties give 0 and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            for chunk_start in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.slice(chunk_start, _ROWS_AT_ONCE)
                fingerprints = _compute_simhash(
                    WordBatch(pc.ascii_lower(rows["text"])), shingle_size
                )
                yield rows.drop_columns("text").append_column(
                    "fingerprint", pa.array(fingerprints)
                )

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return map_texts(select_texts(docs), fingerprint_batches, schema)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components, with edges between fingerprints at most `max_distance` bits
    apart. Null and empty texts are linked like any others. Rows with null or duplicate ids are each
    linked by their own text; `component_id` is null only if every id in the group is null.
    """
    groups = _groups(docs, shingle_size, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of `docs`, unchanged, per group from `near_duplicate_groups`.

    The row has the group's smallest non-null id, if any. Ties between rows with the same id and
    text are broken arbitrarily.
    """
    groups = _groups(docs, shingle_size, max_distance)
    is_canonical = F.struct(*ROW_KEY) == F.struct(
        *[f"keeper.{name}" for name in ROW_KEY]
    )
    canonical_keys = materialize(groups.where(is_canonical).groupBy(ROW_KEY).count())
    unique_docs = join_on_row_key(
        docs, hint_shuffle_hash(canonical_keys.where("count = 1")), "left_semi"
    )
    duplicate_keys = canonical_keys.where("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    rows = select_texts(docs, F.struct("*").alias("row"))
    deduplicated = rows.groupBy(ROW_KEY).agg(F.first("row").alias("row"))
    return unique_docs.union(
        join_on(deduplicated, duplicate_keys, ROW_KEY, "left_semi").select("row.*")
    )


def _groups(docs: DataFrame, shingle_size: int, max_distance: int) -> DataFrame:
    """Return `compute_fingerprints` rows with a `keeper` struct: the group's canonical `ROW_KEY`."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    candidate = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    aggregates = F.min(candidate).alias("keeper"), F.count("*").alias("rows")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )

    links = link_near_duplicates(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    edges = links.select(
        F.lit(0).alias("scope"), *[F.col(endpoint).cast("string") for endpoint in "ab"]
    )
    components = connected_components(edges).select(
        F.col("node").cast("bigint").alias("fingerprint"),
        F.col("component").cast("bigint"),
    )
    # Only fingerprints in groups with multiple rows need to be joined back.
    labelled = distinct_fingerprints.join(components, "fingerprint", "left").where(
        "component IS NOT NULL OR rows > 1"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = materialize(
        labelled.groupBy("component").agg(F.min("keeper").alias("keeper"))
    )
    canonical_lookup = skew_join(
        labelled.select("fingerprint", "component"), canonical_keys, ["component"]
    )
    grouped = skew_join(
        fingerprints,
        materialize(canonical_lookup.drop("component")),
        ["fingerprint"],
        "left",
    )
    return grouped.withColumn("keeper", F.coalesce("keeper", candidate))


def _compute_simhash(words: WordBatch, shingle_size: int) -> np.ndarray:
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    # Deriving bit counts from byte histograms takes 8 passes over the hashes instead of 64.
    histograms = np.zeros((8, len(n_words) * 256))
    for chunk_start in range(0, shingle_offsets[-1], _SHINGLES_AT_ONCE):
        shingle_idx = np.arange(
            chunk_start, min(chunk_start + _SHINGLES_AT_ONCE, shingle_offsets[-1])
        )
        row_idx = np.searchsorted(shingle_offsets, shingle_idx, "right") - 1
        starts = words.bounds[row_idx] + shingle_idx - shingle_offsets[row_idx]
        shingles = words.strings(
            starts, starts + np.minimum(n_words, shingle_size)[row_idx]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(row_idx)
        )
        for histogram, byte in zip(histograms, hashes.view(np.uint8).reshape(-1, 8).T):
            histogram += np.bincount(256 * row_idx + byte, minlength=len(histogram))

    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    majority = (
        2 * np.hstack(histograms.reshape(8, -1, 256) @ byte_to_bits)
        > n_shingles[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
