"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

`tokenize_and_chunk` splits documents into token chunks, `pack` assigns each chunk a position, and
`assemble_sequences` builds the sequences. Chunks of equal length are interchangeable, so the whole
corpus is planned at once from a length histogram whose size depends only on the capacity (Gupta
and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999; longest chunk
first as in Fleszar and Hindi, 2002).
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal
from rowtide.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    expand_lengths,
    split_batches_by_size,
)
from rowtide.llm.corpus import map_texts, shuffle_partitions, select_texts
from rowtide.llm.encoding import broadcast_encoder
from rowtide.toolkit.scratch import materialize

CAPACITY, END_OF_DOCUMENT = 1024, 2

_BUCKETS_PER_TASK = 8
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_FIELDS = ("length", "first_rank", "sequences", "first_sequence", "offset")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Only a document's first chunk can be shorter than
    `capacity`. A null or empty text yields one chunk containing only `eos_id`. Each row is chunked
    independently, even if its id is null or duplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 2 << 20):
            ids, offsets = encoder.value.ids(batch["text"])
            n_full_chunks, remainders = np.divmod(np.diff(offsets), capacity)
            row_idx, chunk_idx = expand_lengths(n_full_chunks + 1)
            ends = remainders[row_idx] + 1 + chunk_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = select_texts(docs).select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(texts, chunk_batches, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`. `length` must be between 1 and `capacity`.

    Sequences are numbered from 0 and filled contiguously. All other columns are passed through and
    must be sortable, since they break ties between chunks of equal length. Duplicate rows each get
    their own position.
    """
    spark = chunks.sparkSession
    payload_cols = [
        column for column in chunks.columns if column not in ("sequence_id", "offset")
    ]
    # Materialize the salt so that retried tasks see the same values.
    salt = F.hash(F.monotonically_increasing_id()).alias("draw")
    salted = materialize(
        chunks.select("length", salt, F.struct(*payload_cols).alias("row"))
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_FIELDS])
    slots = spark.createDataFrame(
        pa.Table.from_pylist(_plan_slots(histogram, capacity), schema)
    )

    # The plan is safe to broadcast: its size is bounded by the capacity (see `plan_sequences`).
    rank_in_slot = F.col("rank") - F.col("first_rank")
    packed = _rank_by_length(salted, histogram).join(F.broadcast(slots), "length")
    packed = packed.where((rank_in_slot >= 0) & (rank_in_slot < F.col("sequences")))
    return packed.select(
        "row.*", (F.col("first_sequence") + rank_in_slot).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `lengths`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns as (chunk lengths, number of sequences using the pattern).

    Each pattern combines the longest remaining chunk with the subset that best fills the remaining
    capacity. It stays the best choice while enough chunks remain, so all its repeats are emitted in
    one step. Each step leaves some length with fewer chunks than the pattern needs, and at most
    half as many as before. There are therefore only a few steps per length, regardless of the
    number of chunks.
    """
    remaining = Counter(histogram)
    while remaining := +remaining:
        longest = max(remaining)
        lengths = [
            longest,
            *_solve_subset_sum(remaining - Counter([longest]), capacity - longest),
        ]
        required = Counter(lengths)
        repeats = min(remaining[length] // count for length, count in required.items())
        remaining.subtract(
            {length: count * repeats for length, count in required.items()}
        )
        yield lengths, repeats


def _solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the chunk lengths with the largest sum not exceeding `max_sum`.

    Prefers long chunks so that short ones remain available to fill later gaps. Bit s of the `sums`
    bitset is set if some subset of the chunks considered so far adds up to s.
    """
    sums, mask, history = 1, (2 << max_sum) - 1, []
    for length in sorted(
        (length for length in counts if length <= max_sum), reverse=True
    ):
        for _ in range(min(counts[length], max_sum // length)):
            history.append((length, sums))
            sums = (sums | sums << length) & mask
        if sums >> max_sum:
            break
    selected = []
    remaining_sum = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected[::-1]


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> list[dict]:
    """Assign each slot in each packing pattern a range of ranks among chunks of its length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in plan_sequences(histogram, capacity):
        for length, offset in zip(lengths, lengths_to_offsets(lengths).tolist()):
            slots.append(
                dict(
                    zip(
                        _SLOT_FIELDS,
                        (length, next_rank[length], repeats, sequence_id, offset),
                    )
                )
            )
            next_rank[length] += repeats
        sequence_id += repeats
    return slots


def _rank_by_length(salted: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, using salted buckets to handle skewed lengths."""
    bucket_size = sum(histogram.values()) / (
        _BUCKETS_PER_TASK * shuffle_partitions(salted.sparkSession)
    )
    lengths = range(1, max(histogram, default=0) + 1)
    n_buckets = array_literal(
        [ceil(histogram.get(n, 0) / bucket_size) for n in lengths], "int"
    )
    salted = salted.withColumn("lot", F.pmod("draw", n_buckets[F.col("length") - 1]))

    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lot")) - F.col(
        "count"
    )
    buckets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", offset.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("row")) - 1
    )
    return salted.join(buckets, ["length", "lot"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket
    )
