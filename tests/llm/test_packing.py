from collections import Counter
from itertools import combinations, groupby
from math import ceil
from random import Random
from struct import pack as to_bytes
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from rowtide.llm import jobs
from rowtide.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    plan_sequences,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_df


def expected_pieces(tokenizer, rows, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            chunk = ids[max(stop - capacity, 0) : stop]
            pieces[
                doc_id,
                piece,
                stop - len(chunk),
                len(chunk),
                to_bytes(f"<{len(chunk)}I", *chunk),
            ] += 1
    return pieces


def collect_validated_sequences(packed_rows, capacity: int) -> list[list]:
    """Group rows by sequence, asserting that each is contiguous from offset 0 and within capacity."""
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        ends = [row.offset + row.length for row in rows]
        assert [row.offset for row in rows] == [0, *ends[:-1]] and ends[-1] <= capacity
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_each_sequence_includes_longest_piece_and_maximizes_fill(seed):
    remaining = sorted(Random(seed).choices(range(1, 31), k=11))
    for lengths, n_sequences in plan_sequences(Counter(remaining), 30):
        for _ in range(n_sequences):
            *others, longest = remaining
            sums = (
                longest + sum(subset)
                for n in range(11)
                for subset in combinations(others, n)
            )
            assert longest in lengths and sum(lengths) == max(
                s for s in sums if s <= 30
            )
            remaining = sorted((Counter(remaining) - Counter(lengths)).elements())
    assert not remaining


def test_plan_beats_greedy_packing_and_stays_compact_for_large_corpus():
    assert list(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]
    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_sequences(histogram, 256))
    n_tokens = sum(length * n_pieces for length, n_pieces in histogram.items())
    assert len(plan) < 4 * 256 and sum(n_sequences for _, n_sequences in plan) == ceil(
        n_tokens / 256
    )


def test_packs_each_token_into_exactly_one_sequence(strained, tokenizer):
    boundary_rows = [(n, " the" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *boundary_rows,
        *[(200 + n, generate_text(n, n % 9)) for n in range(150)],
        *edge_case_rows(),
    ]
    packed_df = pack(tokenize_and_chunk(make_corpus(strained, rows), capacity=64), 64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(
        tokenizer, rows, 64
    )

    sequences = collect_validated_sequences(packed_rows, 64)
    assert len(sequences) == ceil(sum(row.length for row in packed_rows) / 64)
    assert collect_row_counts(
        assemble_sequences(packed_df), "sequence_id", "ids", "doc_ids"
    ) == Counter(
        (
            sequence_id,
            b"".join(row.ids for row in rows),
            tuple(row.doc_id for row in rows),
        )
        for sequence_id, rows in enumerate(sequences)
    )


def test_preserves_extra_columns_despite_name_collisions(spark):
    schema = "length bigint, lot string, row string, rank string, offset string"
    packed_df = pack(make_df(spark, schema, [(2, "a", None, "c", "old")] * 2), 4)
    assert collect_row_counts(packed_df) == Counter(
        [(2, "a", None, "c", 0, 0), (2, "a", None, "c", 0, 2)]
    )


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 4"):
        pack(make_df(spark, "length bigint", [(length,)]), 4)


def test_empty_input_returns_no_rows(spark):
    assert not assemble_sequences(
        pack(tokenize_and_chunk(make_corpus(spark, [])))
    ).collect()


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_dir, tokenizer
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    pieces = expected_pieces(
        tokenizer, zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 1024
    )
    packed_rows = jobs.best_fit_packing(spark, sample_dir).collect()
    expected = Counter((*metadata, crc32(ids)) for *metadata, ids in pieces)
    assert Counter(row[:5] for row in packed_rows) == expected
    assert (
        len(collect_validated_sequences(packed_rows, 1024))
        <= 1.01 * sum(row.length for row in packed_rows) / 1024
    )
