from collections import Counter
from itertools import combinations, count
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from rowtide.llm import jobs
from rowtide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from rowtide.llm.vantage_tree import (
    Forest,
    close_pairs,
    find_candidate_leaves,
    build_tree,
    link_near_duplicates,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)
from tests.support import make_df


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_close_pairs(points) -> list[tuple[int, int]]:
    return [(a, b) for a, b in combinations(points, 2) if (a ^ b).bit_count() <= 4]


def brute_force(rows) -> Counter:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    points = {point for _, point in fingerprints}
    components = reference_components(points, find_close_pairs(points))
    rows_with_id = [
        (doc_id, point) for doc_id, point in fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            point,
            min(
                (n for n, other in rows_with_id if other in components[point]),
                default=None,
            ),
        )
        for doc_id, point in fingerprints
    )


def clustered_points() -> list[int]:
    """Generate fingerprint chains (up to six bit flips per step), a dense cluster and isolated points."""
    rng, points = Random(0), {0, 2**64 - 1}
    for _ in range(120):
        point = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            points.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    points |= {1 << a | 1 << b for a, b in combinations(range(0, 64, 3), 2)}
    return sorted(points | {rng.getrandbits(64) for _ in range(600)})


def near_duplicate_rows() -> list[tuple]:
    long_text = generate_text(1, 2000)
    near_duplicates = [
        (20 - n, f"{long_text} {generate_text(n, n)}") for n in range(1, 6)
    ]
    exact_duplicates = [(n, generate_text(2, 50)) for n in range(100, 160)]
    short_rows = [(30, "Two WORDS"), (31, "two\n\nwords"), (32, "Ébène"), (33, "ébène")]
    return [
        *near_duplicates,
        *exact_duplicates,
        *short_rows,
        (34, "a b c d e"),
        *edge_case_rows(),
    ]


def test_tree_finds_all_close_pairs_and_prunes_most_comparisons():
    points = np.array(clustered_points(), np.uint64)
    tree = build_tree(points, 4, count())
    actual = [
        pair
        for a, b in close_pairs(tree, points, 4)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted((a, b) for a, b in actual if a < b) == find_close_pairs(
        points.tolist()
    )
    n_comparisons = sum(
        len(leaf.points) * len(indices)
        for leaf, indices in find_candidate_leaves(tree, points, 4)
    )
    assert n_comparisons < len(points) ** 2 / 3


@pytest.mark.parametrize("tree_points", [1, 20, 10_000])
@pytest.mark.parametrize(
    "members", [slice(None), slice(None, None, 2), slice(40), slice(1)]
)
def test_forest_finds_each_close_pair_exactly_once(members, tree_points):
    queries = np.array(clustered_points(), np.uint64)
    points = queries[members]
    pairs = Forest(points, 4, size=tree_points).close_pairs(queries)
    actual = [pair for a, b in pairs for pair in zip(a, b)]
    query_indices, point_indices = np.nonzero(
        np.bitwise_count(queries[:, None] ^ points) <= 4
    )
    assert sorted(actual) == list(zip(queries[query_indices], points[point_indices]))


@pytest.mark.parametrize("agreed", [0b11, 0xFFF << 52])
def test_forest_finds_close_pairs_that_match_on_masked_bits(agreed):
    points = np.array(clustered_points(), np.uint64)
    pairs = Forest(points, 4, agreed, size=2).close_pairs(points)
    actual = {
        (a, b) for batch in pairs for a, b in np.transpose(batch).tolist() if a < b
    }
    reference_pairs = set(find_close_pairs(points.tolist()))
    assert (
        {(a, b) for a, b in reference_pairs if not (a ^ b) & agreed}
        <= actual
        <= reference_pairs
    )


@pytest.mark.parametrize("shard_size", [4000, 1 << 21])
def test_links_all_injected_near_duplicates_in_large_input(spark, shard_size):
    rng = np.random.default_rng(0)
    points = rng.integers(1 << 64, size=150_000, dtype=np.uint64)
    bit_positions = rng.random((2000, 64)).argsort()[:, :4].astype(np.uint64)
    near_duplicates = points[:2000] ^ (np.uint64(1) << bit_positions).sum(axis=1)
    table = pa.table({"fingerprint": np.append(points, near_duplicates).view(np.int64)})
    edges = link_near_duplicates(spark.createDataFrame(table), 4, shard_size).collect()
    expected = set(map(frozenset, zip(points.tolist(), near_duplicates.tolist())))
    assert {frozenset(node % 2**64 for node in edge) for edge in edges} == expected


@pytest.mark.parametrize(
    "shard_size, key_bits", [(10_000, 0), (40, 0), (40, 3), (10_000, 9)]
)
def test_connected_components_are_independent_of_sharding(spark, shard_size, key_bits):
    points = clustered_points()
    signed_rows = np.array(points, np.uint64).view(np.int64)[:, None].tolist()
    edges = link_near_duplicates(
        make_df(spark, "fingerprint bigint", signed_rows), 4, shard_size, key_bits
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges.collect()]
    assert reference_components(points, edges) == reference_components(
        points, find_close_pairs(points)
    )
    assert len(edges) < len(find_close_pairs(points)) / 3


def test_groups_match_brute_force(strained):
    rows = near_duplicate_rows()
    actual = near_duplicate_groups(make_corpus(strained, rows)).collect()
    assert Counter(
        (n, point % 2**64, component_id) for n, point, component_id in actual
    ) == brute_force(rows)
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc[n] for n in (19, 159, 31, 33, 9003)] == [
        15,
        100,
        30,
        33,
        9001,
    ]


def test_keeps_exactly_one_row_per_group(spark):
    docs = make_corpus(spark, near_duplicate_rows())
    result = drop_near_duplicates(docs)
    row_counts = collect_row_counts(result)
    assert result.columns == docs.columns and row_counts <= collect_row_counts(docs)
    assert Counter(row[0] for row in row_counts.elements()) == Counter(
        [15, 100, 30, 32, 33, 34, 9001, 9004, 9005, 9006, 9007, None, -(2**63)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicate_groups(make_corpus(spark, [])).collect()


def test_job_formats_fingerprints_as_hex(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = brute_force(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert collect_row_counts(jobs.simhash_near_dedup(spark, sample_dir)) == Counter(
        (doc_id, f"{point:016x}", component_id)
        for doc_id, point, component_id in expected
    )
