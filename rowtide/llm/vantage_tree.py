"""Exact range search over 64-bit fingerprints using vantage-point trees.

Each node splits its points by Hamming distance from a vantage point. The triangle inequality lets a
search prune subtrees outside the query radius (Yianilos, "Data structures and algorithms for
nearest neighbor search in general metric spaces", 1993). A routing tree, built from a sample,
partitions the fingerprints into shards; each shard then indexes its own members.

With uniformly distributed bits, a search visits about n^0.75 of a tree's n leaves, so trees are
kept small. Points at most r bits apart match exactly on at least one of any r + 1 disjoint bit
blocks. An oversized tree can therefore be replaced by one tree per block and block value without
missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import changes
from rowtide.llm.corpus import broadcast_object, shuffle_partitions

# Caps the sample size, and with it the routing tree size. This only affects load balancing.
MAX_SAMPLE = 1_000_000
_SAMPLES_PER_SHARD, _SMALLEST_SHARD = 32, 512
_LEAF_POINTS, _QUERIES_AT_ONCE = 128, 512
_ROUTED_BATCHES, _PROBES_AT_ONCE = 256, 1 << 21
# Target tree sizes: shards per routing tree, and points per tree within a shard.
_TREE_SHARDS, _TREE_POINTS = 2, 1024
# A forest replicates each point per block, which only pays off above this multiple of the target.
_OVERSIZE_FACTOR = 16
_ALL_BITS = (1 << 64) - 1
_SHARD_BATCH_SCHEMA = "block bigint, shard string, is_probe boolean, points binary"


@dataclass
class Leaf:
    number: int
    points: np.ndarray


@dataclass
class InternalNode:
    """A split node: `inner` holds points within `radius` bits of `vantage`, `outer` the rest."""

    vantage: np.uint64
    radius: int
    inner: InternalNode | Leaf
    outer: InternalNode | Leaf


_EMPTY_TREE = Leaf(0, np.zeros(0, np.uint64))


def build_tree(
    points: np.ndarray, leaf_size: float, leaf_ids: Iterator[int]
) -> InternalNode | Leaf:
    """Build a tree over distinct points, splitting near the median distance down to `leaf_size`."""
    if len(points) <= max(leaf_size, 1):
        return Leaf(next(leaf_ids), points)
    vantage = points[int(points.sum()) % len(points)]
    distances = np.bitwise_count(points ^ vantage)
    cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
    radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
    splits = points[distances <= radius], points[distances > radius]
    return InternalNode(
        vantage, radius, *(build_tree(split, leaf_size, leaf_ids) for split in splits)
    )


def find_candidate_leaves(
    tree: InternalNode | Leaf, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield (leaf, query indices) for each leaf that may contain a match within `max_distance`."""
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, Leaf):
            yield node, indices
        else:
            distances = np.bitwise_count(queries[indices] ^ node.vantage)
            stack.append((node.outer, indices[distances + max_distance > node.radius]))
            stack.append((node.inner, indices[distances <= node.radius + max_distance]))


def close_pairs(
    tree: InternalNode | Leaf, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) pairs within `max_distance`, in batches of bounded size."""
    for leaf, indices in find_candidate_leaves(tree, queries, max_distance):
        for start in range(0, len(indices), _QUERIES_AT_ONCE):
            batch = queries[indices[start : start + _QUERIES_AT_ONCE]]
            hits = np.flatnonzero(
                np.bitwise_count(batch[:, None] ^ leaf.points) <= max_distance
            )
            if len(hits):
                yield batch[hits // len(leaf.points)], leaf.points[
                    hits % len(leaf.points)
                ]


class Forest:
    """An index made of trees of about `size` points each.

    It finds every close pair that matches on the bits in `match_mask`, and may find others.
    """

    def __init__(
        self,
        points: np.ndarray,
        max_distance: int,
        match_mask: int = 0,
        size: int = _TREE_POINTS,
    ):
        varying_bits = int(np.bitwise_or.reduce(points ^ points[:1]))
        # Use the `match_mask` bits first, since they partition the points without replication.
        base_mask = _lowest_bits(
            varying_bits & match_mask, (len(points) // size).bit_length()
        )
        width = _key_bits(len(points) >> base_mask.bit_count(), size)
        masks = [
            base_mask | block
            for block in _block_masks(
                varying_bits & ~base_mask, max_distance + 1, width
            )
        ]
        self._reach = max_distance
        self._trees = {
            mask: {
                key: build_tree(bucket, _LEAF_POINTS, count())
                for key, bucket in _group_by_key(points, mask)
            }
            for mask in masks
        }

    def close_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each close (query, point) pair once, from the first block on which they match."""
        masks = np.array(list(self._trees), np.uint64)
        for block, (mask, trees) in enumerate(self._trees.items()):
            for key, bucket in _group_by_key(queries, mask):
                for a, b in close_pairs(
                    trees.get(key, _EMPTY_TREE), bucket, self._reach
                ):
                    is_new = ((a ^ b)[:, None] & masks[:block]).all(axis=1)
                    if is_new.any():
                        yield a[is_new], b[is_new]


def link_near_duplicates(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1 << 21,
    key_bits: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of pairs within `max_distance`.

    `fingerprints` has one row per distinct `fingerprint` and is scanned three times. Every close
    pair is found, but each shard emits only enough edges to preserve connectivity, so dense
    clusters produce few edges.

    Each value of the lowest `key_bits` bits of each block has its own routing tree. The default
    creates enough trees that a fingerprint probes only a few shards, regardless of parallelism.
    Neither `key_bits` nor `shard_size` affects the components.
    """
    spark = fingerprints.sparkSession
    total = max(fingerprints.count(), 1)
    points_per_shard = min(
        shard_size, max(total / shuffle_partitions(spark), _SMALLEST_SHARD)
    )
    if key_bits is None:
        key_bits = _key_bits(total / points_per_shard, _TREE_SHARDS)
    block_masks = _block_masks(_ALL_BITS, max_distance + 1, 64 if key_bits else 0)
    key_masks = [_lowest_bits(block, key_bits) for block in block_masks]

    fraction = min(_SAMPLES_PER_SHARD / points_per_shard, MAX_SAMPLE / total, 1.0)
    sample = np.sort(
        _fingerprints_to_numpy(fingerprints.sample(fraction, seed=0).toArrow())
    )
    shard_ids = count()
    routing_trees = {
        (mask, key): build_tree(points, 1.5 * points_per_shard * fraction, shard_ids)
        for mask in key_masks
        for key, points in _group_by_key(sample, mask)
    }
    broadcast_trees = broadcast_object(spark, routing_trees)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ROUTED_BATCHES):
            chunk_points = _fingerprints_to_numpy(pa.Table.from_batches(chunk))
            for block, mask in enumerate(key_masks):
                for key, points in _group_by_key(chunk_points, mask):
                    routing_tree = broadcast_trees.value.get((mask, key), _EMPTY_TREE)
                    yield from _route_to_shards(
                        routing_tree, block, key, points, max_distance
                    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (block, _), shard_rows in groupby(rows, itemgetter("block", "shard")):
            for a, b in _link_shard(shard_rows, max_distance, block_masks[block]):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = fingerprints.mapInArrow(route_batches, _SHARD_BATCH_SCHEMA)
    shards = routed.repartition(shuffle_partitions(spark), "block", "shard")
    sorted_shards = shards.sortWithinPartitions("block", "shard", "is_probe")
    return sorted_shards.mapInArrow(search_shards, "a bigint, b bigint")


def _key_bits(size: float, tree_size: int) -> int:
    return ceil(log2(size / tree_size)) if size > _OVERSIZE_FACTOR * tree_size else 0


def _block_masks(mask: int, num_blocks: int, width: int) -> list[int]:
    """Return disjoint blocks of up to `width` bits of `mask`. Empty blocks are deduplicated."""
    bits = [1 << position for position in range(64) if mask >> position & 1]
    width = min(width, len(bits) // num_blocks)
    return sorted(
        {sum(bits[block * width : (block + 1) * width]) for block in range(num_blocks)}
    )


def _lowest_bits(mask: int, width: int) -> int:
    return _block_masks(mask, 1, width)[0]


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _group_by_key(points: np.ndarray, mask: int) -> Iterable[tuple[int, np.ndarray]]:
    points = points[np.argsort(points & np.uint64(mask), kind="stable")]
    keys = points & np.uint64(mask)
    group_starts = np.flatnonzero(changes(keys))
    return zip(keys[group_starts].tolist(), np.split(points, group_starts[1:]))


def _route_to_shards(
    routing_tree: InternalNode | Leaf,
    block: int,
    key: int,
    points: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Route each point to its own shard, and as a probe to lower-numbered shards within range.

    Probing one way is enough: in a cross-shard pair, the point in the higher shard finds the other.
    """

    def make_batch(shard: Leaf, is_probe: bool, indices: np.ndarray) -> pa.RecordBatch:
        columns = (
            [block],
            [f"{key:x}/{shard.number}"],
            [is_probe],
            [points[indices].tobytes()],
        )
        return pa.record_batch(list(columns), ["block", "shard", "is_probe", "points"])

    shard_ids = np.zeros(len(points), np.int64)
    for shard, indices in find_candidate_leaves(routing_tree, points, 0):
        shard_ids[indices] = shard.number
        yield make_batch(shard, False, indices)
    for shard, indices in find_candidate_leaves(routing_tree, points, max_distance):
        if len(probe_indices := indices[shard_ids[indices] > shard.number]):
            yield make_batch(shard, True, probe_indices)


def _link_shard(
    shard_rows: Iterable[dict], max_distance: int, match_mask: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link each member to its local component's minimum, and each probe to matching components."""
    members = None
    for is_probe, rows in groupby(shard_rows, lambda row: row["is_probe"]):
        points = (np.frombuffer(row["points"], np.uint64) for row in rows)
        if not is_probe:
            members = np.sort(np.concatenate(list(points)))
            forest = Forest(members, max_distance, match_mask)
            parent = np.arange(len(members))
            for a, b in forest.close_pairs(members):
                _union_sets(
                    parent,
                    members.searchsorted(a[a < b]),
                    members.searchsorted(b[a < b]),
                )
            roots = members[_find_roots(parent, np.arange(len(members)))]
            yield members[members != roots], roots[members != roots]
        elif members is not None:
            for probes in _rebatch_arrays(points, _PROBES_AT_ONCE):
                for a, b in forest.close_pairs(probes):
                    b = roots[members.searchsorted(b)]
                    order = np.lexsort((a, b))
                    order = order[changes(a[order], b[order])]
                    yield a[order], b[order]


def _rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `size` elements; the last may be smaller."""
    buffer, total = [], 0
    for array in arrays:
        buffer.append(array)
        total += len(array)
        if total >= size:
            yield np.concatenate(buffer)
            buffer, total = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        parent[nodes] = roots = ancestors
    return roots


def _union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parent, a, b)
