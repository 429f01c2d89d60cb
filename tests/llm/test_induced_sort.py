import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.external import PagedQueue, Workspace
from rowtide.llm.induced_sort import LCP_BITS, MAX_DEPTH, sort_suffixes
from tests.llm.support import generate_text

_PIECES = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=6).map(bytes)
REPETITIVE_TEXTS = st.lists(
    st.tuples(_PIECES, st.integers(1, 9)), min_size=1, max_size=8
).map(lambda parts: b"".join(chunk * repeats for chunk, repeats in parts))


def sorted_suffixes(
    text: bytes, depth: int, workspace: Workspace
) -> tuple[list[int], list[int]]:
    packed = np.concatenate(
        list(sort_suffixes(np.frombuffer(text, np.uint8), 256, depth, workspace))
    )
    return (packed >> LCP_BITS).tolist(), (packed & MAX_DEPTH).tolist()


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(REPETITIVE_TEXTS, st.sampled_from([1, 4, 100]), st.sampled_from([5, 64, 10_000]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth, memory_items):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        min(len(commonprefix([text[a:], text[b:]])), depth)
        for a, b in pairwise(suffix_array)
    ]
    assert sorted_suffixes(text, depth, Workspace(None, memory_items)) == (
        suffix_array,
        [0, *lcp],
    )


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    text = (generate_text(1, 30_000) * 2).encode()
    expected = np.array(sorted_suffixes(text, 100, Workspace(None, 1 << 20)))
    num_sorted = 0

    tracemalloc.start()
    symbols = np.frombuffer(text, np.uint8)
    workspace = Workspace(str(tmp_path), 1024)
    for packed in sort_suffixes(symbols, 256, 100, workspace):
        actual = [packed >> LCP_BITS, packed & MAX_DEPTH]
        assert (expected[:, num_sorted : num_sorted + len(packed)] == actual).all()
        num_sorted += len(packed)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert num_sorted == len(text) > peak_bytes
    assert not list(tmp_path.iterdir())


def test_queue_orders_items_pushed_while_draining(tmp_path):
    queue = PagedQueue(10, Workspace(str(tmp_path), 3))
    queue.push(np.array([0, 1]), np.array([100, 101]))
    for items in queue.drain():
        next_items = items[items < 108] + 2
        queue.push(next_items - 100, next_items)
    assert queue.items.tolist() == list(range(100, 110))


def test_queue_raises_on_missing_priority():
    queue = PagedQueue(2, Workspace(None, 8))
    queue.push(np.array([1]), np.array([7]))
    with pytest.raises(LookupError):
        list(queue.drain())
