import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import jobs
from rowtide.llm.cgk import RandomWalks
from rowtide.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(item: list, words: list) -> tuple[int, int]:
    """Return the minimum edit distance to any span of `words`, and the earliest end of such a span."""
    row = [0] * (len(words) + 1)
    for prefix_len, item_word in enumerate(item, 1):
        prev_row, row = row, [prefix_len]
        for end, word in enumerate(words):
            row.append(
                min(
                    prev_row[end] + (word != item_word),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = [f"edit{i}"] * num_inserted
    return " ".join(words)


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_find_best_match_returns_exact_edit_distance(item, words):
    assert find_best_match(item, words) == brute_force(item, words)


def test_embedding_is_window_prefix_with_repeated_words():
    window = (
        np.random.default_rng(0).integers(1 << 32, size=(1, 20), dtype=np.uint32) | 1
    )
    for walk in RandomWalks(20, 30, seed=0).embed(window)[:, :, 0].T:
        unique_words = [word for word in dict.fromkeys(walk.tolist()) if word]
        assert (
            unique_words == window[0, : len(unique_words)].tolist()
            and len(unique_words) > 8
        )


def test_walk_count_increases_with_edits_and_recall():
    def count_walks(recall: float, num_edits: int) -> int:
        return RandomWalks.reaching(recall, 22, num_edits, seed=0).count

    assert (
        1
        == count_walks(0.99, 0)
        < count_walks(0.99, 2)
        < count_walks(0.99, 5)
        > count_walks(0.8, 5)
    )
    with pytest.raises(ValueError, match="out of reach"):
        RandomWalks.reaching(0.99, 10, 100, seed=0)


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    rng = Random(0)
    items = [
        (n, generate_text(n, rng.choice([5, 9, 14, 21, 35, 59, 130])))
        for n in range(40)
    ]
    rows, expected = [], set()
    for doc_id in range(500):
        item_id, item = items[doc_id % len(items)]
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            item, max_edits if doc_id < 400 else 3 * max_edits, rng
        )
        text = f"{generate_text(1000 + doc_id, doc_id % 30)} {edited_item} {generate_text(2000 + doc_id, doc_id % 7)}"
        rows.append((doc_id, text))
        distance, end = brute_force(item.split(), text.split())
        if distance <= max_edits:
            expected.add((doc_id, item_id, len(item.split()), distance, end))

    actual = collect_row_counts(
        find_contamination(
            make_corpus(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
        )
    )
    assert set(actual) <= expected and actual.total() >= 0.99 * len(expected) >= 396


def test_finds_items_despite_case_punctuation_and_edge_case_rows(spark):
    question = "Which ferry leaves Ærø first, and why?"
    chinese = "今天下午三点在图书馆见面"
    items = [(1, question), (1, question), (2, chinese), (None, generate_text(1, 12))]
    items += [(3, None), (4, "one")]
    contaminated = [
        (1, "«WHICH ferry\nleaves ærø first — and why»"),
        (2, f"他说：{chinese}吧。"),
        (3, f"{generate_text(2, 20_000)} {generate_text(1, 12)}"),
        (None, question),
        (4, question),
        (4, question),
    ]
    # An item split across two documents must not match either of them.
    clean = [
        (4, "no leak"),
        (5, "Which ferry leaves"),
        (6, "Ærø first, and why?"),
        *edge_case_rows(),
    ]
    docs_df = make_corpus(spark, contaminated + clean)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)

    matches_df = find_contamination(docs_df, benchmark_df, block_bytes=45)
    assert collect_row_counts(matches_df, "doc_id", "item_id", "edits") == Counter(
        [(1, 1, 0), (2, 2, 0), (3, None, 0), (None, 1, 0), (4, 1, 0), (4, 1, 0)]
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(make_corpus(spark, clean))


def test_empty_inputs_return_no_matches(spark):
    assert not find_contamination(
        make_corpus(spark, edge_case_rows()), make_df(spark, ITEMS_SCHEMA, [])
    ).collect()
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 9))])
    assert not find_contamination(make_corpus(spark, []), benchmark_df).collect()


def test_job_finds_all_exact_matches(spark, sample_dir):
    def read_normalized(table: str, id_col: str) -> list[tuple[int, str]]:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        return [
            (row[id_col], re.sub(r"\W+", " ", f" {row['text']} ".lower()))
            for row in rows
        ]

    items = read_normalized("benchmark", "item_id")
    texts = read_normalized("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    matches_df = jobs.benchmark_decontamination(spark, sample_dir).where("edits = 0")
    assert (
        collect_row_counts(matches_df, "doc_id", "item_id")
        == Counter(expected)
        != Counter()
    )
