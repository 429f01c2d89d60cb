"""Test word-level and byte-level substring deduplication against a brute-force reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.llm import jobs, repeats
from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.minimisers import minimiser_runs
from rowtide.llm.substring_dedup import remove_repeated_passages
from rowtide.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)


def brute_force(rows, tokenize, window: int, within_documents: bool):
    """Yield (doc_id, token count, removed count, removed spans, retained tokens) for each row."""
    first_seen = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        tokens = tokenize(text)
        for start in range(len(tokens) - window + 1):
            first_seen.setdefault(tokens[start : start + window], (doc_id, start))
    for doc_id, text in rows:
        tokens, removed = tokenize(text), set()
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if first_seen[tokens[start : start + window]] < (
                doc_id,
                start * within_documents,
            ):
                removed.update(range(start, start + window))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        retained = [
            token for position, token in enumerate(tokens) if position not in removed
        ]
        yield doc_id, len(tokens), len(removed), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained


def without_passages(rows, window: int) -> Counter:
    results = brute_force(rows, lambda text: tuple(split_words(text)), window, False)
    return Counter((*stats, " ".join(retained)) for *stats, retained in results)


def without_bytes(rows, window: int) -> Counter:
    results = brute_force(rows, lambda text: (text or "").encode(), window, True)
    return Counter((*stats, bytes(retained)) for *stats, retained in results)


def rows_with_repeats() -> list[tuple]:
    passage = generate_text(1, 70)
    original = generate_text(2, 300).split()
    return [
        (5, f"{generate_text(3, 40)} {passage} {generate_text(4, 40)}"),
        (3, f"{passage}\n{generate_text(5, 60)}"),
        (7, passage.replace(" ", " \n\t")),
        (8, " ".join(passage.split()[:49])),
        (9, passage.upper()),
        (10, " ".join(original)),
        (11, " ".join([*original[:120], "edited", *original[121:]])),
        (12, f"{generate_text(6, 60)} between {generate_text(6, 60)}"),
        (13, "ha " * 3000),
        (14, "ha " * 60),
        (15, "x" * 20_000),
        (16, generate_text(9008, 80)),
        # Matches must not span document boundaries.
        (17, generate_text(7, 20)[:60]),
        (18, generate_text(7, 20)[60:]),
        (19, generate_text(7, 20)),
        (9500, generate_text(9006, 12_000)[5:]),
        *edge_case_rows(),
    ]


def skewed_rows() -> list[tuple]:
    """Build rows where a third are duplicates and another third embed a shared line in unique text."""
    shared_line = generate_text(1, 9)
    texts = [generate_text(0, 25), None, None] * 250
    texts[1::3] = [
        f"{generate_text(n, 6)} {shared_line} {generate_text(-n, 6)}"
        for n in range(2, 252)
    ]
    texts[2::3] = [generate_text(n, 12) for n in range(300, 550)]
    return list(zip(Random(0).sample(range(10_000), len(texts)), texts))


@pytest.fixture(params=["one heat, nothing sampled", "every heat, everything sampled"])
def splitting(request, monkeypatch):
    use_all_stages = request.param.startswith("every")
    monkeypatch.setattr(repeats, "_SAMPLED", float(use_all_stages))
    if use_all_stages:
        monkeypatch.setattr(repeats, "_FINAL_BYTES", 0)


def test_equal_windows_share_minimiser_and_runs_cover_each_window_once():
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(0, 2, size, np.uint8) for size in (0, 11, 12, 40_000, 3, 30_000, 0)
    ]
    runs = minimiser_runs(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts))), 12, 4
    )
    seen, minimiser_by_window = [], {}
    for text_index, minimiser, run_start, count, n_positions in zip(
        *(column.tolist() for column in runs.values())
    ):
        windows = [
            texts[text_index][offset : offset + 12].tobytes()
            for offset in range(run_start, run_start + count)
        ]
        assert all(
            minimiser_by_window.setdefault(window, minimiser) == minimiser
            for window in windows
        )
        assert n_positions > 1 or len(set(windows)) == count
        seen += [(text_index, start) for start in range(run_start, run_start + count)]
    assert seen == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 11)
    ]


def test_removes_passages_seen_in_earlier_documents(spark):
    rows = rows_with_repeats()
    actual = collect_row_counts(remove_repeated_passages(make_corpus(spark, rows)))
    assert actual == without_passages(rows, 50)
    removed_counts = {doc_id: n_removed for doc_id, _, n_removed, *_ in actual}
    assert [
        removed_counts[doc_id] for doc_id in (3, 5, 7, 8, 9, 11, 12, 13, 14, 16)
    ] == ([0, 70, 70, 0, 0, 299, 0, 0, 60, 0])


def test_removes_previously_seen_byte_sequences(spark):
    rows = rows_with_repeats()
    actual = collect_row_counts(remove_repeated_bytes(make_corpus(spark, rows)))
    assert actual == without_bytes(rows, 100)
    removed_counts = {doc_id: n_removed for doc_id, _, n_removed, *_ in actual}
    assert [removed_counts[doc_id] for doc_id in (3, 13, 15, 19, 9007)] == [
        0,
        8997,
        19_999,
        0,
        0,
    ]


def test_passage_dedup_matches_brute_force_with_split_buckets(strained, splitting):
    rows = skewed_rows() + [(n, "la " * 12) for n in range(10_000, 12_000)]
    result = remove_repeated_passages(
        make_corpus(strained, rows), window=8, bucket_size=6
    )
    assert collect_row_counts(result) == without_passages(rows, 8)


def test_large_bucket_tracks_first_occurrences_across_batches(spark):
    rows = [(doc_id, "looooooong " * 1000) for doc_id in range(120)]
    assert collect_row_counts(
        remove_repeated_passages(make_corpus(spark, rows), 3)
    ) == without_passages(rows, 3)


def test_byte_dedup_matches_brute_force_with_split_and_spilled_shards(
    strained, splitting, tmp_path
):
    rows = skewed_rows() + [(n, "=" * 45) for n in range(10_000, 12_000)]
    result = remove_repeated_bytes(
        make_corpus(strained, rows), 40, 8000, 2000, str(tmp_path)
    )
    assert collect_row_counts(result) == without_bytes(rows, 40)


@pytest.mark.parametrize(
    ("operator", "expected", "window"),
    [
        (remove_repeated_passages, without_passages, 50),
        (remove_repeated_bytes, without_bytes, 100),
    ],
)
def test_near_duplicate_windows_stay_grouped_in_runs_across_stages(
    spark, monkeypatch, operator, expected, window
):
    stages = []
    original_runs = repeats.DedupStage.runs
    monkeypatch.setattr(
        repeats.DedupStage,
        "runs",
        lambda stage: stages.append(stage) or original_runs(stage),
    )
    words = generate_text(0, 100).split()
    rows = [
        (n, " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 :]]))
        for n in range(900)
    ]
    assert collect_row_counts(operator(make_corpus(spark, rows))) == expected(
        rows, window
    )
    assert len(stages) > 1
    for stage in stages:
        n_runs, n_windows = (
            original_runs(stage)[0].agg(F.count("*"), F.sum("count")).first()
        )
        assert n_runs < n_windows / 3


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_removes_same_positions_from_rows_with_duplicate_id(spark, operator):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "x")]
    actual = collect_row_counts(
        operator(make_corpus(spark, rows), 4), "doc_id", "n_removed"
    )
    assert actual[1, 0] == actual[2, 1] == 1 and actual.total() == 3


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert not operator(make_corpus(spark, [])).collect()


def test_job_digests_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert collect_row_counts(jobs.substring_dedup(spark, sample_dir)) == Counter(
        (*stats, sha256(text.encode()).hexdigest())
        for *stats, _, text in without_passages(rows, 50)
    )
    assert collect_row_counts(jobs.suffix_array_dedup(spark, sample_dir)) == Counter(
        (*stats, len(spans), sha256(retained).hexdigest())
        for *stats, spans, retained in without_bytes(rows, 100)
    )
