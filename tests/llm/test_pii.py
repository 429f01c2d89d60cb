"""All addresses and numbers in these tests are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from rowtide.llm import jobs
from rowtide.llm.pii import find_pii, redact_pii
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in value if character.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def collect_inferred_pii(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = find_pii(make_corpus(spark, list(enumerate(texts))), **options).collect()
    spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
    return {
        (text[s.start : s.end], s.kind)
        for text, s in spans
        if s.kind not in REFERENCE_PATTERNS
    }


def test_seed_rules_match_reference_patterns(strained, assert_native):
    fragments = [*"@.+- ()_é😀\n", "a", "b.c", "7", "25", "256", "0001", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "a@b.c", "+1 (555) 010-9999", "99999999999"]
    fuzz_rows = [(n, "".join(Random(n).choices(fragments, k=30))) for n in range(400)]
    rows = [
        *fuzz_rows,
        (500, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 +4111111111119"),
        *edge_case_rows(),
    ]
    rows += [
        (None, "x@y.z"),
        (None, " x@y.z"),
        (501, "x@y.z"),
        (501, "x@y.z"),
        (501, "- x@y.z"),
    ]

    result = find_pii(make_corpus(strained, rows))
    actual = Counter(
        (
            doc_id,
            frozenset(
                (s.kind, s.start, s.end) for s in spans if s.kind in REFERENCE_PATTERNS
            ),
        )
        for doc_id, spans in result.collect()
    )
    assert actual == Counter(
        (doc_id, frozenset(find_reference_spans(text))) for doc_id, text in rows
    )
    assert_native(result)


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    long_runs = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a." * 200_000 + " 1",
    ]
    texts = [*long_runs, "x@" + "a." * 100_000 + "z", "é 10.0.0.1," * 5000]
    span_counts = find_pii(make_corpus(spark, list(enumerate(texts)))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert dict(span_counts.collect()) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 5000}


def test_bootstraps_identifiers_and_contexts_from_seeds_across_passes(strained):
    local_numbers = [f"020 7946 {n:04}" for n in range(30)]
    texts = [
        f"{generate_text(n, 3)} please ring +44 20 7946 {n:04} {generate_text(n + 1, 3)}"
        for n in range(200)
    ]
    texts += [
        f"{generate_text(n, 3)} please ring {number} {generate_text(n, 2)}"
        for n, number in enumerate(local_numbers)
    ]
    texts += [
        f"{generate_text(n, 3)} my mobile: {number}"
        for n, number in enumerate(local_numbers)
    ]
    texts += ["my mobile: 07700-900123", "please ring twice", "please ring 12 times"]
    # Add a low-precision context and one that is frequent only because of duplicates.
    texts += [f"see A-{n:05}" for n in range(40)] + [
        f"see +44 20 7946 {n:04}" for n in range(9)
    ]
    texts += ["dial +44 20 7946 0001"] * 100 + ["dial B-12345"]

    first_pass = {(number, "phone_like") for number in local_numbers}
    assert collect_inferred_pii(strained, texts, passes=1) == first_pass
    assert collect_inferred_pii(strained, texts) == first_pass | {
        ("07700-900123", "phone_like")
    }


def test_custom_seeds_define_new_pii_kind(spark):
    seeds = [("staff", f"EMP-{n:04}") for n in range(12)] + [
        (None, "EMP-0001"),
        ("staff", None),
    ]
    texts = [f"Badge number EMP-{n:04}." for n in range(13)] + ["Invoice INV-0001."]
    actual = collect_inferred_pii(
        spark, texts, seeds=make_df(spark, "kind string, value string", seeds)
    )
    assert actual == {(f"EMP-{n:04}", "staff_like") for n in range(13)}


def test_redaction_replaces_spans_and_preserves_other_data(spark, assert_native):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    redactions = {
        f"{bom}😀 a@b.c{bom} at 10.0.0.1": f"{bom}😀 [EMAIL]{bom} at [IP]",
        "+4111111111119, u@1.2.3.4.": "[PHONE], [EMAIL].",
        "4111 1111 1111 1111@b.c!": "[CARD]!",
    }
    rows = [
        *enumerate(redactions),
        *enumerate(redactions),
        (None, next(iter(redactions))),
        *edge_case_rows(),
    ]
    docs = make_corpus(
        spark, [(*row, None) for row in rows], "doc_id bigint, text string, n bigint"
    )
    redacted = redact_pii(docs, length_column="n")
    assert redacted.dtypes == docs.dtypes
    assert collect_row_counts(redacted, "doc_id", "text", "n", "tail") == Counter(
        (
            doc_id,
            redactions.get(text, text),
            len(redactions.get(text, "")) or None,
            "mine",
        )
        for doc_id, text in rows
    )
    assert_native(redacted)


def test_empty_input_returns_no_rows(spark):
    assert not find_pii(make_corpus(spark, [])).collect()


def test_job_counts_and_lists_spans_by_kind(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    for doc_id, *counts, digest, spans in jobs.pii_spans(spark, sample_dir).collect():
        expected_spans = find_reference_spans(texts.pop(doc_id))
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(serialized.encode()).hexdigest() and spans.startswith(
            serialized
        )
    assert not texts
