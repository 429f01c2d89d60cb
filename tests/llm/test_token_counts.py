import re
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_df, collect_rows


def brute_force(
    tokenizer, doc_id, text: str, lengths: list[int], rule: str
) -> list[tuple]:
    section_by_offset = [
        section for section, length in enumerate(lengths) for _ in range(length)
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
        char_sections = section_by_offset[start:end]
        largest_overlap = max(char_sections, key=char_sections.count)
        assigned_section = {
            "first": char_sections[0],
            "last": char_sections[-1],
            "largest_overlap": largest_overlap,
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += char_sections[0] != char_sections[-1]
    spans = pairwise(accumulate(lengths, initial=0))
    return [
        (doc_id, n, *span, token_counts[n], crossing_counts[n])
        for n, span in enumerate(spans)
    ]


def test_attributes_document_tokens_to_lines(spark, tokenizer):
    rows = [
        (1, "A title\n\nFirst one.\n  Second one\n"),
        (2, "\n\n\n"),
        *edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        lengths = [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text or "")]
        expected.update(
            brute_force(
                tokenizer, doc_id, text or "", lengths or [0], ATTRIBUTION_RULES[0]
            )
        )
    counts = count_tokens(make_corpus(spark, rows))
    assert collect_row_counts(counts.drop("name")) == expected
    assert collect_rows(counts.where("doc_id IN (2, 9001)"), "section", "name") == (
        [(0, None), (0, "title"), (1, "paragraph"), (2, "paragraph")]
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_crossing_section_boundaries_follow_attribution_rule(
    spark, tokenizer, rule
):
    rng, rows, expected = Random(0), [], Counter()
    for doc_id in range(30):
        text = f"{generate_text(doc_id, 8)} international 😀 understanding"
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=25)), len(text)]
        lengths = [end - start for start, end in pairwise(boundaries)]
        rows.append(
            (doc_id, text, [{"name": "part", "length": length} for length in lengths])
        )
        expected.update(brute_force(tokenizer, doc_id, text, lengths, rule))
    schema = "doc_id bigint, text string, parts array<struct<name string, length int>>"
    counts = count_tokens(make_corpus(spark, rows, schema), F.col("parts"), rule=rule)
    assert collect_row_counts(counts.drop("name")) == expected


def test_sections_are_truncated_or_extended_to_text_length(spark):
    def make_sections(*lengths):
        return [
            {"name": f"s{index}", "length": length}
            for index, length in enumerate(lengths)
        ]

    schema = "doc_id bigint, text string, parts array<struct<name string, length int>>"
    rows = [
        (1, "a b", make_sections(9, 9)),
        (2, "a b", make_sections(-1, None, 1)),
        (3, "a b", None),
    ]
    counts = count_tokens(make_df(spark, schema, rows), F.col("parts"))
    assert collect_rows(
        counts, "doc_id", "section", "name", "start", "end", "n_tokens"
    ) == [
        (1, 0, "s0", 0, 3, 2),
        (1, 1, "s1", 3, 3, 0),
        (2, 0, "s0", 0, 0, 0),
        (2, 1, "s1", 0, 0, 0),
        (2, 2, "s2", 0, 1, 1),
        (2, 3, None, 1, 3, 1),
        (3, 0, None, 0, 3, 2),
    ]


def test_counts_tokens_per_field_in_concatenated_text(spark):
    schema = "doc_id bigint, title string, note string, body string"
    records = make_df(spark, schema, [(1, "Good news", None, "It works again")])
    text, fields = concat_fields("title", "note", "body", separator=" ")
    counts = count_tokens(records.withColumn("text", text), fields)
    assert collect_rows(counts, "section", "name", "n_tokens", "n_crossing") == (
        [(0, "title", 3, 0), (1, "note", 0, 0), (2, "body", 3, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_tokens(make_corpus(spark, [])).collect()
