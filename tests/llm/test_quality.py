"""Low-quality documents in these tests are generated by corrupting synthetic text."""

import re
from collections import Counter
from math import comb
from random import Random

import pytest

from rowtide.llm.quality import (
    BASE_COUNTS,
    binomial_cdf,
    certify_cutoffs,
    drop_low_quality,
    evaluate_quality,
    propose_cutoffs,
    compute_text_counts,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)
from tests.support import make_df

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_applies_only_base_rule_without_labels(spark, assert_native):
    fragments = ["a", "b", "É😀", "#<", " ", " ", "\n", "\r\n", "\t", "a b a b a "]
    fuzz_rows = [(n, "".join(Random(n).choices(fragments, k=n))) for n in range(120)]
    boundary_rows = [
        (200 + n, f"{generate_text(1, 5)} {generate_text(2, n)} {generate_text(1, 5)}")
        for n in (39, 40)
    ]
    rows = [
        *fuzz_rows,
        *boundary_rows,
        (300, generate_text(3, 9)),
        (301, generate_text(3, 10)),
        *edge_case_rows(),
    ]
    rows.append((302, "very long and dull " * 20_000))

    docs = make_corpus(spark, [(*row, None) for row in rows], DOCS)
    result = evaluate_quality(docs, make_df(spark, LABELS, []))
    expected_counts = [(doc_id, *base_counts(text)) for doc_id, text in rows]
    actual = collect_row_counts(result, "doc_id", *BASE_COUNTS, "base_failed", "kept")
    assert actual == Counter((*row, not row[-1]) for row in expected_counts)
    assert {row[0] for row in actual if row[-1]} & {239, 240, 300, 301} == {240, 301}
    assert_native(result)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1000), (7, 7)]
    df = make_df(spark, "k bigint, n bigint", [*cases, (4900, 100_000)])
    *actual, large_n_cdf = [
        p for (p,) in df.select(binomial_cdf(df.k, df.n, 0.05)).collect()
    ]
    expected = [
        sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-9) and 0.07 < large_n_cdf < 0.08


def test_does_not_propose_redundant_rules(spark):
    rows = [(generate_text(n, 20), True) for n in range(30)] + [
        (f"{generate_text(1, 5)} 0123456789" * 2, True)
    ]
    rows += [(generate_text(n, 20).replace(" ", "# "), False) for n in range(30)]
    cutoffs = propose_cutoffs(
        compute_text_counts(make_df(spark, "text string, good boolean", rows))
    )
    assert list(cutoffs) == ["symbols"] and 0.05 < cutoffs["symbols"] < 0.08


def test_detects_consecutive_duplicate_words_without_repeated_ngrams(spark):
    rows = [(generate_text(n, 20), True) for n in range(30)] + [
        (f"{generate_text(1, 18)} had had", True)
    ]
    rows += [
        (re.sub(r"(\S+)", r"\1 \1", generate_text(n, 10)), False) for n in range(5)
    ]
    counts = compute_text_counts(make_df(spark, "text string, good boolean", rows))
    assert collect_row_counts(
        counts.where("NOT good"), "n_stutters", "n_repeat_words"
    ) == {(10, 0): 5}
    cutoffs = propose_cutoffs(counts)
    assert list(cutoffs) == ["stutters"] and 0.2 < cutoffs["stutters"] < 0.3


def test_selects_strictest_holdout_certified_cutoffs_per_stratum(spark):
    def certify_strata(**strata: list[int]) -> dict:
        rows = [
            (name, n_symbols, 100)
            for name, counts in strata.items()
            for n_symbols in counts
        ]
        holdout_df = make_df(
            spark, "stratum string, n_symbols bigint, word_chars bigint", rows
        )
        return dict(certify_cutoffs(holdout_df, {"symbols": 0.1}, 0.05, 0.95).collect())

    # 0.95^59 is just below 0.05, but above the Bonferroni-corrected 0.05 / 3 for three strata.
    assert certify_strata(few=[0] * 58) == {}
    assert certify_strata(few=[10] * 59) == {"few": 1.0}
    code_counts = [0] * 950 + [14] * 30 + [40] * 20
    assert certify_strata(few=[0] * 59, plain=[0] * 80, code=code_counts) == {
        "plain": 1.0,
        "code": 1.5,
    }


def test_drops_unlabelled_low_quality_docs_and_keeps_good_docs_per_stratum(
    strained, assert_native
):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text[:60]),
    ]
    rows = []
    labels = [(None, 0), (7, None), (8, 5), (10**9, 0)]
    low_quality_ids = set()
    for doc_id in range(3000):
        lang = Random(doc_id).choices(["prose", None, "code", "rare"], [50, 30, 19, 1])[
            0
        ]
        text, is_low_quality = generate_text(doc_id, 40), doc_id % 7 < 3
        if is_low_quality:
            text = corruptions[doc_id % 7](text)
            low_quality_ids.add(doc_id)
        elif lang == "code" and doc_id % 5 == 0:
            text = text.replace(" ", "<> ")
        rows.append((doc_id, text, lang))
        labels += [(doc_id, int(not is_low_quality))] * (doc_id % 3)

    docs = make_corpus(strained, rows, DOCS)
    labels_df = make_df(strained, LABELS, labels)
    result = drop_low_quality(docs, labels_df)
    output_counts = collect_row_counts(result)
    assert output_counts <= collect_row_counts(docs)
    rejected_ids = set(range(3000)) - {row[0] for row in output_counts}
    for lang in ("prose", None, "code"):
        unlabelled_ids = {
            doc_id
            for doc_id, _, doc_lang in rows
            if doc_lang == lang and doc_id % 3 == 0
        }
        assert len(rejected_ids & unlabelled_ids - low_quality_ids) <= 0.05 * len(
            unlabelled_ids - low_quality_ids
        )
        assert len(rejected_ids & unlabelled_ids & low_quality_ids) >= 0.95 * len(
            unlabelled_ids & low_quality_ids
        )
    rare_rows = [(doc_id, text) for doc_id, text, lang in rows if lang == "rare"]
    assert all(
        (doc_id in rejected_ids) == base_counts(text)[-1] for doc_id, text in rare_rows
    )
    assert_native(result)


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(
        make_corpus(spark, [], DOCS), make_df(spark, LABELS, [(1, 1)])
    ).collect()
