"""Tests for license detection. All copyright holders are fictional."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from textwrap import fill, indent

import pytest

from rowtide.llm.known_licenses import (
    LICENSE_DIGESTS,
    LICENSE_TEXTS,
    list_license_texts,
)
from rowtide.llm.licenses import read_catalog, scan_licenses
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_df

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def run_license_scan(
    spark, texts: list[str], catalog_df=None
) -> list[tuple[str, bool]]:
    rows = sorted(
        scan_licenses(make_corpus(spark, list(enumerate(texts))), catalog_df).collect()
    )
    return [(",".join(row.licenses), row.is_license) for row in rows]


def test_each_known_text_matches_only_its_own_license(spark):
    spdx_ids, texts = zip(*list_license_texts())
    assert run_license_scan(spark, texts) == [(spdx_id, True) for spdx_id in spdx_ids]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    apache, gpl = (
        (SYSTEM_LICENSES_DIR / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    texts = [
        apache.replace("[yyyy] [name of copyright owner]", "2021 Nobody Ltd."),
        indent(apache.split("APPENDIX")[0], "# "),
        gpl.replace("https:", "http:").upper(),
        gpl.replace("no charge", "some charge"),
    ]
    expected = [
        ("Apache-2.0", True),
        ("Apache-2.0", True),
        ("GPL-3.0-only", True),
        ("", False),
    ]
    assert run_license_scan(spark, texts) == expected
    texts += [file.read_text() for file in SYSTEM_LICENSES_DIR.iterdir()]
    detected = {
        name
        for names, is_license in run_license_scan(spark, texts)
        if is_license
        for name in names.split(",")
    }
    assert detected >= set(LICENSE_DIGESTS.values())


def test_reads_catalog_from_one_file_per_license(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Share it,\n\nbut name us.\n")
    (tmp_path / "index.json").write_text("[1]")
    actual = run_license_scan(
        spark, ["SHARE IT BUT NAME US", "[1]"], read_catalog(spark, str(tmp_path))
    )
    assert actual == [("Own-1.0", True), ("", False)]


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    mit = " ".join(LICENSE_TEXTS["MIT"].split())
    equivalent = [
        f"The MIT Licence\n\nCopyright (c) 2019-2024 Nobody Ltd.\nAll rights reserved.\n\n{mit}",
        indent(f"© 2020 Someone\r\n{fill(mit, 60)}", " * ").replace("\n", "\r\n"),
        mit.upper()
        .replace('"', "”")
        .replace(" AND ", " & ")
        .replace("HOLDERS", "OWNERS"),
        mit.replace("sublicense", "sub-licence").replace(
            " The above", "\n1. The above"
        ),
        mit.replace(" copyright notice", "\ncopyright notice"),
    ]
    altered = [
        mit.replace("free of charge", "for a fee"),
        f"{mit} Not for military use.",
        mit[:-9],
    ]
    assert (
        run_license_scan(spark, equivalent + altered)
        == [("MIT", True)] * 5 + [("", False)] * 3
    )


def test_matches_individual_paragraphs_and_lines(spark):
    texts = [
        f"{generate_text(1, 20)}\n\n{indent(LICENSE_TEXTS['MPL-2.0'].strip(), '// ')}\n//\n{generate_text(2, 20)}",
        f"Licensed under CC BY-NC 4.0.\n{generate_text(3, 20)}\nAll rights reserved.",
        "It was never released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == (
        [
            ("MPL-2.0", False),
            ("CC-BY-NC-4.0,LicenseRef-Proprietary", False),
            ("", False),
        ]
    )


def test_handles_catalog_with_ties_duplicates_and_nulls(strained):
    entries = [
        ("B", "Do as you like!"),
        ("A", "do as you like"),
        ("A", "do as you like"),
    ]
    entries += [(None, "mine"), ("C", None), ("D", "...")]
    catalog_df = make_df(strained, "license string, text string", entries)
    actual = run_license_scan(
        strained, ["Do as\nyou like.", "mine", "", "!"], catalog_df
    )
    assert actual == [("A,B", True), ("", False), ("", False), ("", False)]


def test_digest_of_edge_case_rows_uses_only_alphanumerics(spark, assert_native):
    result_df = scan_licenses(make_corpus(spark, edge_case_rows()))
    alnum_rows = [
        (doc_id, "".join(filter(str.isalnum, text or "")))
        for doc_id, text in set(edge_case_rows())
    ]
    assert collect_row_counts(result_df) == Counter(
        (doc_id, sha256(text.lower().encode()).hexdigest(), (), False)
        for doc_id, text in alnum_rows
    )
    assert_native(result_df)


def test_empty_input_returns_no_rows(spark):
    assert not scan_licenses(make_corpus(spark, [])).collect()
