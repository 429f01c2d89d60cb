"""All documents, low-quality text and addresses in these tests are synthetic."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowtide.toolkit.scratch import CHECKPOINT_DIR
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(5000, 30)
LONG = generate_text(5001, 1500)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 30) for doc_id in range(200)} | {300: LONG}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 30).upper() for doc_id in range(200, 240)
} | {240: "too short"}
INJECTED_DOCS = {
    301: f"{LONG} more",
    302: CLEAN_DOCS[7],
    303: f"{generate_text(303, 30)} {ITEM}",
    304: f"{generate_text(304, 30)} write to someone@mail.test",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, text, "en", "web", len(text)) for n, text in texts.items()],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in range(230)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, ITEM)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_sequences_contain_exactly_the_clean_and_redacted_texts(
    spark, data_dir, tokenizer
):
    ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {304: f"{generate_text(304, 30)} write to [EMAIL]"}


def test_checkpoint_dir_retains_only_packed_output(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    pieces = corpus_pipeline.run(session, data_dir)
    assert {file.as_uri() for file in tmp_path.rglob("*.parquet")} == set(
        pieces.inputFiles()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [9001, 9002, 9003, 9004, 9005, None]),
        ("simhash_near_dedup", [9002, 9003, 9007, None, 2**63 - 1]),
        ("benchmark_decontamination", []),
        ("pii", []),
    ],
)
def test_stage_preserves_or_drops_edge_case_rows(spark, data_dir, name, dropped):
    docs = make_corpus(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    input_counts = collect_row_counts(docs)
    output_counts = collect_row_counts(result)
    assert result.dtypes == docs.dtypes and output_counts <= input_counts
    assert Counter(
        row[0] for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


def test_final_stage_packs_all_edge_case_rows(spark, data_dir):
    pieces = corpus_pipeline.pack_sequences(
        spark, make_corpus(spark, edge_case_rows(), DOCUMENTS_SCHEMA), data_dir
    )
    assert collect_row_counts(pieces.where("piece = 0"), "doc_id") == Counter(
        row[:1] for row in edge_case_rows()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert not stage(
        spark, make_corpus(spark, [], DOCUMENTS_SCHEMA), data_dir
    ).collect()
