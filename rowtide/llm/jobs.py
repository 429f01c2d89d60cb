"""Prebuilt corpus jobs for a directory containing `documents`, `labels` and `benchmark` tables.

Each job takes `(spark, data_dir)` and processes every document. Texts and token ids are reported
as digests; use the underlying operators to get the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import pii
from rowtide.llm.corpus import read_documents
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.packing import tokenize_and_chunk, pack
from rowtide.llm.quality import evaluate_quality
from rowtide.llm.simhash import near_duplicate_groups
from rowtide.llm.substring_dedup import remove_repeated_passages
from rowtide.llm.suffix_dedup import remove_repeated_bytes
from rowtide.llm.token_counts import count_tokens
from rowtide.sources.files import read_table


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarize the result per document."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(read_documents(spark, data_dir))
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts for its title and each paragraph."""
    return count_tokens(read_documents(spark, data_dir))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, ordered by kind and then by start.

    The counts and `base_sha256` cover only seed rule matches; `spans` also includes inferred spans.
    """

    def spans_of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(spans_of_kind, kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    seed_kinds = list(pii.SEED_PATTERNS)
    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(spans_of_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in seed_kinds
        ],
        F.sha2(format_spans(seed_kinds), 256).alias("base_sha256"),
        format_spans(
            seed_kinds + [kind + pii.INFERRED_SUFFIX for kind in seed_kinds]
        ).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result per document."""
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir))
    span_count = F.size("spans").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes rules calibrated on `labels`."""
    results = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return results.withColumn("failed_rules", F.array_join("failed_rules", ","))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a `benchmark` item, with one row per matched item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses that each document matches in full or declares."""
    results = scan_licenses(read_documents(spark, data_dir))
    return results.withColumn("licenses", F.array_join("licenses", ","))
