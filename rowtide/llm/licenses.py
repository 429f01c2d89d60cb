"""License detection by matching digests of normalized text.

Normalization removes differences in layout, case, punctuation, copyright lines and regional
spelling, which do not affect a license's meaning. This roughly follows the SPDX matching
guidelines. Any other wording change produces a different digest and does not match. Implemented
entirely with DataFrame functions.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.corpus import ROW_KEY, select_texts
from rowtide.llm.known_licenses import LICENSE_DIGESTS, list_license_texts
from rowtide.toolkit.scratch import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}©(\n]*+"
# Matching "copyright" alone is not enough: a wrapped line of license text may start with that word.
_COPYRIGHT_LINE = (
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\) *+[0-9]{4}|©).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}[.)]|[a-z]\))\x20"


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the `known_licenses` catalog: a `license` and either a `text` or `digest` per row."""
    entries = [{"license": spdx, "text": text} for spdx, text in list_license_texts()]
    entries += [
        {"license": spdx, "digest": digest} for digest, spdx in LICENSE_DIGESTS.items()
    ]
    schema = "array<struct<license: string, text: string, digest: string>>"
    parsed = F.from_json(F.lit(json.dumps(entries)), schema)
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from files named `<license>.txt`, the layout of the published SPDX list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    spdx = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(spdx.alias("license"), F.col("value").alias("text"))


def canonical_lines(text: Column) -> Column:
    """Normalize text for license matching, keeping only letters, digits and line breaks."""
    text = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, `digest`, sorted `licenses` and `is_license` flag.

    The digest is the SHA-256 of the full normalized text. The full text, each paragraph and each
    line are looked up in the `catalog` of (`license`, `text`), which defaults to the built-in one.
    `is_license` is true if the full text matches. A catalog entry may provide a `digest` instead of
    a text. A text shared by several licenses matches all of them; null and empty catalog texts are
    ignored.

    A null or empty document gets the digest of the empty string and no licenses. Rows with null or
    duplicate ids are scanned independently, and rows with the same id and text are deduplicated.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    lookup = materialize(_catalog_digests(catalog))

    texts = select_texts(docs).select(
        *ROW_KEY, canonical_lines(F.col("text")).alias("lines")
    )
    paragraphs = F.transform(
        F.split("lines", r"\n\n++"), lambda lines: _remove_line_breaks(lines)
    )
    segments = F.array_remove(F.concat(paragraphs, F.split("lines", "\n")), "")
    candidates = F.array_distinct(
        F.array_prepend(segments, _remove_line_breaks(F.col("lines")))
    )
    digests = F.posexplode(
        F.transform(candidates, lambda candidate: F.sha2(candidate, 256))
    )
    # Both join sides are read directly from files, so Spark broadcasts a catalog that is below its
    # size threshold. For larger catalogs, AQE splits partitions skewed by very common lines.
    joined = texts.select(*ROW_KEY, digests.alias("unit", "digest")).join(
        lookup, "digest", "left"
    )

    is_full_text = F.col("unit") == 0
    grouped = joined.where(is_full_text | F.col("license").isNotNull()).groupBy(ROW_KEY)
    return grouped.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.bool_or(is_full_text & F.col("license").isNotNull()).alias("is_license"),
    ).drop("text_hash")


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    normalized_text = F.nullif(
        _remove_line_breaks(canonical_lines(catalog["text"])), F.lit("")
    )
    fallback_digests = (
        [catalog["digest"].cast("string")] if "digest" in catalog.columns else []
    )
    digest = F.coalesce(F.sha2(normalized_text, 256), *fallback_digests)
    return catalog.select("license", digest.alias("digest")).dropna().distinct()


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))
