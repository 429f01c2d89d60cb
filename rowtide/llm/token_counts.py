"""Token counts per section or field, computed by tokenizing each document once.

Tokenizing sections separately produces different tokens at their boundaries than a model will see.
Instead, each token's character span is mapped to a section, so counts sum to the document total.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    lengths_to_offsets,
    changes,
    expand_lengths,
    split_batches_by_size,
)
from rowtide.llm.corpus import map_texts, select_texts
from rowtide.llm.encoding import broadcast_encoder

# Rules for assigning a token that spans multiple sections.
ATTRIBUTION_RULES = ("largest_overlap", "first", "last")

_SECTIONS_TYPE = "array<struct<name: string, length: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint,"
    " n_tokens bigint, n_crossing bigint"
)


def line_sections(text: Column) -> Column:
    """Return a section per line, newline included: `title` for the first, then `paragraph`."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]++"), 0),
        lambda line, i: _section(
            F.when(i == 0, "title").otherwise("paragraph"), F.length(line)
        ),
    )


def concat_fields(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Concatenate columns into (text, sections); each separator belongs to the preceding field."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    parts = [F.concat(value, F.lit(separator)) for value in values[:-1]] + values[-1:]
    sections = [
        _section(F.lit(field), F.length(part)) for field, part in zip(fields, parts)
    ]
    return F.concat(*parts), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    tokenizer: str | None = None,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return token counts per section, with `doc_id`, `section` (0-based), `name`, `start`, `end`.

    `sections` is an array of (name, length in characters) describing consecutive sections from the
    start of the text; it defaults to `line_sections`. Each token is counted in the `n_tokens` of
    exactly one section. If it spans several, `rule` selects the section containing most of its
    characters (the earliest on a tie), its first character or its last. The token is then also
    counted in that section's `n_crossing`.

    Sections are truncated at the end of the text, and null or negative lengths are treated as 0.
    Any remaining text becomes a final unnamed section, which is also the only row for an empty or
    null text. Rows are counted independently, even if their ids are null or duplicated.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_section_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 2 << 20):
            row_idx, section_idx = expand_lengths(
                batch["sections"].value_lengths().to_numpy()
            )
            names, lengths = batch["sections"].flatten().flatten()
            n_chars = pc.utf8_length(batch["text"]).to_numpy()
            offsets = lengths_to_offsets(lengths.to_numpy())
            doc_offsets = offsets[np.arange(len(row_idx)) - section_idx]
            start, end = (
                np.minimum(bound - doc_offsets, n_chars[row_idx])
                for bound in (offsets[:-1], offsets[1:])
            )
            bounds = np.append(
                lengths_to_offsets(n_chars)[row_idx] + start, n_chars.sum()
            )
            assignments, crossing_idx = _assign_tokens_to_sections(
                *encoder.value.spans(batch["text"]), bounds, rule
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "section": section_idx.astype(np.int32),
                    "name": names,
                    "start": start,
                    "end": end,
                    "n_tokens": np.bincount(assignments, minlength=len(row_idx)),
                    "n_crossing": np.bincount(
                        assignments[crossing_idx], minlength=len(row_idx)
                    ),
                }
            )

    sections_col = line_sections(docs["text"]) if sections is None else sections
    texts = select_texts(docs, sections_col.cast(_SECTIONS_TYPE).alias("sections"))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    return map_texts(
        _pad_sections(texts).select("doc_id", "text", "sections"),
        count_section_tokens,
        _COUNTS_SCHEMA,
    )


def _section(name: Column, length: Column) -> Column:
    return F.struct(
        name.cast("string").alias("name"), length.cast("bigint").alias("length")
    )


def _pad_sections(texts: DataFrame) -> DataFrame:
    """Ensure every text has at least one section and that its sections cover the whole text."""
    normalized = F.transform(
        F.coalesce("sections", F.array()),
        lambda section: _section(
            section["name"], F.greatest(section["length"], F.lit(0))
        ),
    )
    covered_length = F.aggregate(
        "sections.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    remaining_length = F.length("text") - covered_length
    extended = F.array_append("sections", _section(F.lit(None), remaining_length))
    padded = F.when(
        (remaining_length > 0) | (F.size("sections") == 0), extended
    ).otherwise(F.col("sections"))
    return texts.withColumn("sections", normalized).withColumn("sections", padded)


def _assign_tokens_to_sections(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section and the indices of tokens that cross a section boundary.

    Section i starts at `bounds[i]`.
    """
    assignments = np.searchsorted(bounds[:-1], starts, "right") - 1
    crossing_idx = np.flatnonzero(stops > bounds[assignments + 1])
    last_section = np.searchsorted(bounds[:-1], stops[crossing_idx], "left") - 1
    if rule == "last":
        assignments[crossing_idx] = last_section
    elif rule == "largest_overlap":
        parent_idx, offset = expand_lengths(
            last_section - assignments[crossing_idx] + 1
        )
        token_idx = crossing_idx[parent_idx]
        section_idx = assignments[token_idx] + offset
        overlap_start = np.maximum(starts[token_idx], bounds[section_idx])
        overlap = np.minimum(stops[token_idx], bounds[section_idx + 1]) - overlap_start
        assignments[crossing_idx] = section_idx[
            np.lexsort((section_idx, -overlap, token_idx))
        ][changes(token_idx)]
    return assignments, crossing_idx
