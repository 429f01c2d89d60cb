"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba ne ti ko ru mé sa lo vi du pe ga zü fo ri an".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "text_hash data start end spans kept words lines rest row length lot count bucket value kind "
    "fingerprint keeper stratum quality sections digest license item_id tail cuts ids offset a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty or long text, unusual whitespace, and null, duplicate or extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "\N{NO-BREAK SPACE}É\x00 😀\x1c\N{LINE SEPARATOR}漢字\r\n\n  tail\t"),
        (9006, generate_text(9006, 12_000)),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9007, 80)),
        (None, generate_text(9008, 80)),
        (None, None),
        (-(2**63), generate_text(9009, 80)),
        (2**63 - 1, generate_text(9009, 80)),
    ]


def make_corpus(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' internal ones."""
    return make_df(spark, schema, rows).select(
        "*", *[F.lit("mine").alias(n) for n in CLASHING_COLUMNS]
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-insensitive comparison, converting arrays to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*(columns or "*")).collect()))
