"""Text hashing, masking and normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_MASK = "***"


def digest(*columns: str) -> Column:
    """Return the hex SHA-256 of the columns, for comparing wide rows without shuffling them.

    Values are length-prefixed, so null differs from an empty string and column boundaries are
    unambiguous.
    """
    values = [F.col(column).cast("string") for column in columns]
    prefixed = [
        F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
        for v in values
    ]
    return F.sha2(F.concat(*prefixed), 256)


def is_blank(text: Column) -> Column:
    """Return whether text is empty or contains only spaces and control characters.

    Non-ASCII whitespace counts as content.
    """
    return ~text.rlike(r"[^\x00-\x20]")


def email_token(email: Column, salt: str) -> Column:
    """Return a salted hash of an email address, ignoring ASCII case and surrounding spaces."""
    normalized = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(normalized != "", F.sha2(F.concat(F.lit(salt), normalized), 256))


def mask_phone(phone: Column) -> Column:
    """Mask all but the last two digits, preserving punctuation."""
    return F.regexp_replace(phone, r"[0-9](?=(?:[^0-9]*+[0-9]){2})", "*")


def message_template(message: Column) -> Column:
    """Return an error message's first line, with placeholders for quoted values and numbers."""
    text = F.substring_index(message, "\n", 1)
    for pattern, placeholder in (("'[^']*'", "?"), ("[0-9]+", "#"), (" +", " ")):
        text = F.regexp_replace(text, pattern, placeholder)
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit("(none)"))
