"""Strict JSON parsing.

Spark's JSON functions are lenient: they coerce types, accept trailing garbage, cannot distinguish a
missing key from a null value, and reformat numbers. All four matter for change envelopes, so this
module builds stricter expressions on top of those functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from rowtide.functions.oversized import parse_oversized_json

# Without these options, to_json drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Skips strings, punctuation and plain integers, then captures a number that parsing would reformat.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)([-\d][\d.eE+-]*+)'
)
_MAYBE_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# An escaped backslash, or the start of any escape that is not part of a surrogate pair.
_OTHER_ESCAPE = r"\\\\|\\(?!uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F])"
# An unpaired surrogate. Spark stores each as "?", so distinct keys could collide.
_LONE_SURROGATE = r"(?i)\\uD[89AB]..(?!\\uD[C-F])|(?<!\\uD[89AB]..)\\uD[C-F]"
# Input shorter than this cannot hit any of the parser's limits.
_MIN_PARSER_LIMIT = 1000
# A random key that is not expected to occur in any input.
_SENTINEL_KEY = uuid4().hex[:16]
# Uses Unicode noncharacters, which are reserved for application-internal use.
_NUMBER_MARKER = chr(0xFDD0) + "#" + chr(0xFDEF)
# Maps Spark type name prefixes to JSON types for non-string values. After `protect_numbers`,
# a DECIMAL or a DOUBLE can only be a very large integer.
_JSON_TYPES_BY_PREFIX = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "integer",
    "DOU": "integer",
    "OBJ": "object",
    "ARR": "array",
}


@dataclass(frozen=True)
class JsonNode:
    """A path into a parsed JSON document, with null-safe predicates and strict accessors."""

    document: Column
    path: str = "$"

    def __getitem__(self, key: str) -> JsonNode:
        quote = "'" if '"' in key else '"'
        return JsonNode(self.document, f"{self.path}[{quote}{key}{quote}]")

    def cast(self, data_type: str) -> Column:
        """Cast the value to `data_type`, or return null. This is the only accessor that coerces."""
        return F.try_variant_get(self.document, self.path, data_type)

    def kind(self) -> Column:
        """Return the value's Spark type name: VOID for JSON null, SQL null for a missing key."""
        # Spark infers container schemas recursively, so deep nesting would overflow the stack.
        return (
            F.when(self.is_object(), "OBJECT")
            .when(self.cast("array<struct<>>").isNotNull(), "ARRAY")
            .otherwise(F.schema_of_variant(self.variant()))
        )

    def variant(self) -> Column:
        return self.document if self.path == "$" else self.cast("variant")

    def is_absent(self) -> Column:
        return self.variant().isNull()

    def is_null(self) -> Column:
        return F.is_variant_null(self.variant())

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def string(self) -> Column:
        # Strings are the only JSON values that can be cast to binary.
        return self.cast("binary").cast("string")

    def integer(self) -> Column:
        """Return the value if it has no fraction or exponent and fits in 64 bits, else null."""
        return F.when(self.kind() == "BIGINT", self.cast("bigint"))

    def fields(self) -> Column:
        """Return a JSON object as a map from field name to value."""
        return self.cast("map<string,variant>")

    def typed(self, data_type: DataType) -> Column:
        """Return the value as `data_type` if it has the corresponding JSON type, else null."""
        if isinstance(data_type, StringType):
            return self.string()
        if isinstance(data_type, IntegralType):
            kind_pattern = "BIGINT"
        elif isinstance(data_type, NumericType):
            kind_pattern = "BIGINT|DECIMAL|DOUBLE"
        elif isinstance(data_type, BooleanType):
            kind_pattern = "BOOLEAN"
        elif isinstance(data_type, (StructType, MapType, ArrayType)):
            kind_pattern = "OBJECT|ARRAY"
        else:
            kind_pattern = "STRING"
        return F.when(
            self.kind().rlike(f"^({kind_pattern})"), self.cast(data_type.simpleString())
        )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not push those filters through a generator.
    """
    return F.explode(F.array(value))


def parse_json_column(
    df: DataFrame, text: Column, output_col: str, fallback_col: str
) -> DataFrame:
    """Parse `text` into `output_col`, for use with `root_node` and `is_well_formed`.

    Spark's parser ignores anything after the first value. To detect this, the text is wrapped in an
    array with a trailing sentinel, which is the second element only if the text is a single value.

    Only text that may have hit a parser limitation is sent to the Python fallback parser. If it is
    valid, `fallback_col` holds the result of `parse_oversized_json` and `output_col` holds its
    outline. For all other rows, `fallback_col` is null.
    """

    def with_sentinel(value: Column) -> Column:
        return F.concat(F.lit("["), value, F.lit(',{"' + _SENTINEL_KEY + '":{}}]'))

    may_exceed_limits = F.col(output_col).isNull() & (
        F.octet_length(text) > _MIN_PARSER_LIMIT
    )
    masked_text = F.replace(text, F.lit("\\\\"), F.lit("/"))
    needs_fallback = may_exceed_limits | (
        text.contains("\\u") & masked_text.rlike(_LONE_SURROGATE)
    )
    outline = F.from_json(
        with_sentinel(F.col(fallback_col)["outline"]),
        "variant",
        {"maxStringLen": 2**31 - 1},
    )
    return (
        df.withColumn(output_col, evaluate_once(F.try_parse_json(with_sentinel(text))))
        .withColumn(
            fallback_col,
            evaluate_once(parse_oversized_json(F.when(needs_fallback, text))),
        )
        .withColumn(output_col, evaluate_once(F.coalesce(outline, output_col)))
    )


def root_node(parsed_col: str) -> JsonNode:
    return JsonNode(F.col(parsed_col), "$[0]")


def is_well_formed(parsed_col: str) -> Column:
    return JsonNode(F.col(parsed_col), "$[1]")[_SENTINEL_KEY].is_object()


def may_contain(text: Column, *terms: str) -> Column:
    """Cheaply prefilter raw JSON, returning false only if it cannot contain any of the terms."""
    all_plain = all(
        term.isprintable() and not set(term.strip('"')) & set('"\\/') for term in terms
    )
    condition = text.contains("\\u" if all_plain else "\\")
    for term in terms:
        condition = text.contains(term) | condition
    return condition


def may_contain_lossy_number(text: Column) -> Column:
    """Cheaply prefilter raw JSON, returning false only if every number is a plain integer."""
    return text.rlike(_MAYBE_LOSSY_NUMBER_PATTERN)


def protect_numbers(text: Column) -> Column:
    """Convert numbers such as 1.50 or 1e3 to marked strings so that parsing leaves them intact."""
    marked = F.regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return F.when(may_contain_lossy_number(text), marked).otherwise(text)


def restore_numbers(text: Column) -> Column:
    """Undo `protect_numbers` in a JSON fragment or a single decoded value."""
    return F.when(
        text.contains(_NUMBER_MARKER),
        F.regexp_replace(text, f'"?{_NUMBER_MARKER}"?', ""),
    ).otherwise(text)


def unescape_surrogate_pairs(text: Column) -> Column:
    """Restore characters that Spark's JSON writer escaped as surrogate pairs.

    The rest of the JSON fragment is escaped again, and the result is decoded as a single string.
    """
    escaped = F.replace(
        F.regexp_replace(text, _OTHER_ESCAPE, "$0$0"), F.lit('"'), F.lit('\\"')
    )
    decoded = F.from_json(F.concat(F.lit('["'), escaped, F.lit('"]')), "array<string>")[
        0
    ]
    return F.coalesce(F.when(text.contains("\\uD8"), decoded), text)


def original_json_type(node: JsonNode) -> Column:
    """Return a value's JSON type before `protect_numbers`, distinguishing integer from number."""
    types_by_prefix = F.create_map(*map(F.lit, chain(*_JSON_TYPES_BY_PREFIX.items())))
    text = node.string()
    type_from_text = (
        F.when(~text.startswith(_NUMBER_MARKER), "string")
        .when(text == f"{_NUMBER_MARKER}-0{_NUMBER_MARKER}", "integer")
        .otherwise("number")
    )
    return F.coalesce(types_by_prefix[F.substring(node.kind(), 1, 3)], type_from_text)
