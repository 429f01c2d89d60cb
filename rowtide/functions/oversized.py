"""Fallback parser for the rare valid JSON documents that Spark's parser rejects.

Spark allows at most 1,000 nesting levels, 1,000 digits, 50,000 characters per key and 20 million
per string. This parser only validates tokens and never builds a tree, so it has no such limits.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|[^ \t\r\n]"
)
_VALUE_START_TOKENS = {"string", "plain", "{", "["}
# Truncation limits for the outline. Stricter limits apply to documents too large for a variant.
_DEPTH, _DIGITS, _KEY_CHARS = 200, 400, 4000
_HUGE_BYTES = 100_000_000
_HUGE_DEPTH = 2
_HUGE_STRING_CHARS = 10_000

_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_PARSE_RESULT_TYPE = pa.struct(
    {
        "outline": pa.string(),
        "members": _STRING_MAP_TYPE,
        "fields": pa.map_(pa.string(), _STRING_MAP_TYPE),
    }
)


def parse_oversized_json(text: Column) -> Column:
    """Parse `text` in an Arrow UDF, returning null unless it is a single well-formed JSON value.

    Pass null for rows that do not need the fallback parser.

    `members` maps each top-level key to its JSON text. `fields` holds the fields of members that
    are objects, with strings decoded. Neither is truncated. `outline` is JSON of the same shape
    that Spark can parse, with deep containers emptied and overlong numbers and keys truncated.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), _PARSE_RESULT_TYPE)
        return pa.array(
            [_parse_document(text) if text else None for text in texts.to_pylist()],
            _PARSE_RESULT_TYPE,
        )

    return F.arrow_udf(parse_batch, from_arrow_type(_PARSE_RESULT_TYPE))(text)


def _parse_document(text: str) -> dict | None:
    try:
        tokens = list(_tokenize(text))
    except ValueError:
        return None
    members = dict(_iter_members(tokens))
    return {
        "outline": "".join(
            _outline(tokens, len(text.encode()) + 8 * len(tokens) > _HUGE_BYTES)
        ),
        "members": {
            key: _spelled(value_tokens) for key, value_tokens in members.items()
        },
        "fields": {
            key: {
                field: _decode_value(field_tokens)
                for field, field_tokens in _iter_members(value_tokens)
            }
            for key, value_tokens in members.items()
            if value_tokens[0][1] == "{"
        },
    }


def _tokenize(text: str) -> Iterator[tuple[int, str, str]]:
    """Yield (depth, kind, lexeme) for each token. Brackets have the enclosing level's depth."""
    bracket_stack, expected = [], _VALUE_START_TOKENS
    for match in _TOKEN.finditer(text):
        kind = match.lastgroup or match[0]
        if kind == "string" and "key" in expected:
            kind = "key"
        if kind not in expected:
            raise ValueError(f"unexpected {kind} at {match.start()}")
        if kind in ("}", "]"):
            bracket_stack.pop()
        yield len(bracket_stack), kind, match[0]
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
            expected = {"key", "}"} if kind == "{" else _VALUE_START_TOKENS | {"]"}
        elif kind == "key":
            expected = {":"}
        elif kind in (":", ","):
            expected = (
                {"key"}
                if kind == "," and bracket_stack[-1] == "}"
                else _VALUE_START_TOKENS
            )
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    if expected:
        raise ValueError("the text ends early")


def _iter_members(tokens: list[tuple]) -> Iterator[tuple[str, list[tuple]]]:
    """Yield (key, value tokens) for each member of a JSON object."""
    member_depth = tokens[0][0] + 1
    key_indices = [
        i
        for i, (depth, kind, _) in enumerate(tokens)
        if (depth, kind) == (member_depth, "key")
    ]
    for start, next_start in zip(key_indices, [*key_indices[1:], len(tokens)]):
        yield _key(tokens[start][2]), tokens[start + 2 : next_start - 1]


def _outline(tokens: list[tuple], is_huge: bool) -> Iterator[str]:
    for depth, kind, lexeme in tokens:
        if depth > (_HUGE_DEPTH if is_huge else _DEPTH):
            continue
        if kind == "key":
            yield json.dumps(_key(lexeme)[:_KEY_CHARS])
        elif kind == "string":
            yield "null" if is_huge and len(lexeme) > _HUGE_STRING_CHARS else lexeme
        elif len(lexeme) > _DIGITS and not lexeme.lstrip("-").isdigit():
            yield repr(float(lexeme)).replace("inf", "1e999")
        else:
            yield lexeme[:_DIGITS]


def _key(lexeme: str) -> str:
    """Decode a key. Lone surrogates are invalid in UTF-8 and stay escaped to keep keys distinct."""
    return json.loads(lexeme).encode(errors="backslashreplace").decode()


def _spelled(tokens: list[tuple]) -> str | None:
    text = "".join(lexeme for _, _, lexeme in tokens)
    return None if text == "null" else text


def _decode_value(tokens: list[tuple]) -> str | None:
    _, kind, lexeme = tokens[0]
    if kind == "string":
        return json.loads(lexeme).encode(errors="replace").decode()
    return _spelled(tokens)
