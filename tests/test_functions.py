"""Tests comparing column expressions with plain Python results."""

import hashlib
import json
from base64 import b64encode
from bisect import bisect_right
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.functions import jsontext, naming, text, times, wire
from rowtide.functions.search import count_at_most
from tests.support import evaluate, make_df, collect_rows


def encode_base64_integer(number: int, padding: int = 0) -> str:
    num_bytes = number.bit_length() // 8 + 1 + padding
    return b64encode(number.to_bytes(num_bytes, signed=True)).decode()


def make_decimal_decoder(scale: int):
    return lambda encoded: wire.scaled_decimal(
        wire.unscaled_digits(encoded), F.lit(scale)
    )


def test_decodes_wire_integers_of_any_width(spark):
    rng = Random(1)
    numbers = [
        0,
        -1,
        127,
        128,
        -128,
        -129,
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        -(10**35),
    ]
    numbers += [rng.randint(-(10**digits), 10**digits) for digits in range(1, 66)]
    encoded = [encode_base64_integer(number, rng.randint(0, 2)) for number in numbers]
    assert evaluate(spark, wire.unscaled_digits, "string", encoded) == list(
        map(str, numbers)
    )


def test_malformed_base64_decodes_to_null(spark):
    malformed = [None, "", "AQ", "A Q=", "AQ==\n", "====", "-_8="]
    assert evaluate(spark, wire.unscaled_digits, "string", malformed) == [None] * len(
        malformed
    )


@pytest.mark.parametrize(
    ("unscaled", "scale", "expected"),
    [
        (-50, 2, Decimal("-0.5")),
        (0, 30, Decimal(0)),
        (1200, 8, Decimal("0.000012")),
        (1230, 8, None),
        (5, -2, Decimal(500)),
        (10**32 - 1, 0, Decimal(10**32 - 1)),
        (10**32, 0, None),
    ],
)
def test_decimals_are_exact_or_null(spark, unscaled, scale, expected):
    assert evaluate(
        spark, make_decimal_decoder(scale), "string", [encode_base64_integer(unscaled)]
    ) == [expected]


def test_out_of_range_dates_and_timestamps_decode_to_null(spark):
    days = {-719_163: None, -719_162: date.min, -1: date(1969, 12, 31), 2_932_897: None}
    millis = {0: datetime(1969, 12, 31, 16), -(2**63): None, 2**63 - 1: None}
    assert evaluate(spark, wire.wire_date, "bigint", list(days)) == list(days.values())
    assert evaluate(spark, wire.wire_datetime, "bigint", list(millis)) == list(
        millis.values()
    )


def test_epoch_conversions_ignore_session_time_zone(strained):
    dst_gap_ms = 1_741_487_400_001
    millis = [None, -1, 0, dst_gap_ms]
    assert (
        evaluate(
            strained,
            lambda x: times.epoch_millis(times.from_millis(x)),
            "bigint",
            millis,
        )
        == millis
    )
    assert evaluate(strained, times.from_millis, "bigint", millis[-1:]) == [
        datetime(2025, 3, 9, 2, 30, 0, 1000)
    ]


def test_business_day_starts_at_midnight_in_source_time_zone(spark):
    midnight_ms = 1_742_140_800_000
    days = evaluate(
        spark, times.source_day, "bigint", [midnight_ms - 1, midnight_ms, 2**63 - 1]
    )
    assert days == [date(2025, 3, 16), date(2025, 3, 17), None]


def test_rounds_toward_negative_infinity(spark):
    numbers = [-101, -100, -1, 0, 99, 2**63 - 1]
    quotients = evaluate(spark, lambda x: times.floor_div(x, 100), "bigint", numbers)
    multiples = evaluate(spark, lambda x: times.round_down(x, 100), "bigint", numbers)
    assert quotients == [number // 100 for number in numbers]
    assert multiples == [number // 100 * 100 for number in numbers]


@pytest.mark.parametrize("bounds", [[], [3], [1, 3, 3, 8], list(range(0, 10, 2))])
def test_binary_search_agrees_with_bisect(spark, bounds):
    values = list(range(-1, 11))
    actual = evaluate(spark, lambda x: count_at_most(bounds, x), "bigint", values)
    assert actual == [bisect_right(bounds, value) for value in values]


def test_digests_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        ("ab", ""),
        ("a", "b"),
        ("-", None),
        ("1:a", ""),
    ]
    digests_df = make_df(spark, "a string, b string", pairs).select(
        text.digest("a", "b")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_only_control_characters_and_spaces_are_blank(spark):
    actual = evaluate(spark, text.is_blank, "string", ["", " \t\n\0", " ", "　", " x"])
    assert actual == [True, True, False, False, False]


def test_masking_hides_values_but_keeps_them_joinable(spark):
    # The email addresses and phone numbers are synthetic.
    emails = [" Ab@Example.invalid ", "ab@example.invalid", " ", None]
    token = hashlib.sha256(b"salt:ab@example.invalid").hexdigest()
    tokens = evaluate(spark, lambda x: text.email_token(x, "salt:"), "string", emails)
    phones = evaluate(spark, text.mask_phone, "string", ["+0 (555) 01-2-3x", "7", None])
    assert tokens == [token, token, None, None]
    assert phones == ["+* (***) **-2-3x", "7", None]


def test_normalizes_messages_to_templates(spark):
    messages = [" Table 'a.b1'  lost after 30s\n at line 2", "it's 5", "\nx", None]
    templates = evaluate(spark, text.message_template, "string", messages)
    assert templates == ["Table ? lost after #s", "it's #", "(none)", "(none)"]


def test_unknown_operation_label_includes_op_code(spark):
    labels = evaluate(spark, naming.operation_label, "string", ["c", "r", "C", ""])
    assert labels == [
        "新增（CREATE）",
        "快照（SNAPSHOT）",
        "未知操作（UNKNOWN）：C",
        "未知操作（UNKNOWN）：",
    ]


def test_generated_names_render_null_fields_as_text(spark):
    config_df = make_df(spark, "cdc_config", [{"db": "shop", "tbl": "a b%s"}])
    names_df = config_df.select(
        naming.capture_uid(), naming.sanitize_topic_name(naming.topic_prefix())
    )
    assert collect_rows(names_df) == [
        ("mysql_cdc_connector_null.shop.a b%s", "mysql_cdc_null.shop.a_b_s")
    ]


def test_strips_only_last_shard_suffix(spark):
    tables = ["stock_07", "stock_1_2", "stock_", "stock_1\n", "stock_٣"]
    assert evaluate(spark, naming.logical_table, "string", tables) == [
        "stock",
        "stock_1",
        *tables[2:],
    ]


def test_number_protection_round_trips_large_json(spark):
    json_text = (
        '{"a": 1.50, "s": '
        + json.dumps('x: 2.50 "\\' * 50_000)
        + ', "b": [-0, 1E3, 7]}'
    )
    restored = evaluate(
        spark,
        lambda x: jsontext.restore_numbers(jsontext.protect_numbers(x)),
        "string",
        [json_text],
    )
    assert restored == [json_text]
