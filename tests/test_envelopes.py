"""Tests for classifying and decoding raw records. The corrupted values are synthetic."""

import json
from functools import partial

import pytest

from rowtide.operators import envelopes, images
from rowtide.plans import capture, feed, replication
from tests.support import (
    make_envelope,
    make_df,
    explain_plan,
    make_record,
    records,
    collect_rows,
    collect_values,
    write_table,
)

VALID_ENVELOPE = make_envelope(after={"id": 1}, ts_ms=5)
NOT_OBJECT = ("SKIP_NON_STRUCT", "NOT_OBJECT", None)
HANDLED = ("HANDLED", None, None)


def envelope_without_key(key: str) -> str:
    return VALID_ENVELOPE.replace(f'"{key}"', f'"{key.upper()}"')


def envelope_with_timestamp(written: str) -> str:
    return VALID_ENVELOPE.replace('"ts_ms": 5', f'"ts_ms": {written}')


def with_after(written: str) -> str:
    return VALID_ENVELOPE.replace('{"id": 1}', written)


EXPECTED_CLASSIFICATIONS = {
    VALID_ENVELOPE: HANDLED,
    f" \n{VALID_ENVELOPE}\t": HANDLED,
    VALID_ENVELOPE.replace('"op"', '"\\u006fp"'): HANDLED,
    make_envelope(op="", db=None, table=None, ts_ms=None, before={}): HANDLED,
    envelope_with_timestamp(str(-(2**63))): HANDLED,
    make_envelope(after={"text": "x" * 200_000}): HANDLED,
    None: ("SKIP_NON_STRUCT", "TOMBSTONE", None),
    **dict.fromkeys(
        ["", "null", "5", f"[{VALID_ENVELOPE}]", json.dumps(VALID_ENVELOPE)], NOT_OBJECT
    ),
    **dict.fromkeys(
        [
            VALID_ENVELOPE[:-1],
            VALID_ENVELOPE[:-2],
            VALID_ENVELOPE + "x",
            VALID_ENVELOPE + "]",
            VALID_ENVELOPE + ",1",
            VALID_ENVELOPE * 2,
        ],
        NOT_OBJECT,
    ),
    **dict.fromkeys(
        [
            VALID_ENVELOPE.replace('"', "'"),
            envelope_with_timestamp("NaN"),
            envelope_with_timestamp("05"),
        ],
        NOT_OBJECT,
    ),
    '{"op": null, "source": {}}': ("SKIP_NULL_OP_OR_SOURCE", "NULL_OP", None),
    '{"op": "c", "source": null}': ("SKIP_NULL_OP_OR_SOURCE", "NULL_SOURCE", None),
    "{}": ("ERROR", "absent", "op"),
    '{"op": null}': ("ERROR", "absent", "source"),
    '{"op": null, "source": []}': ("ERROR", "wrong_type", "source"),
    make_envelope(op=1): ("ERROR", "wrong_type", "op"),
    make_envelope(db=7, table=8): ("ERROR", "wrong_type", "source.db"),
    envelope_without_key("table"): ("ERROR", "absent", "source.table"),
    envelope_without_key("ts_ms"): ("ERROR", "absent", "source.ts_ms"),
    **{
        envelope_with_timestamp(literal): ("ERROR", "wrong_type", "source.ts_ms")
        for literal in ('"5"', "5.0", "5e0", str(2**63), "true")
    },
    envelope_without_key("before"): ("ERROR", "absent", "before"),
    make_envelope(after="{}"): ("ERROR", "wrong_type", "after"),
}


@pytest.fixture(scope="module")
def findings(spark):
    classified_df = envelopes.classify(records(spark, *EXPECTED_CLASSIFICATIONS))
    return [
        row[1:]
        for row in collect_rows(
            classified_df, "record_id", "outcome", "reason", "field"
        )
    ]


@pytest.mark.parametrize("case", range(len(EXPECTED_CLASSIFICATIONS)))
def test_classify_returns_expected_outcome(findings, case):
    value, expected = list(EXPECTED_CLASSIFICATIONS.items())[case]
    assert findings[case] == expected, value


def test_log_preserves_row_images_verbatim(spark):
    image = '{"z":1.50,"a":[1e400,-0],"big":' + "9" * 45 + ',"text":"1.50"}'
    entries_df = envelopes.to_log_entries(
        envelopes.events(records(spark, with_after(image)))
    )
    assert collect_rows(entries_df, "has_before", "before_json", "after_json") == [
        (False, None, image)
    ]


def test_preserves_emoji_and_literal_escape_sequences(spark):
    to_compact_json = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))
    image = {
        "lookalike": r"\uD83D\uDCE6",
        "nested": ["📦", '\\📦"\n', r"\uD83D\uDCE6", 1.5],
    }
    raw_df = records(spark, make_envelope(after=image))
    assert collect_values(
        envelopes.to_log_entries(envelopes.events(raw_df)), "after_json"
    ) == [to_compact_json(image)]
    assert dict(
        collect_rows(envelopes.explode_field_changes(raw_df), "field", "after_value")
    ) == {
        "lookalike": image["lookalike"],
        "nested": to_compact_json(image["nested"]),
    }


def test_field_changes_distinguish_missing_null_and_null_string(spark):
    update = make_envelope(
        "u", {"gone": None, "word": "null"}, {"word": None, "new": {"z": 1, "a": [2]}}
    )
    changes_df = envelopes.explode_field_changes(
        records(spark, update, make_envelope("t"))
    )
    assert collect_rows(
        changes_df, "field", "in_before", "in_after", "before_value", "after_value"
    ) == [
        ("gone", True, False, None, None),
        ("new", False, True, None, '{"z":1,"a":[2]}'),
        ("word", True, True, "null", None),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    raw_df = records(
        spark,
        make_envelope(after={"id": "1", "name": "a", "extra": 0}),
        make_envelope(after={"id": 2, "name": 2}).replace("item", "\\u0069tem"),
        make_envelope(after={"id": 3}, table="Item"),
    )
    events_df = envelopes.parse_table_events(
        raw_df, "shop", "item", "id bigint, name string"
    )
    assert collect_rows(events_df, "record_id", "before", "after.*") == [
        (0, None, None, "a"),
        (1, None, 2, None),
    ]


def test_applies_at_most_one_repair_per_record(spark):
    wrapped = json.dumps({"schema": {}, "payload": json.loads(VALID_ENVELOPE)})
    unrepairable = [
        json.dumps(wrapped),
        wrapped.replace("schema", "op"),
        VALID_ENVELOPE[:-1],
        None,
    ]
    attempts_df = envelopes.repair_rejected(
        records(
            spark, VALID_ENVELOPE, json.dumps(VALID_ENVELOPE), wrapped, *unrepairable
        )
    )
    _, repairs, values = zip(*collect_rows(attempts_df, "record_id", "repair", "value"))
    assert repairs == ("unquote", "unwrap", None, None, None, None)
    assert [json.loads(value) for value in values[:2]] == [
        json.loads(VALID_ENVELOPE)
    ] * 2
    assert list(values[2:]) == unrepairable


def test_schema_change_requires_ddl_string_and_no_op_field(spark):
    values = [
        '{"ddl": "?", "source": {"db": 1, "table": "t"}}',
        '{"ddl": "x", "op": null}',
        '{"ddl": 5}',
    ]
    changes_df = envelopes.schema_changes(records(spark, *values))
    assert collect_rows(changes_df, "db", "tbl", "ts_ms", "ddl") == [
        (None, "t", None, "?")
    ]


def test_infers_field_types_from_json_literals(spark):
    first = with_after('{"whole": -0, "real": 1.0, "mixed": "1", "none": null}')
    second = with_after('{"whole": ' + "9" * 45 + ', "real": 2, "mixed": 1}')
    inferred_df = images.infer_field_types(records(spark, first, second))
    assert dict(collect_rows(inferred_df, "field", "inferred_type")) == {
        "whole": "integer",
        "real": "number",
        "mixed": "mixed",
        "none": "unknown",
    }


def test_deeply_nested_json_does_not_fail_task(spark):
    nested_json = '{"a":' * 990 + "1" + "}" * 990
    raw_df = records(
        spark,
        envelope_with_timestamp(nested_json),
        with_after(nested_json),
        with_after(f'{{"b": [{nested_json}]}}'),
    )
    assert collect_values(envelopes.classify(raw_df), "outcome") == [
        "ERROR",
        "HANDLED",
        "HANDLED",
    ]
    assert collect_values(images.infer_field_types(raw_df), "inferred_type") == [
        "array",
        "object",
    ]


def test_preserves_values_exceeding_parser_limits(spark, tmp_path):
    oversized_values = [
        json.dumps("x" * 21_000_000),
        "[" * 30_000 + "1.50" + "]" * 30_000,
        "9" * 1001,
    ]
    json_images = [f'{{"cell":{literal}}}' for literal in oversized_values] + [
        '{"' + "k" * 50_001 + '":null}'
    ]
    values = map(with_after, json_images)
    rows = [make_record(i, value, record_key=str(i)) for i, value in enumerate(values)]
    write_table(tmp_path, "cdc_records", rows)

    log_df = capture.capture_change_log(spark, str(tmp_path))
    mirror_df = replication.mirror_all_tables(spark, str(tmp_path))
    fields_df = feed.decode_envelope(spark, str(tmp_path))
    for result_df, column, expected in [
        (log_df, "after_json", json_images),
        (mirror_df, "row_json", json_images),
        (
            fields_df,
            "after_value",
            [json.loads(oversized_values[0]), *oversized_values[1:], None],
        ),
    ]:
        is_intact = collect_rows(result_df, "record_id", column) == list(
            enumerate(expected)
        )
        assert is_intact, column


def test_classifies_records_exceeding_parser_limits(spark):
    def add_deep_nesting(value: str) -> str:
        return value.replace("{", '{"deep":' + "[" * 1001 + "]" * 1001 + ",", 1)

    cases = {
        add_deep_nesting(value): expected
        for value, expected in EXPECTED_CLASSIFICATIONS.items()
        if '{"' in (value or "")
    }
    malformed = [
        "[1,]",
        "[1}",
        '{"a"}',
        '"\n"',
        r'"\x"',
        "1.",
        "-",
        "tru",
        "[1 2]",
        "{1:2}",
    ]
    cases |= {
        add_deep_nesting(with_after(f'{{"a": {literal}}}')): NOT_OBJECT
        for literal in malformed
    }
    cases[envelope_with_timestamp("9" * 1001)] = ("ERROR", "wrong_type", "source.ts_ms")
    classified_df = envelopes.classify(records(spark, *cases))
    actual = [
        row[1:]
        for row in collect_rows(
            classified_df, "record_id", "outcome", "reason", "field"
        )
    ]
    assert actual == list(cases.values())


def test_unpaired_surrogates_in_keys_do_not_fail_job(spark):
    surrogate_fields = r'"\ud800": 1, "\ud801": 2'
    raw_df = records(
        spark,
        with_after(
            f'{{{surrogate_fields}, "inner": {{{surrogate_fields}}}, "day": 1}}'
        ),
    )
    columns = [{"name": name, "type_name": "DATE"} for name in ("day", "inner")]
    schema_change = {
        "history_id": 1,
        "db": "shop",
        "tbl": "item",
        "pos": 0,
        "change_type": "CREATE",
    }
    history_df = make_df(
        spark, "schema_history", [schema_change | {"column_defs": columns}]
    )
    assert collect_rows(
        images.decode_logical_types(raw_df, history_df), "column_name", "ok"
    ) == [("day", True), ("inner", False)]


def test_classification_parses_once_and_prunes_columns(spark, sample_dir):
    plan = explain_plan(
        feed.classify_event(spark, sample_dir).where("outcome = 'ERROR'")
    )
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<record_id:bigint,value:string>" in plan
