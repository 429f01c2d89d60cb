"""Tests for published feeds: wire format, cross-table consistency and command-driven capture."""

from base64 import b64encode
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import DecimalType

from rowtide.functions import wire
from rowtide.operators import images
from rowtide.operators.consistent_log import ConsistentLog
from rowtide.operators.wire_feed import WireFeed
from rowtide.plans import capture
from rowtide.sinks.table import BatchId
from rowtide.streaming.commanded import CommandDrivenCaptures
from tests.support import (
    timestamp_at,
    make_envelope,
    evaluate,
    form,
    make_df,
    make_record,
    collect_rows,
    write_table,
)


@pytest.mark.parametrize(("precision", "scale"), [(12, 2), (18, 18), (38, 0), (38, 18)])
def test_decimal_encoding_uses_minimal_bytes(spark, precision, scale):
    boundary_values = [
        sign * 2**bits + offset
        for bits in range(127)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    unscaled_values = [
        n
        for n in [*boundary_values, 10**precision - 1, 1 - 10**precision]
        if abs(n) < 10**precision
    ]
    data_type = DecimalType(precision, scale)
    values = [Decimal(f"{n}E-{scale}") for n in unscaled_values]
    encode = partial(wire.encoded, data_type=data_type)
    actual = evaluate(spark, encode, data_type.simpleString(), [*values, None])
    expected_bytes = [
        n.to_bytes(max(n, ~n).bit_length() // 8 + 1, signed=True)
        for n in unscaled_values
    ]
    assert actual == [*(b64encode(data).decode() for data in expected_bytes), None]


def test_published_snapshot_and_subsequent_changes_decode_identically(spark, tmp_path):
    updated_at = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    row = {
        "amount": Decimal("-1.28"),
        "due_date": date(1969, 1, 1),
        "updated_at": updated_at,
    }
    write_table(tmp_path, "invoices", [row | {"invoice_id": 1}])
    write_table(
        tmp_path, "account_changes", [{"account_no": "A", "pos": -5, "op": "d"}]
    )
    for pos in (-5, 7):
        change = {"invoice_id": 1, "pos": pos, "op": "u", "after": row}
        write_table(tmp_path, "invoice_changes", [change, change])
        capture.wire_format_feed(spark, str(tmp_path), f"{tmp_path}/out")

    feed = WireFeed(spark, f"{tmp_path}/out", "billing")
    records_df = feed.records.read()
    assert records_df.dtypes == make_df(spark, "cdc_records", []).dtypes
    assert collect_rows(records_df, "record_id", "pos") == [
        (1, -(2**63)),
        (2, -5),
        (3, -5),
        (4, 7),
    ]
    decoded_df = images.decode_logical_types(records_df, feed.history.read())
    assert collect_rows(
        decoded_df.groupBy("decimal_value", "date_value", "utc_value").count()
    ) == [
        (None, None, updated_at, 3),
        (None, row["due_date"], None, 3),
        (row["amount"], None, None, 3),
    ]


def test_events_are_buffered_until_all_connectors_commit_their_offset(spark, tmp_path):
    def advance_log(records, *commits):
        commit_rows = [(seq, *commit) for seq, commit in enumerate(commits)]
        input_dfs = make_df(spark, "cdc_records", records), make_df(
            spark, "offset_commits", commit_rows
        )
        return collect_rows(log.advance(*input_dfs), "pos", "event_no")

    log = ConsistentLog(spark, str(tmp_path))
    records = [
        make_record(
            10 - pos,
            make_envelope(after={"n": pos}, table=table),
            pos=pos,
            connector=table,
        )
        for pos, table in enumerate(["order", "line", "order", "line"])
    ]
    records.append(records[0] | {"record_id": 20})
    assert advance_log(records, ("order", 9)) == [
        (0, None),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert advance_log(records, ("order", 9), ("line", 1)) == [
        (0, 1),
        (1, 2),
        (2, None),
        (3, None),
    ]
    # The feed no longer contains any records from the lagging connector.
    assert advance_log(records[:1], ("order", 9), ("line", 2)) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, None),
    ]
    assert [
        (event.record_id, event.after_json) for event in log.read("shop").collect()
    ] == [(10, '{"n":0}'), (9, '{"n":1}'), (8, '{"n":2}')]


def test_restarted_capture_catches_up_and_late_commands_are_applied(spark, tmp_path):
    def apply_batch(batch_number, command_specs, record_hours):
        commands = [
            (seq, 1, cmd, None, timestamp_at(hours=hour))
            for seq, cmd, hour in command_specs
        ]
        records = [
            make_record(
                n, make_envelope(after={"n": n}), received_at=timestamp_at(hours=n)
            )
            for n in record_hours
        ]
        input_dfs = make_df(spark, "run_commands", commands), make_df(
            spark, "cdc_records", records
        )
        captures.apply(captures.interleave(*input_dfs), BatchId("test", batch_number))
        return collect_rows(
            captures.delivered(1), "after_json", "state", "delivered_at", "start_seq"
        )

    configs = make_df(
        spark, "cdc_config", [form("item", id=1, running_status="RUNNING")]
    )
    captures = CommandDrivenCaptures(spark, str(tmp_path), configs)
    first_event = ('{"n":1}', "LIVE", timestamp_at(hours=1), None)
    assert apply_batch(0, [], [1, 2]) == [
        first_event,
        ('{"n":2}', "LIVE", timestamp_at(hours=2), None),
    ]
    assert apply_batch(1, [(1, "stop", 2), (2, "start_fail", 5)], [3]) == [first_event]
    assert apply_batch(2, [(3, "start_ok", 4)], [5]) == [
        first_event,
        ('{"n":2}', "CAUGHT_UP", timestamp_at(hours=5), 3),
        ('{"n":3}', "CAUGHT_UP", timestamp_at(hours=5), 3),
        ('{"n":5}', "LIVE", timestamp_at(hours=5), 3),
    ]
