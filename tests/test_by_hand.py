"""Small test cases with expected results computed by hand, independently of the SQL statements."""

from datetime import date
from decimal import Decimal

import pytest

from rowtide.cli import discover_jobs
from rowtide.model import SCHEMAS
from tests.support import (
    DAY_MS,
    MONDAY_MS,
    timestamp_at,
    make_envelope,
    form,
    make_record,
    collect_rows,
    run_ahead,
    write_table,
)


def uid(name: str, table: str | None = None) -> str:
    return f"mysql_cdc_connector_{name}.shop.{table or name}"


def running(name: str, config_id: int, **fields) -> dict:
    return form(name, id=config_id, running_status="RUNNING", **fields)


def make_invoice_change(
    invoice_id, pos, op, before=None, after=None, day=0, amount=None
) -> dict:
    """Build an invoice change event. `before` and `after` set the status of each row image."""
    images = {
        side: status and {"status": status, "amount": amount and Decimal(amount)}
        for side, status in (("before", before), ("after", after))
    }
    source = {"ts_ms": MONDAY_MS + day * DAY_MS}
    return {"invoice_id": invoice_id, "pos": pos, "op": op, "source": source} | images


def statement(pos: int, change_type: str, *columns: tuple) -> dict:
    defs = [
        dict(zip(("name", "type_name", "size", "optional"), column))
        for column in columns
    ]
    metadata = {"history_id": pos, "db": "shop", "tbl": "item", "pos": pos}
    return metadata | {"change_type": change_type, "column_defs": defs}


def make_event(pos: int, key: str | None, op: str, before=None, after=None) -> dict:
    return make_record(pos, make_envelope(op, before, after), record_key=key)


# Job name -> (input tables, output columns to compare, expected rows).
CASES = {
    "net_changes": (
        {
            "invoice_changes": [
                *[
                    make_invoice_change(1, 1, "c", None, "new"),
                    make_invoice_change(1, 2, "u", "new", "paid"),
                ]
                * 2,
                *[
                    make_invoice_change(2, 3, "c", None, "new"),
                    make_invoice_change(2, 4, "d", "new"),
                ],
                *[
                    make_invoice_change(3, 5, "u", "open", "paid"),
                    make_invoice_change(3, 6, "u", "paid", "open"),
                ],
                *[
                    make_invoice_change(4, 8, "d", "late"),
                    make_invoice_change(4, 7, "u", "open", "late"),
                ],
                *[
                    make_invoice_change(5, 9, "d", "open"),
                    make_invoice_change(5, 10, "c", None, "new"),
                    make_invoice_change(6, 11, "r"),
                ],
            ]
        },
        "invoice_id net_op first_pos last_pos changes status",
        [
            (1, "c", 1, 2, 2, "paid"),
            (4, "d", 7, 8, 2, "open"),
            (5, "u", 9, 10, 2, "new"),
        ],
    ),
    "undo_changes": (
        {
            "invoice_changes": [
                make_invoice_change(1, 1, "u", "new", "open"),
                make_invoice_change(1, 2, "u", "open", "paid", day=20),
                make_invoice_change(2, 3, "d", "void"),
                make_invoice_change(3, 3, "c", None, "void"),
                make_invoice_change(4, 4, "d"),
            ]
        },
        "step_no invoice_id undo_op restorable status",
        [
            (1, 4, "c", False, None),
            (2, 3, "d", True, None),
            (3, 2, "c", True, "void"),
            (4, 1, "u", True, "open"),
        ],
    ),
    "row_history": (
        {
            "invoices": [{"invoice_id": 1, "status": "open"}],
            "invoice_changes": [
                make_invoice_change(1, 1, "u", "open", "open"),
                make_invoice_change(1, 2, "u", "open", "paid"),
                make_invoice_change(1, 3, "d", "paid"),
                make_invoice_change(1, 4, "c", None, "paid"),
            ],
        },
        "version_no from_pos to_pos is_current status",
        [
            (1, None, 2, False, "open"),
            (2, 2, 3, False, "paid"),
            (3, 4, None, True, "paid"),
        ],
    ),
    "daily_closing_totals": (
        {
            "invoices": [{"invoice_id": 1, "status": "open", "amount": Decimal(5)}],
            "invoice_changes": [
                make_invoice_change(2, 1, "c", None, "open", amount=7),
                make_invoice_change(1, 2, "u", "open", "paid", day=2),
                # Late event: timestamped on the first day, but logged after the third day began.
                make_invoice_change(3, 3, "c", None, "open", amount=1),
            ],
        },
        "day status invoices amount",
        [
            (date(2025, 3, 3), "open", 2, 12),
            (date(2025, 3, 5), "open", 2, 8),
            (date(2025, 3, 5), "paid", 1, None),
        ],
    ),
    "restart_recovery": (
        {
            "service_restarts": [(1, timestamp_at(hours=5))],
            "cdc_config": [running("a", 1), form("b", id=2), running("c", 3)],
            "run_commands": [
                (1, 2, "start_ok", None, timestamp_at(hours=5)),
                (2, 3, "stop", None, timestamp_at(hours=1)),
                (3, 1, "stop", None, timestamp_at(hours=6)),
            ],
            "offset_commits": [
                (1, uid("a"), 2, None, timestamp_at(hours=2)),
                (2, uid("a"), 9, None, timestamp_at(hours=6)),
            ],
            "cdc_records": [
                make_record(
                    hour, None, connector=uid("a"), received_at=timestamp_at(hours=hour)
                )
                for hour in range(8)
            ],
        },
        "config_id resume_pos replayed",
        [(1, 2, 3), (2, None, 0)],
    ),
    "records_while_stopped": (
        {
            "cdc_config": [form("a", id=1)],
            "run_commands": [
                (1, 1, "start_ok", None, timestamp_at(hours=2)),
                (2, 1, "stop", None, timestamp_at(hours=4)),
            ],
            "cdc_records": [make_record(9, None)]
            + [
                make_record(
                    n, None, connector=uid("a"), received_at=timestamp_at(hours=n)
                )
                for n in range(1, 5)
            ],
        },
        "record_id reason",
        [(1, "NOT_RUNNING"), (4, "NOT_RUNNING"), (9, "NO_CONFIG")],
    ),
    "schema_column_changes": (
        {
            "schema_history": [
                statement(
                    1,
                    "CREATE",
                    ("a", "INT"),
                    ("b", "CHAR", 5),
                    ("c", "CHAR", 5),
                    ("d",),
                ),
                statement(
                    2,
                    "ALTER",
                    ("a", "BIGINT"),
                    ("b", "CHAR", 9),
                    ("c", "CHAR", 2),
                    ("e",),
                ),
            ]
        },
        "column_name change breaking",
        [
            ("a", "RETYPED", False),
            ("b", "RETYPED", False),
            ("c", "RETYPED", True),
            ("d", "DROPPED", True),
            ("e", "ADDED", False),
        ],
    ),
    "schema_drift": (
        {
            "schema_history": [
                statement(2, "CREATE", ("id", "INT", None, False), ("note",))
            ],
            "cdc_records": [
                make_event(1, "a", "c", None, {"id": 1}),
                make_event(2, "a", "c", None, {"id": None, "note": None}),
                make_event(3, "a", "u", None, {"id": 1, "Note": ""}),
                make_event(4, "a", "r", None, {"id": 1}),
                make_event(5, "a", "d", {"other": 1}),
            ],
        },
        "column_name problem records first_pos last_pos",
        [
            ("", "NO_SCHEMA", 1, 1, 1),
            ("Note", "UNDECLARED", 1, 3, 3),
            ("id", "NULL_IN_REQUIRED", 1, 2, 2),
            ("note", "MISSING", 2, 3, 4),
        ],
    ),
    "route_events": (
        {
            "cdc_config": [
                form("a", id=1, tbl="item, shop.stock_1, stock_2"),
                form("b", id=2, tbl="stock_.*, shop.stock_1"),
            ],
            "cdc_records": [
                make_record(record_id, make_envelope(table=table))
                for record_id, table in enumerate(
                    ["item", "stock_1", "stock_2", "Item", None]
                )
            ],
        },
        "record_id config_id",
        [(0, 1), (1, 1), (1, 2), (2, 2), (3, None), (4, None)],
    ),
    "dup_start": (
        {
            "cdc_config": [running("a", 1), form("a", id=2)],
            "run_commands": [
                (1, 2, "start_fail"),
                (2, 2, "stop"),
                (3, 1, "start_fail"),
                (4, 1, "start_ok"),
                (5, 2, "start_ok"),
                (6, 1, "start_ok"),
            ],
        },
        "seq config_id live_since_seq",
        [(1, 2, None), (5, 2, 4), (6, 1, 4)],
    ),
    "config_conflicts": (
        {
            "cdc_config": [
                form("a", id=1),
                form("a", id=2),
                form("A", id=3, tbl="a"),
                *[form(None, id=config_id) for config_id in (4, 5)],
            ]
        },
        "id kind first_id earlier",
        [(2, "location", 1, 1), (2, "name", 1, 1), (3, "location", 1, 2)],
    ),
    "missed_changes": (
        {
            "cdc_records": [
                make_event(1, "a", "c", None, {"n": 1, "code": "1"}),
                make_event(
                    2,
                    "a",
                    "u",
                    {"n": 1.0, "code": "1", "new": 0},
                    {"n": 2, "code": "1"},
                ),
                make_event(3, "a", "u", {"n": 2.5, "code": "1.0"}, {"n": 3}),
                make_event(4, "a", "c", None, {"n": 4}),
                make_event(5, "b", "d", {"n": 1}),
                make_event(6, "b", "u", {"n": 1}, {"n": 2}),
                make_event(7, None, "t"),
                make_event(8, "a", "u", {"n": 4}, {"n": 5}),
                make_event(9, "b", "c", None, {"n": 1}),
                make_event(10, "c", "d", {"n": 1}),
                make_event(9, "b", "c", None, {"n": 1}) | {"record_id": 11},
            ]
        },
        "pos problem fields",
        [
            (3, "MISSED_UPDATE", "code,n"),
            (4, "MISSED_DELETE", None),
            (6, "MISSED_CREATE", None),
            (8, "MISSED_CREATE", None),
            (10, "MISSED_CREATE", None),
        ],
    ),
    "breaking_change_impact": (
        {
            "schema_history": [
                statement(1, "CREATE", ("a", "INT")),
                statement(5, "ALTER"),
            ],
            "cdc_config": [
                form(
                    name,
                    id=n,
                    tbl="item",
                    running_status="STOP" if name == "off" else "RUNNING",
                )
                for n, name in enumerate(["at", "lags", "early", "new", "off"])
            ],
            "offset_commits": [(1, uid("at", "item"), 5), (2, uid("lags", "item"), 2)],
            "cdc_records": [
                make_record(6, None, connector=uid("lags", "item")),
                make_record(4, None, connector=uid("early", "item")),
            ],
        },
        "config_id columns reached_pos state",
        [
            (0, "a", 5, "REACHED"),
            (1, "a", 6, "REACHED"),
            (2, "a", 4, "PENDING"),
            (3, "a", None, "UNKNOWN"),
        ],
    ),
    "tombstone_audit": (
        {
            "cdc_records": [
                make_event(1, "a", "d"),
                make_record(2, None, record_key="a", pos=1),
                make_event(3, "b", "d"),
                make_record(4, None, record_key="b"),
                make_event(5, None, "d"),
            ]
        },
        "record_id problem",
        [(3, "NO_TOMBSTONE"), (4, "NO_DELETE")],
    ),
    "log_retention_horizon": (
        {
            "cdc_config": [
                running("a", 1),
                running("b", 2),
                form("c", id=3),
                running("d", 4, port="1"),
            ],
            "offset_commits": [
                (1, uid("a"), 9),
                (2, uid("b"), 20),
                (3, uid("b"), 7),
                (4, uid("c"), 1),
            ],
        },
        "port captures purge_through_pos held_by",
        [("1", 1, None, 4), ("3306", 2, 7, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_hand")

    def run_job(job):
        tables, columns, _ = CASES[job]
        for name in SCHEMAS:
            write_table(root / job, name, tables.get(name, []))
        return collect_rows(
            discover_jobs()[job](spark, str(root / job)), *columns.split()
        )

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(request, results, job):
    assert results[request.node.name].result() == CASES[job][2]
