"""Tests for saving configurations and persisting their statuses."""

import pyarrow.parquet as pq
import pytest

from rowtide.model import FORM_FIELDS, LOCATION_FIELDS, SOURCE_TYPES
from rowtide.operators import run_control
from rowtide.plans import control
from rowtide.sinks.table import BatchId, Table
from rowtide.sources.files import read_table
from rowtide.streaming.monitors import StatusTransitions
from rowtide.toolkit import scratch
from tests.support import (
    assert_same_rows,
    form,
    make_df,
    collect_rows,
    run_sql,
    collect_values,
    write_table,
)


def save_configs_sequentially(data_dir) -> list[dict]:
    existing_configs = run_sql(data_dir, "FROM cdc_config")
    names = {config["name"] for config in existing_configs}
    locations = {
        tuple(config[field] for field in LOCATION_FIELDS) for config in existing_configs
    }
    verdicts = []
    for request in run_sql(data_dir, "FROM config_requests ORDER BY request_id"):
        location = tuple(request[field] for field in LOCATION_FIELDS)
        is_complete = all(max(request[field] or " ") > " " for field in FORM_FIELDS)
        if not is_complete or request["datasource_type"] not in SOURCE_TYPES:
            verdict = "INVALID"
        elif request["name"] in names:
            verdict = "NAME_TAKEN"
        elif location in locations:
            verdict = "LOCATION_TAKEN"
        else:
            verdict = "SAVED"
            names.add(request["name"])
            locations.add(location)
        verdicts.append(
            {
                "request_id": request["request_id"],
                "name": request["name"],
                "verdict": verdict,
            }
        )
    return verdicts


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_dir"), ("strained", "awkward_dir")]
)
def test_bulk_save_matches_sequential_save(request, session, tables, tmp_path):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(tables)
    expected = save_configs_sequentially(data_dir)
    assert_same_rows(control.config_save(spark, data_dir, str(tmp_path)), expected)

    num_saved = sum(row["verdict"] == "SAVED" for row in expected)
    ids = collect_values(Table(spark, f"{tmp_path}/configs").read(), "id")
    rejected_df = Table(spark, f"{tmp_path}/refused").read()
    assert (
        len(ids)
        == len(set(ids))
        == read_table(spark, data_dir, "cdc_config").count() + num_saved
    )
    assert (
        rejected_df.count() == len(expected) - num_saved
        and "password" not in rejected_df.columns
    )


def test_config_save_is_idempotent(spark, tmp_path):
    configs = [
        form("a", tbl="held"),
        form("a"),
        form("a", tbl="other"),
        form("b", tbl="other"),
    ]
    write_table(tmp_path, "cdc_config", [form("old", id=9, tbl="held")])
    write_table(
        tmp_path,
        "config_requests",
        [config | {"request_id": n} for n, config in enumerate(configs)],
    )
    for _ in range(2):
        verdicts_df = control.config_save(spark, str(tmp_path), f"{tmp_path}/out")
        assert collect_rows(verdicts_df, "request_id", "verdict") == list(
            enumerate(["LOCATION_TAKEN", "SAVED", "NAME_TAKEN", "SAVED"])
        )
    stored_df = Table(spark, f"{tmp_path}/out/configs").read()
    assert collect_rows(stored_df, "id", "name") == [(9, "old"), (10, "a"), (11, "b")]
    assert Table(spark, f"{tmp_path}/out/refused").read().count() == 2


def test_id_allocation_does_not_overflow_at_max_bigint(spark, tmp_path):
    existing_ids = [2**63 - 1, -5, 1, 2, 5]
    write_table(tmp_path, "cdc_config", [form(f"old{n}", id=n) for n in existing_ids])
    write_table(
        tmp_path, "config_requests", [form(f"new{n}", request_id=n) for n in range(3)]
    )
    control.config_save(spark, str(tmp_path), f"{tmp_path}/out")
    stored_df = Table(spark, f"{tmp_path}/out/configs").read()
    assert collect_values(stored_df, "id") == sorted([*existing_ids, 9, 10, 11])


@pytest.mark.parametrize(
    "job", [control.config_save, control.run_status, control.status_update]
)
def test_passwords_do_not_leak_to_shared_dir(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/shared")
    job(spark, awkward_dir, f"{tmp_path}/out")

    def scan_for_password(subdir: str) -> list[bool]:
        tables = map(pq.read_table, (tmp_path / subdir).rglob("*.parquet"))
        return [form("a")["password"] in repr(table.to_pylist()) for table in tables]

    assert set(scan_for_password("shared")) == {False} and any(
        scan_for_password("out/configs")
    )


def test_commands_are_validated_against_current_status(spark):
    expected = [
        (1, "stop", "INIT", "NOT_STARTED"),
        (1, "start_fail", "INIT", "OK"),
        (1, "start_ok", "ERROR", "OK"),
        (1, "start_fail", "RUNNING", "ALREADY_RUNNING"),
        (1, "STOP", "RUNNING", "INVALID"),
        (1, "stop", "RUNNING", "OK"),
        (1, "stop", "STOP", "NOT_STARTED"),
        (2, "stop", "RUNNING", "UNSUPPORTED"),
        (2, "start_ok", "RUNNING", "ALREADY_RUNNING"),
        (3, "start_ok", None, "NOT_FOUND"),
        (None, "stop", None, "INVALID"),
    ]
    configs = [
        form("a", id=1),
        form("b", id=2, datasource_type="DORIS", running_status="RUNNING"),
    ]
    commands = [
        (seq, config_id, cmd) for seq, (config_id, cmd, _, _) in enumerate(expected)
    ]
    log = run_control.CommandLog(
        make_df(spark, "run_commands", commands), make_df(spark, "cdc_config", configs)
    )
    assert [row[1:] for row in collect_rows(log.verdicts())] == expected


def test_persists_statuses_and_quarantines_unmatched_commands(
    spark, awkward_dir, tmp_path
):
    result_df = control.run_status(spark, awkward_dir, str(tmp_path))
    columns = "id", "running_status", "msg"
    assert collect_rows(
        Table(spark, f"{tmp_path}/configs").read(), *columns
    ) == collect_rows(result_df, *columns)
    unmatched_rows = run_sql(
        awkward_dir, "FROM run_commands ANTI JOIN cdc_config ON id = config_id"
    )
    assert_same_rows(Table(spark, f"{tmp_path}/unaddressed").read(), unmatched_rows)


def test_merge_reports_is_idempotent(spark, awkward_dir, tmp_path):
    merged_df = control.status_update(spark, awkward_dir, str(tmp_path))
    stored_df = Table(spark, f"{tmp_path}/configs").read()
    updates_df = read_table(spark, awkward_dir, "status_updates")
    assert collect_rows(
        run_control.merge_reports(stored_df, updates_df), *stored_df.columns
    ) == collect_rows(stored_df)
    rejected_df = Table(spark, f"{tmp_path}/unusable").read()
    assert (
        sum(collect_values(merged_df, "updates")) + rejected_df.count()
        == updates_df.distinct().count()
    )


def test_out_of_order_command_is_quarantined(spark, tmp_path):
    configs_df = make_df(spark, "cdc_config", [form("a", id=1), form("b", id=2)])
    monitor = StatusTransitions(spark, str(tmp_path), configs_df)
    batches = [
        [(5, 1, "start_ok")],
        [(3, 1, "stop"), (4, 2, "start_fail"), (6, 1, "stop")],
    ]
    for batch_id, commands in enumerate(batches):
        monitor.apply(
            make_df(spark, "run_commands", commands), BatchId("test", batch_id)
        )
    assert collect_values(monitor.quarantine.read(), "seq") == [3]
    assert collect_rows(
        monitor.transitions.read(), "seq", "from_status", "to_status"
    ) == [(4, "INIT", "ERROR"), (5, "INIT", "RUNNING"), (6, "RUNNING", "STOP")]
