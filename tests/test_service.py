"""Tests for starting, stopping and recovering captures."""

from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.operators.snapshots import TableLoad
from rowtide.service import (
    AlreadyRunningError,
    CaptureService,
    ConfigNotFoundError,
    TooManyCapturesError,
    UnsupportedSourceError,
    make_feed_handler,
    make_table_load_handler,
)
from rowtide.sinks.table import Table
from rowtide.sources.files import stream_table
from rowtide.streaming.capture import TypedLog
from rowtide.streaming.job import append_to_parquet
from rowtide.streaming.lifecycle import CaptureManager, CaptureStatus, NotStartedError
from tests.support import (
    make_envelope,
    form,
    make_df,
    make_record,
    collect_rows,
    collect_values,
    write_table,
)

TRIGGER_INTERVAL = "100 milliseconds"


def statuses(service: CaptureService) -> dict:
    return dict(collect_rows(service.list_configs(), "id", "running_status"))


def test_captures_stop_and_resume_independently(spark, tmp_path):
    def ingest_change(pos):
        change = {"invoice_id": 1, "pos": pos, "op": "u", "source": {}}
        write_table(tmp_path, "invoice_changes", [change, change | {"source": None}])
        manager.catch_up()

    def start_query(folder):
        return TypedLog(spark, folder).start(
            stream_table(spark, str(tmp_path), "invoice_changes"), TRIGGER_INTERVAL
        )

    def read_logged_positions(name):
        return collect_values(TypedLog(spark, manager.folder(name)).read(), "pos")

    with CaptureManager(spark, f"{tmp_path}/out") as manager:
        ingest_change(1)
        assert [manager.start(name, start_query) for name in ("a/*", "a/?", "a/*")] == [
            True,
            True,
            False,
        ]
        manager.catch_up()
        manager.stop("a/*")
        with pytest.raises(NotStartedError):
            manager.stop("a/*")
        ingest_change(2)
        assert (read_logged_positions("a/*"), read_logged_positions("a/?")) == (
            [1],
            [1, 2],
        )
        assert manager.statuses() == {
            "a/*": CaptureStatus("STOP"),
            "a/?": CaptureStatus("RUNNING"),
        }
        manager.start("a/*", start_query)
        manager.catch_up()
    assert read_logged_positions("a/*") == [1, 2]
    assert set(manager.statuses().values()) == {CaptureStatus("STOP")}


def test_capture_resumes_from_saved_config_after_service_restart(spark, tmp_path):
    def write_records(record_id):
        matching_record = make_record(
            record_id, make_envelope(), connector="mysql_cdc_connector_item.shop.item"
        )
        write_table(
            tmp_path,
            "cdc_records",
            [matching_record, make_record(-record_id, make_envelope())],
        )

    handlers = {
        "MYSQL": make_feed_handler(f"{tmp_path}/cdc_records.parquet", TRIGGER_INTERVAL)
    }
    config_requests = [
        form("item", request_id=1),
        form("idle", request_id=2),
        form("item", request_id=3),
    ]
    write_records(1)
    with CaptureService(spark, f"{tmp_path}/out", handlers) as service:
        saved_df = service.save(make_df(spark, "config_requests", config_requests))
        assert collect_rows(saved_df, "request_id", "config_id") == [
            (1, 1),
            (2, 2),
            (3, None),
        ]
        assert service.start(1).status == "RUNNING"
        with pytest.raises(AlreadyRunningError):
            service.start(1)
        service.captures.catch_up()

    write_records(2)
    with CaptureService(spark, f"{tmp_path}/out", handlers) as service:
        assert service.recover() == {1: CaptureStatus("RUNNING")}
        service.captures.catch_up()
        service.stop(1)
        assert statuses(service) == {1: "STOP", 2: "INIT"}
        assert collect_values(service.log(1).entries.read(), "record_id") == [1, 2]
        assert (
            set(collect_values(service.list_configs(), "password"))
            == {service.form(1).password}
            == {"***"}
        )


def test_rejected_calls_leave_state_unchanged(spark, tmp_path):
    configs_df = make_df(
        spark, "cdc_config", [form("a", id=1, datasource_type="DORIS")]
    )
    service = CaptureService(spark, str(tmp_path), {}, configs_df)
    error_cases = [
        (service.start, 9, ConfigNotFoundError),
        (service.stop, 9, ConfigNotFoundError),
        (service.start, 1, UnsupportedSourceError),
        (service.stop, 1, NotStartedError),
    ]
    for method, config_id, expected_error in error_cases:
        with pytest.raises(expected_error):
            method(config_id)
    with pytest.raises(ValueError):
        service.update_status(1, "running")
    assert statuses(service) == {1: "INIT"} and service.form(9) is None


def test_capture_with_stale_running_status_can_be_stopped(spark, tmp_path):
    configs_df = make_df(
        spark, "cdc_config", [form("a", id=1, running_status="RUNNING")]
    )
    service = CaptureService(
        spark, str(tmp_path), {"MYSQL": make_feed_handler(str(tmp_path))}, configs_df
    )
    service.stop(1)
    assert statuses(service) == {1: "STOP"} and service.recover() == {}


def test_startup_and_runtime_failures_set_error_status(spark, tmp_path):
    def start_failing_query(stored_config, config_id, folder):
        if config_id == 1:
            raise OSError("no route to host")
        failing_stream = stream_table(spark, str(tmp_path), "cdc_records").where(
            F.raise_error("log purged").cast("boolean")
        )
        queries.append(
            append_to_parquet(
                failing_stream, f"{folder}/log", f"{folder}/progress", TRIGGER_INTERVAL
            )
        )
        return queries[0]

    queries = []
    write_table(tmp_path, "cdc_records", [make_record(1, None)])
    configs_df = make_df(spark, "cdc_config", [form("a", id=1), form("b", id=2)])
    with CaptureService(
        spark, f"{tmp_path}/out", {"MYSQL": start_failing_query}, configs_df
    ) as service:
        assert service.start(1) == service.start(2) == CaptureStatus("RUNNING")
        assert service.await_load(1) == CaptureStatus("ERROR", "no route to host")
        status_updates_df = (
            Table(spark, f"{tmp_path}/out/status_updates").read().where("config_id = 1")
        )
        assert collect_values(status_updates_df, "msg") == [None, "no route to host"]
        service.await_load(2)
        with pytest.raises(StreamingQueryException):
            queries[0].awaitTermination(60)
        assert statuses(service) == {1: "ERROR", 2: "ERROR"}
        assert (
            "log purged" in dict(collect_rows(service.list_configs(), "id", "msg"))[2]
        )


def test_stop_cancels_in_progress_load_and_restart_completes_it(spark, tmp_path):
    def read_chunks(name):
        yield spark.range(3)
        load_started[name].set()
        if name == "b":
            allow_completion.wait(120)
        # This chunk takes hours to scan unless allow_completion is already set.
        yield spark.range(3, 5 if allow_completion.is_set() else 10**15, 1, 1).where(
            "id < 5"
        )

    allow_completion = Event()
    load_started = {"a": Event(), "b": Event()}
    configs_df = make_df(
        spark, "cdc_config", [form(name, id=n) for n, name in enumerate("abc", 1)]
    )
    handlers = {"MYSQL": make_table_load_handler(read_chunks, 0)}
    with CaptureService(
        spark, str(tmp_path), handlers, configs_df, max_captures=2
    ) as service:
        loads = [TableLoad(spark, service.folder(config_id)) for config_id in (1, 2)]
        assert service.start(1) == service.start(2) == CaptureStatus("RUNNING")
        with pytest.raises(TooManyCapturesError):
            service.start(3)
        assert all(event.wait(120) for event in load_started.values())
        service.stop(1)
        assert service.await_load(1) == CaptureStatus("STOP")
        assert statuses(service) == {1: "STOP", 2: "RUNNING", 3: "INIT"}
        assert not any(load.is_complete() for load in loads)

        allow_completion.set()
        service.start(1)
        assert (
            service.await_load(1) == service.await_load(2) == CaptureStatus("RUNNING")
        )
        assert all(
            load.is_complete() and load.envelopes.read().count() == 5 for load in loads
        )


def test_background_load_output_is_compressed(spark, tmp_path):
    configs_df = make_df(spark, "cdc_config", [form("a", id=1)])
    handlers = {
        "MYSQL": make_table_load_handler(
            lambda _: [spark.range(5000), spark.range(5000)], 0
        )
    }
    with CaptureService(spark, str(tmp_path), handlers, configs_df) as service:
        service.start(1)
        assert service.await_load(1) == CaptureStatus("RUNNING")
        lines = collect_values(
            TableLoad(spark, service.folder(1)).envelopes.read(), "value"
        )
    compressed_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("envelopes/**/part-*")
    )
    assert len(lines) == 10_000 and 0 < compressed_bytes < sum(map(len, lines)) / 5
