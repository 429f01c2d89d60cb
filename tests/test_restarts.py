"""Tests that streaming results are independent of batch boundaries and crash points."""

from pathlib import Path

import pytest

from rowtide.cli import discover_jobs
from rowtide.plans import statements
from rowtide.toolkit.folder import Folder
from tests import awkward
from tests.support import assert_same_rows, run_ahead, run_sql, write_table

STREAMING_JOBS = [
    "capture_change_log",
    "capture_running_configs",
    "commanded_capture_stream",
    "wire_format_feed",
    "snapshot_then_changes",
    "resume_from_offset",
    "schema_change_feed",
    "dedupe_stream",
    "outbox_relay_stream",
    "status_transitions_stream",
    "daily_merge",
    "replica_upsert_stream",
    "dimension_history_stream",
    "live_totals_stream",
    "joined_view_stream",
    "transactions_stream",
    "evolving_typed_mirror",
    "windowed_op_counts",
    "mass_delete_alerts",
    "silence_alerts_stream",
]
STREAMED_TABLES = ["cdc_records", "invoice_changes", "account_changes"]
NUM_BATCHES = 3
CRASH_MESSAGE = "crash staged by the test"


def build_input_batches(job):
    """Split the job's streamed tables across batches and put all other tables in the first batch.

    Change events arrive out of order; raw CDC records and run commands arrive in order.
    """
    tables = awkward.tables()
    tables["cdc_records"].sort(key=lambda row: row["received_at"])
    streamed_tables = {
        "status_transitions_stream": ["run_commands"],
        "commanded_capture_stream": ["run_commands", "cdc_records"],
    }.get(job, STREAMED_TABLES)
    batches = [{} for _ in range(NUM_BATCHES)]
    for name, rows in tables.items():
        num_splits = NUM_BATCHES if name in streamed_tables else 1
        for i in range(num_splits):
            batches[i][name] = rows[
                len(rows) * i // num_splits : len(rows) * (i + 1) // num_splits
            ]
    return batches


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, strained, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    crash_paths = set()
    original_publish = Folder.publish

    def publish_and_crash(folder, name, text):
        original_publish(folder, name, text)
        if folder.path in crash_paths:
            crash_paths.remove(folder.path)
            raise OSError(CRASH_MESSAGE)

    def run_with_restarts(session, job, data_dir, output_dir):
        while True:
            try:
                return discover_jobs()[job](session, data_dir, output_dir)
            except Exception as exc:
                if CRASH_MESSAGE not in str(exc):
                    raise

    def check_recovery(job):
        data_dir = f"{root}/{job}/in"
        output_dir = f"{root}/{job}/out"
        for batch_number, batch in enumerate(build_input_batches(job)):
            for name, rows in batch.items():
                write_table(data_dir, name, rows)
            # In the second batch, inject one crash after the write to each output table.
            if batch_number == 1:
                crash_paths.update(
                    str(table_dir) for table_dir in Path(output_dir).iterdir()
                )
            result_df = run_with_restarts(
                strained if batch_number == 2 else spark, job, data_dir, output_dir
            )
        if job in statements.names():
            expected = run_sql(data_dir, statements.statement(job))
        else:
            expected = [
                row.asDict() for row in discover_jobs()[job](spark, data_dir).collect()
            ]
        assert expected
        assert_same_rows(result_df, expected)
        assert_same_rows(discover_jobs()[job](spark, data_dir, output_dir), expected)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_crash)
        with run_ahead(request, check_recovery) as futures:
            yield futures


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_output_is_exactly_once_across_restarts(request, interrupted_runs, job):
    interrupted_runs[request.node.name].result()
