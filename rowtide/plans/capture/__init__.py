"""Capture jobs: source table snapshots and the CDC streams that follow them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import SNAPSHOT_POS
from rowtide.operators import envelopes, offsets, snapshots
from rowtide.operators.wire_feed import WireFeed
from rowtide.plans.common import (
    read_account_feed,
    read_command_log,
    read_invoice_log,
    resolve_output_folder,
    read_raw_records,
    read_raw_stream,
)
from rowtide.sinks.table import Table
from rowtide.sources.files import read_table, stream_table
from rowtide.sources.live import LiveSource, build_capture_plan
from rowtide.streaming.capture import ChangeLog, RunningCaptures, TableCapture
from rowtide.streaming.commanded import CommandDrivenCaptures
from rowtide.streaming.job import drain_to_parquet
from rowtide.streaming.live import LiveCapture
from rowtide.toolkit.parallel import repartition_small_scan
from rowtide.toolkit.scratch import materialize

# 2025-03-03 00:00 UTC.
SNAPSHOT_TIME_MS = 1_740_960_000_000
SHOP_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def capture_change_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the raw feed into a change log with one labelled entry per handled record.

    The log records every delivery, so redelivered changes are not deduplicated. Writes log entries
    to `entries`, malformed records to `dead_letters`, and skipped record counts to `skips`.
    """
    out = resolve_output_folder(spark, out)
    change_log = ChangeLog(spark, out)
    change_log.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return change_log.entries.read()


def capture_running_configs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route events from the raw stream to each running configuration for their table.

    A single query serves all configurations. Database and table names must match exactly, and
    configurations that share a table each get a copy. Writes `events` (readable per `config_id`),
    `unrouted`, `dead_letters`, and `running`, which also lists configurations of unsupported types.
    """
    out = resolve_output_folder(spark, out)
    captures = RunningCaptures(spark, out)
    configs = read_command_log(spark, data_dir).applied()
    captures.start_all(
        configs, read_raw_stream(spark, data_dir), f"{out}/progress"
    ).awaitTermination()
    return captures.events.read().select("config_id", "record_id", "uid", "op", "ts_ms")


def commanded_capture_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all captures from the start/stop command stream and return each event's delivery state.

    Unlike `capture_running_configs`, this needs no restart when a capture is started or stopped,
    and honours include lists. An event is delivered LIVE, is CAUGHT_UP at the next start, or is
    still WAITING. Read one capture's events with `CommandDrivenCaptures.delivered`.
    """
    out = resolve_output_folder(spark, out)
    captures = CommandDrivenCaptures(
        spark, out, read_table(spark, data_dir, "cdc_config")
    )
    commands = stream_table(spark, data_dir, "run_commands", whole_backlog=True)
    captures.catch_up(
        captures.interleave(commands, read_raw_stream(spark, data_dir)),
        f"{out}/progress",
    )
    return captures.ledger().select(
        "config_id", "record_id", "state", "delivered_at", "start_seq"
    )


def snapshot_then_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Capture the initial invoice snapshot and all subsequent changes in a single log.

    A consumer can rebuild the table from `log` alone. The snapshot is loaded on the first run only,
    changes are deduplicated, and `event_no` numbers each invoice's events in source order.
    """
    out = resolve_output_folder(spark, out)
    capture = TableCapture(spark, out, "invoice_id")
    capture.load_snapshot(read_table(spark, data_dir, "invoices"))
    capture.catch_up(
        stream_table(spark, data_dir, "invoice_changes"), f"{out}/progress"
    )
    return capture.events()


def resume_from_offset(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deliver the records after each connector's committed offset.

    Resumes from a previous deployment. The latest commit applies, even if it rewound the offset.
    With no commit, or after a reset or an incomplete snapshot, the connector's mode is FULL and all
    its records are delivered. Appends to `due`.
    """
    out = resolve_output_folder(spark, out)
    resume_points = materialize(
        offsets.get_resume_points(read_table(spark, data_dir, "offset_commits"))
    )
    pending_records = offsets.get_pending_records(
        read_raw_stream(spark, data_dir),
        resume_points,
        like=read_raw_records(spark, data_dir),
    )
    delivered_records = drain_to_parquet(
        pending_records, f"{out}/due", f"{out}/progress"
    )
    return delivered_records.select(
        "record_id", "connector", "pos", "mode", "resume_pos"
    )


def schema_change_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract DDL statements from the raw stream into a schema history table.

    Row handlers reject these records, but consumers need them to track schema evolution. The DDL is
    written to `statements` verbatim, without being parsed.
    """
    out = resolve_output_folder(spark, out)
    statements = envelopes.schema_changes(read_raw_stream(spark, data_dir))
    return drain_to_parquet(statements, f"{out}/statements", f"{out}/progress")


def live_source_capture(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    config_id: int | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Capture one configuration's tables from the database and broker, and return the change log.

    Without a `config_id` this is a dry run that opens no connections. It lists each configuration's
    source database and topics, or the reason it cannot be captured.
    """
    configs = read_table(spark, data_dir, "cdc_config")
    if config_id is None:
        return build_capture_plan(configs)
    if brokers is None:
        raise ValueError("a live capture needs the address of the brokers")
    out = resolve_output_folder(spark, out)
    capture = LiveCapture(spark, out, LiveSource.configured(configs, config_id))
    capture.start(brokers, f"{out}/progress").awaitTermination()
    return capture.log.entries.read()


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    ts_ms: int = SNAPSHOT_TIME_MS,
) -> DataFrame:
    """Export the invoices as newline-delimited snapshot envelopes and deserialize them again.

    This format lets consumers use the same code for snapshots and changes. Writes `envelopes`. The
    round trip preserves every source row, including microsecond precision.
    """
    invoices = read_table(spark, data_dir, "invoices")
    envelope_table = Table(
        spark, f"{resolve_output_folder(spark, out)}/envelopes", file_format="text"
    )
    serialized_df = envelope_table.replace(
        snapshots.to_envelopes(invoices, "billing", "invoices", ts_ms)
    )
    return snapshots.from_envelopes(serialized_df, invoices.schema).select(
        "after.invoice_id",
        "op",
        "source.db",
        F.col("source.table").alias("tbl"),
        "source.ts_ms",
        F.col("before").isNotNull().alias("has_before"),
        *[f"after.{column}" for column in invoices.drop("invoice_id").columns],
    )


def snapshot_database(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    db: str = "shop",
    tables: Sequence[str] = SHOP_TABLES,
    ts_ms: int = SNAPSHOT_TIME_MS,
) -> DataFrame:
    """Export several tables into one snapshot feed and return a per-column profile.

    Each table is written to `<db>/<table>`, and a rerun skips completed tables. Envelope and null
    counts are computed from the output files, so they can be reconciled with the source.
    """
    snapshot = snapshots.DatabaseSnapshot(
        spark, resolve_output_folder(spark, out), db, tables
    )
    snapshot.take(
        lambda table_name: repartition_small_scan(
            read_table(spark, data_dir, table_name)
        ),
        ts_ms,
    )
    return snapshot.profile()


def wire_format_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    ts_ms: int = SNAPSHOT_TIME_MS,
) -> DataFrame:
    """Publish the billing tables as a raw CDC feed and return its decoded fields.

    Both snapshot and change records use the connectors' wire format, so any raw feed job can
    consume them. Writes `records` and `schema_history`; a rerun appends only new records. The
    result has one row per record and field, with a null `change_pos` for snapshot records.
    """
    invoices, invoice_changes = read_invoice_log(spark, data_dir)
    changes_by_table = {
        "invoices": invoice_changes,
        "accounts": read_account_feed(spark, data_dir),
    }
    feed = WireFeed(spark, resolve_output_folder(spark, out), "billing")
    feed.publish({"invoices": invoices}, changes_by_table, ts_ms)
    return envelopes.explode_field_changes(
        repartition_small_scan(feed.records.read()), "record_key", "pos"
    ).select(
        "tbl",
        F.map_values(F.from_json("record_key", "map<string,string>"))[0].alias(
            "row_key"
        ),
        F.nullif("pos", F.lit(SNAPSHOT_POS)).alias("change_pos"),
        "field",
        "op",
        "ts_ms",
        "before_value",
        "after_value",
    )


def snapshot_split_points(
    spark: SparkSession, data_dir: str, chunks: int = 16
) -> DataFrame:
    """Split the invoices into key ranges with near-equal row counts for parallel reads.

    Equal-width ranges would produce skewed partitions when keys have gaps. Both bounds are
    inclusive and `row_count` is exact.
    """
    return snapshots.split_ranges(
        read_table(spark, data_dir, "invoices"), "invoice_id", chunks
    )
