"""Audits that reconcile the replica with the source and detect lost or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import CREATE
from rowtide.operators import availability, gaps, offsets, reconcile
from rowtide.operators.change_feed import (
    ChangeFeed,
    is_delete,
    replay,
    replay_until,
    row_image,
)
from rowtide.plans.common import (
    read_account_feed,
    read_command_log,
    read_invoice_log,
    resolve_output_folder,
    read_raw_records,
    read_records_for_parsing,
)
from rowtide.sinks.table import KeyedTable
from rowtide.sources.files import read_table, read_tables

# Time of the second invoice snapshot: 2025-03-24 00:00 UTC.
RESCAN_TIME_MS = 1_742_774_400_000


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes between two invoice snapshots, for use when no change log is available.

    Applying the changes to the first snapshot yields the second. Deletes contain the old row, and
    updates list the modified columns in `changed`.
    """
    changes = reconcile.diff_snapshots(
        *read_tables(spark, data_dir, "invoices", "invoice_rescan"), "invoice_id"
    )
    return changes.select(
        "invoice_id",
        "op",
        "changed",
        *ChangeFeed(changes, "invoice_id").unpack(row_image()),
    )


def reconcile_with_source(
    spark: SparkSession, data_dir: str, read_at_ms: int = RESCAN_TIME_MS
) -> DataFrame:
    """Find invoices that differ between the replayed change log and a new source snapshot.

    The log is replayed up to the snapshot time, so any difference is a change that never reached
    the log. Each row is reported as MISSING, EXTRA or DIFFERENT in the replica.
    """
    replica = replay_until(*read_invoice_log(spark, data_dir), read_at_ms)
    problem = (
        F.when(F.col("op") == CREATE, "MISSING")
        .when(is_delete(), "EXTRA")
        .otherwise("DIFFERENT")
    )
    source = read_table(spark, data_dir, "invoice_rescan")
    return reconcile.diff_snapshots(replica, source, "invoice_id").select(
        "invoice_id",
        problem.alias("problem"),
        F.col("changed").alias("differing"),
        F.col("before.amount").alias("replica_amount"),
        F.col("after.amount").alias("source_amount"),
    )


def range_checksums(
    spark: SparkSession,
    data_dir: str,
    read_at_ms: int = RESCAN_TIME_MS,
    width: int = 100,
) -> DataFrame:
    """Checksum the replica and source per key range, so only mismatched ranges need rereading.

    Checksums ignore row order but detect any other difference, including null versus empty string.
    """
    replica = replay_until(*read_invoice_log(spark, data_dir), read_at_ms)
    return reconcile.compute_checksums(
        replica, read_table(spark, data_dir, "invoice_rescan"), "invoice_id", width
    )


def resnapshot_repair(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    read_at_ms: int = RESCAN_TIME_MS,
) -> DataFrame:
    """Repair a stored invoice replica from a new source snapshot and return the repairs.

    The snapshot overrides earlier changes but not later ones, so capture does not need to pause.
    Only mismatched rows are written to `replica`, and a rerun finds nothing to repair.
    """
    snapshot, feed = read_invoice_log(spark, data_dir)
    replica = KeyedTable(
        spark, f"{resolve_output_folder(spark, out)}/replica", [feed.key]
    )
    replica.seed(
        replay(snapshot, feed).select(
            *snapshot.columns, F.lit(False).alias("is_deleted")
        )
    )
    return reconcile.repair_replica(
        replica, read_table(spark, data_dir, "invoice_rescan"), feed, read_at_ms
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice changes that are inconsistent with the previous one, indicating a lost event.

    The problem is CREATE_ON_EXISTING, NO_PRIOR_ROW or NO_BEFORE (an update or delete with no prior
    row or no before image), or BEFORE_MISMATCH. The gap is between `previous_pos` and `pos`.
    """
    return reconcile.find_chain_breaks(*read_invoice_log(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current invoices whose account was deleted or never received.

    Replicas do not enforce foreign keys, so these rows would silently drop out of joins.
    """
    invoices = replay(
        *read_invoice_log(spark, data_dir), columns=["account_no", "amount"]
    ).drop("last_pos")
    return reconcile.find_orphans(invoices, read_account_feed(spark, data_dir))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order records and classify them as replays or late arrivals.

    A REPLAY duplicates an earlier record and can be dropped. A LATE record would corrupt a consumer
    that applies changes in arrival order. `high_pos` is the connector's high-water mark on arrival.
    """
    return offsets.find_out_of_order(read_raw_records(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rewinds and resets of stored offsets, and count the records that may be redelivered.

    Use this to trace a burst of duplicates to its cause. `exposed` counts the records already
    received at that point whose positions fall in the rewound range.
    """
    return offsets.find_rewinds(
        *read_tables(spark, data_dir, "offset_commits", "cdc_records")
    )


def restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captures to restart after each outage, with resume positions and replay counts.

    Statuses and offsets are taken as of the time the service stopped. A null `resume_pos` means
    restarting from the beginning, and `replayed` counts the records redelivered to consumers.
    """
    restarts, commits, records = read_tables(
        spark, data_dir, "service_restarts", "offset_commits", "cdc_records"
    )
    return offsets.build_recovery_plan(
        restarts, read_command_log(spark, data_dir), commits, records
    )


def records_while_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records from captures that should not have been running or have no configuration.

    These indicate a process that kept running after a stop command or was started manually. The
    reason is NOT_RUNNING or NO_CONFIG.
    """
    return availability.find_unexpected_records(
        read_raw_records(spark, data_dir), read_command_log(spark, data_dir)
    )


def tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes without a tombstone and tombstones without a delete; both leave stale rows.

    With NO_TOMBSTONE, a compacted topic retains the key indefinitely. With NO_DELETE, the delete
    event was lost or rejected, so mirrors retain the row.
    """
    return gaps.find_unpaired_deletes(read_raw_records(spark, data_dir))


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in any captured table that indicate an earlier change was lost or corrupted.

    Each change is compared with the row's previous event and the table's last truncate, so neither
    a schema nor a snapshot is needed. Tables with findings are candidates for a new snapshot.
    """
    return gaps.missed_changes(read_records_for_parsing(spark, data_dir))


def log_retention_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each source's log can be purged and which running capture sets that limit.

    Purging beyond `purge_through_pos` would force that capture to take a new snapshot. The position
    is null while any capture lacks a usable offset.
    """
    configs = read_command_log(spark, data_dir).applied()
    return offsets.compute_retention_horizons(
        configs, read_table(spark, data_dir, "offset_commits")
    )
