"""Jobs that build current, historical and incrementally updated tables from change feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import (
    change_feed,
    daily,
    history,
    mirrors,
    privacy,
    transactions,
)
from rowtide.operators.change_feed import ChangeFeed
from rowtide.plans.common import (
    read_account_feed,
    read_invoice_feed,
    read_invoice_log,
    resolve_output_folder,
    read_records_for_parsing,
)
from rowtide.sinks.table import Table
from rowtide.sources.files import read_table, stream_table
from rowtide.streaming.delivery import TransactionAssembler
from rowtide.streaming.views import DimensionHistory, JoinedView, LiveTotals, Replica
from rowtide.toolkit.parallel import run_concurrently

# 2025-03-17 00:00 in Asia/Shanghai.
RESTORE_POINT_MS = 1_742_140_800_000
OPEN_STATUSES = ("ISSUED", "OVERDUE")


def current_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the current invoice table by replaying its full change feed.

    Uses each invoice's highest-position change, so arrival order and duplicates do not affect the
    result. `last_pos` is null for rows that never changed. Writes `invoices`.
    """
    current_invoices = change_feed.replay(*read_invoice_log(spark, data_dir))
    return Table(spark, f"{resolve_output_folder(spark, out)}/invoices").replace(
        current_invoices
    )


def state_as_of(
    spark: SparkSession, data_dir: str, instant_ms: int = RESTORE_POINT_MS
) -> DataFrame:
    """Return the invoice table as of a point in time.

    Source timestamps are not monotonic, so replay stops before the first change made at or after
    `instant_ms`. This ensures that the result is a state that actually existed in the source.
    """
    return change_feed.replay_until(*read_invoice_log(spark, data_dir), instant_ms)


def undo_changes(
    spark: SparkSession, data_dir: str, instant_ms: int = RESTORE_POINT_MS
) -> DataFrame:
    """Build the compensating events that roll the invoices back to a point in time.

    Applying them in `step_no` order reverts a bad deployment without a full restore. A step is not
    `restorable` if the row's previous image is missing from the log.
    """
    _, changes_to_undo = read_invoice_feed(spark, data_dir).split_at(instant_ms)
    return change_feed.build_compensating_events(changes_to_undo)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the invoice feed to at most one insert, update or delete per invoice.

    This lets a loader write each row once. Invoices that were created and then deleted, or that
    have no net change, are excluded.
    """
    return change_feed.compact_changes(read_invoice_feed(spark, data_dir))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each invoice update, with their old and new values.

    This shows when a value changed without comparing full row images. Values are returned as
    strings, and no-op updates produce no rows.
    """
    return change_feed.column_changes(read_invoice_feed(spark, data_dir))


def row_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the invoices, versioned by log position.

    A version is valid from `from_pos` (null for the snapshot) up to `to_pos` (null while current).
    No-op changes do not create a version. Writes `history`.
    """
    versions = history.build_row_versions(*read_invoice_log(spark, data_dir))
    return Table(spark, f"{resolve_output_folder(spark, out)}/history").replace(
        versions
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice change to its account as of the same log position.

    Joining current accounts would assign later tiers and limits to past invoices. The
    `account_state` is LIVE, DELETED, or UNKNOWN if the account had not yet appeared in the log.
    """
    invoices = read_invoice_feed(spark, data_dir)
    accounts = read_account_feed(spark, data_dir)
    return history.join_parent_as_of(
        invoices, accounts, ["tier", "credit_limit"], prefix="account"
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed invoice key to its final value so that old references can be remapped.

    Returns one row per key change, with the `final_id`, the number of `hops` to it, and whether the
    invoice was `deleted` under that key.
    """
    return history.resolve_key_changes(read_invoice_feed(spark, data_dir))


def daily_merge(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge invoice changes into a target table in daily batches and return per-batch metrics.

    Each batch covers one business day, and changes without a timestamp are merged last. A change is
    stale if an earlier batch contained a newer one. Writes `table`. A rerun resumes after the
    completed batches, and `through` sets the last day to merge.
    """
    merge_job = daily.DailyMerge(spark, resolve_output_folder(spark, out), "invoice_id")
    merge_job.run(*read_invoice_log(spark, data_dir), through)
    return merge_job.report()


def daily_closing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice counts and amounts by status and currency at the end of each business day.

    The totals are derived from the log and match what a nightly snapshot would have shown. Days end
    at midnight in the source time zone.
    """
    totals = daily.closing_totals(
        *read_invoice_log(spark, data_dir), ["status", "currency"], "amount"
    )
    return totals.withColumnRenamed("rows", "invoices").withColumn(
        "amount", F.col("amount").cast("decimal(38,2)")
    )


def parallel_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's transactions into groups that share no rows, for parallel replay.

    Log order only needs to be preserved within a group. Each group is identified by its smallest
    transaction id, and large groups show where parallelism is limited.
    """
    return transactions.group_independent_transactions(
        [read_invoice_feed(spark, data_dir), read_account_feed(spark, data_dir)]
    )


def mirror_all_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the current rows of every captured table, applying deletes and truncates.

    Rows are stored as JSON, so new tables need no setup. Writes `mirror` (readable per table), and
    changes without a row key to `keyless`.
    """
    out = resolve_output_folder(spark, out)
    mirror = mirrors.build_mirror(read_records_for_parsing(spark, data_dir))
    mirror_table = Table(spark, f"{out}/mirror", group_by=["db", "tbl"])
    run_concurrently(
        lambda: mirror_table.replace(mirror.rows),
        lambda: Table(spark, f"{out}/keyless").replace(mirror.keyless_changes),
    )
    return mirror_table.read()


def merge_shards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge shards into their logical tables, keeping the latest change on key collisions.

    Shards are named like `stock_07`. A `shards` value above one means that the key exists in
    several shards. Writes `merged` (readable per logical table), and discarded rows to `collisions`.
    """
    out = resolve_output_folder(spark, out)
    merge_result = mirrors.merge_shards(read_records_for_parsing(spark, data_dir))
    merged_table = Table(spark, f"{out}/merged", group_by=["db", "logical_tbl"])
    run_concurrently(
        lambda: merged_table.replace(merge_result.rows),
        lambda: Table(spark, f"{out}/collisions").replace(
            merge_result.collision_losers
        ),
    )
    return merged_table.read()


def mask_change_feed(
    spark: SparkSession, data_dir: str, out: str | None = None, salt: str = "demo:"
) -> DataFrame:
    """Publish the account feed for analysts, with PII masked and emails tokenized for joins.

    Drops the holder, replaces the email with a salted hash and masks all but two phone digits. Keep
    `salt` secret, or tokens can be guessed. Writes `account_changes` with both row images masked.
    """
    masked_df = privacy.mask_accounts(read_account_feed(spark, data_dir), salt)
    published_df = Table(
        spark, f"{resolve_output_folder(spark, out)}/account_changes"
    ).replace(masked_df)
    output_columns = [
        change_feed.row_image()[field].alias(field)
        for field in ("email_token", "phone_masked", "tier")
    ]
    return published_df.select("account_no", "pos", "op", *output_columns)


def erase_deleted_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write both change logs with closed accounts' PII removed, and return an erasure report.

    Deleting an account at the source leaves its PII in the retained logs. The `account_changes` and
    `invoice_changes` outputs keep every row but redact those accounts' holder, email, phone and
    invoice notes, and are verified after writing. Outputs from earlier runs may still contain this
    data; their folders are listed in `to_purge`.
    """
    out = resolve_output_folder(spark, out)
    output_tables = Table(spark, f"{out}/account_changes"), Table(
        spark, f"{out}/invoice_changes"
    )
    erasure_report = privacy.erase_closed_accounts(
        read_account_feed(spark, data_dir),
        read_invoice_feed(spark, data_dir).rows,
        *output_tables,
    )
    Table(spark, f"{out}/to_purge").replace(
        privacy.list_superseded_copies(*output_tables)
    )
    return erasure_report


def replica_upsert_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the invoice change stream into a replica table, using soft deletes.

    A late change never overwrites a newer one or restores a deleted row. Each batch is committed to
    `replica` atomically.
    """
    out = resolve_output_folder(spark, out)
    replica = Replica(spark, out, "invoice_id")
    replica.load_snapshot(read_table(spark, data_dir, "invoices"))
    replica.catch_up(
        stream_table(spark, data_dir, "invoice_changes"), f"{out}/progress"
    )
    return replica.table.read()


def dimension_history_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of account tiers and credit limits from the change stream.

    Changes to other columns do not create a version. A late change may split or merge versions in
    `history`, so the result always matches in-order processing.
    """
    out = resolve_output_folder(spark, out)
    dimension = DimensionHistory(spark, out, "account_no", ["tier", "credit_limit"])
    dimension.catch_up(
        stream_table(spark, data_dir, "account_changes"), f"{out}/progress"
    )
    return dimension.versions()


def live_totals_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain open invoice totals per account and currency from the change stream.

    Open means ISSUED or OVERDUE. An invoice that is paid, deleted or reassigned is retracted from
    its group in `summary`, and empty groups are removed.
    """
    out = resolve_output_folder(spark, out)
    group_columns = ["account_no", "currency"]
    live_totals = LiveTotals(
        spark,
        out,
        "invoice_id",
        group_columns,
        "amount",
        F.col("status").isin(*OPEN_STATUSES),
    )
    live_totals.load_snapshot(read_table(spark, data_dir, "invoices"))
    live_totals.catch_up(
        stream_table(spark, data_dir, "invoice_changes"), f"{out}/progress"
    )
    return live_totals.totals().select(
        *group_columns,
        F.col("rows").alias("open_invoices"),
        F.col("total").cast("decimal(38,2)").alias("open_amount"),
        F.col("highest").alias("max_amount"),
    )


def joined_view_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a denormalized view of invoices and their accounts from both change streams.

    Readers of `view` need no join. An account change propagates to all its invoices. If the account
    is deleted, its invoices are retained without account details.
    """
    out = resolve_output_folder(spark, out)
    invoices, accounts = (
        stream_table(spark, data_dir, name)
        for name in ("invoice_changes", "account_changes")
    )
    joined_view = JoinedView(
        spark, out, "invoice_id", ["status", "amount"], "account_no", ["holder", "tier"]
    )
    joined_view.load_snapshot(read_table(spark, data_dir, "invoices"), accounts)
    joined_view.catch_up(joined_view.interleave(invoices, accounts), f"{out}/progress")
    return joined_view.view().withColumnRenamed("has_parent", "has_account")


def transactions_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reassemble source transactions from the invoice and account change streams.

    Each row of `transactions` holds a transaction's log position range, change counts per table and
    net amount change, and is updated as late changes arrive. Changes with no transaction id are
    written to `without_transaction`.
    """
    out = resolve_output_folder(spark, out)
    invoices = ChangeFeed(
        stream_table(spark, data_dir, "invoice_changes"), "invoice_id"
    )
    accounts = ChangeFeed(
        stream_table(spark, data_dir, "account_changes"), "account_no"
    )
    assembler = TransactionAssembler(spark, out, ["invoice", "account"])
    transaction_changes = assembler.members(invoices, "invoice", "amount").unionByName(
        assembler.members(accounts, "account")
    )
    assembler.catch_up(transaction_changes, f"{out}/progress")
    return assembler.totals.read()
