"""Reconciliation of replicas and change logs against the source, and repair of discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import digest
from rowtide.functions.times import round_down
from rowtide.model import CREATE, DELETE, READ, UPDATE
from rowtide.operators.change_feed import ChangeFeed, is_delete, last_positions, replay
from rowtide.sinks.table import KeyedTable
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, previous


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Compute the changes between two snapshots of a table, comparing only their shared columns.

    Returns the key, `op`, the `before` and `after` images, and the names of the `changed` columns.
    """
    shared_columns = [
        name for name in old.columns if name != key and name in new.columns
    ]
    before, after = F.col("before"), F.col("after")
    joined = old.select(key, F.struct(*shared_columns).alias("before")).join(
        new.select(key, F.struct(*shared_columns).alias("after")), key, "full"
    )
    op = F.when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in shared_columns
        ],
    )
    return joined.where(~before.eqNullSafe(after)).select(
        key,
        op.alias("op"),
        F.when(op == UPDATE, changed_columns).alias("changed"),
        before,
        after,
    )


def compute_checksums(
    replica: DataFrame, source: DataFrame, key: str, range_size: int
) -> DataFrame:
    """Compute replica and source row counts and checksums per range of `range_size` keys.

    A checksum sums 120 bits of each row's SHA-256. Sums are order-independent and allow partial
    aggregation, so only one small row per range and task is shuffled.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        range_start = round_down(F.col(key), range_size).alias("range_start")
        return df.select(
            range_start,
            F.lit(side).alias("side"),
            digest(*source.columns).alias("digest"),
        )

    def build_checksum(side: str) -> Column:
        hash_chunks = [
            F.conv(F.substring("digest", start, 10), 16, 10).cast("decimal(18,0)")
            for start in (1, 11, 21)
        ]
        totals = [F.sum(F.when(F.col("side") == side, chunk)) for chunk in hash_chunks]
        return F.md5(F.concat_ws(":", *totals)).alias(f"{side}_checksum")

    sides = ("replica", "source")
    counts = [F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides]
    row_hashes = hash_rows(replica, "replica").unionByName(hash_rows(source, "source"))
    ranges = row_hashes.groupBy("range_start").agg(*counts, *map(build_checksum, sides))
    return ranges.withColumn(
        "in_sync", F.col("replica_checksum") == F.col("source_checksum")
    )


def repair_replica(
    replica: KeyedTable, snapshot: DataFrame, feed: ChangeFeed, read_at_ms: int
) -> DataFrame:
    """Reconcile a stored replica with a fresh source snapshot and return the repairs.

    Changes made after the snapshot take precedence, so the feed need not be paused. Only rows that
    differ are upserted; removed rows are soft-deleted with `is_deleted`.
    """
    expected = replay(snapshot, feed.split_at(read_at_ms)[1]).select(snapshot.columns)
    repairs = materialize(
        diff_snapshots(replica.read().where(~F.col("is_deleted")), expected, feed.key)
    )
    if not repairs.isEmpty():
        replica.upsert(
            repairs.select(feed.key, "after.*", is_delete().alias("is_deleted"))
        )
    action = (
        F.when(F.col("op") == CREATE, "insert")
        .when(is_delete(), "delete")
        .otherwise("update")
    )
    return repairs.select(feed.key, action.alias("action"), "after.*")


def find_chain_breaks(snapshot: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Find changes inconsistent with the row's previous state, which indicates a missing event."""
    snapshot_events = snapshot.select(
        feed.key, F.lit(READ).alias("op"), F.struct(*feed.image_columns).alias("after")
    )
    log = feed.changes().select(feed.key, "pos", "op", "before", "after")
    log = log.unionByName(snapshot_events, allowMissingColumns=True)
    state_after_change = F.struct(
        "pos", F.when(~is_delete(), F.struct(*feed.unpack(F.col("after")))).alias("row")
    )
    timeline = Timeline.of(log, [feed.key], "pos")
    prior_row = F.col("prior.row")
    problem = (
        F.when(F.col("op") == READ, None)
        .when(
            F.col("op") == CREATE, F.when(prior_row.isNotNull(), "CREATE_ON_EXISTING")
        )
        .when(prior_row.isNull(), "NO_PRIOR_ROW")
        .when(F.col("before").isNull(), "NO_BEFORE")
        .when(F.col("before") != prior_row, "BEFORE_MISMATCH")
    )
    return (
        timeline.scan(timeline.distinct(log), prior=previous(state_after_change))
        .select(
            feed.key,
            "pos",
            "op",
            problem.alias("problem"),
            F.col("prior.pos").alias("previous_pos"),
        )
        .where(F.col("problem").isNotNull())
    )


def find_orphans(children: DataFrame, parents: ChangeFeed) -> DataFrame:
    """Find child rows that reference a parent that was DELETED (at `deleted_pos`) or NEVER_SEEN."""
    parent_states = last_positions(parents).toDF(
        parents.key, "deleted_pos", "parent_deleted"
    )
    referencing_rows = materialize(children.where(F.col(parents.key).isNotNull()))
    is_parent_deleted = F.col("parent_deleted")
    return (
        skew_join(referencing_rows, parent_states, [parents.key], "left")
        .where(~is_parent_deleted.eqNullSafe(False))
        .withColumn(
            "problem", F.when(is_parent_deleted, "DELETED").otherwise("NEVER_SEEN")
        )
        .select(*children.columns, "problem", "deleted_pos")
    )
