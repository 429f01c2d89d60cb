"""Current-state mirror of all captured tables, with rows stored as JSON so no schema is needed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import is_shard, logical_table
from rowtide.model import DELETE, ROW_OPS, TRUNCATE
from rowtide.operators.envelopes import PAYLOAD_COLUMNS, events, with_image_json
from rowtide.toolkit.keyed import latest_by
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import materialize_for_size_stats, skew_join


class MirrorResult(NamedTuple):
    rows: DataFrame
    keyless_changes: DataFrame


class MergedShards(NamedTuple):
    rows: DataFrame
    collision_losers: DataFrame


def build_mirror(
    records: DataFrame, table_filter: Column | None = None
) -> MirrorResult:
    """Return the current rows after deletes and truncates, optionally limited by `table_filter`.

    Changes without a key cannot be applied to a row and are returned separately with their payload.
    """
    changes = events(records, having=["db", "tbl"]).where(
        F.col("op").isin(*ROW_OPS, TRUNCATE)
    )
    if table_filter is not None:
        changes = changes.where(table_filter)
    is_truncate = F.col("op") == TRUNCATE
    key = F.col("record_key")
    is_keyless = key.isNull() & ~is_truncate
    # Handle all three cases with one parse and one shuffle: keep the latest change per key and the
    # latest truncate per table, and put each keyless change in its own group.
    tagged_changes = changes.select(
        "db",
        "tbl",
        F.when(~is_truncate, key).alias("record_key"),
        "record_id",
        "pos",
        "op",
        F.when(is_keyless, F.col("record_id")).alias("keyless_id"),
        *PAYLOAD_COLUMNS,
    )
    deduplicated = latest_by(
        tagged_changes, ["db", "tbl", "record_key", "keyless_id"], "pos", "record_id"
    )
    with_row_json = with_image_json(deduplicated, ["after"]).withColumnRenamed(
        "after_json", "row_json"
    )
    latest = materialize(
        with_row_json.withColumn("value", F.when(is_keyless, F.col("value")))
    )
    rows = filter_live_rows(
        latest.where(~is_keyless).drop("keyless_id", "value"), ["db", "tbl"]
    )
    return MirrorResult(
        rows,
        latest.where(is_keyless).select("db", "tbl", "record_id", "pos", "op", "value"),
    )


def filter_live_rows(
    latest: DataFrame, table_key: Sequence[str], raw_changes: DataFrame | None = None
) -> DataFrame:
    """Return the rows that have not been deleted or truncated.

    `latest` holds the latest change per row and the latest truncate per table. If it is expensive
    to compute, pass its input from before deduplication as `raw_changes`.
    """
    raw_changes = latest if raw_changes is None else raw_changes
    truncates = raw_changes.where(F.col("op") == TRUNCATE).groupBy(*table_key)
    truncate_positions = materialize_for_size_stats(
        truncates.agg(F.max("pos").alias("truncated_at"))
    )
    upserts = latest.where(~F.col("op").isin(DELETE, TRUNCATE))
    return (
        skew_join(upserts, truncate_positions, table_key, "left", like=raw_changes)
        .where(F.col("truncated_at").isNull() | (F.col("truncated_at") <= F.col("pos")))
        .drop("truncated_at")
    )


def merge_shards(records: DataFrame) -> MergedShards:
    """Merge the shards of each logical table, keeping the latest change when keys collide."""
    rows = build_mirror(records, is_shard(F.col("tbl"))).rows.select(
        "db",
        logical_table(F.col("tbl")).alias("logical_tbl"),
        "record_key",
        F.col("tbl").alias("shard"),
        "record_id",
        "pos",
        "row_json",
    )
    keys = ["db", "logical_tbl", "record_key"]
    row = F.struct("shard", "record_id", "pos", "row_json")
    sort_key = F.struct("pos", "record_id")
    merged = materialize(
        rows.groupBy(*keys)
        .agg(F.max_by(row, sort_key).alias("row"), F.count("*").alias("shards"))
        .select(
            *keys, "row.shard", "shards", "row.record_id", "row.pos", "row.row_json"
        )
    )
    collisions = merged.where(F.col("shards") > 1).select(
        *keys, F.col("shard").alias("lost_to")
    )
    superseded_rows = skew_join(rows, collisions, keys).where(
        F.col("shard") != F.col("lost_to")
    )
    return MergedShards(merged, superseded_rows)
