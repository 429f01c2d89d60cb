"""Typed change data capture (CDC) feed for a single table, and operations to replay it.

A feed contains the row key, `pos` (the only reliable ordering), `op`, `source` and the `before` and
`after` images. Rows with the same key and position are duplicates of the same change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.model import CREATE, DELETE, EDIT_OPS, ROW_OPS, UPDATE
from rowtide.toolkit.keyed import latest_by
from rowtide.toolkit.timeline import Timeline, running_count


@dataclass(frozen=True)
class ChangeFeed:
    """Change rows and the name of their key column, which may be a struct for a composite key."""

    rows: DataFrame
    key: str

    @property
    def image_type(self) -> StructType:
        return self.rows.schema["after"].dataType

    @property
    def image_columns(self) -> list[str]:
        return self.image_type.fieldNames()

    def where(self, condition: Column) -> ChangeFeed:
        return ChangeFeed(self.rows.where(condition), self.key)

    def changes(self, ops: Sequence[str] = ROW_OPS) -> DataFrame:
        """Return the rows whose operation is in `ops`, including duplicates."""
        return self.rows.where(F.col("op").isin(*ops))

    def unpack(self, image: Column) -> list[Column]:
        """Flatten an image struct into columns, which are all null if the image is null."""
        return [image[name].alias(name) for name in self.image_columns]

    def split_at(self, timestamp_ms: int) -> tuple[ChangeFeed, ChangeFeed]:
        """Split the feed into the log before a timestamp and the log from that timestamp onward.

        Source timestamps are not monotonic, so the split point is the first change made at or after
        the timestamp. This guarantees that the first part is a contiguous prefix of the log.
        """
        split_pos = (
            self.changes()
            .where(F.col("source.ts_ms") >= timestamp_ms)
            .agg(F.min("pos"))
            .first()[0]
        )
        is_before_split = F.lit(True) if split_pos is None else F.col("pos") < split_pos
        return self.where(is_before_split), self.where(~is_before_split)

    def as_upserts(self, *extra_cols: Column, keep_deleted: bool = False) -> DataFrame:
        """Convert each change to an upsert row with `is_deleted`, `last_pos` and `extra_cols`.

        With `keep_deleted`, deleted rows keep their last values; otherwise `before` is never read.
        """
        image = row_image() if keep_deleted else F.when(~is_delete(), F.col("after"))
        metadata_cols = is_delete().alias("is_deleted"), F.col("pos").alias("last_pos")
        return self.changes().select(
            self.key, *self.unpack(image), *metadata_cols, *extra_cols
        )


def is_delete() -> Column:
    return F.col("op") == DELETE


def row_image() -> Column:
    """Return the image of the affected row: `before` for a delete, otherwise `after`."""
    return F.when(is_delete(), F.col("before")).otherwise(F.col("after"))


def snapshot_upserts(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the `as_upserts` schema. Any change supersedes its null `last_pos`."""
    return snapshot.withColumns(
        {"is_deleted": F.lit(False), "last_pos": F.lit(None).cast("bigint")}
    )


def newest(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest upsert for each key, regardless of input order or duplicates."""
    return latest_by(upserts, keys, "last_pos")


def drop_tombstones(upserts: DataFrame) -> DataFrame:
    return upserts.where(~F.col("is_deleted")).drop("is_deleted")


def replay(
    snapshot: DataFrame, feed: ChangeFeed, columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply all changes to the snapshot and add `last_pos`, optionally selecting only `columns`."""
    upserts = snapshot_upserts(snapshot).unionByName(feed.as_upserts())
    projected = upserts.select(
        feed.key, *(columns or feed.image_columns), "is_deleted", "last_pos"
    )
    return drop_tombstones(newest(projected, [feed.key]))


def replay_until(snapshot: DataFrame, feed: ChangeFeed, timestamp_ms: int) -> DataFrame:
    """Return the table state as of a timestamp."""
    return replay(snapshot, feed.split_at(timestamp_ms)[0])


def last_positions(feed: ChangeFeed) -> DataFrame:
    """Return `last_pos` and `is_deleted` for each key without reading the row images."""
    aggregations = F.max("pos").alias("last_pos"), F.max_by(is_delete(), "pos").alias(
        "is_deleted"
    )
    return feed.changes().groupBy(feed.key).agg(*aggregations)


def compact_changes(feed: ChangeFeed) -> DataFrame:
    """Compact each key's changes into at most one equivalent insert, update or delete."""
    edits = feed.changes(EDIT_OPS)
    first_and_last = edits.groupBy(feed.key).agg(
        F.min_by(F.struct("pos", "op", "before"), "pos").alias("first"),
        F.max_by(F.struct("pos", "op", "after"), "pos").alias("last"),
    )
    # Count separately so images are pre-aggregated and only positions are shuffled in full.
    counts = edits.groupBy(feed.key).agg(F.count_distinct("pos").alias("changes"))
    existed_before = F.col("first.op") != CREATE
    exists_after = F.col("last.op") != DELETE
    old_image = F.col("first.before")
    new_image = F.col("last.after")
    is_unchanged = old_image.isNotNull() & old_image.eqNullSafe(new_image)
    net_op = (
        F.when(existed_before & exists_after, F.when(~is_unchanged, UPDATE))
        .when(exists_after, CREATE)
        .when(existed_before, DELETE)
    )
    return (
        first_and_last.where(net_op.isNotNull())
        .join(counts, feed.key)
        .select(
            feed.key,
            net_op.alias("net_op"),
            F.col("first.pos").alias("first_pos"),
            F.col("last.pos").alias("last_pos"),
            "changes",
            *feed.unpack(F.when(exists_after, new_image).otherwise(old_image)),
        )
    )


def build_compensating_events(feed: ChangeFeed) -> DataFrame:
    """Build the events that roll back the feed's changes, numbered in the order to apply them."""
    is_create = F.col("op") == CREATE
    undo_events = feed.changes(EDIT_OPS).select(
        feed.key,
        "pos",
        F.when(is_create, DELETE)
        .when(is_delete(), CREATE)
        .otherwise(UPDATE)
        .alias("undo_op"),
        (is_create | F.col("before").isNotNull()).alias("restorable"),
        *feed.unpack(F.when(~is_create, F.col("before"))),
    )
    # The bitwise complement reverses the sort order of 64-bit integers without overflow.
    descending_keys = {
        "_pos_down": F.bitwise_not("pos"),
        "_key_down": F.bitwise_not(_tie_break(feed)),
    }
    with_sort_keys = undo_events.withColumns(descending_keys)
    timeline = Timeline.of(with_sort_keys, [], *descending_keys)
    numbered = timeline.scan(timeline.distinct(with_sort_keys), step_no=running_count())
    return numbered.select("step_no", *undo_events.columns)


def column_changes(feed: ChangeFeed) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""

    def diff_field(field: StructField) -> Column:
        old_value = F.col("before")[field.name]
        new_value = F.col("after")[field.name]
        change = F.struct(
            F.lit(field.name).alias("column_name"),
            _as_text(old_value, field.dataType).alias("old_value"),
            _as_text(new_value, field.dataType).alias("new_value"),
        )
        return F.when(~old_value.eqNullSafe(new_value), change)

    updates = feed.changes([UPDATE]).dropna(subset=["before", "after"])
    diffs = updates.select(
        feed.key, "pos", F.inline(F.array(*map(diff_field, feed.image_type)))
    )
    return diffs.where(F.col("column_name").isNotNull()).distinct()


def _tie_break(feed: ChangeFeed) -> Column:
    """Return a tie-breaker for changes at the same position: the key if integral, else its hash."""
    is_integral = isinstance(feed.rows.schema[feed.key].dataType, IntegralType)
    return F.col(feed.key) if is_integral else F.xxhash64(feed.key)


def _as_text(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    if not isinstance(data_type, (TimestampNTZType, TimestampType)):
        return text
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
