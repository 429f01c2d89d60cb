"""Historical views of a change feed: row versions (SCD Type 2), as-of joins and key lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import DELETE
from rowtide.operators.change_feed import (
    ChangeFeed,
    is_delete,
    row_image,
    snapshot_upserts,
)
from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.chains import follow_chains
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.timeline import Timeline, following, previous, running_count


def mark_versions(
    upserts: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Flag upserts that start a new version (`opens`) and add their `version_no` and `to_pos`.

    A version is valid until the row is deleted or a tracked column changes. Duplicates are dropped.
    """
    timeline = Timeline.of(upserts, [key], "last_pos")
    state = F.struct(F.when(~F.col("is_deleted"), F.struct(*tracked_cols)).alias("row"))
    with_prior = timeline.scan(timeline.distinct(upserts), before=previous(state))
    has_changed = ~state["row"].eqNullSafe(F.col("before.row"))
    is_new_version = F.col("differs") & ~F.col("is_deleted")
    versioned = timeline.scan(
        with_prior.withColumn("differs", has_changed).drop("before"),
        version_no=running_count(is_new_version),
        to_pos=following(F.when(F.col("differs"), F.col("last_pos"))),
    )
    return versioned.select(
        *upserts.columns, is_new_version.alias("opens"), "version_no", "to_pos"
    )


def build_row_versions(snapshot: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return every version of every row with the range of log positions in which it was valid."""
    upserts = snapshot_upserts(snapshot).unionByName(feed.as_upserts())
    versions = mark_versions(upserts, feed.key, feed.image_columns).where("opens")
    return versions.select(
        feed.key,
        "version_no",
        F.col("last_pos").alias("from_pos"),
        "to_pos",
        F.col("to_pos").isNull().alias("is_current"),
        *feed.image_columns,
    )


def join_parent_as_of(
    feed: ChangeFeed, parents: ChangeFeed, columns: Sequence[str], prefix: str
) -> DataFrame:
    """Enrich each change with `columns` from its parent row, as of the change's log position.

    The images of `feed` hold a foreign key to `parents`. `<prefix>_pos` is the position of the
    matched parent change, and `<prefix>_state` is LIVE, DELETED or UNKNOWN.
    """
    changes = feed.changes().select(
        feed.key, "pos", "op", row_image()[parents.key].alias(parents.key)
    )
    parent_values = [
        F.when(~is_delete(), F.col("after")[name]).alias(name) for name in columns
    ]
    parent_versions = parents.changes().select(
        parents.key, "pos", is_delete().alias("deleted"), *parent_values
    )
    joined = join_nearest(
        changes, parent_versions, [parents.key], feed.key, distinct=True
    )
    state = F.when(F.col("match").isNull(), "UNKNOWN").when(
        F.col("match.deleted"), "DELETED"
    )
    return joined.select(
        *changes.columns,
        F.col("match.pos").alias(f"{prefix}_pos"),
        state.otherwise("LIVE").alias(f"{prefix}_state"),
        *[f"match.{name}" for name in columns],
    )


def resolve_key_changes(feed: ChangeFeed) -> DataFrame:
    """Resolve each primary key change to the row's final key and whether the row was deleted.

    A key change is a delete with the new key in `moved_to`. Keys can be reused, so each key change
    is linked to the next delete of its new key in the log.
    """
    deletes = materialize(
        feed.changes([DELETE]).select(feed.key, "pos", "moved_to").distinct()
    )
    delete_lookup = deletes.toDF("moved_to", "pos", "onward")
    key_changes = deletes.where(F.col("moved_to").isNotNull())
    next_key_change = F.struct(
        F.col("moved_to").alias(feed.key), F.col("match.pos").alias("pos")
    )
    links = join_nearest(
        key_changes, delete_lookup, ["moved_to"], feed.key, forward=True
    ).select(
        F.struct(feed.key, "pos").alias("node"),
        F.when(F.col("match.onward").isNotNull(), next_key_change).alias("next"),
        F.col("moved_to").alias("final_id"),
        F.col("match").isNotNull().alias("deleted"),
    )
    hops = (F.col("steps") + 1).alias("hops")
    return follow_chains(links).select("node.*", "final_id", hops, "deleted")
