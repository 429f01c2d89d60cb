"""Materialized views over typed change streams with late, duplicate and out-of-order events.

Every row stores the log position of its last change, and deleted rows are kept as tombstones, so
the result is independent of arrival order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.change_feed import (
    ChangeFeed,
    drop_tombstones,
    newest,
    snapshot_upserts,
)
from rowtide.operators.history import mark_versions
from rowtide.sinks.table import BatchId, KeyedTable
from rowtide.streaming.job import SNAPSHOT_BATCH, StreamJob
from rowtide.toolkit.keyed import join_on, sum_by
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import cached
from rowtide.toolkit.skew import skew_join


class Replica(StreamJob):
    """A source table replica with soft deletes: rows keep their last values and set `is_deleted`."""

    def __init__(self, spark: SparkSession, output_dir: str, key: str):
        self.key = key
        self.table = KeyedTable(spark, f"{output_dir}/replica", [key], newest)

    def load_snapshot(self, snapshot: DataFrame) -> None:
        self.table.upsert(snapshot_upserts(snapshot), SNAPSHOT_BATCH)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        upserts = ChangeFeed(rows, self.key).as_upserts(keep_deleted=True)
        self.table.upsert(newest(upserts, [self.key]), batch)


class LiveTotals(StreamJob):
    """Count, sum and maximum of `amount` per group, over the current rows matching `counted`.

    Previous values come from the stored row, never from the change's `before` image, which may be
    wrong. A maximum cannot be retracted, so each group also tracks a row count per amount.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        key: str,
        groups: Sequence[str],
        amount: str,
        counted: Column,
    ):
        self._key = key
        self._groups = list(groups)
        self._amount = amount
        self._counted = counted
        self._rows = KeyedTable(
            spark, f"{output_dir}/rows", [key], newest, group_by=[key]
        )
        self._amounts = KeyedTable(
            spark,
            f"{output_dir}/amounts",
            [*groups, amount],
            _merge_count_deltas,
            group_by=groups,
        )
        self._summary = KeyedTable(spark, f"{output_dir}/summary", groups)

    def totals(self) -> DataFrame:
        return self._summary.read().where(F.col("rows").isNotNull())

    def load_snapshot(self, snapshot: DataFrame) -> None:
        self._absorb(snapshot_upserts(snapshot), SNAPSHOT_BATCH)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self._absorb(ChangeFeed(rows, self._key).as_upserts(), batch)

    def _absorb(self, upserts: DataFrame, batch: BatchId) -> None:
        if self._rows.has(batch):
            return
        entry = F.when(
            self._counted & ~F.col("is_deleted"), F.struct(*self._amounts.keys)
        )
        latest = newest(
            upserts.select(self._key, "last_pos", entry.alias("entry")), [self._key]
        )
        with (
            cached(latest),
            cached(_filter_newer_upserts(latest, self._rows)) as applied,
        ):
            signed = F.explode(F.create_map(F.lit(1), "entry", F.lit(-1), "old.entry"))
            deltas = (
                applied.select(signed.alias("rows", "entry"))
                .dropna()
                .select("entry.*", "rows")
            )
            self._amounts.upsert(_merge_count_deltas(deltas, self._amounts.keys), batch)
            self._summary.upsert(
                self._summarize(deltas.select(*self._groups).distinct()), batch
            )
            self._rows.upsert(applied.drop("old"), batch)

    def _summarize(self, affected_groups: DataFrame) -> DataFrame:
        """Recompute the affected groups' totals; empty groups get nulls, which `totals` drops."""
        aggregates = self._amounts.lookup(affected_groups).groupBy(*self._groups)
        aggregates = aggregates.agg(
            F.sum("rows").alias("rows"),
            F.sum(F.col(self._amount) * F.col("rows")).alias("total"),
            F.max(self._amount).alias("highest"),
        )
        return join_on(affected_groups, aggregates, self._groups, "left")


class JoinedView(StreamJob):
    """A table's current rows, each joined to the current `details` of its parent row.

    A parent can have many children, so they are rewritten only when their joined values change.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        key: str,
        columns: Sequence[str],
        parent_key: str,
        details: Sequence[str],
    ):
        self._key = key
        self._parent_key = parent_key
        self._details = list(details)
        self._child_columns = [key, parent_key, *columns, "is_deleted", "last_pos"]
        join_keys = [parent_key]
        self._parents = KeyedTable(
            spark, f"{output_dir}/parents", join_keys, newest, group_by=join_keys
        )
        # Reverse index from each parent to every child that has ever referenced it.
        self._links = KeyedTable(
            spark, f"{output_dir}/links", [*join_keys, key], group_by=join_keys
        )
        self._view = KeyedTable(spark, f"{output_dir}/view", [key], group_by=[key])

    def view(self) -> DataFrame:
        return drop_tombstones(self._view.read()).drop("last_pos")

    def interleave(
        self, child_changes: DataFrame, parent_changes: DataFrame
    ) -> DataFrame:
        """Union both streams so that they share a checkpoint and the view has a single writer."""
        children = ChangeFeed(child_changes, self._key).as_upserts()
        children = children.select(F.struct(*self._child_columns).alias("child"))
        parents = self._parent_upserts(parent_changes).select(
            F.struct("*").alias("parent")
        )
        return children.unionByName(parents, allowMissingColumns=True)

    def load_snapshot(self, snapshot: DataFrame, parent_changes: DataFrame) -> None:
        """Seed the view. No parents are known yet, so `parent_changes` only supplies the schema."""
        schema = self._parent_upserts(parent_changes).schema
        null_details = [
            F.lit(None).cast(schema[name].dataType).alias(name)
            for name in self._details
        ]
        has_parent = F.lit(False).alias("has_parent")
        rows = snapshot_upserts(snapshot).select(
            *self._child_columns, has_parent, *null_details
        )
        self._store(rows, SNAPSHOT_BATCH)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        if not self._view.has(SNAPSHOT_BATCH):
            raise RuntimeError("the snapshot must be loaded before any change")
        children, parents = (
            rows.dropna(subset=side).select(f"{side}.*") for side in rows.columns
        )
        with (
            cached(newest(children, [self._key])) as children,
            cached(newest(parents, [self._parent_key])) as parents,
            cached(self._altered(parents)) as changed_parents,
            cached(self._touched(children, changed_parents)) as affected_keys,
        ):
            stored = self._view.lookup(affected_keys).select(*self._child_columns)
            with cached(newest(children.unionByName(stored), [self._key])) as current:
                self._store(
                    self._with_details(current, parents), batch, linked=children
                )
            self._parents.upsert(parents, batch)

    def _store(
        self, rows: DataFrame, batch: BatchId, linked: DataFrame | None = None
    ) -> None:
        links = (rows if linked is None else linked).select(self._links.keys).dropna()
        run_concurrently(
            lambda: self._links.upsert(links, batch),
            lambda: self._view.upsert(rows, batch),
        )

    def _parent_upserts(self, changes: DataFrame) -> DataFrame:
        upserts = ChangeFeed(changes, self._parent_key).as_upserts()
        return upserts.select(
            self._parent_key, *self._details, "is_deleted", "last_pos"
        )

    def _altered(self, parents: DataFrame) -> DataFrame:
        """Return the keys of parents that were inserted, deleted or had their details updated."""
        new, old = (
            F.when(
                ~F.col(f"{prefix}is_deleted"),
                F.struct(*[prefix + name for name in self._details]),
            )
            for prefix in ("", "old.")
        )
        return (
            _filter_newer_upserts(parents, self._parents)
            .where(~new.eqNullSafe(old))
            .select(self._parent_key)
        )

    def _touched(self, children: DataFrame, changed_parents: DataFrame) -> DataFrame:
        """Return the keys of child rows that changed or whose parent changed."""
        dependents = skew_join(
            self._links.candidates(changed_parents),
            changed_parents,
            [self._parent_key],
            "semi",
        )
        return children.select(self._key).union(dependents.select(self._key)).distinct()

    def _with_details(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        join_keys = [self._parent_key]
        if self._parents.exists():
            stored = self._parents.lookup(children.select(join_keys).distinct())
            parents = newest(parents.unionByName(stored), join_keys)
        details = drop_tombstones(parents).select(
            *join_keys, F.struct(*self._details).alias("parent")
        )
        return skew_join(children, details, join_keys, "left").select(
            *self._child_columns,
            F.col("parent").isNotNull().alias("has_parent"),
            "parent.*",
        )


class DimensionHistory(StreamJob):
    """An SCD Type 2 dimension over the `tracked` columns that supports late-arriving changes.

    Every change is stored with a flag for whether it opens a version, since a late change can flip
    that flag. A batch recomputes a key only from the version in effect at its earliest new change.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, key: str, tracked: Sequence[str]
    ):
        self._key, self._tracked = key, list(tracked)
        self._changes = KeyedTable(
            spark, f"{output_dir}/history", [key, "last_pos"], group_by=[key]
        )

    def versions(self) -> DataFrame:
        version_starts = self._changes.read().where("opens")
        return version_starts.select(
            self._key, F.col("last_pos").alias("from_pos"), "to_pos", *self._tracked
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        upserts = ChangeFeed(rows, self._key).as_upserts()
        changes = upserts.select(self._key, *self._tracked, "is_deleted", "last_pos")
        if self._changes.exists():
            changes = changes.unionByName(
                self._open_to_revision(changes).select(changes.columns)
            )
        with cached(changes):
            marked = mark_versions(changes, self._key, self._tracked)
            self._changes.upsert(marked.drop("version_no"), batch)

    def _open_to_revision(self, incoming: DataFrame) -> DataFrame:
        """Return each key's version as of its earliest incoming change, plus all later changes."""
        earliest = incoming.groupBy(self._key).agg(F.min("last_pos").alias("earliest"))
        stored = skew_join(self._changes.candidates(incoming), earliest, [self._key])
        ended_before = (F.col("to_pos") < F.col("earliest")).eqNullSafe(True)
        is_affected = (F.col("last_pos") >= F.col("earliest")) | (
            F.col("opens") & ~ended_before
        )
        return self._changes.merged(stored).where(is_affected)


def _filter_newer_upserts(upserts: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the upserts that are new or supersede a stored row, with that row attached as `old`."""
    stored = (
        table.lookup(upserts.select(table.keys))
        if table.exists()
        else upserts.where(F.lit(False))
    )
    old = stored.select(*table.keys, F.struct("*").alias("old"))
    is_newer = F.col("old").isNull() | (F.struct("last_pos") > F.struct("old.last_pos"))
    return upserts.join(old, table.keys, "left").where(is_newer)


def _merge_count_deltas(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sum_by(moves, keys).where(F.col("rows") != 0)
