"""Daily loads and closing totals, computed from a change feed by business day.

All days are processed in a single pass. Changes are first reduced to one per key and day, so the
size of every window partition and array in this module is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal, count_at_most
from rowtide.functions.times import source_day
from rowtide.operators.change_feed import ChangeFeed, drop_tombstones, snapshot_upserts
from rowtide.sinks.table import KeyedTable, Table
from rowtide.toolkit.keyed import latest_by, sum_by
from rowtide.toolkit.scratch import cached

# Loads are numbered by days since the Unix epoch. These sentinels sort the initial snapshot before
# all loads, and changes without a timestamp after them.
_STORED, _UNDATED = -(2**31), 2**31 - 1
_OUTCOMES = ("inserted", "updated", "deleted", "absent", "stale")


class DailyMerge:
    """Incrementally merges a change feed into a table, with one load per business day.

    Deleted rows are retained as tombstones, and each row tracks its per-load history in `steps`. A
    run reads and writes only the affected rows and adjusts the report by the changes to their
    steps, so the result always matches a full reload. The table, its list of completed loads and
    the report are updated in a single commit.
    """

    def __init__(self, spark: SparkSession, output_dir: str, key: str):
        self._output_dir, self._key = output_dir, key
        self._table = KeyedTable(spark, f"{output_dir}/table", [key], group_by=[key])

    def run(
        self, snapshot: DataFrame, feed: ChangeFeed, through: date | None = None
    ) -> None:
        """Merge pending loads up to `through`, or by default all of them, including the undated one.

        A completed load is reprocessed only if its set of changes differs from the one merged.
        """
        table_exists = self._table.exists()
        completed = self._table.notes().get("finished", {})
        max_load = _UNDATED if through is None else (through - date(1970, 1, 1)).days
        digests = _load_digests(feed.where(_load_number() <= max_load))
        pending_loads = [
            int(load)
            for load, digest in digests.items()
            if completed.get(load) != digest
        ]
        if table_exists and not pending_loads:
            return

        pending_feed = feed.where(
            F.array_contains(array_literal(pending_loads, "int"), _load_number())
        )
        upserts = pending_feed.as_upserts(_load_number().alias("load"))
        incoming = _with_load_step(latest_by(upserts, [self._key, "load"], "last_pos"))
        if table_exists:
            stored = self._table.lookup(upserts.select(self._key).distinct())
            baseline = stored.withColumn("old_steps", F.col("steps"))
        else:
            baseline = _with_load_step(
                snapshot_upserts(snapshot).withColumn("load", F.lit(_STORED))
            )

        with cached(
            _merge_rows_by_key(incoming.unionByName(baseline), self._key)
        ) as merged:
            counts, report_name = _outcome_deltas(merged), uuid4().hex
            if table_exists:
                counts = sum_by(counts.union(self._counts()), ["load"])
            self._report_table(report_name).replace(counts)
            commit_metadata = {"finished": completed | digests, "report": report_name}
            self._table.upsert(merged.drop("old_steps"), **commit_metadata)

    def table(self) -> DataFrame:
        return drop_tombstones(self._table.read()).drop("steps")

    def report(self) -> DataFrame:
        """Return each completed load's outcome counts and the table's row count after it."""
        # There is only one row per day, so an unpartitioned window is safe.
        rows_after = F.sum(F.col("inserted") - F.col("deleted")).over(
            Window.orderBy("load")
        )
        loads = (
            self._counts()
            .withColumn("rows_after", rows_after)
            .where(F.col("load") != _STORED)
        )
        day = F.date_from_unix_date(F.nullif("load", F.lit(_UNDATED)))
        return loads.select(day.alias("day"), *_OUTCOMES, "rows_after")

    def _counts(self) -> DataFrame:
        return self._report_table(self._table.notes()["report"]).read()

    def _report_table(self, name: str) -> Table:
        return Table(self._table.spark, f"{self._output_dir}/reports/{name}")


def closing_totals(
    snapshot: DataFrame, feed: ChangeFeed, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return each group's end-of-day row count and `amount_col` total for every day with changes.

    To avoid rebuilding the table for each day, a row version is added on the first day it is
    current at close, and subtracted on the day it is superseded.
    """
    days, end_positions = _day_boundaries(feed)
    upserts = snapshot_upserts(snapshot).unionByName(feed.as_upserts())
    start_index = count_at_most(end_positions, F.col("last_pos")).alias("since")
    dated_upserts = upserts.select(
        feed.key, *group_cols, amount_col, "is_deleted", "last_pos", start_index
    )
    end_index = F.lead("since", default=len(days)).over(
        Window.partitionBy(feed.key).orderBy("since")
    )
    versions = latest_by(dated_upserts, [feed.key, "since"], "last_pos").withColumn(
        "until", end_index
    )

    interval_totals = _totals_by_interval(
        drop_tombstones(versions), group_cols, amount_col
    ).where(F.col("rows") > 0)
    interval_days = F.slice(
        array_literal(days, "int"), F.col("since") + 1, F.col("until") - F.col("since")
    )
    return interval_totals.withColumn("day", F.explode(interval_days)).select(
        F.date_from_unix_date("day").alias("day"),
        *group_cols,
        "rows",
        F.when(F.col("valued") > 0, F.col("total")).alias(amount_col),
    )


def _day_boundaries(feed: ChangeFeed) -> tuple[list[int], list[int]]:
    """Return the days with changes, and the end position of each day except the last.

    A day ends at the log position of the first change from any later day.
    """
    dated_changes = feed.changes().where(_load_number() != _UNDATED)
    day_starts = sorted(
        dated_changes.groupBy(_load_number()).agg(F.min("pos")).collect()
    )
    end_positions = accumulate((pos for _, pos in reversed(day_starts[1:])), min)
    return [day for day, _ in day_starts], sorted(end_positions)


def _totals_by_interval(
    versions: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute each group's row count, non-null count and total per interval between changes."""
    sign, value = F.col("sign"), F.col(amount_col)
    signed_bounds = F.create_map(F.lit(1), "since", F.lit(-1), "until")
    measures = {
        "rows": sign,
        "valued": sign * value.isNotNull().cast("int"),
        "total": sign * value,
    }
    group_window = Window.partitionBy(*group_cols).orderBy("since")
    return (
        versions.select(
            *group_cols, amount_col, F.explode(signed_bounds).alias("sign", "since")
        )
        .groupBy(*group_cols, "since")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumns({name: F.sum(name).over(group_window) for name in measures})
        .withColumn("until", F.lead("since").over(group_window))
    )


def _load_number() -> Column:
    return F.coalesce(F.unix_date(source_day(F.col("source.ts_ms"))), F.lit(_UNDATED))


def _load_digests(feed: ChangeFeed) -> dict[str, str]:
    """Compute a digest of each load's changes that is independent of order and duplicates."""
    changes = (
        feed.changes().select(_load_number().alias("load"), feed.key, "pos").distinct()
    )
    checksums = changes.groupBy("load").agg(
        F.count("*"), F.bit_xor(F.xxhash64(feed.key, "pos"))
    )
    return {
        str(load): f"{count}:{checksum}"
        for load, count, checksum in checksums.collect()
    }


def _with_load_step(upserts: DataFrame) -> DataFrame:
    steps = F.array(F.struct("load", F.struct("last_pos", "is_deleted").alias("state")))
    return upserts.withColumns(
        {"steps": steps, "old_steps": F.slice(steps, 1, 0)}
    ).drop("load")


def _merge_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, keeping the latest entry per load in `steps`."""
    step_cols = ("steps", "old_steps")
    row = F.struct(
        *[column for column in df.columns if column not in (key, *step_cols)]
    )
    merged = df.groupBy(key).agg(
        F.max_by(row, F.struct("last_pos")).alias("row"),
        *[
            F.sort_array(F.flatten(F.collect_list(name))).alias(name)
            for name in step_cols
        ],
    )
    latest_steps = F.filter(
        "steps",
        lambda step, index: ~step["load"].eqNullSafe(F.get("steps", index + 1)["load"]),
    )
    return merged.select(key, "row.*", latest_steps.alias("steps"), "old_steps")


def _outcome_deltas(merged: DataFrame) -> DataFrame:
    """Compute the change in each load's outcome counts from `old_steps` to `steps`."""
    signed_steps = F.explode(F.create_map(F.lit(1), "steps", F.lit(-1), "old_steps"))
    steps = merged.select(signed_steps.alias("sign", "steps")).select(
        "*", F.posexplode("steps")
    )
    step_state = F.col("col.state")
    prior_state = F.array_max(F.slice("steps.state", 1, F.col("pos")))
    existed = prior_state["is_deleted"].eqNullSafe(False)
    outcome = (
        F.when(prior_state["last_pos"] > step_state["last_pos"], "stale")
        .when(step_state["is_deleted"], F.when(existed, "deleted").otherwise("absent"))
        .otherwise(F.when(existed, "updated").otherwise("inserted"))
    )
    outcomes = steps.select("col.load", "sign", outcome.alias("outcome"))
    return (
        outcomes.groupBy("load").pivot("outcome", list(_OUTCOMES)).sum("sign").fillna(0)
    )
