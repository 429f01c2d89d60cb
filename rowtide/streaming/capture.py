"""Capture jobs: change logging, per-configuration routing, and initial snapshot plus CDC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.naming import capture_uid, is_runnable
from rowtide.model import READ, RUNNING, SCHEMAS
from rowtide.operators import envelopes
from rowtide.operators.change_feed import ChangeFeed, row_image
from rowtide.sinks.table import BatchId, Table
from rowtide.sources.files import stream_files
from rowtide.streaming.job import (
    SNAPSHOT_BATCH,
    StreamJob,
    append_to_parquet,
    filter_new_rows,
)
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import cached
from rowtide.toolkit.skew import many_to_many_join, skew_join
from rowtide.toolkit.timeline import Timeline, running_count


class ChangeLog(StreamJob):
    """Logs handled raw CDC records. The rest are dead-lettered or counted as skipped."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.entries = Table(spark, f"{output_dir}/entries")
        self.dead_letters = Table(spark, f"{output_dir}/dead_letters")
        self.skips = Table(spark, f"{output_dir}/skips")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(envelopes.decode_records(batch_df)) as decoded:
            entries = envelopes.to_log_entries(envelopes.filter_handled(decoded))
            run_concurrently(
                lambda: self.entries.append(entries, batch_id),
                lambda: self.dead_letters.append(
                    envelopes.dead_letters(decoded), batch_id
                ),
                lambda: self.skips.append(
                    envelopes.summarize_skipped(decoded), batch_id
                ),
            )

    def skipped_by_reason(self) -> DataFrame:
        return (
            self.skips.read().groupBy("reason").agg(F.sum("records").alias("records"))
        )

    def schema_changes(self) -> DataFrame:
        """Return captured DDL statements, which are dead-lettered as they have no operation."""
        return envelopes.schema_changes(self.dead_letters.read())


def start_change_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream record files from `input_dir` into the change log. Read it through `ChangeLog`."""
    records = stream_files(spark, input_dir, SCHEMAS["cdc_records"])
    return ChangeLog(spark, output_dir).start(records, checkpoint_dir, every)


class RunningCaptures(StreamJob):
    """Routes events to all running configurations from a single stream."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.running = Table(spark, f"{output_dir}/running")
        self.events = Table(spark, f"{output_dir}/events", group_by=["config_id"])
        self.unrouted = Table(spark, f"{output_dir}/unrouted")
        self.dead_letters = Table(spark, f"{output_dir}/dead_letters")

    def start_all(
        self,
        configs: DataFrame,
        records: DataFrame,
        checkpoint_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start delivering to the configurations whose `running_status` is RUNNING."""
        running = configs.where(F.col("running_status") == RUNNING)
        id_columns = F.col("id").alias("config_id"), capture_uid().alias("uid")
        self.running.replace(
            running.select(*id_columns, "datasource_type", "db", "tbl")
        )
        return self.start(records, checkpoint_dir, every)

    def unsupported(self) -> DataFrame:
        """Return running configurations that get no events due to an unsupported source type."""
        return self.running.read().where(~is_runnable())

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        join_keys = ["db", "tbl"]
        active_configs = (
            self.running.read().where(is_runnable()).drop("datasource_type")
        )
        with cached(envelopes.decode_records(batch_df)) as decoded:
            events = envelopes.filter_handled(decoded).select(
                *join_keys,
                "record_id",
                "pos",
                "record_key",
                "op",
                "ts_ms",
                "before_json",
                "after_json",
            )
            unrouted = skew_join(
                events, active_configs.select(*join_keys).distinct(), join_keys, "anti"
            )
            run_concurrently(
                lambda: self.events.append(
                    many_to_many_join(events, active_configs, join_keys), batch_id
                ),
                lambda: self.unrouted.append(unrouted, batch_id),
                lambda: self.dead_letters.append(
                    envelopes.dead_letters(decoded), batch_id
                ),
            )


class TableCapture(StreamJob):
    """Logs one table's initial snapshot, followed by its deduplicated changes."""

    def __init__(self, spark: SparkSession, output_dir: str, key: str):
        self.key = key
        self.log = Table(spark, f"{output_dir}/log")

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Append the snapshot to the log, unless a previous run already committed it."""
        metadata = {
            "phase": F.lit("snapshot"),
            "op": F.lit(READ),
            "pos": F.lit(None).cast("bigint"),
        }
        value_columns = [column for column in snapshot.columns if column != self.key]
        self.log.append(
            snapshot.withColumns(metadata).select(self.key, *metadata, *value_columns),
            SNAPSHOT_BATCH,
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if not self.log.has(SNAPSHOT_BATCH):
            raise RuntimeError("the snapshot must be logged before any change")
        image_columns = ChangeFeed(batch_df, self.key).unpack(row_image())
        changes = filter_loggable_changes(batch_df).select(
            self.key, F.lit("change").alias("phase"), "op", "pos", *image_columns
        )
        if self.log.notes().keys() == {SNAPSHOT_BATCH.writer}:
            self.log.append(changes.distinct(), batch_id)
            return
        with cached(changes.distinct()) as deduplicated:
            self.log.append(
                filter_new_rows(deduplicated, self.log, [self.key, "pos"]), batch_id
            )

    def events(self) -> DataFrame:
        """Return the log with events numbered per key in source order, not arrival order."""
        log = self.log.read()
        numbered = Timeline.of(log, [self.key], "pos").scan(
            log, event_no=running_count()
        )
        return numbered.select(self.key, "event_no", *log.drop(self.key).columns)


class TypedLog:
    """An append-only log of one typed change stream, stored as delivered."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        return append_to_parquet(
            filter_loggable_changes(changes),
            f"{self._folder}/log",
            f"{self._folder}/progress",
            every,
        )

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/log")

    def summary(self, key: str) -> DataFrame:
        """Return the entry count, distinct key count and maximum position per operation."""
        return (
            self.read()
            .groupBy("op")
            .agg(
                F.count("*").alias("entries"),
                F.count_distinct(key).alias("row_keys"),
                F.max("pos").alias("max_pos"),
            )
        )


def filter_loggable_changes(changes: DataFrame) -> DataFrame:
    """Return the typed changes whose `op` and `source` are both non-null."""
    return changes.where(F.col("op").isNotNull() & F.col("source").isNotNull())
