"""Streaming jobs that monitor captures: counts, alerts and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import (
    HOUR_MS,
    HOUR_US,
    MINUTE_MS,
    SECOND_US,
    epoch_micros,
    epoch_millis,
    floor_div,
    from_millis,
    round_down,
)
from rowtide.model import DELETE, TRUNCATE
from rowtide.operators.envelopes import events
from rowtide.operators.run_control import CommandLog
from rowtide.sinks.table import BatchId, KeyedTable, Table
from rowtide.streaming.job import StreamJob, read_overlapping_rows
from rowtide.toolkit.keyed import sum_by
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import cached
from rowtide.toolkit.skew import skew_join


class HourlyCounts(StreamJob):
    """Counts events by hourly event-time window, database and operation.

    A record that arrives `late_after_hours` or more after its window starts is counted as late. No
    watermark is used, since it would drop exactly those records.
    """

    def __init__(self, spark: SparkSession, output_dir: str, late_after_hours: int = 2):
        self._late_after_ms = late_after_hours * HOUR_MS
        self.counts = KeyedTable(
            spark, f"{output_dir}/counts", ["window_start", "db", "op"], sum_by
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        start_ms = round_down(F.col("ts_ms"), HOUR_MS)
        is_late = epoch_millis(F.col("received_at")) - self._late_after_ms >= start_ms
        counts = (
            events(batch_df, having=["ts_ms"])
            .groupBy(from_millis(start_ms).alias("window_start"), "db", "op")
            .agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
        )
        self.counts.upsert(counts, batch_id)


class MassDeleteAlerts(StreamJob):
    """Alerts on each sliding window in which a table has a truncate or `min_deletes`+ deletes.

    A window starts every `slide_minutes` and lasts twice as long. Windows affected by a batch are
    recounted from the stored deletes and truncates, so redeliveries cannot trigger a false alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        min_deletes: int = 10,
        slide_minutes: int = 5,
    ):
        self._min_deletes = min_deletes
        self._slide_ms = slide_minutes * MINUTE_MS
        self._removals = Table(spark, f"{output_dir}/removals")
        self.alerts = KeyedTable(
            spark, f"{output_dir}/alerts", ["db", "tbl", "window_start"]
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        window_keys = ["db", "tbl", "start_ms"]
        is_delete = F.col("op") == DELETE
        latest_start = round_down(F.col("ts_ms"), self._slide_ms)
        window_starts = F.array(
            latest_start, F.try_subtract(latest_start, F.lit(self._slide_ms))
        )
        deletions = events(batch_df, [DELETE, TRUNCATE], ["db", "tbl", "ts_ms"]).select(
            "db",
            "tbl",
            F.explode(window_starts).alias("start_ms"),
            "op",
            "pos",
            F.when(is_delete, F.col("record_key")).alias("record_key"),
        )
        with cached(deletions.distinct()) as deduplicated:
            stored = read_overlapping_rows(self._removals, deduplicated, "start_ms")
            prior_deletions = skew_join(
                stored,
                deduplicated.select(*window_keys).distinct(),
                window_keys,
                "semi",
            )
            alerts = (
                deduplicated.unionByName(prior_deletions)
                .distinct()
                .groupBy(
                    "db", "tbl", from_millis(F.col("start_ms")).alias("window_start")
                )
                .agg(
                    F.count_if(is_delete).alias("deletes"),
                    F.count_if(~is_delete).alias("truncates"),
                )
                .where(
                    (F.col("deletes") >= self._min_deletes) | (F.col("truncates") > 0)
                )
            )
            run_concurrently(
                lambda: self.alerts.upsert(alerts, batch_id),
                lambda: self._removals.append(deduplicated, batch_id),
            )


class SilenceAlerts(StreamJob):
    """Alerts when a connector delivers no records for longer than `hours`.

    The latest arrival from any connector serves as the current time, so an alert opens while the
    connector is still inactive and closes when it resumes. Batches must be in arrival-time order.
    """

    def __init__(self, spark: SparkSession, output_dir: str, hours: int = 24):
        self._limit_us = hours * HOUR_US
        self._last_seen = KeyedTable(
            spark, f"{output_dir}/last_seen", ["connector"], _merge_last_seen
        )
        self.alerts = KeyedTable(
            spark, f"{output_dir}/alerts", ["connector", "silent_from"]
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # No gap within a bucket can exceed the threshold, so its first and last arrivals suffice.
        bucket = floor_div(epoch_micros(F.col("received_at")), self._limit_us)
        spans = batch_df.groupBy("connector", bucket).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
        with cached(spans.select("connector", "first", "last")) as batch_spans:
            all_spans = batch_spans
            if self._last_seen.exists():
                all_spans = batch_spans.unionByName(
                    self._last_seen.read().withColumn("first", F.col("last"))
                )
            self.alerts.upsert(self._gaps(all_spans), batch_id)
            self._last_seen.upsert(
                _merge_last_seen(batch_spans, ["connector"]), batch_id
            )

    def _gaps(self, spans: DataFrame) -> DataFrame:
        """Return the gaps over the threshold between and after each connector's activity spans."""
        latest_arrival_us = spans.agg(epoch_micros(F.max("last"))).first()[0]
        next_arrival = F.lead("first").over(
            Window.partitionBy("connector").orderBy("last", "first")
        )
        gap_end_us = F.coalesce(
            epoch_micros(F.col("silent_until")), F.lit(latest_arrival_us)
        )
        gap_us = gap_end_us - epoch_micros(F.col("silent_from"))
        return (
            spans.select("connector", "last", next_arrival.alias("silent_until"))
            .withColumnRenamed("last", "silent_from")
            .where(gap_us > self._limit_us)
            .withColumn("silent_seconds", floor_div(gap_us, SECOND_US))
        )


class StatusTransitions(StreamJob):
    """Publishes capture status transitions as start and stop commands arrive.

    A command that arrives after a later one for the same configuration has been processed goes to
    `quarantine`, because published transitions cannot be retracted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, configs: DataFrame):
        self._configs = configs.select("id", "datasource_type", "running_status")
        self._reached = KeyedTable(
            spark, f"{output_dir}/statuses", ["id"], group_by=["id"]
        )
        self.transitions = Table(spark, f"{output_dir}/transitions")
        self.quarantine = Table(spark, f"{output_dir}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        is_late = (F.col("seq") <= F.col("judged_seq")).eqNullSafe(True)
        with cached(self._standing(batch_df)) as configs:
            processed_seqs = configs.select(
                F.col("id").alias("config_id"), "judged_seq"
            )
            with cached(skew_join(batch_df, processed_seqs, ["config_id"])) as commands:
                self.quarantine.append(commands.where(is_late), batch_id)
                self._publish(CommandLog(commands.where(~is_late), configs), batch_id)

    def _publish(self, log: CommandLog, batch_id: BatchId) -> None:
        with cached(log.transitions()) as transitions:
            self.transitions.append(transitions, batch_id)
            by_config = transitions.groupBy(F.col("config_id").alias("id"))
            latest_statuses = by_config.agg(F.max_by("to_status", "seq").alias("end"))
            status_updates = log.configs.join(latest_statuses, "id", "left").select(
                "id",
                F.coalesce("end", "running_status").alias("status"),
                F.greatest("judged_seq", "newest_seq").alias("judged_seq"),
            )
            self._reached.upsert(status_updates, batch_id)

    def _standing(self, commands: DataFrame) -> DataFrame:
        """Return the targeted configurations with status and `judged_seq` from prior batches."""
        latest_seqs = commands.groupBy(F.col("config_id").alias("id")).agg(
            F.max("seq").alias("newest_seq")
        )
        configs = self._configs.join(latest_seqs, "id")
        if not self._reached.exists():
            return configs.withColumn("judged_seq", F.lit(None).cast("bigint"))
        configs = configs.join(
            self._reached.lookup(latest_seqs.select("id")), "id", "left"
        )
        return configs.withColumn(
            "running_status", F.coalesce("status", "running_status")
        )


def _merge_last_seen(spans: DataFrame, keys: list[str]) -> DataFrame:
    return spans.groupBy(*keys).agg(F.max("last").alias("last"))
