"""Raw feed retention: a full date-partitioned archive, or log compaction by key."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.envelopes import classify
from rowtide.sinks.table import Table
from rowtide.toolkit.keyed import join_on, latest_by
from rowtide.toolkit.scratch import materialize

_TOPIC_KEY = ["topic", "record_key"]


class Archive:
    """Raw records partitioned by UTC arrival date and outcome, with a manifest."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.records = Table(
            spark, f"{output_dir}/records", partition_by=["day", "outcome"]
        )
        self.manifest = Table(spark, f"{output_dir}/manifest")

    def store(
        self, records: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Archive `records`, optionally only for the given `days`, and return the new manifest.

        Existing partitions for those days are overwritten; other days are unchanged. Small input
        files are compacted on write, so each partition has a few evenly sized files.
        """
        dated_records = records.withColumn("day", F.col("received_at").cast("date"))
        if days is not None:
            dated_records = dated_records.where(F.col("day").isin(list(days)))
        self.records.replace_partitions(
            classify(dated_records).select(*dated_records.columns, "outcome")
        )
        # Scan only folders not yet in the manifest. This also recovers from a run that failed here.
        entries = build_manifest(
            self.records.read_beyond(set(self.manifest.notes().get("counted", [])))
        )
        if self.manifest.exists():
            entries = materialize(entries)
            entries = join_on(self.manifest.read(), entries, ["day"], "anti").union(
                entries
            )
        return self.manifest.replace(entries, counted=self.records.folders())


def build_manifest(archived_records: DataFrame) -> DataFrame:
    """Compute partition statistics from the archived files, independently of the write input."""
    return archived_records.groupBy("day", "outcome").agg(
        F.count("*").alias("records"),
        F.count_distinct("connector").alias("connectors"),
        F.min("record_id").alias("min_record_id"),
        F.max("record_id").alias("max_record_id"),
        F.sum(F.zeroifnull(F.octet_length("value"))).alias("value_bytes"),
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each topic and key.

    Keys whose latest record is a tombstone are dropped. Records without a key are all retained and
    are not shuffled.
    """
    latest = latest_by(records.where("record_key IS NOT NULL"), _TOPIC_KEY, "record_id")
    return records.where("record_key IS NULL").union(latest.where("value IS NOT NULL"))


def with_superseded_count(compacted: DataFrame, records: DataFrame) -> DataFrame:
    """Add the number of `records` each compacted record `superseded`, reading only their keys."""
    superseded_count = (F.count("*") - 1).alias("superseded")
    counts = (
        records.where("record_key IS NOT NULL")
        .groupBy(_TOPIC_KEY)
        .agg(superseded_count)
    )
    keyed_records = compacted.where("record_key IS NOT NULL")
    keyed_records = keyed_records.join(
        counts.where("superseded > 0"), _TOPIC_KEY, "left"
    )
    with_counts = compacted.where("record_key IS NULL").unionByName(
        keyed_records, allowMissingColumns=True
    )
    return with_counts.fillna({"superseded": 0})
