"""Exactly-once output from at-least-once input: raw records, outbox messages and transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.jsontext import LOSSLESS_JSON_OPTIONS, may_contain
from rowtide.functions.text import digest
from rowtide.model import CREATE, DELETE, EDIT_OPS
from rowtide.operators.change_feed import ChangeFeed
from rowtide.operators.envelopes import envelope, events
from rowtide.sinks.table import BatchId, KeyedTable, Table
from rowtide.streaming.job import StreamJob, read_overlapping_rows, filter_new_rows
from rowtide.toolkit.keyed import earliest_by
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import cached


class RecordDeduplicator(StreamJob):
    """Deduplicates raw CDC records, with no time limit on redeliveries.

    `records` holds the first delivery, including its value. `tallies` omits the value and holds the
    mutable aggregates: the lowest `record_id` and the number of `deliveries`.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.records = Table(spark, f"{output_dir}/records")
        keys = ["connector", "pos", "record_key", "fingerprint"]
        self.tallies = KeyedTable(
            spark, f"{output_dir}/tallies", keys, _merge_delivery_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        dedup_keys = ["connector", "topic", "pos", "record_key", "value"]
        first_delivery_aggs = [
            F.min_by(name, "record_id").alias(name)
            for name in batch_df.columns
            if name not in dedup_keys
        ]
        deduplicated = batch_df.groupBy(*dedup_keys).agg(
            *first_delivery_aggs, F.count("*").alias("deliveries")
        )
        with cached(
            deduplicated.withColumn("fingerprint", digest(*dedup_keys))
        ) as fingerprinted:
            new_records = filter_new_rows(
                fingerprinted, self.records, ["pos", "fingerprint"]
            )
            delivery_counts = fingerprinted.select(
                *self.tallies.keys, "record_id", "deliveries"
            )
            run_concurrently(
                lambda: self.records.append(
                    new_records.select(*batch_df.columns, "fingerprint"), batch_id
                ),
                lambda: self.tallies.upsert(delivery_counts, batch_id),
            )


class OutboxRelay(StreamJob):
    """Relays each row inserted into an outbox table as one message, readable per destination.

    If a duplicate with a lower `record_id` arrives in a later batch, it supersedes the previously
    relayed message, which is marked as withdrawn.
    """

    _IDENTITY = ["db", "tbl", "pos"]

    def __init__(
        self, spark: SparkSession, output_dir: str, table_prefix: str = "outbox"
    ):
        self._prefix = table_prefix
        self._copies = KeyedTable(
            spark,
            f"{output_dir}/messages",
            ["pos", "record_id"],
            group_by=["destination"],
        )

    def messages(self, **filters: str) -> DataFrame:
        """Return all non-withdrawn messages, optionally filtered by `destination=...`."""
        return self._copies.read(**filters).where(~F.col("withdrawn")).drop("withdrawn")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            earliest_by(self._inserts(batch_df), self._IDENTITY, "record_id")
        ) as deduplicated:
            message = F.struct(*deduplicated.columns)
            relayed = read_overlapping_rows(self._copies, deduplicated).where(
                ~F.col("withdrawn")
            )
            incoming = deduplicated.select(*self._IDENTITY, message.alias("new"))
            existing = relayed.select(*self._IDENTITY, message.alias("old"))
            should_relay = F.col("old").isNull() | (
                F.col("new.record_id") < F.col("old.record_id")
            )
            updates = incoming.join(existing, self._IDENTITY, "left").where(
                should_relay
            )
            versions = F.array_compact(
                F.array("new", F.col("old").withField("withdrawn", F.lit(True)))
            )
            self._copies.upsert(updates.select(F.inline(versions)), batch_id)

    def _inserts(self, records: DataFrame) -> DataFrame:
        after_image = envelope()["after"]
        inserts = events(
            records.where(may_contain(F.col("value"), self._prefix)), [CREATE], ["db"]
        )
        return inserts.where(
            F.col("tbl").startswith(self._prefix) & after_image.is_object()
        ).select(
            *self._IDENTITY,
            F.coalesce(after_image["aggregate_type"].string(), F.lit("unrouted")).alias(
                "destination"
            ),
            after_image["aggregate_id"].string().alias("message_key"),
            after_image["event_type"].string().alias("event_type"),
            after_image["payload"].string().alias("payload"),
            "record_id",
            F.lit(False).alias("withdrawn"),
        )


class TransactionAssembler(StreamJob):
    """Maintains one row per source transaction, updated as its changes arrive from any table.

    The input stream is the union of `members` for each table's feed. `totals` counts the changes
    per table in a `<table>_rows` column.
    """

    def __init__(self, spark: SparkSession, output_dir: str, tables: Sequence[str]):
        self._tables = list(tables)
        self._seen = Table(spark, f"{output_dir}/seen")
        self.totals = KeyedTable(
            spark, f"{output_dir}/transactions", ["gtid"], self._add_up
        )
        self.unattributed = Table(spark, f"{output_dir}/without_transaction")

    @staticmethod
    def members(
        feed: ChangeFeed, table: str, amount_column: str | None = None
    ) -> DataFrame:
        """Project a table's changes to the common schema, with the delta of `amount_column`."""

        def get_amount(image: str, excluded_op: str) -> Column:
            return F.zeroifnull(
                F.when(F.col("op") != excluded_op, F.col(image)[amount_column])
            )

        delta = (
            get_amount("after", DELETE) - get_amount("before", CREATE)
            if amount_column
            else F.lit(0)
        )
        change_json = F.to_json(F.struct(*feed.rows.columns), LOSSLESS_JSON_OPTIONS)
        return feed.changes(EDIT_OPS).select(
            F.lit(table).alias("tbl"),
            F.col(feed.key).cast("string").alias("row_key"),
            "pos",
            "source.gtid",
            "source.ts_ms",
            delta.cast("decimal(38,2)").alias("amount_delta"),
            F.when(F.col("source.gtid").isNull(), change_json).alias("change_json"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        keys = ["tbl", "row_key", "pos"]
        is_unattributed = F.col("gtid").isNull()
        bounds = {
            "first_pos": F.col("pos"),
            "last_pos": F.col("pos"),
            "began_ms": F.col("ts_ms"),
        }
        counts = {
            f"{table}_rows": (F.col("tbl") == table).cast("bigint")
            for table in self._tables
        }
        with cached(batch_df.distinct()) as deduplicated, cached(
            filter_new_rows(deduplicated, self._seen, keys)
        ) as new_rows:
            totals = self._add_up(
                new_rows.where(~is_unattributed).withColumns(bounds | counts), ["gtid"]
            )
            unattributed = new_rows.where(is_unattributed).select(*keys, "change_json")
            run_concurrently(
                lambda: self.totals.upsert(totals, batch_id),
                lambda: self.unattributed.append(unattributed, batch_id),
            )
            self._seen.append(new_rows.select(*keys, "gtid"), batch_id)

    def _add_up(self, partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        sum_columns = [f"{table}_rows" for table in self._tables] + ["amount_delta"]
        return partial_totals.groupBy(*keys).agg(
            F.min("first_pos").alias("first_pos"),
            F.max("last_pos").alias("last_pos"),
            F.min("began_ms").alias("began_ms"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )


def _merge_delivery_counts(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tallies.groupBy(*keys).agg(
        F.min("record_id").alias("record_id"), F.sum("deliveries").alias("deliveries")
    )
