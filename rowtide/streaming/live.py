"""Capture from a live database and broker."""

from __future__ import annotations

import time
from functools import partial
from hashlib import sha256
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.naming import sanitize_topic_name
from rowtide.functions.times import from_millis
from rowtide.operators.wire_feed import to_snapshot_records
from rowtide.sinks.table import BatchId
from rowtide.sources.live import LiveSource, to_raw_records, assign_record_ids
from rowtide.streaming.capture import ChangeLog
from rowtide.streaming.job import StreamJob
from rowtide.toolkit.folder import Folder
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize

_FIRST_START = "first_start_ms"
_MAX_CONCURRENT_TABLES = 4
# Snapshot record ID layout: row index in the low 33 bits, connection index in the next 10, and
# table index in the remaining high bits.
_MAX_CONNECTIONS, _TABLE_SHIFT = 1 << 10, 43


class LiveCapture:
    """Logs a one-time snapshot of a source's tables, then streams their changes from the broker.

    The stream's start time is slightly before the first snapshot read, so the two overlap with no
    gap. Replaying a change already in the snapshot is safe because it carries the full row image.
    Both use the connector's encoding, and record IDs are unique within a capture.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        source: LiveSource,
        clock_skew_ms: int = 60_000,
    ):
        self._spark = spark
        self._source = source
        self._clock_skew_ms = clock_skew_ms
        self._folder = Folder(spark, output_dir)
        self.log = ChangeLog(spark, output_dir)

    def start(
        self,
        brokers: str,
        checkpoint_dir: str,
        num_connections: int = 16,
        every: str | None = None,
    ) -> StreamingQuery:
        """Load the tables that have no completed snapshot, then start consuming the topics."""
        if num_connections > _MAX_CONNECTIONS:
            raise ValueError(
                f"a table is read over at most {_MAX_CONNECTIONS} connections"
            )
        since_ms = (
            int(self._folder.remember(_FIRST_START, _now_ms)) - self._clock_skew_ms
        )
        self._load(num_connections)
        messages = self._source.messages(self._spark, brokers, since_ms)
        records = to_raw_records(messages, self._source.uid)
        return _SequencedLog(self.log, self._folder).start(
            records, checkpoint_dir, every
        )

    def _load(self, num_connections: int) -> None:
        def get_batch_id(table: str) -> BatchId:
            return BatchId(f"snapshot:{table}", 0)

        def get_or_assign_index(table: str) -> int:
            path = f"tables/{sha256(table.encode()).hexdigest()}"
            return int(self._folder.remember(path, index_counter.__next__))

        index_counter = count(len(self._folder.names("tables")))
        tables = self._source.tables(self._spark)
        pending_tables = (
            table for table in tables if not self.log.entries.has(get_batch_id(table))
        )
        for chunk in batched(pending_tables, _MAX_CONCURRENT_TABLES):
            reads = [
                partial(
                    self._full_read, table, get_or_assign_index(table), num_connections
                )
                for table in chunk
            ]
            for table, records in zip(chunk, run_concurrently(*reads)):
                self.log.apply(records, get_batch_id(table))

    def _full_read(
        self, table: str, table_index: int, num_connections: int
    ) -> DataFrame:
        """Materialize a table snapshot as raw records.

        Their IDs and positions are negative, so they sort before all broker messages.
        """
        source, ts_ms = self._source, _now_ms()
        key = source.primary_key(self._spark, table)
        snapshot = source.read(self._spark, table, key, num_connections)
        row_id = F.monotonically_increasing_id() + (table_index << _TABLE_SHIFT)
        # The database returns timezone-naive timestamps in its local wall-clock time.
        records = to_snapshot_records(
            snapshot, source.db, table, key, ts_ms, utc_offset_hours=0
        ).select(
            F.bitwise_not(row_id).alias("record_id"),
            F.lit(source.uid).alias("connector"),
            sanitize_topic_name(
                F.lit(f"{source.topic_prefix}.{source.db}.{table}")
            ).alias("topic"),
            F.lit(None).cast("int").alias("topic_partition"),
            "pos",
            "record_key",
            "value",
            from_millis(F.col("ts_ms")).alias("received_at"),
        )
        return materialize(records)


class _SequencedLog(StreamJob):
    """Logs each batch of messages with record IDs that continue from the previous batch."""

    def __init__(self, log: ChangeLog, folder: Folder):
        self._log, self._folder = log, folder

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        first_id = (
            int(self._folder.read(f"ids/{batch_id.number - 1}"))
            if batch_id.number
            else 0
        )
        records, next_id = assign_record_ids(batch_df, first_id)
        self._folder.remember(f"ids/{batch_id.number}", lambda: next_id)
        self._log.apply(records, batch_id)


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
