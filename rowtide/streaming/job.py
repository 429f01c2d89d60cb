"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.functions.times import floor_div
from rowtide.sinks.table import BatchId, Table
from rowtide.toolkit.parallel import repartition_small_scan

logger = logging.getLogger(__name__)

# Fixed batch ID that makes a job's initial snapshot write idempotent.
SNAPSHOT_BATCH = BatchId("snapshot", 0)

# Number of sub-ranges that a batch's log range is split into.
_RANGES_PER_BATCH = 32
# Local property holding the query ID, which is checkpointed and therefore stable across restarts.
_QUERY_ID = "sql.streaming.queryId"
# Without this, a small cached batch is not coalesced and writes one file per shuffle partition.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamJob(ABC):
    """Applies each micro-batch to one or more tables.

    After a failure, Spark replays the last batch. Table writes are idempotent per batch, and any
    table a job reads state from is written last, so the retry computes the same result and
    completes only the missing writes.

    State is kept in these tables rather than in Spark's state store: it never expires, other jobs
    can query it, and batches are pre-aggregated so that hot keys do not skew state updates.
    """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a background query with trigger interval `every`, or `availableNow` if unset."""
        return _configure_writer(
            stream.writeStream.foreachBatch(self._take), checkpoint_dir, every
        ).start()

    def catch_up(self, stream: DataFrame, checkpoint_dir: str) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.start(stream, checkpoint_dir).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_number: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's session.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED, "true")
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        start_time = time.monotonic()
        self.apply(
            repartition_small_scan(batch_df),
            BatchId(f"stream:{query_id}", batch_number),
        )
        elapsed_seconds = time.monotonic() - start_time
        logger.info(
            "%s applied batch %d in %.1f s",
            type(self).__name__,
            batch_number,
            elapsed_seconds,
        )


def append_to_parquet(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start writing a stateless stream to Spark's built-in exactly-once file sink."""
    return _configure_writer(stream.writeStream, checkpoint_dir, every).start(
        output_dir, "parquet"
    )


def drain_to_parquet(
    stream: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append the input that has arrived since the last run and return the full output."""
    append_to_parquet(stream, output_dir, checkpoint_dir).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(output_dir)


def read_overlapping_rows(
    table: Table, batch_df: DataFrame, column: str = "pos"
) -> DataFrame:
    """Read the stored rows within the ranges of `column` covered by `batch_df`.

    The range predicates are pushed down to the Parquet scan, so only overlapping parts of the log
    are read. Using several ranges keeps a few late records from forcing a scan of everything in
    between. If the table does not exist yet, the result is empty with the schema of `batch_df`.
    """
    if not table.exists():
        return batch_df.where(F.lit(False))
    bounds = F.min(column), F.max(column)
    min_value, max_value = batch_df.agg(*map(F.zeroifnull, bounds)).first()
    bucket = floor_div(F.col(column), (max_value - min_value) // _RANGES_PER_BATCH + 1)
    ranges = batch_df.groupBy(bucket).agg(*bounds).collect()
    predicates = [F.col(column).between(low, high) for _, low, high in ranges]
    return table.read().where(reduce(or_, predicates, F.lit(False)))


def filter_new_rows(
    batch_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` that are not yet in `table`.

    Both must be unique on `keys`, which must include `pos`.
    """
    keys = list(keys)
    # Semi-join the table to the batch's keys first, so a small batch never shuffles the table.
    existing_keys = (
        read_overlapping_rows(table, batch_df)
        .select(keys)
        .join(batch_df.select(keys), keys, "semi")
    )
    return batch_df.join(existing_keys, keys, "anti").select(batch_df.columns)


def _configure_writer(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    # Spark rejects duplicate active query names, which stops two queries from sharing a checkpoint.
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(
        checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
