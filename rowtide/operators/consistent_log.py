"""Merge independently progressing captures into one ordered log per database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import digest
from rowtide.operators.envelopes import events, with_image_json
from rowtide.operators.offsets import get_resume_points
from rowtide.sinks.table import Table
from rowtide.toolkit.keyed import earliest_by
from rowtide.toolkit.scratch import materialize, materialize_all
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, running_count

_IDENTITY = ["db", "pos", "fingerprint"]
_HEADER_COLUMNS = ["record_id", "db", "tbl", "pos", "op"]


class ConsistentLog:
    """Publishes an event only once every capture of its database has passed its position.

    Readers therefore never see one table ahead of another. Each run appends to `published` in a
    single commit. Other events stay buffered in `held`, even if the feed no longer retains them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.published = Table(spark, f"{output_dir}/published", group_by=["db"])
        self.held = Table(spark, f"{output_dir}/held")
        self._captures = Table(spark, f"{output_dir}/captures")

    def read(self, db: str) -> DataFrame:
        """Return a database's published events with their images, in log order."""
        return (
            self.published.read(db=db).drop("fingerprint").orderBy("pos", "record_id")
        )

    def advance(self, records: DataFrame, commits: DataFrame) -> DataFrame:
        """Publish the events covered by the committed offsets and return every event's status.

        An event at or below its database's low watermark (`frontier_pos`) is `published` and has an
        `event_no`. If an offset is rewound, events that were already written stay in the log.
        """
        parsed = events(records, having=["db", "tbl"])
        parsed = with_image_json(
            parsed.withColumn("fingerprint", digest("record_key", "value"))
        )
        detail_cols = [
            "record_key",
            "ts_ms",
            "before_json",
            "after_json",
            "fingerprint",
        ]
        incoming = materialize(
            parsed.select(*_HEADER_COLUMNS, *detail_cols, "connector")
        )
        capture_keys = ["db", "connector"]
        self._captures.append_missing(
            incoming.select(capture_keys).distinct(), capture_keys
        )

        pending = incoming.drop("connector")
        if self.held.exists():
            pending = pending.unionByName(self.held.read())
        pending = earliest_by(pending, _IDENTITY, "record_id")
        if self.published.exists():
            pending = pending.join(self.published.read(), _IDENTITY, "anti").select(
                pending.columns
            )
        pending, frontiers = materialize_all(pending, self._frontiers(commits))

        with_frontier = skew_join(pending, frontiers, ["db"])
        self.published.append(
            with_frontier.where(_is_within_frontier()).drop("frontier_pos")
        )
        self.held.replace(
            with_frontier.where(~_is_within_frontier()).drop("frontier_pos")
        )
        return self._standing(frontiers)

    def _frontiers(self, commits: DataFrame) -> DataFrame:
        """Return each database's minimum resume position, or null if any capture has none."""
        resume_points = skew_join(
            self._captures.read(), get_resume_points(commits), ["connector"], "left"
        )
        min_resume_pos = F.min(F.struct("resume_pos"))["resume_pos"]
        return resume_points.groupBy("db").agg(min_resume_pos.alias("frontier_pos"))

    def _standing(self, frontiers: DataFrame) -> DataFrame:
        stored = (
            self.published.read().unionByName(self.held.read()).select(_HEADER_COLUMNS)
        )
        timeline = Timeline.of(stored, ["db"], "pos", "record_id")
        numbered = timeline.scan(
            skew_join(stored, frontiers, ["db"]), event_no=running_count()
        )
        event_no = F.when(_is_within_frontier(), F.col("event_no")).alias("event_no")
        return numbered.select(
            *_HEADER_COLUMNS,
            "frontier_pos",
            _is_within_frontier().alias("published"),
            event_no,
        )


def _is_within_frontier() -> Column:
    return (F.col("pos") <= F.col("frontier_pos")).eqNullSafe(True)
