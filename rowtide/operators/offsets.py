"""Committed offsets: where captures resume and which records they will replay."""

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import capture_uid, is_capturing, is_runnable
from rowtide.functions.search import array_literal
from rowtide.functions.text import digest
from rowtide.functions.times import epoch_micros
from rowtide.model import LOCATION_FIELDS, RUNNING
from rowtide.operators.run_control import CommandLog
from rowtide.toolkit.range_counts import count_in_ranges
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, earlier_max, previous

_OUTAGES_PER_PASS = 64


def get_resume_points(commits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each connector's last committed `resume_pos`; null after a reset or mid-snapshot."""
    resumable_pos = F.when(~F.col("in_snapshot").eqNullSafe(True), F.col("pos"))
    return commits.groupBy("connector", *extra_keys).agg(
        F.max_by(resumable_pos, "commit_id").alias("resume_pos")
    )


def is_pending() -> Column:
    """Return whether a record, joined to its resume point, has yet to be delivered."""
    return F.col("resume_pos").isNull() | (F.col("pos") > F.col("resume_pos"))


def get_pending_records(
    records: DataFrame, resume_points: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the records after their connector's resume point, with `mode` FULL or RESUME.

    If `records` is a stream, `like` must be a static DataFrame of records for detecting skewed
    connectors.
    """
    mode = F.when(F.col("resume_pos").isNull(), "FULL").otherwise("RESUME")
    pending = skew_join(records, resume_points, ["connector"], "left", like=like).where(
        is_pending()
    )
    return pending.select(*records.columns, mode.alias("mode"), "resume_pos")


def get_active_positions(configs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the active capture configurations with their `connector` and `resume_pos`."""
    connector = capture_uid().alias("connector")
    active_configs = materialize(
        configs.where(is_capturing()).select("id", *LOCATION_FIELDS, connector)
    )
    return skew_join(active_configs, get_resume_points(commits), ["connector"], "left")


def compute_retention_horizons(configs: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute how far each source database's log can be purged without breaking a running capture.

    `purge_through_pos` is the lowest resume point and `held_by` is the configuration that has it. A
    capture with no resume point may still need any part of the log, so the position is then null.
    """
    slowest_capture = F.min(F.struct("resume_pos", "id"))
    return (
        get_active_positions(configs, commits)
        .groupBy("hostname", "port", "db")
        .agg(
            F.count("*").alias("captures"),
            slowest_capture["resume_pos"].alias("purge_through_pos"),
            slowest_capture["id"].alias("held_by"),
        )
    )


def build_recovery_plan(
    restarts: DataFrame, log: CommandLog, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the captures running at each outage, with their resume points and replay counts.

    Outages are few, so they are inlined as literals in the query plan, in one bounded batch per
    pass over the logs.
    """
    stop_times = restarts.select(
        "restart_id", epoch_micros(F.col("stopped_at")).alias("stopped_us")
    )
    outages = [outage.asDict() for outage in stop_times.collect()]
    batches = list(batched(outages, _OUTAGES_PER_PASS)) or [()]
    outage_type = stop_times.schema.simpleString()
    plans = [
        _plan_recovery_batch(array_literal(batch, outage_type), log, commits, records)
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, plans)


def _plan_recovery_batch(
    outages: Column, log: CommandLog, commits: DataFrame, records: DataFrame
) -> DataFrame:
    def get_rows_before_outage(df: DataFrame, time_column: str) -> DataFrame:
        timestamped = df.withColumn("at", epoch_micros(F.col(time_column)))
        return timestamped.select("*", F.inline(outages)).where(
            F.col("at") <= F.col("stopped_us")
        )

    statuses = get_rows_before_outage(log.effective(), "issued_at").groupBy(
        "config_id", "restart_id"
    )
    statuses = statuses.agg(
        F.max_by(F.col("to_status") == RUNNING, "seq").alias("running")
    )
    running_captures = materialize(
        log.configs.where(is_runnable())
        .withColumnRenamed("id", "config_id")
        .select("*", F.inline(outages))
        .join(statuses, ["config_id", "restart_id"], "left")
        .where(F.coalesce("running", F.col("running_status") == RUNNING))
        .select(
            "restart_id", "stopped_us", "config_id", capture_uid().alias("connector")
        )
    )
    join_keys = ["restart_id", "connector"]
    offsets = get_resume_points(
        get_rows_before_outage(commits, "committed_at"), "restart_id"
    )
    resume_points = materialize(
        running_captures.drop("config_id").distinct().join(offsets, join_keys, "left")
    )
    # There is at most one resume point per connector and outage in this batch.
    resume_point = F.struct("restart_id", "stopped_us", "resume_pos")
    points_by_connector = resume_points.groupBy("connector").agg(
        F.collect_list(resume_point).alias("points")
    )
    arrivals = records.select(
        "connector", "pos", epoch_micros(F.col("received_at")).alias("at")
    )
    replay_counts = (
        skew_join(arrivals, points_by_connector, ["connector"])
        .select(*arrivals.columns, F.inline("points"))
        .where((F.col("at") <= F.col("stopped_us")) & is_pending())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("replayed"))
    )
    return skew_join(
        running_captures,
        resume_points.join(replay_counts, join_keys, "left"),
        join_keys,
    ).select(
        "restart_id",
        "config_id",
        F.col("connector").alias("uid"),
        "resume_pos",
        F.zeroifnull("replayed").alias("replayed"),
    )


def find_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Find commits that rewound or reset an offset, and count the records `exposed` to replay."""
    pos = F.col("pos")
    previous_pos = F.col("previous_pos")
    timeline = Timeline.of(commits, ["connector"], "commit_id")
    rewinds = materialize(
        timeline.scan(commits, before=previous(F.struct("pos")))
        .select(*commits.columns, F.col("before.pos").alias("previous_pos"))
        .where(previous_pos.isNotNull() & (pos.isNull() | (pos < previous_pos)))
    )
    committed_us = epoch_micros(F.col("committed_at"))
    received_us = epoch_micros(F.col("received_at"))
    points = records.select("connector", received_us, pos).toDF("key", "time", "pos")
    ranges = rewinds.select("commit_id", "connector", committed_us, pos, previous_pos)
    range_queries = ranges.toDF("id", "key", "time", "low", "high")
    exposed_counts = count_in_ranges(points, range_queries).toDF("commit_id", "exposed")
    kind = F.when(pos.isNull(), "RESET").otherwise("REWIND")
    return rewinds.join(exposed_counts, "commit_id").select(
        "commit_id", "connector", kind.alias("kind"), previous_pos, pos, "exposed"
    )


def find_out_of_order(records: DataFrame) -> DataFrame:
    """Find records that arrived after a higher position: REPLAY if a duplicate, otherwise LATE."""
    arrivals = records.select("record_id", "connector", "pos")
    timeline = Timeline.of(arrivals, ["connector"], "record_id")
    out_of_order = timeline.scan(arrivals, high_pos=earlier_max(F.col("pos"))).where(
        "pos < high_pos"
    )
    first_deliveries = (
        records.groupBy("pos", digest("connector", "topic", "record_key", "value"))
        .agg(F.min("record_id").alias("record_id"))
        .select("record_id", F.lit("LATE").alias("kind"))
    )
    return out_of_order.join(first_deliveries, "record_id", "left").select(
        *arrivals.columns, "high_pos", F.coalesce("kind", F.lit("REPLAY")).alias("kind")
    )
