"""Availability metrics for capture jobs: uptime, failure episodes and failure causes."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.naming import capture_uid
from rowtide.functions.text import message_template
from rowtide.functions.times import (
    DAY_US,
    SECOND_US,
    epoch_micros,
    floor_div,
    seconds_between,
)
from rowtide.model import FAILED, RUNNING, START_FAIL
from rowtide.operators.run_control import CommandLog, stored_status
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import (
    Timeline,
    earlier_max,
    following,
    previous,
    running_max,
    running_sum,
)

_TIMED_STATUSES = {"running": RUNNING, "error": FAILED}


def uptime_by_day(log: CommandLog, first_day: date, last_day: date) -> DataFrame:
    """Return seconds running and failed, per configuration and UTC day in the inclusive range.

    Each transition adds the remainder of its day to the new status and subtracts it from the old
    one. This pre-aggregates any number of commands to one row per day before windowing over days.
    """
    transitions = log.timeline.scan(
        log.effective(),
        from_status=previous(F.col("to_status")),
        at=running_max(F.col("issued_at")),
    ).withColumn("from_status", F.coalesce("from_status", "stored_status"))
    range_start = F.lit(datetime.combine(first_day, time()).isoformat()).cast(
        "timestamp_ntz"
    )
    effective_at = F.greatest("at", range_start)
    rest_of_day = DAY_US - F.pmod(epoch_micros(effective_at), F.lit(DAY_US))
    agg_exprs = [F.count_if(F.col("at") >= range_start).alias("transitions")]
    for name, status in _TIMED_STATUSES.items():
        delta = _status_indicator("to_status", status) - _status_indicator(
            "from_status", status
        )
        agg_exprs += [
            F.sum(delta).alias(f"{name}_step"),
            F.sum(delta * rest_of_day).alias(f"{name}_shift"),
        ]
    by_day = transitions.groupBy(
        "config_id", effective_at.cast("date").alias("day")
    ).agg(*agg_exprs)

    date_spine = log.configs.select(
        F.col("id").alias("config_id"),
        stored_status().alias("stored_status"),
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
    )
    config_window = Window.partitionBy("config_id").orderBy("day")
    prior_days_window = config_window.rowsBetween(Window.unboundedPreceding, -1)

    def seconds_in_status(name: str, status: str) -> Column:
        prior_deltas = F.zeroifnull(F.sum(f"{name}_step").over(prior_days_window))
        in_status_at_midnight = (
            _status_indicator("stored_status", status) + prior_deltas
        )
        micros = in_status_at_midnight * DAY_US + F.col(f"{name}_shift")
        return floor_div(micros, SECOND_US).alias(f"{name}_seconds")

    duration_cols = [
        seconds_in_status(name, status) for name, status in _TIMED_STATUSES.items()
    ]
    days = date_spine.join(by_day, ["config_id", "day"], "left").fillna(0)
    return days.select("config_id", "day", *duration_cols, "transitions")


def find_failure_episodes(log: CommandLog) -> DataFrame:
    """Group consecutive failed starts into episodes, keyed by the command that ended each one."""
    is_failed = F.col("to_status") == FAILED
    recovery = following(F.when(~is_failed, F.struct("seq", "issued_at")))
    episodes = (
        log.timeline.scan(log.effective(), recovery=recovery)
        .where(is_failed)
        .groupBy("config_id", "recovery")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("issued_at", "seq").alias("began_at"),
            F.count("*").alias("failures"),
            F.max_by("msg", "seq").alias("last_msg"),
        )
    )
    recovered_at = F.col("recovery.issued_at")
    repair_seconds = seconds_between(F.least("began_at", recovered_at), recovered_at)
    recovery_cols = {"recovered_at": recovered_at, "repair_seconds": repair_seconds}
    return episodes.withColumns(recovery_cols).drop("recovery")


def count_failure_causes(commands: DataFrame, updates: DataFrame) -> DataFrame:
    """Count failed starts and worker errors by message template."""
    failed_starts = commands.where(F.col("cmd") == START_FAIL).select(
        "config_id", "msg"
    )
    worker_errors = updates.where(F.col("running_status") == FAILED).select(
        "config_id", "msg", "update_id"
    )
    failures = failed_starts.unionByName(
        worker_errors.distinct(), allowMissingColumns=True
    )
    return failures.groupBy(message_template(F.col("msg")).alias("cause")).agg(
        F.count_if(F.col("update_id").isNull()).alias("failed_starts"),
        F.count("update_id").alias("worker_errors"),
        F.count_distinct("config_id").alias("configs"),
    )


def find_unexpected_records(records: DataFrame, log: CommandLog) -> DataFrame:
    """Return records that arrived while no configuration of their connector was running.

    Records are unioned with status deltas, and a cumulative sum per connector gives the number of
    running configurations at each arrival. This avoids joining records to configurations or
    commands.
    """
    arrivals = records.select(
        "record_id",
        "connector",
        "received_at",
        epoch_micros(F.col("received_at")).alias("at"),
    )
    combined = arrivals.unionByName(
        materialize(_running_count_deltas(log)), allowMissingColumns=True
    )
    with_counts = Timeline.of(combined, ["connector"], "at", "record_id").scan(
        combined, live=running_sum(F.col("step")), last_step=previous(F.col("step"))
    )
    reason = F.when(F.col("last_step").isNull(), "NO_CONFIG").otherwise("NOT_RUNNING")
    unexpected = with_counts.where(
        F.col("record_id").isNotNull() & (F.col("live") == 0)
    )
    return unexpected.select(
        "record_id", "connector", "received_at", reason.alias("reason")
    )


def _running_count_deltas(log: CommandLog) -> DataFrame:
    """Return the change in each connector's number of running configurations per timestamp.

    The row with a null `at` holds the initial count. Clocks can move backward, so the status at a
    given time comes from the highest `seq` issued by then.
    """
    effect = F.struct("seq", _status_indicator("to_status", RUNNING).alias("running"))
    issued_us = epoch_micros(F.col("issued_at")).alias("at")
    commands = log.effective().select(
        "config_id", "seq", "stored_status", issued_us, effect.alias("effect")
    )
    timeline = Timeline.of(
        log.commands.select("config_id", "seq", issued_us), ["config_id"], "at", "seq"
    )
    was_running = F.coalesce(
        "overtaken.running", _status_indicator("stored_status", RUNNING)
    )
    config_deltas = (
        timeline.scan(commands, overtaken=earlier_max(F.col("effect")))
        .where(F.col("overtaken").isNull() | (F.col("overtaken.seq") < F.col("seq")))
        .select(
            "config_id", "at", (F.col("effect.running") - was_running).alias("step")
        )
    )
    initial_state = log.configs.select(
        F.col("id").alias("config_id"),
        capture_uid().alias("connector"),
        (stored_status() == RUNNING).cast("bigint").alias("step"),
    )
    connector_deltas = skew_join(
        config_deltas, initial_state.drop("step"), ["config_id"], like=log.commands
    )
    all_deltas = initial_state.unionByName(connector_deltas, allowMissingColumns=True)
    return all_deltas.groupBy("connector", "at").agg(F.sum("step").alias("step"))


def _status_indicator(col_name: str, status: str) -> Column:
    return (F.col(col_name) == status).cast("bigint")
