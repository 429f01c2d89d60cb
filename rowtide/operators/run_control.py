"""Derive each capture's status from the start/stop command log and worker reports.

The state machine does not need a sequential fold. Regardless of earlier state, a capture is running
after a `start_ok` and not running after a `stop`, and no other command changes whether it runs. The
most recent of those two commands therefore determines whether a new command is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import UNSUPPORTED, capture_uid, is_runnable
from rowtide.model import (
    FAILED,
    INIT,
    RUNNING,
    START_FAIL,
    START_OK,
    START_COMMANDS,
    STATUSES,
    STOP,
    STOPPED,
)
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, previous


def stored_status() -> Column:
    return F.coalesce("running_status", F.lit(INIT))


class CommandLog:
    """Start and stop commands, applied in `seq` order to the previously stored configurations."""

    def __init__(self, commands: DataFrame, configs: DataFrame):
        self.commands = commands
        self.configs = configs
        self.timeline = Timeline.of(commands, ["config_id"], "seq")

    def effective(self) -> DataFrame:
        """Return the accepted commands with their resulting `to_status` and `msg`."""
        accepted = self._judged().where(
            F.col("config_id").isNotNull() & F.col("to_status").isNotNull()
        )
        return accepted.withColumn(
            "msg", F.when(F.col("cmd") == START_FAIL, F.col("msg"))
        )

    def transitions(self) -> DataFrame:
        """Return every status transition, including repeated failures."""
        return self._with_status_before(self.effective()).select(
            "seq",
            "config_id",
            F.col("status_before").alias("from_status"),
            "to_status",
            "msg",
            "issued_at",
        )

    def verdicts(self) -> DataFrame:
        """Return every command with the prior status and a `verdict`: OK or a rejection reason."""
        cmd = F.col("cmd")
        verdict = (
            F.when(
                F.col("config_id").isNull()
                | cmd.isNull()
                | ~cmd.isin(*START_COMMANDS, STOP),
                "INVALID",
            )
            .when(F.col("stored_status").isNull(), "NOT_FOUND")
            .when(cmd.isin(*START_COMMANDS) & F.col("was_running"), "ALREADY_RUNNING")
            .when(~F.col("runnable"), UNSUPPORTED)
            .when(F.col("to_status").isNull(), "NOT_STARTED")
            .otherwise("OK")
        )
        return self._with_status_before(self._judged()).select(
            "seq", "config_id", "cmd", "status_before", verdict.alias("verdict")
        )

    def applied(self) -> DataFrame:
        """Return the configurations with their final status and message.

        Also adds the number of accepted commands (`effective`), and `last_seq` and
        `last_issued_at` from the latest one.
        """
        by_config = self.effective().groupBy(F.col("config_id").alias("id"))
        latest = by_config.agg(
            F.count("*").alias("effective"),
            F.max("seq").alias("last_seq"),
            F.max_by("issued_at", "seq").alias("last_issued_at"),
            F.max_by("to_status", "seq").alias("last_status"),
            F.max_by("msg", "seq").alias("last_msg"),
        )
        final_columns = {
            "running_status": F.coalesce("last_status", stored_status()),
            "msg": F.when(F.col("last_seq").isNull(), F.col("msg")).otherwise(
                F.col("last_msg")
            ),
            "effective": F.zeroifnull("effective"),
        }
        joined = self.configs.join(latest, "id", "left")
        return joined.withColumns(final_columns).drop("last_status", "last_msg")

    def unaddressed(self) -> DataFrame:
        """Return the commands whose `config_id` is null or unknown."""
        config_ids = self.configs.select(F.col("id").alias("config_id"))
        return skew_join(self.commands, config_ids, ["config_id"], "anti")

    def _judged(self) -> DataFrame:
        """Return each command with its configuration's `stored_status` and resulting `to_status`.

        Each configuration is unioned into the timeline as a row before its commands to avoid a join.
        """
        config = F.struct(
            stored_status().alias("stored_status"), is_runnable().alias("runnable")
        )
        initial_state = self.configs.select(
            F.col("id").alias("config_id"), config.alias("config")
        )
        scanned = self.timeline.scan(
            self.commands.unionByName(initial_state, allowMissingColumns=True),
            config=previous(F.col("config")),
            left_running=previous(_is_running_after_command()),
        )
        cmd, runnable = F.col("cmd"), F.col("runnable")
        was_running = F.coalesce(
            F.when(runnable, F.col("left_running")), F.col("stored_status") == RUNNING
        )
        to_status = (
            F.when(F.col("was_running"), F.when(cmd == STOP, STOPPED))
            .when(cmd == START_OK, RUNNING)
            .when(cmd == START_FAIL, FAILED)
        )
        return (
            scanned.where(F.col("seq").isNotNull())
            .select("*", "config.*")
            .withColumn("was_running", was_running)
            .withColumn("to_status", F.when(runnable, to_status))
        )

    def _with_status_before(self, evaluated: DataFrame) -> DataFrame:
        scanned = self.timeline.scan(
            evaluated, status_before=previous(F.col("to_status"))
        )
        return scanned.withColumn(
            "status_before", F.coalesce("status_before", "stored_status")
        )


def find_duplicate_starts(commands: DataFrame, configs: DataFrame) -> DataFrame:
    """Find start commands for a connector already running under any of its configurations."""
    runnable = configs.where(is_runnable()).withColumn("uid", capture_uid())
    initial_state = runnable.groupBy("uid").agg(
        F.bool_or(stored_status() == RUNNING).alias("leaves_live")
    )
    uids = runnable.select(F.col("id").alias("config_id"), "uid")
    commands_with_uid = skew_join(
        commands.select("seq", "config_id", "cmd"), uids, ["config_id"]
    )
    history = commands_with_uid.withColumn("leaves_live", _is_running_after_command())
    history = materialize(history.unionByName(initial_state, allowMissingColumns=True))

    timeline = Timeline.of(history, ["uid"], "seq")
    history = timeline.scan(history, was_live=previous(F.col("leaves_live")))
    is_new_start = (F.col("cmd") == START_OK) & ~F.col("was_live")
    history = timeline.scan(
        history, live_since_seq=previous(F.when(is_new_start, F.col("seq")))
    )
    duplicates = history.where(F.col("cmd").isin(*START_COMMANDS) & F.col("was_live"))
    return duplicates.select("seq", "config_id", "uid", "live_since_seq")


def get_latest_reports(updates: DataFrame) -> DataFrame:
    """Return each `id`'s latest `report` with a valid status and its count of valid `updates`."""
    report = F.struct("update_id", "running_status", "msg", "reported_at")
    valid = updates.where(F.col("running_status").isin(*STATUSES))
    return valid.groupBy(F.col("config_id").alias("id")).agg(
        F.max_by(report, "update_id").alias("report"),
        F.count_distinct("update_id").alias("updates"),
    )


def merge_reports(configs: DataFrame, updates: DataFrame) -> DataFrame:
    """Update configurations with the latest report's status, message and time, including nulls."""
    column_to_field = {
        "running_status": "running_status",
        "msg": "msg",
        "updated_at": "reported_at",
    }
    report = F.col("report")
    merged_columns = {
        column: F.when(report.isNull(), F.col(column)).otherwise(report[field])
        for column, field in column_to_field.items()
    }
    joined = configs.join(get_latest_reports(updates), "id", "left")
    return joined.withColumns(
        merged_columns | {"updates": F.zeroifnull("updates")}
    ).drop("report")


def find_invalid_reports(configs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct reports that cannot be merged, with the reason in `problem`."""
    config_ids = configs.select(
        F.col("id").alias("config_id"), F.lit(True).alias("known")
    )
    is_valid = F.col("running_status").isin(*STATUSES).eqNullSafe(True)
    problem = F.when(F.col("known").isNull(), "UNKNOWN_ID").when(
        ~is_valid, "INVALID_STATUS"
    )
    checked = skew_join(updates, config_ids, ["config_id"], "left").withColumn(
        "problem", problem
    )
    return checked.drop("known").where(F.col("problem").isNotNull()).distinct()


def detect_status_drift(command_log: CommandLog, updates: DataFrame) -> DataFrame:
    """Find captures whose latest reported status differs from the one derived from the commands."""
    is_older = F.col("report.reported_at") < F.col("last_issued_at")
    joined = command_log.applied().join(get_latest_reports(updates), "id")
    return joined.where(
        F.col("running_status") != F.col("report.running_status")
    ).select(
        F.col("id").alias("config_id"),
        F.col("running_status").alias("expected"),
        F.col("report.running_status").alias("reported"),
        "report.update_id",
        "report.msg",
        F.coalesce(is_older, F.lit(False)).alias("report_is_older"),
    )


def _is_running_after_command() -> Column:
    return F.when(F.col("cmd") == START_OK, True).when(F.col("cmd") == STOP, False)
