"""Control plane jobs: configurations, start/stop commands and statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import configs, run_control
from rowtide.plans.common import read_command_log, resolve_output_folder
from rowtide.sinks.table import Table
from rowtide.sources.files import read_table, read_tables, stream_table
from rowtide.streaming.monitors import StatusTransitions
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize


def config_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all configurations with their status after applying commands, with passwords masked.

    No filter is applied, so invalid, conflicting and deleted configurations are included.
    """
    command_log = read_command_log(spark, data_dir)
    return configs.mask_passwords(
        command_log.applied().select(command_log.configs.drop("deleted_at").columns)
    )


def config_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editable form of every configuration referenced by a command.

    Used to populate edit forms in bulk. Passwords are masked, and unknown ids are ignored.
    """
    stored_configs, commands = read_tables(
        spark, data_dir, "cdc_config", "run_commands"
    )
    referenced_ids = commands.select("config_id").toDF("id").distinct()
    return configs.editable_forms(stored_configs.join(referenced_ids, "id", "semi"))


def connector_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handler, connector name, topics and include list for each configuration.

    Only MySQL sources have a handler. The name excludes host and port, so it can collide across
    configurations.
    """
    return configs.deployment_settings(read_table(spark, data_dir, "cdc_config"))


def validate_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, blank or unknown fields in submitted configurations.

    Returns one row per violation so that all can be fixed at once. Values are omitted because they
    may contain secrets.
    """
    return configs.find_violations(read_table(spark, data_dir, "config_requests"))


def config_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored configurations that duplicate the name or location of an earlier one.

    These would be rejected if submitted now, so they are candidates for cleanup. A location is
    host, port, database and table; `first_id` is the first configuration to use the value.
    """
    return configs.find_conflicts(read_table(spark, data_dir, "cdc_config"))


def config_save(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save submitted configurations in bulk, with the same outcomes as sequential processing.

    The outcome is INVALID, NAME_TAKEN, LOCATION_TAKEN or SAVED. A rejected request never blocks a
    later one. Writes `configs` and `refused` (without passwords). Reruns create no duplicates.
    """
    out = resolve_output_folder(spark, out)
    stored_configs, requests = read_tables(
        spark, data_dir, "cdc_config", "config_requests"
    )
    config_table = Table(spark, f"{out}/configs")
    config_table.seed(configs.to_saved_configs(stored_configs))
    return configs.save_requests(
        requests, config_table, Table(spark, f"{out}/refused")
    ).drop("config_id")


def run_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply all start/stop commands and write the configurations with their resulting status.

    A start is accepted unless the capture is running, and a stop only if it is. Both are rejected
    for unsupported source types. `effective` counts accepted commands. Writes `configs`, and
    commands with unknown configuration ids to `unaddressed`.
    """
    out = resolve_output_folder(spark, out)
    command_log = read_command_log(spark, data_dir)
    statuses = command_log.applied().select(
        "id", "running_status", "msg", "effective", "last_seq"
    )
    return run_concurrently(
        lambda: _store_configs(command_log.configs, statuses, out),
        lambda: Table(spark, f"{out}/unaddressed").replace(command_log.unaddressed()),
    )[0]


def status_update(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the latest valid worker status report into each configuration.

    The message is always overwritten, so a recovery clears the previous error. Writes `configs`,
    and reports with an unknown id or status to `unusable`.
    """
    out = resolve_output_folder(spark, out)
    stored_configs, updates = read_tables(
        spark, data_dir, "cdc_config", "status_updates"
    )
    merged_configs = run_control.merge_reports(stored_configs, updates)
    statuses = merged_configs.select(
        "id", "running_status", "msg", "updated_at", "updates"
    )
    invalid_reports = run_control.find_invalid_reports(stored_configs, updates)
    return run_concurrently(
        lambda: _store_configs(stored_configs, statuses, out),
        lambda: Table(spark, f"{out}/unusable").replace(invalid_reports),
    )[0]


def command_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of commands, with the prior status and the outcome of each.

    A rejected command shows the reason: it was INVALID, its configuration was NOT_FOUND or
    UNSUPPORTED, or the capture was ALREADY_RUNNING or NOT_STARTED.
    """
    return read_command_log(spark, data_dir).verdicts()


def dup_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find start commands for connectors that were already running under any configuration.

    These are no-ops, which is easy to miss when two configurations share a connector name.
    `live_since_seq` is the command that started the connector, or null if it was running initially.
    """
    return run_control.find_duplicate_starts(
        *read_tables(spark, data_dir, "run_commands", "cdc_config")
    )


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures whose reported status differs from the status derived from their commands.

    This detects captures that failed after a successful start. If `report_is_older` is true, the
    worker may simply not have reported since the last command.
    """
    return run_control.detect_status_drift(
        read_command_log(spark, data_dir), read_table(spark, data_dir, "status_updates")
    )


def status_transitions_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Consume the command stream and publish each status transition.

    Dashboards and alerts can subscribe to `transitions` instead of polling. Commands that arrive
    out of order for their configuration are written to `quarantine`.
    """
    out = resolve_output_folder(spark, out)
    monitor = StatusTransitions(spark, out, read_table(spark, data_dir, "cdc_config"))
    commands = stream_table(spark, data_dir, "run_commands", whole_backlog=True)
    monitor.catch_up(commands, f"{out}/progress")
    return monitor.transitions.read()


def _store_configs(
    stored_configs: DataFrame, statuses: DataFrame, out: str
) -> DataFrame:
    """Write updated configurations and return the statuses. Only `configs` receives passwords."""
    statuses = materialize(statuses)
    updated_configs = stored_configs.drop(*statuses.drop("id").columns).join(
        statuses, "id"
    )
    Table(stored_configs.sparkSession, f"{out}/configs").replace(
        updated_configs.select(stored_configs.columns)
    )
    return statuses
