"""Operational reports, alerts and forecasts for CDC captures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import anomalies, availability, models, traffic
from rowtide.plans.common import (
    read_command_log,
    resolve_output_folder,
    read_raw_records,
    read_raw_stream,
    read_records_for_parsing,
)
from rowtide.sources.files import read_table, read_tables
from rowtide.streaming.monitors import HourlyCounts, MassDeleteAlerts, SilenceAlerts

# The default reporting period is four weeks; models are trained on the first three.
FIRST_DAY = date(2025, 3, 3)
HOLDOUT_DAY = date(2025, 3, 24)
LAST_DAY = date(2025, 3, 30)


def op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured events per table and operation.

    The difference between `records` and distinct `changes` is the number of duplicate deliveries.
    """
    return traffic.count_operations(read_records_for_parsing(spark, data_dir))


def snapshot_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's initial load: size, duration and changes received before it finished.

    Redeliveries are not counted. If `early_changes` is nonzero, a consumer that applies records in
    arrival order can overwrite a change with a stale snapshot row.
    """
    return traffic.summarize_initial_loads(read_records_for_parsing(spark, data_dir))


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per capture with its status, traffic, errors and uncommitted backlog.

    Health is the first match of: FAILED, OFF, SILENT (no records for over a day, measured by feed
    timestamps), BEHIND (records past the committed offset) or OK.
    """
    configs = read_command_log(spark, data_dir).applied()
    commits = read_table(spark, data_dir, "offset_commits")
    return traffic.summarize_health(
        configs, read_records_for_parsing(spark, data_dir), commits
    )


def distinct_rows_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct changed rows per day and per week, for sizing merges.

    Merge cost depends on affected rows rather than record count. `rows_7d` covers the business day
    and the preceding six. Both estimates use cardinality sketches and are typically within 1%.
    """
    estimates = traffic.estimate_changed_rows(
        read_records_for_parsing(spark, data_dir), span_days=7
    )
    return estimates.withColumnRenamed("rows_span", "rows_7d")


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each capture's lag behind its source.

    Snapshot reads and records without a source timestamp are excluded. Negative lag indicates clock
    skew. The minimum and maximum are exact; the percentiles are approximate.
    """
    return traffic.compute_lag_percentiles(read_records_for_parsing(spark, data_dir))


def hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that each account for at least 5% of their table's changes.

    These rows, often counters, are a bottleneck for consumers that process by key. Counts are
    exact, and tables with fewer than 50 changes are excluded.
    """
    return traffic.find_hot_keys(read_records_for_parsing(spark, data_dir))


def daily_uptime(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute each capture's daily time in the running and failed states.

    Used for availability reports. Returns one row per configuration and UTC day in the inclusive
    range. If a command's timestamp goes backwards, it is clamped to that of the previous command.
    """
    return availability.uptime_by_day(
        read_command_log(spark, data_dir), first_day, last_day
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed starts into incidents and compute the time to recovery for each.

    An incident runs from the first failure to the next successful start. `recovered_at` is null for
    ongoing incidents.
    """
    return availability.find_failure_episodes(read_command_log(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text error messages by cause and report the impact of each.

    Messages that differ only in quoted values, numbers or stack traces are normalized to one cause,
    which helps prioritize fixes.
    """
    return availability.count_failure_causes(
        *read_tables(spark, data_dir, "run_commands", "status_updates")
    )


def windowed_op_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count streamed records by event-time hour, database and operation, separating late data.

    A record is late if it arrives two hours or more after its window starts. No records are
    dropped, so `counts` also shows how many a watermark would have discarded.
    """
    out = resolve_output_folder(spark, out)
    counter = HourlyCounts(spark, out)
    counter.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return counter.counts.read()


def mass_delete_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Alert when a table is truncated or has ten or more rows deleted within ten minutes.

    This catches a runaway statement while it can still be undone. Windows slide every five minutes,
    and redeliveries are not counted. Writes `alerts`.
    """
    out = resolve_output_folder(spark, out)
    monitor = MassDeleteAlerts(spark, out)
    monitor.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return monitor.alerts.read()


def silence_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Alert when a capture delivers no records for more than a day.

    Any record, including a heartbeat, counts as activity. A row in `alerts` has a null
    `silent_until` while the capture remains inactive.
    """
    out = resolve_output_folder(spark, out)
    monitor = SilenceAlerts(spark, out)
    arrivals = read_raw_stream(spark, data_dir, whole_backlog=True).select(
        "connector", "received_at"
    )
    monitor.catch_up(arrivals, f"{out}/progress")
    return monitor.alerts.read()


def change_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY, weeks: int = 3
) -> DataFrame:
    """Forecast each capture's daily record count for the week after the training period.

    Used for capacity planning. For model evaluation, the `forecast` is returned alongside the
    `baseline` (the daily mean) and the `actual` volume.
    """
    return models.forecast_volume(read_raw_records(spark, data_dir), first_day, weeks)


def start_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DAY
) -> DataFrame:
    """Predict the failure probability of each start on or after the cutoff, using only prior data.

    Operators can review captures with a high `p_fail` before a bulk restart. `failed` is the actual
    outcome.
    """
    return models.predict_start_failures(
        *read_tables(spark, data_dir, "run_commands", "cdc_config"), cutoff
    )


def table_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster captured tables into four groups by their mix of inserts, updates and deletes.

    Append-only, update-heavy and queue-like tables have different storage needs. Tables with fewer
    than ten changes are excluded, and cluster ids are arbitrary.
    """
    return models.cluster_workloads(read_records_for_parsing(spark, data_dir))


def change_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a table's traffic spiked, dropped or changed its operation mix.

    Each table is compared with its own baseline and daily seasonality, so no manual thresholds are
    needed. A period of inactivity is one row, however many `hours` it lasts. `score` is roughly the
    number of standard deviations from the expected traffic.
    """
    return anomalies.detect_hourly_anomalies(read_records_for_parsing(spark, data_dir))
