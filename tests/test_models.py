"""Tests for ML models on holdout data and on traffic with injected anomalies."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.operators import anomalies, models
from rowtide.plans import monitoring
from rowtide.sources.files import read_tables
from tests.support import (
    MONDAY,
    timestamp_at,
    make_envelope,
    form,
    make_df,
    make_record,
    records,
    collect_rows,
    run_sql,
    collect_values,
)


def test_forecast_error_is_within_baseline_tolerance_on_holdout_week(spark, sample_dir):
    rows = collect_rows(
        monitoring.change_volume_forecast(spark, sample_dir),
        "actual",
        "baseline",
        "forecast",
    )
    actual, baseline, forecast = np.array(rows).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= 1.1 * np.linalg.norm(baseline - actual)


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_out_of_range_days(
    spark,
):
    volumes = {day: 10 if day % 7 > 4 else 100 for day in range(21)} | {-1: 999, 21: 3}

    def run_forecast(daily_volumes):
        rows = [
            make_record(0, None, received_at=timestamp_at(days=day))
            for day, n in daily_volumes.items()
            for _ in range(n)
        ]
        forecast_df = models.forecast_volume(
            make_df(spark, "cdc_records", rows), MONDAY.date(), 3
        )
        return [
            predicted for _, predicted in collect_rows(forecast_df, "day", "forecast")
        ]

    assert run_forecast(volumes) == pytest.approx([100] * 5 + [10] * 2)
    assert run_forecast(volumes | {2: 9000})[2] < 200


def test_failure_predictions_outperform_base_rate(spark, sample_dir):
    query = """
        SELECT avg((cmd = 'start_fail')::INT) AS share FROM run_commands
        WHERE cmd IN ('start_ok', 'start_fail') AND issued_at < DATE '2025-03-24'
          AND config_id IN (SELECT id FROM cdc_config)
    """
    base_rate = run_sql(sample_dir, query)[0]["share"]
    failed, p_fail = np.array(
        collect_rows(
            monitoring.start_failure_model(spark, sample_dir), "failed", "p_fail"
        )
    ).T
    assert ((0 <= p_fail) & (p_fail <= 1)).all()
    assert np.mean((p_fail - failed) ** 2) <= 0.9 * np.mean((base_rate - failed) ** 2)


def test_failure_predictions_do_not_leak_current_or_future_labels(spark, awkward_dir):
    commands, configs = read_tables(spark, awkward_dir, "run_commands", "cdc_config")

    def predict(commands_df):
        return dict(
            collect_rows(
                models.predict_start_failures(commands_df, configs, date(2025, 3, 24)),
                "seq",
                "p_fail",
            )
        )

    before = predict(commands)
    cutoff_seq = sorted(before)[len(before) // 2]
    is_flipped = (F.col("seq") >= cutoff_seq) & (F.col("issued_at") >= "2025-03-24")
    flipped_df = commands.where(is_flipped).replace(
        {"start_ok": "start_fail", "start_fail": "start_ok"}
    )
    after = predict(commands.where(~is_flipped).union(flipped_df))
    assert after != before
    assert all(
        after[seq] == pytest.approx(before[seq]) for seq in before if seq <= cutoff_seq
    )


def test_starts_are_scored_even_without_history(spark):
    commands = make_df(spark, "run_commands", [(1, 1, "start_ok", None, MONDAY)])
    configs = make_df(spark, "cdc_config", [form("a", id=1, hostname=None)])
    assert collect_values(
        models.predict_start_failures(commands, configs, MONDAY.date()), "p_fail"
    ) == [0.5]


def test_workload_clusters_are_compact_and_converged(spark, sample_dir):
    clusters_df = monitoring.table_workload_clusters(spark, sample_dir)
    matrix = np.array(
        collect_rows(
            clusters_df, "create_share", "update_share", "delete_share", "cluster"
        )
    )
    points = matrix[:, :3]
    labels = matrix[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.02).all()
    assert (
        np.sum(assigned_distances**2) <= np.sum((points - points.mean(axis=0)) ** 2) / 4
    )


@pytest.mark.parametrize(
    "mixes", [["c", "c"], ["c", "u", "u"], ["c", "c", "u", "d", "cu"]]
)
def test_few_distinct_operation_mixes_get_separate_clusters(spark, mixes):
    values = [
        make_envelope(op, table=f"t{n}")
        for n, mix in enumerate(mixes)
        for op in mix * 10
    ]
    labels = [
        label
        for _, label in collect_rows(
            models.cluster_workloads(records(spark, *values)), "tbl", "cluster"
        )
    ]
    assert len(set(labels)) == len(set(zip(mixes, labels))) == len(set(mixes))


def test_detects_injected_anomalies_and_ignores_daily_peak(spark):
    ops_by_hour = {
        hour: "cuuu" * (25 if hour % 24 == 9 else 10) for hour in range(14 * 24)
    }
    ops_by_hour |= {100: "cuuu" * 100, 200: "", 300: "d" * 40}
    rows = [
        make_record(0, make_envelope(op), received_at=timestamp_at(hours=hour))
        for hour, mix in ops_by_hour.items()
        for op in mix
    ]
    anomalies_df = anomalies.detect_hourly_anomalies(
        make_df(spark, "cdc_records", rows)
    )
    assert collect_rows(anomalies_df, "hour_start", "kind") == [
        (timestamp_at(hours=100), "SURGE"),
        (timestamp_at(hours=200), "DROP"),
        (timestamp_at(hours=300), "MIX"),
    ]


def test_detects_outage_in_low_volume_table_and_ignores_idle_nights(spark):
    rates = {
        "steady": lambda hour: 0 if 100 <= hour < 172 else 9,
        "by_day": lambda hour: 9 if 8 <= hour % 24 < 20 else 0,
        "ended": lambda hour: int(hour < 250),
        "rare": lambda hour: int(hour % 100 == 0),
    }
    rows = [
        make_record(0, make_envelope(table=table), received_at=timestamp_at(hours=hour))
        for table, rate in rates.items()
        for hour in range(14 * 24)
        for _ in range(rate(hour))
    ]
    anomalies_df = anomalies.detect_hourly_anomalies(
        make_df(spark, "cdc_records", rows)
    )
    assert collect_rows(anomalies_df, "tbl", "hour_start", "hours", "kind") == [
        ("ended", timestamp_at(hours=250), 86, "DROP"),
        ("steady", timestamp_at(hours=100), 72, "DROP"),
    ]


def test_detects_partial_volume_drop_and_ignores_low_weekend_traffic(spark):
    rates = {
        "throttled": lambda hour: 2 if 48 <= hour < 96 else 9,
        "weekdays": lambda hour: 9 if hour // 24 % 7 < 5 else 2,
    }
    rows = [
        make_record(0, make_envelope(table=table), received_at=timestamp_at(hours=hour))
        for table, rate in rates.items()
        for hour in range(21 * 24)
        for _ in range(rate(hour))
    ]
    anomalies_df = anomalies.detect_hourly_anomalies(
        make_df(spark, "cdc_records", rows)
    )
    assert collect_rows(
        anomalies_df, "tbl", "hour_start", "hours", "kind", "records"
    ) == [
        ("throttled", timestamp_at(days=2), 24, "DROP", 48),
        ("throttled", timestamp_at(days=3), 24, "DROP", 48),
    ]
