"""Operational metrics on the raw feed for monitoring captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import capture_uid
from rowtide.functions.text import digest
from rowtide.functions.times import HOUR_US, epoch_micros, epoch_millis, source_day
from rowtide.model import EDIT_OPS, FAILED, FAULTY, READ, ROW_OPS, RUNNING
from rowtide.operators.envelopes import classify, events
from rowtide.operators.offsets import is_pending, get_resume_points
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import materialize_for_size_stats, skew_join

_TABLE_KEY = ["db", "tbl"]
# Exact up to 2^14 keys, with a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14
# The relative rank error of a reported percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def count_operations(records: DataFrame) -> DataFrame:
    """Count delivered `records` and distinct `changes` per table and operation."""
    return (
        events(records)
        .groupBy(*_TABLE_KEY, "op")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct("pos", "record_key")).alias("changes"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def summarize_initial_loads(records: DataFrame) -> DataFrame:
    """Summarize each table's snapshot: size, duration and changes received before it ended."""
    load_key = ["connector", *_TABLE_KEY]
    content_hash = digest("pos", "record_key", "value").alias("content")
    deduplicated = materialize(
        events(records, ROW_OPS, _TABLE_KEY)
        .groupBy(*load_key, (F.col("op") == READ).alias("is_read"), content_hash)
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by("received_at", "record_id").alias("received_at"),
        )
        .drop("content")
    )
    is_read = F.col("is_read")
    received_at = F.col("received_at")
    loads = deduplicated.groupBy(*load_key).agg(
        F.count_if(is_read).alias("snapshot_rows"),
        F.min(F.when(is_read, received_at)).alias("began_at"),
        F.max(F.when(is_read, received_at)).alias("ended_at"),
        F.min(F.when(~is_read, received_at)).alias("first_change_at"),
        F.max(F.when(is_read, F.col("record_id"))).alias("last_read_id"),
    )
    loads = materialize_for_size_stats(loads.where(F.col("last_read_id").isNotNull()))
    changes = deduplicated.where(~is_read).select(*load_key, "record_id")
    early_counts = (
        skew_join(changes, loads, load_key)
        .where(F.col("record_id") < F.col("last_read_id"))
        .groupBy("last_read_id")
        .agg(F.count("*").alias("early_changes"))
    )
    return (
        loads.join(early_counts, "last_read_id", "left")
        .fillna(0, "early_changes")
        .drop("last_read_id")
    )


def summarize_health(
    configs: DataFrame, records: DataFrame, commits: DataFrame, max_idle_hours: int = 24
) -> DataFrame:
    """Summarize traffic, errors and backlog per configuration, given current statuses."""
    is_error = (F.col("outcome") == FAULTY).alias("is_error")
    classified = classify(records).select("connector", "pos", "received_at", is_error)
    traffic = materialize(
        skew_join(
            classified,
            materialize_for_size_stats(get_resume_points(commits)),
            ["connector"],
            "left",
            like=records,
        )
        .groupBy("connector")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_error").alias("errors"),
            F.count_if(is_pending()).alias("backlog"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    as_of_us = traffic.agg(epoch_micros(F.max("last_received_at"))).scalar()
    status = F.col("running_status")
    last_seen_us = epoch_micros(F.col("last_received_at"))
    health = (
        F.when(status == FAILED, "FAILED")
        .when(status != RUNNING, "OFF")
        .when(
            last_seen_us.isNull()
            | (as_of_us - last_seen_us > max_idle_hours * HOUR_US),
            "SILENT",
        )
        .when(F.col("backlog") > 0, "BEHIND")
        .otherwise("OK")
    )
    counts = [
        F.zeroifnull(name).alias(name) for name in ("records", "errors", "backlog")
    ]
    captures = configs.select("id", status, capture_uid().alias("connector"))
    return skew_join(captures, traffic, ["connector"], "left").select(
        F.col("id").alias("config_id"),
        status,
        *counts,
        "last_received_at",
        health.alias("health"),
    )


def estimate_changed_rows(records: DataFrame, span_days: int = 7) -> DataFrame:
    """Estimate each table's distinct changed rows, daily (`rows_day`) and rolling (`rows_span`).

    Theta sketches depend only on the set of keys, so ordering and redelivery do not affect the
    estimates. The rolling estimate unions the daily sketches of the trailing `span_days` days.
    """
    daily = (
        events(records, EDIT_OPS, [*_TABLE_KEY, "ts_ms", "record_key"])
        .groupBy(*_TABLE_KEY, source_day(F.col("ts_ms")).alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg(F.xxhash64("record_key"), _SKETCH_LOG_SIZE).alias(
                "keys"
            ),
        )
    )
    is_same_day = F.col("ahead") == 0
    return (
        daily.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(span_days - 1))))
        .groupBy(*_TABLE_KEY, F.date_add("day", "ahead").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("records"))).alias("records"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("keys"))).alias(
                "rows_day"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("keys", _SKETCH_LOG_SIZE)).alias(
                "rows_span"
            ),
        )
        .where(F.col("records").isNotNull())
    )


def compute_lag_percentiles(records: DataFrame) -> DataFrame:
    """Compute percentiles of the lag from source change to arrival per connector, in milliseconds."""
    lag = F.try_subtract(epoch_millis(F.col("received_at")), "ts_ms")
    lags = (
        events(records, EDIT_OPS)
        .where(F.col("ts_ms") > 0)
        .select("connector", lag.alias("lag"))
    )
    percentiles = (50, 95, 99)
    lag_percentiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return lags.groupBy("connector").agg(
        F.count("*").alias("records"),
        F.min("lag").alias("min_ms"),
        *[
            lag_percentiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ],
        F.max("lag").alias("max_ms"),
    )


def find_hot_keys(
    records: DataFrame, min_percent: int = 5, min_table_records: int = 50
) -> DataFrame:
    """Find keys that make up at least `min_percent` of their table's changes, using exact counts."""
    by_key = events(records, EDIT_OPS, [*_TABLE_KEY, "record_key"]).groupBy(
        *_TABLE_KEY, "record_key"
    )
    by_key = materialize(by_key.agg(F.count("*").alias("key_records")))
    by_table = by_key.groupBy(*_TABLE_KEY).agg(
        F.sum("key_records").alias("table_records")
    )
    scaled_count = F.col("key_records") * 100
    candidates = by_key.where(scaled_count >= min_percent * min_table_records)
    eligible_tables = materialize_for_size_stats(
        by_table.where(F.col("table_records") >= min_table_records)
    )
    return skew_join(candidates, eligible_tables, _TABLE_KEY).where(
        scaled_count >= min_percent * F.col("table_records")
    )
