"""Models trained on the change feed and command log for capacity planning and early warning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal
from rowtide.model import CREATE, DELETE, EDIT_OPS, START_FAIL, START_COMMANDS, UPDATE
from rowtide.operators.envelopes import events
from rowtide.operators.rhythms import array_sum, smooth_seasonality
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, previous, running_count

# Weight, in records, of the global weekly seasonality used as each connector's prior.
_SEASONALITY_PRIOR_RECORDS = 100
# Daily volume above this multiple of a connector's median, plus the slack, is a one-off burst.
_BURST_FACTOR, _BURST_SLACK = 3, 8

_OP_SHARE_COLUMNS = {
    CREATE: "create_share",
    UPDATE: "update_share",
    DELETE: "delete_share",
}


def forecast_volume(
    records: DataFrame, start_date: date, training_weeks: int, horizon_days: int = 7
) -> DataFrame:
    """Forecast each connector's records per UTC day, trained on `training_weeks` from `start_date`.

    The forecast is a level times a weekday share. One-off bursts such as snapshots are clipped
    before either is estimated, and low-traffic connectors are smoothed towards the global weekly
    seasonality. `baseline` is the unclipped daily mean and `actual` is the observed volume.
    """
    training_days = 7 * training_weeks
    day_index = F.col("number")
    volumes = _daily_volumes(records, start_date, training_days + horizon_days)
    baselines = materialize(
        _with_weekly_baseline(volumes, training_days).where(F.col("baseline") > 0)
    )
    seasonality = smooth_seasonality(baselines, "week", 7, _SEASONALITY_PRIOR_RECORDS)
    forecast_days = F.explode(F.sequence(F.lit(training_days), F.size("volumes") - 1))
    return baselines.select(
        "*", seasonality.alias("rhythm"), forecast_days.alias("number")
    ).select(
        "connector",
        F.date_add(F.lit(start_date), day_index).alias("day"),
        F.col("volumes")[day_index].alias("actual"),
        "baseline",
        (F.col("rhythm")[day_index % 7] / training_weeks).alias("forecast"),
    )


def predict_start_failures(
    commands: DataFrame, configs: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure probability `p_fail` of each start issued on or after `cutoff`.

    A logistic regression is trained on starts before the cutoff, using prior outcomes for the same
    configuration and host as features. To prevent label leakage, features use only starts with a
    lower `seq`, and training features use only other training starts.
    """
    hosts = configs.select(F.col("id").alias("config_id"), "hostname")
    starts = skew_join(
        commands.where(F.col("cmd").isin(*START_COMMANDS)), hosts, ["config_id"]
    ).select(
        "seq",
        "config_id",
        "hostname",
        (F.col("cmd") == START_FAIL).alias("failed"),
        (F.col("issued_at").cast("date") < cutoff).alias("is_training"),
    )
    # Duplicate training starts: one copy for training and one as history for the scoring set.
    view_flags = F.when(F.col("is_training"), F.lit([True, False])).otherwise(
        F.lit([False])
    )
    starts = materialize(starts.withColumn("training_view", F.explode(view_flags)))
    for group_key in ("config_id", "hostname"):
        starts = materialize(_with_start_history_features(starts, group_key))
    features = array_to_vector(F.concat("config_id_record", "hostname_record"))
    starts = starts.withColumn("features", features)

    training_set = starts.where("training_view").withColumn(
        "label", F.col("failed").cast("double")
    )
    scoring_set = starts.where(~F.col("is_training"))
    failures, attempts = training_set.agg(F.count_if("failed"), F.count("*")).first()
    if 0 < failures < attempts:
        scoring_set = (
            LogisticRegression(regParam=0.01, tol=1e-3)
            .fit(training_set)
            .transform(scoring_set)
        )
        p_fail = vector_to_array(F.col("probability"))[1]
    else:
        p_fail = F.lit((failures + 1) / (attempts + 2))
    return scoring_set.select("seq", "config_id", "failed", p_fail.alias("p_fail"))


def cluster_workloads(
    records: DataFrame,
    num_clusters: int = 4,
    min_records: int = 10,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Cluster tables by their share of each operation, using the lowest-cost k-means run."""
    shares = [
        F.avg((F.col("op") == op).cast("double")).alias(name)
        for op, name in _OP_SHARE_COLUMNS.items()
    ]
    tables = materialize(
        events(records, EDIT_OPS, ["db", "tbl"])
        .groupBy("db", "tbl")
        .agg(*shares, F.count("*").alias("records"))
        .where(F.col("records") >= min_records)
        .drop("records")
    )
    features = F.array(*_OP_SHARE_COLUMNS.values())
    sample_points = [
        point for (point,) in tables.select(features).distinct().take(num_clusters + 1)
    ]
    if len(sample_points) <= num_clusters:
        position = F.array_position(
            array_literal(sorted(sample_points), "array<double>"), features
        )
        return tables.withColumn("cluster", (position - 1).cast("int"))

    training_set = tables.withColumn("features", array_to_vector(features))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster")
        for seed in seeds
    ]
    models = run_concurrently(
        *[partial(estimator.fit, training_set) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_set).drop("features")


def _daily_volumes(records: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Return each connector's daily record counts from `start_date` as a `volumes` array."""
    day_index = F.datediff(F.col("received_at").cast("date"), F.lit(start_date))
    day_indices = F.sequence(F.lit(0), F.lit(num_days - 1))
    volumes = F.transform(day_indices, lambda day: F.zeroifnull(F.col("counts")[day]))
    return (
        records.where(day_index.between(0, num_days - 1))
        .groupBy("connector", day_index.alias("number"))
        .count()
        .groupBy("connector")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias(
                "counts"
            )
        )
        .select("connector", volumes.alias("volumes"))
    )


def _with_weekly_baseline(volumes: DataFrame, training_days: int) -> DataFrame:
    """Add `baseline` (the daily mean) and `week` (the clipped training volume per day of week)."""
    history = F.slice("volumes", 1, training_days)
    clip_threshold = (
        F.sort_array(history)[training_days // 2] * _BURST_FACTOR + _BURST_SLACK
    )
    clipped = [
        F.least(F.col("volumes")[day], "ceiling") for day in range(training_days)
    ]
    weekday_totals = F.array(*[sum(clipped[weekday::7]) for weekday in range(7)])
    baseline_columns = {
        "baseline": array_sum(history) / training_days,
        "week": weekday_totals,
    }
    return volumes.withColumn("ceiling", clip_threshold).withColumns(baseline_columns)


def _with_start_history_features(starts: DataFrame, group_key: str) -> DataFrame:
    """Add `<group_key>_record`: the group's previous start outcome and prior failure log odds."""
    failed = F.col("failed")
    with_history = Timeline.of(starts, ["training_view", group_key], "seq").scan(
        starts,
        last_failed=previous(failed),
        failures=running_count(failed),
        successes=running_count(~failed),
    )
    prior_failures = F.col("failures") - failed.cast("int")
    prior_successes = F.col("successes") - (~failed).cast("int")
    features = F.array(
        F.col("last_failed").eqNullSafe(True).cast("double"),
        F.col("last_failed").isNull().cast("double"),
        F.log((prior_failures + 1) / (prior_successes + 2)),
    )
    return with_history.select(*starts.columns, features.alias(f"{group_key}_record"))
