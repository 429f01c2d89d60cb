"""Detect anomalies in each table's hourly traffic relative to its baseline."""

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import (
    HOUR_MS,
    HOUR_US,
    epoch_micros,
    floor_div,
    from_millis,
)
from rowtide.model import CREATE, DELETE, EDIT_OPS, UPDATE
from rowtide.operators.envelopes import events
from rowtide.operators.rhythms import array_sum, smooth_seasonality
from rowtide.toolkit.scratch import materialize

_TABLE_KEY = ["db", "tbl"]
_OP_COUNT_COLUMNS = {CREATE: "creates", UPDATE: "updates", DELETE: "deletes"}
# A burst is an hour above this multiple of the table's median non-zero count, plus the slack.
_BURST_FACTOR, _BURST_SLACK = 4, 4
# Weight, in records, of the prior that shrinks a table's daily seasonality toward the global one.
_SEASONALITY_PRIOR_RECORDS = 200
# Daily volume varies beyond sampling noise, so only flag days below this fraction of baseline.
_LOW_VOLUME_DAY_RATIO = 0.5


def detect_hourly_anomalies(
    records: DataFrame, threshold: float = 4.0, min_records: int = 10
) -> DataFrame:
    """Flag arrival hours in which a table had a SURGE, a DROP or an unusual operation MIX.

    Each table's baseline covers hourly volume, daily seasonality, overdispersion and operation mix,
    with bursts clipped so they do not inflate it. `score` is an approximate z-score. A gap with no
    records is scored as one interval, up to the end of the feed, so even a low-volume table gets a
    DROP after enough `hours`. Likewise, hours that are not a DROP individually are flagged together
    if the day's volume is below half the baseline for that weekday. A SURGE or MIX requires at
    least `min_records` in the hour.
    """
    hourly = materialize(
        events(records, EDIT_OPS, _TABLE_KEY)
        .groupBy(
            *_TABLE_KEY,
            floor_div(epoch_micros(F.col("received_at")), HOUR_US).alias("hour"),
        )
        .agg(
            F.count("*").alias("records"),
            *[
                F.count_if(F.col("op") == op).alias(name)
                for op, name in _OP_COUNT_COLUMNS.items()
            ],
        )
    )
    last_hour = F.lit(hourly.agg(F.max("hour")).first()[0]).cast("bigint")
    baselines = materialize(_fit_baselines(hourly, last_hour))

    # Window partitions are bounded: each table has at most one row per calendar hour.
    next_active_hour = F.lead("hour").over(
        Window.partitionBy(*_TABLE_KEY).orderBy("hour")
    )
    hours = hourly.withColumn(
        "resumed", F.coalesce(next_active_hour, last_hour + 1)
    ).join(baselines, _TABLE_KEY)
    scored_hours = _score_active_hours(hours, threshold, min_records)
    candidates = scored_hours.unionByName(_score_gaps(hours))
    candidates = candidates.unionByName(
        _find_low_volume_days(scored_hours, threshold), allowMissingColumns=True
    )
    return candidates.where(
        F.col("kind").isNotNull() & (F.col("score") >= threshold)
    ).select(
        *_TABLE_KEY,
        from_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        "hours",
        "kind",
        F.round("score", 2).alias("score"),
        F.round("expected", 2).alias("expected"),
        "records",
        *_OP_COUNT_COLUMNS.values(),
    )


def _score_active_hours(
    hours: DataFrame, threshold: float, min_records: int
) -> DataFrame:
    """Add an anomaly `kind` and `score` to each hour that has records."""
    observed = F.col("records")
    expected = F.col("expected_by_hour")[_hour_of_day()]
    volume_score = _volume_score(expected)
    mix_score = F.sqrt(F.greatest(_mix_deviance(), F.lit(0.0)) / F.col("dispersion"))
    kind = F.when(volume_score <= -threshold, "DROP").when(
        observed >= min_records,
        F.when(volume_score >= threshold, "SURGE").otherwise("MIX"),
    )
    score = F.when(kind == "MIX", mix_score).otherwise(F.abs(volume_score))
    score_cols = {"hours": F.lit(1), "kind": kind, "score": score, "expected": expected}
    return hours.withColumns(score_cols)


def _score_gaps(hours: DataFrame) -> DataFrame:
    """Score the gap, if any, after each active hour as a DROP."""
    start, end = F.col("hour") + 1, F.col("resumed")
    expected = _expected_until(end)
    score = _gap_score()
    gap_cols = {
        "hour": start,
        "hours": end - start,
        "kind": F.lit("DROP"),
        "score": score,
    }
    zero_counts = dict.fromkeys(["records", *_OP_COUNT_COLUMNS.values()], F.lit(0))
    return hours.where(end > start).withColumns(
        gap_cols | zero_counts | {"expected": expected}
    )


def _find_low_volume_days(scored_hours: DataFrame, threshold: float) -> DataFrame:
    """Find low-volume days, measured from their first record and excluding existing DROP hours."""
    gap_end = F.least("resumed", F.col("hour") - _hour_of_day() + 24)
    end = F.when(_gap_score() < threshold, gap_end).otherwise(F.col("hour") + 1)
    days = (
        scored_hours.where("kind IS DISTINCT FROM 'DROP'")
        .groupBy(*_TABLE_KEY, "dispersion", floor_div(F.col("hour"), 24).alias("day"))
        .agg(
            F.min("hour").alias("hour"),
            (F.max(end) - F.min("hour")).alias("hours"),
            F.sum(F.col("expected") + _expected_until(end)).alias("expected"),
            *[
                F.sum(name).alias(name)
                for name in ("records", *_OP_COUNT_COLUMNS.values())
            ],
        )
    )
    weekday_window = Window.partitionBy(*_TABLE_KEY, F.pmod("day", F.lit(7)))
    weekday_factor = F.median(F.try_divide("records", "expected")).over(weekday_window)
    days = days.withColumn(
        "expected", F.col("expected") * F.least(weekday_factor, F.lit(1.0))
    )
    low_volume = days.where(
        F.col("records") < _LOW_VOLUME_DAY_RATIO * F.col("expected")
    )
    return low_volume.withColumns(
        {"kind": F.lit("DROP"), "score": -_volume_score(F.col("expected"))}
    )


def _volume_score(expected: Column) -> Column:
    # The Anscombe transform stabilizes the variance of a count at about one, regardless of size.
    return (
        2
        * (F.sqrt(F.col("records") + 3 / 8) - F.sqrt(expected + 3 / 8))
        / F.sqrt("dispersion")
    )


def _expected_until(end: Column) -> Column:
    """Return the expected record count between the row's hour and `end`, both exclusive."""

    def cumulative_expected(hour: Column) -> Column:
        partial_day = F.slice(
            "expected_by_hour", 1, F.pmod(hour, F.lit(24)).cast("int")
        )
        return floor_div(hour, 24) * array_sum("expected_by_hour") + array_sum(
            partial_day
        )

    return cumulative_expected(end) - cumulative_expected(F.col("hour") + 1)


def _gap_score() -> Column:
    # With n bursts expected, the probability of none is exp(-n); convert that to a normal quantile.
    expected_bursts = F.greatest(
        _expected_until(F.col("resumed")) / F.col("dispersion"), F.lit(2.0)
    )
    return F.sqrt(2 * expected_bursts - F.log(4 * pi * expected_bursts))


def _baseline_traffic(hourly: DataFrame) -> DataFrame:
    """Aggregate burst-clipped counts per table: in `total`, `by_hour` of day and by operation."""
    ceiling = F.percentile_approx("records", 0.5) * _BURST_FACTOR + _BURST_SLACK
    clipped = F.least("records", "ceiling")
    by_hour = [
        F.sum(F.when(_hour_of_day() == hour, clipped).otherwise(0))
        for hour in range(24)
    ]
    by_op = [
        F.sum(F.col(name) / F.col("records") * clipped).alias(name)
        for name in _OP_COUNT_COLUMNS.values()
    ]
    return (
        hourly.join(
            hourly.groupBy(*_TABLE_KEY).agg(ceiling.alias("ceiling")), _TABLE_KEY
        )
        .groupBy(*_TABLE_KEY)
        .agg(
            F.min("hour").alias("first_hour"),
            F.sum(clipped).alias("total"),
            F.sum(F.pow(clipped, 2)).alias("squares"),
            F.array(*by_hour).alias("by_hour"),
            *by_op,
        )
    )


def _fit_baselines(hourly: DataFrame, last_hour: Column) -> DataFrame:
    """Estimate each table's expected counts by hour of day, overdispersion and operation shares."""
    traffic = materialize(_baseline_traffic(hourly))
    total = F.col("total")
    num_days = F.greatest((last_hour - F.col("first_hour") + 1) / 24, F.lit(1.0))
    seasonality = smooth_seasonality(traffic, "by_hour", 24, _SEASONALITY_PRIOR_RECORDS)
    explained_sum_sq = num_days * array_sum(
        F.transform("expected_by_hour", lambda mean: mean * mean)
    )
    shares = {
        name: (F.col(name) + 1) / (total + len(_OP_COUNT_COLUMNS))
        for name in _OP_COUNT_COLUMNS.values()
    }
    return traffic.withColumn(
        "expected_by_hour", F.transform(seasonality, lambda n: n / num_days)
    ).select(
        *_TABLE_KEY,
        "first_hour",
        "expected_by_hour",
        F.greatest((F.col("squares") - explained_sum_sq) / total, F.lit(1.0)).alias(
            "dispersion"
        ),
        *[share.alias(f"{name}_share") for name, share in shares.items()],
    )


def _mix_deviance() -> Column:
    """Return the G statistic of an hour's operation counts against the table's baseline shares."""
    terms = [
        F.col(name)
        * F.log(F.try_divide(name, F.col("records") * F.col(f"{name}_share")))
        for name in _OP_COUNT_COLUMNS.values()
    ]
    return 2 * sum(map(F.zeroifnull, terms))


def _hour_of_day() -> Column:
    return F.pmod("hour", F.lit(24)).cast("int")
