"""Conversions between epoch values and TIMESTAMP_NTZ values in UTC.

None of them depends on the session time zone, so results are the same on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.model import SOURCE_ZONE

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

# Limit on epoch milliseconds that keeps a timestamp's microseconds from overflowing 64 bits.
_MAX_EPOCH_MS = 9_000_000_000_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "bigint"
    )


def round_down(number: Column, step: int) -> Column:
    """Round `number` down to the nearest multiple of `step`."""
    return F.try_subtract(number, F.pmod(number, F.lit(step)))


def epoch_micros(timestamp: Column) -> Column:
    return F.call_function(
        "div", timestamp - _epoch(), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_millis(timestamp: Column) -> Column:
    return floor_div(epoch_micros(timestamp), 1000)


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if out of range."""
    valid_millis = F.when(millis.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), millis)
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * valid_millis


def source_day(millis: Column, zone: str = SOURCE_ZONE) -> Column:
    """Convert epoch milliseconds to the business date in the source time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), from_millis(millis)).cast(
        "date"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(epoch_micros(end) - epoch_micros(start), SECOND_US)
