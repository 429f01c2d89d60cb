"""Spark session defaults and rowtide tuning settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These do not affect results, so jobs also run in an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording a Python call site per column expression dominates planning time for wide jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run in cloned sessions and repeat the same plans, so share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The Spark UI is disabled, so skip generating a detailed plan description for every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Keys with fewer rows than this are never split across tasks.
MIN_HOT_KEY_ROWS = "spark.rowtide.minHotKeyRows"
# Maximum number of graph edges or conflicting claims that one Python task holds in memory.
MAX_TASK_ROWS = "spark.rowtide.maxTaskRows"
# Maximum bytes of input files per micro-batch; 0 means no limit.
MAX_BATCH_BYTES = "spark.rowtide.maxBatchBytes"
# Number of buckets for a new table with `group_by` columns; 0 means one per core.
TABLE_BUCKETS = "spark.rowtide.tableBuckets"

_TUNING_DEFAULTS = {
    MIN_HOT_KEY_ROWS: 10_000,
    MAX_TASK_ROWS: 200_000,
    MAX_BATCH_BYTES: 32 << 30,
    TABLE_BUCKETS: 0,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("rowtide").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_tuning_setting(spark: SparkSession, setting: str) -> int:
    """Return the session's value for a tuning setting, or its default if unset."""
    return int(spark.conf.get(setting, str(_TUNING_DEFAULTS[setting])))
