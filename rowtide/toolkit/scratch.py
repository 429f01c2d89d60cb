"""Intermediate results, staged on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowtide.toolkit.parallel import run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A thread-local Spark property, inherited by threads that `run_concurrently` starts.
_STAGE_SCOPE_KEY = "rowtide.stageScope"
_stages_by_scope: dict[str, list[str]] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    app_dir = f"rowtide-{spark.sparkContext.applicationId}"
    return f"{shared_root(spark)}/{app_dir}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to shared storage.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives the optimizer
    accurate size statistics rather than an estimate that squares with every self-join.
    """
    return _write_and_reload(rows, _new_staging_path(rows.sparkSession))


def materialize_only(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate results it staged."""
    path = _new_staging_path(spark)
    with temporary_stages(spark):
        return _write_and_reload(build(), path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside this block on exit, even on failure.

    Write or collect results before leaving the block. Output tables are not affected, nor is data
    materialized before the block or by a concurrent job.
    """
    sc, scope = spark.sparkContext, uuid4().hex
    outer_scope, _stages_by_scope[scope] = sc.getLocalProperty(_STAGE_SCOPE_KEY), []
    sc.setLocalProperty(_STAGE_SCOPE_KEY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_STAGE_SCOPE_KEY, outer_scope)
        for path in map(
            spark._jvm.org.apache.hadoop.fs.Path, _stages_by_scope.pop(scope)
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark clean up the shuffle files immediately."""
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(*[partial(materialize, df) for df in dfs])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep `rows` cached while several outputs are written; lost blocks are recomputed.

    Streaming jobs use this instead of `materialize`, which would leave files behind after every
    micro-batch. The cache is populated eagerly so that joins are planned with its actual size.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def _new_staging_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "stage")
    _stages_by_scope.get(
        spark.sparkContext.getLocalProperty(_STAGE_SCOPE_KEY), []
    ).append(path)
    return path


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="rowtide-", ignore_cleanup_errors=True)
