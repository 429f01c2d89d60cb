"""Batch and streaming file readers that use declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import SCHEMAS
from rowtide.session import MAX_BATCH_BYTES, get_tuning_setting
from rowtide.toolkit.folder import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet`, inferring a schema only if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    whole_backlog: bool = False,
    **options,
) -> DataFrame:
    """Stream files as they arrive in a directory, or stream a single file.

    `options` are passed to Spark's file source. Unless they set a per-trigger limit, micro-batches
    are capped at the session's `MAX_BATCH_BYTES`. Jobs that need ordered batches should set
    `whole_backlog` to read all pending files at once, since those files have no reliable order.
    """
    has_limit = any(name.lower().endswith("pertrigger") for name in options)
    if not (whole_backlog or has_limit) and (
        limit := get_tuning_setting(spark, MAX_BATCH_BYTES)
    ):
        options["maxBytesPerTrigger"] = limit
    source_path = _to_glob_pattern(path) if Folder(spark, path).is_file() else path
    return spark.readStream.load(source_path, file_format, schema, **options)


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def _to_glob_pattern(file_path: str) -> str:
    """Return a glob matching only this file; the file source treats plain paths as directories."""
    parent, slash, name = file_path.rpartition("/")
    escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
    return f"{parent}{slash}{{{escaped_name}}}"
