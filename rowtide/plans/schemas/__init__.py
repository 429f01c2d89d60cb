"""Jobs for the schema history of captured tables and for checking and decoding rows against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import catalog, images, offsets, routing
from rowtide.plans.common import (
    read_command_log,
    resolve_output_folder,
    read_raw_records,
    read_raw_stream,
    read_records_for_parsing,
)
from rowtide.sinks.table import Table
from rowtide.sources.files import has_table, read_table
from rowtide.streaming.typed_mirror import TypedMirror
from rowtide.toolkit.scratch import materialize


def schema_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a catalog of every table's schema versions, with their columns, key and log range.

    A record can only be decoded with the version in effect at its position: from `from_pos`
    (inclusive) to `to_pos` (exclusive, null for a current version). Writes the `versions` table.
    """
    detail_cols = ["column_defs", "key_columns"]
    versions = catalog.versions(
        _read_schema_history(spark, data_dir), *detail_cols
    ).drop("replaced", "previous_tbl")
    stored = Table(spark, f"{resolve_output_folder(spark, out)}/versions").replace(
        versions
    )
    return stored.withColumn("column_count", F.array_size("column_defs")).drop(
        *detail_cols
    )


def schema_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level diff of each schema change, flagging breaking changes.

    The change types are ADDED, DROPPED, RETYPED and NULLABILITY. Dropping a column, making it
    required and any type change other than widening are marked `breaking`.
    """
    return catalog.column_changes(_read_schema_history(spark, data_dir))


def breaking_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running captures that each breaking schema change affects or will affect.

    Use this to decide which consumers to warn. A change is PENDING while the capture's committed
    offset and all its records precede it, so there is still time to stop the capture. Otherwise its
    `state` is REACHED, or UNKNOWN if the capture has neither an offset nor records.
    """
    configs = read_command_log(spark, data_dir).applied()
    positions = offsets.get_active_positions(
        configs, read_table(spark, data_dir, "offset_commits")
    )
    changes = schema_column_changes(spark, data_dir)
    return routing.find_affected_captures(
        changes, positions, read_raw_records(spark, data_dir)
    )


def shard_schema_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns that differ across the shards of a logical table; check before merging shards.

    Migrations are applied one shard at a time. A column is listed if it is missing from some shards
    or has multiple `definitions`.
    """
    return catalog.find_shard_schema_mismatches(_read_schema_history(spark, data_dir))


def table_rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rename lineage of every table ever created.

    Online migrations create a copy and swap names, so a name alone does not identify a table. Each
    row gives the `final_name`, the number of `renames` and whether the table was `dropped`.
    """
    return catalog.rename_lineage(_read_schema_history(spark, data_dir))


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each existing source table is captured once, more than once or not at all.

    A table is UNCONFIGURED if no configuration includes it, IDLE if no matching configuration is
    running, and otherwise CAPTURED or DUPLICATED.
    """
    tables = materialize(catalog.current_tables(_read_schema_history(spark, data_dir)))
    return routing.compute_coverage(tables, read_command_log(spark, data_dir).applied())


def infer_image_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each captured table's fields and types from its row images alone.

    This is a starting point for tables with no schema history. Values are not sampled, so a single
    value of a different type makes a field 'mixed'.
    """
    return images.infer_field_types(read_records_for_parsing(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between captured rows and the schema in effect at their log position.

    This exposes schema changes missing from the history. A column is reported as UNDECLARED,
    MISSING or NULL_IN_REQUIRED; NO_SCHEMA means the table had no schema at that position.
    """
    return images.detect_schema_drift(
        read_records_for_parsing(spark, data_dir), _read_schema_history(spark, data_dir)
    )


def decode_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the decimals, dates and local times in the change feed.

    Connectors send decimals as base64 without their scale, so decoding requires the schema in
    effect. Times are returned in UTC. A value that does not decode exactly is null and not `ok`.
    """
    return images.decode_logical_types(
        read_records_for_parsing(spark, data_dir), _read_schema_history(spark, data_dir)
    )


def evolving_typed_mirror(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream all captured tables into typed mirrors with schema evolution and return their rows.

    `TypedMirror(spark, out).table(db, tbl)` then reads a single table with its own schema. The
    optional `column_renames` table distinguishes renamed columns from new ones.
    """
    out = resolve_output_folder(spark, out)
    mirror = TypedMirror(spark, out)
    has_renames = has_table(spark, data_dir, "column_renames")
    renames = read_table(spark, data_dir, "column_renames") if has_renames else None
    mirror.load_schemas(_read_schema_history(spark, data_dir), renames)
    mirror.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return mirror.all_rows()


def _read_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_history")
