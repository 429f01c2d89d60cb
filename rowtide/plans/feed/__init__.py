"""Jobs that classify, decode, route, relay and retain raw CDC records."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import envelopes, retention, routing
from rowtide.operators.consistent_log import ConsistentLog
from rowtide.plans.common import (
    resolve_output_folder,
    read_raw_records,
    read_raw_stream,
    read_records_for_parsing,
)
from rowtide.sinks.table import Table
from rowtide.sources.files import read_table
from rowtide.streaming.capture import ChangeLog
from rowtide.streaming.delivery import RecordDeduplicator, OutboxRelay
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import cached

PARCEL_SCHEMA = "id bigint, stage string, weight_g bigint"


def classify_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as handled, skipped (for one of two reasons) or an error.

    All other raw feed jobs build on these rules. A record is skipped if it is not a single JSON
    object, or if its `op` or `source` is null. A missing field or a type mismatch is an ERROR. An
    unknown operation code is still HANDLED.
    """
    return envelopes.classify(read_records_for_parsing(spark, data_dir)).select(
        "record_id", "outcome"
    )


def skip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silently skipped records by capture and reason.

    Tombstones are expected, but a rise in NOT_OBJECT, NULL_OP or NULL_SOURCE indicates a broken
    producer. Each row has a count and the range of record ids to inspect.
    """
    return envelopes.summarize_skipped(
        envelopes.classify(read_records_for_parsing(spark, data_dir))
    )


def dead_letter(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each malformed record to the dead-letter table once, with the field that failed.

    The records are stored unchanged in `dead_letters`, so they can be replayed after a fix.
    """
    table = Table(spark, f"{resolve_output_folder(spark, out)}/dead_letters")
    malformed_records = envelopes.dead_letters(
        envelopes.classify(read_records_for_parsing(spark, data_dir))
    )
    table.append_missing(malformed_records, ["record_id"])
    return table.read().select(
        "record_id", "connector", "pos", "field", "problem", "value"
    )


def replay_rejected(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recover rejected records that were only wrapped or double-encoded, and quarantine the rest.

    Recovered records keep the raw feed schema, so any job can consume them. Their entries are
    appended to the change log in `out`. To backfill the `capture_change_log` output, pass that
    job's folder while it is not running.
    """
    out = resolve_output_folder(spark, out)
    records = read_records_for_parsing(spark, data_dir)
    recovered_table = Table(spark, f"{out}/recovered")
    with cached(envelopes.repair_rejected(records)) as repair_results:
        is_repaired = F.col("repair").isNotNull()
        events = envelopes.events(
            repair_results.where(is_repaired).select(records.columns)
        )
        outputs = {
            recovered_table: repair_results.where(is_repaired),
            ChangeLog(spark, out).entries: envelopes.to_log_entries(events),
            Table(spark, f"{out}/quarantine"): repair_results.where(
                ~is_repaired
            ).select(records.columns),
        }
        run_concurrently(
            *[
                partial(table.append_missing, df, ["record_id"])
                for table, df in outputs.items()
            ]
        )
    return recovered_table.read().select(
        "record_id", "repair", "pos", "op", "db", "tbl", "ts_ms"
    )


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with one row per event and field, for tables of any schema.

    Values are returned as strings, and numbers keep their original formatting. `in_before` and
    `in_after` distinguish a null value from a field missing from the row image.
    """
    return envelopes.explode_field_changes(read_records_for_parsing(spark, data_dir))


def include_table(
    spark: SparkSession,
    data_dir: str,
    db: str = "freight_main",
    table: str = "parcel",
    row_schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Return one table's events with the before and after images flattened into typed columns.

    Only records that could reference the table are parsed. Fields whose JSON type does not match
    `row_schema` become null, and fields outside the schema are ignored.
    """
    events = envelopes.parse_table_events(
        read_raw_records(spark, data_dir), db, table, row_schema
    )
    fields = events.schema["after"].dataType.fieldNames()
    flattened_columns = {
        f"{image}_{field}": F.col(image)[field]
        for image in ("before", "after")
        for field in fields
    }
    return events.withColumns(flattened_columns).drop("before", "after")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to the configurations that include their table, keeping unmatched events.

    Include lists may contain several tables and patterns such as `stock_.*`. Status is ignored, so
    a null `config_id` means that no configuration includes the table.
    """
    return routing.route(
        read_records_for_parsing(spark, data_dir),
        read_table(spark, data_dir, "cdc_config"),
    )


def publish_consistent_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge each database's captures into one ordered log, up to the slowest capture's position.

    This ensures that consumers never see an order line before its order. Each distinct event is
    `published` with its `event_no`, or deferred if it is past the `frontier_pos`. Writes
    `published` (readable per database), and deferred events to `held` for a later run.
    """
    consistent_log = ConsistentLog(spark, resolve_output_folder(spark, out))
    commits = read_table(spark, data_dir, "offset_commits")
    return consistent_log.advance(read_records_for_parsing(spark, data_dir), commits)


def dedupe_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the raw stream and count the deliveries of each record.

    Captures deliver at least once. Records are duplicates if connector, topic, position, key and
    value match, however far apart they arrive. Writes `records` and `tallies`.
    """
    out = resolve_output_folder(spark, out)
    deduplicator = RecordDeduplicator(spark, out)
    deduplicator.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return deduplicator.tallies.read().select(
        "record_id", "connector", "pos", "record_key", "deliveries"
    )


def outbox_relay_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Relay each row inserted into an outbox table as exactly one business message.

    Applications publish by inserting into a table named `outbox...` within their transaction. Later
    updates and deletes of that row are treated as cleanup and ignored. Writes `messages`, readable
    per destination.
    """
    out = resolve_output_folder(spark, out)
    relay = OutboxRelay(spark, out)
    relay.catch_up(read_raw_stream(spark, data_dir), f"{out}/progress")
    return relay.messages().drop("record_id")


def archive_feed(
    spark: SparkSession, data_dir: str, out: str | None = None, day: date | None = None
) -> DataFrame:
    """Archive the feed by day and outcome, and return a manifest of counts from the stored files.

    The archive keeps records beyond the broker's retention period, and the manifest verifies its
    completeness. Writes `records` and `manifest`. Re-archiving a day overwrites it, so specify
    `day` once the feed's oldest records have started to expire.
    """
    archive = retention.Archive(spark, resolve_output_folder(spark, out))
    return archive.store(
        read_records_for_parsing(spark, data_dir), [day] if day else None
    )


def compact_topics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply log compaction to the feed.

    Keeps the last record to arrive for each topic and key, unless it is a tombstone. Values are not
    parsed, and all records without a key are retained. Writes `compacted`.
    """
    records = read_raw_records(spark, data_dir)
    table = Table(spark, f"{resolve_output_folder(spark, out)}/compacted")
    compacted_records = retention.with_superseded_count(
        table.replace(retention.compact_records(records)), records
    )
    return compacted_records.select(
        "record_id", "topic", "record_key", "pos", "value", "superseded"
    )
