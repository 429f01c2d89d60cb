"""Parse the raw feed: classify each record and extract change events from the valid ones.

A raw record's `value` should be a JSON envelope `{before, after, source: {db, table, ts_ms}, op}`.
Malformed records never raise an exception in this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions import jsontext
from rowtide.functions.jsontext import JsonNode, may_contain
from rowtide.functions.naming import operation_label
from rowtide.model import FAULTY, HANDLED, SKIP_NON_STRUCT, SKIP_NULL_OP_OR_SOURCE

_PARSED, _WHOLE = "_envelope", "_whole"
# Columns required to extract an event's row images.
PAYLOAD_COLUMNS = ("value", _WHOLE)
_IMAGE_SIDES = ("before", "after")
# Fields used for classification, extracted in a single cast. A type mismatch yields null: only a
# JSON string casts to binary, and only an object casts to a struct.
_HEADER_SCHEMA = (
    "struct<op binary, source struct<db binary, table binary, ts_ms variant>, "
    "before struct<>, after struct<>>"
)


def envelope() -> JsonNode:
    """Return the parsed envelope of a row produced by `classify` or `events`."""
    return jsontext.root_node(_PARSED)


def with_envelope(records: DataFrame) -> DataFrame:
    """Parse each record's `value` so that it can be accessed through `envelope`."""
    return jsontext.parse_json_column(records, F.col("value"), _PARSED, _WHOLE)


def classify(records: DataFrame) -> DataFrame:
    """Parse every record once and add its `outcome`.

    Skipped records get a `reason`. Faulty records get the first invalid `field`, with 'absent' or
    'wrong_type' as the reason. The added `op`, `db`, `tbl` and `ts_ms` columns come from the
    envelope and are only meaningful for handled records.
    """
    header = F.when(jsontext.is_well_formed(_PARSED), envelope().cast(_HEADER_SCHEMA))
    string_fields = {
        "op": "_head.op",
        "db": "_head.source.db",
        "tbl": "_head.source.table",
    }
    return (
        with_envelope(records)
        .withColumn("_head", jsontext.evaluate_once(header))
        .withColumn(
            "ts_ms",
            jsontext.evaluate_once(JsonNode(F.col("_head.source.ts_ms")).integer()),
        )
        .select("*", F.inline(F.array(_classification_rules())))
        .withColumns(
            {name: F.col(path).cast("string") for name, path in string_fields.items()}
        )
        .drop("_head")
    )


def filter_handled(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == HANDLED).drop(
        "outcome", "reason", "field"
    )


def events(
    records: DataFrame, ops: Sequence[str] = (), having: Sequence[str] = ()
) -> DataFrame:
    """Return handled records, optionally requiring an op in `ops` and non-null `having` columns."""
    if ops:
        records = records.where(may_contain(F.col("value"), *[f'"{op}"' for op in ops]))
    events_df = filter_handled(classify(records))
    for column in having:
        events_df = events_df.where(F.col(column).isNotNull())
    return events_df.where(F.col("op").isin(*ops)) if ops else events_df


def with_image_json(
    events_df: DataFrame, sides: Sequence[str] = _IMAGE_SIDES
) -> DataFrame:
    """Add `before_json` and `after_json`, preserving the original fields and number formatting."""

    def extract_image_json(side: str) -> Column:
        restored = jsontext.unescape_surrogate_pairs(
            jsontext.restore_numbers(F.col("_images")[side])
        )
        return F.coalesce(F.col(_WHOLE)["members"][side], restored)

    parsed = _with_images(events_df, ", ".join(f"{side} string" for side in sides))
    with_json = parsed.withColumns(
        {f"{side}_json": extract_image_json(side) for side in sides}
    )
    return with_json.drop("_images", _WHOLE)


def with_field_texts(events_df: DataFrame) -> DataFrame:
    """Add `before` and `after` as string maps, with numbers still encoded by `protect_numbers`."""
    parsed = _with_images(
        events_df, "before map<string,string>, after map<string,string>"
    )
    field_maps = {
        side: F.coalesce(F.col(_WHOLE)["fields"][side], f"_images.{side}")
        for side in _IMAGE_SIDES
    }
    return parsed.withColumns(field_maps).drop("_images")


def field_text(side: Column, field: Column) -> Column:
    """Extract one image field as a string. This reparses `value`, so use it on few rows only."""
    images = F.from_json("value", "before map<string,string>, after map<string,string>")
    image = F.when(side == "before", images["before"]).otherwise(images["after"])
    return F.coalesce(F.col(_WHOLE)["fields"][side], image)[field]


def is_outline() -> Column:
    """Check whether a value exceeded the parser's limits, so `envelope` may be incomplete."""
    return F.col(_WHOLE).isNotNull()


def decode_records(records: DataFrame) -> DataFrame:
    """Decode everything a capture needs in a single pass, into a result small enough to cache.

    Returns the columns of `classify` and the JSON of both images. Only faulty records keep their
    `value`.
    """
    decoded = with_image_json(classify(records)).drop(_PARSED)
    return decoded.withColumn(
        "value", F.when(F.col("outcome") == FAULTY, F.col("value"))
    )


def to_log_entries(events_df: DataFrame) -> DataFrame:
    """Convert each event to a change log entry with an operation label."""
    with_json = (
        events_df if "after_json" in events_df.columns else with_image_json(events_df)
    )
    return with_json.select(
        "record_id",
        "topic",
        "topic_partition",
        "ts_ms",
        "db",
        "tbl",
        operation_label(F.col("op")).alias("op_desc"),
        F.col("before_json").isNotNull().alias("has_before"),
        F.col("after_json").isNotNull().alias("has_after"),
        "before_json",
        "after_json",
    )


def dead_letters(classified: DataFrame) -> DataFrame:
    """Return the faulty records unchanged, with the `field` and `problem` that made them fail."""
    faulty = classified.where(F.col("outcome") == FAULTY).withColumnRenamed(
        "reason", "problem"
    )
    return _drop_decoded_columns(faulty).drop("outcome")


def summarize_skipped(classified: DataFrame) -> DataFrame:
    """Count the records skipped without an error, by connector and reason."""
    skipped = classified.where(
        F.col("outcome").isin(SKIP_NON_STRUCT, SKIP_NULL_OP_OR_SOURCE)
    )
    return skipped.groupBy("connector", "reason", "outcome").agg(
        F.count("*").alias("records"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )


def repair_rejected(records: DataFrame) -> DataFrame:
    """Attempt one repair on each skipped or faulty record.

    A misconfigured converter either double-encodes the envelope ('unquote') or nests it under
    `payload` ('unwrap'). If reversing that yields a handled record, `repair` names the fix and
    `value` holds the repaired value; otherwise `repair` is null and the record is unchanged.
    """
    root = envelope()
    is_wrapped = root["op"].is_absent() & root["payload"].is_object()
    repair = F.when(root.string().isNotNull(), "unquote").when(is_wrapped, "unwrap")
    payload = F.from_json(jsontext.protect_numbers(F.col("value")), "payload string")[
        "payload"
    ]
    payload = F.coalesce(
        F.col(_WHOLE)["members"]["payload"], jsontext.restore_numbers(payload)
    )
    repaired_value = F.when(F.col("repair") == "unquote", root.string()).when(
        F.col("repair") == "unwrap", payload
    )
    attempts = (
        classify(records)
        .where(F.col("outcome") != HANDLED)
        .withColumn("repair", F.when(jsontext.is_well_formed(_PARSED), repair))
        .withColumns({"original": F.col("value"), "value": repaired_value})
        .select(*records.columns, "repair", "original")
    )
    is_repaired = F.col("outcome") == HANDLED
    header_cols = {
        name: F.when(is_repaired, F.col(name))
        for name in ("repair", "op", "db", "tbl", "ts_ms")
    }
    value = F.when(is_repaired, F.col("value")).otherwise(F.col("original"))
    return (
        classify(attempts)
        .withColumns(header_cols | {"value": value})
        .select(*records.columns, *header_cols)
    )


def explode_field_changes(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per event and image field, with its before and after values as strings.

    No schema is required. `extra_cols` names additional record columns to keep.
    """
    field = F.col("field")
    field_names = {
        side: F.coalesce(F.map_keys(side), F.array()) for side in _IMAGE_SIDES
    }

    def extract_field_text(side: str) -> Column:
        text = F.col(side)[field]
        node = JsonNode(envelope()[side].fields()[field])
        needs_unescape = text.contains("\\u") & node.string().isNull()
        return jsontext.restore_numbers(
            F.when(needs_unescape, jsontext.unescape_surrogate_pairs(text)).otherwise(
                text
            )
        )

    return (
        with_field_texts(events(records))
        .withColumn("field", F.explode(F.array_union(*field_names.values())))
        .select(
            "record_id",
            "field",
            "op",
            "db",
            "tbl",
            "ts_ms",
            *[
                F.array_contains(field_names[side], field).alias(f"in_{side}")
                for side in _IMAGE_SIDES
            ],
            *[extract_field_text(side).alias(f"{side}_value") for side in _IMAGE_SIDES],
            *extra_cols,
        )
    )


def parse_table_events(
    records: DataFrame, db: str, table: str, row_schema: str
) -> DataFrame:
    """Return one table's events with `before` and `after` parsed as structs of `row_schema`.

    A field that is missing or has the wrong JSON type becomes null without affecting other fields.
    """
    value = F.col("value")
    fields = StructType.fromDDL(row_schema).fields

    def parse_image(side: str) -> Column:
        node = envelope()[side]
        typed_cols = [
            node[field.name].typed(field.dataType).alias(field.name) for field in fields
        ]
        return F.when(node.is_object(), F.struct(*typed_cols)).alias(side)

    return (
        events(records.where(may_contain(value, db) & may_contain(value, table)))
        .where((F.col("db") == db) & (F.col("tbl") == table))
        .select("record_id", "pos", "op", "ts_ms", *map(parse_image, _IMAGE_SIDES))
    )


def schema_changes(records: DataFrame) -> DataFrame:
    """Extract the feed's DDL statements: objects that have a `ddl` string and no `op` key."""
    root = envelope()
    parsed = with_envelope(records.where(may_contain(F.col("value"), '"ddl"')))
    is_ddl = root["ddl"].string().isNotNull() & root["op"].is_absent()
    return parsed.where(jsontext.is_well_formed(_PARSED) & is_ddl).select(
        "record_id",
        "connector",
        "pos",
        root["source"]["db"].string().alias("db"),
        root["source"]["table"].string().alias("tbl"),
        root["source"]["ts_ms"].integer().alias("ts_ms"),
        root["ddl"].string().alias("ddl"),
    )


def _classification_rules() -> Column:
    """Build the classification expression. Rules are checked in order; the first match applies."""

    def make_result(
        outcome: str, reason: Column | str | None = None, field: str | None = None
    ) -> Column:
        values = {"outcome": outcome, "reason": reason, "field": field}
        return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])

    def validate_field(field: str, parsed_col: str | None = None) -> Column:
        node = reduce(JsonNode.__getitem__, field.split("."), envelope())
        problem = F.when(node.is_absent(), "absent").otherwise("wrong_type")
        is_invalid = F.isnull(parsed_col or f"_head.{field}") & ~node.is_null()
        return F.when(is_invalid, make_result(FAULTY, problem, field))

    return F.coalesce(
        F.when(F.isnull("value"), make_result(SKIP_NON_STRUCT, "TOMBSTONE")),
        F.when(F.isnull("_head"), make_result(SKIP_NON_STRUCT, "NOT_OBJECT")),
        validate_field("op"),
        validate_field("source"),
        F.when(F.isnull("_head.op"), make_result(SKIP_NULL_OP_OR_SOURCE, "NULL_OP")),
        F.when(
            F.isnull("_head.source"), make_result(SKIP_NULL_OP_OR_SOURCE, "NULL_SOURCE")
        ),
        validate_field("source.db"),
        validate_field("source.table"),
        validate_field("source.ts_ms", parsed_col="ts_ms"),
        validate_field("before"),
        validate_field("after"),
        make_result(HANDLED),
    )


def _with_images(events_df: DataFrame, schema: str) -> DataFrame:
    images = F.from_json(jsontext.protect_numbers(F.col("value")), schema)
    return events_df.withColumn("_images", jsontext.evaluate_once(images))


def _drop_decoded_columns(classified: DataFrame) -> DataFrame:
    return classified.drop(_PARSED, _WHOLE, "op", "db", "tbl", "ts_ms")
