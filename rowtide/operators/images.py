"""Schema inference, schema drift detection and logical type decoding for row images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import jsontext, wire
from rowtide.functions.jsontext import JsonNode
from rowtide.model import CREATE, READ, UPDATE
from rowtide.operators import catalog
from rowtide.operators.envelopes import envelope, events, is_outline
from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.scratch import materialize, materialize_all
from rowtide.toolkit.skew import skew_join

_TABLE_KEY = ["db", "tbl"]
_JSON_TYPES = ("integer", "number", "boolean", "string", "object", "array")
_ENCODED_TYPES = ("DECIMAL", "DATE", "DATETIME")


def with_schema_version(change_events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the table's schema `version` in effect at each event's position, or null if none."""
    joined = join_nearest(
        change_events,
        versions.withColumnRenamed("from_pos", "pos"),
        _TABLE_KEY,
        "record_id",
    )
    is_effective = F.col("match.to_pos").isNull() | (
        F.col("pos") < F.col("match.to_pos")
    )
    return joined.withColumn("version", F.when(is_effective, F.col("match"))).drop(
        "match"
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer the JSON type of each table's fields, or 'mixed' if no single type fits all values."""
    value = F.col("value")
    image_type = "map<string,variant>"
    parsed_images = envelope().cast(f"struct<before {image_type}, after {image_type}>")
    lossless_images = F.from_json(
        jsontext.protect_numbers(value), f"before {image_type}, after {image_type}"
    )
    needs_reparse = ~is_outline() & jsontext.may_contain_lossy_number(value)
    images = F.when(needs_reparse, lossless_images).otherwise(parsed_images)
    json_type = F.col("kind")
    observed_types = F.array(
        *[F.when(F.bool_or(json_type == name), name) for name in _JSON_TYPES]
    )
    field_stats = (
        events(records, having=_TABLE_KEY)
        .withColumn("images", jsontext.evaluate_once(images))
        .select(
            *_TABLE_KEY,
            "pos",
            F.explode(F.array("images.before", "images.after")).alias("image"),
        )
        .select(*_TABLE_KEY, "pos", F.explode("image").alias("field", "cell"))
        .withColumn(
            "kind",
            jsontext.evaluate_once(
                jsontext.original_json_type(JsonNode(F.col("cell")))
            ),
        )
        .groupBy(*_TABLE_KEY, "field")
        .agg(
            F.array_compact(observed_types).alias("seen"),
            F.count("*").alias("images"),
            F.count_if(json_type == "null").alias("nulls"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )
    inferred_type = (
        F.when(F.size("seen") == 0, "unknown")
        .when(F.size("seen") == 1, F.col("seen")[0])
        .when(F.col("seen") == F.lit(["integer", "number"]), "number")
        .otherwise("mixed")
    )
    return field_stats.withColumn("seen", inferred_type).withColumnRenamed(
        "seen", "inferred_type"
    )


def detect_schema_drift(records: DataFrame, history: DataFrame) -> DataFrame:
    """Report mismatches between after images and the schema in effect when they were written.

    Events are pre-aggregated by schema version, field names and null fields, so columns are
    compared once per group rather than once per event.
    """
    null_fields = F.map_keys(
        F.map_filter("image", lambda _, value: F.is_variant_null(value))
    )
    event_fields = _with_after_fields(
        events(records, [READ, CREATE, UPDATE], _TABLE_KEY)
    ).select(
        "record_id",
        *_TABLE_KEY,
        "pos",
        F.map_keys("image").alias("keys"),
        null_fields.alias("nulls"),
    )
    version_ranges = catalog.versions(history).select(
        *_TABLE_KEY, "from_pos", "to_pos", "history_id"
    )
    event_counts = materialize(
        with_schema_version(*materialize_all(event_fields, version_ranges))
        .groupBy(*_TABLE_KEY, "version.history_id", "keys", "nulls")
        .agg(
            F.count("*").alias("records"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )
    declared_schemas = history.select(
        "history_id", catalog.declared_columns(F.col("column_defs")).alias("declared")
    )
    return (
        skew_join(event_counts, declared_schemas, ["history_id"], "left")
        .select("*", F.inline(_schema_violations()))
        .groupBy(*_TABLE_KEY, "column_name", "problem")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_pos").alias("first_pos"),
            F.max("last_pos").alias("last_pos"),
        )
    )


def decode_logical_types(records: DataFrame, history: DataFrame) -> DataFrame:
    """Decode DECIMAL, DATE and DATETIME values in each after image using the schema in effect."""
    after = envelope()["after"]
    write_events = events(records, having=_TABLE_KEY).where(after.is_object())
    images = write_events.select(
        "record_id", *_TABLE_KEY, "pos", after.variant().alias("image")
    )
    declared_columns = catalog.declared_columns(F.col("column_defs"))
    encoded_columns = F.filter(
        declared_columns, lambda column: column["type_name"].isin(*_ENCODED_TYPES)
    )
    versions = catalog.versions(
        history.withColumn("columns", encoded_columns), "columns"
    )
    versions = versions.select(*_TABLE_KEY, "from_pos", "to_pos", "columns")

    field_value = JsonNode(F.col("cell"))
    type_name = F.col("type_name")
    is_decimal = type_name == "DECIMAL"
    encoded_fields = (
        with_schema_version(*materialize_all(images, versions))
        .where(F.size("version.columns") > 0)
        .withColumn("image", jsontext.evaluate_once(JsonNode(F.col("image")).fields()))
        .select("record_id", "image", F.inline("version.columns"))
        .withColumn("cell", F.col("image")[F.col("name")])
        .where(~field_value.is_absent() & ~field_value.is_null())
        .withColumn("text", F.when(is_decimal, field_value.string()))
        .withColumn("number", F.when(~is_decimal, field_value.integer()))
        .withColumn("digits", wire.unscaled_digits(F.col("text")))
    )
    decoded_columns = {
        "decimal_value": wire.scaled_decimal(F.col("digits"), F.zeroifnull("scale")),
        "date_value": F.when(type_name == "DATE", wire.wire_date(F.col("number"))),
        "utc_value": F.when(
            type_name == "DATETIME", wire.wire_datetime(F.col("number"))
        ),
    }
    is_decoded = F.greatest(*map(F.isnotnull, decoded_columns))
    return encoded_fields.withColumns(decoded_columns).select(
        "record_id",
        F.col("name").alias("column_name"),
        type_name,
        is_decoded.alias("ok"),
        *decoded_columns,
    )


def _with_after_fields(change_events: DataFrame) -> DataFrame:
    image = jsontext.evaluate_once(envelope()["after"].fields())
    return change_events.withColumn("image", image).where(F.col("image").isNotNull())


def _schema_violations() -> Column:
    """Return an image's violations of the `declared` schema, based on its `keys` and `nulls`."""

    def to_violations(names: Column, problem: str) -> Column:
        label = F.lit(problem).alias("problem")
        return F.transform(
            names, lambda name: F.struct(name.alias("column_name"), label)
        )

    required_columns = F.filter("declared", lambda column: ~column["optional"])
    return F.when(
        F.col("declared").isNull(), to_violations(F.lit([""]), "NO_SCHEMA")
    ).otherwise(
        F.concat(
            to_violations(F.array_except("keys", "declared.name"), "UNDECLARED"),
            to_violations(F.array_except("declared.name", "keys"), "MISSING"),
            to_violations(
                F.array_intersect("nulls", required_columns["name"]), "NULL_IN_REQUIRED"
            ),
        )
    )
