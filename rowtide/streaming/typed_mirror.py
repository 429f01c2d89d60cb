"""A typed mirror of every captured table, with support for schema evolution.

Values are stored with their source types under stable table and column ids rather than names. A
schema change therefore rewrites no data: it only changes which ids a table exposes, and their names
and types. This also lets a single stream and a single write serve any number of tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import sqltypes
from rowtide.functions.jsontext import JsonNode, evaluate_once
from rowtide.functions.text import digest
from rowtide.model import DELETE, READ, ROW_OPS, TRUNCATE, UPDATE
from rowtide.operators import envelopes
from rowtide.operators.identity import assign_schema_ids
from rowtide.operators.images import with_schema_version
from rowtide.sinks.table import BatchId, KeyedTable, Table
from rowtide.streaming.job import StreamJob
from rowtide.toolkit.keyed import latest_by
from rowtide.toolkit.scratch import cached
from rowtide.toolkit.skew import materialize_for_size_stats, skew_join
from rowtide.toolkit.timeline import Timeline, earlier_max, running_sum

# Keyed rows set `record_key`, keyless changes set `event`, and truncates set neither.
_ENTRY_KEY = ["table_id", "record_key", "event"]
# Join key from a change back to the raw record that holds its payload.
_RECORD_COLUMNS = ["record_id", "value_hash"]


class TypedMirror(StreamJob):
    """Mirrors all tables in the raw feed; `table(db, tbl)` returns one with its current schema.

    A keyless table is a multiset of rows: each change adds its `after` image and removes one row
    equal to its `before` image. Changes with the same position and value are deduplicated as
    redeliveries, and a new snapshot replaces the table's contents.

    Records with no known schema are buffered in `unapplied` until the schema history covers them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.catalog = Table(spark, f"{output_dir}/catalog")
        self.unapplied = Table(spark, f"{output_dir}/unapplied")
        self._rows = KeyedTable(
            spark,
            f"{output_dir}/rows",
            [*_ENTRY_KEY, "side"],
            _get_latest_changes,
            group_by=["table_id"],
        )

    def load_schemas(
        self, history: DataFrame, renames: DataFrame | None = None
    ) -> None:
        """Load the schema history and apply any pending records that it now covers.

        Call this again as the history grows; ids remain stable.
        """
        self.catalog.replace(assign_schema_ids(history, renames))
        if self.unapplied.exists():
            pending = self.unapplied.read()
            changes = _drop_payload(pending)
            if not self._versioned(changes).where("table_id IS NOT NULL").isEmpty():
                self._absorb(
                    pending.drop("db", "tbl", "op"),
                    changes,
                    None,
                    self.unapplied.replace,
                )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        events = envelopes.events(rows, having=["db", "tbl"])
        events = events.where(F.col("op").isin(*ROW_OPS, TRUNCATE))
        with cached(_drop_payload(events)) as changes:
            self._absorb(
                rows, changes, batch, lambda df: self.unapplied.append(df, batch)
            )

    def table(self, db: str, tbl: str) -> DataFrame:
        """Return a table by its current name, with its current columns and types.

        `_rescued` holds, as JSON, the fields that were undeclared or could not be cast, either to
        the type they were written with or to a later one.
        """
        versions = self._present().where((F.col("db") == db) & (F.col("tbl") == tbl))
        version = versions.first()
        if version is None:
            raise LookupError(
                f"no table {db}.{tbl} exists at the end of the schema history"
            )
        columns = [
            JsonNode(F.col("values")[index]).cast(column.spark_type).alias(column.name)
            for index, column in enumerate(version.columns)
        ]
        rows = self._shown(versions, table_id=version.table_id)
        return rows.select(*columns, F.col("rescued_json").alias("_rescued"))

    def all_rows(self) -> DataFrame:
        """Return the rows of all tables, each with its table's `columns` and its values as JSON."""
        column_ddl = F.transform(
            "columns", lambda c: F.concat_ws(" ", c["name"], c["spark_type"])
        )
        versions = self._present().withColumn("layout", F.array_join(column_ddl, ", "))
        return self._shown(versions).select(
            "db",
            "tbl",
            "record_key",
            "pos",
            F.col("layout").alias("columns"),
            F.to_json(F.map_from_arrays("columns.name", "values")).alias("row_json"),
            "rescued_json",
        )

    def _versioned(self, changes: DataFrame) -> DataFrame:
        """Add each change's `table_id` and the `history_id` of its schema version."""
        versioned = with_schema_version(changes, self.catalog.read().drop("columns"))
        return versioned.select(
            "version.table_id", "version.history_id", *changes.columns
        )

    def _absorb(
        self,
        records: DataFrame,
        changes: DataFrame,
        batch: BatchId | None,
        write_unapplied: Callable[[DataFrame], object],
    ) -> None:
        """Decode and upsert only the latest change for each row.

        Records with no known schema are passed to `write_unapplied`. Payloads are re-read from
        `records`, which is cheaper than caching them.
        """
        hashed = records.withColumn("value_hash", F.xxhash64("value"))
        with cached(self._versioned(changes)) as versioned:
            matched = versioned.where("table_id IS NOT NULL").drop("db", "tbl")
            # A numeric leading key lets the aggregation's sort skip most string comparisons.
            with_entry_hash = matched.withColumn("entry_hash", F.xxhash64(*_ENTRY_KEY))
            latest = _get_latest_changes(
                with_entry_hash, ["entry_hash", *_ENTRY_KEY]
            ).drop("entry_hash")
            latest = latest.join(
                hashed.select(*_RECORD_COLUMNS, "value"), _RECORD_COLUMNS
            )
            with_schema = skew_join(
                latest, self._layouts(), ["history_id"], like=matched
            )
            self._rows.upsert(_decode_cells(with_schema), batch)

            unmatched = versioned.where("table_id IS NULL").select(
                *_RECORD_COLUMNS, "db", "tbl", "op"
            )
            with cached(unmatched.distinct()) as pending:
                write_unapplied(
                    hashed.join(pending, _RECORD_COLUMNS).select(
                        *records.columns, "db", "tbl", "op"
                    )
                )

    def _layouts(self) -> DataFrame:
        """Return the column `ids`, `names` and `types` needed to decode each schema version."""
        types = F.arrays_zip("columns.type_name", "columns.scale")
        return self.catalog.read().select(
            "history_id",
            F.col("columns.id").alias("ids"),
            F.col("columns.name").alias("names"),
            types.alias("types"),
        )

    def _shown(self, versions: DataFrame, **group_filter: str) -> DataFrame:
        """Return the live rows of the given tables with `columns`, `values` and `rescued_json`."""
        op = F.col("op")
        is_keyless = F.col("event").isNotNull()
        stored = self._rows.versions(**group_filter)
        table_state = stored.where(F.col("record_key").isNull()).groupBy("table_id")
        table_state = table_state.agg(
            F.max(F.when(op.isin(TRUNCATE, READ), F.col("pos"))).alias("emptied_at"),
            F.min_by(F.map_keys("cells"), F.when(is_keyless, F.col("pos"))).alias(
                "first_ids"
            ),
        )
        column_specs = F.arrays_zip(
            "columns.id", "columns.name", "columns.type_name", "columns.scale"
        )
        tables = versions.drop("history_id", "from_pos", "to_pos").withColumn(
            "columns", column_specs
        )
        tables = materialize_for_size_stats(
            tables.join(table_state, "table_id", "left")
        )

        def filter_since_reset(entries: DataFrame) -> DataFrame:
            joined = skew_join(
                self._rows.merged(entries), tables, ["table_id"], like=entries
            )
            return joined.where(~(F.col("pos") < F.col("emptied_at")).eqNullSafe(True))

        keyed = filter_since_reset(stored.where(F.col("record_key").isNotNull())).where(
            op != DELETE
        )
        keyless = _get_live_keyless_rows(
            materialize_for_size_stats(filter_since_reset(stored.where(is_keyless)))
        )
        return _cast_to_current_schema(keyed.unionByName(keyless))

    def _present(self) -> DataFrame:
        return self.catalog.read().where(F.col("to_pos").isNull())


def _drop_payload(events: DataFrame) -> DataFrame:
    """Select only the change metadata of each event: row identity, position and operation."""
    op, key = F.col("op"), F.col("record_key")
    return events.select(
        "record_id",
        F.xxhash64("value").alias("value_hash"),
        "db",
        "tbl",
        "pos",
        "op",
        F.when(op != TRUNCATE, key).alias("record_key"),
        F.when((op != TRUNCATE) & key.isNull(), digest("pos", "value")).alias("event"),
    )


def _get_latest_changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    return latest_by(rows, keys, "pos", "record_id")


def _get_live_keyless_rows(images: DataFrame) -> DataFrame:
    """Return the `after` images that were not retracted by a later `before` image.

    Rows are compared on the columns present throughout the table's history. Scanning in reverse log
    order, an inserted row is live if it raises the running balance of inserts minus deletes to a
    new positive maximum.
    """
    common_ids = F.array_intersect("first_ids", "columns.id")
    content = F.transform(
        common_ids, lambda col_id: JsonNode(F.col("cells")[col_id]).cast("string")
    )
    is_insert = F.col("side") == "after"
    reverse_order = {
        "pos_down": F.bitwise_not("pos"),
        "removes": (~is_insert).cast("int"),
    }
    deltas = images.withColumns(
        reverse_order | {"content": F.sha2(F.to_json(content), 256)}
    )
    timeline = Timeline.of(deltas, ["table_id", "content"], *reverse_order, "record_id")
    deltas = timeline.scan(
        deltas, balance=running_sum(F.when(is_insert, 1).otherwise(-1))
    )
    deltas = timeline.scan(deltas, height=earlier_max(F.col("balance")))
    return deltas.where(F.col("balance") > F.greatest("height", F.lit(0))).select(
        images.columns
    )


def _cast_to_current_schema(rows: DataFrame) -> DataFrame:
    """Add `values` cast to the current schema, and put failed casts in `rescued_json`."""
    cells = F.transform("columns.id", lambda col_id: F.col("cells")[col_id])
    values = F.zip_with(
        cells,
        "columns",
        lambda cell, c: sqltypes.cast_to_column_type(JsonNode(cell), c),
    )
    failed_casts = F.zip_with(
        "columns.id",
        "values",
        lambda col_id, value: F.when(value.isNull(), F.col("cells")[col_id]),
    )
    merged = F.map_zip_with(
        F.coalesce("rescued", F.create_map()),
        F.map_from_arrays("columns.name", failed_casts),
        lambda _, existing, cell: F.coalesce(cell, existing),
    )
    rescued = F.to_json(F.map_filter(merged, lambda _, cell: cell.isNotNull()))
    has_rescued = F.exists(F.map_values("rescued"), F.isnotnull) | F.exists(
        failed_casts, F.isnotnull
    )
    return rows.withColumn("values", evaluate_once(values)).withColumn(
        "rescued_json", F.when(has_rescued, rescued)
    )


def _decode_cells(changes: DataFrame) -> DataFrame:
    """Decode each payload into `cells` keyed by column id, with undecoded fields in `rescued`.

    A keyed change yields its `after` image; a keyless one yields the images it adds and removes.
    """
    names, fields, values, side = map(F.col, ("names", "fields", "values", "side"))

    def needs_rescue(name: Column, raw: Column) -> Column:
        decoded = F.get(values, (F.array_position(names, name) - 1).cast("int"))
        is_omitted = (
            envelopes.is_outline() & envelopes.field_text(side, name).isNotNull()
        )
        return decoded.isNull() & (~F.is_variant_null(raw) | is_omitted)

    def stringify_nested(name: Column, raw: Column) -> Column:
        # Keep objects and arrays as text: serializing a deeply nested variant overflows the stack.
        as_text = envelopes.is_outline() | JsonNode(raw).kind().isin("OBJECT", "ARRAY")
        return F.when(
            as_text, envelopes.field_text(side, name).cast("variant")
        ).otherwise(raw)

    is_keyless = F.col("event").isNotNull()
    op = F.col("op")
    sides = (
        F.when(is_keyless & (op == UPDATE), F.lit(["before", "after"]))
        .when(is_keyless & (op == DELETE), F.lit(["before"]))
        .otherwise(F.lit(["after"]))
    )
    before, after = (
        envelopes.envelope()[name].fields() for name in ("before", "after")
    )
    raw_values = F.transform(names, lambda name: fields[name])
    decoded = F.zip_with(
        raw_values, "types", lambda raw, c: sqltypes.decode(JsonNode(raw), c)
    )
    return (
        envelopes.with_envelope(changes)
        .withColumn("side", F.explode(sides))
        .withColumn(
            "fields", evaluate_once(F.when(side == "before", before).otherwise(after))
        )
        .withColumn("values", decoded)
        .select(
            *_ENTRY_KEY,
            "side",
            "pos",
            "record_id",
            "op",
            F.map_from_arrays("ids", values).alias("cells"),
            F.transform_values(
                F.map_filter(fields, needs_rescue), stringify_nested
            ).alias("rescued"),
        )
    )
