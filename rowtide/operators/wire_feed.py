"""Publish typed tables as a raw feed in the connectors' common wire format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions import naming, sqltypes, wire
from rowtide.functions.jsontext import LOSSLESS_JSON_OPTIONS
from rowtide.functions.search import array_literal
from rowtide.functions.times import from_millis
from rowtide.model import READ, SCHEMAS, SNAPSHOT_POS, SOURCE_UTC_OFFSET_HOURS
from rowtide.operators import catalog
from rowtide.operators.change_feed import ChangeFeed
from rowtide.sinks.table import Table
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.timeline import Timeline, running_count


def to_snapshot_records(
    df: DataFrame,
    db: str,
    table: str,
    key_columns: Sequence[str],
    ts_ms: int,
    utc_offset_hours: int = SOURCE_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Encode a snapshot as `pos`, `record_key`, `value` and `ts_ms`, positioned before all changes.

    Timezone-naive timestamps are shifted by `utc_offset_hours` to the source's local time.
    """
    row = F.struct(*[df[i] for i in range(len(df.columns))])
    after = wire.encode_row(row, df.schema, utc_offset_hours)
    key_json = F.to_json(
        F.struct(*[after[name].alias(name) for name in key_columns]),
        LOSSLESS_JSON_OPTIONS,
    )
    ts_col = F.lit(ts_ms).cast("bigint")
    return df.select(
        F.lit(SNAPSHOT_POS).alias("pos"),
        (key_json if key_columns else F.lit(None).cast("string")).alias("record_key"),
        _build_envelope(
            F.lit(None).cast("string"), after, db, table, ts_col, F.lit(READ)
        ).alias("value"),
        ts_col.alias("ts_ms"),
    )


def to_change_records(feed: ChangeFeed, db: str, table: str) -> DataFrame:
    """Encode a typed feed's changes, including duplicates, in the `to_snapshot_records` schema."""
    key_type = feed.rows.schema[feed.key].dataType
    key = wire.encoded(F.col(feed.key), key_type).alias(feed.key)

    def encode_image(image_name: str) -> Column:
        row = F.struct(feed.key, *feed.unpack(F.col(image_name)))
        return F.when(
            F.col(image_name).isNotNull(), wire.encode_row(row, _row_type(feed))
        )

    images = encode_image("before"), encode_image("after")
    value = _build_envelope(*images, db, table, F.col("source.ts_ms"), F.col("op"))
    record_key = F.to_json(F.struct(key), LOSSLESS_JSON_OPTIONS).alias("record_key")
    return feed.changes().select(
        "pos", record_key, value.alias("value"), "source.ts_ms"
    )


class WireFeed:
    """A database's raw feed: snapshots and changes in `records`, and their schemas in `history`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, db: str, name: str = "typed"
    ):
        self._db, self._name = db, name
        self.records = Table(spark, f"{output_dir}/records")
        self.history = Table(spark, f"{output_dir}/schema_history")

    def publish(
        self,
        snapshots: dict[str, DataFrame],
        feeds: dict[str, ChangeFeed],
        snapshot_ms: int,
    ) -> None:
        """Append the unpublished records from each table's changes and its snapshot, if any.

        Record IDs continue from the current maximum and increase with log position.
        """
        record_dfs = [
            self._labelled(
                to_snapshot_records(df, self._db, t, [feeds[t].key], snapshot_ms), t
            )
            for t, df in snapshots.items()
        ]
        record_dfs += [
            self._labelled(to_change_records(feed, self._db, t), t)
            for t, feed in feeds.items()
        ]
        run_concurrently(
            lambda: self._append(
                reduce(DataFrame.unionByName, record_dfs), snapshot_ms
            ),
            lambda: self._declare(feeds, snapshot_ms),
        )

    def _labelled(self, records: DataFrame, table: str) -> DataFrame:
        name_parts = self._name, self._db, table
        topic = F.lit(f"{naming.TOPIC_PREFIX_FORMAT % name_parts}.{self._db}.{table}")
        metadata = {
            "connector": F.lit(naming.UID_FORMAT % name_parts),
            "topic": naming.sanitize_topic_name(topic),
        }
        return records.withColumns(metadata | {"topic_partition": F.lit(0)})

    def _append(self, records: DataFrame, snapshot_ms: int) -> None:
        dedup_key = ["connector", "record_key", "pos"]
        max_record_id = 0
        if self.records.exists():
            records = records.join(self.records.read(), dedup_key, "anti")
            max_record_id = self.records.read().agg(F.max("record_id")).first()[0] or 0
        new_records = materialize(
            records.distinct().withColumn("tie", F.xxhash64(*dedup_key))
        )
        numbered = Timeline.of(new_records, [], "pos", "tie").scan(
            new_records, number=running_count()
        )
        ingest_columns = {
            "record_id": F.col("number") + max_record_id,
            "received_at": F.coalesce(
                from_millis(F.col("ts_ms")), from_millis(F.lit(snapshot_ms))
            ),
        }
        columns = StructType.fromDDL(SCHEMAS["cdc_records"]).names
        self.records.append(numbered.withColumns(ingest_columns).select(columns))

    def _declare(self, feeds: dict[str, ChangeFeed], ts_ms: int) -> None:
        """Append a CREATE statement for each table that is not yet in the schema history."""
        existing_tables = self.history.notes().get("tables", [])
        new_tables = [table for table in feeds if table not in existing_tables]
        statements = [
            self._creation(table, feeds[table])
            | {"history_id": history_id, "ts_ms": ts_ms}
            for history_id, table in enumerate(new_tables, len(existing_tables) + 1)
        ]
        exploded = F.inline(
            array_literal(statements, f"struct<{SCHEMAS['schema_history']}>")
        )
        if new_tables:
            history_rows = self.history.spark.range(1, numPartitions=1).select(exploded)
            self.history.append(history_rows, tables=existing_tables + new_tables)

    def _creation(self, table: str, feed: ChangeFeed) -> dict:
        columns = [
            sqltypes.to_column_definition(field) | {"optional": field.name != feed.key}
            for field in _row_type(feed)
        ]
        columns_ddl = ", ".join(
            f"{column['name']} {column['type_name']}" for column in columns
        )
        return {
            "db": self._db,
            "tbl": table,
            "pos": SNAPSHOT_POS,
            "change_type": catalog.CREATE,
            "ddl": f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({feed.key}))",
            "column_defs": columns,
            "key_columns": [feed.key],
        }


def _row_type(feed: ChangeFeed) -> StructType:
    return StructType([feed.rows.schema[feed.key], *feed.image_type])


def _build_envelope(
    before: Column, after: Column, db: str, table: str, ts_ms: Column, op: Column
) -> Column:
    source = F.struct(
        F.lit(db).alias("db"), F.lit(table).alias("table"), ts_ms.alias("ts_ms")
    )
    fields = {"before": before, "after": after, "source": source, "op": op}
    return F.to_json(
        F.struct(*[field.alias(name) for name, field in fields.items()]),
        LOSSLESS_JSON_OPTIONS,
    )
