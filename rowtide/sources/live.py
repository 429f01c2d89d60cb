"""Live sources: MySQL tables over JDBC and their CDC topics on Kafka.

Requires the MySQL JDBC driver and Spark's Kafka connector on the session's classpath.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions import naming
from rowtide.functions.text import is_blank
from rowtide.functions.times import from_millis
from rowtide.model import FORM_FIELDS, SOURCE_ZONE
from rowtide.operators.routing import match_include_lists
from rowtide.operators.snapshots import split_ranges
from rowtide.toolkit.skew import skew_join

_JDBC_URL = f"jdbc:mysql://%s:%s/?useCursorFetch=true&connectionTimeZone={SOURCE_ZONE}"
_JDBC_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class LiveSource:
    """A configured source, with the connection details for its tables and CDC topics."""

    uid: str
    db: str
    tbl: str
    jdbc_url: str
    topic_prefix: str
    username: str
    password: str = field(repr=False)

    @classmethod
    def configured(cls, configs: DataFrame, config_id: int) -> LiveSource:
        config = _resolve_endpoints(configs.where(F.col("id") == config_id)).first()
        if config is None:
            raise LookupError(f"there is no configuration {config_id}")
        if config.obstacle:
            raise ValueError(
                f"configuration {config_id} cannot be captured: {config.obstacle}"
            )
        return cls(*[config[source_field.name] for source_field in fields(cls)])

    def tables(self, spark: SparkSession) -> Iterator[str]:
        """Iterate lazily over the names of existing tables that match the include list."""
        all_tables = self.query(spark, "information_schema.tables")
        is_source_table = (F.col("table_schema") == self.db) & (
            F.col("table_type") == "BASE TABLE"
        )
        db_tables = (
            all_tables.where(is_source_table)
            .select("table_schema", "table_name")
            .toDF("db", "tbl")
        )
        config = spark.range(1).withColumns(
            {"db": F.lit(self.db), "tbl": F.lit(self.tbl)}
        )
        return (
            table.tbl
            for table in match_include_lists(db_tables, config).toLocalIterator()
        )

    def primary_key(self, spark: SparkSession, table: str) -> list[str]:
        """Return a table's primary key columns, or an empty list if it has no primary key."""
        key_usage = self.query(spark, "information_schema.key_column_usage")
        matches_table = (F.col("table_schema") == self.db) & (
            F.col("table_name") == table
        )
        key_cols = key_usage.where(
            matches_table & (F.col("constraint_name") == "PRIMARY")
        )
        return [
            name
            for (name,) in key_cols.sort("ordinal_position")
            .select("column_name")
            .collect()
        ]

    def read(
        self, spark: SparkSession, table: str, key: list[str], num_partitions: int
    ) -> DataFrame:
        """Read a full table in parallel, using one JDBC connection per partition.

        Integer keys are range-partitioned. Keys are rarely evenly distributed, so the index is
        scanned first to find equal-sized ranges. Other tables are hash-partitioned by a checksum of
        the key, or of the whole row if there is no key.
        """
        name = f"{_quote_identifier(self.db)}.{_quote_identifier(table)}"
        schema = self.query(spark, name).schema
        if key and isinstance(schema[key[0]].dataType, IntegralType):
            predicates = self._key_ranges(spark, name, key[0], num_partitions)
        else:
            checksum = f"CRC32(CONCAT_WS(',', {', '.join(map(_quote_identifier, key or schema.names))}))"
            predicates = [
                f"{checksum} % {num_partitions} = {i}" for i in range(num_partitions)
            ]
        return self.query(spark, name, predicates=predicates)

    def query(self, spark: SparkSession, table: str, **partitioning) -> DataFrame:
        properties = {"user": self.username, "password": self.password} | _JDBC_OPTIONS
        return spark.read.jdbc(
            self.jdbc_url, table, properties=properties, **partitioning
        )

    def messages(self, spark: SparkSession, brokers: str, since_ms: int) -> DataFrame:
        """Stream all the connector's topics from `since_ms`; checkpointed offsets take precedence.

        Schema changes use the topic named `topic_prefix`; each table has a topic under that prefix.
        """
        options = {
            "kafka.bootstrap.servers": brokers,
            "subscribePattern": re.escape(self.topic_prefix) + r"(\..+)?",
            "startingTimestamp": since_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return spark.readStream.format("kafka").options(**options).load()

    def _key_ranges(
        self, spark: SparkSession, table: str, key: str, num_partitions: int
    ) -> list[str]:
        """Build range predicates covering all rows, including any inserted outside the bounds."""
        column = _quote_identifier(key)
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) AS extent"
        low, high = self.query(spark, bounds_query).first()
        if low == high or num_partitions == 1:
            return ["1 = 1"]
        partitioning = {
            "column": key,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": num_partitions,
        }
        keys = self.query(spark, table, **partitioning).select(
            F.col(column).cast("bigint").alias("id")
        )
        boundaries = sorted(
            chunk.lower_id
            for chunk in split_ranges(keys, "id", num_partitions).collect()
        )[1:]
        inner_ranges = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]}",
            *inner_ranges,
            f"{column} >= {boundaries[-1]}",
        ]


def build_capture_plan(configs: DataFrame) -> DataFrame:
    """Return each configuration's live endpoints, or why it cannot be captured (`obstacle`)."""
    output_cols = ["uid", "jdbc_url", "table_include_list", "topic_prefix", "obstacle"]
    return _resolve_endpoints(configs).select(
        F.col("id").alias("config_id"), *output_cols
    )


def to_raw_records(messages: DataFrame, connector: str) -> DataFrame:
    """Convert Kafka messages to raw records, without the `record_id` that `assign_record_ids` adds.

    A key always maps to the same partition, so offsets serve as positions for ordering its changes.
    """
    return messages.select(
        F.lit(connector).alias("connector"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("pos"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string"),
        from_millis(F.unix_millis("timestamp")).alias("received_at"),
    )


def assign_record_ids(records: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Assign ids starting at `first_id` and return the records with the next available id.

    Each topic partition gets an id range the size of its offset range, so ids are deterministic
    for a given batch.
    """
    partition_cols = ["topic", "topic_partition"]
    length = F.max("pos") - F.min("pos") + 1
    offset_ranges = records.groupBy(partition_cols).agg(
        F.max("pos").alias("last"), length.alias("length")
    )
    # The unpartitioned window is safe: there is only one row per topic partition.
    end_id = first_id + F.sum("length").over(Window.orderBy(partition_cols))
    id_ranges = offset_ranges.select(
        *partition_cols, "last", end_id.alias("end")
    ).toArrow()
    joined = skew_join(
        records, records.sparkSession.createDataFrame(id_ranges), partition_cols
    )
    record_id = (F.col("end") - 1 - (F.col("last") - F.col("pos"))).alias("record_id")
    return joined.select(record_id, *records.columns), max(
        [first_id, *id_ranges["end"].to_pylist()]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _resolve_endpoints(configs: DataFrame) -> DataFrame:
    is_incomplete = F.exists(
        F.array(*FORM_FIELDS), lambda value: value.isNull() | is_blank(value)
    )
    # Allow only a plain host:port to prevent option injection into the JDBC URL.
    is_valid_address = F.concat_ws(":", "hostname", "port").rlike(
        r"\A[A-Za-z0-9._-]+:[0-9]{1,5}\z"
    )
    validation_error = (
        F.when(~naming.is_runnable(), naming.UNSUPPORTED)
        .when(is_incomplete, "INCOMPLETE")
        .when(~is_valid_address, "BAD_ADDRESS")
    )
    endpoints = {
        "jdbc_url": F.format_string(_JDBC_URL, "hostname", "port"),
        "table_include_list": naming.include_list(),
        "topic_prefix": naming.sanitize_topic_name(naming.topic_prefix()),
    }
    valid_endpoints = {
        name: F.when(F.col("obstacle").isNull(), value)
        for name, value in endpoints.items()
    }
    validated = configs.withColumns(
        {"uid": naming.capture_uid(), "obstacle": validation_error}
    )
    return validated.withColumns(valid_endpoints)
