"""Tests for live capture, mocking the database with Spark views and the broker with files."""

from datetime import date
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from rowtide.plans import capture
from rowtide.sources.live import LiveSource, build_capture_plan
from rowtide.streaming.capture import ChangeLog
from tests.support import (
    MONDAY,
    MONDAY_MS,
    make_envelope,
    form,
    make_df,
    collect_rows,
    collect_values,
    write_table,
)

TABLES_SCHEMA = "table_schema string, table_name string, table_type string"
KEY_USAGE_SCHEMA = (
    "table_schema string, table_name string, constraint_name string, "
    "column_name string, ordinal_position int"
)
KAFKA_MESSAGE_SCHEMA = "value binary, topic string, partition int, offset long, timestamp timestamp, key binary"
NOTE_SCHEMA = "text string, fee decimal(5,2), day date, seen timestamp_ntz"
SKEWED_ROWS = [(n**4, f"code{n}" if n else None) for n in range(40)]


@pytest.fixture
def shares(spark, monkeypatch, tmp_path):
    """Mock the database and broker, and return a list that records rows per JDBC partition."""
    partition_sizes = []

    def mock_query(source, session, table, predicates=None, **partition_options):
        view = table.replace("information_schema.", "").replace("`shop`.", "")
        df = session.sql(f"SELECT * FROM {view}")
        if predicates is None:
            return df
        partition_sizes.extend(df.where(predicate).count() for predicate in predicates)
        return reduce(DataFrame.union, map(df.where, predicates))

    def mock_messages(source, session, brokers, since_ms):
        return session.readStream.schema(KAFKA_MESSAGE_SCHEMA).parquet(
            f"{tmp_path}/topics"
        )

    base_tables = [("shop", name, "BASE TABLE") for name in ("item", "note_1", "other")]
    keys = [
        ("shop", "item", "PRIMARY", "id", 1),
        ("shop", "item", "by_code", "code", 1),
    ]
    views = {
        "tables": make_df(
            spark, TABLES_SCHEMA, [*base_tables, ("shop", "note_view", "VIEW")]
        ),
        "key_column_usage": make_df(spark, KEY_USAGE_SCHEMA, keys),
        "item": make_df(spark, "id bigint, code string", SKEWED_ROWS),
        "note_1": make_df(
            spark,
            NOTE_SCHEMA,
            [("twice", Decimal("-0.01"), date(1970, 1, 2), MONDAY)] * 2,
        ),
    }
    for name, df in views.items():
        df.coalesce(1).createOrReplaceTempView(name)
    monkeypatch.setattr(LiveSource, "query", mock_query)
    monkeypatch.setattr(LiveSource, "messages", mock_messages)
    return partition_sizes


@pytest.fixture
def source(spark):
    return LiveSource.configured(make_df(spark, "cdc_config", [form("item", id=1)]), 1)


def test_partitions_integer_key_into_balanced_ranges(spark, source, shares):
    assert (
        collect_rows(source.read(spark, "item", source.primary_key(spark, "item"), 4))
        == SKEWED_ROWS
    )
    assert shares == [10] * 4


@pytest.mark.parametrize("key", [["code"], []])
def test_hash_partitions_tables_without_integer_key(spark, source, shares, key):
    assert collect_rows(source.read(spark, "item", key, 4)) == SKEWED_ROWS
    assert len(shares) == 4 and min(shares) > 0


def test_snapshots_included_tables_once_then_streams_topics(spark, shares, tmp_path):
    write_table(tmp_path, "cdc_config", [form("shop", id=1, tbl="item, shop.note_.*")])
    first_batch = [
        (make_envelope("u"), "a", 0, 7),
        (make_envelope("u"), "b", 0, 7),
        (make_envelope("u"), "b", 1, 7),
    ]
    second_batch = [
        (make_envelope("u"), "c", 0, 7),
        ('{"ddl": "DROP TABLE note_1"}', "a", 0, 9),
    ]
    for batch in (first_batch, second_batch):
        messages = [(value.encode(), *metadata, MONDAY) for value, *metadata in batch]
        make_df(spark, KAFKA_MESSAGE_SCHEMA, messages).write.mode("append").parquet(
            f"{tmp_path}/topics"
        )
        log_df = capture.live_source_capture(
            spark, str(tmp_path), f"{tmp_path}/out", 1, "broker.invalid:9092"
        )
    assert collect_rows(log_df.groupBy("tbl", "op_desc").count()) == [
        ("item", "快照（SNAPSHOT）", 40),
        ("item", "更新（UPDATE）", 4),
        ("note_1", "快照（SNAPSHOT）", 2),
    ]
    assert len(set(collect_values(log_df, "record_id"))) == 46 and sum(shares) == 42
    assert set(collect_values(log_df.where("tbl = 'note_1'"), "after_json")) == {
        f'{{"text":"twice","fee":"/w==","day":1,"seen":{MONDAY_MS}}}'
    }
    schema_changes_df = ChangeLog(spark, f"{tmp_path}/out").schema_changes()
    assert collect_values(schema_changes_df, "ddl") == ["DROP TABLE note_1"]


def test_dry_run_reports_config_errors_without_leaking_credentials(spark, source):
    overrides = [
        {},
        {"datasource_type": None},
        {"password": " "},
        {"hostname": "h/?x=1"},
    ]
    configs = [
        form("a b", id=config_id) | override
        for config_id, override in enumerate(overrides)
    ]
    configs_df = make_df(spark, "cdc_config", configs)
    plan_df = build_capture_plan(configs_df)
    assert collect_rows(plan_df, "config_id", "topic_prefix", "obstacle") == [
        (0, "mysql_cdc_a_b.shop.a_b", None),
        (1, None, "UNSUPPORTED"),
        (2, None, "INCOMPLETE"),
        (3, None, "BAD_ADDRESS"),
    ]
    assert source.password not in repr(source) + repr(plan_df.collect())
    with pytest.raises(ValueError, match="BAD_ADDRESS"):
        LiveSource.configured(configs_df, 3)
