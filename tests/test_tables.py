"""Tests for output tables: atomic writes, idempotent batches, bucketing and upserts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide.session import TABLE_BUCKETS
from rowtide.sinks.table import BatchId, KeyedTable, Table
from rowtide.toolkit.folder import Folder
from rowtide.toolkit.keyed import sum_by
from tests.support import make_df, explain_plan, collect_rows, collect_values


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, n bigint", rows)


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()


def test_failed_write_leaves_table_unchanged(spark, path):
    table = Table(spark, path)
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("no")).alias("id")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_values(Table(spark, path).read(), "id") == [0, 1, 2]


def test_reader_snapshot_is_isolated_from_later_writes(spark, path):
    snapshot_df = Table(spark, path).replace(spark.range(2))
    Table(spark, path).replace(spark.range(5, 6))
    assert collect_values(snapshot_df, "id") == [0, 1]
    assert collect_values(spark.read.parquet(*Table(spark, path).folders()), "id") == [
        5
    ]


def test_append_is_idempotent_per_writer_and_batch(spark, path, pairs):
    for batch in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        Table(spark, path).append(pairs(batch), batch)
    assert collect_rows(Table(spark, path).read()) == [("a", 0), ("a", 1), ("b", 0)]


def test_append_missing_skips_existing_keys(spark, path, pairs):
    table = Table(spark, path)
    table.append_missing(pairs(("a", 1), (None, 1)), ["key"])
    table.append_missing(pairs(("a", 2), (None, 2), ("b", 2)), ["key"])
    assert collect_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]


def test_replace_partitions_overwrites_only_written_partitions(spark, path, pairs):
    table = Table(spark, path, partition_by=["key"])
    table.replace_partitions(pairs(("a", 1), ("b", 1), (None, 1)))
    table.replace_partitions(pairs(("b", 2)))
    assert collect_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]
    (stale_dir,) = table.stale_folders()
    assert stale_dir.endswith("/key=b") and stale_dir not in table.folders()


def test_read_by_group_key_prunes_partitions(spark, path, pairs):
    Table(spark, path, group_by=["key"]).replace(
        pairs(("a/b", 1), ("A/B", 2), ("", 3), (None, 4))
    )
    table = Table(spark, path)
    assert collect_rows(table.read(key="a/b")) == [("a/b", 1)]
    assert collect_rows(table.read(key=None)) == [(None, 4)]
    assert "PartitionFilters: [isnotnull(group_bucket" in explain_plan(
        table.read(key="")
    )
    with pytest.raises(ValueError):
        table.read(n=1)


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(None, [(None, 5), ("a", 6)]), (sum_by, [(None, 9), ("a", 12)])],
)
def test_upserts_merge_consistently_across_compaction(
    spark, path, pairs, merge, expected
):
    table = KeyedTable(spark, path, ["key"], merge, max_parts=3)
    for n in range(1, 7):
        table.upsert(pairs((None if n % 2 else "a", n)))
    assert len(table.folders()) <= 3
    assert collect_rows(table.read()) == expected
    assert collect_rows(table.lookup(pairs((None, 0)).select("key"))) == expected[:1]


@pytest.mark.parametrize("key", ["7", None])
def test_single_key_lookup_reads_only_its_bucket(spark, path, pairs, key):
    session = spark.newSession()
    session.conf.set(TABLE_BUCKETS, 16)
    table = KeyedTable(session, path, ["key"], group_by=["key"])
    table.upsert(pairs((None, 0), *[(str(n), 0) for n in range(300)]))
    table.upsert(pairs((key, 1)))
    assert len(list(Path(table.folders()[0]).glob("group_bucket=*"))) == 16
    for file in Path(path).rglob("*.parquet"):
        if key not in pq.ParquetFile(file).read()["key"].to_pylist():
            file.write_text("deliberately corrupted for the test")
    result_df = table.lookup(make_df(session, "key string", [(key,)]))
    assert collect_rows(result_df) == [(key, 1)]
    assert table.lookup(make_df(session, "key string", [])).isEmpty()


def test_read_shuffles_only_upserted_rows(spark, path):
    def merge_and_flag(df, keys):
        return df.groupBy(keys).agg(F.max("n").alias("n"), F.lit(True).alias("merged"))

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = KeyedTable(session, path, ["id"], merge_and_flag)
    table.upsert(session.range(50_000).selectExpr("id", "0 AS n", "false AS merged"))
    table.upsert(
        session.range(49_999, 50_001, 1, 1).selectExpr(
            "id", "1 AS n", "false AS merged"
        )
    )
    for _ in range(2):
        assert collect_rows(table.read().where("merged"), "id", "n") == [
            (49_999, 1),
            (50_000, 1),
        ]
        assert table.read().count() == 50_001 and "SortMergeJoin" not in explain_plan(
            table.read()
        )
        table.compact()
    assert "Exchange" not in explain_plan(table.read())


def test_reading_keyed_table_as_plain_table_raises(spark, path, pairs):
    KeyedTable(spark, path, ["key"]).upsert(pairs(("a", 1)))
    with pytest.raises(TypeError):
        Table(spark, path).read()


def test_small_appends_do_not_rewrite_large_existing_part(spark, path):
    table = Table(spark, path, max_parts=2)
    table.append(spark.range(50_000))
    large_part_dir = table.folders()[0]
    for _ in range(3):
        table.append(spark.range(1, numPartitions=1))
    assert table.folders()[0] == large_part_dir and len(table.folders()) == 2
    assert table.read().count() == 50_003


def test_publish_does_not_overwrite_existing_file(spark, path):
    folder = Folder(spark, path)
    folder.publish("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish("note", "second")
    assert folder.read("note") == "first"
