"""Parquet tables with atomic commits and writes that are safe to retry.

Vanilla Spark can neither merge into Parquet nor overwrite it atomically. Each write therefore goes
to a new directory under `data/`, and a numbered manifest under `commits/` then lists the
directories (parts) that make up the table. A failed write leaves the table unchanged, and files are
never overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from rowtide.session import TABLE_BUCKETS, get_tuning_setting
from rowtide.toolkit.folder import Folder
from rowtide.toolkit.keyed import join_on, latest_by
from rowtide.toolkit.skew import is_broadcastable, skew_join

_BUCKET = "group_bucket"
_MAX_DEFAULT_BUCKETS = 1024
# Beyond this many key ranges, evaluating the predicate costs more than the pruning saves.
_MAX_KEY_RANGES = 64
_COMMIT = "_commit"
# Unlike Parquet, text is not compressed by default. Gzip is not splittable, so keep files small.
_WRITE_OPTIONS = {
    "text": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": 250_000,
    }
}

# Computes a table's parts after a write from its existing parts and the newly written ones.
_PartsAfter = Callable[[list[str], list[str]], list[str]]


class BatchId(NamedTuple):
    """Identifies a writer's batch so that a table can detect replays and write idempotently."""

    writer: str
    number: int


class _Layout(NamedTuple):
    file_format: str
    partition_by: list[str]
    group_by: list[str]
    buckets: int


class Table:
    """A table of Parquet (or gzipped text) files.

    Use `partition_by` for low-cardinality columns: it creates one directory per value. Use
    `group_by` for high-cardinality columns, such as a table name: groups are hashed into the
    session's `TABLE_BUCKETS` buckets and sorted, so `read(db=..., tbl=...)` scans one bucket and
    skips most of its row groups. The first write fixes the layout, so readers only need the path.
    When appends take an unpartitioned table above `max_parts` parts, the small ones are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        group_by: Sequence[str] = (),
        file_format: str = "parquet",
        max_parts: int = 32,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._data = f"{self._folder.path}/data"
        self._max_parts = max_parts
        default_buckets = min(
            spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
        )
        num_buckets = get_tuning_setting(spark, TABLE_BUCKETS) or default_buckets
        layout = _Layout(file_format, list(partition_by), list(group_by), num_buckets)
        self._commit = {
            "number": 0,
            "parts": [],
            "notes": {},
            "layout": layout._asdict(),
        }

    def exists(self) -> bool:
        return self._head()["number"] > 0

    def notes(self) -> dict:
        """Return the metadata that writers have committed with their rows."""
        return self._head()["notes"]

    def has(self, batch: BatchId | None) -> bool:
        return batch is not None and self.notes().get(batch.writer, -1) >= batch.number

    def folders(self) -> list[str]:
        """Return the data directories of the latest commit."""
        return [f"{self._data}/{part}" for part in self._head()["parts"]]

    def stale_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete while no job is running."""
        current_parts = set(self._head()["parts"])
        all_parts = [
            part
            for write_dir in self._folder.names("data")
            for part in self._parts_of(write_dir)
        ]
        return [
            f"{self._data}/{part}" for part in all_parts if part not in current_parts
        ]

    def read(self, **group) -> DataFrame:
        """Read all rows, or a single group when a value is given for every `group_by` column."""
        rows = self._load(self._parts(), self._in_group(group))
        if _COMMIT in rows.columns:
            raise TypeError(
                f"{self._folder.path} holds upserts; read it through its job's class"
            )
        return rows

    def read_beyond(self, seen_dirs: Collection[str]) -> DataFrame:
        """Read the rows written since `folders()` returned `seen_dirs`."""
        parts = [
            part
            for part in self._head()["parts"]
            if f"{self._data}/{part}" not in seen_dirs
        ]
        return self._load(parts)

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result."""
        self._store(rows, lambda _, new_parts: new_parts, notes)
        return self.read()

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, batch: BatchId | None = None, **notes) -> None:
        """Append rows, unless `batch` has already been committed."""
        if self.has(batch):
            return
        notes |= {batch.writer: batch.number} if batch else {}
        self._store(rows, lambda old_parts, new_parts: old_parts + new_parts, notes)
        if (
            len(self._commit["parts"]) > self._max_parts
            and not self._layout.partition_by
        ):
            self._merge_small_parts()

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(join_on(rows, self.read(), keys, "anti") if self.exists() else rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the top-level partitions present in `rows` and keep all others."""

        def overwrite_partitions(
            old_parts: list[str], new_parts: list[str]
        ) -> list[str]:
            replaced = {part.split("/")[1] for part in new_parts}
            return [
                part for part in old_parts if part.split("/")[1] not in replaced
            ] + new_parts

        self._store(rows, overwrite_partitions, {})

    @property
    def _layout(self) -> _Layout:
        return _Layout(**self._commit["layout"])

    def _parts(self) -> list[str]:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self._commit["parts"]

    def _head(self) -> dict:
        """Return the latest commit, using exponential search to avoid listing a long commit log."""
        version, step = self._commit["number"], 1
        while step:
            found = self._folder.has(_commit_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > self._commit["number"]:
            self._commit = json.loads(self._folder.read(_commit_path(version)))
        return self._commit

    def _store(self, rows: DataFrame, resolve_parts: _PartsAfter, notes: dict) -> None:
        parent = self._head()
        commit = parent | {
            "number": parent["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "parts": resolve_parts(parent["parts"], self._write(rows)),
            "notes": parent["notes"] | notes,
        }
        self._folder.publish(_commit_path(commit["number"]), json.dumps(commit))
        self._commit = commit

    def _write(self, rows: DataFrame) -> list[str]:
        file_format, partition_cols, group_by, _ = self._layout
        write_dir = f"write_id=w{uuid4().hex}"
        if group_by:
            rows = rows.withColumn(_BUCKET, self._bucket(group_by))
            partition_cols = [*partition_cols, _BUCKET]
        if partition_cols:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *group_by
            )
        writer = rows.write.options(**_WRITE_OPTIONS.get(file_format, {}))
        writer.save(
            f"{self._data}/{write_dir}", file_format, partitionBy=partition_cols or None
        )
        return self._parts_of(write_dir)

    def _parts_of(self, write_dir: str) -> list[str]:
        if not self._layout.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}" for name in self._folder.names(f"data/{write_dir}")
        ]

    def _schema(self) -> StructType:
        return StructType.fromJson(self._commit["schema"])

    def _load(self, parts: Sequence[str], predicate: Column | None = None) -> DataFrame:
        """Read the given parts; `predicate` may also reference the bucket column."""
        schema = self._schema()
        paths = [f"{self._data}/{part}" for part in parts]
        columns = schema.fieldNames()
        if self._layout.group_by:
            schema = schema.add(_BUCKET, "integer")
        rows = self.spark.read.load(
            paths, self._layout.file_format, schema, basePath=self._data
        )
        return (rows if predicate is None else rows.where(predicate)).select(*columns)

    def _in_group(self, group: dict) -> Column | None:
        if not group:
            return None
        schema = self._schema()
        group_by = self._layout.group_by
        if sorted(group) != sorted(group_by):
            raise ValueError(f"the table is grouped by {group_by}, not {list(group)}")
        values = [F.lit(group[name]).cast(schema[name].dataType) for name in group_by]
        predicate = F.col(_BUCKET) == self._bucket(values)
        for name, value in zip(group_by, values):
            predicate &= F.col(name).eqNullSafe(value)
        return predicate

    def _near(self, keys_df: DataFrame) -> Column | None:
        """Build a predicate that prunes a scan to the buckets and key ranges of `keys_df`."""
        schema = self._schema()
        group_by = self._layout.group_by
        if not group_by or not set(group_by) <= set(keys_df.columns):
            return None
        bucket = self._bucket(
            [F.col(name).cast(schema[name].dataType) for name in group_by]
        )
        key = F.col(group_by[0])
        bucket_stats = (
            keys_df.groupBy(bucket)
            .agg(F.min(key), F.max(key), F.max(key.isNull()))
            .collect()
        )
        in_buckets = F.col(_BUCKET).isin([stats[0] for stats in bucket_stats])
        supports_ranges = isinstance(
            schema[group_by[0]].dataType, (IntegralType, StringType)
        )
        if not supports_ranges or len(bucket_stats) > _MAX_KEY_RANGES:
            return in_buckets
        range_filters = [
            key.between(low, high)
            for _, low, high, _ in bucket_stats
            if low is not None
        ]
        null_filter = key.isNull() & F.lit(
            any(has_null for *_, has_null in bucket_stats)
        )
        return in_buckets & reduce(or_, range_filters, null_filter)

    def _bucket(self, values: Sequence[Column | str]) -> Column:
        return F.pmod(F.xxhash64(*values), F.lit(self._layout.buckets)).cast("int")

    def _merge_small_parts(self) -> None:
        """Compact the newest parts, skipping old ones larger than all later parts combined."""
        parts = self._commit["parts"]
        sizes = [self._folder.size(f"data/{part}") for part in parts]
        start = 0
        while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged = self.merged(self._load(parts[start:]))
        self._store(
            merged, lambda old_parts, new_parts: old_parts[:start] + new_parts, {}
        )

    def merged(self, rows: DataFrame) -> DataFrame:
        """Merge stored rows into current rows. A table without keys returns them unchanged."""
        return rows


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts without a rewrite.

    An upsert only appends files. On read, `merge` reduces each key's rows to one; the default is
    last-write-wins. Write cost therefore scales with batch size, not table size. The same applies
    to `lookup` if the table is grouped by the lookup columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
        **layout,
    ):
        super().__init__(spark, path, **layout)
        self.keys = list(keys)
        self._merge = merge

    def read(self, **group) -> DataFrame:
        """Read the current rows. Base rows are shuffled only if their key has been upserted.

        This applies while the upserted keys fit within Spark's broadcast threshold. Above it, all
        parts are merged on read until `compact` rewrites them as one.
        """
        parts = self._parts()
        predicate = self._in_group(group)
        if len(parts) > 1 and not group:
            base, upserts = (
                Table._load(self, subset) for subset in (parts[:1], parts[1:])
            )
            upsert_keys = upserts.select(self.keys)
            if is_broadcastable(upsert_keys):
                merged = self.merged(
                    join_on(base, upsert_keys, self.keys, "semi").union(upserts)
                )
                unchanged = join_on(base, upsert_keys, self.keys, "anti")
                return unchanged.select(merged.columns).union(merged)
        return self.merged(self._load(parts, predicate))

    def versions(self, **group) -> DataFrame:
        """Read the unmerged row versions, a superset of the current rows, without a shuffle."""
        return self._load(self._parts(), self._in_group(group))

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Read `versions` from the files and row groups that may hold the groups in `keys_df`."""
        return self._load(self._parts(), self._near(keys_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, which holds distinct full or partial keys."""
        # A full key has at most one row per part, so only a partial key can be skewed.
        join = join_on if set(keys_df.columns) == set(self.keys) else skew_join
        candidates = self.candidates(keys_df)
        return self.merged(
            join(candidates, keys_df, keys_df.columns, "semi", match_nulls=True)
        )

    def upsert(self, rows: DataFrame, batch: BatchId | None = None, **notes) -> None:
        """Upsert rows, which must be unique by key, unless `batch` has already been committed."""
        self.append(rows, batch, **notes)

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads need no merging."""
        if len(self._parts()) > 1:
            self.replace(self.read())

    def _store(self, rows: DataFrame, resolve_parts: _PartsAfter, notes: dict) -> None:
        version = F.lit(self._head()["number"] + 1).cast("bigint")
        super()._store(rows.withColumn(_COMMIT, version), resolve_parts, notes)

    def _load(self, parts: Sequence[str], predicate: Column | None = None) -> DataFrame:
        # A single part is already unique by key, so it needs neither commit numbers nor merging.
        rows = super()._load(parts, predicate)
        return rows.drop(_COMMIT) if len(parts) == 1 else rows

    def merged(self, rows: DataFrame) -> DataFrame:
        if _COMMIT not in rows.columns:
            return rows
        if self._merge:
            return self._merge(rows.drop(_COMMIT), self.keys)
        return latest_by(rows, self.keys, _COMMIT).drop(_COMMIT)


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"
