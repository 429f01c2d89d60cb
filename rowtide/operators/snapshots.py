"""Write source table snapshots in the CDC envelope format that raw feed consumers expect."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.jsontext import LOSSLESS_JSON_OPTIONS
from rowtide.functions.search import count_at_most
from rowtide.model import READ
from rowtide.sinks.table import BatchId, Table
from rowtide.toolkit.folder import Folder
from rowtide.toolkit.parallel import run_concurrently

_MAX_SKETCH_SIZE = 65_535
_COMPLETION_MARKER = "load_complete"


def to_envelopes(df: DataFrame, db: str, table: str, ts_ms: int) -> DataFrame:
    """Serialize each row as a JSON read event in `value`, keeping all keys and full precision."""
    source = F.struct(
        F.lit(db).alias("db"), F.lit(table).alias("table"), F.lit(ts_ms).alias("ts_ms")
    )
    event = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct("*").alias("after"),
        source.alias("source"),
        F.lit(READ).alias("op"),
    )
    return df.select(F.to_json(event, LOSSLESS_JSON_OPTIONS).alias("value"))


def from_envelopes(envelopes: DataFrame, row_schema: StructType) -> DataFrame:
    """Parse `to_envelopes` output into `op`, `source` and before/after images of `row_schema`."""
    schema = StructType.fromDDL(
        "op string, source struct<db string, table string, ts_ms bigint>"
    )
    schema.add("before", row_schema).add("after", row_schema)
    return envelopes.select(
        F.inline(F.array(F.from_json("value", schema, LOSSLESS_JSON_OPTIONS)))
    )


class TableLoad:
    """A table's initial load, written in gzipped chunks so it can resume after an interruption."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.envelopes = Table(spark, f"{output_dir}/envelopes", file_format="text")
        self._folder = Folder(spark, output_dir)

    def is_complete(self) -> bool:
        return self._folder.has(_COMPLETION_MARKER)

    def run(self, chunks: Iterable[DataFrame], db: str, table: str, ts_ms: int) -> None:
        """Append any missing chunks. Every run must pass the same chunks in the same order."""
        if self.is_complete():
            return
        for index, chunk in enumerate(chunks):
            self.envelopes.append(
                to_envelopes(chunk, db, table, ts_ms), BatchId("load", index)
            )
        self._folder.publish(_COMPLETION_MARKER, "")


class DatabaseSnapshot:
    """A database's snapshot feed, stored as gzipped JSON Lines with one directory per table."""

    def __init__(
        self, spark: SparkSession, output_dir: str, db: str, tables: Sequence[str]
    ):
        self.db = db
        self.feeds = {
            name: Table(spark, f"{output_dir}/{db}/{name}", file_format="text")
            for name in tables
        }

    def take(self, read_table: Callable[[str], DataFrame], ts_ms: int) -> list[str]:
        """Export the pending tables concurrently and return their names.

        A table remains pending until all of its rows are committed.
        """

        def export_table(name: str) -> None:
            self.feeds[name].replace(
                to_envelopes(read_table(name), self.db, name, ts_ms)
            )

        pending_tables = [
            name for name, feed in self.feeds.items() if not feed.exists()
        ]
        run_concurrently(*[partial(export_table, name) for name in pending_tables])
        return pending_tables

    def read(self) -> DataFrame:
        """Read all tables' envelopes into one DataFrame with columns `tbl` and `value`."""
        table_dfs = [
            feed.read().select(F.lit(name).alias("tbl"), "value")
            for name, feed in self.feeds.items()
        ]
        return reduce(DataFrame.unionByName, table_dfs)

    def profile(self) -> DataFrame:
        """Count, per table and column, the written envelopes containing it and its null values."""
        after = F.from_json("value", "after map<string,string>")["after"]
        cells = self.read().select("tbl", F.explode(after).alias("column_name", "cell"))
        return cells.groupBy("tbl", "column_name").agg(
            F.count("*").alias("envelopes"),
            F.count_if(F.col("cell").isNull()).alias("nulls"),
        )


def split_ranges(df: DataFrame, key: str, num_chunks: int) -> DataFrame:
    """Split a table into `num_chunks` ranges of roughly equal size on a unique integer key.

    The bounds come from a KLL sketch, which needs no sort and, unlike `percentile_approx`, keeps
    64-bit keys exact. The reported row counts are exact, not estimated.
    """
    sketch = F.kll_sketch_agg_bigint(key, min(512 * num_chunks, _MAX_SKETCH_SIZE))
    probabilities = F.lit([i / num_chunks for i in range(1, num_chunks + 1)])
    quantiles = F.when(
        F.count(key) > 0, F.kll_sketch_get_quantile_bigint(sketch, probabilities)
    )
    upper_bounds = sorted(set(df.agg(quantiles).first()[0] or []))
    split_points = [bound + 1 for bound in upper_bounds[:-1]]
    return df.groupBy(
        (count_at_most(split_points, F.col(key)) + 1).alias("chunk_no")
    ).agg(
        F.min(key).alias("lower_id"),
        F.max(key).alias("upper_id"),
        F.count("*").alias("row_count"),
    )
