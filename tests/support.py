"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.model import SCHEMAS

MONDAY = datetime(2025, 3, 3)
MONDAY_MS, DAY_MS = 1_740_960_000_000, 86_400_000


def timestamp_at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit null columns.

    `schema` is a table name in `SCHEMAS` or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(data_dir, name: str, rows) -> None:
    """Append the rows as a new Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_envelope(
    op="c", before=None, after=None, db="shop", table="item", ts_ms=MONDAY_MS
) -> str:
    source = {"db": db, "table": table, "ts_ms": ts_ms}
    return json.dumps({"before": before, "after": after, "source": source, "op": op})


def make_record(index: int, value: str | None, **overrides) -> dict:
    defaults = {"connector": "c", "topic": "t", "pos": index, "received_at": MONDAY}
    return defaults | {"record_id": index, "value": value} | overrides


def records(spark, *values: str | None) -> DataFrame:
    return make_df(
        spark,
        "cdc_records",
        [make_record(*indexed_value) for indexed_value in enumerate(values)],
    )


def form(name: str, **fields) -> dict:
    """Build a valid configuration form with a fake host and credentials."""
    connection = {"hostname": "db.invalid", "port": "3306", "db": "shop", "tbl": name}
    credentials = {"username": "reader", "password": "made-up-secret"}
    return (
        {"name": name, "datasource_type": "MYSQL"} | connection | credentials | fields
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def evaluate(spark, column_fn: Callable, data_type: str, values: list) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in input_df.select(column_fn(F.col("x"))).collect()]


def explain_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_sql(data_dir, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. Columns named `*_json` are compared as JSON values."""

    def normalize_field(name: str, value):
        is_json = name.endswith("_json") and value is not None
        return name, json.dumps(json.loads(value), sort_keys=True) if is_json else value

    def count_rows(rows) -> Counter:
        return Counter(
            tuple(normalize_field(name, row[name]) for name in sorted(row))
            for row in rows
        )

    actual_counts = count_rows(row.asDict() for row in df.collect())
    expected_counts = count_rows(expected)
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        actual_counts == expected_counts
    ), f"missing {missing[:3]}, unexpected {unexpected[:3]}"


@contextmanager
def run_ahead(request, check: Callable) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for all selected test cases that use the calling fixture.

    Small Spark jobs spend most of their time in single-threaded planning, so this saves minutes.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case.name: pool.submit(check, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
