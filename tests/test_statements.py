"""Tests that compare each job's output with its reference SQL query."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rowtide.cli import discover_jobs
from rowtide.model import SCHEMAS
from rowtide.plans import statements
from rowtide.plans.capture import SHOP_TABLES
from tests.support import (
    assert_same_rows,
    explain_plan,
    run_ahead,
    run_sql,
    write_table,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = explain_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_table(empty_dir, name, [])
    for name in SHOP_TABLES:
        copied_path = shutil.copy(f"{sample_dir}/{name}.parquet", awkward_dir)
        pq.write_table(
            pq.read_schema(copied_path).empty_table(), f"{empty_dir}/{name}.parquet"
        )
    scenarios = {
        "sample": (spark, sample_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_job_output(job, tables):
        session, data_dir = scenarios[tables]
        result_df = discover_jobs()[job](session, data_dir)
        assert_scalable(result_df)
        if job in statements.names():
            expected = run_sql(data_dir, statements.statement(job))
            assert bool(expected) == (tables != "empty")
            assert_same_rows(result_df, expected)
        else:
            actual = result_df.collect()
            assert tables == "awkward" or bool(actual) == (tables == "sample")

    def with_plan_check(write):
        """Wrap a writer method to check intermediate plans, as a job's result may be just a scan."""

        def checked_write(writer, *args, **kwargs):
            if (
                writer._df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
                == "-1"
            ):
                assert_scalable(writer._df)
            write(writer, *args, **kwargs)

        return checked_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        with run_ahead(request, check_job_output) as futures:
            yield futures


def test_every_reference_query_has_a_matching_job():
    assert set(statements.names()) < set(discover_jobs())
