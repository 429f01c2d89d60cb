import inspect
import os
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from rowtide.llm.encoding import DEFAULT_TOKENIZER
from tests.support import explain_plan

_SHARED_FIXTURES = {"spark", "strained", "sample_dir", "tokenizer"}
_OUTCOME = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run Spark tests that use only shared fixtures concurrently, once pytest reaches the first.

    Small jobs spend most of their time in single-threaded query planning, so this saves minutes.
    """

    def get_params(item) -> dict:
        return item.callspec.params if hasattr(item, "callspec") else {}

    def get_fixture_names(item) -> set[str]:
        return set(inspect.signature(item.obj).parameters) - set(get_params(item))

    def can_run_concurrently(item) -> bool:
        in_same_dir = item.path.parent == pyfuncitem.path.parent
        return in_same_dir and set() < get_fixture_names(item) <= _SHARED_FIXTURES

    if not can_run_concurrently(pyfuncitem):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        fixtures = {
            name: pyfuncitem._request.getfixturevalue(name) for name in _SHARED_FIXTURES
        }
        with ThreadPoolExecutor(5) as pool:
            for item in filter(can_run_concurrently, pyfuncitem.session.items):
                kwargs = get_params(item) | {
                    name: fixtures[name] for name in get_fixture_names(item)
                }
                item.stash[_OUTCOME] = pool.submit(item.obj, **kwargs)
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that final and staged plans have no Python operators, Cartesian or nested loop joins."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args)

    def check_plans(result_df):
        forbidden_operators = "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop"
        assert not re.search(
            forbidden_operators, "".join([*plans, explain_plan(result_df)])
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return check_plans
