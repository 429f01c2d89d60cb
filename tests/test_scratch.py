"""Tests that exiting a temporary_stages context deletes only its own intermediate results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.sinks.table import Table
from rowtide.toolkit.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_all,
    materialize_only,
    new_scratch_path,
    temporary_stages,
)


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    return session


def count_stage_dirs(checkpoint_dir) -> int:
    return len(list(checkpoint_dir.glob("*/stage-*")))


def test_context_cleans_up_only_its_own_stages(session, tmp_path):
    preexisting_df = materialize(session.range(1))
    with temporary_stages(session), ThreadPoolExecutor(1) as pool:
        scoped_df, _ = materialize_all(session.range(2), session.range(3))
        output_df = Table(session, new_scratch_path(session, "job")).replace(scoped_df)
        other_thread_df = pool.submit(materialize, session.range(4)).result()
        assert count_stage_dirs(tmp_path) == 4
    assert count_stage_dirs(tmp_path) == 2
    assert [df.count() for df in (preexisting_df, output_df, other_thread_df)] == [
        1,
        2,
        4,
    ]


def test_context_cleans_up_stages_on_failure(session, tmp_path):
    with pytest.raises(Exception, match="broken"), temporary_stages(session):
        materialize(
            materialize(session.range(2)).where("raise_error('broken') IS NULL")
        )
    assert count_stage_dirs(tmp_path) == 0


def test_materialize_only_deletes_intermediates_and_keeps_result_until_context_exit(
    session, tmp_path
):
    with temporary_stages(session):
        result_df = materialize_only(
            session, lambda: materialize(session.range(5)).where("id > 1")
        )
        assert (count_stage_dirs(tmp_path), result_df.count()) == (1, 3)
    assert count_stage_dirs(tmp_path) == 0
