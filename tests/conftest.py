import os

import pytest

from rowtide import build_session
from rowtide.session import MAX_TASK_ROWS, MIN_HOT_KEY_ROWS
from tests import awkward
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many jobs on tiny inputs, so the settings below reduce per-job overhead.
        "spark.default.parallelism": "4",
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths and uses a time zone far from UTC.

    Auto-broadcast is disabled, and the hot key threshold and Python task row limit are both low.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        MIN_HOT_KEY_ROWS: 20,
        MAX_TASK_ROWS: 25,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)
