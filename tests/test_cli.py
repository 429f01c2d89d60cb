from datetime import date

import pytest

from rowtide import cli
from tests.support import collect_values


def test_job_parameters_become_typed_options(spark, awkward_dir, tmp_path):
    date_args = ["--first-day", "2025-03-10", "--last-day", "2025-03-10"]
    cli.main(
        ["daily_uptime", awkward_dir, *date_args, "--result", f"{tmp_path}/uptime"]
    )
    assert set(collect_values(spark.read.parquet(f"{tmp_path}/uptime"), "day")) == {
        date(2025, 3, 10)
    }


def test_prints_preview_without_result_dir(spark, awkward_dir, capsys):
    cli.main(["validate_config", awkward_dir])
    assert "request_id" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
