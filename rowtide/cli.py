"""Run a built-in job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from rowtide.plans import (
    audits,
    capture,
    control,
    feed,
    monitoring,
    replication,
    schemas,
)
from rowtide.session import build_session
from rowtide.toolkit.scratch import temporary_stages

_JOB_MODULES = (capture, feed, control, replication, audits, schemas, monitoring)
# Extra `add_argument` options for each supported job parameter type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs(
    areas: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(areas: Sequence[ModuleType] = _JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(areas).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--result",
            help="a new folder for the result; without it, a preview is printed",
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_OPTIONS_BY_TYPE[type_hints[parameter.name]],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(areas).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    job = discover_jobs(areas)[options.pop("job")]
    result_dir = options.pop("result")
    spark = build_session()
    with temporary_stages(spark):
        result_df = job(spark, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show()
