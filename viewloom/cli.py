"""Command-line interface for running a job with the given input and output directories."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewloom.errors import ViewloomError
from viewloom.registry import get_all_jobs
from viewloom.session import build_session
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import scratch_scope

log = logging.getLogger("viewloom")

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    jobs: JobRegistry | None = None,
    **options,
) -> DataFrame:
    """Run a job, writing all its files and reports, and save the returned DataFrame as ``result``."""
    job = (jobs or get_all_jobs())[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    with scratch_scope(spark):
        return JobOutput(spark, output_dir).parquet(
            "result", job(spark, data_dir, **options)
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry | None = None,
    settings: Mapping[str, str] | None = None,
) -> int:
    """Run the job named in ``argv`` from ``jobs``, which defaults to the jobs in ``viewloom.plans``.

    ``settings`` holds the recommended Spark configuration for these jobs. User settings take precedence.
    """
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    conf_overrides = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(f"viewloom {options['name']}", conf_overrides, settings)
    try:
        run_job(spark, jobs=jobs, **options)
    except ViewloomError as error:
        log.error("%s", error)
        return 1
    log.info("%s is written to %s", options["name"], options["output_dir"])
    return 0


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "output_dir", help="folder for the results; a rerun replaces them"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only job parameter. Lists and mappings are parsed as JSON."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        default = parameter.default
        arg_type = type(parameter.default)
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": arg_type if arg_type in (str, int, float) else json.loads}
        flag = f"--{name.replace('_', '-')}"
        subparser.add_argument(
            flag, default=default, help=f"default: {json.dumps(default)}", **kwargs
        )
