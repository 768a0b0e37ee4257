"""Run any job from the command line. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from careerlake import catalog
from careerlake.schemas import INPUT_SCHEMAS
from careerlake.session import build_session
from careerlake.sources.inputs import read_stored_table, table_path
from careerlake.sources.tables import CSV, JSON_LINES, PARQUET

OUTPUT_FORMATS = {
    file_format.name: file_format for file_format in (PARQUET, JSON_LINES, CSV)
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: catalog.JobRegistry | None = None) -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": [], "type": _parse_key_value}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--inputs", default=".", help="folder that holds <table>.parquet"
    )
    common.add_argument(
        "--table", metavar="NAME=PATH", help="read one table elsewhere", **repeatable
    )
    common.add_argument(
        "--stored", metavar="NAME=PATH", help="read one from a store", **repeatable
    )
    common.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )
    common.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    common.add_argument("--format", choices=OUTPUT_FORMATS, default=PARQUET.name)

    parser = argparse.ArgumentParser(prog="careerlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or catalog.jobs()).items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(typing.get_args(parameter.annotation) or [parameter.annotation])[
                    0
                ],
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: catalog.JobRegistry | None = None,
    tables: Sequence[str] = tuple(INPUT_SCHEMAS),
) -> int:
    """Run a job and return the exit code: 1 if any result row has `passed` set to false, else 0."""
    jobs = jobs or catalog.jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if unknown_tables := sorted(dict(args.table + args.stored).keys() - set(tables)):
        parser.error(
            f"unknown tables {unknown_tables}; the tables are {', '.join(tables)}"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("careerlake").setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(dict(args.conf))
    inputs = {name: table_path(args.inputs, name) for name in tables}
    inputs.update(args.table)
    inputs.update(
        (name, read_stored_table(spark, name, path)) for name, path in args.stored
    )
    job_kwargs = {p.name: getattr(args, p.name) for p in _get_job_parameters(job)}
    result_df = job(spark, inputs, **job_kwargs)
    if args.output:
        OUTPUT_FORMATS[args.format].write(result_df, args.output)
    else:
        result_df.show(truncate=40)
    return int(
        "passed" in result_df.columns and not result_df.filter("NOT passed").isEmpty()
    )
