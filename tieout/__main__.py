"""Standardize billing exports and reconcile them with a ledger."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tieout.catalog import get_registered_jobs
from tieout.config import ConfigError, JobConfig
from tieout.plans.job import run_job
from tieout.sinks.tables import write_table
from tieout.sources.workbooks import LedgerError
from tieout.storage import scratch


class NothingReconciledError(RuntimeError):
    """Raised when reconciliation is requested but no report can be produced."""


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tieout").getOrCreate()


def _run_command(arguments: argparse.Namespace) -> None:
    overrides = {"output_directory": arguments.output} if arguments.output else {}
    config = JobConfig.from_file(arguments.config, **overrides)
    result = run_job(_get_spark_session(), config, arguments.exports, arguments.ledger)
    result.audits["status"].orderBy("source_system").show(
        len(config.systems), truncate=False
    )
    if result.report is not None:
        print(f"Report: {config.destination(config.combined_output_path)}")
    elif config.reconcile:
        raise NothingReconciledError(
            "no system is ready, so nothing was reconciled and there is no report"
        )


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _job_command(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    with scratch(spark):
        result_df = get_registered_jobs()[arguments.name](
            spark, arguments.data_dir, **dict(arguments.set)
        )
        if arguments.output:
            write_table(result_df, arguments.output, order_by=result_df.columns)
        else:
            result_df.show()


def _list_command(arguments: argparse.Namespace) -> None:
    for name, job in get_registered_jobs().items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a JSON job config over an export tree"
    )
    run_parser.add_argument("config")
    run_parser.add_argument(
        "--exports", help="the export tree, in place of root_directory"
    )
    run_parser.add_argument(
        "--ledger", help="the ledger workbook or folder, in place of its path"
    )
    run_parser.add_argument("--output", help="the folder for relative destinations")
    run_parser.set_defaults(command=_run_command)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over stored tables"
    )
    job_parser.add_argument("name", choices=get_registered_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output", help="the table to overwrite; without it, some rows are shown"
    )
    job_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a parameter of the job, as name=value",
    )
    job_parser.set_defaults(command=_job_command)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        ConfigError,
        LedgerError,
        NothingReconciledError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"tieout: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
