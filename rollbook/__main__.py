"""Command-line interface. See ``python -m rollbook --help``."""

from __future__ import annotations

import argparse
import csv
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

import rollbook
from rollbook.contract import Contract, NullTokens
from rollbook.jobs.dispatch import RunRequest, run
from rollbook.jobs.imports import create_tables, import_landing_files, wait_for_reports
from rollbook.session import get_session

logger = logging.getLogger("rollbook")

# Options for the ``job`` subcommand; each is forwarded to jobs that have a parameter of the same name.
_JOB_OPTIONS = {
    "out_dir": str,
    "year": str,
    "network_id": int,
    "now": datetime.fromisoformat,
    "restore_point": datetime.fromisoformat,
    "received_after": datetime.fromisoformat,
    "archive_days": int,
    "side": str,
    "model_path": str,
    "hold": json.loads,
    "aliases": json.loads,
    "approved": lambda ids: [int(raw_id) for raw_id in ids.split(",")],
}
_REQUIRED_JOB_OPTIONS = {"year", "restore_point"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", stream=sys.stderr
    )
    logger.setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or get_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Load and maintain school application reports."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(command=handler)
        return subparser

    init_parser = add_command("init", _handle_init)
    init_parser.add_argument(
        "--column-map",
        required=True,
        help="local CSV file with raw_name and canonical_name",
    )
    init_parser.add_argument(
        "--published-dir", help="folder of the yearly files that exist already"
    )

    import_parser = add_command("import", _handle_import)
    import_parser.add_argument(
        "--landing-dir", required=True, help="folder in which reports arrive"
    )
    import_parser.add_argument(
        "--endpoint-pattern",
        help="regular expression whose group is the endpoint in a file's name",
    )
    timing_group = import_parser.add_mutually_exclusive_group()
    timing_group.add_argument(
        "--wait",
        action="store_true",
        help="look for half an hour, and fail if no report comes",
    )
    timing_group.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC time of arrival",
    )

    run_parser = add_command("run", _handle_run)
    run_parser.add_argument(
        "--out-dir", required=True, help="folder of the published files and tables"
    )
    run_parser.add_argument("--school-year", help="four digits; not needed for renames")
    run_parser.add_argument("--network-id", type=int, help="work on this network only")
    run_parser.add_argument(
        "--run-id",
        type=int,
        help="the scheduler's id, under which the outcome is recorded",
    )
    run_parser.add_argument(
        "--landing-dir", help="folder in which an ingest waits for its report"
    )
    run_parser.add_argument(
        "--endpoint-pattern",
        help="regular expression whose group is the endpoint in a file's name",
    )
    run_parser.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        help="UTC time until which reports are old",
    )
    run_parser.add_argument(
        "--hold", action="store_true", help="refuse reports that look abnormal"
    )
    run_parser.add_argument(
        "--reject-empty", action="store_true", help="refuse reports without rows"
    )
    run_parser.add_argument(
        "--warehouse-refresh",
        action="store_true",
        help="ingest, then rebuild the warehouse models",
    )
    run_parser.add_argument(
        "--align-history",
        action="store_true",
        help="give the history this year's columns",
    )
    run_parser.add_argument(
        "--tracker-refresh",
        action="store_true",
        help="ingest, then rebuild the trackers' source",
    )
    run_parser.add_argument(
        "--generate-schema", action="store_true", help="write schema.json for this year"
    )
    run_parser.add_argument(
        "--rename",
        dest="rename_pairs",
        nargs=2,
        action="append",
        default=[],
        metavar="NAME",
        help="the old and the new name of a history column; may be repeated",
    )

    job_parser = add_command("job", _handle_job)
    job_parser.add_argument(
        "name",
        choices=rollbook.__all__,
        metavar="name",
        help=", ".join(rollbook.__all__),
    )
    job_parser.add_argument("--save-to", help="new folder for the result, as Parquet")
    for name, option_type in _JOB_OPTIONS.items():
        job_parser.add_argument("--" + name.replace("_", "-"), type=option_type)
    return parser


def _handle_init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the input tables."""
    with open(options.column_map, newline="", encoding="utf-8-sig") as csv_file:
        contract = Contract(
            {row["raw_name"]: row["canonical_name"] for row in csv.DictReader(csv_file)}
        )
    create_tables(
        spark, options.data_dir, contract, NullTokens(), options.published_dir
    )


def _handle_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add newly delivered files to the landing tables."""
    import_files = (
        wait_for_reports
        if options.wait
        else partial(import_landing_files, now=options.now)
    )
    imported = import_files(
        spark,
        options.data_dir,
        options.landing_dir,
        endpoint_pattern=options.endpoint_pattern,
    )
    logger.info("imported %d files", imported.count())


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive, wait for the new reports and ingest them, or do what the first flag given asks for."""
    request = RunRequest(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(RunRequest)
        }
    )
    run(spark, options.data_dir, options.out_dir, request)


def _handle_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any job by name. Results may hold personal data, so they are saved and never printed."""
    job = getattr(rollbook, options.name)
    job_kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    parameters = inspect.signature(job).parameters.keys()
    if unknown := job_kwargs.keys() - parameters:
        raise SystemExit(f"{options.name} does not take {', '.join(sorted(unknown))}")
    if missing := (_REQUIRED_JOB_OPTIONS & parameters) - job_kwargs.keys():
        raise SystemExit(f"{options.name} needs {', '.join(sorted(missing))}")
    if "now" in parameters:
        job_kwargs.setdefault("now", datetime.now(UTC))
    result = job(spark, options.data_dir, **job_kwargs)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        logger.info("%s returned %d rows", options.name, result.count())


if __name__ == "__main__":
    main()
