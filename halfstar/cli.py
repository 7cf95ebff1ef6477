"""Command-line interface for running queries on a data directory and jobs on folders of files."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import dataset, ingest, study
from halfstar.plans.catalog import QUERIES
from halfstar.session import session_builder
from halfstar.sources.folders import inventory
from halfstar.sources.lines import UnreadableFilesError
from halfstar.sources.tables import SchemaError

# A job's required parameters after the session become positional arguments; the rest use --set.
_JOBS = {
    "inventory": inventory,
    "study": study.run_study,
    "ingest-archives": ingest.ingest_archives,
    "ingest-text": ingest.ingest_text_export,
    "prepare": ingest.prepare_train_test,
    "import": dataset.import_dataset,
    "train": dataset.train_from_exports,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the process arguments) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return
    job = _resolve_job(parser, args)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        _run_job(spark, job, args)
    except (SchemaError, UnreadableFilesError) as error:
        parser.exit(1, f"{error}\n")


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> None:
    folders = (getattr(args, name) for name in _get_required_params(job))
    result = job(spark, *folders, **dict(args.set))
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    run_parser = subparsers.add_parser(
        "run", help="Run a query on a folder of Parquet tables."
    )
    run_parser.add_argument("query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    command_parsers = [run_parser]
    for name, job in _JOBS.items():
        command_parsers.append(subparsers.add_parser(name, help=_get_doc_summary(job)))
        for param_name in _get_required_params(job):
            command_parsers[-1].add_argument(param_name)
    for command_parser in command_parsers:
        command_parser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_assignment,
            metavar="NAME=VALUE",
            help="a parameter, such as seed=2, grid=[1,2,4] or archive_folder=/uploads",
        )
    return parser


def _resolve_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> Callable:
    name = args.query if args.command == "run" else args.command
    job = QUERIES.get(name) if args.command == "run" else _JOBS[name]
    if job is None:
        parser.error(f"unknown query {name!r}; see 'halfstar list'")
    optional_params = list(inspect.signature(job).parameters)[
        1 + len(_get_required_params(job)) :
    ]
    for param_name, _ in args.set:
        if param_name not in optional_params:
            parser.error(
                f"{name} has no parameter {param_name!r}; it has {optional_params}"
            )
    return job


def _parse_assignment(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_required_params(func: Callable) -> list[str]:
    parameters = list(inspect.signature(func).parameters.values())[1:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
