"""Command-line interface. Jobs are subcommands, and their keyword-only parameters are options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.catalog import JOBS
from forecourt.session import build_session
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50

# Maps each option type to its argparse converter and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Mapping[str, str]: (json.loads, "JSON"),
    DataFrame: (str, "PARQUET_PATH"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Print the result if ``--show`` is set or ``--output-dir`` is not."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    result = run_job(build_session(args.master, args.settings), args)
    if args.show or not args.output_dir:
        result.orderBy(*result.columns).show(
            args.show or _MAX_DISPLAY_ROWS, truncate=False
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "forecourt", description="Run a marketplace or financing job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_shared_options(subparser)
        for parameter in _get_job_options(job).values():
            if parameter.name != "output_dir":
                _add_job_option(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command. With ``--output-dir``, the result of any job is stored."""
    job = JOBS[args.job]
    src = Warehouse(
        spark,
        args.source,
        tables={name: spark.table(table) for name, table in args.tables.items()},
        renames=args.table_renames,
        returns_file=args.returns_file,
        check_columns=True,
    )
    options = {}
    for name, parameter in _get_job_options(job).items():
        value = getattr(args, name)
        is_table = value is not None and _get_option_type(parameter) is DataFrame
        options[name] = spark.read.parquet(value) if is_table else value
    result = job(spark, src, **options)
    if args.output_dir and "output_dir" not in options:
        return write_result_table(result, src, args.output_dir, args.job)
    return result


def _add_shared_options(subparser: argparse.ArgumentParser) -> None:
    add = subparser.add_argument
    add("source", help="folder or URI that holds the source tables")
    add(
        "--output-dir",
        metavar="FOLDER",
        help="where to store the result, under the job's name",
    )
    add(
        "--returns-file",
        metavar="CSV",
        help="the manual returns, instead of the packaged file",
    )
    add("--master", metavar="URL", help="Spark master, unless spark-submit sets one")
    add(
        "--show",
        type=int,
        metavar="N",
        help="print the first N rows, in order of their columns",
    )
    for option, help_text in {
        "--tables": 'sources to read from the catalog: {"leads": "finance.crm.leads"}',
        "--table-renames": 'their column names: {"leads": {"id": "lead_id"}}',
        "--settings": 'overriding Spark settings: {"spark.sql.shuffle.partitions": "4000"}',
    }.items():
        add(option, type=json.loads, default={}, metavar="JSON", help=help_text)


def _add_job_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    value_type = _get_option_type(parameter)
    if value_type is bool:
        subparser.add_argument(option, action="store_true")
        return
    converter, metavar = _OPTION_TYPES[value_type]
    default = parameter.default
    subparser.add_argument(
        option,
        type=converter,
        metavar=metavar,
        required=default is parameter.empty,
        default=default,
        help=f"default: {default}" if isinstance(default, date | int | float) else None,
    )


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _get_option_type(parameter: inspect.Parameter) -> type:
    if isinstance(parameter.annotation, UnionType):
        return next(
            member
            for member in get_args(parameter.annotation)
            if member is not NoneType
        )
    return parameter.annotation
