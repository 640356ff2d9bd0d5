"""Run a job from the command line: ``python -m doseledger JOB --input FOLDER [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

import doseledger
from doseledger.session import get_or_create_session
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import InputError

PREVIEW_ROWS = 20


def reporting_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


# Job parameters annotated with these types are exposed as CLI options.
OPTION_TYPES = {int: int, float: float, str: str, date: reporting_date}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doseledger", description=_get_doc_summary(doseledger)
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in doseledger.__all__:
        job = getattr(doseledger, name)
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input",
            nargs="+",
            required=True,
            metavar="FOLDER",
            help="folders of input tables, searched in order",
        )
        output_help = (
            "where the job keeps its tables"
            if _writes_tables(job)
            else "store the result instead of showing it"
        )
        subparser.add_argument(
            "--output", required=_writes_tables(job), metavar="FOLDER", help=output_help
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in _get_cli_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=OPTION_TYPES[option.annotation],
                default=option.default,
                help="default: %(default)s"
                + ("; also takes 'today'" if option.annotation is date else ""),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(doseledger.__name__).setLevel(logging.INFO)

    job = getattr(doseledger, args.job)
    options = {
        option.name: getattr(args, option.name) for option in _get_cli_options(job)
    }
    if _writes_tables(job):
        options["output_dir"] = args.output
    spark = get_or_create_session(
        f"doseledger {args.job}", dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result_df = job(spark, args.input, **options)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")

    if args.output is None:
        result_df.show(PREVIEW_ROWS, truncate=False)
    elif not _writes_tables(job):
        StoredTable(spark, f"{args.output}/{args.job}").replace(result_df)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _writes_tables(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_cli_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.annotation in OPTION_TYPES
    ]
