"""Run a log analytics or alerting job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from logwarden import schemas
from logwarden.catalog import JOBS
from logwarden.session import session_builder
from logwarden.sinks.day_table import DayRange
from logwarden.sources.formats import UnreadableLineError
from logwarden.sources.tables import MissingInputError, get_topic
from logwarden.sources.topics import FORMATS, Topic
from logwarden.streaming.runner import RunMode

log = logging.getLogger("logwarden")

# Job-specific parameters that the CLI passes through unchanged.
_SCALAR_OPTIONS = {
    "store": (str, "the folder of the outside store"),
    "gap_ms": (int, "the pause that starts a new visit (%(default)s)"),
    "file_mb": (float, "the size of merged files (%(default)s)"),
    "trial_days": (int, "the days on which the methods compete (%(default)s)"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = (
        session_builder(args.spark_ui).appName(f"logwarden {args.job}").getOrCreate()
    )
    try:
        result = job(spark, _build_sources(args), **_build_job_arguments(job, args))
    except (UnreadableLineError, MissingInputError) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser)
        _add_job_options(subparser, job)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--data", metavar="FOLDER", help="a folder with one TABLE.parquet per table")
    add(
        "--input",
        metavar="TABLE=[FORMAT:]LOCATION",
        type=_parse_table_location,
        action="append",
        default=[],
        help=f"where one table is; formats: {', '.join(FORMATS)}",
    )
    add(
        "--read-option",
        metavar="NAME=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="an option for Spark's readers, such as kafka.bootstrap.servers",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the returned rows to a new Parquet table",
    )
    add(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="print N of the returned rows (20)",
    )
    add(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    add = parser.add_argument
    params = inspect.signature(job).parameters
    if "output" in params:
        add(
            "--output",
            metavar="FOLDER",
            required=True,
            help="where the job keeps its tables",
        )
    if "model" in params:
        add("--model", metavar="FOLDER", required=True, help="a saved model")
    for name, (arg_type, help_text) in _SCALAR_OPTIONS.items():
        if name in params:
            add(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=params[name].default,
                help=help_text,
            )
    if "days" in params:
        add(
            "--first-day",
            metavar="DATE",
            type=date.fromisoformat,
            help="the first day to redo",
        )
        add(
            "--last-day",
            metavar="DATE",
            type=date.fromisoformat,
            help="the last day to redo",
        )
    if "strict" in params:
        add("--strict", action="store_true", help="fail at the first unreadable line")
    if "run" in params:
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as every '5 seconds'",
        )
        add(
            "--more-to-come",
            action="store_true",
            help="stop without releasing pending results",
        )
        add(
            "--echo",
            metavar="N",
            type=int,
            default=0,
            help="print N results of each micro-batch",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _parse_table_location(text: str) -> tuple[str, str, str]:
    table, location = _parse_key_value(text)
    if table not in schemas.TABLE_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{table!r} is none of {', '.join(schemas.TABLE_SCHEMAS)}"
        )
    prefix, _, rest = location.partition(":")
    return (table, rest, prefix) if prefix in FORMATS else (table, location, "parquet")


def _build_sources(args: argparse.Namespace) -> dict[str, Topic]:
    tables = schemas.TABLE_SCHEMAS if args.data else ()
    default_inputs = [
        (table, get_topic(args.data, table).location, "parquet") for table in tables
    ]
    return {
        table: Topic(location, data_format, dict(args.read_option))
        for table, location, data_format in (*default_inputs, *args.input)
    }


def _build_job_arguments(job: Callable, args: argparse.Namespace) -> dict:
    params = inspect.signature(job).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in params}
    if "days" in params:
        kwargs["days"] = DayRange(args.first_day, args.last_day)
    if "run" in params:
        kwargs["run"] = RunMode(args.every, args.more_to_come, args.echo)
    return kwargs
