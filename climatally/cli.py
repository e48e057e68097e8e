"""Climate accounting for development-aid ledgers.

Every job is a command, and the job's parameters are the command's options.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from climatally import plans, streaming
from climatally.functions.records import COMMA, SEMICOLON
from climatally.policy import Policy
from climatally.session import get_session
from climatally.sources.delimited import read_csv_by_headings, read_multi_line_csv
from climatally.sources.schemas import SCHEMAS
from climatally.sources.tables import Source, with_tables

BATCH_JOBS = {name: getattr(plans, name) for name in plans.__all__}
STREAM_JOBS = {
    "stream_climate_aid_channels": streaming.ClimateAidChannels,
    "stream_climate_totals": streaming.ClimateTotals,
    "stream_corrections_merge": streaming.CorrectionsMerge,
    "stream_export_ingest": streaming.ExportIngest,
    "stream_monthly_bookings": streaming.MonthlyBookings,
}

_CSV_OPTIONS = {"csv": COMMA, "semicolon_csv": SEMICOLON}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    options = vars(_parser().parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    spark = get_session()
    if "source" in options:
        options["source"] = _source(spark, options)

    if name in STREAM_JOBS:
        result = _run_stream(spark, STREAM_JOBS[name], **options)
    else:
        result = BATCH_JOBS[name](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="climatally", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(command, job)
        if name in STREAM_JOBS:
            command.add_argument(
                "--inbox", required=True, help="where Parquet files arrive"
            )
            command.add_argument(
                "--interval", help="keep running, for example every '5 minutes'"
            )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def _add_job_arguments(
    command: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = _to_cli_flag(parameter.name)
        default = parameter.default
        if parameter.name == "source":
            command.add_argument(
                flag, required=True, help="the folder with <table>.parquet"
            )
            for option in _CSV_OPTIONS:
                command.add_argument(
                    _to_cli_flag(option),
                    type=_parse_table_path,
                    action="append",
                    default=[],
                    metavar="TABLE=PATH",
                    help="read this table from files with official headings instead",
                )
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted CSV fields may hold line breaks",
            )
        elif parameter.name == "policy":
            command.add_argument(
                flag, type=_policy, default=default, help="a JSON file of rules"
            )
        elif default is parameter.empty or default is None:
            # Output paths are optional in the Python API, but CLI users need one to find the output.
            command.add_argument(flag, required=True)
        elif isinstance(default, tuple):
            command.add_argument(flag, type=int, nargs="+", default=default)
        else:
            command.add_argument(flag, type=type(default), default=default)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _policy(path: str) -> Policy:
    try:
        return Policy(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _source(spark: SparkSession, options: dict[str, Any]) -> Source:
    read_csv = (
        read_multi_line_csv if options.pop("multi_line") else read_csv_by_headings
    )
    csv_tables = {
        table: read_csv(spark, path, SCHEMAS[table], separator)
        for option, separator in _CSV_OPTIONS.items()
        for table, path in options.pop(option)
    }
    return with_tables(options["source"], **csv_tables)


def _run_stream(
    spark: SparkSession,
    job_class: type[streaming.StreamJob],
    inbox: str,
    interval: str | None,
    **options: Any,
) -> DataFrame:
    job = job_class(spark, **options)
    if interval:
        job.start(job.watch(inbox), interval).awaitTermination()
    else:
        job.catch_up(job.watch(inbox))
    return job.result()
