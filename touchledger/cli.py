"""Command-line interface: ``python -m touchledger JOB FOLDER [options]``.

Options are generated from each job's keyword parameters, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from touchledger.catalog import Job, discover_jobs
from touchledger.functions.calendar import DateRange, parse_epoch_day
from touchledger.session import build_session
from touchledger.sources.csv_files import write_csv

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    float | None: {"type": float},
    Mapping[str, object] | None: {"type": json.loads, "metavar": "JSON_OBJECT"},
}


def _date(text: str) -> str:
    try:
        parse_epoch_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def _add_job_subparser(subparsers, job_name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job_name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    _, folder_param, *option_params = inspect.signature(job).parameters.values()
    subparser.add_argument("folder", metavar=folder_param.name.upper())
    for param in option_params:
        if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            type_kwargs = (
                {"type": _date}
                if param.name.endswith("_date")
                else _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            )
            if param.default is param.empty:
                default_kwargs = {"required": True}
            else:
                default_kwargs = {
                    "default": param.default,
                    "help": "default: %(default)s" if param.default else None,
                }
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **default_kwargs, **type_kwargs
            )
    result_group = subparser.add_argument_group("result")
    result_group.add_argument(
        "--save-to",
        metavar="NEW_FOLDER",
        help="write the result there instead of showing it",
    )
    result_group.add_argument(
        "--save-as", choices=["parquet", "csv", "json"], default="parquet"
    )
    result_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: %(default)s"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchledger", description="Multi-touch marketing attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in discover_jobs().items():
        _add_job_subparser(subparsers, job_name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return 0 on success or 1 on invalid input. Usage errors exit with status 2."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, folder, output_path, output_format, num_rows = map(
        options.pop, ("job", "folder", "save_to", "save_as", "show")
    )
    try:
        DateRange(options.get("start_date"), options.get("end_date"))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    try:
        result_df = discover_jobs()[job_name](build_session(), folder, **options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1

    if output_path is None:
        result_df.show(num_rows, truncate=40)
    elif output_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.format(output_format).save(output_path)
    return 0
