"""Run one job from the command line: ``python -m wattloom JOB DATA_DIR [OUT_DIR] [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from types import UnionType

import pandas as pd

from wattloom import jobs
from wattloom.session import build_session
from wattloom.sources.dataset import Resolution

# argparse settings for each supported parameter type. Parameters of other types can only be passed from Python.
_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    timedelta: {
        "type": lambda text: pd.Timedelta(text).to_pytimedelta(),
        "metavar": "DURATION",
    },
    Resolution: {"type": Resolution.named, "metavar": "RESOLUTION"},
    list[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="wattloom",
        description="Run a job of the electricity and gas data platform.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in (*(getattr(jobs, name) for name in jobs.__all__), *jobs.FOLDER_JOBS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result as Parquet to a new folder",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = param.annotation
            param_type = (
                typing.get_args(param_type)[0]
                if isinstance(param_type, UnionType)
                else param_type
            )
            if param.name == "out_dir":
                subparser.add_argument(
                    "out_dir", help="the folder for stored tables and state"
                )
            elif param_type in _OPTION_TYPES:
                flag = "--" + param.name.replace("_", "-")
                default = getattr(param.default, "name", param.default)
                optional_kwargs = {
                    "default": param.default,
                    "help": f"default: {default}".replace("%", "%%"),
                }
                flag_kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else optional_kwargs
                )
                subparser.add_argument(flag, **flag_kwargs, **_OPTION_TYPES[param_type])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    show_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)

    spark = build_session(f"wattloom {job_name}")
    result = getattr(jobs, job_name)(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=False)


if __name__ == "__main__":
    main()
