"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from tradeledger.jobs import JOBS, Job
from tradeledger.operators.orders import BookingConfig
from tradeledger.scratch import release_scratch
from tradeledger.session import build_session
from tradeledger.sources.landing import LandingZone
from tradeledger.sources.published import publish

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``12h`` or ``360d``."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def assignment(text: str) -> tuple[str, str]:
    """Parse an option value of the form ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
}
_HELP = {
    "report_date": "the date that labels the report; by default that of the last usable market snapshot",
    "files_per_batch": "take at most this many new files at a time; by default all",
    "every": "keep running, and look for new files this often, such as 5m; by default stop when caught up",
    "rebuild": "dates to compute again although they are published",
    "quotes": "the coins that a pair may end in; default: %(default)s",
    "excluded": "coins whose orders are conversions and not trades; default: %(default)s",
    "usd_quotes": "quotes whose prices count as dollars; default: %(default)s",
}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = "--" + name.replace("_", "-")
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        option_kwargs = {
            "default": parameter.default,
            "help": _HELP.get(name, "default: %(default)s"),
        }
        if name == "output":
            parser.add_argument(
                option, required=True, help="folder for the tables that the job stores"
            )
        elif param_type is BookingConfig:
            for setting, coins in asdict(parameter.default).items():
                parser.add_argument(
                    "--" + setting.replace("_", "-"),
                    nargs="*",
                    default=coins,
                    help=_HELP[setting],
                )
        elif param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, **option_kwargs
            )
        else:
            nargs = "*" if typing.get_origin(hints[name]) is Sequence else None
            parser.add_argument(
                option,
                type=_TYPE_PARSERS.get(param_type, param_type),
                nargs=nargs,
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    key_value_kwargs = {"type": assignment, "action": "append", "default": []}
    common_parser.add_argument(
        "--input-path",
        metavar="TABLE=PATH",
        help="read one input from elsewhere",
        **key_value_kwargs,
    )
    common_parser.add_argument(
        "--input-format",
        metavar="TABLE=FORMAT",
        help="csv, txt or parquet files",
        **key_value_kwargs,
    )
    common_parser.add_argument(
        "--result",
        help="store the returned rows in this folder instead of showing a few",
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )

    parser = argparse.ArgumentParser(
        prog="tradeledger", description="Coin trade ledgers on Spark."
    )
    subcommands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        _add_job_options(
            subcommands.add_parser(
                name,
                parents=[common_parser],
                help=job_doc.splitlines()[0],
                description=job_doc,
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then clean up its intermediate files."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    landing = LandingZone(
        options.pop("input"),
        dict(options.pop("input_path")),
        dict(options.pop("input_format")),
    )
    if "booking" in inspect.signature(job).parameters:
        options["booking"] = BookingConfig(
            **{setting: options.pop(setting) for setting in asdict(BookingConfig())}
        )
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    try:
        result_df = job(spark, landing, **options)
        if result_path:
            parent, separator, name = result_path.rstrip("/").rpartition("/")
            publish(result_df, parent if separator else ".", name)
        else:
            result_df.show(truncate=False)
    finally:
        release_scratch(spark)
