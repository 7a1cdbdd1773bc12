"""Derive CLI options from the signature of each command's function."""

import argparse
import dataclasses
import inspect
import re
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from tillwatch.sources.topics import Intake

# Type annotation for a repeatable `key=value` option.
Settings = Sequence[tuple[str, str]]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `5m`, `2h` or `1d`."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a `key=value` pair, such as a Spark config setting."""
    key, value = text.split("=", 1)
    return key, value


def get_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the function that converts a string to the parameter's annotated type."""
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    return {timedelta: duration, datetime: instant, date: date.fromisoformat}.get(
        param_type, param_type
    )


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add CLI options for every job parameter except the Spark session."""
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.annotation is Intake:
            _add_stream_read_options(parser, default)
        elif parameter.annotation is Settings:
            parser.add_argument(
                flag, action="append", default=[], type=setting, metavar="K=V"
            )
        elif parameter.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is parameter.empty:
            parser.add_argument(flag, type=get_converter(parameter), required=True)
        else:
            help_text = "optional" if default is None else f"default: {default}"
            parser.add_argument(
                flag, type=get_converter(parameter), default=default, help=help_text
            )


def get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed CLI arguments."""

    def get_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Intake:
            return Intake(
                *(getattr(args, field.name) for field in dataclasses.fields(Intake))
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter) for parameter in _get_job_parameters(job)
    }


def _add_stream_read_options(parser: argparse.ArgumentParser, default: Intake) -> None:
    group = parser.add_argument_group("intake")
    group.add_argument(
        "--start-at",
        choices=["earliest", "latest"],
        help=f"where to begin without a checkpoint (default: {default.start_at})",
    )
    group.add_argument(
        "--drain", action="store_true", help="stop when the backlog is processed"
    )
    group.add_argument(
        "--interval", type=duration, help="least time between micro-batches"
    )
    group.add_argument(
        "--batch-limit", type=int, help="most messages or files per micro-batch"
    )
    group.add_argument(
        "--clock-tolerance",
        type=duration,
        help="distrust event times this far after receipt",
    )
    parser.set_defaults(**dataclasses.asdict(default))


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]
