"""Command-line interface. Each command's options and help are derived from its function."""

import argparse
import contextlib
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

import tillwatch
from tillwatch import plans
from tillwatch.cli.commands import COMMANDS
from tillwatch.cli.options import add_options, get_job_kwargs, setting
from tillwatch.errors import TillwatchError
from tillwatch.session import build_session
from tillwatch.sources.workspace import temporary_scratch
from tillwatch.streaming.runner import await_all

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in sorted(plans.get_query_catalog().items()):
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0

    job = COMMANDS[args.command]
    spark = build_session(f"tillwatch {args.command}", args.master, dict(args.conf))
    try:
        with temporary_scratch(spark):
            _handle_result(job(spark, **get_job_kwargs(job, args)), args.show)
    except TillwatchError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser("tillwatch", description=tillwatch.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--conf", action="append", default=[], type=setting, metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show", type=int, default=10, help="result rows to print (default: 10)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        add_options(subparser, job)
    return parser


def _handle_result(result: object, num_rows: int) -> None:
    match result:
        case DataFrame() if num_rows:
            result.show(num_rows, truncate=40)
        case StreamingQuery():
            _await_streams(result)
        case [*queries]:
            _await_streams(*queries)


def _await_streams(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate, stopping gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    with contextlib.ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: stop_event.set())
            stack.callback(signal.signal, signum, previous_handler)
        await_all(*queries, stop=stop_event)
    if stop_event.is_set():
        log.info("Stopped. The same command resumes from the checkpoint.")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
