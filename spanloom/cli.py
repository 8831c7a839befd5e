"""Run batch jobs, live jobs and queries on distributed-tracing data."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from spanloom.catalog import BATCH_JOBS, LIVE_JOBS, QUERIES
from spanloom.session import build_session
from spanloom.settings import AttributeKeys, Windowing
from spanloom.sources.sinks import write_table
from spanloom.streaming.jobs import COMMIT_INTERVAL_MS


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults, for use as CLI flags."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, default in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, Windowing):
            parser.add_argument("--window-ms", type=int, default=default.size_ms)
            parser.add_argument("--grace-ms", type=int, default=default.grace_ms)
            parser.add_argument(
                "--max-lead-ms", type=int, help="distrust clocks further ahead"
            )
        elif isinstance(default, AttributeKeys):
            for field, keys in vars(default).items():
                parser.add_argument(
                    f"--{field}-keys", nargs="+", default=keys, metavar="KEY"
                )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _get_parsed_options(arguments: argparse.Namespace) -> dict[str, object]:
    options = {}
    for name, default in _get_job_options(arguments.job).items():
        if isinstance(default, Windowing):
            options[name] = Windowing(
                arguments.window_ms, arguments.grace_ms, arguments.max_lead_ms
            )
        elif isinstance(default, AttributeKeys):
            keys = (
                tuple(getattr(arguments, f"{field}_keys")) for field in vars(default)
            )
            options[name] = AttributeKeys(*keys)
        else:
            options[name] = getattr(arguments, name)
    return options


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    arguments.job(
        spark, arguments.source, arguments.output, **_get_parsed_options(arguments)
    )


def _run_live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    locations = (arguments.source, arguments.sink, arguments.checkpoint)
    job = arguments.job(spark, *locations, **_get_parsed_options(arguments))
    if arguments.catch_up:
        job.catch_up()
        return
    # Raising from the signal handler would interrupt a JVM call, and shutdown still needs the JVM.
    stop_requested = threading.Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: stop_requested.set())
    with job.start(arguments.interval_ms):
        job.wait(until=stop_requested.is_set)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = arguments.job(
        spark, arguments.data_dir, **_get_parsed_options(arguments)
    )
    if arguments.output:
        write_table(result_df, f"{arguments.output}/{arguments.job.__name__}")
    else:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per catalog entry and flags for its keyword parameters."""
    parser = argparse.ArgumentParser(prog="spanloom", description=__doc__)
    mode_parsers = parser.add_subparsers(required=True)

    def add_commands(
        mode: str, help_text: str, jobs: dict[str, Callable], run: Callable
    ):
        job_parsers = mode_parsers.add_parser(mode, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, job in jobs.items():
            help_kwargs = {
                "help": _get_help_summary(job),
                "description": inspect.getdoc(job).replace("``", ""),
            }
            command = job_parsers.add_parser(
                name, conflict_handler="resolve", **help_kwargs
            )
            command.set_defaults(job=job, run=run)
            _add_options(command, job)
            yield command, job

    for command, job in add_commands(
        "batch", "process a stored log", BATCH_JOBS, _run_batch
    ):
        is_multi_source = "sources" in inspect.signature(job).parameters
        command.add_argument(
            "source", nargs="+" if is_multi_source else None, help="the log to read"
        )
        command.add_argument("output", help="the folder that gets the job's tables")

    for command, _ in add_commands(
        "live", "follow a growing log", LIVE_JOBS, _run_live
    ):
        command.add_argument("source", help="the log to follow")
        command.add_argument("sink", help="the folder that gets the job's tables")
        command.add_argument("checkpoint", help="the folder from which the job resumes")
        command.add_argument(
            "--catch-up", action="store_true", help="stop at the end of the log"
        )
        command.add_argument("--interval-ms", type=int, default=COMMIT_INTERVAL_MS)

    for command, _ in add_commands(
        "query", "ask about a data folder", QUERIES, _run_query
    ):
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument(
            "--output", help="store the result below this folder, not show it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spanloom").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
