"""Command-line interface: ``millrace <subject> <command> [options]``."""

from __future__ import annotations

import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Thread

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli import counter, invoices, orders, recordings, tables, tips, topics
from millrace.session import build_session
from millrace.streaming.progress import MetricsTable
from millrace.streaming.supervisor import Supervisor

log = logging.getLogger(__name__)

_COMMAND_GROUPS = {
    "invoices": invoices,
    "tips": tips,
    "orders": orders,
    "topics": topics,
    "tables": tables,
    "counter": counter,
    "recordings": recordings,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    job_name = f"{args.subject} {args.command}"
    log.info("%s started", job_name)
    try:
        _run_command(build_session(f"millrace {job_name}"), args)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    log.info("%s finished", job_name)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser for all command groups and their subcommands."""
    parser = ArgumentParser(
        "millrace", description="Streaming and batch ingestion jobs."
    )
    subparsers = parser.add_subparsers(dest="subject", required=True)
    for name, module in _COMMAND_GROUPS.items():
        group_parser = subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        module.add_commands(group_parser.add_subparsers(dest="command", required=True))
    return parser


def _run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a command and supervise its streaming query, if it starts one."""
    with ExitStack() as stack:
        reporters: list[Callable[[list[StreamingQuery]], None]] = []
        if getattr(args, "metrics", None):
            reporters.append(
                stack.enter_context(MetricsTable(spark, args.metrics)).record
            )
        if not (query := args.run(spark, args)):
            return
        if args.explain:
            reporters.append(_print_plans)

        def run_reporters(queries: list[StreamingQuery]) -> None:
            for reporter in reporters:
                reporter(queries)

        supervisor = stack.enter_context(
            Supervisor([query], args.heartbeat, run_reporters)
        )
        with _stop_on_signal(supervisor):
            supervisor.wait(args.stop_after)


def _print_plans(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.explain()


@contextmanager
def _stop_on_signal(supervisor: Supervisor) -> Iterator[None]:
    """Stop the streaming queries gracefully on SIGINT (Ctrl-C) or SIGTERM."""

    def handle_signal(signum: int, frame: object) -> None:
        # Use a separate thread because the interrupted one may be in the middle of a JVM call.
        Thread(target=supervisor.stop_all).start()

    old_handlers = {
        sig: signal.signal(sig, handle_signal)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
