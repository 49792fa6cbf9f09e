"""Shared helpers for CLI commands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.operators.checks import CheckFailed
from ledgerstar.runtime.scratch import materialize
from ledgerstar.sources.database import Database


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    needs_spark: bool = True,
) -> ArgumentParser:
    """Register a subcommand that calls ``handler`` and uses its docstring as help text."""
    command = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    command.set_defaults(run=handler, needs_spark=needs_spark)
    return command


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write the full result to ``--output`` as Parquet if set, otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def output_check_report(
    report: DataFrame, failure_condition: str, args: Namespace
) -> None:
    """Output a report, then raise ``CheckFailed`` if any row matches ``failure_condition``."""
    report = materialize(report, "report")
    output_result(report, args)
    if failure_count := report.filter(failure_condition).count():
        raise CheckFailed(f"{failure_count} checks failed")


def database(url: str, args: Namespace) -> Database:
    """Return the database at ``url``. Credentials come from ``--connections`` to keep them off the command line."""
    connections = (
        json.loads(Path(args.connections).read_text()) if args.connections else {}
    )
    return Database(url, connections.get(url, {}))
