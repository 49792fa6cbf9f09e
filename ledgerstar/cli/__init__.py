"""Build, validate and query the balance warehouse, and run its streaming flows."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from ledgerstar.cli import feed, queries, warehouse
from ledgerstar.cli.common import UsageError
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.session import build_session

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerstar", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output",
        help="write a result to this new folder as Parquet instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--connections",
        metavar="FILE",
        help="a JSON file that maps each JDBC URL to its user, password and options",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (warehouse, feed, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a data check failed, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerstar").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master) if args.needs_spark else None, args)
    except UsageError as exc:
        parser.error(str(exc))
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
