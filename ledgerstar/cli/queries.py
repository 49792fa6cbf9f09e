"""Commands that run a job or report by name, query a target in SQL, or list its contents."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from ledgerstar.analytics.views import (
    INDICATORS,
    register_temp_view,
    register_temp_views,
)
from ledgerstar.cli.common import UsageError, add_command, database, output_result
from ledgerstar.plans import catalogs, feed, ingest, reports, warehouse
from ledgerstar.sinks.export import list_replaced_exports
from ledgerstar.sinks.store import Store
from ledgerstar.warehouse.star import FACTS, read_star

PLANS = {
    name: function
    for module in (catalogs, warehouse, reports, feed, ingest)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_PLAN_OPTIONS = ("target", "month", "year", "text", "database", "namespace")


def run_plans(spark: SparkSession | None, args: Namespace) -> None:
    """List the jobs and reports, or describe one."""
    if args.name:
        print(inspect.getdoc(PLANS[args.name]))
        return
    for name, plan in PLANS.items():
        print(f"{name:36}{plan.__doc__.splitlines()[0]}")


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report by name on the tables in a data directory."""
    plan = PLANS[args.name]
    options = {
        name: value
        for name in _PLAN_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(plan).parameters.keys()
    ):
        raise UsageError(f"{args.name} takes no --{min(unsupported_options)}")
    if args.database:
        options["database"] = database(args.database, args)
    output_result(plan(spark, args.data_dir, **options), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the tables of a target and, for a warehouse, on its cube and indicators."""
    snapshot = Store(spark, args.target).latest()
    if snapshot.holds(FACTS) or not snapshot.tables:
        register_temp_views(
            read_star(spark, args.target),
            [name for name in INDICATORS if name in args.query.lower()],
        )
    for table in snapshot.declared():
        register_temp_view(snapshot.read(table), table.name)
    output_result(spark.sql(args.query), args)


def run_tables(spark: SparkSession, args: Namespace) -> None:
    """List the data directories of each table in a target, for use by external tools."""
    snapshot = Store(spark, args.target).latest()
    for table in snapshot.declared():
        for path in snapshot.paths(table):
            print(table.name, table.format, path, sep="\t")


def run_leftovers(spark: SparkSession, args: Namespace) -> None:
    """List the directories in a target that are no longer referenced."""
    store = Store(spark, args.target)
    for path in [
        *map(store.folder.path, store.leftovers()),
        *list_replaced_exports(store.folder),
    ]:
        print(path)


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    command = add_command(subparsers, "plans", run_plans, needs_spark=False)
    command.add_argument("name", nargs="?", choices=PLANS, metavar="name")

    command = add_command(subparsers, "plan", run_plan)
    command.add_argument(
        "name", choices=PLANS, metavar="name", help="as listed by the command plans"
    )
    command.add_argument(
        "data_dir", help="the input tables; reports also take the target of a load"
    )
    command.add_argument(
        "--target", help="where a job stores its output (default: scratch space)"
    )
    command.add_argument(
        "--month", help="the yyyy-MM month of a monthly report or reload"
    )
    command.add_argument(
        "--year", type=int, help="the year of a yearly report or export"
    )
    command.add_argument("--text", help="the words of a search")
    command.add_argument(
        "--database", metavar="URL", help="the JDBC database of a transfer"
    )
    command.add_argument(
        "--namespace",
        help="the database of Spark's catalog in which views are published",
    )

    command = add_command(subparsers, "sql", run_sql)
    command.add_argument("target")
    command.add_argument("query")

    add_command(subparsers, "tables", run_tables).add_argument("target")
    add_command(subparsers, "leftovers", run_leftovers).add_argument("target")
