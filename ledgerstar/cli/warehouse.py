"""Commands that prepare, load, validate and export the warehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.analytics.catalog import create_persistent_views
from ledgerstar.catalogs.tables import Catalogs, read_catalogs
from ledgerstar.cli.common import (
    UsageError,
    add_command,
    database,
    output_result,
    output_check_report,
)
from ledgerstar.search import index
from ledgerstar.sinks.audit import AUDIT_LOG, failure_logged
from ledgerstar.sinks.store import Store
from ledgerstar.sources import loan_csv, sheets
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.sources.tables import read_table
from ledgerstar.sources.workbooks import read_workbook_batch
from ledgerstar.warehouse import load, reconcile, relational
from ledgerstar.warehouse.build import build_warehouse, record_validation
from ledgerstar.warehouse.prepare import (
    STAGED_DEPOSITS,
    measure_sources,
    prepare_sources,
)
from ledgerstar.warehouse.star import FACTS, read_star, open_star_store
from ledgerstar.warehouse.validate import (
    check_key_constraints,
    build_validation_report,
    combine_validation_results,
)

_DELIVERY = (
    "a folder with workbooks under data/<year>/Cartera and data/<year>/Depositos"
)
_WAREHOUSE = (
    "the target of a load, or a data folder with the fact table and the catalogs"
)


def _get_closed_years(args: Namespace) -> tuple[int, ...]:
    return tuple(range(args.first_year, args.current_year))


def _require_inputs(args: Namespace) -> None:
    required = ["staging_db", "delivery", "extracts"] + (
        [] if args.month or args.quarantined else ["catalog_db"]
    )
    missing = [
        f"--{option.replace('_', '-')}"
        for option in required
        if not getattr(args, option)
    ]
    if missing and args.data_dir is None:
        raise UsageError(f"give a data folder, or {' and '.join(missing)}")


def _sources(spark: SparkSession, args: Namespace) -> BalanceSources:
    """Read each source from the location in its CLI option, falling back to the data directory."""
    years = _get_closed_years(args)
    if args.staging_db:
        staging = relational.extract_staging(spark, database(args.staging_db, args))
    else:
        staging = read_table(spark, args.data_dir, "staging_deposits")
    if args.delivery:
        sheet_rows = read_workbook_batch(
            spark, args.delivery, years, deposits=False
        ).rows
    else:
        sheet_rows = read_table(spark, args.data_dir, "loan_sheet_rows")
    if args.extracts:
        csv_lines = loan_csv.read_lines(spark, args.extracts)
    else:
        csv_lines = read_table(spark, args.data_dir, "loan_csv_lines")
    return BalanceSources(staging, sheet_rows, csv_lines, years)


def _load_catalogs(spark: SparkSession, args: Namespace) -> Catalogs[DataFrame]:
    if args.catalog_db:
        return relational.extract_catalogs(spark, database(args.catalog_db, args))
    return read_catalogs(spark, args.data_dir)


def run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Build the staging table, the loan extract and three catalogs from a batch of workbooks."""
    store = Store(spark, args.target)
    with failure_logged(store, "extraccion"):
        prepare_sources(
            spark,
            args.delivery,
            args.target,
            _get_closed_years(args),
            args.current_year,
        )
        if args.staging_db:
            relational.export_staging(
                store.read(STAGED_DEPOSITS), database(args.staging_db, args)
            )
        if args.catalog_db:
            relational.export_catalogs(store, database(args.catalog_db, args))
    output_result(measure_sources(store), args)


def run_build(spark: SparkSession, args: Namespace) -> None:
    """Prepare, load and validate a warehouse from a batch of workbooks."""
    store = Store(spark, args.target)
    year_options = {
        "closed_years": _get_closed_years(args),
        "current_year": args.current_year,
    }
    with failure_logged(store, "construccion"):
        build_warehouse(
            spark, args.delivery, args.target, views_in=args.views_in, **year_options
        )
    output_result(store.read(AUDIT_LOG).orderBy("id_ejecucion", ascending=False), args)


def _resolve_load_process(args: Namespace) -> str:
    load_modes = {
        load.MONTH_RELOAD: args.month,
        load.MIRROR_LOAD: args.mirror,
        load.QUARANTINE_RETRY: args.quarantined,
    }
    return next(
        (process for process, is_selected in load_modes.items() if is_selected),
        load.STAR_LOAD,
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema, its mirror, one month or the quarantined records from tables, databases and files."""
    _require_inputs(args)
    store = Store(spark, args.target)
    with failure_logged(store, _resolve_load_process(args)):
        sources = _sources(spark, args)
        if args.month:
            report = load.reload_month(
                sources.records_of(args.month), args.target, args.month
            )
        elif args.quarantined:
            report = load.retry_quarantine(sources, args.target)
        else:
            loader = load.load_mirror if args.mirror else load.load_warehouse
            report = loader(sources, _load_catalogs(spark, args), args.target)
        if args.views_in:
            create_persistent_views(store, args.views_in)
    print(report)


def run_views(spark: SparkSession, args: Namespace) -> None:
    """Publish the star schema, cube and indicators as persistent views that reflect the latest load."""
    create_persistent_views(Store(spark, args.warehouse), args.namespace)


def run_audit_deposits(spark: SparkSession, args: Namespace) -> None:
    """Reconcile staged deposits with the fact table by bank and month, save the result, and fail if they differ."""
    staging = read_table(spark, args.data_dir, "staging_deposits")
    target = (
        Store(spark, args.target)
        if args.target
        else open_star_store(spark, args.warehouse)
    )
    output_check_report(
        reconcile.audit_deposits(staging, args.warehouse, target),
        "cuadre != 'OK'",
        args,
    )


def run_validate(spark: SparkSession, args: Namespace) -> None:
    """Run the post-load checks, save their reports if the input is a loaded warehouse, and fail if any check fails."""
    store = Store(spark, args.warehouse)
    star = read_star(spark, args.warehouse)
    if args.staging:
        staging = read_table(spark, args.staging, "staging_deposits")
        results = record_validation(
            open_star_store(spark, args.warehouse), star, staging
        )
    elif store.latest().holds(FACTS):
        results = record_validation(store, star)
    else:
        results = combine_validation_results(
            build_validation_report(star), check_key_constraints(star)
        )
    output_check_report(results, "resultado = 'FALLA'", args)


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile two loaded warehouses, and fail if they differ."""
    main = open_star_store(spark, args.main)
    mirror = open_star_store(spark, args.mirror)
    if args.facts:
        output_check_report(reconcile.diff_facts(main, mirror), "true", args)
    else:
        output_check_report(
            reconcile.compare_stars(main, mirror), "cuadre != 'OK'", args
        )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a loaded star schema to a relational database."""
    relational.export_star(
        open_star_store(spark, args.warehouse), database(args.url, args)
    )


def run_index(spark: SparkSession, args: Namespace) -> None:
    """Upsert facts, catalogs and, optionally, loan extracts as documents."""
    star = read_star(spark, args.warehouse)
    store = Store(spark, args.target)
    print("facts:", index.index_facts(star, store))
    print(
        "catalogs:",
        index.index_catalogs(star.catalogs.entity, star.catalogs.geography, store),
    )
    if args.extracts:
        print("loans:", index.index_loan_files(args.extracts, store))


def _add_year_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--first-year",
        type=int,
        default=sheets.CLOSED_YEARS[0],
        help="the first year of loan books",
    )
    command.add_argument(
        "--current-year",
        type=int,
        default=sheets.CURRENT_YEAR,
        help="the year whose loans travel as a CSV extract",
    )


def _add_database_arguments(command: ArgumentParser, action: str) -> None:
    command.add_argument(
        "--staging-db", metavar="URL", help=action.format("the staged deposits")
    )
    command.add_argument(
        "--catalog-db", metavar="URL", help=action.format("the master catalogs")
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    command = add_command(subparsers, "build", run_build)
    command.add_argument(
        "--views-in",
        metavar="DATABASE",
        default="default",
        help="where to define the views",
    )
    command.add_argument("delivery", help=_DELIVERY)
    command.add_argument("target")
    _add_year_arguments(command)

    command = add_command(subparsers, "prepare", run_prepare)
    command.add_argument("delivery", help=_DELIVERY)
    command.add_argument("target")
    _add_year_arguments(command)
    _add_database_arguments(command, "also write {} to this JDBC database")

    command = add_command(subparsers, "load", run_load)
    command.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="also publish the views, in this database",
    )
    command.add_argument(
        "data_dir",
        nargs="?",
        help="a folder with the source tables that no option replaces",
    )
    command.add_argument("target")
    _add_year_arguments(command)
    _add_database_arguments(command, "read {} from this JDBC database")
    command.add_argument("--delivery", help=f"read the loan sheets from {_DELIVERY}")
    command.add_argument(
        "--extracts", help="read the loan extract from this folder of CSV files"
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--mirror",
        action="store_true",
        help="take only sheets that have the standard layout",
    )
    mode_group.add_argument("--month", help="replace only this yyyy-MM month")
    mode_group.add_argument(
        "--quarantined",
        action="store_true",
        help="update the dimensions and retry the rejects",
    )

    command = add_command(subparsers, "views", run_views)
    command.add_argument("warehouse", help="the target of past or future loads")
    command.add_argument(
        "namespace", help="the database of Spark's catalog to define them in"
    )

    command = add_command(subparsers, "audit-deposits", run_audit_deposits)
    command.add_argument("data_dir", help="a folder with the staged deposits")
    command.add_argument("warehouse", help=_WAREHOUSE)
    command.add_argument(
        "--target", help="where to keep the result (default: in the loaded warehouse)"
    )

    command = add_command(subparsers, "validate", run_validate)
    command.add_argument(
        "--staging",
        metavar="DATA_DIR",
        help="compare its staged deposits with the stored facts",
    )
    command.add_argument("warehouse", help=_WAREHOUSE)

    command = add_command(subparsers, "reconcile", run_reconcile)
    command.add_argument("main")
    command.add_argument("mirror")
    command.add_argument(
        "--facts",
        action="store_true",
        help="list the facts that differ instead of the totals",
    )

    command = add_command(subparsers, "export", run_export)
    command.add_argument("warehouse", help="the target of a load")
    command.add_argument("url", help="a JDBC URL")

    command = add_command(subparsers, "index", run_index)
    command.add_argument("warehouse", help=_WAREHOUSE)
    command.add_argument("target")
    command.add_argument("--extracts", help="a folder of loan CSV files")
