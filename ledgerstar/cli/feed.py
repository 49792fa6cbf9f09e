"""Commands that run and manage the streaming flows."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.cli.common import add_command, database, output_result
from ledgerstar.feed import metrics
from ledgerstar.feed.dictionary import (
    build_bank_lookup,
    publish_dictionary,
    read_bank_lookup,
)
from ledgerstar.feed.retention import RETENTION_DAYS, enforce_retention
from ledgerstar.operators.checks import CheckFailed, require_removed
from ledgerstar.sinks.audit import AUDIT_LOG
from ledgerstar.sinks.store import Store
from ledgerstar.streaming.audit import AuditPollFlow, HealthDashboardFlow
from ledgerstar.streaming.flow import Flow
from ledgerstar.streaming.operations import FlowMonitor
from ledgerstar.streaming.transactions import (
    TRANSACTIONS,
    ClosingMinutesFlow,
    DeduplicationFlow,
    RawTransactionFlow,
    TrafficFlow,
    TransactionFlow,
)
from ledgerstar.warehouse.star import read_warehouse

FLOWS = {
    "transactions": TransactionFlow,
    "raw-transactions": RawTransactionFlow,
    "unique-transactions": DeduplicationFlow,
    "traffic": TrafficFlow,
    "closing-minutes": ClosingMinutesFlow,
    "audit": AuditPollFlow,
    "health-board": HealthDashboardFlow,
}
MONITORED_FLOWS = ("transactions", "raw-transactions", "audit")
REPORTS = {
    "summary": metrics.summary,
    "lines-per-minute": metrics.lines_per_minute,
    "latency-per-minute": metrics.latency_per_minute,
    "latency-percentiles": metrics.latency_percentiles,
    "top-terms": metrics.top_terms,
    "alert-calibration": metrics.alert_calibration,
}


def _build_audit_reader(
    spark: SparkSession, args: Namespace
) -> Callable[[], DataFrame]:
    if args.source.startswith("jdbc:"):
        return lambda: database(args.source, args).read(spark, args.table)
    store = Store(spark, args.source)
    if store.latest().holds(AUDIT_LOG):
        return lambda: store.read(AUDIT_LOG)
    return lambda: spark.read.schema(AUDIT_LOG.columns).parquet(args.source)


def _build_flow(spark: SparkSession, args: Namespace) -> Flow:
    flow_class = FLOWS[args.flow]
    if flow_class is AuditPollFlow:
        return flow_class(
            spark,
            _build_audit_reader(spark, args),
            args.target,
            args.progress,
            overlap=args.overlap,
        )
    options = {"maxBytesPerTrigger": args.batch_size} if args.batch_size else {}
    if issubclass(flow_class, TransactionFlow):
        lookup_store = Store(spark, args.dictionary or f"{args.target}/dictionary")
        options.update(
            dictionary=lambda: read_bank_lookup(lookup_store), keep_days=args.keep_days
        )
    return flow_class(spark, args.source, args.target, args.progress, **options)


def _open_feed_store(spark: SparkSession, target: str) -> Store:
    store = Store(spark, target)
    if not store.latest().holds(TRANSACTIONS):
        raise CheckFailed(f"no transaction flow has written to {target}")
    return store


def run_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Publish the lookup of current bank classifications for the streaming feed."""
    (banks,) = read_warehouse(spark, args.warehouse, "cat_entity")
    publish_dictionary(Store(spark, args.target), build_bank_lookup(banks))


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Start a streaming flow, or resume it from its checkpoint."""
    flow = _build_flow(spark, args)
    if args.until_caught_up:
        flow.run_to_end(args.state_partitions)
        return
    with flow.start(args.interval, args.state_partitions):
        flow.query.awaitTermination()


def run_status(spark: SparkSession, args: Namespace) -> None:
    """Show a flow's counters, backlog, rate and latency."""
    monitor = FlowMonitor(_build_flow(spark, args))
    monitor.sample()
    output_result(monitor.samples().drop("muestra", "activo"), args)


def run_reset(spark: SparkSession, args: Namespace) -> None:
    """Purge a flow's target and checkpoint so that its next run replays the source; fail if files remain."""
    require_removed(_build_flow(spark, args).reset())


def run_retention(spark: SparkSession, args: Namespace) -> None:
    """Drop expired daily partitions from a transaction flow's target; fail if their files remain."""
    result = enforce_retention(
        _open_feed_store(spark, args.target), TRANSACTIONS, args.days
    )
    output_result(result.report.orderBy("dia"), args)
    require_removed(result.remains)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the data a transaction flow has written so far."""
    output_result(
        REPORTS[args.name](_open_feed_store(spark, args.target).read(TRANSACTIONS)),
        args,
    )


def _add_flow_arguments(command: ArgumentParser, flow_names: Iterable[str]) -> None:
    command.add_argument("flow", choices=flow_names)
    command.add_argument(
        "source",
        help="the inbox; for audit, the target of a load, Parquet files or a JDBC URL",
    )
    command.add_argument("target")
    command.add_argument("progress", help="the folder for the flow's checkpoint")
    command.add_argument(
        "--dictionary",
        help="where the bank dictionary is published (default: TARGET/dictionary)",
    )
    command.add_argument(
        "--batch-size",
        metavar="BYTES",
        help="take at most about this many bytes of files per batch",
    )
    command.add_argument(
        "--keep-days",
        type=int,
        help="let a transaction flow delete older days (default: keep all)",
    )
    command.add_argument(
        "--table",
        default=AUDIT_LOG.name,
        help="the audit table, if the source is a JDBC URL",
    )
    command.add_argument(
        "--overlap",
        type=int,
        default=0,
        help="ids below the mark that an audit poll reads again",
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    command = add_command(subparsers, "dictionary", run_dictionary)
    command.add_argument("warehouse")
    command.add_argument("target")

    command = add_command(subparsers, "follow", run_follow)
    _add_flow_arguments(command, FLOWS)
    command.add_argument(
        "--interval",
        type=float,
        help="seconds between batches (default: 15 for audit, else none)",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start (default: shuffle partitions)",
    )
    command.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop at the end of what has arrived",
    )

    _add_flow_arguments(add_command(subparsers, "status", run_status), MONITORED_FLOWS)
    _add_flow_arguments(add_command(subparsers, "reset", run_reset), FLOWS)

    command = add_command(subparsers, "retention", run_retention)
    command.add_argument("target")
    command.add_argument(
        "--days",
        type=int,
        default=RETENTION_DAYS,
        help="the days to keep before the latest one",
    )

    command = add_command(subparsers, "feed-report", run_report)
    command.add_argument("name", choices=REPORTS)
    command.add_argument("target")
