"""Jobs that run the ingest flows to completion over the archived tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.feed.dictionary import build_bank_lookup
from ledgerstar.plans.locations import target_path, target_store
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import new_scratch_path
from ledgerstar.search import index
from ledgerstar.search.documents import FACT_DOCUMENTS, LOAN_DOCUMENTS
from ledgerstar.sources.archive import restore_text_files
from ledgerstar.sources.tables import SCHEMAS, read_table, table_path
from ledgerstar.streaming import operations
from ledgerstar.streaming.audit import AuditPollFlow, HealthDashboardFlow
from ledgerstar.streaming.inbox import FileStreamSource
from ledgerstar.streaming.replay import (
    create_archive_poller,
    split_by_arrival,
    split_by_id,
    replay,
    new_scratch_locations,
)
from ledgerstar.streaming.transactions import (
    ClosingMinutesFlow,
    DeduplicationFlow,
    TrafficFlow,
    TransactionFlow,
)
from ledgerstar.warehouse.star import read_star

log = logging.getLogger(__name__)


def _build_transaction_flow(
    spark: SparkSession, data_dir: str, source: str
) -> TransactionFlow:
    bank_lookup = build_bank_lookup(read_table(spark, data_dir, "cat_entity"))
    return TransactionFlow(
        spark, source, *new_scratch_locations(spark), dictionary=lambda: bank_lookup
    )


def _read_arrival_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_arrival(read_table(spark, data_dir, "tx_lines"))


def fact_index_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each fact as a denormalised document and return the target table.

    Search engines and dashboards cannot join, so each document includes its dimension attributes and default
    rate. Documents use the fact's key, which makes the load idempotent.
    """
    store = target_store(spark, target)
    index.index_facts(read_star(spark, data_dir), store)
    return store.read(FACT_DOCUMENTS)


def catalog_index_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert banks and cantons into separate document tables and return their union.

    Each bank version is a separate document, keyed by code and version.
    """
    store = target_store(spark, target)
    index.index_catalogs(
        read_table(spark, data_dir, "cat_entity"),
        read_table(spark, data_dir, "cat_geography"),
        store,
    )
    return index.read_catalog_documents(store).select(
        "tipo",
        "doc_id",
        "sk",
        "nombre",
        "vigente",
        "vig_desde",
        "vig_hasta",
        "provincia",
        "region",
    )


def loan_csv_index_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert loan extract rows by content hash and return the target table.

    The hash includes the amounts, so resent rows are deduplicated while rows that differ only in an amount
    are both kept. Malformed rows are quarantined.
    """
    store = target_store(spark, target)
    index.index_loan_files(
        restore_text_files(read_table(spark, data_dir, "loan_csv_lines")), store
    )
    return store.read(LOAN_DOCUMENTS).drop(LOAN_DOCUMENTS.partition)


def tx_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed files through parsing, enrichment and alert rules, and return the target table.

    Each line is written once, partitioned by event date. Malformed lines are tagged and also written to the
    dead-letter table. Use ``ledgerstar follow transactions`` to run the same flow continuously.
    """
    flow = _build_transaction_flow(
        spark, data_dir, table_path(data_dir, "tx_lines")
    ).run_to_end()
    return flow.read().drop(
        "diccionario", "defecto", "linea", "recibido", "entregado", "dia"
    )


def tx_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in arrival order, deduplicate by transaction id and return the target table.

    The feed has at-least-once delivery. The first line for each id is kept, and duplicates are dropped no
    matter how late they arrive.
    """
    flow = DeduplicationFlow(
        spark, new_scratch_path(spark, "inbox"), *new_scratch_locations(spark)
    )
    replay(flow, _read_arrival_batches(spark, data_dir))
    log.info("%s dropped %d repeats", flow.name, flow.repeats_dropped())
    return flow.read()


def tx_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed files and return running counts per ten-second tumbling window.

    Windows use event time, so late data updates earlier windows.
    """
    flow = TrafficFlow(
        spark, table_path(data_dir, "tx_lines"), *new_scratch_locations(spark)
    )
    return flow.run_to_end().read().drop("dia")


def tx_live_windows_late_cutoff(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 120
) -> DataFrame:
    """Stream the feed into one-minute windows and return each window's published, open and late counts.

    Intended for consumers that cannot handle updates. A window is finalised and published
    ``lateness_seconds`` after it ends, and later arrivals are routed to a separate late-data table.
    """
    source_path = new_scratch_path(spark, "inbox")
    flow = ClosingMinutesFlow(
        spark,
        source_path,
        *new_scratch_locations(spark),
        lateness_seconds=lateness_seconds,
    )
    replay(flow, _read_arrival_batches(spark, data_dir))
    return flow.minutes()


def audit_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the audit log incrementally by id and return the runs with their health status.

    Health is ERROR unless the run's state is OK, and CON_RECHAZOS if an OK run rejected rows. The high-water
    mark is stored together with the rows, so a restart neither skips nor duplicates any.
    """
    flow = create_archive_poller(
        read_table(spark, data_dir, "audit_log"), *new_scratch_locations(spark)
    )
    return flow.run_to_end().read().drop("entregado")


def audit_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log files into the daily health dashboard table and return it.

    The table has one row per day and process, with failures, row counts and durations.
    """
    return (
        HealthDashboardFlow(
            spark, table_path(data_dir, "audit_log"), *new_scratch_locations(spark)
        )
        .run_to_end()
        .read()
    )


def ingest_verification(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all five ingest flows and reconcile each target with its source.

    Target metrics come from reading the tables back, so orphan facts and dropped extract rows show as DIFIERE.
    Each flow's input, output and failure counts are written to the ``flow_counters`` table.
    """
    return operations.ingest_and_verify(
        star=read_star(spark, data_dir),
        loan_lines=read_table(spark, data_dir, "loan_csv_lines"),
        feed_folder=table_path(data_dir, "tx_lines"),
        audit=read_table(spark, data_dir, "audit_log"),
        target=target_path(spark, target),
    )


def ingest_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, resume, reset and replay both streaming flows; return input and target row counts per phase.

    This is a recovery drill: a resumed flow must read no rows, a reset must empty the target, and a replay
    must restore every row.
    """
    transaction_flow = _build_transaction_flow(
        spark, data_dir, table_path(data_dir, "tx_lines")
    )
    audit_flow = AuditPollFlow(
        spark,
        lambda: read_table(spark, data_dir, "audit_log"),
        *new_scratch_locations(spark),
    )
    return operations.run_recovery_drill([transaction_flow, audit_flow])


def ingest_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor both streaming flows while replaying the archived feeds.

    The first sample shows the initial backlog. Each later sample shows the state of the flows after a batch.
    """
    audit_source = FileStreamSource(
        spark, new_scratch_path(spark, "inbox"), SCHEMAS["audit_log"]
    )
    transaction_flow = _build_transaction_flow(
        spark, data_dir, new_scratch_path(spark, "inbox")
    )
    audit_flow = AuditPollFlow(spark, audit_source.read, *new_scratch_locations(spark))
    monitor = operations.FlowMonitor(transaction_flow, audit_flow)
    batch_lists = run_concurrently(
        spark,
        lambda: _read_arrival_batches(spark, data_dir),
        lambda: split_by_id(read_table(spark, data_dir, "audit_log")),
    )
    with transaction_flow, audit_flow:
        for tx_batch, audit_batch in zip(*batch_lists):
            run_concurrently(
                spark,
                partial(transaction_flow.inbox.deliver, tx_batch),
                partial(audit_source.deliver, audit_batch),
            )
            if not transaction_flow.query:
                monitor.sample()
                transaction_flow.start()
                audit_flow.start(interval_seconds=0.5)
            run_concurrently(spark, transaction_flow.catch_up, audit_flow.catch_up)
            monitor.sample()
    return monitor.samples()
