"""Operational tools for ingestion: source-to-target reconciliation, recovery drills and monitoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ledgerstar.feed.dictionary import build_bank_lookup
from ledgerstar.functions.numbers import MONEY_SUM_TYPE
from ledgerstar.operators.checks import require_removed
from ledgerstar.operators.frames import literal_rows, union_by_name
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.search import index
from ledgerstar.search.documents import (
    BANK_DOCUMENTS,
    FACT_DOCUMENTS,
    LOAN_DOCUMENTS,
    GEOGRAPHY_DOCUMENTS,
)
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sources.archive import restore_text_files
from ledgerstar.streaming.audit import AuditPollFlow
from ledgerstar.streaming.flow import Flow
from ledgerstar.streaming.transactions import TransactionFlow
from ledgerstar.warehouse.star import Star

log = logging.getLogger(__name__)

FLOW_COUNTERS = Table(
    "flow_counters",
    "flujo string, filas_entrada bigint, filas_salida bigint, fallos bigint",
)
STATUS_COLUMNS = """
    muestra int, flujo string, activo boolean, filas_entrada bigint, filas_salida bigint, fallos bigint,
    pendientes bigint, filas_por_segundo double, latencia_media_ms double, latencia_max_ms double"""


def ingest_and_verify(
    star: Star, loan_lines: DataFrame, feed_folder: str, audit: DataFrame, target: str
) -> DataFrame:
    """Run the five ingestion flows concurrently to completion and reconcile each target with its source.

    Each flow writes to its own store under ``target``, and their counters are stored in ``target`` itself.
    The job fails if any flow fails or does not start.
    """
    spark = audit.sparkSession
    banks = star.catalogs.entity
    geography = star.catalogs.geography
    fact_store, catalog_store, loan_store = (
        Store(spark, f"{target}/{name}")
        for name in ("hechos", "catalogos", "colocaciones")
    )
    progress_path = f"{target}/progreso"
    transaction_flow = TransactionFlow(
        spark,
        feed_folder,
        f"{target}/transacciones",
        progress_path,
        lambda: build_bank_lookup(banks),
    )
    audit_flow = AuditPollFlow(
        spark, lambda: audit, f"{target}/bitacora", progress_path
    )
    flows = {
        "hechos": partial(index.index_facts, star, fact_store),
        "catalogos": partial(index.index_catalogs, banks, geography, catalog_store),
        "colocaciones": lambda: index.index_loan_files(
            restore_text_files(loan_lines), loan_store
        ),
        transaction_flow.name: lambda: transaction_flow.run_to_end().totals(),
        audit_flow.name: lambda: audit_flow.run_to_end().totals(),
    }
    counters = []
    for name, totals in zip(flows, run_concurrently(spark, *flows.values())):
        log.info("%s: %s", name, totals)
        counters.append(
            dict(
                zip(
                    FLOW_COUNTERS.types,
                    (name, totals.rows_in, totals.rows_out, totals.failures),
                )
            )
        )
    Store(spark, target).replace(
        FLOW_COUNTERS, literal_rows(spark, FLOW_COUNTERS.columns, counters)
    )

    source_target_pairs = {
        "hechos": (star.facts, fact_store.read(FACT_DOCUMENTS)),
        "entidad": (banks, catalog_store.read(BANK_DOCUMENTS)),
        "geografia": (geography, catalog_store.read(GEOGRAPHY_DOCUMENTS)),
        "colocaciones": (
            loan_lines.filter("num_linea > 1"),
            loan_store.read(LOAN_DOCUMENTS),
        ),
        transaction_flow.name: (transaction_flow.inbox.read(), transaction_flow.read()),
        audit_flow.name: (audit, audit_flow.read()),
    }
    is_watermark_current = (
        audit.agg(F.max("id_ejecucion")).scalar().eqNullSafe(lit(audit_flow.mark()))
    )
    reconciled = _reconcile(spark, source_target_pairs, with_money="hechos")
    return reconciled.withColumn(
        "marca_al_dia", when(col("destino") == audit_flow.name, is_watermark_current)
    )


def _reconcile(
    spark: SparkSession,
    source_target_pairs: dict[str, tuple[DataFrame, DataFrame]],
    with_money: str,
) -> DataFrame:
    """Compare source and target row counts per flow, and sum ``saldo_total`` for the flow named by ``with_money``."""
    sides = ("origen", "destino")
    combined = union_by_name(
        literal_rows(
            spark, "destino string", ({"destino": name} for name in source_target_pairs)
        ),
        *(
            df.selectExpr(
                f"'{name}' AS destino",
                f"CAST({'saldo_total' if name == with_money else 0} AS {MONEY_SUM_TYPE}) AS en_{side}",
            )
            for name, dfs in source_target_pairs.items()
            for side, df in zip(sides, dfs)
        ),
    )
    return combined.groupBy("destino").agg(
        *(count(f"en_{side}").alias(f"filas_{side}") for side in sides),
        expr("if(count(en_origen) = count(en_destino), 'CUADRA', 'DIFIERE') AS cuadre"),
        *(
            expr(
                f"if(destino = '{with_money}', double(coalesce(sum(en_{side}), 0)), NULL) AS saldo_{side}"
            )
            for side in sides
        ),
    )


def reset_flows(flows: Sequence[Flow]) -> None:
    """Stop all ``flows`` before deleting their targets and checkpoints. Raise if any files remain on disk."""
    for flow in flows:
        flow.stop()
    require_removed([path for flow in flows for path in flow.reset()])


def run_recovery_drill(flows: Sequence[Flow]) -> DataFrame:
    """Run, resume, reset and replay ``flows``, reporting the rows read and the target row count for each phase."""
    spark = flows[0].spark

    def measure_phase(phase: str, flow: Flow, should_run: bool) -> dict:
        rows_before = flow.totals().rows_in
        if should_run:
            flow.run_to_end()
        rows_read = flow.totals().rows_in - rows_before
        return {
            "fase": phase,
            "flujo": flow.name,
            "filas_leidas": rows_read,
            "filas_destino": flow.read().count(),
        }

    metrics = []
    for phase in ("first", "resume", "reset", "replay"):
        if phase == "reset":
            reset_flows(flows)
        metrics += run_concurrently(
            spark,
            *(partial(measure_phase, phase, flow, phase != "reset") for flow in flows),
        )
    return literal_rows(
        spark,
        "fase string, flujo string, filas_leidas bigint, filas_destino bigint",
        metrics,
    )


class FlowMonitor:
    """Samples the counters of streaming flows. Counters are stored with the data, so any process can read them.

    Throughput is rows per second of processing time, which is the rate the flow can sustain. Latency is the
    wall-clock time from a row's arrival in the source until its write completes.
    """

    def __init__(self, *flows: TransactionFlow | AuditPollFlow):
        self._flows = flows
        self._spark = flows[0].spark
        self._samples: list[list[dict]] = []

    def sample(self) -> None:
        """Record the current status of every flow."""
        sample_number = len(self._samples) + 1
        self._samples.append(
            run_concurrently(
                self._spark,
                *(partial(self._status, flow, sample_number) for flow in self._flows),
            )
        )

    def samples(self) -> DataFrame:
        """Return one row per sample and flow."""
        return literal_rows(
            self._spark,
            STATUS_COLUMNS,
            (status for sample in self._samples for status in sample),
        )

    @staticmethod
    def _status(flow: TransactionFlow | AuditPollFlow, sample_number: int) -> dict:
        totals = flow.totals()
        return {
            "muestra": sample_number,
            "flujo": flow.name,
            "activo": flow.active,
            "filas_entrada": totals.rows_in,
            "filas_salida": totals.rows_out,
            "fallos": totals.failures,
            "pendientes": flow.backlog(),
            "filas_por_segundo": (
                totals.rows_in / totals.seconds if totals.seconds else None
            ),
            "latencia_media_ms": (
                totals.latency_sum_ms / totals.timed_rows if totals.timed_rows else None
            ),
            "latencia_max_ms": totals.latency_max_ms if totals.timed_rows else None,
        }
