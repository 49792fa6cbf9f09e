"""Batch jobs for the transaction feed and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.analytics.cube import build_cube
from ledgerstar.feed import metrics, retention, runs, transactions
from ledgerstar.feed.dictionary import (
    build_bank_lookup,
    publish_dictionary,
    read_bank_lookup,
)
from ledgerstar.feed.transactions import PARSED_LINES
from ledgerstar.plans.locations import target_folder, target_store
from ledgerstar.plans.reports import REPORT_MONTH
from ledgerstar.sources.tables import read_table
from ledgerstar.warehouse.star import read_star


def _read_parsed_lines(spark: SparkSession, data_dir: str, *members: str) -> DataFrame:
    return transactions.parse_lines(read_table(spark, data_dir, "tx_lines"), *members)


def _read_enriched_lines(
    spark: SparkSession, data_dir: str, *members: str
) -> DataFrame:
    parsed = _read_parsed_lines(spark, data_dir, *transactions.RULE_FIELDS, *members)
    return transactions.enrich(
        parsed, build_bank_lookup(read_table(spark, data_dir, "cat_entity"))
    )


def tx_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed transaction with event time and latency, or flag it as invalid.

    ``defecto`` flags lines that are not JSON objects or have no id. If the timestamp is missing or
    unparseable, event time falls back to arrival time.
    """
    return _read_parsed_lines(spark, data_dir).select(
        "id_linea",
        "marca_tiempo",
        *transactions.JSON_FIELD_MAPPING.values(),
        "latencia_ingesta_ms",
        "defecto",
    )


def tx_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw feed's JSON fields and types with the declared schema.

    Parsing ignores unknown fields and tolerates type mismatches, so this report is where upstream schema
    changes surface.
    """
    return transactions.detect_schema_drift(read_table(spark, data_dir, "tx_lines"))


def tx_ndjson_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export valid transactions as normalised NDJSON and read them back.

    The output contains only the declared fields, with UTC timestamps, and can be replayed through the
    streaming flow.
    """
    return transactions.export_lines(
        _read_parsed_lines(spark, data_dir), target_folder(spark, target)
    )


def entity_dictionary_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the lookup of current bank classifications for the streaming flow and read it back.

    The lookup file avoids querying the master data system for every transaction. If there are no current
    banks, the job fails and leaves the existing file unchanged.
    """
    store = target_store(spark, target)
    publish_dictionary(
        store, build_bank_lookup(read_table(spark, data_dir, "cat_entity"))
    )
    return read_bank_lookup(store).entries


def tx_retention(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the feed to daily partitions, drop expired ones and return daily row counts before and after.

    A partition expires when its date is more than seven days before the latest arrival. Only whole partitions
    are dropped, so no data is rewritten.
    """
    store = target_store(spark, target)
    store.replace(
        PARSED_LINES,
        retention.by_day(PARSED_LINES, _read_parsed_lines(spark, data_dir)).hint(
            "rebalance", "dia"
        ),
    )
    return retention.enforce_retention(store, PARSED_LINES).report


def tx_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed's volume, amount, rejections, alerts, bank lookup misses and throughput.

    Redelivered lines are not deduplicated, matching the streaming flow's target table.
    """
    return metrics.summary(_read_enriched_lines(spark, data_dir))


def tx_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per bank code, with the reason for any enrichment failure.

    The reason indicates where the fix belongs: the producer (``no_code``) or the bank catalog
    (``unknown_code``, ``not_current``, ``no_class``).
    """
    parsed = _read_parsed_lines(spark, data_dir, "cod_entidad")
    return metrics.enrichment_coverage(
        parsed, read_table(spark, data_dir, "cat_entity")
    )


def dashboard_tx_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per minute, including minutes with no data.

    Gaps are filled with zero so that outages are visible on the chart.
    """
    return metrics.lines_per_minute(_read_parsed_lines(spark, data_dir, "ts"))


def dashboard_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p95 ingest latency per minute.

    Latency is arrival time minus event time. It is null for minutes without transactions.
    """
    return metrics.latency_per_minute(_read_parsed_lines(spark, data_dir, "ts"))


def tx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of ingest latency.

    The estimates come from a mergeable sketch with a relative rank error of at most 1/10,000.
    """
    return metrics.latency_percentiles(_read_parsed_lines(spark, data_dir, "ts"))


def tx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent channels, transaction types and size groups.

    Includes the top ten channels, top ten types and top five groups, each with its share of all lines.
    """
    return metrics.top_terms(_read_enriched_lines(spark, data_dir, "canal", "tipo"))


def tx_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-amount alerts and estimate the threshold that would flag 5% of transactions.

    Use this to recalibrate the threshold, overall or per transaction type. Counts are exact; the suggested
    threshold is approximate.
    """
    return metrics.alert_calibration(
        _read_parsed_lines(spark, data_dir, "tipo", "monto")
    )


def tx_against_deposits(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Compare transactions with deposit balances by bank and province.

    ``rotacion`` is the approved amount divided by deposits. Unmatched rows from either side are kept, as in a
    full outer join.
    """
    parsed = _read_parsed_lines(
        spark, data_dir, "cod_entidad", "provincia", "monto", "estado", "id_cliente"
    )
    return metrics.compare_with_deposits(
        parsed, build_cube(read_star(spark, data_dir).during(month))
    )


def audit_poll_late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-committed audit rows that incremental polling by id would miss.

    A long run can commit after runs with higher ids, once the high-water mark has passed it. The gap between
    its id and ``marca_agua`` indicates how much overlap the polling flow needs.
    """
    return runs.find_late_commits(read_table(spark, data_dir, "audit_log"))
