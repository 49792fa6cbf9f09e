"""Transaction feed metrics, computed from parsed lines or from the table written by the streaming pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    isnull,
    lit,
    nullifzero,
    percentile_approx,
    posexplode,
    row_number,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from ledgerstar.analytics.cube import LIABILITIES, filter_by_operation
from ledgerstar.feed.dictionary import UNDEFINED, build_bank_lookup
from ledgerstar.feed.transactions import (
    ALERT_AMOUNT_THRESHOLD,
    APPROVED,
    UNMATCHED_TAG,
    filter_valid_events,
    is_high_amount,
    is_rejected,
)
from ledgerstar.functions.dates import time_bucket
from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.functions.text import map_lookup
from ledgerstar.operators.frames import fill_gaps
from ledgerstar.runtime.scratch import materialize

# Number of most frequent values to report for each field.
TOP_TERMS = {"canal": 10, "tipo_transaccion": 10, "grupo_tamanio": 5}
LATENCY_PERCENTILES = (50, 90, 95, 99)

# Accuracy settings for percentile_approx; the relative rank error is at most 1 / accuracy.
_FINE, _COARSE = 10_000, 1_000


def traffic_measures() -> list[Column]:
    """Return aggregate expressions for the line, transaction, rejection and alert counts and the total amount."""
    return [
        count("*").alias("documentos"),
        count("id_tx").alias("transacciones"),
        count_if(is_rejected()).alias("rechazadas"),
        count_if(is_high_amount()).alias("alertas"),
        zero_if_null(F.sum("monto")).alias("monto"),
    ]


def summary(enriched: DataFrame) -> DataFrame:
    """Return a single-row feed summary, including average throughput between the first and last event."""
    elapsed_seconds = (unix_micros("fin") - unix_micros("inicio")) / 1e6
    totals = enriched.agg(
        *traffic_measures(),
        count_if(array_contains("tags", UNMATCHED_TAG)).alias("sin_catalogo"),
        F.min("marca_tiempo").alias("inicio"),
        F.max("marca_tiempo").alias("fin"),
    )
    throughput = nullifzero("documentos") / greatest(elapsed_seconds, lit(1))
    return totals.select(
        "documentos",
        "transacciones",
        "monto",
        "rechazadas",
        "alertas",
        "sin_catalogo",
        "inicio",
        "fin",
        throughput.alias("por_segundo"),
    )


def _aggregate_per_minute(parsed: DataFrame, *measures: Column) -> DataFrame:
    per_minute = fill_gaps(
        parsed.groupBy(time_bucket("marca_tiempo", 60).alias("minuto")).agg(*measures),
        "minuto",
    )
    return per_minute.withColumn("minuto", timestamp_seconds(col("minuto") * 60))


def lines_per_minute(parsed: DataFrame) -> DataFrame:
    """Count lines per minute, filling gaps between the first and last minute with zero."""
    return _aggregate_per_minute(parsed, count("*").alias("documentos")).fillna(
        {"documentos": 0}
    )


def latency_per_minute(parsed: DataFrame) -> DataFrame:
    """Return the approximate p95 ingestion latency for every minute from the first to the last."""
    p95 = percentile_approx("latencia_ingesta_ms", 0.95, _COARSE).cast("double")
    per_minute = _aggregate_per_minute(
        parsed, count("id_tx").alias("transacciones"), p95.alias("p95_ms")
    )
    return per_minute.fillna({"transacciones": 0})


def latency_percentiles(
    parsed: DataFrame, percentiles: Sequence[int] = LATENCY_PERCENTILES
) -> DataFrame:
    """Return approximate ingestion latency percentiles across all events."""
    estimates = percentile_approx(
        "latencia_ingesta_ms", [p / 100 for p in percentiles], _FINE
    )
    return (
        parsed.agg(count("id_tx").alias("transacciones"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentil"))
        .selectExpr(
            "percentil", "transacciones", "double(estimates[place]) AS latencia_ms"
        )
    )


def top_terms(enriched: DataFrame, limits: Mapping[str, int] = TOP_TERMS) -> DataFrame:
    """Return the most frequent values of each field in ``limits``, with their percentage of all lines."""
    counts = enriched.unpivot([], list(limits), "campo", "valor").groupBy(
        "campo", "valor"
    )
    counts = materialize(counts.agg(count("*").alias("documentos")), "terms")
    total_lines = counts.agg(F.sum("documentos") / len(limits)).scalar()
    rank = row_number().over(
        Window.partitionBy("campo").orderBy(desc("documentos"), "valor")
    )
    return (
        counts.filter("valor IS NOT NULL")
        .withColumn("posicion", rank)
        # A constant limit lets Spark apply the top-k filter in each task before the shuffle.
        .filter(col("posicion") <= max(limits.values()))
        .filter(col("posicion") <= map_lookup(col("campo"), limits))
        .select(
            "campo",
            "posicion",
            "valor",
            "documentos",
            (100 * col("documentos") / total_lines).alias("pct"),
        )
    )


def alert_calibration(
    parsed: DataFrame, limit: float = ALERT_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the alert rate at threshold ``limit``, and the threshold that would flag 5% of amounts."""
    return (
        parsed.filter("monto IS NOT NULL")
        .rollup("tipo_transaccion")
        .agg(
            when(grouping("tipo_transaccion") == 1, "total")
            .otherwise("tipo")
            .alias("nivel"),
            count("*").alias("transacciones"),
            count_if(is_high_amount(limit)).alias("alertas"),
            percentile_approx("monto", 0.95, _FINE).alias("umbral_p95"),
        )
        .selectExpr(
            "nivel",
            "tipo_transaccion",
            "transacciones",
            "alertas",
            "100 * alertas / transacciones AS pct_alertas",
            "umbral_p95",
        )
    )


def enrichment_coverage(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count transactions per raw bank code, with the code's enrichment status or failure reason."""
    known_codes = catalog.selectExpr("cod_entidad", "true AS known").distinct()
    current_banks = build_bank_lookup(catalog).entries.withColumn("current", lit(True))
    size_group = coalesce("grupo_tamanio", lit(UNDEFINED))
    status = (
        when(isnull("cod_entidad"), "no_code")
        .when(isnull("known"), "unknown_code")
        .when(isnull("current"), "not_current")
        .when(size_group == UNDEFINED, "no_class")
        .otherwise("enriched")
    )
    return (
        filter_valid_events(parsed)
        .groupBy("cod_entidad")
        .agg(count("*").alias("transacciones"))
        .join(known_codes, "cod_entidad", "left")
        .join(current_banks, "cod_entidad", "left")
        .select(
            "cod_entidad",
            status.alias("resultado"),
            size_group.alias("grupo_tamanio"),
            "transacciones",
        )
    )


def compare_with_deposits(parsed: DataFrame, monthly_cube: DataFrame) -> DataFrame:
    """Compare approved transactions with one month's deposit balances, by bank and province."""
    join_keys = ["cod_entidad", "provincia"]
    activity = (
        parsed.filter(col("estado") == APPROVED)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("transacciones"),
            count_distinct("id_cliente").alias("clientes"),
            F.sum("monto").alias("monto"),
        )
    )
    deposits = (
        filter_by_operation(monthly_cube, LIABILITIES)
        .groupBy(*join_keys)
        .agg(F.sum("saldo_total").alias("captaciones"))
    )
    joined = activity.join(deposits, join_keys, "full").fillna(
        0, ["transacciones", "clientes", "monto"]
    )
    return joined.withColumn(
        "rotacion", try_divide("monto", col("captaciones").cast("double"))
    )
