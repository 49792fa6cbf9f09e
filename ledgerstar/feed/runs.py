"""Health metrics for load runs, derived from the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from ledgerstar.functions.dates import epoch_ntz, local_to_utc, seconds_between
from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.operators.ordered import with_preceding_max

POLL_SECONDS = 15

FAILED = "ERROR"
WITH_REJECTS = "CON_RECHAZOS"
HEALTHY = "OK"
ROW_COUNT_COLUMNS = ("filas_leidas", "filas_escritas", "filas_rechazadas")


def _health_status() -> Column:
    return (
        when(~col("estado").eqNullSafe("OK"), FAILED)
        .when(col("filas_rechazadas") > 0, WITH_REJECTS)
        .otherwise(HEALTHY)
    )


def _duration_seconds() -> Column:
    return seconds_between(col("inicio"), col("fin"))


def with_run_metrics(audit_log: DataFrame) -> DataFrame:
    """Add each run's UTC start timestamp, duration and health status (``salud``)."""
    return audit_log.withColumns(
        {
            "marca_tiempo": local_to_utc(col("inicio")),
            "duracion_seg": _duration_seconds().cast("double"),
            "salud": _health_status(),
        }
    )


def summarise_daily_runs(audit_log: DataFrame) -> DataFrame:
    """Aggregate runs, failures, row counts and durations by day and process.

    Durations are summed as decimals, so the result is exact and independent of row order.
    """
    runs = audit_log.withColumns(
        {"salud": _health_status(), "duracion": _duration_seconds()}
    )
    return runs.groupBy(col("inicio").cast("date").alias("dia"), "proceso").agg(
        count("*").alias("ejecuciones"),
        count_if(col("salud") == FAILED).alias("errores"),
        count_if(col("salud") == WITH_REJECTS).alias("con_rechazos"),
        *(zero_if_null(F.sum(column)).alias(column) for column in ROW_COUNT_COLUMNS),
        try_divide(F.sum("duracion").cast("double"), count("duracion")).alias(
            "duracion_media_seg"
        ),
        F.max("duracion").cast("double").alias("duracion_max_seg"),
    )


def find_late_commits(
    audit_log: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Find rows that incremental polling by ID misses because an earlier poll advanced the watermark past them.

    A row becomes visible at its run's end time, or at its start time if the end time is null.
    """
    visible_at = coalesce("fin", "inicio")
    poll_index = ceil(seconds_between(epoch_ntz(), visible_at) / poll_seconds).cast(
        "bigint"
    )
    runs = audit_log.filter(visible_at.isNotNull()).withColumns(
        {"visible": visible_at, "poll": poll_index}
    )
    poll_id_ranges = runs.groupBy("poll").agg(
        F.min("id_ejecucion").alias("lowest"), F.max("id_ejecucion").alias("highest")
    )
    affected_polls = with_preceding_max(
        poll_id_ranges, "highest", ["poll"], "marca_agua"
    ).filter("marca_agua > lowest")
    poll_time = epoch_ntz() + col("poll") * expr(f"INTERVAL {poll_seconds} SECONDS")
    return (
        lookup(
            runs,
            materialize_lookup(affected_polls.select("poll", "marca_agua"), "polls"),
            "poll",
            "inner",
        )
        .filter("marca_agua > id_ejecucion")
        .select(
            "id_ejecucion",
            "proceso",
            "visible",
            poll_time.alias("sondeo"),
            "marca_agua",
        )
    )
