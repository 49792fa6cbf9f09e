"""Daily partitioning and partition-level retention for feed tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerstar.functions.dates import to_utc_date
from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.runtime.scratch import materialize, observe_metrics
from ledgerstar.sinks.store import Release, Store, Table

RETENTION_DAYS = 7


@dataclass(frozen=True)
class RetentionResult:
    """Daily row counts before and after retention, and the paths of expired partitions still on disk."""

    report: DataFrame
    remains: list[str]


def by_day(table: Table, parsed: DataFrame) -> DataFrame:
    """Add the UTC event date as the partition column and cast to the schema of ``table``."""
    return table.cast(parsed.withColumn("dia", to_utc_date("marca_tiempo")))


def drop_expired_partitions(
    release: Release, table: Table, today: dt.date, retention_days: int
) -> str:
    """Drop partitions more than ``retention_days`` before ``today`` and return the earliest date to retain."""
    cutoff_date = (today - dt.timedelta(days=retention_days)).isoformat()
    release.drop_partitions(table, lambda day: day is not None and day < cutoff_date)
    return cutoff_date


def enforce_retention(
    store: Store,
    table: Table,
    retention_days: int = RETENTION_DAYS,
    today: dt.date | None = None,
) -> RetentionResult:
    """Drop partitions more than ``retention_days`` before ``today``, which defaults to the latest ingestion date.

    Other partitions are not rewritten. An expired partition is never read again, but it is reported as deleted
    (``borrado``) only if its files are gone, and files are removed only by the run that wrote them.
    """
    daily_counts = (
        store.read(table)
        .groupBy("dia")
        .agg(count("*").alias("filas_antes"), F.max("recibido").alias("ultimo"))
    )
    daily_counts, get_metrics = observe_metrics(
        daily_counts, today=to_utc_date(F.max("ultimo"))
    )
    counts_before = materialize(daily_counts, "days")
    with store.publish(free_replaced=True) as release:
        cutoff_date = drop_expired_partitions(
            release,
            table,
            today or get_metrics()["today"] or dt.date.max,
            retention_days,
        )

    write_dirs = [f"{table.name}/{name}" for name in store.folder.names(table.name)]
    partition_dates = {
        f"{path}/{name}": name.removeprefix("dia=")
        for path in write_dirs
        for name in store.folder.names(path)
    }
    expired_on_disk = {
        path: day for path, day in partition_dates.items() if day < cutoff_date
    }
    day = col("dia").cast("string")
    report = counts_before.join(
        store.read(table).groupBy("dia").count(), "dia", "left"
    ).select(
        "dia",
        "filas_antes",
        ((day < cutoff_date) & ~day.isin(sorted(set(expired_on_disk.values())))).alias(
            "borrado"
        ),
        zero_if_null("count").alias("filas_despues"),
    )
    return RetentionResult(
        report, [store.folder.path(path) for path in expired_on_disk]
    )
