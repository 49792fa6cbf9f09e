"""Streaming flows that consume the transaction feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from ledgerstar.feed.dictionary import BankLookup
from ledgerstar.feed.metrics import traffic_measures
from ledgerstar.feed.retention import by_day, drop_expired_partitions
from ledgerstar.feed.transactions import (
    EVENT_COLUMNS,
    RULE_FIELDS,
    enrich,
    filter_valid_events,
    parse_lines,
)
from ledgerstar.functions.dates import time_bucket, to_utc_date
from ledgerstar.operators.frames import union_by_name, with_sequential_id
from ledgerstar.sinks.store import Release, Table
from ledgerstar.sinks.throughput import Throughput, arrival_aggregates
from ledgerstar.sources.tables import SCHEMAS
from ledgerstar.streaming.flow import Flow
from ledgerstar.streaming.inbox import FileStreamSource

TRANSACTIONS = Table(
    "transactions",
    f"""{EVENT_COLUMNS}, grupo_tamanio string, perfil_negocio string, alerta string, tags array<string>,
    diccionario string, defecto string, linea string, recibido timestamp, entregado timestamp, dia date""",
    partition="dia",
)
DEAD_LETTERS = Table(
    "dead_letters", "id_linea bigint, recibido timestamp, defecto string, linea string"
)
UNIQUE_TRANSACTIONS = Table(
    "unique_transactions",
    """id_tx string, id_linea bigint, recibido timestamp, marca_tiempo timestamp, cod_entidad string,
    monto double, estado string""",
)
# One row per duplicated ID and micro-batch in which it recurs, with the ID's cumulative line count.
DUPLICATE_IDS = Table("repeated_ids", "id_tx string, lineas bigint")
TRAFFIC_WINDOWS = Table(
    "traffic_windows",
    """inicio timestamp, documentos bigint, transacciones bigint, rechazadas bigint, alertas bigint,
    monto double, dia date""",
    key=("dia", "inicio"),
    partition="dia",
)
CLOSED_MINUTES = Table("closed_minutes", "minuto timestamp, transacciones bigint")
OPEN_MINUTES = Table("open_minutes", CLOSED_MINUTES.columns)
LATE_LINES = Table(
    "late_lines", "minuto timestamp, id_linea bigint, recibido timestamp, linea string"
)


class FeedFlow(Flow):
    """Base flow that reads the collector's Parquet files (``id_linea``, ``recibido``, ``linea``) from ``source``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        progress: str,
        **source_options: str,
    ):
        super().__init__(spark, target, progress)
        self.inbox = FileStreamSource(
            spark, source, **{"columns": SCHEMAS["tx_lines"], **source_options}
        )


class TransactionFlow(FeedFlow):
    """Parses, enriches and appends every line. Malformed lines are tagged and copied to the dead-letter table.

    ``dictionary`` is called for each micro-batch, so a republished bank lookup applies from the next one and
    existing rows are not reclassified. If ``keep_days`` is set, each micro-batch also drops daily partitions more
    than that many days older than its latest line, and the flow deletes the files it wrote for them.
    """

    name = "transacciones"
    tables = (TRANSACTIONS, DEAD_LETTERS)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        progress: str,
        dictionary: Callable[[], BankLookup],
        keep_days: int | None = None,
        **source_options: str,
    ):
        super().__init__(spark, source, target, progress, **source_options)
        self._dictionary = dictionary
        self._keep_days = keep_days

    def stream(self) -> DataFrame:
        return self.inbox.stream()

    def write(self, release: Release, batch: DataFrame) -> Throughput:
        enriched = enrich(parse_lines(batch), self._dictionary())
        # Keep the raw text only for malformed lines, so they can be dead-lettered without reparsing the batch.
        enriched = enriched.withColumn(
            "linea", when(isnotnull("defecto"), col("linea"))
        )
        metrics = {
            "failures": count("defecto"),
            "today": to_utc_date(F.max("recibido")),
            **arrival_aggregates(),
        }
        write_result = release.append(
            TRANSACTIONS, by_day(TRANSACTIONS, enriched), **metrics
        )
        if write_result.measures["failures"]:
            release.append(
                DEAD_LETTERS,
                DEAD_LETTERS.cast(write_result.read().filter("defecto IS NOT NULL")),
            )
        if self._keep_days is not None and write_result.measures["today"]:
            drop_expired_partitions(
                release, TRANSACTIONS, write_result.measures["today"], self._keep_days
            )
        return Throughput.of(write_result)

    def backlog(self) -> int:
        """Return the number of lines that have arrived but have not been written yet."""
        if (last_batch_id := self.store.latest().notes.get("batch")) is None:
            return self.inbox.read().count()
        return self.inbox.unread_rows(self.checkpoint(), last_batch_id)


class RawTransactionFlow(TransactionFlow):
    """A ``TransactionFlow`` that reads JSON Lines files directly from ``source``, without a collector.

    Each line is assigned a sequential ID and uses its file's arrival time as its received time.
    """

    def __init__(self, *args, **options):
        super().__init__(*args, columns="linea string", format="text", **options)

    def write(self, release: Release, batch: DataFrame) -> Throughput:
        lines = batch.withColumn("recibido", col("entregado"))
        return super().write(
            release, with_sequential_id(lines, "id_linea", self.totals().rows_in + 1)
        )


class DeduplicationFlow(FeedFlow):
    """Deduplicates by transaction ID, keeping the first line and dropping duplicates however late they arrive.

    This requires state for every ID, which RocksDB keeps on disk. An aggregation is used instead of
    ``dropDuplicates``, which keeps an arbitrary row within a micro-batch and shuffles all duplicates of an ID
    to a single task.
    """

    name = "transacciones_unicas"
    tables = (UNIQUE_TRANSACTIONS, DUPLICATE_IDS)
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def stream(self) -> DataFrame:
        # In a streaming query, current_timestamp is the micro-batch timestamp and is stable across retries.
        events = filter_valid_events(
            parse_lines(self.inbox.stream(), *RULE_FIELDS)
        ).withColumn("lote", current_timestamp())
        first_event = F.min(
            struct(
                "lote",
                "recibido",
                "id_linea",
                "marca_tiempo",
                "cod_entidad",
                "monto",
                "estado",
            )
        )
        return (
            events.groupBy("id_tx")
            .agg(
                first_event.alias("first"),
                F.max("lote").alias("latest"),
                count("*").alias("lineas"),
            )
            .select("id_tx", "first.*", "latest", "lineas")
        )

    def write(self, release: Release, batch: DataFrame) -> Throughput:
        with _persisted(batch):
            write_result = release.append(
                UNIQUE_TRANSACTIONS,
                UNIQUE_TRANSACTIONS.cast(batch.filter("lote = latest")),
            )
            release.append(
                DUPLICATE_IDS, DUPLICATE_IDS.cast(batch.filter("lineas > 1"))
            )
        return Throughput(rows_out=write_result.rows)

    def repeats_dropped(self) -> int:
        """Return the number of duplicates dropped since the last reset, across all processes."""
        duplicate_counts = (
            self.read(DUPLICATE_IDS)
            .groupBy("id_tx")
            .agg((F.max("lineas") - 1).alias("repeats"))
        )
        return duplicate_counts.agg(F.sum("repeats")).first()[0] or 0


class TrafficFlow(FeedFlow):
    """Aggregates traffic in 10-second event-time windows. There is no watermark, so late data is always counted.

    The state holds one row per window (8,640 per day), regardless of input volume.
    """

    name = "trafico"
    tables = (TRAFFIC_WINDOWS,)
    output_mode = "update"

    def stream(self) -> DataFrame:
        parsed = parse_lines(self.inbox.stream(), "ts", "monto", "estado")
        windows = parsed.groupBy(window("marca_tiempo", "10 seconds")).agg(
            *traffic_measures()
        )
        return windows.withColumns(
            {"inicio": col("window.start"), "dia": to_utc_date("window.start")}
        )

    def write(self, release: Release, batch: DataFrame) -> Throughput:
        # The table is partitioned by day, so a late line rewrites one partition instead of the full history.
        return Throughput(
            rows_out=release.upsert(
                TRAFFIC_WINDOWS, TRAFFIC_WINDOWS.cast(batch).repartition("dia")
            ).rows
        )


class ClosingMinutesFlow(FeedFlow):
    """Emits each one-minute window's transaction count once, on close, and routes late lines to a separate table.

    A window closes ``lateness_seconds`` after it ends, based on the collector's clock, so a future-dated line
    cannot close it early. A line is late if it was received, or its file arrives, after its window closed.
    A Spark watermark would drop lines in the latter case, so open windows are tracked in a table instead.
    """

    name = "minutos"
    tables = (CLOSED_MINUTES, OPEN_MINUTES, LATE_LINES)

    def __init__(self, *args, lateness_seconds: int = 120, **options):
        super().__init__(*args, **options)
        self.lateness_seconds = lateness_seconds

    def stream(self) -> DataFrame:
        return self.inbox.stream()

    def write(self, release: Release, batch: DataFrame) -> Throughput:
        close_time = unix_seconds("minuto") + 60 + self.lateness_seconds
        collector_time = greatest(
            unix_seconds("recibido"), lit(release.notes.get("clock"))
        )
        lines = parse_lines(batch, "ts").withColumn(
            "minuto", timestamp_seconds(time_bucket("marca_tiempo", 60) * 60)
        )
        is_late = close_time <= collector_time
        lines = lines.withColumn("linea", when(is_late, col("linea"))).select(
            *LATE_LINES.types, "defecto"
        )
        with _persisted(lines):
            valid_lines = lines.filter("defecto IS NULL")
            late_result = release.append(
                LATE_LINES, LATE_LINES.cast(valid_lines.filter(is_late))
            )
            if (
                max_collector_time := lines.agg(F.max(collector_time)).first()[0]
            ) is None:
                return Throughput()
            counts = union_by_name(
                valid_lines.filter(~is_late).selectExpr(
                    "minuto", "1L AS transacciones"
                ),
                self.read(OPEN_MINUTES),
            )
            counts = counts.groupBy("minuto").agg(
                F.sum("transacciones").alias("transacciones")
            )
            closed_result = release.append(
                CLOSED_MINUTES, counts.filter(close_time <= max_collector_time)
            )
            release.replace(
                OPEN_MINUTES, counts.filter(close_time > max_collector_time)
            )
        release.notes["clock"] = max_collector_time
        return Throughput(rows_out=closed_result.rows, failures=late_result.rows)

    def minutes(self) -> DataFrame:
        """Return the published, open and late transaction counts for each minute."""
        snapshot = self.store.latest()
        count_dfs = [
            snapshot.read(CLOSED_MINUTES).selectExpr(
                "minuto", "transacciones AS publicadas"
            ),
            snapshot.read(OPEN_MINUTES).selectExpr(
                "minuto", "transacciones AS abiertas"
            ),
            snapshot.read(LATE_LINES).selectExpr("minuto", "1L AS tardias"),
        ]
        count_cols = ("publicadas", "abiertas", "tardias")
        return (
            union_by_name(*count_dfs)
            .fillna(0, count_cols)
            .groupBy("minuto")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )


@contextmanager
def _persisted(batch: DataFrame) -> Iterator[None]:
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
