"""Streaming flows over the audit log."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ledgerstar.feed.runs import POLL_SECONDS, summarise_daily_runs, with_run_metrics
from ledgerstar.functions.dates import local_to_utc
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.sinks.store import Release, Table
from ledgerstar.sinks.throughput import Throughput, arrival_aggregates
from ledgerstar.sources.database import PAGE_ROWS
from ledgerstar.sources.tables import SCHEMAS
from ledgerstar.streaming.flow import Flow
from ledgerstar.streaming.inbox import FileStreamSource

RATED_RUNS = Table(
    "rated_runs",
    """id_ejecucion bigint, marca_tiempo timestamp, proceso string, fuente string, objeto_destino string,
    filas_leidas bigint, filas_escritas bigint, filas_rechazadas bigint, estado string, mensaje string,
    duracion_seg double, salud string, entregado timestamp""",
    key=("id_ejecucion",),
)
HEALTH_DASHBOARD = Table(
    "health_board",
    """dia date, proceso string, ejecuciones bigint, errores bigint, con_rechazos bigint, filas_leidas bigint,
    filas_escritas bigint, filas_rechazadas bigint, duracion_media_seg double, duracion_max_seg double""",
    key=("dia", "proceso"),
)


class AuditPollFlow(Flow):
    """Polls the audit log for ids above a stored high-water mark and upserts each run with its health status.

    ``source`` returns the current log from a database, a store or files; the id range filter is pushed down
    to it. The stream only provides triggers. A poll reads at most ``page_rows`` rows and a range of
    ``ids_per_poll`` ids, and each trigger keeps polling until it reaches the latest id. Whenever there are new
    rows, ``overlap`` ids below the high-water mark are reread to pick up runs committed after a higher id.
    """

    name = "bitacora"
    tables = (RATED_RUNS,)
    interval_seconds = POLL_SECONDS
    page_rows = PAGE_ROWS

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[], DataFrame],
        target: str,
        progress: str,
        ids_per_poll: int | None = None,
        overlap: int = 0,
    ):
        super().__init__(spark, target, progress)
        self._source = source
        self._ids_per_poll = ids_per_poll
        self._overlap = overlap
        self._polling = threading.Lock()
        self._complete_as_of = float("-inf")
        self._drained = self._stopping = False

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def mark(self) -> int | None:
        """Return the high-water mark: the highest id read so far."""
        return self.store.latest().notes.get("mark")

    def backlog(self) -> int:
        """Count the source rows above the high-water mark."""
        return _filter_above_high_water_mark(self._source(), self.mark()).count()

    def write(self, release: Release, batch_df: DataFrame) -> Throughput | None:
        audit_df = self._source()
        high_water_mark = release.notes.get("mark")
        page_df = (
            _filter_above_high_water_mark(audit_df, high_water_mark)
            .select("id_ejecucion")
            .dropna()
            .orderBy("id_ejecucion")
            .limit(self.page_rows)
        )
        min_id, max_id, row_count = page_df.agg(
            F.min("id_ejecucion"), F.max("id_ejecucion"), count("*")
        ).first()
        upper_bound = (
            max_id
            if min_id is None or not self._ids_per_poll
            else min(max_id, min_id + self._ids_per_poll - 1)
        )
        self._drained = upper_bound == max_id and row_count < self.page_rows
        if min_id is None:
            return None

        runs_df = _filter_above_high_water_mark(
            audit_df,
            None if high_water_mark is None else high_water_mark - self._overlap,
        ).filter(col("id_ejecucion") <= upper_bound)
        if "entregado" not in runs_df.columns:
            runs_df = runs_df.withColumn(
                "entregado", local_to_utc(coalesce("fin", "inicio"))
            )
        write_result = release.upsert(
            RATED_RUNS,
            RATED_RUNS.cast(with_run_metrics(runs_df)),
            **arrival_aggregates(),
        )
        release.notes["mark"] = upper_bound
        return Throughput.of(write_result)

    def run_to_end(self, state_partitions: int | None = None) -> Self:
        # The rate source is unbounded, so poll continuously until a poll reaches the latest id.
        with self.start(interval_seconds=0):
            self.catch_up()
        return self

    def catch_up(self) -> None:
        requested_at = time.monotonic()
        while self._complete_as_of < requested_at:
            if self.query.awaitTermination(0.01):
                raise CheckFailed(
                    f"the flow {self.name} stopped before it had caught up"
                )

    def stop(self) -> None:
        # Let an in-flight poll finish; triggers that fire meanwhile cannot acquire the lock and do nothing.
        self._stopping = True
        with self._polling:
            super().stop()
            self._stopping = False

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._polling.acquire(blocking=False):
            try:
                self._drained = False
                while not (self._drained or self._stopping):
                    started_at = time.monotonic()
                    # The high-water mark prevents repeated polls, so they are numbered independently of Spark's batch ids.
                    super()._publish_batch(
                        batch_df, self.store.latest().notes.get("batch", -1) + 1
                    )
                    if self._drained:
                        self._complete_as_of = started_at
            finally:
                self._polling.release()


def _filter_above_high_water_mark(
    audit_df: DataFrame, high_water_mark: int | None
) -> DataFrame:
    return (
        audit_df
        if high_water_mark is None
        else audit_df.filter(col("id_ejecucion") > high_water_mark)
    )


class HealthDashboardFlow(Flow):
    """Updates the dashboard of daily run metrics per process as audit log files arrive in ``source``."""

    name = "salud"
    tables = (HEALTH_DASHBOARD,)
    output_mode = "update"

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
            spark, source, SCHEMAS["audit_log"], **source_options
        )

    def stream(self) -> DataFrame:
        return summarise_daily_runs(self.inbox.stream())

    def write(self, release: Release, batch_df: DataFrame) -> Throughput:
        return Throughput(rows_out=release.upsert(HEALTH_DASHBOARD, batch_df).rows)
