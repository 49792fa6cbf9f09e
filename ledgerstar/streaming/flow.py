"""Base class that manages the lifecycle of streaming flows: start, stop, resume and reset."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Mapping
from dataclasses import asdict, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerstar.operators.checks import CheckFailed
from ledgerstar.runtime.files import Folder
from ledgerstar.session import session_settings
from ledgerstar.sinks.store import Release, Store, Table
from ledgerstar.sinks.throughput import Throughput

log = logging.getLogger(__name__)


class Flow(ABC):
    """A streaming query that writes to the store at ``target`` and keeps its checkpoint under ``progress``.

    A micro-batch's rows, its batch id and the running totals are committed atomically. A batch that Spark
    replays after a restart is detected by its id, which gives exactly-once semantics.

    Tables are compacted into large files every ``compact_every`` writes. Superseded files are retained
    for ``grace_seconds``, or until the process exits, because running queries may still be reading them.
    """

    name: ClassVar[str]
    tables: ClassVar[tuple[Table, ...]]
    output_mode: ClassVar[str] = "append"
    interval_seconds: ClassVar[float] = 0
    settings: ClassVar[Mapping[str, str]] = {}
    compact_every = 200
    grace_seconds = 3600

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self.spark = spark
        self.store = Store(spark, target)
        self.progress = Folder(spark, progress)
        self.query: StreamingQuery | None = None
        self._checkpoint: str | None = None
        self._in_grace: deque[tuple[float, str]] = deque()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def write(self, release: Release, batch_df: DataFrame) -> Throughput | None:
        """Write one micro-batch and return its throughput metrics, or None if there was nothing to process."""

    def start(
        self, interval_seconds: float | None = None, state_partitions: int | None = None
    ) -> Self:
        """Start the query, resuming from the checkpoint if there is one.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        interval = (
            self.interval_seconds if interval_seconds is None else interval_seconds
        )
        self._launch(
            state_partitions, processingTime=f"{int(interval * 1000)} milliseconds"
        )
        if not self.active:
            raise CheckFailed(
                f"the flow {self.name} did not start"
            ) from self.query.exception()
        return self

    def run_to_end(self, state_partitions: int | None = None) -> Self:
        """Process all currently available data, then stop. Raises the query's exception if it fails."""
        self._launch(state_partitions, availableNow=True)
        with self:
            self.query.awaitTermination()
        return self

    @property
    def active(self) -> bool:
        """Whether the flow is running in this process."""
        return self.query is not None and self.query.isActive

    def catch_up(self) -> None:
        """Block until all available data is committed. Raises the query's exception if it has failed."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the query if it was started. An interrupted batch is replayed on the next start."""
        if self.query is not None:
            self.query.stop()
            for _, name in self._in_grace:
                self.store.folder.discard_at_exit(name)
            log.info("%s stopped at %s", self.name, self.totals())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def read(self, table: Table | None = None) -> DataFrame:
        """Read one of the flow's tables, by default the main one."""
        return self.store.read(table or self.tables[0])

    def totals(self) -> Throughput:
        """Return cumulative throughput metrics since the last reset, across restarts."""
        return Throughput(**self.store.latest().notes.get("totals", {}))

    def checkpoint(self) -> str:
        """Return the checkpoint location for the target's current data, allocating one for a new target."""
        metadata = self.store.latest().notes
        if "checkpoint" not in metadata:
            with self.store.publish() as release:
                for table in self.tables:
                    release.declare(table)
                metadata = release.notes = self._fresh_notes()
        elif metadata["flow"] != self.name:
            raise CheckFailed(
                f"{self.store.folder.root} is the target of the flow {metadata['flow']}"
            )
        elif "batch" in metadata and not self.progress.exists(metadata["checkpoint"]):
            raise CheckFailed(
                f"the progress of {self.name} is missing from {self.progress.root}; reset the flow"
            )
        return self.progress.path(metadata["checkpoint"])

    def reset(self) -> list[str]:
        """Stop, then atomically purge tables, offsets and high-water marks, leaving the tables declared but empty.

        Returns the orphaned directories that remain on disk because another run wrote them.
        """
        self.stop()
        old_checkpoint = self.checkpoint().rpartition("/")[2]
        with self.store.publish() as release:
            for table in self.tables:
                release.clear(table)
            release.notes = self._fresh_notes()

        orphaned_paths = self.store.free(self.store.leftovers())
        if self.progress.exists(old_checkpoint) and not self.progress.discard(
            old_checkpoint
        ):
            orphaned_paths.append(self.progress.path(old_checkpoint))

        snapshot = self.store.latest()
        if snapshot.notes != release.notes or any(
            snapshot.paths(table) for table in self.tables
        ):
            raise CheckFailed(f"the purge of {self.name} did not take effect")
        return orphaned_paths

    def _launch(self, state_partitions: int | None, **trigger_options: object) -> None:
        self._checkpoint = self.checkpoint()
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger_options)
            .foreachBatch(self._publish_batch)
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with session_settings(self.spark, {**self.settings, **partition_settings}):
            self.query = writer.start()

    def _fresh_notes(self) -> dict:
        return {"flow": self.name, "checkpoint": self.progress.reserve(f"{self.name}-")}

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = time.monotonic()
        with self.store.publish() as release:
            if self.progress.path(release.notes["checkpoint"]) != self._checkpoint:
                raise CheckFailed(
                    f"{self.name} was reset by another process; start it again"
                )
            if batch_id <= release.notes.get("batch", -1):
                # Already committed. The batch must still be executed so that Spark updates its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            batch_metrics = self.write(release, batch_df)
            if batch_metrics is None:
                return
            for table in self.tables:
                release.compact(table, self.compact_every)
            totals = Throughput(**release.notes.get("totals", {})) + replace(
                batch_metrics, seconds=time.monotonic() - started_at
            )
            release.notes.update(batch=batch_id, totals=asdict(totals))

        self._in_grace.extend((time.monotonic(), name) for name in release.retired())
        while (
            self._in_grace
            and time.monotonic() - self._in_grace[0][0] >= self.grace_seconds
        ):
            self.store.folder.discard(self._in_grace.popleft()[1])
