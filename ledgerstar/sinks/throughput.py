"""Row count, duration and latency metrics for a pipeline."""

from __future__ import annotations

import time
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, unix_millis

from ledgerstar.sinks.store import WriteResult


def arrival_aggregates() -> dict[str, Column]:
    """Return the aggregates over the arrival timestamp ``entregado`` that ``Throughput.of`` requires."""
    arrival_ms = unix_millis("entregado")
    return {
        "timed": count(arrival_ms),
        "mean_arrival": avg(arrival_ms),
        "first_arrival": F.min(arrival_ms),
    }


@dataclass(frozen=True)
class Throughput:
    """Metrics accumulated across batches. ``timed_rows`` counts the rows with a known latency."""

    rows_in: int = 0
    rows_out: int = 0
    failures: int = 0
    seconds: float = 0.0
    timed_rows: int = 0
    latency_sum_ms: float = 0.0
    latency_max_ms: float = 0.0

    @classmethod
    def of(cls, result: WriteResult) -> Throughput:
        """Build metrics from a just-completed write that stored every input row.

        The write's measures must include ``arrival_aggregates`` and may include ``failures``.
        """
        measures = result.measures
        now_ms = time.time() * 1000
        counts = cls(result.rows, result.rows, measures.get("failures", 0))
        if not measures["timed"]:
            return counts
        return replace(
            counts,
            timed_rows=measures["timed"],
            latency_sum_ms=(now_ms - measures["mean_arrival"]) * measures["timed"],
            latency_max_ms=now_ms - measures["first_arrival"],
        )

    def __str__(self) -> str:
        return f"{self.rows_in} rows in, {self.rows_out} out, {self.failures} failures"

    def __add__(self, other: Throughput) -> Throughput:
        total = Throughput(
            *(left + right for left, right in zip(astuple(self), astuple(other)))
        )
        return replace(
            total, latency_max_ms=max(self.latency_max_ms, other.latency_max_ms)
        )
