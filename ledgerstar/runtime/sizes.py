"""Estimate whether a table fits in memory for a broadcast or shuffled hash join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

# Skip the size measurement job when a table's files are this many times smaller than the broadcast threshold.
_MAX_COMPRESSION_RATIO = 32
# Maximum on-disk bytes per task for a hash table. The in-memory size is several times larger.
_MAX_HASH_TABLE_BYTES = 16 * 2**20


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size statistic: the file size for a scan, or a conservative overestimate for a derived plan."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_in_memory_bytes(table: DataFrame) -> int:
    """Scan ``table`` to compute its in-memory size: eight bytes per value and per row, plus string and binary data."""
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        table.agg(F.sum(sum(byte_lengths, lit(8 * len(table.columns) + 8)))).first()[0]
        or 0
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether ``table`` is safe to broadcast based on Spark's size statistic alone."""
    return estimated_bytes(table) * _MAX_COMPRESSION_RATIO <= _broadcast_threshold(
        table
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold`` once it is decompressed."""
    threshold = _broadcast_threshold(table)
    return is_broadcastable(table) or (
        estimated_bytes(table) <= threshold
        and measure_in_memory_bytes(table) <= threshold
    )


def fits_hash_join(table: DataFrame) -> bool:
    """Return whether an average shuffle partition of ``table`` fits in a task's in-memory hash table."""
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimated_bytes(table) <= _MAX_HASH_TABLE_BYTES * num_partitions
