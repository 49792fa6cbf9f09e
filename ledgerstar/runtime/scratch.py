"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, pmod

from ledgerstar.runtime.files import Folder
from ledgerstar.session import is_local_mode

_run_folders: dict[str, Folder] = {}
_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerstar-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory on shared storage, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    with _lock:
        if shared_dir not in _run_folders:
            parent = Folder(spark, shared_dir)
            name = parent.reserve("ledgerstar-")
            parent.make(name)
            parent.discard_at_exit(name)
            _run_folders[shared_dir] = Folder(spark, parent.path(name))
    run_folder = _run_folders[shared_dir]
    return run_folder.path(run_folder.reserve(f"{label}-"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    Unlike an RDD checkpoint, the table supports column pruning and has size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, join_key: str, buckets: int, label: str
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table so that joins on ``join_key`` can avoid shuffling it.

    Bucketing requires a Spark catalog entry. The entry is dropped once the scan is resolved; the files remain.
    """
    spark = rows.sparkSession
    table_name = f"ledgerstar_scratch_{uuid4().hex}"
    rows.write.bucketBy(buckets, join_key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def bucket_count_for_scan(scan_df: DataFrame) -> int:
    """Return the partition count of ``scan_df``, clamped between one and Spark's maximum bucket count."""
    max_buckets = int(
        scan_df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(scan_df.rdd.getNumPartitions(), 1), max_buckets)


def bucket_key(spark: SparkSession, bucket_index: Column, buckets: int) -> Column:
    """Map each ``bucket_index`` to a key that hashes to its own bucket. Hashing the raw indices would cause skew."""
    min_key_per_bucket = (
        spark.range(16 * buckets)
        .groupBy(pmod(F.hash("id"), lit(buckets)))
        .agg(F.min("id"))
    )
    keys = sorted(key for _, key in min_key_per_bucket.collect())
    return get(
        expr(f"array({', '.join(map(str, keys))})"),
        (bucket_index % len(keys)).cast("int"),
    )


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``rows`` with ``aggregates`` observed, and a callable that returns their values after the next action.

    Call this immediately before a write: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_columns), lambda: observation.get
