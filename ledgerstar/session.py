"""Spark session configuration and tuning defaults."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# These defaults do not affect results. Values passed to spark-submit take precedence.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}

# These must be set before the session starts. A load runs hundreds of generated classes and a stream reuses
# the same ones in every micro-batch; the first three settings let them be compiled once and stay cached.
LAUNCH_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# By default, Spark sorts each task's rows before a bucketed or partitioned write, which can spill to disk.
# With concurrent writers, a task writes to several open files and only sorts the rows left once it hits this limit.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Compute count, min and max over whole Parquet files from footer statistics, without scanning rows.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults and ``settings``."""
    builder = SparkSession.builder.appName("ledgerstar").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and tuning as ``spark`` but its own temporary views."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", *SQL_DEFAULTS):
        session.conf.set(key, spark.conf.get(key))
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a session with ``settings``, cloning its session if needed so other jobs' plans are unaffected."""
    spark = df.sparkSession
    view_name = f"ledgerstar_rows_{uuid4().hex}"
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return df
    session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. Streaming queries started inside the block retain them."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
