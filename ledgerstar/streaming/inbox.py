"""File-based streaming source backed by a landing directory."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)

from ledgerstar.runtime.files import Folder

_COLUMNS_WITH_ARRIVAL_TIME = ("*", "_metadata.file_modification_time AS entregado")
# By default, Spark skips files over a week older than the newest one and reads the whole backlog in one micro-batch.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}
# Schema of the per-file entries in the checkpoint's source log.
_SOURCE_LOG_SCHEMA = "path string, batchId bigint"


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize a file URI, since Spark writes either one or three slashes after the scheme."""
    return regexp_replace(uri_col, ":/+", ":/").alias("file")


class FileStreamSource:
    """File source that reads with the ``columns`` schema and adds ``entregado``, the file's arrival time.

    Spark does not tail files, so producers must roll their output: write to a name prefixed with ``_``
    and rename it once complete. ``path`` may also point to an archived table, which is read in place.
    Files are read regardless of age. ``options`` are passed to Spark's file source; unless they override
    the limit, a backlog is processed in micro-batches of 64 GiB.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._format = format
        self._source = {
            "path": self.folder.root,
            "format": format,
            "schema": columns,
            "recursiveFileLookup": True,
        }
        self._options = (
            _UNLIMITED_FILE_AGE_OPTIONS
            | ({} if "maxFilesPerTrigger" in options else _BATCH_LIMIT_OPTIONS)
            | options
        )
        if not self.folder.exists():
            self.folder.make()

    def stream(self) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return self.spark.readStream.load(**self._source, **self._options).selectExpr(
            *_COLUMNS_WITH_ARRIVAL_TIME
        )

    def read(self) -> DataFrame:
        """Read all files received so far as a batch DataFrame."""
        return self.spark.read.load(**self._source).selectExpr(
            *_COLUMNS_WITH_ARRIVAL_TIME
        )

    def unread_rows(self, checkpoint_path: str, last_batch_id: int) -> int:
        """Count the rows in files still unprocessed as of ``last_batch_id``, without opening older files."""
        source_log = self.spark.read.load(
            f"{checkpoint_path}/sources/0",
            "json",
            _SOURCE_LOG_SCHEMA,
            ignoreMissingFiles=True,
        )
        processed_files = source_log.filter(col("batchId") <= last_batch_id).select(
            _normalize_file_uri("path")
        )
        all_files = self.spark.read.load(
            self.folder.root, "binaryFile", recursiveFileLookup=True
        )
        pending_files = all_files.select(
            _normalize_file_uri("_metadata.file_path"), "modificationTime"
        ).join(processed_files, "file", "anti")
        if (
            min_mtime_micros := pending_files.agg(
                unix_micros(F.min("modificationTime"))
            ).first()[0]
        ) is None:
            return 0
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_mtime_micros)
        )
        row_counts = (
            self.spark.read.load(**self._source)
            .filter(is_recent)
            .groupBy(_normalize_file_uri("_metadata.file_path"))
            .count()
        )
        return (
            row_counts.join(pending_files, "file", "semi")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )

    def draft(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory hidden from readers and return the directory name."""
        staging_dir = self.folder.reserve("_draft-")
        df.write.save(self.folder.path(staging_dir), self._format)
        return staging_dir

    def admit(self, staging_dir: str) -> None:
        """Rename ``staging_dir`` so that all of its rows become visible to readers at once."""
        if not self.folder.rename(staging_dir, f"delivery-{time.time_ns()}"):
            raise OSError(f"cannot deliver to {self.folder.root}")

    def deliver(self, df: DataFrame) -> None:
        """Stage ``df`` and publish it to the landing directory."""
        self.admit(self.draft(df))
