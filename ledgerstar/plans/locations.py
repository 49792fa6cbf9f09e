"""Input and output locations for plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerstar.runtime.files import Folder
from ledgerstar.runtime.scratch import new_scratch_path
from ledgerstar.sinks.store import Store
from ledgerstar.sources.archive import restore_workbooks
from ledgerstar.sources.tables import read_table


def delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived workbooks to their original directory layout and return the root path."""
    return restore_workbooks(read_table(spark, data_dir, "workbooks"))


def target_path(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if set, otherwise a new scratch path that is deleted when the application exits."""
    return target or new_scratch_path(spark, "target")


def target_folder(spark: SparkSession, target: str | None) -> Folder:
    """Return a ``Folder`` at ``target_path``."""
    return Folder(spark, target_path(spark, target))


def target_store(spark: SparkSession, target: str | None) -> Store:
    """Return a ``Store`` at ``target_path``."""
    return Store(spark, target_path(spark, target))
