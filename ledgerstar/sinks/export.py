"""Exports for downstream tools. Each export is a directory at a stable path containing only the current files."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from ledgerstar.runtime.files import Folder
from ledgerstar.sinks.store import Table

log = logging.getLogger(__name__)

_REPLACED_DIR = "_replaced"


def replace_export(target: Folder, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``<target>/<table name>`` with ``df`` and return a DataFrame over the exported files.

    The directory is swapped only after the write completes. The previous export is deleted if this run wrote
    it; otherwise it is retained outside the export path (see ``list_replaced_exports``).
    """
    table.require(dict(df.dtypes))
    staging_dir = target.reserve("_draft-")
    backup_dir = f"{_REPLACED_DIR}/{table.name}-{uuid.uuid4().hex[:16]}"
    df.write.options(**table.options).save(target.path(staging_dir), table.format)
    if target.exists(table.name):
        target.make(_REPLACED_DIR)
        target.rename(table.name, backup_dir)
    if not target.rename(staging_dir, table.name):
        raise OSError(f"cannot replace {target.path(table.name)}")
    if target.exists(backup_dir) and not target.discard(backup_dir):
        log.warning(
            "the export of an earlier run is kept at %s", target.path(backup_dir)
        )
    return df.sparkSession.read.load(
        target.path(table.name), table.format, table.columns, **table.options
    )


def list_replaced_exports(target: Folder) -> list[str]:
    """List the replaced exports from previous runs that still use storage."""
    return [
        target.path(f"{_REPLACED_DIR}/{name}") for name in target.names(_REPLACED_DIR)
    ]
