"""Helpers for querying the latest release of a store's tables in plain Spark SQL."""

from __future__ import annotations

from ledgerstar.operators.frames import literal_rows
from ledgerstar.sinks.store import (
    LAYOUT_DIR,
    NULL_PARTITION,
    RELEASES_DIR,
    Store,
    Table,
)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def write_layout(store: Store, table: Table) -> None:
    """Write a permanent zero-row Parquet file for the table, since SQL cannot infer a schema without any files."""
    folder = store.folder
    layout_dir = f"{table.name}/{LAYOUT_DIR}"
    if folder.exists(layout_dir):
        return
    staging_dir = folder.reserve("_draft-")
    partition_suffix = f"/{table.partition}={NULL_PARTITION}" if table.partition else ""
    columns = [name for name in table.types if name != table.partition]
    literal_rows(store.spark, table.columns, []).select(*columns).write.parquet(
        folder.path(staging_dir + partition_suffix)
    )
    folder.make(table.name)
    if not folder.rename(staging_dir, layout_dir):
        folder.discard(staging_dir)


def current_rows_query(store: Store, table: Table) -> str:
    """Build a SQL query for the table's current rows. Requires a prior call to ``write_layout``.

    The latest release is resolved each time the query runs. Its folder list acts as a partition filter, so
    files from other writes are pruned.
    """
    folders_json_expr = f"get_json_object(max_by(value, _metadata.file_name), '$.tables.{table.name}.folders')"
    manifest_glob = quote_identifier(store.folder.path(f"{RELEASES_DIR}/*.json"))
    active_folders_query = f"SELECT from_json({folders_json_expr}, 'array<string>') FROM text.{manifest_glob}"
    row_folder_expr = "'write=' || write"
    if table.partition:
        row_folder_expr += f" || '/{table.partition}=' || coalesce(string({table.partition}), '{NULL_PARTITION}')"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    table_path = quote_identifier(store.folder.path(table.name))
    return f"SELECT {columns} FROM parquet.{table_path} WHERE array_contains(({active_folders_query}), {row_folder_expr})"
