"""Lookup joins that handle skewed join keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerstar.runtime.scratch import materialize
from ledgerstar.runtime.sizes import fits_broadcast, fits_hash_join, is_broadcastable


def materialize_lookup(table: DataFrame, label: str) -> DataFrame:
    """Materialize a derived lookup table so that its size is known when the join is planned.

    Spark estimates an aggregate's size from its input, which greatly overestimates a few distinct values of a
    huge table. The write is skipped if the estimate is already small enough to broadcast.
    """
    return table if is_broadcastable(table) else materialize(table, label)


def splittable_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join with null-safe equality, so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    AQE can do so only if both sides come directly from a shuffle. A plain join to an aggregate on the same
    key reuses the aggregate's shuffle and is never split; a null-safe join hashes its keys differently.
    """
    return _join_on_keys(rows, table, on, how, "<=>", where)


def hash_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Left join on equal keys using a shuffle hash join to avoid sorting, with ``table`` as the build side."""
    return _join_on_keys(rows, table.hint("shuffle_hash"), on, "left", "=", where)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on equal keys and, if given, ``where``. ``how`` is left, inner, semi or anti.

    The table is broadcast if it is small enough. Otherwise ``splittable_join`` is used, which replicates
    only the table partitions that match a hot key.
    """
    if fits_broadcast(table):
        return _join_on_keys(
            rows, broadcast(table), on, how, "<=>" if null_safe else "=", where
        )
    # A hash join avoids sorting the rows. Without a hint, Spark would broadcast based on the compressed size.
    strategy = "shuffle_hash" if fits_hash_join(table) else "merge"
    return splittable_join(
        rows,
        (table if null_safe else table.dropna(subset=on)).hint(strategy),
        on,
        how,
        where,
    )


def _join_on_keys(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str,
    equality_op: str,
    where: Column | None,
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)}
    key_condition = expr(
        " AND ".join(
            f"{key} {equality_op} {right_key}" for key, right_key in right_keys.items()
        )
    )
    joined = rows.join(
        table.withColumnsRenamed(right_keys),
        key_condition if where is None else key_condition & where,
        how,
    )
    return joined.drop(*right_keys.values())
