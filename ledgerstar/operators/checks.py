"""Data quality checks that enforce database-style constraints before anything is published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, to_json

from ledgerstar.operators.frames import union_by_name


class CheckFailed(RuntimeError):
    """Raised when the data violates a constraint that the job depends on."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``CheckFailed`` with the row count and an example if ``violations`` is not empty."""
    count, example = violations.agg(F.count("*"), F.min(to_json(struct("*")))).first()
    if count:
        raise CheckFailed(f"{message}: {count}, such as {example}")


def require_removed(stale_paths: Sequence[str]) -> None:
    """Raise ``CheckFailed`` listing any directories that should have been deleted but are still on disk."""
    if stale_paths:
        message = f"{len(stale_paths)} folders are no longer read, but another run wrote them and they stay on disk:"
        raise CheckFailed("\n".join([message, *stale_paths]))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their row count as ``filas``."""
    return df.groupBy(*key).agg(F.count("*").alias("filas")).filter("filas > 1")


def require_unique(df: DataFrame, *keys: Sequence[str]) -> None:
    """Raise ``CheckFailed`` if any of ``keys`` has duplicate values."""
    require_no_violations(
        union_by_name(*(find_duplicate_keys(df, key) for key in keys)), "repeated keys"
    )


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys (column ``clave``, value ``valor``) missing from that column's table in ``parents``.

    All columns are checked in one scan, and only their distinct values are shuffled. ``filas`` is the row count.
    """
    foreign_keys = df.selectExpr(
        f"posexplode(array({', '.join(parents)})) AS (place, valor)"
    )
    key_counts = foreign_keys.groupBy("place", "valor").agg(F.count("*").alias("filas"))
    parent_keys = (
        parents[key].selectExpr(f"{index} AS place", f"{key} AS valor")
        for index, key in enumerate(parents)
    )
    orphan_keys = key_counts.join(
        union_by_name(*parent_keys), ["place", "valor"], "anti"
    )
    return orphan_keys.select(
        get(lit(list(parents)), "place").alias("clave"), "valor", "filas"
    )


def multiset_diff(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the rows whose counts differ between two DataFrames, with both counts. The comparison is null-safe."""
    tagged_df = union_by_name(
        left.selectExpr("*", f"1 AS {left_count_col}", f"0 AS {right_count_col}"),
        right.selectExpr("*", f"0 AS {left_count_col}", f"1 AS {right_count_col}"),
    )
    counts = tagged_df.groupBy(*left.columns).agg(
        *(F.sum(name).alias(name) for name in (left_count_col, right_count_col))
    )
    return counts.filter(col(left_count_col) != col(right_count_col))
