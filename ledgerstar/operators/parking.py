"""Bucketed lookups against tables too large to broadcast, without shuffling the input rows.

The rows are materialized once, bucketed by the task that read them. Each bucket is then joined to the lookup
entries for its own keys. Only distinct keys are shuffled, and a hot key stays spread across its original tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from ledgerstar.operators.lookup import hash_join, lookup
from ledgerstar.runtime.scratch import (
    bucket_key,
    materialize_bucketed,
    bucket_count_for_scan,
)
from ledgerstar.runtime.sizes import fits_broadcast
from ledgerstar.session import UNSORTED_WRITES, with_settings

TASK_COLUMN = "_parked_by"

_SETTINGS = {
    # Otherwise Spark shuffles tables that are bucketed by only one of their join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Limit the bucket size so that the matching lookup entries fit in a task's memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Each task writes to a single bucket, so no sort is needed.
    **UNSORTED_WRITES,
}


@dataclass(frozen=True)
class BucketedRows:
    """Materialized ``rows``, bucketed by the added ``TASK_COLUMN``."""

    rows: DataFrame
    buckets: int

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        where: Column | None = None,
    ) -> DataFrame:
        """Left join the bucketed rows to ``table``. ``rows`` may have extra columns; join keys must be in ``self.rows``."""
        if fits_broadcast(table):
            return lookup(rows, table, on, where=where)
        matched_entries = lookup(
            self.rows.select(TASK_COLUMN, *on).distinct(), table, on, "inner"
        )
        bucketed_entries = materialize_bucketed(
            matched_entries.repartition(self.buckets, TASK_COLUMN),
            TASK_COLUMN,
            self.buckets,
            "shares",
        )
        return hash_join(rows, bucketed_entries, [TASK_COLUMN, *on], where)


def park(rows: DataFrame) -> BucketedRows:
    """Materialize ``rows`` bucketed by input partition, so that lookups do not shuffle them.

    DataFrames derived from the result use a cloned session, so the query plans of other jobs are unaffected.
    """
    tagged_df = with_settings(
        rows.withColumn(TASK_COLUMN, spark_partition_id()), _SETTINGS
    )
    num_buckets = bucket_count_for_scan(tagged_df)
    tagged_df = tagged_df.withColumn(
        TASK_COLUMN, bucket_key(tagged_df.sparkSession, col(TASK_COLUMN), num_buckets)
    )
    return BucketedRows(
        materialize_bucketed(tagged_df, TASK_COLUMN, num_buckets, "parked"), num_buckets
    )
