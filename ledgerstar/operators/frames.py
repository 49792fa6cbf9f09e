"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerstar.runtime.scratch import materialize, observe_metrics


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    rows_json = lit(json.dumps(list(rows), default=str))
    records = from_json(rows_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(records))


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop predicate pushdown from duplicating an expensive expression.

    Spark pushes down a filter on a new column by inlining the column's expression, even below an
    aggregate. It cannot do this with the output of a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def distinct_values(df: DataFrame, *column_sets: Sequence[str]) -> list[DataFrame]:
    """Return ``df.select(columns).distinct()`` for each of ``column_sets``, materialized in a single pass."""
    all_columns = list(
        dict.fromkeys(column for columns in column_sets for column in columns)
    )
    grouped = df.groupingSets(
        [list(columns) for columns in column_sets], *all_columns
    ).agg(F.grouping_id().alias("_set"))
    distinct_df = materialize(grouped, "distinct-values")

    def grouping_id(columns: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, column in enumerate(reversed(all_columns))
            if column not in columns
        )

    return [
        distinct_df.filter(col("_set") == grouping_id(columns)).select(*columns)
        for columns in column_sets
    ]


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the last row by ``order_by``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per input task.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return deduplicated.selectExpr(
        *(column if column in key_cols else f"_last.{column}" for column in df.columns)
    )


def with_sequential_id(scan_df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Assign consecutive IDs from ``start`` to the rows of a file scan, in read order and without shuffling them."""
    with_ids = scan_df.withColumns(
        {"_task": spark_partition_id(), id_col: monotonically_increasing_id()}
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_task"))
    offsets = (
        with_ids.groupBy("_task")
        .agg(count("*").alias("_rows"), F.max(id_col).alias("_last"))
        .select(
            "_task", (cumulative_count - col("_last") + (start - 1)).alias("_shift")
        )
    )
    # The offsets are safe to broadcast: there is only one row per scan partition.
    renumbered = with_ids.join(broadcast(offsets), "_task").withColumn(
        id_col, col(id_col) + col("_shift")
    )
    return renumbered.drop("_task", "_shift")


def fill_gaps(series: DataFrame, index_col: str) -> DataFrame:
    """Add a row for each missing integer between the min and max of ``index_col``, with other columns null."""
    series, get_metrics = observe_metrics(
        series, low=F.min(index_col), high=F.max(index_col)
    )
    series = materialize(series, "series")
    bounds = get_metrics()
    if bounds["low"] is None:
        return series
    full_index = series.sparkSession.range(bounds["low"], bounds["high"] + 1).toDF(
        index_col
    )
    return full_index.join(series, index_col, "left")
