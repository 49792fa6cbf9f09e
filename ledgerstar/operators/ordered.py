"""Row numbers, running aggregates and ranks for data too large to sort in a single task.

Spark processes each window partition in one task. These operators range-partition the rows into slices
at fixed boundaries, so the only shuffle of the rows is for a window over each slice. Results are then
combined across slices using one summary row per slice, which needs no further shuffle of the rows.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.operators.lookup import lookup
from ledgerstar.runtime.scratch import materialize, observe_metrics

# Columns or expressions to sort by, ascending with nulls first.
Order = Sequence[Column | str]

# Using several slices per task reduces the skew from hash-partitioning slices across tasks.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


def _assign_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Materialize ``df`` and add ``_slice``, increasing with ``order_by``, by binary search over sampled boundaries."""
    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    df, get_metrics = observe_metrics(df, count=count("*"))
    df = materialize(df, "unordered")
    row_count = max(get_metrics().get("count", 0), 1)
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)

    sort_key = struct(
        *(
            (col(column) if isinstance(column, str) else column).alias(f"by{i}")
            for i, column in enumerate(order_by)
        )
    )
    sample = df.select(sort_key.alias("key")).sample(sample_size / row_count, seed=0)
    boundary_agg = F.filter(
        sort_array(collect_list("key")),
        lambda _, index: index % math.ceil(sample_size / num_slices) == 0,
    )
    boundaries = from_json(
        lit(sample.agg(to_json(boundary_agg)).first()[0]),
        ArrayType(sample.schema["key"].dataType),
    )

    def advance_search(position: Column, step: Column) -> Column:
        return when(
            get(boundaries, position + step - 1) <= sort_key, position + step
        ).otherwise(position)

    steps = lit([2**power for power in range(num_slices.bit_length(), -1, -1)])
    return df.withColumn("_slice", aggregate(steps, lit(0), advance_search))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_window(order_by: Order) -> WindowSpec:
    return Window.partitionBy("_slice").orderBy(*order_by)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice_prefix_aggregates(
    sliced_df: DataFrame, agg_expr: Column, combine: Callable[[list], object]
) -> tuple[Column, Column]:
    """Return ``agg_expr`` combined over each row's preceding slices and over all slices; null if there are no values."""
    summaries = sliced_df.groupBy("_slice").agg(agg_expr.alias("summary"))
    value_by_slice = dict(summaries.collect())
    prefix_values = [None]
    # Match Spark's maximum decimal precision; Python's default of 28 digits would round.
    with decimal.localcontext(prec=38):
        for slice_id in range(max(value_by_slice, default=0) + 1):
            non_null_values = [
                value
                for value in (prefix_values[-1], value_by_slice.get(slice_id))
                if value is not None
            ]
            prefix_values.append(combine(non_null_values) if non_null_values else None)
    # Use a single literal, because each one costs a JVM call. "None" is not numeric, so it is cast to null.
    prefix_array = split(lit(",".join(map(str, prefix_values))), ",").try_cast(
        ArrayType(summaries.schema["summary"].dataType)
    )
    return get(prefix_array, "_slice"), element_at(prefix_array, -1)


def with_row_number(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must leave no ties between distinct rows."""
    sliced_df = _assign_range_slices(df, order_by)
    offset, _ = _slice_prefix_aggregates(sliced_df, count("*"), sum)
    return sliced_df.select(
        (zero_if_null(offset) + row_number().over(_slice_window(order_by))).alias(
            output_col
        ),
        *df.columns,
    )


def with_running_sum(
    df: DataFrame, value_col: str, order_by: Order, output_col: str, total_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``value_col`` as ``output_col``, and its grand total as ``total_col``."""
    sliced_df = _assign_range_slices(df, order_by)
    prefix_sum, grand_total = _slice_prefix_aggregates(sliced_df, F.sum(value_col), sum)
    running_sum = zero_if_null(prefix_sum) + zero_if_null(
        F.sum(value_col).over(_cumulative_frame(_slice_window(order_by)))
    )
    return sliced_df.select(
        *df.columns, running_sum.alias(output_col), grand_total.alias(total_col)
    )


def with_preceding_max(
    df: DataFrame, value_col: str, order_by: Order, output_col: str
) -> DataFrame:
    """Add the maximum of the numeric ``value_col`` over all preceding rows; null for the first row."""
    sliced_df = _assign_range_slices(df, order_by)
    prefix_max, _ = _slice_prefix_aggregates(sliced_df, F.max(value_col), max)
    preceding_max = greatest(
        prefix_max, F.max(value_col).over(_preceding_frame(_slice_window(order_by)))
    )
    return sliced_df.select(*df.columns, preceding_max.alias(output_col))


def with_rank(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Add each row's rank by descending ``value_col`` within its group, and the group total.

    Ties share a rank and leave a gap. The remaining columns are included in the slicing key, so even a very
    large set of tied rows is split. ``value_col`` must not contain nulls.
    """
    other_cols = [
        column for column in df.columns if column not in (*group_cols, value_col)
    ]
    partition_cols = [*group_cols, "_slice"]
    sliced_df = _assign_range_slices(df, [*group_cols, -col(value_col), *other_cols])
    slice_stats = sliced_df.groupBy(*partition_cols).agg(
        count("*").alias("_rows"),
        F.sum(value_col).alias("_sum"),
        F.min(value_col).alias(value_col),
    )
    slice_stats = materialize(slice_stats, "slice-extents")
    min_value_rows = lookup(
        sliced_df, slice_stats, [*partition_cols, value_col], "inner", null_safe=True
    )

    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy("_slice")
    # Ties that span slices take their rank from the first of those slices, where the tied value is the minimum.
    min_value_rank = F.min(expr("_earlier + _rows - _ties + 1")).over(
        Window.partitionBy(*group_cols, value_col)
    )
    summaries = (
        min_value_rows.groupBy(*slice_stats.columns)
        .agg(count("*").alias("_ties"))
        .withColumn(
            "_earlier",
            zero_if_null(F.sum("_rows").over(_preceding_frame(ordered_window))),
        )
        .withColumn("_lowest_rank", min_value_rank)
        .select(
            *partition_cols,
            "_earlier",
            lag(value_col).over(ordered_window).alias("_tied"),
            lag("_lowest_rank").over(ordered_window).alias("_tied_rank"),
            F.sum("_sum").over(group_window).alias(total_col),
        )
    )
    sliced_df = sliced_df.withColumn(
        "_rank",
        F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc(value_col))),
    )
    rank = when(col(value_col) == col("_tied"), col("_tied_rank")).otherwise(
        col("_earlier") + col("_rank")
    )
    joined = lookup(
        sliced_df,
        materialize(summaries, "slice-summaries"),
        partition_cols,
        "inner",
        null_safe=True,
    )
    return joined.select(*df.columns, rank.alias(output_col), total_col)


def top_n(
    df: DataFrame, limit: int, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )
