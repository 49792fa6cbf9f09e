"""Helpers for processing text in size-bounded Arrow chunks and checkpointing long-running jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.llm.algorithms.arrays import slice_by_size
from ledgerstar.runtime.scratch import materialize
from ledgerstar.runtime.shipping import ship_library
from ledgerstar.session import session_settings

# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, Iterable]

# The arrays derived from a chunk of text take about 30 times its size.
_CHUNK_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 512
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe to read in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the sanitized ``text`` column, for use as a join key."""
    return unhex(sha2(sanitize_text(), 256))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    while name in map(str.lower, rows.columns):
        name = f"_{name}"
    return name


def checkpoint_to_storage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, cleaning up the shuffle files that are no longer needed."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding a few megabytes of ``text``, or a single oversized text."""
    for batch in batches:
        yield from (batch[chunk_slice] for chunk_slice in _chunk_slices(batch["text"]))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, using the fields and types in ``schema``."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    result: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of chunks.

    ``rows`` must have a ``text`` column. ``result`` is the output schema as a DDL string.
    """
    schema = to_arrow_schema(StructType.fromDDL(result))
    _prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(output, schema) for output in work(iter_chunks(batches))
        ),
        result,
    )


def map_chunks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], result: str
) -> DataFrame:
    """Like ``map_batches``, but apply ``work`` to each chunk independently."""
    return map_batches(rows, lambda chunks: map(work, chunks), result)


def map_runs(
    rows: DataFrame,
    key: str,
    work: Callable[[Iterator[dict]], Iterable[tuple]],
    result: str,
) -> DataFrame:
    """Stream each group of consecutive rows with the same ``key`` through ``work``, without buffering the group."""
    names = StructType.fromDDL(result).names

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks), itemgetter(key)
        )
        for output_rows in batched(
            chain.from_iterable(work(group) for _, group in groups), _OUTPUT_BATCH_ROWS
        ):
            yield dict(zip(names, zip(*output_rows)))

    return map_batches(rows, process_partition, result)


def annotate(
    docs: DataFrame, func: Callable[..., Columns], result: str, *extra_columns: Column
) -> DataFrame:
    """Add the columns in the DDL schema ``result``, computed by ``func`` from chunks of text and ``extra_columns``.

    The other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(result)
    schema = to_arrow_schema(result_type)

    def annotate_batch(*inputs: pa.Array) -> pa.Array:
        outputs = [
            to_record_batch(func(*(values[chunk] for values in inputs)), schema)
            for chunk in _chunk_slices(inputs[0])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in outputs])

    _prepare_workers(docs.sparkSession)
    # Wrap the UDF in a generator so a downstream filter on the new columns cannot make Spark evaluate it twice.
    new_columns = inline(
        array(arrow_udf(annotate_batch, result_type)(sanitize_text(), *extra_columns))
    )
    return docs.select(*columns_except(docs, result_type.names), new_columns)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and, unless already configured, cap Arrow batches at a few chunks instead of 64 MB."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * _CHUNK_BYTES))


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
