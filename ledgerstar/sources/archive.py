"""Restore source files from archive tables to their original format for reprocessing."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, replace

from ledgerstar.runtime.files import Folder
from ledgerstar.runtime.scratch import new_scratch_path
from ledgerstar.sources import file_writer
from ledgerstar.sources.sheets import WORKBOOK_PATH_PATTERN

cloudpickle.register_pickle_by_value(file_writer)


def restore_workbooks(archive_df: DataFrame) -> str:
    """Write archived workbooks (``ruta``, ``contenido``) to a new scratch folder and return its path.

    Only paths matching ``WORKBOOK_PATH_PATTERN`` are restored, which prevents path traversal.
    """
    folder = Folder(
        archive_df.sparkSession, new_scratch_path(archive_df.sparkSession, "delivery")
    )
    folder.make()
    path = col("ruta")
    for text, escaped in (("%", "%25"), (":", "%3A"), ("/_", "/%5F"), ("/.", "/%2E")):
        path = replace(path, lit(text), lit(escaped))
    workbooks_df = archive_df.filter(col("ruta").rlike(WORKBOOK_PATH_PATTERN)).select(
        path.alias("ruta"), "contenido"
    )
    written_df = workbooks_df.mapInArrow(
        partial(file_writer.write_files, folder=folder.root), "ruta string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder.root


def restore_text_files(lines_df: DataFrame) -> str:
    """Write archived lines in order to evenly sized text part files and return the folder path."""
    folder = new_scratch_path(lines_df.sparkSession, "extracts")
    sorted_df = lines_df.orderBy("archivo", "num_linea").select("archivo", "linea")
    sorted_df.write.partitionBy("archivo").text(folder)
    return folder


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split an archived feed into ``num_batches`` consecutive batches of roughly equal size.

    ``order_col`` is the ID or timestamp that orders the feed. Each batch is a range filter on it, which
    allows predicate pushdown.
    """
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(
            percentile_approx(col(order_col).cast("bigint"), fractions, 100)
        ).first()[0]
        or [0] * num_batches
    )
    boundaries = [
        lit(quantile).cast(df.schema[order_col].dataType) for quantile in quantiles[:-1]
    ]
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(col(order_col) <= boundary))
        df = df.filter(col(order_col) > boundary)
    return [*batches, df]
