"""Read a batch of workbooks laid out as ``<folder>/data/<year>/Cartera|Depositos/<workbook>.xlsx``."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from py4j.java_collections import JavaArray
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, replace, substring_index

from ledgerstar.functions.dates import parse_date
from ledgerstar.functions.text import decode_uri
from ledgerstar.operators.frames import union_by_name
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.runtime.files import Folder
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import materialize, observe_metrics
from ledgerstar.session import session_settings
from ledgerstar.sources import sheets, xlsx

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(xlsx)

# Hadoop cannot list file names that contain a colon and Spark skips those that start with "_" or ".", so such
# workbooks are stored with these escape sequences in their names.
NAME_ESCAPES = {"%3A": ":", "%5F": "_", "%2E": ".", "%25": "%"}

# Spark packs files into splits by descending size with a 4 MB open cost each, which would give one task all
# the largest workbooks. Unzipping takes about a second per megabyte, so balance the splits by bytes instead.
_EVEN_SPLIT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


@dataclass(frozen=True)
class WorkbookBatch:
    """Sheet rows from the readable workbooks, plus the path and error of each unreadable file."""

    rows: DataFrame
    unreadable: DataFrame

    def loans(self, years: Iterable[int]) -> DataFrame:
        """Return typed records from the loan workbooks for ``years``."""
        return sheets.parse_loan_records(self.rows, years, parse_date)

    def deposits(self) -> DataFrame:
        """Return typed records from the deposit workbooks."""
        return sheets.parse_deposit_records(self.rows)

    def balances(self, loan_years: Iterable[int]) -> DataFrame:
        """Union loans and deposits on their common columns."""
        common_columns = (
            "ruta",
            "hoja",
            "fila",
            "fecha_corte AS fecha",
            "entidad",
            "provincia",
            "canton",
        )
        return union_by_name(
            self.loans(loan_years).selectExpr(*common_columns, "total_saldo AS saldo"),
            self.deposits().selectExpr(*common_columns, "saldo"),
        )


def _relative_workbook_path(path: Column) -> Column:
    """Return the relative path starting at ``data/``, with the file name unescaped."""
    path = substring_index(path, "/", -4)
    for escape, character in NAME_ESCAPES.items():
        path = replace(path, lit(escape), lit(character))
    return path.alias("ruta")


def parse_workbooks(
    files_df: DataFrame,
    loan_years: Iterable[int] = sheets.LOAN_YEARS,
    deposits: bool = True,
) -> WorkbookBatch:
    """Parse the loan workbooks for ``loan_years``, and optionally the deposit workbooks, once into a scratch table.

    A corrupt file contributes no rows, even if some were read before the error.
    """
    is_selected = sheets.is_loan_workbook(loan_years) | (
        sheets.is_deposit_workbook() & lit(deposits)
    )
    selected_df = files_df.filter(is_selected).select("ruta", "contenido")
    parsed_df = selected_df.mapInArrow(
        partial(xlsx.unzip_rows, sheet_prefix=sheets.DETAIL_SHEET_PREFIX),
        xlsx.ROW_COLUMNS,
    )
    parsed_df, get_metrics = observe_metrics(
        parsed_df, damaged=count("error"), example=min_by("ruta", "error")
    )
    parsed_df = materialize(parsed_df, "sheet-rows")

    rows = parsed_df.filter("error IS NULL").drop("error")
    unreadable_df = parsed_df.filter("error IS NOT NULL").select("ruta", "error")
    metrics = get_metrics()
    if metrics["damaged"]:
        log.warning(
            "%d workbooks cannot be read, such as %s",
            metrics["damaged"],
            metrics["example"],
        )
        rows = lookup(
            rows,
            materialize_lookup(unreadable_df.select("ruta"), "unreadable"),
            "ruta",
            "anti",
        )
    return WorkbookBatch(rows, unreadable_df)


def read_workbook_batch(
    spark: SparkSession,
    folder: str,
    loan_years: Iterable[int] = sheets.LOAN_YEARS,
    deposits: bool = True,
) -> WorkbookBatch:
    """Read the workbooks under ``folder`` with ``parse_workbooks``. Each task reads one workbook at a time."""
    root = Folder(spark, folder).root
    binary_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.xlsx")
        .load(root)
    )
    in_layout_df = binary_df.filter(
        substring_index("path", "/", root.count("/") + 5) == col("path")
    )
    files_df = in_layout_df.select(
        _relative_workbook_path(col("path")), col("content").alias("contenido")
    )
    with session_settings(spark, _EVEN_SPLIT_SETTINGS):
        batch, scanned_count = run_concurrently(
            spark,
            lambda: parse_workbooks(files_df, loan_years, deposits),
            binary_df.count,
        )

    # Spark lists zero-byte files but never scans them. Report them so that failed downloads are noticed.
    listing = binary_df._jdf.inputFiles()
    if scanned_count == len(listing):
        return batch
    log.warning("%d workbooks are empty", len(listing) - scanned_count)
    listed_paths_df = _file_listing_to_df(spark, listing).select(
        _relative_workbook_path(decode_uri("value"))
    )
    empty_files_df = listed_paths_df.join(
        binary_df.select(_relative_workbook_path(col("path"))), "ruta", "anti"
    )
    return WorkbookBatch(
        batch.rows,
        union_by_name(
            batch.unreadable, empty_files_df.withColumn("error", lit("empty file"))
        ),
    )


def _file_listing_to_df(spark: SparkSession, listing: JavaArray) -> DataFrame:
    """Build a DataFrame from the paths already in Spark's file index, without transferring them to Python."""
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(listing)
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)
