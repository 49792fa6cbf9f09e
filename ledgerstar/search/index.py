"""Three batch jobs that populate the document tables. Reruns never create duplicate documents."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerstar.functions.dates import load_timestamp
from ledgerstar.operators.frames import union_by_name
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.sizes import fits_broadcast
from ledgerstar.search import documents
from ledgerstar.search.documents import (
    BANK_DOCUMENTS,
    FACT_DOCUMENTS,
    LOAN_DOCUMENTS,
    GEOGRAPHY_DOCUMENTS,
)
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sinks.throughput import Throughput
from ledgerstar.sources import loan_csv
from ledgerstar.warehouse.star import FACTS, Star, repartition_by_month

log = logging.getLogger(__name__)

COMPLETED_FILES = Table(
    "completed_files", "archivo string, lineas bigint, completado timestamp_ntz"
)


def _partition_documents_by_month(star: Star) -> DataFrame:
    """Build fact documents partitioned by month for writing, shuffling as little data as possible."""
    if not all(map(fits_broadcast, star.catalogs)):
        return documents.build_fact_documents(star).hint(
            "rebalance", FACT_DOCUMENTS.partition
        )
    # Broadcast joins preserve partitioning, so shuffle the facts, which are a third of the size of the documents.
    is_partitioned = FACTS.partition in star.facts.columns
    return documents.build_fact_documents(
        star
        if is_partitioned
        else replace(star, facts=repartition_by_month(star.facts))
    )


def index_facts(star: Star, store: Store) -> Throughput:
    """Upsert one document per fact. Orphan facts count as failures."""
    documents_df = _partition_documents_by_month(star)
    with store.publish(free_replaced=True) as release:
        rows_in, rows_out = run_concurrently(
            store.spark,
            star.facts.count,
            lambda: release.upsert(FACT_DOCUMENTS, documents_df).rows,
        )
    return Throughput(rows_in, rows_out, rows_in - rows_out)


def index_catalogs(banks: DataFrame, places: DataFrame, store: Store) -> Throughput:
    """Upsert the bank and geography catalogs into their respective document tables."""
    with store.publish(free_replaced=True) as release:
        row_counts = run_concurrently(
            store.spark,
            lambda: release.upsert(
                BANK_DOCUMENTS, documents.build_bank_documents(banks)
            ).rows,
            lambda: release.upsert(
                GEOGRAPHY_DOCUMENTS, documents.build_geography_documents(places)
            ).rows,
            union_by_name(banks.select(), places.select()).count,
        )
    return Throughput(row_counts.pop(), sum(row_counts))


def read_catalog_documents(store: Store) -> DataFrame:
    """Return the union of bank and geography documents, distinguished by ``tipo``."""
    return union_by_name(
        *map(store.latest().read, (BANK_DOCUMENTS, GEOGRAPHY_DOCUMENTS))
    )


def index_loan_files(folder: str, store: Store) -> Throughput:
    """Read every extract in ``folder`` in full and upsert its lines by fingerprint.

    Malformed lines are quarantined and count as failures. Each file is logged as completed.
    """
    parsed_df = loan_csv.read_lines(store.spark, folder, typed=True)
    files_df = (
        parsed_df.groupBy("archivo")
        .agg(count("*").alias("lineas"))
        .withColumn("completado", load_timestamp())
    )
    with store.publish(free_replaced=True) as release:
        upserted, quarantined, completed = run_concurrently(
            store.spark,
            lambda: release.upsert(
                LOAN_DOCUMENTS,
                documents.build_loan_documents(loan_csv.filter_well_formed(parsed_df)),
            ),
            lambda: release.replace(
                loan_csv.MALFORMED_LINES, loan_csv.filter_malformed(parsed_df)
            ),
            lambda: release.append(COMPLETED_FILES, files_df, lines=F.sum("lineas")),
        )
    log.info("%d loan files read to their end", completed.rows)
    return Throughput(completed.measures["lines"] or 0, upserted.rows, quarantined.rows)
