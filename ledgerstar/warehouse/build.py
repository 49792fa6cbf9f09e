"""End-to-end pipeline that builds a validated, queryable warehouse from raw workbooks."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat_ws, count, sort_array, when

from ledgerstar.analytics.catalog import create_persistent_views
from ledgerstar.analytics.views import register_temp_views
from ledgerstar.catalogs.tables import (
    Catalogs,
    build_default_operations,
    build_default_sources,
)
from ledgerstar.operators.frames import union_by_name
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.sinks.audit import AuditEntry, Run
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sources import sheets
from ledgerstar.sources.loan_csv import LOAN_EXTRACT
from ledgerstar.sources.records import union_loan_sources, from_deposits
from ledgerstar.warehouse.load import ALL_SOURCES, load_star
from ledgerstar.warehouse.prepare import (
    DERIVED_CATALOGS,
    SHEET_LOANS,
    STAGED_DEPOSITS,
    prepare_sources,
)
from ledgerstar.warehouse.reconcile import reconcile_staging_with_store
from ledgerstar.warehouse.star import Star, read_star
from ledgerstar.warehouse.validate import (
    check_key_constraints,
    build_validation_report,
    combine_validation_results,
)

log = logging.getLogger(__name__)

VALIDATION = Table(
    "validation", "prueba string, objeto string, valor bigint, resultado string"
)
KEY_CHECKS = Table(
    "key_checks",
    "objeto string, clave string, columnas string, repetidas bigint, sobrantes bigint",
)
STAGING_CHECK = Table(
    "staging_check",
    """periodo string, filas_staging bigint, filas_almacen bigint, filas_rechazos bigint,
    saldo_staging decimal(30,2), saldo_almacen decimal(30,2), saldo_rechazos decimal(30,2), cuadre string""",
)


def record_validation(
    store: Store, star: Star, staging: DataFrame | None = None
) -> DataFrame:
    """Run the post-load checks, write their reports alongside the star schema and return the combined results."""
    run = Run("validacion")
    reports = [
        (VALIDATION, build_validation_report(star)),
        (KEY_CHECKS, check_key_constraints(star)),
    ]
    if staging is not None:
        reports.append(
            (
                STAGING_CHECK,
                STAGING_CHECK.cast(reconcile_staging_with_store(staging, store)),
            )
        )
    with store.publish(free_replaced=True) as release:
        written_reports = run_concurrently(
            store.spark, *(partial(release.replace, *report) for report in reports)
        )
        results = combine_validation_results(
            *(report.read() for report in written_reports)
        )
        failure_message = when(
            col("resultado") == "FALLA", concat_ws(" ", "valor", "prueba", "objeto")
        )
        num_checks, failures = results.agg(
            count("*"), sort_array(collect_list(failure_message))
        ).first()
        message = "; ".join(failures) or None
        run.log(
            release,
            AuditEntry(
                ALL_SOURCES,
                VALIDATION.name,
                num_checks,
                num_checks,
                len(failures),
                message,
            ),
        )
    if failures:
        log.warning("%d of %d checks failed: %s", len(failures), num_checks, message)
    return results


def build_warehouse(
    spark: SparkSession,
    input_folder: str,
    target: str,
    operations: DataFrame | None = None,
    sources: DataFrame | None = None,
    closed_years: tuple[int, ...] = sheets.CLOSED_YEARS,
    current_year: int = sheets.CURRENT_YEAR,
    views_in: str | None = "default",
) -> Star:
    """Stage the sources, load the star schema from the staged tables, validate it and publish its views.

    Each stage replaces its outputs atomically, so an interrupted job can safely be rerun.
    ``operations`` and ``sources`` default to the standard catalogs. Views are created in the ``views_in``
    database of the Spark catalog, or as session-scoped temporary views if it is None.
    """
    prepare_sources(spark, input_folder, target, closed_years, current_year)

    store = Store(spark, target)
    staging, sheet_loans, loan_extract, *derived_catalogs = map(
        store.latest().read,
        (STAGED_DEPOSITS, SHEET_LOANS, LOAN_EXTRACT, *DERIVED_CATALOGS),
    )
    loans = union_loan_sources(
        sheet_loans.filter(col("anio_archivo").isin(*closed_years)), loan_extract
    )
    catalogs = Catalogs(
        *derived_catalogs,
        build_default_operations(spark) if operations is None else operations,
        build_default_sources(spark) if sources is None else sources,
    )
    load_star(union_by_name(from_deposits(staging), loans), catalogs, target)

    star = read_star(spark, target)
    run_concurrently(
        spark,
        lambda: record_validation(store, star, staging),
        lambda: (
            create_persistent_views(store, views_in)
            if views_in
            else register_temp_views(star)
        ),
    )
    return star
