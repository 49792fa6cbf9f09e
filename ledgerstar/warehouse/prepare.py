"""Build the warehouse sources from raw workbooks: deposit staging, the loan extract and three catalogs."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, when

from ledgerstar.catalogs import publish
from ledgerstar.catalogs.tables import (
    CATALOG_TABLES,
    EXTRACT,
    MASTER_LISTS,
    SHEETS,
    STAGING,
)
from ledgerstar.functions.dates import load_timestamp
from ledgerstar.functions.numbers import MONEY_SUM_TYPE
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.operators.frames import union_by_name
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.sinks.audit import AuditEntry, Run
from ledgerstar.sinks.store import Release, Store, Table, WriteResult
from ledgerstar.sources import sheets
from ledgerstar.sources.loan_csv import LOAN_EXTRACT, to_extract
from ledgerstar.sources.records import from_deposits, from_loans
from ledgerstar.sources.tables import SCHEMAS
from ledgerstar.sources.workbooks import WorkbookBatch, read_workbook_batch

STAGED_DEPOSITS = Table("staging_deposits", SCHEMAS["staging_deposits"])
INVALID_DEPOSITS = Table(
    "unusable_deposits",
    """motivo string, ruta string, fila bigint, fecha_corte date, entidad string, provincia string,
    canton string, tipo_deposito string, saldo decimal(20,2)""",
)
UNREADABLE_FILES = Table("unreadable_files", "ruta string, error string")
SHEET_LOANS = Table(
    "sheet_loans",
    """ruta string, hoja string, fila bigint, anio_archivo int, fecha_corte date, entidad string,
    provincia string, canton string, segmento string, por_vencer decimal(20,2),
    no_devenga_intereses decimal(20,2), vencida decimal(20,2), total_saldo decimal(20,2)""",
)
DERIVED_CATALOGS = (
    CATALOG_TABLES.entity,
    CATALOG_TABLES.geography,
    CATALOG_TABLES.product,
)


def stage_deposits(
    release: Release, batch: WorkbookBatch
) -> tuple[WriteResult, WriteResult]:
    """Overwrite the staging table with the batch's deposits and return the staged and rejected write results.

    Records without a date or bank are quarantined, as are unreadable files.
    """
    reject_reason = when(isnull("fecha_corte"), "no_date").when(
        isnull("entidad"), "no_entity"
    )
    records = sheets.clean_deposits(batch.deposits()).withColumn(
        "motivo", reject_reason
    )
    generated_columns = {
        "id_registro": monotonically_increasing_id() + 1,
        "fecha_carga": load_timestamp(),
    }

    def write_staging() -> WriteResult:
        accepted = STAGED_DEPOSITS.cast(
            records.filter("motivo IS NULL").withColumns(generated_columns)
        )
        written = release.replace(STAGED_DEPOSITS, accepted)
        if (stored_count := written.read().count()) != written.rows:
            raise CheckFailed(
                f"{written.rows} deposit records were accepted but {stored_count} are stored"
            )
        return written

    staged, rejected, _ = run_concurrently(
        release.spark,
        write_staging,
        lambda: release.replace(
            INVALID_DEPOSITS,
            INVALID_DEPOSITS.cast(records.filter("motivo IS NOT NULL")),
        ),
        lambda: release.replace(UNREADABLE_FILES, batch.unreadable),
    )
    return staged, rejected


def refresh_staging(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the staging table under ``output_folder`` from the deposit workbooks and return it."""
    batch = read_workbook_batch(spark, input_folder, loan_years=())
    with Store(spark, output_folder).publish(free_replaced=True) as release:
        return stage_deposits(release, batch)[0].read()


def prepare_sources(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    closed_years: tuple[int, ...] = sheets.CLOSED_YEARS,
    current_year: int = sheets.CURRENT_YEAR,
) -> None:
    """Atomically rebuild all warehouse load inputs from the workbooks in ``input_folder``."""
    run = Run("extraccion")
    years = (*closed_years, current_year)
    batch = read_workbook_batch(spark, input_folder, years)
    with Store(spark, output_folder).publish(free_replaced=True) as release:
        (staged, rejected), loans = run_concurrently(
            spark,
            lambda: stage_deposits(release, batch),
            lambda: release.replace(SHEET_LOANS, batch.loans(years)).read(),
        )
        records = union_by_name(from_deposits(staged.read()), from_loans(loans, SHEETS))
        extract, catalogs = run_concurrently(
            spark,
            lambda: release.replace(
                LOAN_EXTRACT,
                to_extract(loans.filter(col("anio_archivo") == current_year)),
            ),
            lambda: publish.rebuild_catalogs(release, records),
        )
        catalog_row_count = sum(catalog.rows for catalog in catalogs)
        run.log(
            release,
            AuditEntry(
                STAGING,
                STAGED_DEPOSITS.name,
                staged.rows + rejected.rows,
                staged.rows,
                rejected.rows,
            ),
            AuditEntry(EXTRACT, LOAN_EXTRACT.name, extract.rows, extract.rows),
            AuditEntry(MASTER_LISTS, "cat_*", catalog_row_count, catalog_row_count),
        )


def measure_sources(store: Store) -> DataFrame:
    """Read each prepared output and return its row count and total balance."""
    outputs = {
        "staging": (STAGED_DEPOSITS, "sum(saldo)"),
        "csv": (LOAN_EXTRACT, "sum(total_saldo)"),
    }
    outputs |= {table.name: (table, "NULL") for table in DERIVED_CATALOGS}
    snapshot = store.latest()
    return union_by_name(
        *(
            snapshot.read(table).selectExpr(
                f"'{name}' AS objeto",
                "count(*) AS filas",
                f"CAST({balance_expr} AS {MONEY_SUM_TYPE}) AS saldo",
            )
            for name, (table, balance_expr) in outputs.items()
        )
    )
