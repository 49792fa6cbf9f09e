"""Reconcile balances between staging, the main star schema and its mirror."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    trunc,
    when,
)

from ledgerstar.catalogs.tables import STAGING, Catalogs
from ledgerstar.functions.dates import date_from_key, month_label
from ledgerstar.functions.numbers import MONEY_SUM_TYPE, zero_if_null
from ledgerstar.operators.checks import multiset_diff
from ledgerstar.operators.frames import literal_rows, union_by_name
from ledgerstar.operators.lookup import lookup
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.sources.records import (
    BANK_NAME_COLUMNS,
    from_deposits,
    with_business_key,
)
from ledgerstar.warehouse import keys
from ledgerstar.warehouse.star import (
    CALENDAR,
    DIMENSIONS,
    FACT_KEYS,
    FACT_MEASURES,
    FACTS,
    REJECTS,
    read_warehouse,
)

DEPOSIT_AUDIT = Table(
    "deposit_audit",
    """nivel string, periodo string, cod_entidad string, filas_staging bigint, filas_almacen bigint,
    saldo_staging decimal(30,2), saldo_almacen decimal(30,2), cuadre string""",
)


def _match_status(is_match: Column) -> Column:
    return when(is_match, "OK").otherwise("DIFIERE")


def _aggregate_by_period(rows: DataFrame, **side_filters: Column) -> DataFrame:
    """Compute monthly and total ``filas_<side>`` and ``saldo_<side>`` for the rows matching each side's filter."""
    metrics = {
        f"filas_{side}": count_if(condition) for side, condition in side_filters.items()
    }
    metrics |= {
        f"saldo_{side}": F.sum(when(condition, col("saldo_total")))
        for side, condition in side_filters.items()
    }
    per_date = (
        rows.groupBy("fecha_corte")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn(
            "periodo", explode(array(month_label(col("fecha_corte")), lit("TOTAL")))
        )
    )
    total_placeholder = literal_rows(
        rows.sparkSession, "periodo string", [{"periodo": "TOTAL"}]
    )
    return (
        union_by_name(per_date, total_placeholder)
        .groupBy("periodo")
        .agg(
            *(
                zero_if_null(F.sum(name))
                .cast(per_date.schema[name].dataType)
                .alias(name)
                for name in metrics
            )
        )
    )


def reconcile_staging_with_facts(
    staging: DataFrame, catalogs: Catalogs[DataFrame]
) -> DataFrame:
    """Compare monthly and total row counts and balances in staging with the facts a load would produce."""
    resolved = keys.resolve_keys(from_deposits(staging), catalogs)
    period_totals = _aggregate_by_period(
        resolved, staging=lit(True), almacen=isnull("motivo")
    )
    is_match = expr("filas_staging = filas_almacen AND saldo_staging = saldo_almacen")
    return period_totals.withColumn("cuadre", _match_status(is_match))


def reconcile_staging_with_store(staging: DataFrame, store: Store) -> DataFrame:
    """Compare monthly and total row counts and balances in staging with the stored facts plus rejects."""
    snapshot = store.latest()
    staging_source = snapshot.read(DIMENSIONS.source).filter(
        col("cod_fuente") == STAGING
    )
    facts = lookup(snapshot.read(FACTS), staging_source, "fuente_sk", "semi")
    sides = {
        "staging": from_deposits(staging),
        "almacen": facts.withColumn("fecha_corte", date_from_key("tiempo_sk")),
        "rechazos": snapshot.read(REJECTS).filter(col("cod_fuente") == STAGING),
    }
    combined = union_by_name(
        *(df.withColumn("lado", lit(name)) for name, df in sides.items())
    )
    period_totals = _aggregate_by_period(
        combined, **{name: col("lado") == name for name in sides}
    )
    match_expr = " AND ".join(
        f"{metric}_staging = {metric}_almacen + {metric}_rechazos"
        for metric in ("filas", "saldo")
    )
    return period_totals.withColumn("cuadre", _match_status(expr(match_expr)))


def _side_totals(side: str) -> list[Column]:
    return [
        count("*").alias(f"filas_{side}"),
        F.sum("saldo_total").alias(f"saldo_{side}"),
    ]


def _staged_totals_by_bank(staging: DataFrame) -> DataFrame:
    by_bank_month = from_deposits(staging).groupBy(
        *BANK_NAME_COLUMNS, trunc("fecha_corte", "month").alias("fecha")
    )
    return with_business_key(
        by_bank_month.agg(*_side_totals("staging")), BANK_NAME_COLUMNS
    )


def _stored_totals_by_bank(
    facts: DataFrame, banks: DataFrame, operations: DataFrame
) -> DataFrame:
    deposit_keys = operations.filter("nombre_operacion = 'CAPTACION'").select(
        "tipo_operacion_sk"
    )
    by_bank_date = lookup(facts, deposit_keys, "tipo_operacion_sk", "semi").groupBy(
        "entidad_sk", "tiempo_sk"
    )
    totals = by_bank_date.agg(*_side_totals("almacen")).withColumn(
        "fecha", date_from_key("tiempo_sk")
    )
    return lookup(totals, banks.select("entidad_sk", "cod_entidad"), "entidad_sk")


def audit_deposits(staging: DataFrame, warehouse: str, target: Store) -> DataFrame:
    """Compare ``staging`` with the deposit facts at ``warehouse``, per bank and month and in total.

    The result is written to ``target`` and returned. Rows with an unknown bank or invalid date are grouped under
    null rather than dropped. Each side is scanned once and aggregated before name cleaning or the bank join.
    """
    spark = staging.sparkSession
    stored_totals = _stored_totals_by_bank(
        *read_warehouse(spark, warehouse, FACTS.name, "cat_entity", "cat_operation")
    )
    is_bank_level = col("nivel") == "banco"
    combined = (
        union_by_name(_staged_totals_by_bank(staging), stored_totals)
        .withColumn("nivel", explode(lit(["banco", "total"])))
        .withColumn("periodo", when(is_bank_level, month_label(col("fecha"))))
        .withColumn("cod_entidad", when(is_bank_level, col("cod_entidad")))
    )
    total_placeholder = literal_rows(spark, "nivel string", [{"nivel": "total"}])
    metric_columns = (
        f"{metric}_{side}"
        for metric in ("filas", "saldo")
        for side in ("staging", "almacen")
    )
    comparison = (
        union_by_name(combined, total_placeholder)
        .groupBy("nivel", "periodo", "cod_entidad")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in metric_columns))
        .withColumn(
            "cuadre",
            _match_status(
                expr("filas_staging = filas_almacen AND saldo_staging = saldo_almacen")
            ),
        )
    )
    return target.replace(DEPOSIT_AUDIT, DEPOSIT_AUDIT.cast(comparison)).read()


def _measure_facts(facts: DataFrame, operations: DataFrame, side: str) -> DataFrame:
    """Compute row count and balance subtotals in one scan. Facts with an unknown operation add to the count only."""
    totals = facts.groupBy("tipo_operacion_sk").agg(
        count("*").cast(MONEY_SUM_TYPE).alias("filas"),
        F.sum("saldo_total").alias("saldo"),
    )
    account_types = operations.selectExpr(
        "'saldo' AS medida", "tipo_operacion_sk", "naturaleza", "true AS _known"
    )
    return (
        totals.unpivot("tipo_operacion_sk", ["filas", "saldo"], "medida", side)
        .join(account_types, ["medida", "tipo_operacion_sk"], "left")
        .filter("medida = 'filas' OR _known")
        .selectExpr(
            "medida", "if(medida = 'filas', 'fact', naturaleza) AS objeto", side
        )
    )


def _measure_star(store: Store, side: str) -> DataFrame:
    snapshot = store.latest()
    dimensions = {table.name: snapshot.read(table) for table in (CALENDAR, *DIMENSIONS)}
    row_counts = union_by_name(
        literal_rows(
            store.spark,
            "objeto string, n int",
            ({"objeto": name, "n": 0} for name in ("fact", *dimensions)),
        ),
        *(
            df.selectExpr(f"'{name}' AS objeto", "1 AS n")
            for name, df in dimensions.items()
        ),
    )
    return union_by_name(
        row_counts.groupBy("objeto")
        .agg(F.sum("n").cast(MONEY_SUM_TYPE).alias(side))
        .withColumn("medida", lit("filas")),
        _measure_facts(
            snapshot.read(FACTS), dimensions[DIMENSIONS.operation.name], side
        ),
    )


def compare_stars(main: Store, mirror: Store) -> DataFrame:
    """Compare two stored star schemas by table row counts and totals per side of the balance sheet."""
    return (
        union_by_name(_measure_star(main, "principal"), _measure_star(mirror, "espejo"))
        .groupBy("medida", "objeto")
        .agg(
            *(
                F.sum(side).cast(MONEY_SUM_TYPE).alias(side)
                for side in ("principal", "espejo")
            )
        )
        .withColumn("cuadre", _match_status(col("principal") == col("espejo")))
    )


def diff_facts(main: Store, mirror: Store) -> DataFrame:
    """Return facts whose occurrence counts differ between two stores, ignoring fact IDs and load timestamps."""
    sides = (
        store.read(FACTS).select(*FACT_KEYS, *FACT_MEASURES) for store in (main, mirror)
    )
    return multiset_diff(*sides, "veces_principal", "veces_espejo")


def diff_star_and_mirror_loads(
    sources: BalanceSources, catalogs: Catalogs[DataFrame]
) -> DataFrame:
    """Compute the ``diff_facts`` result for the main and mirror loads of ``sources`` without running either.

    The loads differ only in which records they accept, so keys are resolved once and each record is counted
    for both. Only loans are compared: both loads accept every deposit, and a deposit can equal a loan only if
    the two operations share a catalog key, which would fail the load.
    """
    loan_sources = replace(sources, staging=sources.staging.limit(0))
    resolved = keys.resolve_keys(
        loan_sources.records(reused=True, mark_irregular=True), catalogs
    )
    in_mirror_expr = "en_calendario AND hoja_irregular IS NOT TRUE AS en_espejo"
    return (
        keys.facts(keys.with_calendar_flag(resolved, sources.staging), in_mirror_expr)
        .groupBy(*FACT_KEYS, *FACT_MEASURES)
        .agg(
            count("*").alias("veces_principal"),
            count_if("en_espejo").alias("veces_espejo"),
        )
        .filter("veces_principal != veces_espejo")
    )
