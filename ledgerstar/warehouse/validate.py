"""Post-load star schema checks. Failures are reported rather than raised, so every check runs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    format_number,
    grouping,
    isnull,
    lit,
    sequence,
    size,
    transform,
    when,
    year,
)

from ledgerstar.catalogs.tables import (
    BUSINESS_KEYS,
    CATALOG_TABLES,
    MASTER_LISTS,
    SURROGATE_KEYS,
)
from ledgerstar.functions.dates import (
    is_date_key,
    date_from_key,
    month_label,
    to_month_index,
    month_start,
)
from ledgerstar.functions.numbers import MONEY_SUM_TYPE, in_millions
from ledgerstar.operators.checks import find_duplicate_keys
from ledgerstar.operators.frames import union_by_name
from ledgerstar.operators.lookup import lookup
from ledgerstar.warehouse.star import FACT_KEYS, FACTS, Star

# Maximum allowed difference between a loan's total and the sum of its components.
IDENTITY_TOLERANCE = Decimal("0.05")

ORPHAN_FLAGS = dict(
    zip(
        FACT_KEYS,
        (
            "sin_tiempo",
            "sin_entidad",
            "sin_geografia",
            "sin_producto",
            "sin_operacion",
            "sin_fuente",
        ),
    )
)
ZERO_TOLERANCE_CHECKS = ("huerfanos", "descuadradas", "negativos")


def _sum_of_components() -> Column:
    return col("saldo_por_vencer") + col("saldo_no_devenga") + col("saldo_vencido")


def _is_unbalanced() -> Column:
    return F.abs(col("saldo_total") - _sum_of_components()) > IDENTITY_TOLERANCE


def find_identity_violations(facts: DataFrame) -> DataFrame:
    """Return loans whose total does not match the sum of their current, non-accruing and overdue balances."""
    return facts.filter(_is_unbalanced()).select(
        "saldo_sk",
        "tiempo_sk",
        "entidad_sk",
        "saldo_total",
        _sum_of_components().cast(MONEY_SUM_TYPE).alias("suma_partes"),
        (col("saldo_total") - _sum_of_components())
        .cast(MONEY_SUM_TYPE)
        .alias("diferencia"),
    )


def _flag_orphans(star: Star) -> DataFrame:
    facts = star.facts
    for key, catalog in zip(SURROGATE_KEYS, star.catalogs):
        facts = lookup(facts, catalog.selectExpr(key, f"true AS _has_{key}"), key)
    flags = {ORPHAN_FLAGS[key]: isnull(f"_has_{key}") for key in SURROGATE_KEYS}
    return facts.withColumns({"sin_tiempo": ~is_date_key("tiempo_sk"), **flags})


def find_orphans(star: Star) -> DataFrame:
    """Return facts with an orphan foreign key, with one flag column per key."""
    flags = ORPHAN_FLAGS.values()
    return (
        _flag_orphans(star)
        .filter(" OR ".join(flags))
        .select("saldo_sk", *flags, "saldo_total")
    )


def _compute_metrics(df: DataFrame, metrics: dict[tuple[str, str], str]) -> DataFrame:
    """Return one (prueba, objeto, valor) row per aggregate in ``metrics``, computed in one pass over ``df``."""
    stack_args = ", ".join(
        f"'{check}', '{subject}', coalesce({expr}, 0L)"
        for (check, subject), expr in metrics.items()
    )
    return df.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (prueba, objeto, valor)"
    )


def build_validation_report(star: Star) -> DataFrame:
    """Report row counts, orphans, accounting identity, history, hierarchy and time coverage in one fact scan."""
    per_date = (
        _flag_orphans(star)
        .groupBy("tiempo_sk")
        .agg(
            count("*").alias("filas"),
            count_if(_is_unbalanced()).alias("descuadradas"),
            count_if(col("saldo_total") < 0).alias("negativos"),
            *(count_if(flag).alias(flag) for flag in ORPHAN_FLAGS.values()),
        )
    )
    fact_metrics = {
        **{
            (check, FACTS.name): f"sum({check})"
            for check in ("filas", "descuadradas", "negativos")
        },
        **{("huerfanos", key): f"sum({flag})" for key, flag in ORPHAN_FLAGS.items()},
        ("cortes", FACTS.name): "count_if(sin_tiempo = 0)",
        (
            "anios",
            FACTS.name,
        ): "count(DISTINCT if(sin_tiempo = 0, tiempo_sk DIV 10000, NULL))",
    }
    names = CATALOG_TABLES.map(lambda table: table.name)
    catalogs = star.catalogs
    entity_metrics = {
        ("filas", names.entity): "sum(count)",
        ("multiversion", names.entity): "count_if(count > 1)",
    }
    geography_metrics = {
        ("filas", names.geography): "count(*)",
        ("regiones", names.geography): "count(DISTINCT region)",
        ("provincias", names.geography): "count(DISTINCT provincia)",
    }
    report = union_by_name(
        _compute_metrics(per_date, fact_metrics),
        _compute_metrics(
            catalogs.entity.groupBy("cod_entidad").count(), entity_metrics
        ),
        _compute_metrics(catalogs.geography, geography_metrics),
        _compute_metrics(catalogs.product, {("filas", names.product): "count(*)"}),
        _compute_metrics(catalogs.operation, {("filas", names.operation): "count(*)"}),
        _compute_metrics(catalogs.source, {("filas", names.source): "count(*)"}),
    )
    status = (
        when(~col("prueba").isin(*ZERO_TOLERANCE_CHECKS), "INFO")
        .when(col("valor") == 0, "OK")
        .otherwise("FALLA")
    )
    return report.withColumn("resultado", status)


def check_key_constraints(star: Star) -> DataFrame:
    """Check the primary key and unique constraints a database would enforce, plus the fact table's grain.

    ``repetidas`` counts the duplicated key values, and ``sobrantes`` counts the excess rows.
    """
    constraints = [
        (FACTS.name, star.facts, "primaria", ("saldo_sk",)),
        (FACTS.name, star.facts, "grano", FACT_KEYS),
    ]
    for table, catalog, surrogate_key, business_key in zip(
        CATALOG_TABLES, star.catalogs, SURROGATE_KEYS, BUSINESS_KEYS
    ):
        constraints += [
            (table.name, catalog, "primaria", (surrogate_key,)),
            (table.name, catalog, "negocio", business_key),
        ]
    return union_by_name(
        *(
            find_duplicate_keys(df, key_columns).selectExpr(
                f"'{table_name}' AS objeto",
                f"'{key_type}' AS clave",
                f"'{', '.join(key_columns)}' AS columnas",
                "count(*) AS repetidas",
                "coalesce(sum(filas - 1), 0) AS sobrantes",
            )
            for table_name, df, key_type, key_columns in constraints
        )
    )


def combine_validation_results(
    report: DataFrame, key_checks: DataFrame, reconciliation: DataFrame | None = None
) -> DataFrame:
    """Combine ``build_validation_report`` and ``check_key_constraints`` results with an optional staging reconciliation.

    Duplicates on a business key or the grain originate in the sources, so they are informational only.
    """
    status_expr = "CASE WHEN clave != 'primaria' THEN 'INFO' WHEN repetidas = 0 THEN 'OK' ELSE 'FALLA' END AS resultado"
    results = [
        report,
        key_checks.selectExpr(
            "concat('clave_', clave) AS prueba",
            "objeto",
            "repetidas AS valor",
            status_expr,
        ),
    ]
    if reconciliation is not None:
        mismatches = _compute_metrics(
            reconciliation,
            {("periodos_descuadrados", "staging_deposits"): "count_if(cuadre != 'OK')"},
        )
        results.append(
            mismatches.withColumn("resultado", F.expr("if(valor = 0, 'OK', 'FALLA')"))
        )
    return union_by_name(*results)


def source_lineage(star: Star) -> DataFrame:
    """Return the row count and balance per source. Sources without facts report the total catalog row count."""
    totals = star.facts.groupBy("fuente_sk").agg(
        count("*").alias("hechos"), F.sum("saldo_total").alias("saldo")
    )
    catalog_row_count = (
        union_by_name(*(catalog.selectExpr("1") for catalog in star.catalogs))
        .agg(count("*"))
        .scalar()
    )
    return star.catalogs.source.join(totals, "fuente_sk", "left").select(
        "cod_fuente",
        "tipo_tecnologia",
        when(col("cod_fuente") == MASTER_LISTS, "DIMENSIONES")
        .otherwise("TABLA DE HECHOS")
        .alias("alimenta"),
        coalesce("hechos", catalog_row_count).alias("filas_aportadas"),
        "saldo",
        coalesce(format_number(in_millions(col("saldo"), 2), 2), lit("-")).alias(
            "saldo_millones"
        ),
    )


def time_coverage(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the first month, last month and missing months in between, overall and per bank."""
    entity_dates = (
        facts.select("entidad_sk", "tiempo_sk")
        .distinct()
        .withColumn("fecha", date_from_key("tiempo_sk"))
    )
    coverage = (
        entity_dates.filter("fecha IS NOT NULL")
        .join(entities.select("entidad_sk", "cod_entidad"), "entidad_sk", "left")
        .rollup("cod_entidad")
        # collect_set is safe here: the number of distinct dates is bounded by the calendar.
        .agg(
            grouping("cod_entidad").cast("boolean").alias("overall"),
            collect_set("fecha").alias("fechas"),
        )
        .filter("overall OR cod_entidad IS NOT NULL")
        .withColumn("meses", transform("fechas", lambda date: to_month_index(date)))
    )
    missing_months = array_except(
        sequence(array_min("meses"), array_max("meses")), "meses"
    )
    return coverage.select(
        when(col("overall"), "sistema").otherwise("entidad").alias("nivel"),
        "cod_entidad",
        month_label(array_min("fechas")).alias("desde"),
        month_label(array_max("fechas")).alias("hasta"),
        size("fechas").cast("bigint").alias("cortes"),
        size(array_distinct(transform("fechas", lambda date: year(date))))
        .cast("bigint")
        .alias("anios"),
        transform(missing_months, lambda month: month_label(month_start(month))).alias(
            "meses_faltantes"
        ),
    )
