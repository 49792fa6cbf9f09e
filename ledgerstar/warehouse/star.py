"""Star schema table definitions and readers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerstar.catalogs.tables import CATALOG_TABLES, Catalogs
from ledgerstar.functions.dates import (
    date_key,
    is_date_key,
    date_from_key,
    month_key_range,
    period_fields,
)
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sources.tables import SCHEMAS, read_table

_DIMENSION_NAMES = (
    "dim_entidad",
    "dim_geografia",
    "dim_producto",
    "dim_tipo_operacion",
    "dim_fuente_datos",
)
DIMENSIONS = Catalogs(
    *(
        replace(table, name=name)
        for table, name in zip(CATALOG_TABLES, _DIMENSION_NAMES)
    )
)

CALENDAR = Table(
    "dim_tiempo",
    """tiempo_sk int, fecha date, anio smallint, semestre smallint, trimestre smallint, mes smallint,
    nombre_mes string, nombre_mes_corto string, anio_mes string, etiqueta_trim string,
    dia_del_mes smallint, es_fin_trimestre boolean, es_fin_anio boolean, es_cierre_fiscal boolean""",
)
# anio_mes is null when tiempo_sk is not a valid date key.
FACTS = Table(
    "fact_balances",
    SCHEMAS["fact_balances"] + ", anio_mes string",
    partition="anio_mes",
)
# Quarantined records keep their raw source values and all measures so they can be reprocessed later.
REJECTS = Table(
    "rejects",
    """motivo string, cod_fuente string, fecha_corte date, nombre_entidad string, cod_entidad string,
    cod_geografia string, cod_producto string, saldo_total decimal(20,2), cod_operacion string,
    entidad_origen string, provincia_origen string, canton_origen string, producto_origen string,
    saldo_por_vencer decimal(20,2), saldo_no_devenga decimal(20,2), saldo_vencido decimal(20,2),
    numero_cuentas bigint, numero_clientes bigint""",
)
# Columns a data steward needs to review a rejected record.
REJECT_SUMMARY_COLUMNS = (
    "motivo",
    "cod_fuente",
    "fecha_corte",
    "nombre_entidad",
    "cod_entidad",
    "cod_geografia",
    "cod_producto",
    "saldo_total",
)

FACT_KEYS = (
    "tiempo_sk",
    "entidad_sk",
    "geografia_sk",
    "producto_sk",
    "tipo_operacion_sk",
    "fuente_sk",
)
FACT_MEASURES = (
    "saldo_total",
    "saldo_por_vencer",
    "saldo_no_devenga",
    "saldo_vencido",
    "saldo_improductivo",
    "numero_cuentas",
    "numero_clientes",
    "saldo_promedio_cliente",
)


@dataclass(frozen=True)
class Star:
    """A fact table and its five catalog dimensions. Calendar fields are derived from ``tiempo_sk`` without a join."""

    facts: DataFrame
    catalogs: Catalogs[DataFrame]

    def during(self, first_month: str, last_month: str | None = None) -> Star:
        """Filter the facts to an inclusive ``yyyy-MM`` range, using predicates that push down to the scan."""
        last_month = last_month or first_month
        facts = self.facts.filter(
            col("tiempo_sk").between(
                month_key_range(first_month)[0], month_key_range(last_month)[1]
            )
        )
        if FACTS.partition in facts.columns:
            facts = facts.filter(col(FACTS.partition).between(first_month, last_month))
        return replace(self, facts=facts)

    def dates(self) -> DataFrame:
        """Return the distinct valid fact dates as ``fecha_corte``."""
        return (
            self.facts.select("tiempo_sk")
            .distinct()
            .select(date_from_key("tiempo_sk").alias("fecha_corte"))
            .dropna()
        )


def read_warehouse(
    spark: SparkSession, location: str, *table_names: str
) -> list[DataFrame]:
    """Read facts or catalogs by name from the latest load at ``location``, falling back to plain tables there."""
    snapshot = Store(spark, location).latest()
    if not snapshot.holds(FACTS):
        return [read_table(spark, location, name) for name in table_names]
    tables_by_name = {
        catalog.name: dimension
        for catalog, dimension in zip(CATALOG_TABLES, DIMENSIONS)
    }
    tables_by_name[FACTS.name] = FACTS
    return [snapshot.read(tables_by_name[name]) for name in table_names]


def read_star(spark: SparkSession, location: str) -> Star:
    """Read the star schema at ``location``, either a load target or a folder of plain tables."""
    facts, *catalogs = read_warehouse(
        spark, location, FACTS.name, *(table.name for table in CATALOG_TABLES)
    )
    return Star(facts, Catalogs(*catalogs))


def open_star_store(spark: SparkSession, target: str) -> Store:
    """Open the store at ``target``. Fail if it has no star schema, so a mistyped path is not read as empty."""
    store = Store(spark, target)
    if not store.latest().holds(FACTS):
        raise CheckFailed(f"no star has been loaded or adopted at {target}")
    return store


def with_month(facts: DataFrame) -> DataFrame:
    """Add the month partition column."""
    month = when(is_date_key("tiempo_sk"), period_fields("tiempo_sk")[FACTS.partition])
    return facts.withColumn(FACTS.partition, month)


def repartition_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance facts to write few files per month, splitting large months across tasks."""
    return with_month(facts).hint("rebalance", FACTS.partition)


def build_calendar(dated: DataFrame) -> DataFrame:
    """Build the calendar dimension from the distinct ``fecha_corte`` values in ``dated``."""
    days = (
        dated.selectExpr("fecha_corte AS fecha")
        .distinct()
        .withColumn("tiempo_sk", date_key("fecha"))
    )
    calendar = days.withColumns(period_fields("tiempo_sk")).selectExpr(
        "*",
        "left(nombre_mes, 3) AS nombre_mes_corto",
        "day(fecha) AS dia_del_mes",
        "mes % 3 = 0 AS es_fin_trimestre",
        "mes = 12 AS es_fin_anio",
        "mes = 12 AS es_cierre_fiscal",
    )
    return CALENDAR.cast(calendar)
