"""Schemas of the five master catalogs, and seed data for the two static ones."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions.numbers import is_flag_set
from ledgerstar.operators.frames import literal_rows
from ledgerstar.sinks.store import Table
from ledgerstar.sources.tables import SCHEMAS, read_table

T = TypeVar("T")


class Catalogs(NamedTuple, Generic[T]):
    """Container with one value per catalog, usually a DataFrame."""

    entity: T
    geography: T
    product: T
    operation: T
    source: T

    def map(self, function: Callable) -> Catalogs:
        """Apply ``function`` to each catalog's value."""
        return Catalogs(*map(function, self))


CATALOG_TABLES = Catalogs(
    entity=Table(
        "cat_entity",
        """entidad_sk bigint, cod_entidad string, version int, fecha_inicio_vig date, fecha_fin_vig date,
        es_vigente boolean, nombre_entidad string, nombre_comercial string, estado_entidad string,
        grupo_tamanio string, perfil_negocio string, cobertura_geo string, num_provincias bigint,
        num_cantones bigint, fecha_alta date""",
    ),
    geography=Table(
        "cat_geography",
        """geografia_sk bigint, cod_geografia string, canton string, provincia string, region string,
        nivel_bancarizacion string, num_entidades_presentes bigint, es_canton_principal boolean,
        es_registro_desconocido boolean""",
    ),
    product=Table(
        "cat_product",
        """producto_sk bigint, cod_producto string, nombre_producto string, familia string,
        subfamilia string, cuenta_contable string, es_a_la_vista boolean, plazo_dias_min int,
        plazo_dias_max int, orden_presentacion int""",
    ),
    operation=Table("cat_operation", SCHEMAS["cat_operation"]),
    source=Table("cat_source", SCHEMAS["cat_source"]),
)
SURROGATE_KEYS = Catalogs(
    "entidad_sk", "geografia_sk", "producto_sk", "tipo_operacion_sk", "fuente_sk"
)
BUSINESS_KEYS = Catalogs(
    ("cod_entidad", "version"),
    ("cod_geografia",),
    ("cod_producto",),
    ("cod_operacion",),
    ("cod_fuente",),
)

# Codes for the two operation types (balance sheet sides) and the four source systems.
LOANS, DEPOSITS = "COL", "CAP"
STAGING = "F1_POSTGRES"
MASTER_LISTS = "F2_MYSQL"
SHEETS = "F3_EXCEL"
EXTRACT = "F4_CSV"

UNKNOWN_REGION = "NO DEFINIDA"

_OPERATIONS = (
    (1, LOANS, "COLOCACION", "ACTIVO"),
    (2, DEPOSITS, "CAPTACION", "PASIVO"),
)
_SOURCES = (
    (1, STAGING, "Depósitos en staging", "PostgreSQL"),
    (2, MASTER_LISTS, "Catálogos maestros", "MySQL"),
    (3, SHEETS, "Libros de cartera", "Excel XLSX"),
    (4, EXTRACT, "Extracto de cartera", "CSV"),
)
_FLAG_COLUMNS = ("es_vigente", "es_canton_principal", "es_registro_desconocido")


def read_catalogs(spark: SparkSession, data_dir: str) -> Catalogs[DataFrame]:
    """Read the master system's five catalogs as-is from ``data_dir``."""
    return CATALOG_TABLES.map(lambda table: read_table(spark, data_dir, table.name))


def cast_to_schema(table: Table, catalog: DataFrame) -> DataFrame:
    """Cast a master system catalog to ``table``'s schema, converting 0/1 flags to booleans."""
    flags = {flag: is_flag_set(flag) for flag in _FLAG_COLUMNS if flag in table.types}
    return table.cast(catalog.withColumns(flags))


def _create_static_catalog(
    spark: SparkSession, table: Table, rows: tuple[tuple, ...]
) -> DataFrame:
    return literal_rows(
        spark, table.columns, (dict(zip(table.types, row)) for row in rows)
    )


def build_default_operations(spark: SparkSession) -> DataFrame:
    """Build the default operation catalog for a warehouse that has no master system yet."""
    return _create_static_catalog(spark, CATALOG_TABLES.operation, _OPERATIONS)


def build_default_sources(spark: SparkSession) -> DataFrame:
    """Build the default source catalog for a warehouse that has no master system yet."""
    return _create_static_catalog(spark, CATALOG_TABLES.source, _SOURCES)
