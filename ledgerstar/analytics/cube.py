"""Denormalize the star schema into one wide table.

Balances are semi-additive month-end snapshots: they can be summed across banks, locations and products, but not time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerstar.catalogs.tables import SURROGATE_KEYS, Catalogs
from ledgerstar.functions.dates import is_date_key, date_from_key, period_fields
from ledgerstar.operators.lookup import lookup
from ledgerstar.runtime.sizes import estimated_bytes
from ledgerstar.warehouse.star import (
    CALENDAR,
    DIMENSIONS,
    FACT_KEYS,
    FACT_MEASURES,
    Star,
)

ASSETS, LIABILITIES = "ACTIVO", "PASIVO"

_ATTRIBUTES = Catalogs(
    entity=(
        "cod_entidad",
        "nombre_comercial AS entidad",
        "estado_entidad",
        "grupo_tamanio",
        "perfil_negocio",
        "cobertura_geo",
    ),
    geography=("region", "provincia", "canton", "nivel_bancarizacion"),
    product=(
        "familia",
        "subfamilia",
        "nombre_producto",
        "cuenta_contable",
        "boolean(es_a_la_vista) AS es_a_la_vista",
    ),
    operation=("nombre_operacion", "naturaleza"),
    source=("tipo_tecnologia AS fuente_tecnologia", "nombre_fuente", "cod_fuente"),
)


def flatten(star: Star) -> DataFrame:
    """Enrich the facts with attributes from all six dimensions, dropping facts with an unresolved key.

    Spark pushes column pruning down to the scans. Dimensions are joined smallest first, so a filter on a
    small dimension reduces the facts before they are shuffled for a join with a large one.
    """
    period_columns = {"fecha": date_from_key("tiempo_sk"), **period_fields("tiempo_sk")}
    # Reuse anio_mes if it is already stored, so filters on it benefit from partition pruning.
    derived_columns = {
        name: column
        for name, column in period_columns.items()
        if name not in star.facts.columns
    }
    df = star.facts.filter(is_date_key("tiempo_sk"))
    dimensions = {
        key: catalog.selectExpr(key, *attributes)
        for key, catalog, attributes in zip(SURROGATE_KEYS, star.catalogs, _ATTRIBUTES)
    }
    for key in sorted(dimensions, key=lambda key: estimated_bytes(dimensions[key])):
        df = lookup(df, dimensions[key], key, "inner")
    attribute_names = [
        attribute.rpartition(" ")[2]
        for attributes in _ATTRIBUTES
        for attribute in attributes
    ]
    return df.withColumns(derived_columns).selectExpr(
        "saldo_sk", *period_columns, *attribute_names, *FACT_MEASURES
    )


def build_cube(star: Star) -> DataFrame:
    """Build the analytics cube: the output of ``flatten`` without the ``cod_fuente`` column."""
    return flatten(star).drop("cod_fuente")


def build_cube_sql(fact_table: str, qualify_name: Callable[[str], str]) -> str:
    """Return the SQL equivalent of ``build_cube`` over ``fact_table``, resolving dimensions with ``qualify_name``."""
    attribute_exprs = [
        attribute
        for attributes in _ATTRIBUTES
        for attribute in attributes
        if attribute != "cod_fuente"
    ]
    period_columns = [
        f"facts.{name}" if name == "anio_mes" else name
        for name in period_fields("tiempo_sk")
    ]
    joins = (
        f"JOIN {qualify_name(table.name)} USING ({key})"
        for table, key in zip((CALENDAR, *DIMENSIONS), FACT_KEYS)
    )
    columns = ", ".join(
        ["saldo_sk", "fecha", *period_columns, *attribute_exprs, *FACT_MEASURES]
    )
    return f"SELECT {columns} FROM {fact_table} AS facts {' '.join(joins)}"


def sum_for_operation(side: str, measure: str = "saldo_total") -> Column:
    """Sum ``measure`` over one side of the balance sheet. The result is null if that side has no rows."""
    return F.sum(when(col("naturaleza") == side, col(measure)))


def filter_by_operation(cube: DataFrame, side: str) -> DataFrame:
    """Filter the cube to one side of the balance sheet."""
    return cube.filter(col("naturaleza") == side)
