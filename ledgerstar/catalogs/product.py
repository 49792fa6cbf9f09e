"""Product catalog with the hierarchy family > subfamily > product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, when

from ledgerstar.catalogs.tables import CATALOG_TABLES, DEPOSITS
from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.functions.text import empty_to_null, fold_accents, map_lookup, strip
from ledgerstar.operators.frames import union_by_name
from ledgerstar.operators.ordered import with_row_number

# Maps each term deposit name (without accents) to its minimum and maximum term in days.
DEPOSIT_TERMS = {
    "De 1 a 30 dias": [1, 30],
    "De 31 a 90 dias": [31, 90],
    "De 91 a 180 dias": [91, 180],
    "De 181 A 360 dias": [181, 360],
    "De mas De 361 dias": [361, None],
}
FIRST_DEPOSIT_POSITION = 100


def build_catalog(summary: DataFrame) -> DataFrame:
    """Build one catalog row per product from records aggregated by product and ``cuenta_origen``."""
    products = (
        summary.filter("cod_producto IS NOT NULL")
        .groupBy("cod_producto", (col("cod_operacion") == DEPOSITS).alias("is_deposit"))
        .agg(
            F.min("producto").alias("nombre_producto"),
            F.min(empty_to_null(strip("cuenta_origen"))).alias("cuenta_contable"),
        )
    )
    is_deposit = col("is_deposit")
    term = col("term")
    products = with_row_number(products, "place", ["is_deposit", "nombre_producto"])
    loan_product_count = products.agg(count_if(~is_deposit)).scalar()
    deposit_offset = when(
        is_deposit, FIRST_DEPOSIT_POSITION - 1 - loan_product_count
    ).otherwise(0)
    subfamily = (
        when(~is_deposit, concat(lit("CREDITO "), "nombre_producto"))
        .when(term.isNotNull(), "PLAZO FIJO")
        .otherwise("A LA VISTA")
    )
    enriched = products.withColumn(
        "term",
        when(is_deposit, map_lookup(fold_accents("nombre_producto"), DEPOSIT_TERMS)),
    ).withColumns(
        {
            "familia": when(is_deposit, "DEPOSITO").otherwise("CARTERA"),
            "subfamilia": subfamily,
            "es_a_la_vista": is_deposit & term.isNull(),
            "plazo_dias_min": term[0],
            "plazo_dias_max": term[1],
            "orden_presentacion": col("place") + deposit_offset,
        }
    )
    return CATALOG_TABLES.product.cast(
        with_row_number(enriched, "producto_sk", ["orden_presentacion", "is_deposit"])
    )


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` products with new codes, assigning surrogate keys. ``existing`` rows are unchanged."""
    max_key = existing.agg(zero_if_null(F.max("producto_sk"))).scalar()
    inserts = with_row_number(
        incoming.join(existing, "cod_producto", "anti"), "_serial", ["producto_sk"]
    )
    return CATALOG_TABLES.product.cast(
        union_by_name(
            existing, inserts.withColumn("producto_sk", max_key + col("_serial"))
        )
    )
