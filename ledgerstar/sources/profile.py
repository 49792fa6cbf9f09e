"""Data quality profiling of the raw sources before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

from ledgerstar.catalogs.tables import EXTRACT, SHEETS, STAGING
from ledgerstar.functions.text import has_consecutive_whitespace
from ledgerstar.operators.frames import literal_rows, union_by_name
from ledgerstar.sources.records import LOAN_BALANCE_COMPONENTS, with_clean_names

# Maps each profiled field to its column in the raw records.
PROFILED_FIELDS = {
    "fecha_corte": "fecha_corte",
    "entidad": "entidad_origen",
    "provincia": "provincia_origen",
    "canton": "canton_origen",
    "producto": "producto_origen",
    "saldo_total": "saldo_total",
}

NATURAL_KEY = ("fecha_corte", "nombre_entidad", "provincia", "canton", "producto")


def profile_data_quality(records_df: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values, values with consecutive whitespace and negatives per source and field.

    A single scan computes value counts; the checks then run on the distinct values instead of every record.
    """
    columns = list(PROFILED_FIELDS.values())
    field_name = coalesce(
        *(when(grouping(column) == 0, name) for name, column in PROFILED_FIELDS.items())
    )
    value_counts_df = (
        records_df.groupingSets(
            [["cod_fuente", column] for column in columns], "cod_fuente", *columns
        )
        .agg(field_name.alias("campo"), count("*").alias("n"))
        .select(
            "cod_fuente",
            "campo",
            "n",
            coalesce(*(col(c).cast("string") for c in columns)).alias("valor"),
        )
    )
    # Add zero counts so that empty sources still appear in the profile.
    sources = (STAGING, SHEETS, EXTRACT)
    zero_counts_df = literal_rows(
        records_df.sparkSession,
        "cod_fuente string, campo string, n bigint",
        (
            {"cod_fuente": source, "campo": name, "n": 0}
            for source in sources
            for name in PROFILED_FIELDS
        ),
    )
    value = col("valor")

    def count_where(condition):
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        union_by_name(value_counts_df, zero_counts_df)
        .groupBy("cod_fuente", "campo")
        .agg(
            F.sum("n").alias("filas"),
            count_where(value.isNull()).alias("nulos"),
            count(value).alias("distintos"),
            count_where(has_consecutive_whitespace(value)).alias("espacios_dobles"),
            count_where((col("campo") == "saldo_total") & value.startswith("-")).alias(
                "negativos"
            ),
        )
    )


def find_key_collisions(loans_df: DataFrame) -> DataFrame:
    """Find candidate natural keys shared by multiple raw loan records. ``variantes`` is 1 for exact duplicates."""
    variants_df = (
        with_clean_names(loans_df)
        .groupBy(*NATURAL_KEY, *LOAN_BALANCE_COMPONENTS, "saldo_total")
        .count()
    )
    return (
        variants_df.groupBy(*NATURAL_KEY)
        .agg(
            F.sum("count").alias("filas"),
            count("*").alias("variantes"),
            F.min("saldo_total").alias("saldo_min"),
            F.max("saldo_total").alias("saldo_max"),
        )
        .filter("filas > 1")
    )
