"""Geography catalog with the hierarchy region > province > canton."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ledgerstar.catalogs.tables import CATALOG_TABLES, UNKNOWN_REGION
from ledgerstar.functions.numbers import bucketize, is_flag_set, zero_if_null
from ledgerstar.functions.text import to_business_code, clean_text_or_null
from ledgerstar.operators.frames import last_per_key, union_by_name
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.operators.ordered import with_row_number
from ledgerstar.runtime.scratch import materialize

# Maximum number of banks per canton for each banking level.
BANKING_LEVEL_THRESHOLDS = {"BAJA": 3, "MEDIA": 9}
HIGHEST_BANKING_LEVEL = "ALTA"

# Columns that a merge compares and updates. Location names keep their existing spelling.
TRACKED_COLUMNS = (
    "region",
    "nivel_bancarizacion",
    "num_entidades_presentes",
    "es_canton_principal",
)


def derive_location_attributes(summary: DataFrame) -> DataFrame:
    """Derive one row per location from records aggregated by bank, location and ``region_origen``.

    Only deposit records include a region, and it can be wrong, so each province is assigned its most
    frequent region. The principal canton of a province is the one with the highest total balance.
    """
    with_location = summary.filter("cod_geografia IS NOT NULL")
    locations = with_location.groupBy("cod_geografia").agg(
        F.min(struct("provincia", "canton")).alias("shown"),
        zero_if_null(F.sum("saldo_total")).alias("volumen"),
        count_distinct("nombre_entidad").alias("num_entidades_presentes"),
    )
    locations = materialize(
        locations.select(
            "*", "shown.*", to_business_code("shown.provincia").alias("cod_provincia")
        ),
        "places",
    )

    regions = (
        with_location.groupBy(
            "cod_geografia", clean_text_or_null("region_origen").alias("region")
        )
        .agg(F.sum("filas").alias("filas"))
        .filter("region IS NOT NULL")
        .join(locations, "cod_geografia")
        .groupBy("cod_provincia", "region")
        .agg(F.sum("filas").alias("filas"))
        .groupBy("cod_provincia")
        .agg(min_by("region", struct(-col("filas"), "region")).alias("region"))
    )
    principal_cantons = locations.groupBy("cod_provincia").agg(
        min_by(
            "cod_geografia", struct(-col("volumen"), "canton", "cod_geografia")
        ).alias("principal")
    )
    provinces = principal_cantons.join(regions, "cod_provincia", "left").fillna(
        {"region": UNKNOWN_REGION}
    )
    enriched = lookup(
        locations, materialize_lookup(provinces, "provinces"), "cod_provincia"
    )
    return enriched.select(
        "cod_geografia",
        "canton",
        "provincia",
        "region",
        bucketize(
            col("num_entidades_presentes"),
            BANKING_LEVEL_THRESHOLDS,
            HIGHEST_BANKING_LEVEL,
        ).alias("nivel_bancarizacion"),
        "num_entidades_presentes",
        (col("cod_geografia") == col("principal")).alias("es_canton_principal"),
        (col("region") == UNKNOWN_REGION).alias("es_registro_desconocido"),
    )


def build_catalog(summary: DataFrame) -> DataFrame:
    """Build the full catalog, assigning surrogate keys from 1 in business key order."""
    return CATALOG_TABLES.geography.cast(
        with_row_number(
            derive_location_attributes(summary), "geografia_sk", ["cod_geografia"]
        )
    )


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` locations into the ``existing`` catalog, preserving its surrogate keys.

    ``accion`` is INSERT, UPDATE or SAME, or RETAIN for a location missing from ``incoming``.
    """
    max_key = existing.agg(zero_if_null(F.max("geografia_sk"))).scalar()
    inserts = with_row_number(
        incoming.join(existing, "cod_geografia", "anti"), "_serial", ["cod_geografia"]
    ).withColumns({"geografia_sk": max_key + col("_serial"), "accion": lit("INSERT")})

    update_columns = (*TRACKED_COLUMNS, "es_registro_desconocido")
    updates = incoming.select("cod_geografia", struct(*update_columns).alias("_fresh"))
    is_unchanged = struct(*TRACKED_COLUMNS).eqNullSafe(
        struct(*(f"_fresh.{name}" for name in TRACKED_COLUMNS))
    )
    updated_existing = (
        existing.withColumn(
            "es_canton_principal",
            coalesce(is_flag_set("es_canton_principal"), lit(False)),
        )
        .join(updates, "cod_geografia", "left")
        .withColumns(
            {
                **{name: coalesce(f"_fresh.{name}", name) for name in update_columns},
                "sk_previo": col("geografia_sk"),
                "accion": when(isnull("_fresh"), "RETAIN")
                .when(is_unchanged, "SAME")
                .otherwise("UPDATE"),
            }
        )
    )
    return union_by_name(updated_existing, inserts).select(
        *CATALOG_TABLES.geography.types, "sk_previo", "accion"
    )


def with_region(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich conformed records with their canton's ``region`` and an ``en_catalogo`` match flag."""
    catalog_regions = catalog.select("cod_geografia", "geografia_sk", "region")
    regions = last_per_key(catalog_regions, ["cod_geografia"], ["geografia_sk"]).drop(
        "geografia_sk"
    )
    return lookup(records, regions, "cod_geografia").withColumns(
        {
            "region": coalesce("region", lit(UNKNOWN_REGION)),
            "en_catalogo": isnotnull("region"),
        }
    )


def find_missing_regions(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the locations in ``summary`` whose region is unknown, with their record counts (``filas``)."""
    without_region = with_region(summary, catalog).filter(
        col("region") == UNKNOWN_REGION
    )
    return without_region.groupBy("provincia", "canton").agg(
        F.sum("filas").alias("filas")
    )
