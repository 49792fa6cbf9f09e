"""Publish the derived catalogs, either as a full rebuild or as a merge into the existing tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ledgerstar.catalogs import entity, geography, product
from ledgerstar.catalogs.tables import BUSINESS_KEYS, CATALOG_TABLES, LOANS
from ledgerstar.functions.numbers import zero_if_null
from ledgerstar.operators.checks import require_unique
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import materialize
from ledgerstar.sinks.store import Release, Store, Table, WriteResult
from ledgerstar.sources.records import (
    BANK_NAME_COLUMNS,
    GEOGRAPHY_NAME_COLUMNS,
    PRODUCT_NAME_COLUMNS,
    preaggregate_records,
    with_business_key,
)

log = logging.getLogger(__name__)

ENTITY_MERGE = Table(
    "cat_entity_merge",
    CATALOG_TABLES.entity.columns + ", sk_previo bigint, accion string",
)
GEOGRAPHY_MERGE = Table(
    "cat_geography_merge",
    CATALOG_TABLES.geography.columns + ", sk_previo bigint, accion string",
)
PLACES_WITHOUT_REGION = Table(
    "places_without_region", "provincia string, canton string, filas bigint"
)


def _aggregate_by_bank(records: DataFrame, *extra_columns: str) -> DataFrame:
    # Bank classifications do not depend on the deposit type, and nulling it makes the summary much smaller.
    segment = when(col("cod_operacion") == LOANS, col("producto_origen"))
    return preaggregate_records(
        records.withColumn("producto_origen", segment),
        BANK_NAME_COLUMNS,
        *GEOGRAPHY_NAME_COLUMNS,
        *PRODUCT_NAME_COLUMNS,
        *extra_columns,
    )


def _build_bank_summary(records: DataFrame) -> DataFrame:
    return materialize(_aggregate_by_bank(records), "banks")


def _build_location_summary(records: DataFrame) -> DataFrame:
    summary = preaggregate_records(
        records, GEOGRAPHY_NAME_COLUMNS, *BANK_NAME_COLUMNS, "region_origen"
    )
    return materialize(summary.drop("nombre_comercial", "estado_entidad"), "places")


def build_bank_location_summary(records: DataFrame) -> DataFrame:
    """Aggregate raw ``records`` by bank and location, so a job can derive both catalogs from one summary."""
    summary = with_business_key(
        _aggregate_by_bank(records, "region_origen"), GEOGRAPHY_NAME_COLUMNS
    )
    return materialize(
        summary.drop(*BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS, "producto_origen"),
        "banks-and-places",
    )


def _derive_product_catalog(records: DataFrame) -> DataFrame:
    return product.build_catalog(
        materialize(
            preaggregate_records(records, PRODUCT_NAME_COLUMNS, "cuenta_origen"),
            "products",
        )
    )


def _overwrite_entity_catalog(release: Release, summary: DataFrame) -> WriteResult:
    result = release.replace(CATALOG_TABLES.entity, entity.build_catalog(summary))
    require_unique(result.read(), ["entidad_sk"], BUSINESS_KEYS.entity)
    return result


def _overwrite_geography_catalog(release: Release, summary: DataFrame) -> WriteResult:
    catalog = geography.build_catalog(summary)
    result = release.replace(
        CATALOG_TABLES.geography,
        catalog,
        sin_region=count_if("es_registro_desconocido"),
    )
    log.info(
        "%d of %d cantons have no region", result.measures["sin_region"], result.rows
    )
    return result


def rebuild_entities(release: Release, records: DataFrame) -> WriteResult:
    """Rebuild the bank catalog from raw ``records``."""
    return _overwrite_entity_catalog(release, _build_bank_summary(records))


def rebuild_geography(release: Release, records: DataFrame) -> WriteResult:
    """Rebuild the geography catalog. The ``sin_region`` metric counts the cantons without a region."""
    return _overwrite_geography_catalog(release, _build_location_summary(records))


def rebuild_products(release: Release, records: DataFrame) -> WriteResult:
    """Rebuild the product catalog."""
    return release.replace(CATALOG_TABLES.product, _derive_product_catalog(records))


def rebuild_catalogs(release: Release, records: DataFrame) -> list[WriteResult]:
    """Rebuild the bank, geography and product catalogs."""
    spark = release.spark
    summary, product_result = run_concurrently(
        spark,
        lambda: build_bank_location_summary(records),
        lambda: rebuild_products(release, records),
    )
    results = run_concurrently(
        spark,
        lambda: _overwrite_entity_catalog(release, summary),
        lambda: _overwrite_geography_catalog(release, summary),
    )
    return [*results, product_result]


def updated_entities(stored: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the ``stored`` bank catalog merged with the new banks and legal names in ``summary``."""
    return entity.merge_catalog(stored, entity.derive_classified_versions(summary))


def updated_geography(stored: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the ``stored`` geography catalog with the locations in ``summary`` upserted."""
    return geography.merge_catalog(
        stored, materialize(geography.derive_location_attributes(summary), "places")
    )


def updated_products(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``stored`` product catalog with the new products in raw ``records`` appended."""
    return product.merge_catalog(stored, _derive_product_catalog(records))


def _publish_merge(
    store: Store, catalog: Table, log_table: Table, merged: DataFrame
) -> DataFrame:
    with store.publish(free_replaced=True) as release:
        changes = release.replace(log_table, log_table.cast(merged)).read()
        release.replace(catalog, catalog.cast(changes))
    return changes


def merge_entities(store: Store, records: DataFrame) -> DataFrame:
    """Merge new banks and names into the stored catalog and return it with each row's merge action."""
    table = CATALOG_TABLES.entity
    return _publish_merge(
        store,
        table,
        ENTITY_MERGE,
        updated_entities(store.read(table), _build_bank_summary(records)),
    )


def merge_geography(store: Store, records: DataFrame) -> DataFrame:
    """Upsert locations into the stored catalog and return it with each row's merge action."""
    table = CATALOG_TABLES.geography
    return _publish_merge(
        store,
        table,
        GEOGRAPHY_MERGE,
        updated_geography(store.read(table), _build_location_summary(records)),
    )


def report_missing_regions(
    store: Store, records: DataFrame, catalog: DataFrame
) -> WriteResult:
    """Write the locations in raw ``records`` that have no region in ``catalog``, for a data steward to resolve."""
    locations = geography.find_missing_regions(
        preaggregate_records(records, GEOGRAPHY_NAME_COLUMNS), catalog
    )
    result = store.replace(
        PLACES_WITHOUT_REGION, locations, records=zero_if_null(F.sum("filas"))
    )
    log.info(
        "%d records in %d places have no region",
        result.measures["records"],
        result.rows,
    )
    return result
