"""Jobs that build, merge and query the master catalogs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.catalogs import entity, geography, publish
from ledgerstar.catalogs.tables import CATALOG_TABLES, cast_to_schema
from ledgerstar.plans.locations import target_store
from ledgerstar.sinks.store import Release, Store, Table, WriteResult
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.sources.records import (
    BANK_NAME_COLUMNS,
    GEOGRAPHY_NAME_COLUMNS,
    PRODUCT_NAME_COLUMNS,
    conform,
    from_deposits,
    preaggregate_records,
)
from ledgerstar.sources.tables import read_table
from ledgerstar.warehouse import keys
from ledgerstar.warehouse.star import build_calendar


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return BalanceSources.read(spark, data_dir).records()


def _rebuild_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    rebuild: Callable[[Release, DataFrame], WriteResult],
) -> DataFrame:
    with target_store(spark, target).publish(free_replaced=True) as release:
        return rebuild(release, _read_records(spark, data_dir)).read()


def _seed_target_store(
    spark: SparkSession, data_dir: str, target: str | None, table: Table
) -> Store:
    """Return the target store, seeding ``table`` from the master system's catalog if it is missing."""
    store = target_store(spark, target)
    if not store.latest().holds(table):
        store.replace(
            table, cast_to_schema(table, read_table(spark, data_dir, table.name))
        )
    return store


def entity_name_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bank name variant in staging with its trade name, legal status and code.

    Banks report their names with inconsistent prefixes, legal forms and whitespace. This list lets a data steward
    check which variants resolve to the same bank.
    """
    return entity.count_name_variants(read_table(spark, data_dir, "staging_deposits"))


def calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates on which valid balances were reported.

    A date is included if at least one of its records has a bank and a non-negative balance. Gaps are not filled.
    """
    return build_calendar(keys.get_valid_dates(_read_records(spark, data_dir)))


def entity_versions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each bank's legal names, with validity ranges.

    A version starts on the first date that a name is reported and ends the day before the next one starts. After a
    liquidation or name change, older facts therefore keep the name they were reported under.
    """
    return entity.derive_versions(
        preaggregate_records(_read_records(spark, data_dir), BANK_NAME_COLUMNS)
    )


def entity_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify banks by their cumulative share of total deposits.

    In descending order of deposits, banks within the first 70 percent are GRANDE, those within 90 percent
    MEDIANO, and the rest PEQUENO.
    """
    deposits = from_deposits(read_table(spark, data_dir, "staging_deposits"))
    return entity.classify_size(
        preaggregate_records(deposits, BANK_NAME_COLUMNS, "cod_operacion")
    )


def entity_business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's loan mix and dominant line of business.

    The profile is the largest line of business if it makes up at least half of the bank's loans; otherwise
    it is MIXTO. Profiles make default rates comparable between banks.
    """
    return entity.classify_business_profile(
        preaggregate_records(
            BalanceSources.read(spark, data_dir).loans(),
            BANK_NAME_COLUMNS,
            *PRODUCT_NAME_COLUMNS,
        )
    )


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provinces and cantons in which each bank reports, and classify its geographic coverage.

    A bank is LOCAL with up to 4 provinces, REGIONAL with up to 14, and NACIONAL beyond that.
    """
    return entity.classify_coverage(
        preaggregate_records(
            _read_records(spark, data_dir), BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS
        )
    )


def entity_catalog_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the versioned bank catalog.

    This bootstraps a master catalog where none exists. All versions of a bank share its size, profile and coverage.
    Surrogate keys are regenerated, so use ``entity_catalog_merge`` instead once facts reference the catalog.
    """
    return _rebuild_catalog(spark, data_dir, target, publish.rebuild_entities)


def geography_catalog_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the catalog of cantons.

    Each province gets the most frequent region in its deposit records, and its canton with the highest total balance
    is flagged as principal. The banking level is based on the number of distinct legal names reporting in a canton.
    """
    return _rebuild_catalog(spark, data_dir, target, publish.rebuild_geography)


def product_catalog_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the catalog of loan segments and deposit types.

    Term deposits are identified by name and assigned a term range in days; all others are demand deposits.
    """
    return _rebuild_catalog(spark, data_dir, target, publish.rebuild_products)


def entity_catalog_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new banks and legal names into the stored catalog and return it with each row's merge action.

    Existing surrogate keys never change, so loaded facts stay valid. A new name is added (INSERT) only if it starts
    after the stored history, whose open versions are then closed (CLOSE). The merge is idempotent.
    """
    store = _seed_target_store(spark, data_dir, target, CATALOG_TABLES.entity)
    return publish.merge_entities(store, _read_records(spark, data_dir)).select(
        "cod_entidad",
        "version",
        "sk_previo",
        "nombre_entidad",
        "estado_entidad",
        "fecha_inicio_vig",
        "fecha_fin_vig",
        "es_vigente",
        "accion",
    )


def geography_catalog_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the reported cantons into the stored catalog and return it with each row's merge action.

    Keys and spellings are preserved, while region, banking level, bank count and the principal flag are
    updated. Cantons that are no longer reported are retained because historical facts may reference them.
    """
    store = _seed_target_store(spark, data_dir, target, CATALOG_TABLES.geography)
    return publish.merge_geography(store, _read_records(spark, data_dir)).select(
        "cod_geografia",
        "sk_previo",
        "provincia",
        "canton",
        *geography.TRACKED_COLUMNS,
        "accion",
    )


def entity_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the bank version valid on the date of each staged balance, flagging unmatched rows and overlaps.

    The result shows why a load rejects a bank: ``unknown_code`` if it is not in the catalog, ``no_version`` if no
    version covers the date. If versions overlap, the highest is used.
    """
    return keys.lookup_staged_bank_versions(
        read_table(spark, data_dir, "staging_deposits"),
        read_table(spark, data_dir, "cat_entity"),
    )


def entity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each bank with multiple versions, flagging gaps, overlaps and empty ranges.

    Gaps cause the load to reject balances and overlaps make lookups ambiguous, so they must be fixed at the source.
    """
    return entity.audit_version_history(read_table(spark, data_dir, "cat_entity"))


def loan_region_enrich(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich loan records, which have no region, with the region of their canton.

    No records are dropped. Those with an unknown canton get the region NO DEFINIDA, and the unmatched locations
    are written to a separate table so that they can be added to the catalog.
    """
    loans = BalanceSources.read(spark, data_dir).loans(reused=True)
    catalog = read_table(spark, data_dir, "cat_geography")
    publish.report_missing_regions(target_store(spark, target), loans, catalog)
    return geography.with_region(conform(loans), catalog).select(
        "cod_fuente",
        "fecha_corte",
        "cod_entidad",
        "provincia",
        "canton",
        "cod_geografia",
        "cod_producto",
        "saldo_total",
        "region",
        "en_catalogo",
    )
