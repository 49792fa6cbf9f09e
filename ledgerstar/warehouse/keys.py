"""Resolve surrogate keys for raw records and split them into facts and rejects.

Catalogs are matched against the distinct raw names rather than every record. The records are then joined to
three lookup tables, which avoids per-record regex evaluation, shuffles and join fan-out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from ledgerstar.catalogs.tables import Catalogs
from ledgerstar.functions.dates import date_key
from ledgerstar.functions.numbers import MONEY_TYPE, zero_if_null, divide_by_count
from ledgerstar.operators.frames import distinct_values, union_by_name
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.operators.parking import TASK_COLUMN, park
from ledgerstar.operators.versions import lookup_ranges, prune_ranges, version_ranges
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import materialize
from ledgerstar.runtime.sizes import fits_broadcast
from ledgerstar.sources.records import (
    BANK_NAME_COLUMNS,
    MEASURES,
    GEOGRAPHY_NAME_COLUMNS,
    PRODUCT_NAME_COLUMNS,
    with_business_key,
    with_clean_names,
)
from ledgerstar.warehouse.star import FACT_KEYS, FACT_MEASURES, REJECTS

PRODUCT_OF_SOURCE = (*PRODUCT_NAME_COLUMNS, "cod_fuente")

# Reject reasons and their conditions, in evaluation order.
QUALITY_TESTS = {
    "no_date": "fecha_corte IS NULL",
    "no_entity": "cod_entidad IS NULL",
    "bad_balance": "saldo_total IS NULL OR saldo_total < 0",
}
CATALOG_TESTS = {
    "no_version": "entidad_sk IS NULL",
    "no_geography": "geografia_sk IS NULL",
    "no_product": "producto_sk IS NULL",
    "no_catalog": "tipo_operacion_sk IS NULL OR fuente_sk IS NULL",
}


class DistinctKeyValues(NamedTuple):
    """Distinct join key values in the raw records. ``dates`` are listed per ``cod_fuente``."""

    banks: DataFrame
    dates: DataFrame
    places: DataFrame
    products: DataFrame


def find_distinct_key_values(records: DataFrame) -> DistinctKeyValues:
    """Find the distinct raw names and dates in ``records`` in a single pass."""
    return DistinctKeyValues(
        *distinct_values(
            records,
            BANK_NAME_COLUMNS,
            ["fecha_corte", "cod_fuente"],
            GEOGRAPHY_NAME_COLUMNS,
            PRODUCT_OF_SOURCE,
        )
    )


def _with_surrogate_key(
    rows: DataFrame, catalog: DataFrame, business_key: str, key: str
) -> DataFrame:
    """Add the surrogate ``key`` from ``catalog``, using the latest one if a business key is duplicated."""
    return rows.join(
        catalog.groupBy(business_key).agg(F.max(key).alias(key)), business_key, "left"
    )


def _build_bank_version_lookup(
    spellings: DataFrame, dates: DataFrame, catalog: DataFrame, *attributes: str
) -> DataFrame:
    """Map each raw bank name to its business key and the version valid in each range of ``dates``."""
    ranges = version_ranges(
        catalog, "cod_entidad", dates, ["version", "entidad_sk", *attributes]
    )
    return (
        with_business_key(spellings, BANK_NAME_COLUMNS)
        .select(*BANK_NAME_COLUMNS, "cod_entidad")
        .join(ranges, "cod_entidad", "left")
    )


def _build_geography_lookup(
    spellings: DataFrame, catalogs: Catalogs[DataFrame]
) -> DataFrame:
    keyed = with_business_key(spellings, GEOGRAPHY_NAME_COLUMNS).select(
        *GEOGRAPHY_NAME_COLUMNS, "cod_geografia"
    )
    return _with_surrogate_key(
        keyed, catalogs.geography, "cod_geografia", "geografia_sk"
    )


def _build_product_lookup(
    spellings: DataFrame, catalogs: Catalogs[DataFrame]
) -> DataFrame:
    keyed = _with_surrogate_key(
        with_business_key(spellings, PRODUCT_NAME_COLUMNS),
        catalogs.product,
        "cod_producto",
        "producto_sk",
    )
    keyed = _with_surrogate_key(
        keyed, catalogs.operation, "cod_operacion", "tipo_operacion_sk"
    )
    return _with_surrogate_key(keyed, catalogs.source, "cod_fuente", "fuente_sk")


def _find_reject_candidates(
    records: DataFrame,
    dates: DataFrame,
    bank_keys: DataFrame,
    geography_keys: DataFrame,
    product_keys: DataFrame,
) -> DataFrame:
    """Return a superset of the raw ``records`` that fail validation.

    Unmatched entries are a small fraction of the large bank and geography lookups. If they and the product lookup
    can be broadcast, they are used to filter out valid records. Otherwise, all records are returned.
    """
    geography_keys = materialize_lookup(
        geography_keys.filter(CATALOG_TESTS["no_geography"]).selectExpr(
            *GEOGRAPHY_NAME_COLUMNS, "true AS _no_place"
        ),
        "gaps",
    )
    bank_keys = prune_ranges(bank_keys.filter(CATALOG_TESTS["no_version"]), dates).drop(
        "cod_entidad", "entidad_sk"
    )
    bank_keys = materialize_lookup(bank_keys.withColumn("_no_bank", lit(True)), "gaps")
    if not all(map(fits_broadcast, (geography_keys, bank_keys, product_keys))):
        return records
    flagged = lookup(
        lookup(records, product_keys, PRODUCT_OF_SOURCE),
        geography_keys,
        GEOGRAPHY_NAME_COLUMNS,
    )
    flagged = lookup_ranges(flagged, bank_keys, BANK_NAME_COLUMNS, "fecha_corte")
    checks = [
        (QUALITY_TESTS | CATALOG_TESTS)[name]
        for name in ("no_date", "bad_balance", "no_product", "no_catalog")
    ]
    reject_conditions = [
        "_no_place",
        "_no_bank",
        *(
            f"{column} IS NULL"
            for column in (*BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS)
        ),
        *checks,
    ]
    return flagged.filter(" OR ".join(reject_conditions)).select(*records.columns)


def resolve_keys(
    records: DataFrame,
    catalogs: Catalogs[DataFrame],
    reused: bool = False,
    only_rejects: bool = False,
    spellings: DistinctKeyValues | None = None,
) -> DataFrame:
    """Add surrogate keys and the reject reason ``motivo`` (the first failed check, or null) to each raw record.

    Unless ``spellings`` is provided, a first pass over ``records`` finds the distinct key values for the three lookups.
    A second pass joins the lookups. It is lazy unless ``reused`` is set, which materializes it to a scratch table.

    If a lookup is too large to broadcast, the records are staged with ``park`` and the lookups are co-located with them.
    That result is read directly from scratch tables and belongs to the session that ``park`` creates.
    If ``only_rejects`` is set, valid records are filtered out, before staging where possible.
    """
    banks, dates, geography, products = spellings or find_distinct_key_values(records)
    dates = dates.select("fecha_corte")
    bank_keys, geography_keys, product_keys = run_concurrently(
        records.sparkSession,
        lambda: materialize(
            _build_bank_version_lookup(banks, dates, catalogs.entity), "bank-keys"
        ),
        lambda: materialize(_build_geography_lookup(geography, catalogs), "place-keys"),
        lambda: materialize(_build_product_lookup(products, catalogs), "product-keys"),
    )
    bank_keys = bank_keys.drop("version", "coincidencias")
    lookups = bank_keys, geography_keys, product_keys
    join_fn = lookup
    needs_staging = not all(map(fits_broadcast, lookups))
    if reused:
        records = records.drop("region_origen", "cuenta_origen")
    if needs_staging:
        staged = park(
            _find_reject_candidates(records, dates, *lookups)
            if only_rejects
            else records
        )
        records, join_fn = staged.rows, staged.lookup
    keyed = join_fn(records, product_keys, PRODUCT_OF_SOURCE)
    keyed = join_fn(keyed, geography_keys, GEOGRAPHY_NAME_COLUMNS)
    keyed = lookup_ranges(
        keyed, bank_keys, BANK_NAME_COLUMNS, "fecha_corte", join_fn
    ).drop(TASK_COLUMN)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in (QUALITY_TESTS | CATALOG_TESTS).items()
    )
    resolved = keyed.withColumn("motivo", expr(f"CASE {when_clauses} END"))
    if only_rejects:
        resolved = resolved.filter("motivo IS NOT NULL")
    return (
        materialize(resolved, "resolved") if reused and not needs_staging else resolved
    )


def get_valid_dates(records: DataFrame) -> DataFrame:
    """Return the ``fecha_corte`` values of raw records that pass the quality checks. May contain duplicates."""
    candidates = records.filter("fecha_corte IS NOT NULL AND saldo_total >= 0")
    # Collect the dates per raw bank name so each name is normalized only once. The calendar bounds the list size.
    date_list = collect_list("fecha_corte").alias("fechas")
    dates_by_bank = with_business_key(
        candidates.select(*BANK_NAME_COLUMNS, "fecha_corte")
        .distinct()
        .groupBy(*BANK_NAME_COLUMNS)
        .agg(date_list),
        BANK_NAME_COLUMNS,
    )
    return dates_by_bank.filter("cod_entidad IS NOT NULL").select(
        explode("fechas").alias("fecha_corte")
    )


def get_loaded_dates(stored_facts: DataFrame, stored_rejects: DataFrame) -> DataFrame:
    """Derive the same dates as ``get_valid_dates`` from a load's output, avoiding another scan of its sources."""
    date_expr = "make_date(tiempo_sk DIV 10000, tiempo_sk DIV 100 % 100, tiempo_sk % 100) AS fecha_corte"
    fact_dates = stored_facts.select("tiempo_sk").distinct().selectExpr(date_expr)
    return union_by_name(
        fact_dates,
        stored_rejects.filter(~col("motivo").isin(*QUALITY_TESTS)).select(
            "fecha_corte"
        ),
    )


def with_calendar_flag(rows: DataFrame, dated: DataFrame) -> DataFrame:
    """Add an ``en_calendario`` flag indicating whether the row's ``fecha_corte`` appears in ``dated``."""
    dates = (
        dated.select("fecha_corte").distinct().withColumn("en_calendario", lit(True))
    )
    # Safe to broadcast: the number of distinct dates is bounded by the calendar, regardless of row count.
    return rows.join(broadcast(dates), "fecha_corte", "left").fillna(
        {"en_calendario": False}
    )


def exclude_irregular_sheets(records: DataFrame) -> DataFrame:
    """Filter out records from sheets with an irregular layout."""
    return records.filter("hoja_irregular IS NOT TRUE")


def strict_route(resolved: DataFrame, dated: DataFrame) -> DataFrame:
    """Prepare the mirror's input: drop irregular sheets and reject dates missing from ``dated`` as ``no_calendar``."""
    flagged = with_calendar_flag(exclude_irregular_sheets(resolved), dated)
    return flagged.withColumn(
        "motivo", coalesce("motivo", when(~col("en_calendario"), "no_calendar"))
    )


def find_rejected_by_either_load(resolved: DataFrame, dated: DataFrame) -> DataFrame:
    """Return the unmodified records that fail validation or whose date is missing from ``dated``."""
    return (
        with_calendar_flag(resolved, dated)
        .filter("motivo IS NOT NULL OR NOT en_calendario")
        .drop("en_calendario")
    )


def facts(resolved: DataFrame, *extra: str) -> DataFrame:
    """Select the fact keys, measures and any ``extra`` columns from the valid records."""
    derived_cols = {
        "tiempo_sk": date_key("fecha_corte"),
        "saldo_improductivo": (col("saldo_no_devenga") + col("saldo_vencido")).cast(
            MONEY_TYPE
        ),
        "saldo_promedio_cliente": divide_by_count(
            col("saldo_total"), col("numero_clientes")
        ),
    }
    return (
        resolved.filter("motivo IS NULL")
        .withColumns(derived_cols)
        .selectExpr(*FACT_KEYS, *FACT_MEASURES, *extra)
    )


def rejects(resolved: DataFrame) -> DataFrame:
    """Return the records that fail validation, cast to the quarantine table's schema."""
    missing_measures = {
        measure: lit(None) for measure in MEASURES if measure not in resolved.columns
    }
    return REJECTS.cast(
        with_clean_names(resolved.filter("motivo IS NOT NULL")).withColumns(
            missing_measures
        )
    )


def rejects_to_raw_records(stored_rejects: DataFrame) -> DataFrame:
    """Convert rejects back to raw records, keeping the original reject reason as ``motivo_previo``."""
    raw_cols = (
        "fecha_corte",
        *BANK_NAME_COLUMNS,
        *GEOGRAPHY_NAME_COLUMNS,
        *PRODUCT_OF_SOURCE,
        *MEASURES,
    )
    return stored_rejects.selectExpr("motivo AS motivo_previo", *raw_cols)


def lookup_staged_bank_versions(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up the bank version valid on each staged row's date and report the match status in ``resultado``."""
    rows = staging.selectExpr("id_registro", "entidad AS entidad_origen", "fecha_corte")
    match_status = (
        when(isnull("cod_entidad"), "no_entity")
        .when(isnull("coincidencias"), "unknown_code")
        .when(col("coincidencias") == 0, "no_version")
        .when(col("coincidencias") == 1, "matched")
        .otherwise("overlap")
    )
    banks, dates = distinct_values(rows, BANK_NAME_COLUMNS, ["fecha_corte"])
    ranges = materialize(
        _build_bank_version_lookup(banks, dates, catalog, "estado_entidad"),
        "bank-versions",
    )
    joined = lookup_ranges(rows, ranges, BANK_NAME_COLUMNS, "fecha_corte")
    return joined.withColumns(
        {"resultado": match_status, "coincidencias": zero_if_null("coincidencias")}
    ).select(
        "id_registro",
        "cod_entidad",
        "coincidencias",
        "entidad_sk",
        "version",
        "estado_entidad",
        "resultado",
    )
