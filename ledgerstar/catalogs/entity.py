"""Bank catalog: an SCD Type 2 history of legal names, classified by size, business profile and geographic coverage.

Functions accept conformed records or any aggregate of them with the required columns. Windows partitioned by
bank run over its distinct legal names rather than its records, so large banks do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    min_by,
    when,
)

from ledgerstar.catalogs.tables import CATALOG_TABLES, DEPOSITS, LOANS
from ledgerstar.functions.numbers import (
    MONEY_SUM_TYPE,
    bucketize,
    is_flag_set,
    zero_if_null,
    ratio,
)
from ledgerstar.functions.text import (
    to_business_code,
    extract_legal_status,
    normalize_whitespace,
    extract_trade_name,
)
from ledgerstar.operators.frames import last_per_key, union_by_name
from ledgerstar.operators.ordered import with_row_number, with_running_sum
from ledgerstar.operators.versions import VALID_TO, VALID_FROM, build_version_history

# Inclusive upper bound on the cumulative deposit share for each size class.
SIZE_THRESHOLDS = {"GRANDE": Decimal("0.70"), "MEDIANO": Decimal("0.90")}
SMALLEST_SIZE = "PEQUENO"

# Loan segments for each business profile. Profiles are listed in tie-breaking order.
PROFILE_SEGMENTS = {
    "MICROFINANZAS": ("MICROCREDITO",),
    "CONSUMO": ("CONSUMO",),
    "COMERCIAL": ("PRODUCTIVO",),
    "VIVIENDA": ("INMOBILIARIO", "VIVIENDA INTERES PUBLICO"),
}
DOMINANT_SHARE = Decimal("0.50")
MIXED_PROFILE = "MIXTO"

# Maximum number of provinces for each coverage class.
COVERAGE_THRESHOLDS = {"LOCAL": 4, "REGIONAL": 14}
WIDEST_COVERAGE = "NACIONAL"


def count_name_variants(staging: DataFrame) -> DataFrame:
    """Count rows per raw bank name and add its conformed names, status and code, which may be empty strings."""
    variants = staging.groupBy("entidad").agg(count("*").alias("filas"))
    conformed_columns = {
        "nombre_entidad": normalize_whitespace("entidad"),
        "nombre_comercial": extract_trade_name("entidad"),
        "estado_entidad": extract_legal_status("entidad"),
    }
    return variants.withColumns(conformed_columns).withColumn(
        "cod_entidad", to_business_code("nombre_comercial")
    )


def _drop_null_entity_codes(records: DataFrame) -> DataFrame:
    return records.filter("cod_entidad IS NOT NULL")


def derive_versions(records: DataFrame) -> DataFrame:
    """Derive one version per legal name, valid from the date the name was first reported."""
    first_seen = (
        _drop_null_entity_codes(records)
        .filter("fecha_corte IS NOT NULL")
        .groupBy("cod_entidad", "nombre_entidad", "nombre_comercial", "estado_entidad")
        .agg(F.min("fecha_corte").alias(VALID_FROM))
    )
    return build_version_history(
        first_seen, "cod_entidad", [VALID_FROM, "estado_entidad", "nombre_entidad"]
    ).select(
        "cod_entidad",
        "version",
        "nombre_entidad",
        "nombre_comercial",
        "estado_entidad",
        VALID_FROM,
        VALID_TO,
        "es_vigente",
    )


def _aggregate_by_trade_name(records: DataFrame, *measures: Column) -> DataFrame:
    return _drop_null_entity_codes(records).groupBy("nombre_comercial").agg(*measures)


def _sum_balance(alias: str, operation: str, segments: Sequence[str] = ()) -> Column:
    """Sum the balances for ``operation``, optionally limited to ``segments``. The result is 0 if there are none."""
    condition = col("cod_operacion") == operation
    if segments:
        condition &= col("producto").isin(*segments)
    return (
        zero_if_null(F.sum(when(condition, col("saldo_total"))))
        .cast(MONEY_SUM_TYPE)
        .alias(alias)
    )


def _loan_mix_measures() -> list[Column]:
    profile_totals = (
        _sum_balance(profile, LOANS, segments)
        for profile, segments in PROFILE_SEGMENTS.items()
    )
    return [_sum_balance("cartera", LOANS), *profile_totals]


def _coverage_measures() -> list[Column]:
    return [
        count_distinct("provincia").alias("num_provincias"),
        count_distinct("canton").alias("num_cantones"),
    ]


def _with_size_class(banks: DataFrame) -> DataFrame:
    largest_first = [isnull("volumen"), -col("volumen"), "nombre_comercial"]
    cumulative_volumes = with_running_sum(
        banks, "volumen", largest_first, "acumulado", "total"
    )
    running_sum = col("acumulado").cast(MONEY_SUM_TYPE)
    total = col("total").cast(MONEY_SUM_TYPE)
    # Compare without dividing, so rounding cannot push a share that is exactly on a threshold over it.
    sign_adjusted_sum = when(total > 0, running_sum).when(total < 0, -running_sum)
    thresholds = {
        label: F.abs(total) * max_share for label, max_share in SIZE_THRESHOLDS.items()
    }
    return cumulative_volumes.withColumn(
        "grupo_tamanio", bucketize(sign_adjusted_sum, thresholds, SMALLEST_SIZE)
    )


def _with_profile(banks: DataFrame) -> DataFrame:
    # Compare without dividing, as in _with_size_class. A negative total reverses the order of the shares.
    sign = expr("CASE WHEN cartera > 0 THEN 1Y WHEN cartera < 0 THEN -1Y END")
    balances = {profile: col(profile) * sign for profile in PROFILE_SEGMENTS}
    max_balance = greatest(*balances.values())
    top_profile = coalesce(
        *(
            when(balance == max_balance, profile)
            for profile, balance in balances.items()
        )
    )
    is_dominant = max_balance >= F.abs("cartera") * DOMINANT_SHARE
    return banks.withColumn(
        "perfil_negocio", when(is_dominant, top_profile).otherwise(MIXED_PROFILE)
    )


def _with_coverage(banks: DataFrame) -> DataFrame:
    return banks.withColumn(
        "cobertura_geo",
        bucketize(col("num_provincias"), COVERAGE_THRESHOLDS, WIDEST_COVERAGE),
    )


def classify_size(records: DataFrame) -> DataFrame:
    """Assign each trade name a size class based on its cumulative share of deposits, largest first."""
    volumes = _aggregate_by_trade_name(
        records.filter(col("cod_operacion") == DEPOSITS),
        _sum_balance("volumen", DEPOSITS),
    )
    share = ratio(
        col("acumulado").cast(MONEY_SUM_TYPE), col("total").cast(MONEY_SUM_TYPE)
    ).alias("cuota_acumulada")
    return _with_size_class(volumes).select(
        "nombre_comercial", "volumen", share, "grupo_tamanio"
    )


def classify_business_profile(records: DataFrame) -> DataFrame:
    """Compute each trade name's loan mix and assign the profile with at least half of its loans, or else mixed."""
    loan_mix = _aggregate_by_trade_name(
        records.filter(col("cod_operacion") == LOANS), *_loan_mix_measures()
    )
    shares = (
        ratio(col(profile), col("cartera")).alias(f"cuota_{profile.lower()}")
        for profile in PROFILE_SEGMENTS
    )
    return _with_profile(loan_mix).select(
        "nombre_comercial", "cartera", *shares, "perfil_negocio"
    )


def classify_coverage(records: DataFrame) -> DataFrame:
    """Count the provinces and cantons each trade name reports in, and classify its geographic coverage."""
    return _with_coverage(_aggregate_by_trade_name(records, *_coverage_measures()))


def _classify_banks(records: DataFrame) -> DataFrame:
    """Classify each trade name by size, profile and coverage. Banks without deposits get the smallest size class."""
    has_deposits = bool_or(col("cod_operacion") == DEPOSITS).alias("capta")
    balances = _aggregate_by_trade_name(
        records, has_deposits, _sum_balance("volumen", DEPOSITS), *_loan_mix_measures()
    )
    # Compute distinct counts separately; a single aggregation would carry every sum for each province and canton.
    banks = balances.join(
        _aggregate_by_trade_name(records, *_coverage_measures()), "nombre_comercial"
    )
    size_class = (
        when(col("capta"), col("grupo_tamanio"))
        .otherwise(SMALLEST_SIZE)
        .alias("grupo_tamanio")
    )
    return _with_coverage(_with_profile(_with_size_class(banks))).select(
        "nombre_comercial",
        size_class,
        "perfil_negocio",
        "cobertura_geo",
        "num_provincias",
        "num_cantones",
    )


def derive_classified_versions(records: DataFrame) -> DataFrame:
    """Add classifications to ``derive_versions``. A bank's versions all use those of the legal name that sorts first."""
    canonical_name = min_by("nombre_comercial", "nombre_entidad").over(
        Window.partitionBy("cod_entidad")
    )
    history = derive_versions(records).withColumns(
        {"_profiled_name": canonical_name, "fecha_alta": col(VALID_FROM)}
    )
    classifications = _classify_banks(records).withColumnRenamed(
        "nombre_comercial", "_profiled_name"
    )
    return history.join(classifications, "_profiled_name", "left").drop(
        "_profiled_name"
    )


def build_catalog(records: DataFrame) -> DataFrame:
    """Build the full bank catalog, assigning surrogate keys from 1 in code and version order."""
    return CATALOG_TABLES.entity.cast(
        with_row_number(
            derive_classified_versions(records),
            "entidad_sk",
            ["cod_entidad", "version"],
        )
    )


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply an SCD Type 2 merge of the ``incoming`` versions that are new and start after a bank's ``existing`` ones.

    Existing rows keep their surrogate keys. ``accion`` is INSERT for new rows, CLOSE for the existing rows
    they supersede, and KEEP otherwise; ``sk_previo`` holds the existing surrogate key.
    """
    latest = existing.groupBy("cod_entidad").agg(
        F.max("version").alias("_version"), F.max(VALID_FROM).alias("_start")
    )
    new_versions = (
        incoming.join(existing, ["cod_entidad", "nombre_entidad"], "anti")
        .join(latest, "cod_entidad", "left")
        .filter(col("_start").isNull() | (col(VALID_FROM) > col("_start")))
    )
    numbered_versions = with_row_number(
        new_versions, "_serial", ["cod_entidad", "version"]
    )
    max_key = existing.agg(zero_if_null(F.max("entidad_sk"))).scalar()
    inserts = build_version_history(
        numbered_versions, "cod_entidad", ["_serial"]
    ).withColumns(
        {
            "version": zero_if_null("_version") + col("version"),
            "entidad_sk": max_key + col("_serial"),
            "accion": lit("INSERT"),
        }
    )

    effective_dates = numbered_versions.groupBy("cod_entidad").agg(
        F.min(VALID_FROM).alias("_handover")
    )
    effective_date = col("_handover")
    should_close = effective_date.isNotNull() & (
        is_flag_set("es_vigente") | (col(VALID_TO) >= effective_date)
    )
    updated_existing = existing.join(
        effective_dates, "cod_entidad", "left"
    ).withColumns(
        {
            "sk_previo": col("entidad_sk"),
            VALID_TO: least(VALID_TO, date_sub(effective_date, 1)),
            "es_vigente": is_flag_set("es_vigente") & ~should_close,
            "accion": when(should_close, "CLOSE").otherwise("KEEP"),
        }
    )
    return union_by_name(updated_existing, inserts).select(
        *CATALOG_TABLES.entity.types, "sk_previo", "accion"
    )


def get_current_versions(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for each bank's current version, using the highest version if several are flagged current."""
    order_by = ("version", "entidad_sk")
    current = catalog.filter(is_flag_set("es_vigente")).select(
        "cod_entidad", *order_by, *columns
    )
    return last_per_key(current, ["cod_entidad"], order_by).drop(*order_by)


def audit_version_history(catalog: DataFrame) -> DataFrame:
    """Return the history of multi-version banks, flagging empty validity ranges, overlaps and gaps in ``falla``.

    Each row is compared with the next higher version number. The window runs only over distinct version numbers.
    """
    version_keys = ["cod_entidad", "version"]
    window = Window.partitionBy("cod_entidad")
    next_versions = (
        catalog.groupBy(*version_keys)
        .agg(F.min(VALID_FROM).alias("_start"), count("*").alias("_rows"))
        .withColumns(
            {
                "_next": lead("_start").over(window.orderBy("version")),
                "_rows": F.sum("_rows").over(window),
            }
        )
        .filter("_rows > 1")
    )
    days_to_next = datediff("_next", VALID_TO)
    issue = (
        when(col(VALID_TO) < col(VALID_FROM), "empty")
        .when(days_to_next <= 0, "overlap")
        .when(days_to_next > 1, "gap")
    )
    return (
        catalog.join(next_versions, version_keys)
        .withColumns({"es_vigente": is_flag_set("es_vigente"), "falla": issue})
        .select(
            *version_keys,
            "nombre_entidad",
            "estado_entidad",
            VALID_FROM,
            VALID_TO,
            "es_vigente",
            "falla",
        )
    )
