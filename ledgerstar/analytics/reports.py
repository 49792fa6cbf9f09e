"""Tables and time series for the management report and the dashboard.

Unpartitioned windows are used only on low-cardinality categories (segments, size groups, regions),
whose row counts do not grow with the fact table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log,
    max_by,
    regr_slope,
    row_number,
    size,
    xxhash64,
)

from ledgerstar.analytics.cube import (
    ASSETS,
    LIABILITIES,
    flatten,
    filter_by_operation,
    sum_for_operation,
)
from ledgerstar.analytics.kpis import aggregate_loan_quality
from ledgerstar.functions.dates import (
    is_date_key,
    month_label,
    to_month_index,
    month_start,
    period_fields,
)
from ledgerstar.functions.numbers import (
    in_millions,
    zero_if_null,
    percent,
    ratio,
    format_spanish_number,
)
from ledgerstar.functions.text import map_lookup, tokenize_for_search, title_case
from ledgerstar.operators.frames import fill_gaps
from ledgerstar.operators.lookup import materialize_lookup
from ledgerstar.operators.ordered import top_n
from ledgerstar.warehouse.star import Star

# Display labels that cannot be derived by case conversion alone.
SEGMENT_LABELS = {
    "MICROCREDITO": "Microcrédito",
    "VIVIENDA INTERES PUBLICO": "Vivienda de interés público",
}
SIZE_LABELS = {"PEQUENO": "PEQUEÑO"}

# HyperLogLog sketches with 2**14 registers: 0.8% standard error in at most 16 KB.
_SKETCH_BITS = 14


def _rank_column(*order_by: Column | str) -> Column:
    return row_number().over(Window.orderBy(*order_by)).alias("posicion")


def quarter_end_balances(facts: DataFrame, operations: DataFrame) -> DataFrame:
    """Return loan and deposit balances for the last month of each quarter, in billions."""
    period_columns = period_fields("tiempo_sk")
    return (
        facts.filter(is_date_key("tiempo_sk") & (period_columns["mes"] % 3 == 0))
        .groupBy("tiempo_sk", "tipo_operacion_sk")
        .agg(F.sum("saldo_total").alias("saldo_total"))
        .join(operations, "tipo_operacion_sk")
        .groupBy(period_columns["etiqueta_trim"].alias("etiqueta_trim"))
        .agg(
            *(
                (sum_for_operation(side).cast("double") / 1e9).alias(side.lower())
                for side in (ASSETS, LIABILITIES)
            )
        )
    )


def default_rate_by_segment(cube: DataFrame) -> DataFrame:
    """Rank loan segments by their default rate across all rows of ``cube``."""
    segment = col("segmento")
    rate = 100 * ratio(col("cartera_improductiva"), col("cartera_bruta"))
    return (
        aggregate_loan_quality(
            cube, F.replace("subfamilia", lit("CREDITO ")).alias("segmento")
        )
        .withColumn("pct_morosidad", rate)
        .select(
            segment,
            coalesce(map_lookup(segment, SEGMENT_LABELS), title_case(segment)).alias(
                "etiqueta"
            ),
            "cartera_bruta",
            "cartera_improductiva",
            "pct_morosidad",
            _rank_column(desc_nulls_last("pct_morosidad"), segment),
        )
    )


def default_rate_by_year(cube: DataFrame) -> DataFrame:
    """Compute the system-wide default rate per year."""
    rate = percent(F.sum("cartera_improductiva"), F.sum("cartera_bruta"))
    monthly_loans = aggregate_loan_quality(cube, "anio", "mes")
    return monthly_loans.groupBy("anio").agg(
        count("*").alias("meses"), rate.alias("pct_morosidad")
    )


def top_banks_by_deposits(month_cube: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top banks by deposits for one month, with figures formatted for the report."""
    banks = (
        filter_by_operation(month_cube, LIABILITIES)
        .groupBy("entidad", "grupo_tamanio")
        .agg(
            F.sum("saldo_total").alias("captaciones"),
            F.sum("numero_clientes").alias("clientes"),
        )
    )
    return top_n(
        banks,
        limit,
        "posicion",
        [desc("captaciones"), "entidad", asc_nulls_last("grupo_tamanio")],
    ).select(
        "posicion",
        "entidad",
        coalesce(map_lookup(col("grupo_tamanio"), SIZE_LABELS), "grupo_tamanio").alias(
            "grupo"
        ),
        "captaciones",
        "clientes",
        format_spanish_number(in_millions(col("captaciones"), 1), 1).alias(
            "captaciones_texto"
        ),
        format_spanish_number(col("clientes"), 0).alias("clientes_texto"),
    )


def size_concentration(month_cube: DataFrame) -> DataFrame:
    """Compute each size group's share of deposits for one month."""
    size_groups = (
        filter_by_operation(month_cube, LIABILITIES)
        .groupBy("grupo_tamanio")
        .agg(
            count_distinct("entidad").alias("bancos"),
            F.sum("saldo_total").alias("captaciones"),
        )
    )
    share = percent(
        col("captaciones"), F.sum("captaciones").over(Window.partitionBy()), 1
    )
    return size_groups.select(
        _rank_column(desc("captaciones"), asc_nulls_last("grupo_tamanio")),
        "*",
        share.alias("pct_mercado"),
    ).withColumn(
        "mercado_texto", concat(format_spanish_number(col("pct_mercado"), 1), lit(" %"))
    )


def geography_summary(geography: DataFrame) -> DataFrame:
    """Count provinces and cantons per region in the geography catalog."""
    region_counts = geography.groupBy("region").agg(
        count_distinct("provincia").alias("provincias"), count("*").alias("cantones")
    )
    return region_counts.select("*", _rank_column(desc("cantones"), "region"))


def monthly_balance(cube: DataFrame) -> DataFrame:
    """Return the total balance per month, including months with no data between the first and last."""
    monthly_totals = cube.groupBy(to_month_index("fecha").alias("numero")).agg(
        count("*").alias("documentos"), F.sum("saldo_total").alias("saldo")
    )
    return fill_gaps(monthly_totals, "numero").select(
        month_start(col("numero")).alias("mes"),
        zero_if_null("documentos").alias("documentos"),
        "saldo",
    )


def nonperforming_by_family(cube: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top product families by non-performing balance."""
    family_totals = cube.groupBy("familia").agg(
        count("*").alias("documentos"),
        F.sum("saldo_improductivo").alias("cartera_improductiva"),
    )
    return top_n(
        family_totals,
        limit,
        "posicion",
        [desc_nulls_last("cartera_improductiva"), "familia"],
    )


def search_banks(star: Star, query: str) -> DataFrame:
    """Return banks whose name matches any token in ``query``, ignoring case and accents, with their latest balance.

    Tokens are matched against the bank dimension, so the facts are filtered only by join key.
    """

    def count_matches(column_name: str) -> Column:
        return size(
            array_intersect(
                tokenize_for_search(column_name), tokenize_for_search(lit(query))
            )
        )

    matches = materialize_lookup(
        star.catalogs.entity.filter(count_matches("nombre_comercial") > 0),
        "matching-banks",
    )
    bank_keys = ("cod_entidad", "entidad")
    return (
        flatten(replace(star, catalogs=star.catalogs._replace(entity=matches)))
        .groupBy(*bank_keys, "fecha")
        .agg(count("*").alias("documentos"), F.sum("saldo_total").alias("saldo"))
        .groupBy(*bank_keys)
        .agg(
            count_matches("entidad").alias("terminos"),
            F.sum("documentos").alias("documentos"),
            F.max("fecha").alias("ultimo_corte"),
            max_by("saldo", "fecha").alias("saldo_ultimo_corte"),
        )
    )


def growth_trend(cube: DataFrame) -> DataFrame:
    """Estimate the monthly growth factor of each bank's loans and deposits using log-linear regression."""
    series_keys = ("cod_entidad", "naturaleza")
    month_index = col("numero")
    log_balance = log(col("saldo").cast("double"))
    slope = regr_slope(log_balance, month_index)
    return (
        cube.groupBy(*series_keys, to_month_index("fecha").alias("numero"))
        .agg(F.sum("saldo_total").alias("saldo"))
        .filter("saldo > 0")
        .groupBy(*series_keys)
        .agg(
            count("*").alias("meses"),
            month_label(month_start(F.max(month_index))).alias("ultimo_mes"),
            exp(slope).alias("factor_mensual"),
            # The regression line passes through the means; using the intercept at year 0 would lose precision.
            exp(
                avg(log_balance) + slope * (F.max(month_index) - avg(month_index))
            ).alias("saldo_ajustado"),
        )
        .filter("meses >= 2")
    )


def estimate_bank_presence(cube: DataFrame) -> DataFrame:
    """Estimate distinct counts of banks, cantons and bank-canton pairs per month and region in a single pass."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return cube.groupBy("anio_mes", "region").agg(
        count("*").alias("hechos"),
        approx_distinct("cod_entidad").alias("bancos"),
        approx_distinct("provincia", "canton").alias("cantones"),
        approx_distinct("cod_entidad", "provincia", "canton").alias("presencias"),
    )


def summarise_load(star: Star) -> DataFrame:
    """Return fact counts and total balances by month, balance sheet side, source, size group and region."""
    return (
        flatten(star)
        .groupBy("anio_mes", "naturaleza", "cod_fuente", "grupo_tamanio", "region")
        .agg(count("*").alias("hechos"), F.sum("saldo_total").alias("saldo"))
    )
