"""Map the three balance sources to a common schema, normalise names and derive business keys.

Normalisation takes a dozen regular expressions, but billions of records share a few raw names. It is
therefore applied to distinct values: ``conform`` joins the results back to the records, and
``preaggregate_records`` serves jobs that only need totals per raw name.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring, when, xxhash64

from ledgerstar.catalogs.tables import DEPOSITS, EXTRACT, LOANS, SHEETS, STAGING
from ledgerstar.functions.numbers import MONEY_TYPE
from ledgerstar.functions.text import (
    to_business_code,
    empty_to_null,
    extract_legal_status,
    clean_text_or_null,
    extract_trade_name,
)
from ledgerstar.operators.frames import (
    with_column_no_pushdown,
    distinct_values,
    union_by_name,
)
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.sizes import fits_broadcast

# The raw columns that identify a record's bank, geography and product.
NameColumns = tuple[str, ...]
BANK_NAME_COLUMNS = ("entidad_origen",)
GEOGRAPHY_NAME_COLUMNS = ("provincia_origen", "canton_origen")
PRODUCT_NAME_COLUMNS = ("cod_operacion", "producto_origen")

LOAN_BALANCE_COMPONENTS = ("saldo_por_vencer", "saldo_no_devenga", "saldo_vencido")
MEASURES = (
    "saldo_total",
    *LOAN_BALANCE_COMPONENTS,
    "numero_cuentas",
    "numero_clientes",
)
CONFORMED_COLUMNS = (
    "cod_fuente",
    "cod_operacion",
    "fecha_corte",
    "nombre_entidad",
    "nombre_comercial",
    "estado_entidad",
    "cod_entidad",
    "provincia",
    "canton",
    "cod_geografia",
    "producto",
    "cod_producto",
    *MEASURES,
)

GEOGRAPHY_CODE_LENGTH = 60


def from_deposits(staging_df: DataFrame) -> DataFrame:
    """Map staged deposits to the raw record schema."""
    return staging_df.selectExpr(
        f"'{STAGING}' AS cod_fuente",
        f"'{DEPOSITS}' AS cod_operacion",
        "fecha_corte",
        "entidad AS entidad_origen",
        "provincia AS provincia_origen",
        "canton AS canton_origen",
        "tipo_deposito AS producto_origen",
        "saldo AS saldo_total",
        "region AS region_origen",
        "cuenta_contable AS cuenta_origen",
        "numero_cuentas",
        "numero_clientes",
        *(
            f"CAST(NULL AS {MONEY_TYPE}) AS {component}"
            for component in LOAN_BALANCE_COMPONENTS
        ),
    )


def from_loans(loans_df: DataFrame, source: str) -> DataFrame:
    """Map typed loan records from one source to the raw record schema."""
    return loans_df.selectExpr(
        f"'{source}' AS cod_fuente",
        f"'{LOANS}' AS cod_operacion",
        "fecha_corte",
        "entidad AS entidad_origen",
        "provincia AS provincia_origen",
        "canton AS canton_origen",
        "segmento AS producto_origen",
        "total_saldo AS saldo_total",
        "por_vencer AS saldo_por_vencer",
        "no_devenga_intereses AS saldo_no_devenga",
        "vencida AS saldo_vencido",
        *({"hoja_irregular"} & set(loans_df.columns)),
    )


def union_loan_sources(
    sheet_loans_df: DataFrame, extract_loans_df: DataFrame
) -> DataFrame:
    """Map typed loans from both sources to the raw record schema and union them."""
    return union_by_name(
        from_loans(sheet_loans_df, SHEETS), from_loans(extract_loans_df, EXTRACT)
    )


@cache
def _clean_name_expressions(spelling: NameColumns) -> dict[str, Column]:
    if spelling == BANK_NAME_COLUMNS:
        return {
            "nombre_entidad": clean_text_or_null("entidad_origen"),
            "nombre_comercial": empty_to_null(extract_trade_name("entidad_origen")),
            "estado_entidad": extract_legal_status("entidad_origen"),
        }
    if spelling == GEOGRAPHY_NAME_COLUMNS:
        return {
            "provincia": clean_text_or_null("provincia_origen"),
            "canton": clean_text_or_null("canton_origen"),
        }
    return {"producto": clean_text_or_null("producto_origen")}


@cache
def _business_key(spelling: NameColumns) -> tuple[str, Column]:
    if spelling == BANK_NAME_COLUMNS:
        return "cod_entidad", empty_to_null(to_business_code("nombre_comercial"))
    if spelling == GEOGRAPHY_NAME_COLUMNS:
        geography_code = concat(
            empty_to_null(to_business_code("provincia")),
            lit("_"),
            empty_to_null(to_business_code("canton")),
        )
        return "cod_geografia", substring(geography_code, 1, GEOGRAPHY_CODE_LENGTH)
    prefix = when(col("cod_operacion") == DEPOSITS, "DEP_").otherwise("CRED_")
    return "cod_producto", concat(prefix, empty_to_null(to_business_code("producto")))


def _present_name_columns(df: DataFrame) -> list[NameColumns]:
    columns = set(df.columns)
    return [
        group
        for group in (BANK_NAME_COLUMNS, GEOGRAPHY_NAME_COLUMNS, PRODUCT_NAME_COLUMNS)
        if columns.issuperset(group)
    ]


def with_clean_names(df: DataFrame) -> DataFrame:
    """Add cleaned names, computed per row, for each group of name columns in ``df``. Empty results become null."""
    return df.withColumns(
        {
            name: expr
            for group in _present_name_columns(df)
            for name, expr in _clean_name_expressions(group).items()
        }
    )


def with_business_key(df: DataFrame, spelling: NameColumns) -> DataFrame:
    """Add the cleaned names and business key, computed per row, for the name columns in ``spelling``."""
    return with_column_no_pushdown(
        df.withColumns(_clean_name_expressions(spelling)), *_business_key(spelling)
    )


def conform(records_df: DataFrame) -> DataFrame:
    """Add all cleaned names and business keys. Each distinct raw name is cleaned once and broadcast.

    Falls back to per-row cleaning if a lookup is too large to broadcast, which is still cheaper than a shuffle.
    """

    def build_lookup(spelling: NameColumns, distinct_df: DataFrame) -> DataFrame | None:
        lookup_df = (
            materialize_lookup(with_business_key(distinct_df, spelling), "spellings")
            if fits_broadcast(distinct_df)
            else None
        )
        return lookup_df if lookup_df and fits_broadcast(lookup_df) else None

    column_groups = _present_name_columns(records_df)
    distinct_by_group = zip(column_groups, distinct_values(records_df, *column_groups))
    lookup_dfs = run_concurrently(
        records_df.sparkSession,
        *(partial(build_lookup, *args) for args in distinct_by_group),
    )
    conformed_df = records_df
    for group, lookup_df in zip(column_groups, lookup_dfs):
        if lookup_df:
            conformed_df = lookup(conformed_df, lookup_df, group, null_safe=True)
        else:
            conformed_df = with_business_key(conformed_df, group)
    return conformed_df


def _repartition_by_bank(records_df: DataFrame) -> DataFrame:
    """Repartition records by bank, splitting skewed partitions across tasks.

    Records arrive month by month, so a task scanning part of a large table sees most (bank, geography) pairs
    only once or twice. Partial aggregation there would buffer, spill and shuffle a subtotal for almost every one.
    """
    # Rebalance on a hash rather than the name: Spark does not split partitions that an aggregate could use as they are.
    return records_df.withColumn("_bank", xxhash64(*BANK_NAME_COLUMNS)).hint(
        "rebalance", "_bank"
    )


def preaggregate_records(
    records_df: DataFrame, name_columns: NameColumns, *extra_columns: str
) -> DataFrame:
    """Aggregate raw records by ``name_columns`` and ``extra_columns``, then add cleaned names and a business key.

    The key is derived from ``name_columns``. ``fecha_corte`` is the earliest date, ``saldo_total`` the sum and
    ``filas`` the record count.
    """
    if {*BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS} <= {*name_columns, *extra_columns}:
        records_df = _repartition_by_bank(records_df)
    totals_df = records_df.groupBy(*name_columns, *extra_columns).agg(
        F.min("fecha_corte").alias("fecha_corte"),
        F.sum("saldo_total").alias("saldo_total"),
        count("*").alias("filas"),
    )
    return with_business_key(with_clean_names(totals_df), name_columns)
