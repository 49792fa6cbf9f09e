"""Schemas and builders for each search document type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    sha2,
    substring,
    when,
)

from ledgerstar.analytics.cube import ASSETS, flatten
from ledgerstar.catalogs.tables import cast_to_schema
from ledgerstar.functions.dates import local_midnight
from ledgerstar.functions.numbers import is_flag_set, zero_if_null, percent
from ledgerstar.functions.text import empty_to_null, strip, clean_text_or_null
from ledgerstar.operators.frames import last_per_key
from ledgerstar.sinks.store import Table
from ledgerstar.sources.sheets import LOAN_AMOUNTS
from ledgerstar.warehouse.star import Star

FACT_DOCUMENTS = Table(
    "fact_documents",
    """saldo_sk bigint, marca_tiempo timestamp, anio smallint, semestre tinyint, trimestre tinyint,
    mes tinyint, nombre_mes string, anio_mes string, etiqueta_trim string, cod_entidad string,
    entidad string, estado_entidad string, grupo_tamanio string, perfil_negocio string, region string,
    provincia string, canton string, nivel_bancarizacion string, nombre_producto string, familia string,
    subfamilia string, cuenta_contable string, nombre_operacion string, naturaleza string,
    cod_fuente string, tipo_tecnologia string, saldo_total double, saldo_por_vencer double,
    saldo_no_devenga double, saldo_vencido double, saldo_improductivo double, numero_cuentas bigint,
    numero_clientes bigint, indice_morosidad double""",
    key=("saldo_sk",),
    partition="anio_mes",
)
BANK_DOCUMENTS = Table(
    "bank_documents",
    """tipo string, doc_id string, sk bigint, nombre string, vigente boolean, vig_desde string,
    vig_hasta string, cod_entidad string, version int, nombre_entidad string, estado_entidad string,
    grupo_tamanio string, perfil_negocio string, cobertura_geo string, num_provincias bigint,
    num_cantones bigint""",
    key=("doc_id",),
)
GEOGRAPHY_DOCUMENTS = Table(
    "place_documents",
    """tipo string, doc_id string, sk bigint, nombre string, provincia string, region string,
    nivel_bancarizacion string, num_entidades_presentes bigint, es_canton_principal boolean,
    es_registro_desconocido boolean""",
    key=("doc_id",),
)
# Partitioned by the fingerprint's first hex digit, so upserting a previously loaded line rewrites only its partition.
LOAN_DOCUMENTS = Table(
    "loan_documents",
    """huella string, marca_tiempo timestamp, fecha_corte date, entidad string, provincia string,
    canton string, segmento string, por_vencer double, no_devenga_intereses double, vencida double,
    total_saldo double, archivo_origen string, cubeta string""",
    key=("cubeta", "huella"),
    partition="cubeta",
)

# Date, bank, geography and segment do not uniquely identify a loan line, so the fingerprint includes the amounts.
FINGERPRINT_COLUMNS = (
    "fecha_corte",
    "entidad",
    "provincia",
    "canton",
    "segmento",
    *LOAN_AMOUNTS,
)


def build_fact_documents(star: Star) -> DataFrame:
    """Build one document per fact whose keys resolve, adding a local-midnight timestamp and the loan default rate."""
    total_balance = col("saldo_total")
    default_rate = percent(zero_if_null("saldo_improductivo"), total_balance, 4)
    derived_columns = {
        "marca_tiempo": local_midnight("fecha"),
        "tipo_tecnologia": col("fuente_tecnologia"),
        "indice_morosidad": when(
            (col("naturaleza") == ASSETS) & (total_balance > 0), default_rate
        ),
    }
    return FACT_DOCUMENTS.cast(flatten(star).withColumns(derived_columns))


def build_bank_documents(catalog: DataFrame) -> DataFrame:
    """Build one document per bank version."""
    derived_columns = {
        "tipo": lit("entidad"),
        "doc_id": concat("cod_entidad", lit("-v"), "version"),
        "sk": col("entidad_sk"),
        "nombre": col("nombre_comercial"),
        "vigente": is_flag_set("es_vigente"),
        "vig_desde": col("fecha_inicio_vig"),
        "vig_hasta": col("fecha_fin_vig"),
    }
    return last_per_key(
        BANK_DOCUMENTS.cast(catalog.withColumns(derived_columns)),
        BANK_DOCUMENTS.key,
        ["sk"],
    )


def build_geography_documents(catalog: DataFrame) -> DataFrame:
    """Build one document per canton."""
    renamed_df = catalog.withColumnsRenamed(
        {"cod_geografia": "doc_id", "geografia_sk": "sk", "canton": "nombre"}
    )
    documents = cast_to_schema(
        GEOGRAPHY_DOCUMENTS, renamed_df.withColumn("tipo", lit("geografia"))
    )
    return last_per_key(documents, GEOGRAPHY_DOCUMENTS.key, ["sk"])


def build_loan_documents(records: DataFrame) -> DataFrame:
    """Build documents from well-formed extract lines, deduplicating by content hash and keeping the last line."""
    cleaned_df = records.withColumns(
        {
            "entidad": clean_text_or_null("entidad"),
            **{name: empty_to_null(strip(name)) for name in ("provincia", "canton")},
        }
    )
    hash_input = array_join(
        array(*(col(name).cast("string") for name in FINGERPRINT_COLUMNS)), "|", ""
    )
    order_columns = ("archivo", "num_linea")
    fingerprinted_df = cleaned_df.select(
        sha2(hash_input, 256).alias("huella"),
        *FINGERPRINT_COLUMNS,
        "archivo_origen",
        *order_columns,
    )
    derived_columns = {
        "marca_tiempo": local_midnight("fecha_corte"),
        "cubeta": substring("huella", 1, 1),
    }
    return LOAN_DOCUMENTS.cast(
        last_per_key(fingerprinted_df, ["huella"], order_columns).withColumns(
            derived_columns
        )
    )
