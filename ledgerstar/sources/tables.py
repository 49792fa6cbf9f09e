"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "staging_deposits": """
        id_registro bigint, fecha_corte date, entidad string, region string, provincia string,
        canton string, cuenta_contable string, tipo_deposito string, numero_cuentas bigint,
        numero_clientes bigint, saldo decimal(20,2), archivo_origen string, anio_archivo smallint,
        fecha_carga timestamp_ntz""",
    "loan_sheet_rows": "ruta string, hoja string, fila bigint, celdas array<string>",
    "loan_csv_lines": "archivo string, num_linea bigint, linea string",
    "workbooks": "ruta string, contenido binary",
    "cat_entity": """
        entidad_sk bigint, cod_entidad string, version smallint, fecha_inicio_vig date,
        fecha_fin_vig date, es_vigente tinyint, nombre_entidad string, nombre_comercial string,
        estado_entidad string, grupo_tamanio string, perfil_negocio string, cobertura_geo string,
        num_provincias smallint, num_cantones smallint, fecha_alta date""",
    "cat_geography": """
        geografia_sk bigint, cod_geografia string, canton string, provincia string, region string,
        nivel_bancarizacion string, num_entidades_presentes smallint, es_canton_principal tinyint,
        es_registro_desconocido tinyint""",
    "cat_product": """
        producto_sk bigint, cod_producto string, nombre_producto string, familia string,
        subfamilia string, cuenta_contable string, es_a_la_vista tinyint, plazo_dias_min smallint,
        plazo_dias_max smallint, orden_presentacion smallint""",
    "cat_operation": """
        tipo_operacion_sk bigint, cod_operacion string, nombre_operacion string, naturaleza string,
        descripcion string""",
    "cat_source": """
        fuente_sk bigint, cod_fuente string, nombre_fuente string, tipo_tecnologia string,
        sistema_origen string, formato_archivo string, descripcion string""",
    "fact_balances": """
        saldo_sk bigint, tiempo_sk int, entidad_sk bigint, geografia_sk bigint, producto_sk bigint,
        tipo_operacion_sk bigint, fuente_sk bigint, saldo_total decimal(20,2),
        saldo_por_vencer decimal(20,2), saldo_no_devenga decimal(20,2), saldo_vencido decimal(20,2),
        saldo_improductivo decimal(20,2), numero_cuentas bigint, numero_clientes bigint,
        saldo_promedio_cliente decimal(20,2), fecha_carga timestamp_ntz""",
    "tx_lines": "id_linea bigint, recibido timestamp, linea string",
    "audit_log": """
        id_ejecucion bigint, proceso string, fuente string, objeto_destino string, filas_leidas bigint,
        filas_escritas bigint, filas_rechazadas bigint, estado string, mensaje string,
        inicio timestamp_ntz, fin timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
