"""DuckDB SQL equivalents of the queries in ``plans.sources``."""

from ledgerstar.plans.expressions_sql import (
    WHITESPACE_PATTERN,
    to_code,
    parse_date,
    number,
    strip,
    clean_text,
    trade_name,
)

_AMOUNT_HEADINGS = {
    "por_vencer": "POR VENCER",
    "no_devenga_intereses": "NO DEVENGA INTERESES",
    "vencida": "VENCIDA",
    "total_saldo": "TOTAL SALDO",
}
_HEADINGS = ["FECHA", "ENTIDAD", "PROVINCIA", "CANTON", *_AMOUNT_HEADINGS.values()]
_PLAIN_SEGMENTS = "CONSUMO|EDUCATIVO|MICROCREDITO|PRODUCTIVO|INMOBILIARIO"

_HEADER_ROWS = f"""
SELECT ruta, hoja, min(fila) AS fila_cabecera, arg_min(titles, fila) AS titles
FROM (SELECT *, [upper({strip("c")}) FOR c IN celdas] AS titles FROM loan_sheet_rows)
WHERE list_contains(titles, 'FECHA')
GROUP BY ruta, hoja"""


def _cell_by_heading(heading: str) -> str:
    return f"celdas[list_max([i FOR i IN range(1, len(titles) + 1) IF titles[i] = '{heading}'])]"


LOAN_SHEET_SCAN = f"""
SELECT ruta, hoja, fila, ruta[6:9]::INT AS anio_archivo, {parse_date("fecha", "([ T][0-9:.]+)?")} AS fecha_corte,
       entidad, provincia, canton,
       CASE WHEN regexp_full_match(sheet, 'BASE B PRIVADA ({_PLAIN_SEGMENTS})') THEN sheet[16:]
            WHEN sheet = 'BASE B PRIVADA VIVIENDA INTERES' THEN 'VIVIENDA INTERES PUBLICO'
            ELSE hoja END AS segmento,
       {", ".join(f"{number('cells.' + name)} AS {name}" for name in _AMOUNT_HEADINGS)}
FROM (
    SELECT ruta, hoja, fila, upper({strip("hoja")}) AS sheet, {_cell_by_heading("FECHA")} AS fecha,
           {_cell_by_heading("ENTIDAD")} AS entidad, {_cell_by_heading("PROVINCIA")} AS provincia, {_cell_by_heading("CANTON")} AS canton,
           {", ".join(f"{_cell_by_heading(heading)} AS {name}" for name, heading in _AMOUNT_HEADINGS.items())}
    FROM loan_sheet_rows JOIN ({_HEADER_ROWS}) USING (ruta, hoja)
    WHERE regexp_full_match(ruta, 'data/202[456]/Cartera/[^/]+[.]xlsx') AND starts_with(upper(hoja), 'BASE')
      AND fila > fila_cabecera AND list_count(celdas) > 0
) cells"""

LOAN_SHEET_LAYOUT_CHECK = f"""
SELECT *,
       CASE WHEN fila_cabecera IS NULL THEN 'NO_HEADER'
            WHEN NOT regexp_full_match(hoja, 'BASE B PRIVADA ({_PLAIN_SEGMENTS}|VIVIENDA INTERES)')
                THEN 'UNKNOWN_SHEET'
            WHEN fila_cabecera <> 2 THEN 'HEADER_MOVED'
            WHEN len(faltantes) > 0 THEN 'MISSING_COLUMN'
            ELSE 'OK' END AS resultado
FROM (
    SELECT ruta, hoja, fila_cabecera,
           [h FOR h IN {_HEADINGS} IF NOT coalesce(list_contains(titles, h), false)] AS faltantes,
           count(*) FILTER (fila > fila_cabecera AND list_count(celdas) > 0) AS registros
    FROM loan_sheet_rows LEFT JOIN ({_HEADER_ROWS}) USING (ruta, hoja)
    WHERE starts_with(upper(hoja), 'BASE')
    GROUP BY ruta, hoja, fila_cabecera, titles
)"""

LOAN_CSV_READ = f"""
SELECT archivo, num_linea, f IS NULL AS malformada, {parse_date("f[1]")} AS fecha_corte,
       f[2] AS entidad, f[3] AS provincia, f[4] AS canton, f[5] AS segmento,
       {", ".join(f"{number(f'f[{index}]')} AS {name}" for index, name in enumerate(_AMOUNT_HEADINGS, 6))},
       f[10] AS archivo_origen
FROM (
    SELECT *, CASE WHEN regexp_full_match(linea || ';', '(("([^"]|"")*"|[^";][^;]*)?;){{10}}') THEN fields END AS f
    FROM (
        SELECT *, [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(linea || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
        FROM loan_csv_lines
    )
    WHERE {strip("linea")} <> '' AND fields[1] IS DISTINCT FROM 'fecha_corte'
)"""

LOAN_CSV_EXPORT = f"""
SELECT fecha_corte, {clean_text("entidad")} AS entidad, {clean_text("provincia")} AS provincia, {clean_text("canton")} AS canton,
       segmento, {", ".join(_AMOUNT_HEADINGS)}, split_part(ruta, '/', -1) AS archivo_origen
FROM ({LOAN_SHEET_SCAN}) WHERE anio_archivo = 2026"""

STAGING_DATABASE_TRANSFER = (
    "SELECT * EXCLUDE (archivo_origen, anio_archivo, fecha_carga) FROM staging_deposits"
)

_LOAN_FIELDS = """'COL', fecha_corte, entidad, provincia, canton, segmento,
       total_saldo, por_vencer, no_devenga_intereses, vencida, NULL, NULL"""


def _raw_records_sql(sheet_records_query: str) -> str:
    return f"""
SELECT 'F1_POSTGRES' AS cod_fuente, 'CAP' AS cod_operacion, fecha_corte, entidad, provincia, canton,
       tipo_deposito AS producto, saldo AS saldo_total, NULL::DECIMAL(20,2) AS saldo_por_vencer,
       NULL::DECIMAL(20,2) AS saldo_no_devenga, NULL::DECIMAL(20,2) AS saldo_vencido,
       numero_cuentas, numero_clientes
FROM staging_deposits
UNION ALL SELECT 'F3_EXCEL', {_LOAN_FIELDS} FROM ({sheet_records_query}) WHERE anio_archivo < 2026
UNION ALL SELECT 'F4_CSV', {_LOAN_FIELDS} FROM ({LOAN_CSV_READ}) WHERE NOT malformada"""


def _cleaned_records_sql(raw_records_query: str) -> str:
    return f"""
SELECT cod_fuente, cod_operacion, fecha_corte, {clean_text("entidad")} AS nombre_entidad,
       nullif(trade, '') AS nombre_comercial,
       CASE contains(upper(entidad), 'LIQUIDACION') WHEN true THEN 'EN LIQUIDACION' WHEN false THEN 'ACTIVA' END
           AS estado_entidad,
       nullif({to_code("trade")}, '') AS cod_entidad,
       {clean_text("r.provincia")} AS provincia, {clean_text("r.canton")} AS canton,
       (nullif({to_code("r.provincia")}, '') || '_' || nullif({to_code("r.canton")}, ''))[:60] AS cod_geografia,
       {clean_text("r.producto")} AS producto,
       if(cod_operacion = 'CAP', 'DEP_', 'CRED_') || nullif({to_code("r.producto")}, '') AS cod_producto,
       saldo_total, saldo_por_vencer, saldo_no_devenga, saldo_vencido, numero_cuentas, numero_clientes
FROM (SELECT *, {trade_name("entidad")} AS trade FROM ({raw_records_query})) r"""


SOURCE_RECORDS = _cleaned_records_sql(_raw_records_sql(LOAN_SHEET_SCAN))

STANDARD_SHEET_SOURCE_RECORDS = _cleaned_records_sql(
    _raw_records_sql(
        f"""SELECT * FROM ({LOAN_SHEET_SCAN})
        SEMI JOIN (SELECT * FROM ({LOAN_SHEET_LAYOUT_CHECK}) WHERE resultado = 'OK') USING (ruta, hoja)"""
    )
)

SOURCE_QUALITY_PROFILE = (
    f"WITH raw AS MATERIALIZED ({_raw_records_sql(LOAN_SHEET_SCAN)})"
    + " UNION ALL ".join(
        f"""
SELECT cod_fuente, '{field}' AS campo, count(cod_operacion) AS filas,
       count(cod_operacion) - count({field}) AS nulos, count(DISTINCT {field}) AS distintos,
       count(*) FILTER (regexp_matches({field}::VARCHAR, '{WHITESPACE_PATTERN}{WHITESPACE_PATTERN}')) AS espacios_dobles,
       count(*) FILTER ('{field}' = 'saldo_total' AND saldo_total < 0) AS negativos
FROM (VALUES ('F1_POSTGRES'), ('F3_EXCEL'), ('F4_CSV')) s(cod_fuente) LEFT JOIN raw USING (cod_fuente)
GROUP BY cod_fuente"""
        for field in (
            "fecha_corte",
            "entidad",
            "provincia",
            "canton",
            "producto",
            "saldo_total",
        )
    )
)

LOAN_KEY_COLLISIONS = f"""
SELECT fecha_corte, nombre_entidad, provincia, canton, producto, count(*) AS filas,
       count(DISTINCT [saldo_por_vencer, saldo_no_devenga, saldo_vencido, saldo_total]) AS variantes,
       min(saldo_total) AS saldo_min, max(saldo_total) AS saldo_max
FROM ({SOURCE_RECORDS}) WHERE cod_operacion = 'COL' GROUP BY ALL HAVING count(*) > 1"""
