"""DuckDB SQL equivalents of the queries in ``plans.warehouse``."""

from ledgerstar.plans import reports_sql
from ledgerstar.plans.catalogs_sql import (
    CALENDAR_BUILD,
    ENTITY_CATALOG_MERGE,
    ENTITY_NAME_CONFORM,
    GEOGRAPHY_CATALOG_MERGE,
    PRODUCT_CATALOG_BUILD,
)
from ledgerstar.plans.expressions_sql import date_from_key, rounded_ratio, decimal_sum
from ledgerstar.plans.sources_sql import SOURCE_RECORDS, STANDARD_SHEET_SOURCE_RECORDS

# Each catalog with its surrogate key, business key, dimension name and orphan flag.
_CATALOGS = (
    ("cat_entity", "entidad_sk", "cod_entidad, version", "dim_entidad", "sin_entidad"),
    (
        "cat_geography",
        "geografia_sk",
        "cod_geografia",
        "dim_geografia",
        "sin_geografia",
    ),
    ("cat_product", "producto_sk", "cod_producto", "dim_producto", "sin_producto"),
    (
        "cat_operation",
        "tipo_operacion_sk",
        "cod_operacion",
        "dim_tipo_operacion",
        "sin_operacion",
    ),
    ("cat_source", "fuente_sk", "cod_fuente", "dim_fuente_datos", "sin_fuente"),
)
_FACT_KEYS = ", ".join(["tiempo_sk", *(key for _, key, *_ in _CATALOGS)])
_LOAN_COMPONENTS_SUM = "(saldo_por_vencer + saldo_no_devenga + saldo_vencido)"


def _resolved_records_sql(records_query: str) -> str:
    lookups = (
        f"(SELECT max({key}) FROM {table} c WHERE c.{business_key} = r.{business_key}) AS {key}"
        for table, key, business_key, *_ in _CATALOGS[1:]
    )
    return f"""
WITH records AS MATERIALIZED ({records_query})
SELECT *, CASE WHEN fecha_corte IS NULL THEN 'no_date' WHEN cod_entidad IS NULL THEN 'no_entity'
               WHEN coalesce(saldo_total, -1) < 0 THEN 'bad_balance' WHEN entidad_sk IS NULL THEN 'no_version'
               WHEN geografia_sk IS NULL THEN 'no_geography' WHEN producto_sk IS NULL THEN 'no_product'
               WHEN tipo_operacion_sk IS NULL OR fuente_sk IS NULL THEN 'no_catalog' END AS motivo
FROM (
    SELECT *, {", ".join(lookups)},
           (SELECT first(c.entidad_sk ORDER BY version DESC, c.entidad_sk DESC) FROM cat_entity c
            WHERE c.cod_entidad = r.cod_entidad
              AND fecha_corte BETWEEN fecha_inicio_vig AND fecha_fin_vig) AS entidad_sk
    FROM records r
)"""


def _facts_sql(records_query: str) -> str:
    return f"""
SELECT strftime(fecha_corte, '%Y%m%d')::INT AS {_FACT_KEYS}, saldo_total, saldo_por_vencer, saldo_no_devenga,
       saldo_vencido, (saldo_no_devenga + saldo_vencido)::DECIMAL(20,2) AS saldo_improductivo, numero_cuentas,
       numero_clientes, {rounded_ratio("saldo_total", "numero_clientes", 2)} AS saldo_promedio_cliente
FROM ({_resolved_records_sql(records_query)}) WHERE motivo IS NULL"""


WAREHOUSE_LOAD = _facts_sql(SOURCE_RECORDS)

MIRROR_WAREHOUSE_LOAD = (
    _facts_sql(STANDARD_SHEET_SOURCE_RECORDS)
    + " AND fecha_corte IN (SELECT fecha_corte FROM staging_deposits)"
)

LOAD_REJECTS = f"""
SELECT motivo, cod_fuente, fecha_corte, nombre_entidad, cod_entidad, cod_geografia, cod_producto, saldo_total
FROM ({_resolved_records_sql(SOURCE_RECORDS)}) WHERE motivo IS NOT NULL"""

QUARANTINE_RELOAD = f"""
WITH banks AS MATERIALIZED ({ENTITY_CATALOG_MERGE}), cantons AS MATERIALIZED ({GEOGRAPHY_CATALOG_MERGE}),
known_products AS MATERIALIZED (
    SELECT cod_producto FROM cat_product UNION SELECT cod_producto FROM ({PRODUCT_CATALOG_BUILD})
)
SELECT cod_fuente, motivo, resultado, count(*) AS registros, {decimal_sum("saldo_total")} AS saldo
FROM (
    SELECT *, CASE WHEN motivo IN ('no_date', 'no_entity', 'bad_balance') THEN motivo
        WHEN NOT EXISTS (SELECT 1 FROM banks b WHERE b.cod_entidad = q.cod_entidad
                         AND q.fecha_corte BETWEEN b.fecha_inicio_vig AND b.fecha_fin_vig) THEN 'no_version'
        WHEN NOT EXISTS (SELECT 1 FROM cantons c WHERE c.cod_geografia = q.cod_geografia) THEN 'no_geography'
        WHEN NOT EXISTS (SELECT 1 FROM known_products p WHERE p.cod_producto = q.cod_producto) THEN 'no_product'
        WHEN tipo_operacion_sk IS NULL OR fuente_sk IS NULL THEN 'no_catalog' ELSE 'loaded' END AS resultado
    FROM ({_resolved_records_sql(SOURCE_RECORDS)}) q WHERE motivo IS NOT NULL
) GROUP BY ALL"""

_VIEW_MEASURES = {
    "balance_cube": (reports_sql.BALANCE_CUBE, "saldo_total"),
    "kpi_default_rate": (reports_sql.KPI_DEFAULT_RATE, "cartera_bruta"),
    "kpi_intermediation": (
        reports_sql.KPI_INTERMEDIATION,
        "list_sum([colocaciones, captaciones])",
    ),
    "kpi_market_share": (reports_sql.KPI_MARKET_SHARE, "saldo"),
    "kpi_monthly_change": (reports_sql.KPI_MONTHLY_CHANGE, "saldo"),
}
WAREHOUSE_VIEWS_PUBLISH = " UNION ALL ".join(
    f"""
SELECT 'loaded' AS fase, '{name}' AS vista, count(*) AS filas, {decimal_sum(measure)} AS saldo FROM ({query})
UNION ALL SELECT 'empty', '{name}', 0, NULL"""
    for name, (query, measure) in _VIEW_MEASURES.items()
)

FACT_MONTH_RELOAD = f"""
SELECT tiempo_sk, tipo_operacion_sk, fuente_sk, count(*) AS hechos, count(*) AS claves,
       {decimal_sum("saldo_total")} AS saldo, recargado
FROM (
    SELECT *, false AS recargado FROM fact_balances WHERE tiempo_sk NOT BETWEEN 20260501 AND 20260531
    UNION ALL BY NAME
    SELECT *, true AS recargado FROM ({WAREHOUSE_LOAD}) WHERE tiempo_sk BETWEEN 20260501 AND 20260531
) GROUP BY ALL"""

FACT_ORPHANS = f"""
SELECT * FROM (
    SELECT saldo_sk, {date_from_key("tiempo_sk")} IS NULL AS sin_tiempo,
           {", ".join(f"{key} NOT IN (SELECT {key} FROM {table}) AS {flag}" for table, key, *_, flag in _CATALOGS)},
           saldo_total
    FROM fact_balances
) WHERE sin_tiempo OR {" OR ".join(flag for *_, flag in _CATALOGS)}"""

ACCOUNTING_IDENTITY_VIOLATIONS = f"""
SELECT saldo_sk, tiempo_sk, entidad_sk, saldo_total, {_LOAN_COMPONENTS_SUM}::DECIMAL(30,2) AS suma_partes,
       (saldo_total - {_LOAN_COMPONENTS_SUM})::DECIMAL(30,2) AS diferencia
FROM fact_balances WHERE saldo_total - {_LOAN_COMPONENTS_SUM} NOT BETWEEN -0.05 AND 0.05"""

_CHECKS = (
    *(
        f"'filas', '{table}', count(*) FROM {table}"
        for table, *_ in (["fact_balances"], *_CATALOGS)
    ),
    "'huerfanos', 'tiempo_sk', count(*) FROM orphans WHERE sin_tiempo",
    *(
        f"'huerfanos', '{key}', count(*) FROM orphans WHERE {flag}"
        for _, key, *_, flag in _CATALOGS
    ),
    f"'descuadradas', 'fact_balances', count(*) FROM ({ACCOUNTING_IDENTITY_VIOLATIONS})",
    "'negativos', 'fact_balances', count(*) FROM fact_balances WHERE saldo_total < 0",
    f"'cortes', 'fact_balances', count(DISTINCT {date_from_key('tiempo_sk')}) FROM fact_balances",
    f"'anios', 'fact_balances', count(DISTINCT year({date_from_key('tiempo_sk')})) FROM fact_balances",
    "'multiversion', 'cat_entity', count(*) FROM (SELECT 1 FROM cat_entity GROUP BY cod_entidad HAVING count(*) > 1)",
    "'regiones', 'cat_geography', count(DISTINCT region) FROM cat_geography",
    "'provincias', 'cat_geography', count(DISTINCT provincia) FROM cat_geography",
)
WAREHOUSE_VALIDATION = f"""
WITH orphans AS ({FACT_ORPHANS})
SELECT *, if(prueba IN ('huerfanos', 'descuadradas', 'negativos'), if(valor = 0, 'OK', 'FALLA'), 'INFO') AS resultado
FROM ({" UNION ALL ".join(f"SELECT {check}" for check in _CHECKS)}) checks(prueba, objeto, valor)"""

_CONSTRAINTS = (
    ("fact_balances", "primaria", "saldo_sk"),
    ("fact_balances", "grano", _FACT_KEYS),
    *((table, "primaria", key) for table, key, *_ in _CATALOGS),
    *((table, "negocio", business_key) for table, _, business_key, *_ in _CATALOGS),
)
WAREHOUSE_KEY_CONSTRAINTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS objeto, '{key_type}' AS clave, '{columns}' AS columnas,
       count(*) FILTER (copy = 2) AS repetidas, count(*) FILTER (copy > 1) AS sobrantes
FROM (SELECT row_number() OVER (PARTITION BY {columns}) AS copy FROM {table})"""
    for table, key_type, columns in _CONSTRAINTS
)

SOURCE_LINEAGE = f"""
SELECT cod_fuente, tipo_tecnologia, if(cod_fuente = 'F2_MYSQL', 'DIMENSIONES', 'TABLA DE HECHOS') AS alimenta,
       coalesce(n, {" + ".join(f"(SELECT count(*) FROM {table})" for table, *_ in _CATALOGS)}) AS filas_aportadas,
       saldo, coalesce(format('{{:,.2f}}', {rounded_ratio("saldo", "1000000", 2)}), '-') AS saldo_millones
FROM cat_source
LEFT JOIN (SELECT fuente_sk, count(*) AS n, {decimal_sum("saldo_total")} AS saldo FROM fact_balances GROUP BY ALL)
USING (fuente_sk)"""

ENTITY_TIME_COVERAGE = f"""
WITH dated AS (
    SELECT cod_entidad, {date_from_key("tiempo_sk")} AS fecha, strftime(fecha, '%Y-%m') AS mes
    FROM fact_balances LEFT JOIN cat_entity USING (entidad_sk) WHERE fecha IS NOT NULL
)
SELECT * EXCLUDE (seen),
       [strftime(m, '%Y-%m') FOR m IN range((desde || '-01')::DATE, (hasta || '-01')::DATE, INTERVAL 1 MONTH)
        IF NOT list_contains(seen, strftime(m, '%Y-%m'))] AS meses_faltantes
FROM (
    SELECT nivel, cod_entidad, min(mes) AS desde, max(mes) AS hasta, count(DISTINCT fecha) AS cortes,
           count(DISTINCT year(fecha)) AS anios, list(DISTINCT mes) AS seen
    FROM (
        SELECT 'entidad' AS nivel, * FROM dated WHERE cod_entidad IS NOT NULL
        UNION ALL SELECT 'sistema', NULL, fecha, mes FROM dated
    ) GROUP BY ALL
)"""

STAGING_RECONCILIATION = f"""
SELECT coalesce(mes, 'TOTAL') AS periodo, count(*) AS filas_staging, count(*) FILTER (motivo IS NULL) AS filas_almacen,
       coalesce({decimal_sum("saldo_total")}, 0) AS saldo_staging,
       coalesce({decimal_sum("saldo_total", "motivo IS NULL")}, 0) AS saldo_almacen,
       if(filas_staging = filas_almacen AND saldo_staging = saldo_almacen, 'OK', 'DIFIERE') AS cuadre
FROM (SELECT *, strftime(fecha_corte, '%Y-%m') AS mes FROM ({_resolved_records_sql(SOURCE_RECORDS)}) WHERE cod_operacion = 'CAP')
GROUP BY ROLLUP (mes)"""

STORED_DEPOSITS_AUDIT = f"""
SELECT if(grouping(periodo) = 0, 'banco', 'total') AS nivel, periodo, cod_entidad,
       count(*) FILTER (staged) AS filas_staging, count(*) FILTER (NOT staged) AS filas_almacen,
       coalesce({decimal_sum("saldo", "staged")}, 0) AS saldo_staging,
       coalesce({decimal_sum("saldo", "NOT staged")}, 0) AS saldo_almacen,
       if(filas_staging = filas_almacen AND saldo_staging = saldo_almacen, 'OK', 'DIFIERE') AS cuadre
FROM (
    SELECT true AS staged, strftime(fecha_corte, '%Y-%m') AS periodo, nullif(cod_entidad, '') AS cod_entidad, saldo
    FROM staging_deposits JOIN ({ENTITY_NAME_CONFORM}) USING (entidad)
    UNION ALL
    SELECT false, strftime({date_from_key("tiempo_sk")}, '%Y-%m'), cod_entidad, saldo_total
    FROM fact_balances LEFT JOIN cat_entity USING (entidad_sk)
    WHERE tipo_operacion_sk IN (SELECT tipo_operacion_sk FROM cat_operation WHERE nombre_operacion = 'CAPTACION')
) GROUP BY GROUPING SETS ((periodo, cod_entidad), ())"""

_MAIN_AND_MIRROR_CTES = f"WITH main AS MATERIALIZED ({WAREHOUSE_LOAD}), mirror AS MATERIALIZED ({MIRROR_WAREHOUSE_LOAD})"

_DIMENSION_SIZES = " ".join(
    f"UNION ALL SELECT 'filas', '{name}', count(*), count(*) FROM {table}"
    for table, *_, name, _ in _CATALOGS
)

MIRROR_RECONCILIATION = f"""{_MAIN_AND_MIRROR_CTES}
SELECT medida, objeto, a::DECIMAL(30,2) AS principal, b::DECIMAL(30,2) AS espejo, if(a = b, 'OK', 'DIFIERE') AS cuadre
FROM (
    SELECT 'saldo', naturaleza, sum(saldo_total) FILTER (in_main), sum(saldo_total) FILTER (NOT in_main)
    FROM (SELECT *, true AS in_main FROM main UNION ALL SELECT *, false FROM mirror)
    JOIN cat_operation USING (tipo_operacion_sk) GROUP BY naturaleza
    UNION ALL SELECT 'filas', 'fact', (SELECT count(*) FROM main), (SELECT count(*) FROM mirror)
    UNION ALL SELECT 'filas', 'dim_tiempo', (SELECT count(*) FROM ({CALENDAR_BUILD})),
                     (SELECT count(DISTINCT fecha_corte) FROM staging_deposits)
    {_DIMENSION_SIZES}
) sides(medida, objeto, a, b)"""

MIRROR_ROW_DIFF = f"""{_MAIN_AND_MIRROR_CTES}
SELECT * FROM (
    SELECT * EXCLUDE (in_main), count(*) FILTER (in_main) AS veces_principal,
           count(*) FILTER (NOT in_main) AS veces_espejo
    FROM (SELECT *, true AS in_main FROM main UNION ALL SELECT *, false FROM mirror) GROUP BY ALL
) WHERE veces_principal <> veces_espejo"""
