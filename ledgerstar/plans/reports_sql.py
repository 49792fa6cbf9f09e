"""DuckDB SQL equivalents of ``plans.reports``."""

from ledgerstar.plans.catalogs_sql import PERIOD_FIELDS
from ledgerstar.plans.expressions_sql import date_from_key, rounded_ratio, decimal_sum

_LOANS_SUM = decimal_sum("saldo_total", "naturaleza = 'ACTIVO'")
_DEPOSITS_SUM = decimal_sum("saldo_total", "naturaleza = 'PASIVO'")

FLAT_FACTS = f"""
SELECT saldo_sk, fecha, {PERIOD_FIELDS}, cod_entidad, nombre_comercial AS entidad, estado_entidad, grupo_tamanio,
       perfil_negocio, cobertura_geo, region, provincia, canton, nivel_bancarizacion, familia, subfamilia,
       nombre_producto, cuenta_contable, es_a_la_vista <> 0 AS es_a_la_vista, nombre_operacion, naturaleza,
       tipo_tecnologia AS fuente_tecnologia, nombre_fuente, cod_fuente, saldo_total, saldo_por_vencer,
       saldo_no_devenga, saldo_vencido, saldo_improductivo, numero_cuentas, numero_clientes, saldo_promedio_cliente
FROM (SELECT *, {date_from_key("tiempo_sk")} AS fecha FROM fact_balances)
JOIN cat_entity USING (entidad_sk) JOIN cat_geography USING (geografia_sk) JOIN cat_product USING (producto_sk)
JOIN cat_operation USING (tipo_operacion_sk) JOIN cat_source USING (fuente_sk)
WHERE fecha IS NOT NULL"""

BALANCE_CUBE = f"SELECT * EXCLUDE (cod_fuente) FROM ({FLAT_FACTS})"

KPI_DEFAULT_RATE = f"""
SELECT *, {rounded_ratio("cartera_improductiva", "cartera_bruta", 2, 100)} AS pct_morosidad
FROM (
    SELECT anio, anio_mes, entidad, grupo_tamanio, subfamilia AS segmento_credito,
           {decimal_sum("saldo_total")} AS cartera_bruta, {decimal_sum("saldo_improductivo")} AS cartera_improductiva
    FROM ({FLAT_FACTS}) WHERE naturaleza = 'ACTIVO' GROUP BY ALL
)"""

KPI_INTERMEDIATION = f"""
SELECT *, {rounded_ratio("colocaciones", "captaciones", 4, digits=30)} AS ratio_intermediacion
FROM (
    SELECT anio, anio_mes, entidad, region, provincia, {_LOANS_SUM} AS colocaciones, {_DEPOSITS_SUM} AS captaciones
    FROM ({FLAT_FACTS}) GROUP BY ALL
)"""

KPI_MARKET_SHARE = f"""
WITH stakes AS (
    SELECT anio_mes, naturaleza, region, provincia, entidad, {decimal_sum("saldo_total")} AS saldo
    FROM ({FLAT_FACTS}) GROUP BY ALL
)
SELECT *, {rounded_ratio("saldo", "sum(saldo) OVER market", 3, 100)} AS pct_mercado_nacional,
       rank() OVER (market ORDER BY saldo DESC) AS ranking
FROM stakes WINDOW market AS (PARTITION BY anio_mes, naturaleza)"""

KPI_MONTHLY_CHANGE = f"""
WITH months AS (SELECT anio_mes, naturaleza, {decimal_sum("saldo_total")} AS saldo FROM ({FLAT_FACTS}) GROUP BY ALL)
SELECT m.*, p.saldo AS saldo_mes_anterior, {rounded_ratio("m.saldo - p.saldo", "p.saldo", 2, 100)} AS var_pct_mensual
FROM months m ASOF LEFT JOIN months p ON m.naturaleza = p.naturaleza AND m.anio_mes > p.anio_mes"""

ROLLUP_GEOGRAPHY = f"""
SELECT ['provincia', 'region', NULL, 'total'][grouping(region, provincia) + 1] AS nivel, region, provincia,
       {_LOANS_SUM} AS colocaciones, {_DEPOSITS_SUM} AS captaciones
FROM ({FLAT_FACTS}) WHERE anio_mes = '2026-05' GROUP BY ROLLUP (region, provincia)"""

ROLLUP_TIME_CLOSING = f"""
SELECT naturaleza, nivel, periodo, count(*) AS cortes, max(fecha) AS fecha_cierre,
       arg_max(saldo, fecha) AS saldo_cierre, {rounded_ratio("sum(saldo)", "count(*)", 2, digits=30)} AS saldo_medio
FROM (
    SELECT naturaleza, fecha, {decimal_sum("saldo_total")} AS saldo,
           unnest(['mes', 'trimestre', 'semestre', 'anio']) AS nivel,
           unnest([anio_mes, etiqueta_trim, anio || '-S' || semestre, anio::VARCHAR]) AS periodo
    FROM ({FLAT_FACTS}) GROUP BY naturaleza, fecha, anio_mes, etiqueta_trim, anio, semestre
) GROUP BY ALL"""

ROLLUP_ENTITY = f"""
SELECT anio_mes,
       ['entidad', 'perfil', 'grupo', 'total'][bit_count(grouping(grupo_tamanio, perfil_negocio, entidad)) + 1]
           AS nivel,
       grupo_tamanio, perfil_negocio, entidad, count(DISTINCT entidad) AS bancos, {_LOANS_SUM} AS colocaciones,
       {decimal_sum("saldo_improductivo", "naturaleza = 'ACTIVO'")} AS improductiva, {_DEPOSITS_SUM} AS captaciones
FROM ({FLAT_FACTS}) GROUP BY anio_mes, ROLLUP (grupo_tamanio, perfil_negocio, entidad)"""

ROLLUP_PRODUCT = f"""
WITH levels AS (
    SELECT anio_mes, ['producto', 'subfamilia', NULL, 'familia'][grouping(subfamilia, nombre_producto) + 1] AS nivel,
           familia, subfamilia, nombre_producto, {decimal_sum("saldo_total")} AS saldo, sum(numero_cuentas)::BIGINT AS cuentas
    FROM ({FLAT_FACTS}) GROUP BY anio_mes, familia, ROLLUP (subfamilia, nombre_producto)
)
SELECT l.*, {rounded_ratio("l.saldo", "p.saldo", 2, 100)} AS pct_del_padre
FROM levels l LEFT JOIN levels p ON p.anio_mes = l.anio_mes AND p.familia = l.familia
 AND (l.nivel = 'subfamilia' AND p.nivel = 'familia'
      OR l.nivel = 'producto' AND p.nivel = 'subfamilia' AND p.subfamilia = l.subfamilia)"""

QUARTER_END_EVOLUTION = f"""
SELECT year(fecha) || '-T' || quarter(fecha) AS etiqueta_trim,
       {_LOANS_SUM}::DOUBLE / 1e9 AS activo, {_DEPOSITS_SUM}::DOUBLE / 1e9 AS pasivo
FROM (SELECT *, {date_from_key("tiempo_sk")} AS fecha FROM fact_balances) JOIN cat_operation USING (tipo_operacion_sk)
WHERE month(fecha) IN (3, 6, 9, 12) GROUP BY ALL"""

DEFAULT_RATE_BY_SEGMENT = rf"""
SELECT segmento,
       CASE segmento WHEN 'MICROCREDITO' THEN 'Microcrédito'
            WHEN 'VIVIENDA INTERES PUBLICO' THEN 'Vivienda de interés público'
            ELSE array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(segmento, '\pL+|\PL+')], '')
       END AS etiqueta,
       cartera_bruta, cartera_improductiva, pct_morosidad,
       (row_number() OVER (ORDER BY pct_morosidad DESC NULLS LAST, segmento))::INT AS posicion
FROM (
    SELECT replace(subfamilia, 'CREDITO ', '') AS segmento, {decimal_sum("saldo_total")} AS cartera_bruta,
           {decimal_sum("saldo_improductivo")} AS cartera_improductiva,
           (100 * cartera_improductiva)::DOUBLE / nullif(cartera_bruta, 0) AS pct_morosidad
    FROM ({FLAT_FACTS}) WHERE naturaleza = 'ACTIVO' AND anio = 2026 GROUP BY segmento
)"""

DEFAULT_RATE_BY_YEAR = f"""
SELECT anio, count(DISTINCT anio_mes) AS meses,
       {rounded_ratio("sum(saldo_improductivo)", "sum(saldo_total)", 2, 100)} AS pct_morosidad
FROM ({FLAT_FACTS}) WHERE naturaleza = 'ACTIVO' GROUP BY anio"""

_MONTH_DEPOSITS = f"({FLAT_FACTS}) WHERE anio_mes = '2026-05' AND naturaleza = 'PASIVO'"

TOP_DEPOSIT_TAKERS = f"""
SELECT (row_number() OVER (ORDER BY captaciones DESC, entidad, grupo_tamanio NULLS LAST))::INT AS posicion, entidad,
       if(grupo_tamanio = 'PEQUENO', 'PEQUEÑO', grupo_tamanio) AS grupo, captaciones, clientes,
       translate(format('{{:,.1f}}', {rounded_ratio("captaciones", "1000000", 1)}), ',.', '.,') AS captaciones_texto,
       replace(format('{{:,}}', clientes), ',', '.') AS clientes_texto
FROM (
    SELECT entidad, grupo_tamanio, {decimal_sum("saldo_total")} AS captaciones, sum(numero_clientes)::BIGINT AS clientes
    FROM {_MONTH_DEPOSITS} GROUP BY ALL
) QUALIFY posicion <= 6"""

SIZE_GROUP_CONCENTRATION = f"""
SELECT *, replace(pct_mercado::VARCHAR, '.', ',') || ' %' AS mercado_texto
FROM (
    SELECT (row_number() OVER (ORDER BY captaciones DESC, grupo_tamanio NULLS LAST))::INT AS posicion, *,
           {rounded_ratio("captaciones", "sum(captaciones) OVER ()", 1, 100)} AS pct_mercado
    FROM (
        SELECT grupo_tamanio, count(DISTINCT entidad) AS bancos, {decimal_sum("saldo_total")} AS captaciones
        FROM {_MONTH_DEPOSITS} GROUP BY ALL
    )
)"""

GEOGRAPHY_SUMMARY = """
SELECT *, (row_number() OVER (ORDER BY cantones DESC, region))::INT AS posicion
FROM (SELECT region, count(DISTINCT provincia) AS provincias, count(*) AS cantones FROM cat_geography GROUP BY ALL)"""

DASHBOARD_MONTHLY_BALANCE = f"""
WITH facts AS (SELECT date_trunc('month', fecha)::DATE AS mes, saldo_total FROM ({FLAT_FACTS}))
SELECT mes, count(saldo_total) AS documentos, {decimal_sum("saldo_total")} AS saldo
FROM (SELECT unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes FROM facts)
LEFT JOIN facts USING (mes) GROUP BY mes"""

DASHBOARD_NONPERFORMING_BY_FAMILY = f"""
SELECT (row_number() OVER (ORDER BY cartera_improductiva DESC NULLS LAST, familia))::INT AS posicion, *
FROM (
    SELECT familia, count(*) AS documentos, {decimal_sum("saldo_improductivo")} AS cartera_improductiva
    FROM ({FLAT_FACTS}) GROUP BY ALL
) QUALIFY posicion <= 10"""

ENTITY_NAME_SEARCH = rf"""
SELECT cod_entidad, entidad, terminos, count(*) AS documentos, latest AS ultimo_corte,
       {decimal_sum("saldo_total", "fecha = latest")} AS saldo_ultimo_corte
FROM (
    SELECT *, max(fecha) OVER (PARTITION BY cod_entidad, entidad) AS latest,
           len(list_intersect(regexp_extract_all(strip_accents(lower(entidad)), '[\pL\pN]+'),
                              ['union', 'credito']))::INT AS terminos
    FROM ({FLAT_FACTS})
) WHERE terminos > 0 GROUP BY ALL"""

BALANCE_GROWTH_TREND = f"""
SELECT cod_entidad, naturaleza, count(*) AS meses, max(anio_mes) AS ultimo_mes, exp(regr_slope(y, x)) AS factor_mensual,
       exp(regr_intercept(y, x)) AS saldo_ajustado
FROM (
    SELECT cod_entidad, naturaleza, anio_mes, ln(sum(saldo_total)::DOUBLE) AS y,
           12 * anio::INT + mes - max(12 * anio::INT + mes) OVER (PARTITION BY cod_entidad, naturaleza) AS x
    FROM ({FLAT_FACTS}) GROUP BY cod_entidad, naturaleza, anio_mes, anio, mes HAVING sum(saldo_total) > 0
) GROUP BY ALL HAVING count(*) >= 2"""

EXACT_PRESENCE = f"""
SELECT anio_mes, region, count(*) AS hechos, count(DISTINCT cod_entidad) AS bancos,
       count(DISTINCT (provincia, canton)) AS cantones, count(DISTINCT (cod_entidad, provincia, canton)) AS presencias
FROM ({FLAT_FACTS}) GROUP BY ALL"""
