"""DuckDB reference queries for ``plans.catalogs``."""

from ledgerstar.plans.expressions_sql import (
    to_code,
    collapse_whitespace,
    strip,
    clean_text,
    trade_name,
)
from ledgerstar.plans.sources_sql import SOURCE_RECORDS

_RECORDS = f"WITH records AS MATERIALIZED ({SOURCE_RECORDS})"

PERIOD_FIELDS = """
       year(fecha)::SMALLINT AS anio, if(month(fecha) <= 6, 1, 2)::SMALLINT AS semestre,
       quarter(fecha)::SMALLINT AS trimestre, month(fecha)::SMALLINT AS mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(fecha)] AS nombre_mes,
       strftime(fecha, '%Y-%m') AS anio_mes, year(fecha) || '-T' || quarter(fecha) AS etiqueta_trim"""

ENTITY_NAME_CONFORM = f"""
SELECT *, {to_code("nombre_comercial")} AS cod_entidad
FROM (
    SELECT entidad, count(*) AS filas, {collapse_whitespace("entidad")} AS nombre_entidad,
           {trade_name("entidad")} AS nombre_comercial,
           if(contains(upper(entidad), 'LIQUIDACION'), 'EN LIQUIDACION', 'ACTIVA') AS estado_entidad
    FROM staging_deposits GROUP BY entidad
)"""

CALENDAR_BUILD = f"""{_RECORDS}
SELECT strftime(fecha, '%Y%m%d')::INT AS tiempo_sk, fecha, anio, semestre, trimestre, mes, nombre_mes,
       nombre_mes[:3] AS nombre_mes_corto, anio_mes, etiqueta_trim, day(fecha)::SMALLINT AS dia_del_mes,
       mes IN (3, 6, 9, 12) AS es_fin_trimestre, mes = 12 AS es_fin_anio, mes = 12 AS es_cierre_fiscal
FROM (
    SELECT fecha, {PERIOD_FIELDS}
    FROM (SELECT DISTINCT fecha_corte AS fecha FROM records WHERE cod_entidad IS NOT NULL AND saldo_total >= 0)
    WHERE fecha IS NOT NULL
)"""

_VERSIONS = """
SELECT cod_entidad, (row_number() OVER w)::INT AS version, nombre_entidad, nombre_comercial, estado_entidad,
       fecha_inicio_vig, coalesce(lead(fecha_inicio_vig) OVER w - 1, DATE '9999-12-31') AS fecha_fin_vig,
       lead(fecha_inicio_vig) OVER w IS NULL AS es_vigente
FROM (
    SELECT cod_entidad, nombre_entidad, nombre_comercial, estado_entidad, min(fecha_corte) AS fecha_inicio_vig
    FROM records WHERE cod_entidad IS NOT NULL AND fecha_corte IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY cod_entidad ORDER BY fecha_inicio_vig, estado_entidad, nombre_entidad)"""
ENTITY_VERSIONS_BUILD = _RECORDS + _VERSIONS

ENTITY_SIZE_CLASS = f"""
SELECT nombre_comercial, volumen, so_far::DOUBLE / nullif(everything, 0)::DOUBLE AS cuota_acumulada,
       CASE WHEN everything = 0 THEN 'PEQUENO'
            WHEN 10 * so_far * sign(everything) <= 7 * abs(everything) THEN 'GRANDE'
            WHEN 10 * so_far * sign(everything) <= 9 * abs(everything) THEN 'MEDIANO'
            ELSE 'PEQUENO' END AS grupo_tamanio
FROM (
    SELECT *, sum(volumen) OVER (ORDER BY volumen DESC, nombre_comercial) AS so_far,
           sum(volumen) OVER () AS everything
    FROM (
        SELECT nombre_comercial, sum(coalesce(saldo, 0))::DECIMAL(30,2) AS volumen
        FROM staging_deposits JOIN ({ENTITY_NAME_CONFORM}) USING (entidad) WHERE cod_entidad <> '' GROUP BY ALL
    )
)"""

_PROFILES = """
SELECT nombre_comercial, cartera,
       micro::DOUBLE / nullif(cartera, 0) AS cuota_microfinanzas, consumo::DOUBLE / nullif(cartera, 0) AS cuota_consumo,
       comercial::DOUBLE / nullif(cartera, 0) AS cuota_comercial, casa::DOUBLE / nullif(cartera, 0) AS cuota_vivienda,
       CASE greatest(cuota_microfinanzas, cuota_consumo, cuota_comercial, cuota_vivienda, 0.5)
            WHEN cuota_microfinanzas THEN 'MICROFINANZAS' WHEN cuota_consumo THEN 'CONSUMO'
            WHEN cuota_comercial THEN 'COMERCIAL' WHEN cuota_vivienda THEN 'VIVIENDA' ELSE 'MIXTO' END AS perfil_negocio
FROM (
    SELECT nombre_comercial, sum(saldo)::DECIMAL(30,2) AS cartera,
           sum(if(producto = 'MICROCREDITO', saldo, 0)) AS micro, sum(if(producto = 'CONSUMO', saldo, 0)) AS consumo,
           sum(if(producto = 'PRODUCTIVO', saldo, 0)) AS comercial,
           sum(if(producto IN ('INMOBILIARIO', 'VIVIENDA INTERES PUBLICO'), saldo, 0)) AS casa
    FROM (SELECT *, coalesce(saldo_total, 0) AS saldo FROM records)
    WHERE cod_operacion = 'COL' AND cod_entidad IS NOT NULL GROUP BY ALL
)"""
ENTITY_BUSINESS_PROFILE = _RECORDS + _PROFILES

_COVERAGE = """
SELECT nombre_comercial, count(DISTINCT provincia) AS num_provincias, count(DISTINCT canton) AS num_cantones,
       CASE WHEN num_provincias < 5 THEN 'LOCAL' WHEN num_provincias < 15 THEN 'REGIONAL' ELSE 'NACIONAL' END
           AS cobertura_geo
FROM records WHERE cod_entidad IS NOT NULL GROUP BY nombre_comercial"""
ENTITY_COVERAGE = _RECORDS + _COVERAGE

ENTITY_CATALOG_BUILD = f"""{_RECORDS}
SELECT row_number() OVER (ORDER BY cod_entidad, version) AS entidad_sk, cod_entidad, version, fecha_inicio_vig,
       fecha_fin_vig, es_vigente, nombre_entidad, v.nombre_comercial, estado_entidad,
       coalesce(s.grupo_tamanio, 'PEQUENO') AS grupo_tamanio, coalesce(p.perfil_negocio, 'MIXTO') AS perfil_negocio,
       cobertura_geo, num_provincias, num_cantones, fecha_inicio_vig AS fecha_alta
FROM (
    SELECT *, first(nombre_comercial) OVER (PARTITION BY cod_entidad ORDER BY nombre_entidad) AS chosen
    FROM ({_VERSIONS})
) v
LEFT JOIN ({ENTITY_SIZE_CLASS}) s ON s.nombre_comercial = chosen
LEFT JOIN ({_PROFILES}) p ON p.nombre_comercial = chosen
LEFT JOIN ({_COVERAGE}) c ON c.nombre_comercial = chosen"""

GEOGRAPHY_CATALOG_BUILD = f"""{_RECORDS},
places AS (
    SELECT *, {to_code("provincia")} AS province
    FROM (
        SELECT cod_geografia, first(r.provincia ORDER BY r.provincia, r.canton) AS provincia,
               first(r.canton ORDER BY r.provincia, r.canton) AS canton,
               count(DISTINCT nombre_entidad) AS banks, sum(coalesce(saldo_total, 0)) AS money
        FROM records r WHERE cod_geografia IS NOT NULL GROUP BY cod_geografia
    )
),
votes AS (
    SELECT province, {clean_text("d.region")} AS named, count(*) AS n
    FROM staging_deposits d
    JOIN places ON cod_geografia = ({to_code("d.provincia")} || '_' || {to_code("d.canton")})[:60]
    WHERE named IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY cod_geografia) AS geografia_sk, cod_geografia, canton, provincia,
       coalesce(winner, 'NO DEFINIDA') AS region,
       CASE WHEN banks < 4 THEN 'BAJA' WHEN banks < 10 THEN 'MEDIA' ELSE 'ALTA' END AS nivel_bancarizacion,
       banks AS num_entidades_presentes,
       row_number() OVER (PARTITION BY province ORDER BY money DESC, canton, cod_geografia) = 1 AS es_canton_principal,
       coalesce(winner, 'NO DEFINIDA') = 'NO DEFINIDA' AS es_registro_desconocido
FROM places
LEFT JOIN (SELECT province, first(named ORDER BY n DESC, named) AS winner FROM votes GROUP BY ALL) USING (province)"""

PRODUCT_CATALOG_BUILD = f"""{_RECORDS},
products AS (
    SELECT cod_producto, cod_operacion = 'CAP' AS deposit, min(producto) AS nombre_producto,
           row_number() OVER (PARTITION BY cod_operacion ORDER BY min(producto)) + if(deposit, 99, 0) AS place
    FROM records WHERE cod_producto IS NOT NULL GROUP BY cod_producto, cod_operacion
),
accounts AS (
    SELECT 'DEP_' || {to_code("tipo_deposito")} AS cod_producto, min(nullif({strip("cuenta_contable")}, '')) AS account
    FROM staging_deposits GROUP BY ALL
),
terms(term, shortest, longest) AS (
    VALUES ('De 1 a 30 dias', 1, 30), ('De 31 a 90 dias', 31, 90), ('De 91 a 180 dias', 91, 180),
           ('De 181 A 360 dias', 181, 360), ('De mas De 361 dias', 361, NULL)
)
SELECT row_number() OVER (ORDER BY place, deposit) AS producto_sk, cod_producto, nombre_producto,
       if(deposit, 'DEPOSITO', 'CARTERA') AS familia,
       if(deposit, if(term IS NULL, 'A LA VISTA', 'PLAZO FIJO'), 'CREDITO ' || nombre_producto) AS subfamilia,
       account AS cuenta_contable, deposit AND term IS NULL AS es_a_la_vista, shortest AS plazo_dias_min,
       longest AS plazo_dias_max, place::INT AS orden_presentacion
FROM products LEFT JOIN accounts USING (cod_producto)
LEFT JOIN terms ON deposit AND term = strip_accents(nombre_producto)"""

ENTITY_CATALOG_MERGE = f"""{_RECORDS},
added AS (
    SELECT * FROM ({_VERSIONS}) v
    WHERE NOT EXISTS (
        SELECT 1 FROM cat_entity s
        WHERE s.cod_entidad = v.cod_entidad
          AND (s.nombre_entidad = v.nombre_entidad OR s.fecha_inicio_vig >= v.fecha_inicio_vig))
)
SELECT cod_entidad, (coalesce(highest, 0) + row_number() OVER w)::INT AS version, NULL::BIGINT AS sk_previo,
       nombre_entidad, estado_entidad, fecha_inicio_vig,
       coalesce(lead(fecha_inicio_vig) OVER w - 1, DATE '9999-12-31') AS fecha_fin_vig,
       lead(fecha_inicio_vig) OVER w IS NULL AS es_vigente, 'INSERT' AS accion
FROM added LEFT JOIN (SELECT cod_entidad, max(version) AS highest FROM cat_entity GROUP BY ALL) USING (cod_entidad)
WINDOW w AS (PARTITION BY cod_entidad ORDER BY added.version)
UNION ALL
SELECT cod_entidad, version, entidad_sk, nombre_entidad, estado_entidad, fecha_inicio_vig,
       if(closes, least(fecha_fin_vig, starts - 1), fecha_fin_vig), NOT closes AND es_vigente = 1,
       if(closes, 'CLOSE', 'KEEP')
FROM (
    SELECT *, starts IS NOT NULL AND (es_vigente = 1 OR fecha_fin_vig >= starts) AS closes
    FROM cat_entity
    LEFT JOIN (SELECT cod_entidad, min(fecha_inicio_vig) AS starts FROM added GROUP BY ALL) USING (cod_entidad)
)"""

GEOGRAPHY_CATALOG_MERGE = f"""
SELECT cod_geografia, s.geografia_sk AS sk_previo, coalesce(s.provincia, d.provincia) AS provincia,
       coalesce(s.canton, d.canton) AS canton, coalesce(d.region, s.region) AS region,
       coalesce(d.nivel_bancarizacion, s.nivel_bancarizacion) AS nivel_bancarizacion,
       coalesce(d.num_entidades_presentes, s.num_entidades_presentes) AS num_entidades_presentes,
       coalesce(d.es_canton_principal, s.principal) AS es_canton_principal,
       CASE WHEN s.geografia_sk IS NULL THEN 'INSERT' WHEN d.geografia_sk IS NULL THEN 'RETAIN'
            WHEN d.region = s.region AND d.nivel_bancarizacion = s.nivel_bancarizacion
             AND d.num_entidades_presentes = s.num_entidades_presentes AND d.es_canton_principal = s.principal
            THEN 'SAME' ELSE 'UPDATE' END AS accion
FROM (SELECT *, coalesce(es_canton_principal = 1, false) AS principal FROM cat_geography) s
FULL JOIN ({GEOGRAPHY_CATALOG_BUILD}) d USING (cod_geografia)"""

ENTITY_VERSION_LOOKUP = f"""
SELECT id_registro, nullif(n.cod_entidad, '') AS cod_entidad, count(c.entidad_sk) AS coincidencias,
       first(c.entidad_sk ORDER BY c.version DESC, c.entidad_sk DESC) AS entidad_sk, max(c.version) AS version,
       first(c.estado_entidad ORDER BY c.version DESC, c.entidad_sk DESC) AS estado_entidad,
       CASE WHEN n.cod_entidad = '' THEN 'no_entity'
            WHEN n.cod_entidad NOT IN (SELECT cod_entidad FROM cat_entity) THEN 'unknown_code'
            ELSE ['no_version', 'matched', 'overlap'][least(count(c.entidad_sk), 2) + 1] END AS resultado
FROM staging_deposits JOIN ({ENTITY_NAME_CONFORM}) n USING (entidad)
LEFT JOIN cat_entity c ON c.cod_entidad = nullif(n.cod_entidad, '')
    AND fecha_corte BETWEEN fecha_inicio_vig AND fecha_fin_vig
GROUP BY id_registro, n.cod_entidad"""

ENTITY_VERSION_HISTORY = """
SELECT cod_entidad, version, nombre_entidad, estado_entidad, fecha_inicio_vig, fecha_fin_vig,
       es_vigente = 1 AS es_vigente,
       CASE WHEN fecha_fin_vig < fecha_inicio_vig THEN 'empty'
            WHEN next_start <= fecha_fin_vig THEN 'overlap'
            WHEN next_start > fecha_fin_vig + 1 THEN 'gap' END AS falla
FROM (
    SELECT *, (SELECT first(n.fecha_inicio_vig ORDER BY n.version, n.fecha_inicio_vig) FROM cat_entity n
               WHERE n.cod_entidad = c.cod_entidad AND n.version > c.version) AS next_start
    FROM cat_entity c
) WHERE cod_entidad IN (SELECT cod_entidad FROM cat_entity GROUP BY ALL HAVING count(*) > 1)"""

LOAN_REGION_ENRICH = f"""{_RECORDS}
SELECT cod_fuente, fecha_corte, cod_entidad, r.provincia, r.canton, cod_geografia, cod_producto, saldo_total,
       coalesce(g.region, 'NO DEFINIDA') AS region, geografia_sk IS NOT NULL AS en_catalogo
FROM records r
LEFT JOIN (SELECT DISTINCT ON (cod_geografia) * FROM cat_geography ORDER BY geografia_sk DESC) g USING (cod_geografia)
WHERE cod_operacion = 'COL'"""
