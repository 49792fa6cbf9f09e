"""DuckDB SQL equivalents of ``plans.feed``. Instants are represented as timezone-naive UTC timestamps."""

from ledgerstar.plans.expressions_sql import number, decimal_sum
from ledgerstar.plans.reports_sql import FLAT_FACTS

_JSON_OBJECTS = """
SELECT id_linea, make_timestamp(epoch_us(recibido)) AS recibido,
       CASE WHEN json_valid(linea) THEN CASE WHEN json_type(linea) = 'OBJECT' THEN linea::JSON END END AS doc
FROM tx_lines"""

PARSED_LINES = rf"""
SELECT id_linea, marca_tiempo, tx->>'id_tx' AS id_tx, ts AS ts_origen, tx->>'cod_entidad' AS cod_entidad,
       tx->>'entidad' AS entidad, tx->>'canal' AS canal, tx->>'tipo' AS tipo_transaccion,
       tx->>'provincia' AS provincia, tx->>'canton' AS canton, {number("(tx->>'monto')", "DOUBLE")} AS monto,
       tx->>'moneda' AS moneda, tx->>'estado' AS estado, tx->>'id_cliente' AS id_cliente,
       CASE WHEN tx IS NOT NULL THEN round((epoch_us(recibido) - epoch_us(marca_tiempo)) / 1000)::BIGINT END
           AS latencia_ingesta_ms,
       CASE WHEN doc IS NULL THEN 'not_json' WHEN tx IS NULL THEN 'no_id' END AS defecto,
       recibido, ts IS NOT NULL AND stated IS NULL AS unreadable
FROM (
    SELECT *, CASE WHEN (doc->>'id_tx') IS NOT NULL THEN doc END AS tx, tx->>'ts' AS ts,
           CASE WHEN regexp_full_match(ts, '\d{{4}}-\d\d-\d\d[T ]\d\d:[\d:.]+') THEN TRY_CAST(ts AS TIMESTAMP)
                WHEN regexp_matches(ts, '^\d{{4}}-\d\d-\d\d[T ]')
                THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS stated,
           coalesce(stated, recibido) AS marca_tiempo
    FROM ({_JSON_OBJECTS})
)"""

EVENTS = f"SELECT * FROM ({PARSED_LINES}) WHERE defecto IS NULL"

CURRENT_BANKS = """
SELECT DISTINCT ON (cod_entidad) cod_entidad, coalesce(grupo_tamanio, 'NO_DEFINIDO') AS grupo_tamanio,
       coalesce(perfil_negocio, 'NO_DEFINIDO') AS perfil_negocio
FROM cat_entity WHERE es_vigente = 1 ORDER BY version DESC, entidad_sk DESC"""

ENRICHED_LINES = f"""
SELECT p.* EXCLUDE (defecto, recibido, unreadable),
       if(defecto IS NULL, coalesce(b.grupo_tamanio, 'NO_DEFINIDO'), NULL) AS grupo_tamanio,
       if(defecto IS NULL, coalesce(b.perfil_negocio, 'NO_DEFINIDO'), NULL) AS perfil_negocio,
       if(monto >= 3000, 'MONTO_ALTO', NULL) AS alerta,
       if(defecto IS NOT NULL, ['_json_invalido'],
          if(unreadable, ['_dateparsefailure'], []) || if(b.grupo_tamanio <> 'NO_DEFINIDO', [], ['sin_catalogo'])
          || if(estado = 'RECHAZADA', ['rechazada'], [])) AS tags
FROM ({PARSED_LINES}) p LEFT JOIN ({CURRENT_BANKS}) b ON b.cod_entidad = p.cod_entidad"""

TX_PARSE = f"SELECT * EXCLUDE (recibido, unreadable) FROM ({PARSED_LINES})"

TX_SCHEMA_DRIFT = f"""
SELECT campo, tipo_json, count(*) AS lineas, min(recibido) AS primera, max(recibido) AS ultima,
       CASE WHEN campo = 'monto' THEN if(tipo_json IN ('number', 'null'), 'ok', 'wrong_type')
            WHEN campo IN ('id_tx', 'ts', 'cod_entidad', 'entidad', 'canal', 'tipo', 'provincia', 'canton', 'moneda',
                           'estado', 'id_cliente') THEN if(tipo_json IN ('string', 'null'), 'ok', 'wrong_type')
            ELSE 'undeclared' END AS veredicto
FROM (
    SELECT recibido, m.key AS campo,
           CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS tipo_json
    FROM ({_JSON_OBJECTS}), json_each(doc) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY id_linea, m.key)
) GROUP BY campo, tipo_json"""

EXPORTED_MEMBERS = f"""
SELECT id_tx, strftime(marca_tiempo, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS ts, cod_entidad, entidad, canal,
       tipo_transaccion AS tipo, provincia, canton, monto, moneda, estado, id_cliente
FROM ({EVENTS})"""

ENTITY_DICTIONARY_EXPORT = f"""
SELECT *, '"' || cod_entidad || '": "' || grupo_tamanio || '|' || perfil_negocio || '"' AS linea
FROM ({CURRENT_BANKS})"""

TX_RETENTION = f"""
WITH parsed AS ({PARSED_LINES})
SELECT *, if(borrado, 0, filas_antes) AS filas_despues
FROM (
    SELECT dia, filas_antes, dia < (SELECT max(recibido)::DATE - 7 FROM parsed) AS borrado
    FROM (SELECT marca_tiempo::DATE AS dia, count(*) AS filas_antes FROM parsed GROUP BY ALL)
)"""

TX_REPORT_METRICS = f"""
SELECT count(*) AS documentos, count(id_tx) AS transacciones, coalesce(fsum(e.monto), 0) AS monto,
       count(*) FILTER (estado = 'RECHAZADA') AS rechazadas, count(alerta) AS alertas,
       count(*) FILTER (list_contains(tags, 'sin_catalogo')) AS sin_catalogo,
       min(marca_tiempo) AS inicio, max(marca_tiempo) AS fin,
       nullif(documentos, 0) / greatest((epoch_us(fin) - epoch_us(inicio)) / 1e6, 1) AS por_segundo
FROM ({ENRICHED_LINES}) e"""

TX_ENRICHMENT_COVERAGE = f"""
SELECT cod_entidad,
       CASE WHEN cod_entidad IS NULL THEN 'no_code'
            WHEN cod_entidad NOT IN (SELECT cod_entidad FROM cat_entity) THEN 'unknown_code'
            WHEN b.grupo_tamanio IS NULL THEN 'not_current'
            WHEN b.grupo_tamanio = 'NO_DEFINIDO' THEN 'no_class' ELSE 'enriched' END AS resultado,
       coalesce(b.grupo_tamanio, 'NO_DEFINIDO') AS grupo_tamanio, transacciones
FROM (SELECT cod_entidad, count(*) AS transacciones FROM ({EVENTS}) GROUP BY ALL)
LEFT JOIN ({CURRENT_BANKS}) b USING (cod_entidad)"""

LATENCIES_PER_MINUTE = f"""
WITH parsed AS (SELECT *, date_trunc('minute', marca_tiempo) AS minuto FROM ({PARSED_LINES}))
SELECT minuto, count(id_linea) AS documentos,
       coalesce(list(latencia_ingesta_ms ORDER BY latencia_ingesta_ms) FILTER (id_tx IS NOT NULL), []) AS latencias
FROM (SELECT unnest(generate_series(min(minuto), max(minuto), INTERVAL 1 MINUTE)) AS minuto FROM parsed)
LEFT JOIN parsed USING (minuto) GROUP BY minuto"""

DASHBOARD_TX_PER_MINUTE = f"SELECT minuto, documentos FROM ({LATENCIES_PER_MINUTE})"

TX_TOP_TERMS = f"WITH feed AS MATERIALIZED ({ENRICHED_LINES})" + " UNION ALL ".join(
    f"""
SELECT '{field}' AS campo, (row_number() OVER (ORDER BY count(*) DESC, {field}))::INT AS posicion, {field} AS valor,
       count(*) AS documentos, 100 * count(*) / (SELECT count(*) FROM tx_lines) AS pct
FROM feed WHERE {field} IS NOT NULL GROUP BY {field} QUALIFY posicion <= {limit}"""
    for field, limit in (("canal", 10), ("tipo_transaccion", 10), ("grupo_tamanio", 5))
)

TX_AGAINST_DEPOSITS = f"""
SELECT cod_entidad, provincia, count(id_tx) AS transacciones, count(DISTINCT id_cliente) AS clientes,
       coalesce(fsum(amount), 0) AS monto, {decimal_sum("saldo_total")} AS captaciones,
       monto / nullif(captaciones, 0)::DOUBLE AS rotacion
FROM (
    SELECT cod_entidad, provincia, id_tx, id_cliente, monto AS amount FROM ({EVENTS})
    WHERE estado = 'APROBADA' AND cod_entidad IS NOT NULL AND provincia IS NOT NULL
    UNION ALL BY NAME
    SELECT cod_entidad, provincia, saldo_total FROM ({FLAT_FACTS}) WHERE anio_mes = '2026-05' AND naturaleza = 'PASIVO'
) GROUP BY cod_entidad, provincia"""

AUDIT_POLL_LATE_COMMITS = """
SELECT *, max(id_ejecucion) OVER (ORDER BY sondeo RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
              AS marca_agua
FROM (
    SELECT id_ejecucion, proceso, coalesce(fin, inicio) AS visible,
           time_bucket(INTERVAL 15 SECOND, visible + INTERVAL 14999999 MICROSECOND) AS sondeo
    FROM audit_log WHERE visible IS NOT NULL
) QUALIFY marca_agua > id_ejecucion"""
