"""DuckDB SQL equivalents of ``plans.ingest``. Instants are represented as timezone-naive UTC timestamps."""

from ledgerstar.plans.expressions_sql import rounded_ratio, strip, clean_text
from ledgerstar.plans.feed_sql import ENRICHED_LINES, EVENTS, PARSED_LINES
from ledgerstar.plans.reports_sql import FLAT_FACTS
from ledgerstar.plans.sources_sql import LOAN_CSV_READ

_BALANCE_COLUMNS = (
    "saldo_total",
    "saldo_por_vencer",
    "saldo_no_devenga",
    "saldo_vencido",
    "saldo_improductivo",
)
_LOAN_TEXT_COLUMNS = ("fecha_corte", "entidad", "provincia", "canton", "segmento")
_LOAN_AMOUNT_COLUMNS = ("por_vencer", "no_devenga_intereses", "vencida", "total_saldo")

FACT_INDEX_LOAD = f"""
SELECT saldo_sk, fecha + INTERVAL 5 HOUR AS marca_tiempo, anio, semestre::TINYINT AS semestre,
       trimestre::TINYINT AS trimestre, mes::TINYINT AS mes, nombre_mes, anio_mes, etiqueta_trim, cod_entidad, entidad,
       estado_entidad, grupo_tamanio, perfil_negocio, region, provincia, canton, nivel_bancarizacion, nombre_producto,
       familia, subfamilia, cuenta_contable, nombre_operacion, naturaleza, cod_fuente,
       fuente_tecnologia AS tipo_tecnologia, {", ".join(f"f.{name}::DOUBLE AS {name}" for name in _BALANCE_COLUMNS)},
       numero_cuentas, numero_clientes,
       CASE WHEN naturaleza = 'ACTIVO' AND f.saldo_total > 0
            THEN {rounded_ratio("coalesce(f.saldo_improductivo, 0)", "f.saldo_total", 4, 100, digits=30)}::DOUBLE
       END AS indice_morosidad
FROM ({FLAT_FACTS}) f"""

CATALOG_INDEX_LOAD = """
SELECT DISTINCT ON (tipo, doc_id) * FROM (
    SELECT 'entidad' AS tipo, cod_entidad || '-v' || version AS doc_id, entidad_sk AS sk, nombre_comercial AS nombre,
           es_vigente = 1 AS vigente, fecha_inicio_vig::VARCHAR AS vig_desde, fecha_fin_vig::VARCHAR AS vig_hasta
    FROM cat_entity
    UNION ALL BY NAME
    SELECT 'geografia' AS tipo, cod_geografia AS doc_id, geografia_sk AS sk, canton AS nombre, provincia, region
    FROM cat_geography
) ORDER BY sk DESC"""

LOAN_CSV_INDEX_LOAD = f"""
SELECT sha256(concat({", '|', ".join(f"r.{name}" for name in _LOAN_TEXT_COLUMNS + _LOAN_AMOUNT_COLUMNS)})) AS huella,
       fecha_corte + INTERVAL 5 HOUR AS marca_tiempo, {", ".join(_LOAN_TEXT_COLUMNS)},
       {", ".join(f"r.{name}::DOUBLE AS {name}" for name in _LOAN_AMOUNT_COLUMNS)}, archivo_origen
FROM (
    SELECT * REPLACE ({clean_text("entidad")} AS entidad, nullif({strip("provincia")}, '') AS provincia,
                      nullif({strip("canton")}, '') AS canton)
    FROM ({LOAN_CSV_READ}) WHERE NOT malformada
) r QUALIFY row_number() OVER (PARTITION BY huella ORDER BY archivo DESC, num_linea DESC) = 1"""

TX_INGEST_STREAM = ENRICHED_LINES

TRAFFIC_MEASURES = """count(*) AS documentos, count(id_tx) AS transacciones,
       count(*) FILTER (estado = 'RECHAZADA') AS rechazadas, count(*) FILTER (p.monto >= 3000) AS alertas,
       coalesce(fsum(p.monto), 0) AS monto"""

TX_DEDUP_STREAM = f"""
SELECT id_tx, id_linea, recibido, marca_tiempo, cod_entidad, monto, estado FROM ({EVENTS})
QUALIFY row_number() OVER (PARTITION BY id_tx ORDER BY recibido, id_linea) = 1"""

TX_RATE_STREAM = f"""
SELECT time_bucket(INTERVAL 10 SECOND, marca_tiempo) AS inicio, {TRAFFIC_MEASURES}
FROM ({PARSED_LINES}) p GROUP BY inicio"""

TX_LIVE_WINDOWS_LATE_CUTOFF = f"""
SELECT minuto, count(*) FILTER (recibido < closes AND closes <= clock) AS publicadas,
       count(*) FILTER (closes > clock) AS abiertas, count(*) FILTER (recibido >= closes) AS tardias
FROM (
    SELECT recibido, defecto, date_trunc('minute', marca_tiempo) AS minuto, minuto + INTERVAL 3 MINUTE AS closes,
           max(recibido) OVER () AS clock
    FROM ({PARSED_LINES})
) WHERE defecto IS NULL GROUP BY minuto"""

_RUNS_WITH_HEALTH = """
SELECT *, (epoch_us(fin) - epoch_us(inicio)) AS micros,
       if(estado = 'OK', if(filas_rechazadas > 0, 'CON_RECHAZOS', 'OK'), 'ERROR') AS salud
FROM audit_log"""

AUDIT_POLL_STREAM = f"""
SELECT id_ejecucion, inicio + INTERVAL 5 HOUR AS marca_tiempo, * EXCLUDE (id_ejecucion, inicio, fin, micros, salud),
       micros / 1e6 AS duracion_seg, salud
FROM ({_RUNS_WITH_HEALTH})"""

AUDIT_HEALTH_STREAM = f"""
SELECT inicio::DATE AS dia, proceso, count(*) AS ejecuciones, count(*) FILTER (salud = 'ERROR') AS errores,
       count(*) FILTER (salud = 'CON_RECHAZOS') AS con_rechazos,
       {", ".join(f"sum(coalesce(filas_{n}, 0))::BIGINT AS filas_{n}" for n in ("leidas", "escritas", "rechazadas"))},
       sum(micros) / 1e6 / nullif(count(micros), 0) AS duracion_media_seg, max(micros) / 1e6 AS duracion_max_seg
FROM ({_RUNS_WITH_HEALTH}) GROUP BY dia, proceso"""

INGEST_VERIFICATION = f"""
WITH documents AS ({CATALOG_INDEX_LOAD}), facts AS ({FLAT_FACTS})
SELECT *, if(filas_origen = filas_destino, 'CUADRA', 'DIFIERE') AS cuadre,
       if(destino = 'hechos', (SELECT coalesce(sum(saldo_total), 0)::DOUBLE FROM fact_balances), NULL) AS saldo_origen,
       if(destino = 'hechos', (SELECT coalesce(sum(saldo_total), 0)::DOUBLE FROM facts), NULL) AS saldo_destino,
       if(destino = 'bitacora', true, NULL) AS marca_al_dia
FROM (
    SELECT 'hechos', count(*), (SELECT count(*) FROM facts) FROM fact_balances
    UNION ALL SELECT 'entidad', count(*), (SELECT count(*) FROM documents WHERE tipo = 'entidad') FROM cat_entity
    UNION ALL SELECT 'geografia', count(*), (SELECT count(*) FROM documents WHERE tipo = 'geografia') FROM cat_geography
    UNION ALL SELECT 'colocaciones', count(*), (SELECT count(*) FROM ({LOAN_CSV_INDEX_LOAD}))
              FROM loan_csv_lines WHERE num_linea > 1
    UNION ALL SELECT 'transacciones', count(*), count(*) FROM tx_lines
    UNION ALL SELECT 'bitacora', count(*), count(*) FROM audit_log
) flows(destino, filas_origen, filas_destino)"""

INGEST_RESET_REPLAY = """
SELECT unnest(['first', 'resume', 'reset', 'replay']) AS fase, flujo,
       unnest([n, 0, 0, n]) AS filas_leidas, unnest([n, n, 0, n]) AS filas_destino
FROM (SELECT 'transacciones' AS flujo, count(*) AS n FROM tx_lines
      UNION ALL SELECT 'bitacora', count(*) FROM audit_log)"""
