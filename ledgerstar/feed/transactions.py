"""Parse raw JSON lines into typed, timestamped transactions, enrich them and serialize them back to JSON."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from ledgerstar.feed.dictionary import CLASSIFICATION_COLUMNS, UNDEFINED, BankLookup
from ledgerstar.functions.dates import parse_iso_timestamp
from ledgerstar.functions.numbers import parse_number
from ledgerstar.operators.json_objects import member_types, with_members
from ledgerstar.operators.lookup import lookup
from ledgerstar.runtime.files import Folder
from ledgerstar.sinks.export import replace_export
from ledgerstar.sinks.store import Table

# Maps JSON field names to column names. All fields are strings except the amount.
JSON_FIELD_MAPPING = {
    "id_tx": "id_tx",
    "ts": "ts_origen",
    "cod_entidad": "cod_entidad",
    "entidad": "entidad",
    "canal": "canal",
    "tipo": "tipo_transaccion",
    "provincia": "provincia",
    "canton": "canton",
    "monto": "monto",
    "moneda": "moneda",
    "estado": "estado",
    "id_cliente": "id_cliente",
}
AMOUNT_FIELD = "monto"
# Fields required by enrichment and its rules.
RULE_FIELDS = ("ts", "cod_entidad", "monto", "estado")

ALERT_AMOUNT_THRESHOLD = 3000
APPROVED, REJECTED = "APROBADA", "RECHAZADA"

# Possible tags on a stored line, in the order they appear in the tags array.
INVALID_TAG = "_json_invalido"
DATE_PARSE_FAILURE_TAG = "_dateparsefailure"
UNMATCHED_TAG = "sin_catalogo"
REJECTED_TAG = "rechazada"

EVENT_COLUMNS = """
    id_linea bigint, marca_tiempo timestamp, id_tx string, ts_origen string, cod_entidad string,
    entidad string, canal string, tipo_transaccion string, provincia string, canton string, monto double,
    moneda string, estado string, id_cliente string, latencia_ingesta_ms bigint"""
PARSED_LINES = Table(
    "parsed_lines",
    EVENT_COLUMNS + ", defecto string, recibido timestamp, dia date",
    partition="dia",
)
EXPORTED_LINES = Table("transaction_lines", "linea string", format="text")


@cache
def _build_parsing_steps(members: tuple[str, ...]) -> list[dict[str, Column]]:
    has_id = isnotnull("_tx.id_tx")
    error_reason = when(isnull("_tx"), "not_json").when(~has_id, "no_id")
    columns = {JSON_FIELD_MAPPING[field]: col(f"_tx.{field}") for field in members}
    steps = [{"defecto": error_reason, "_tx": when(has_id, col("_tx"))}, columns]
    if AMOUNT_FIELD in members:
        columns[AMOUNT_FIELD] = parse_number(columns[AMOUNT_FIELD], "double")
    if "ts" in members:
        columns["marca_tiempo"] = coalesce(
            parse_iso_timestamp(col("_tx.ts")), "recibido"
        )
        latency_ms = (unix_micros("recibido") - unix_micros("marca_tiempo")) / 1000
        steps.append(
            {
                "latencia_ingesta_ms": when(
                    isnull("defecto"), F.round(latency_ms).cast("bigint")
                )
            }
        )
    return steps


def parse_lines(lines: DataFrame, *selected_fields: str) -> DataFrame:
    """Parse ``linea`` into typed columns, and add the event time and the ingestion latency up to ``recibido``.

    No rows are dropped: a line that is not a JSON object or has no ID is flagged in ``defecto``, and a missing
    or unparseable event time falls back to the ingestion time. Spark cannot prune fields from a strict parse,
    so jobs that need only a few should pass ``selected_fields``. The ID is always parsed; event time and
    latency require ``ts``.
    """
    fields = (
        ("id_tx", *selected_fields) if selected_fields else tuple(JSON_FIELD_MAPPING)
    )
    parsed = with_members(lines, "_tx", "linea", fields)
    for step in _build_parsing_steps(fields):
        parsed = parsed.withColumns(step)
    return parsed.drop("_tx")


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a transaction ID."""
    return parsed.filter("id_tx IS NOT NULL")


def is_high_amount(threshold: float = ALERT_AMOUNT_THRESHOLD) -> Column:
    """Return whether the transaction amount is at or above the alert threshold."""
    return col(AMOUNT_FIELD) >= threshold


def is_rejected() -> Column:
    """Return whether the bank rejected the transaction."""
    return col("estado") == REJECTED


@cache
def _build_enrichment_columns() -> dict[str, Column]:
    is_valid = isnotnull("id_tx")
    classifications = {
        name: when(is_valid, coalesce(name, lit(UNDEFINED)))
        for name in CLASSIFICATION_COLUMNS
    }
    # Unparseable timestamps fall back to the ingestion time, so only zero-latency rows need reparsing.
    has_invalid_timestamp = (
        (col("latencia_ingesta_ms") == 0)
        & isnotnull("ts_origen")
        & parse_iso_timestamp(col("ts_origen")).isNull()
    )
    tag_conditions = {
        INVALID_TAG: ~is_valid,
        DATE_PARSE_FAILURE_TAG: has_invalid_timestamp,
        UNMATCHED_TAG: classifications["grupo_tamanio"] == UNDEFINED,
        REJECTED_TAG: is_rejected(),
    }
    tags = concat(
        *(
            when(condition, lit([tag])).otherwise(array())
            for tag, condition in tag_conditions.items()
        )
    )
    return {
        **classifications,
        "alerta": when(is_high_amount(), "MONTO_ALTO"),
        "tags": tags,
    }


def enrich(parsed: DataFrame, bank_lookup: BankLookup) -> DataFrame:
    """Add the bank classifications, the lookup version, the high-amount alert and the tags."""
    joined = lookup(
        parsed,
        bank_lookup.entries.select("cod_entidad", *CLASSIFICATION_COLUMNS),
        "cod_entidad",
    )
    return joined.withColumns(
        {
            **_build_enrichment_columns(),
            "diccionario": lit(bank_lookup.edition).cast("string"),
        }
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each field and JSON type found, when it was first and last seen, and whether it matches the schema."""
    field_name = col("campo")
    actual_type = col("tipo_json")
    expected_type = when(field_name == AMOUNT_FIELD, "number").otherwise("string")
    type_matches = actual_type.isin(expected_type, "null")
    status = (
        when(~field_name.isin(*JSON_FIELD_MAPPING), "undeclared")
        .when(type_matches, "ok")
        .otherwise("wrong_type")
    )
    return (
        member_types(lines.select("recibido", "linea"), "linea")
        .groupBy(field_name, actual_type)
        .agg(
            count("*").alias("lineas"),
            F.min("recibido").alias("primera"),
            F.max("recibido").alias("ultima"),
        )
        .withColumn("veredicto", status)
    )


def to_json_lines(parsed: DataFrame) -> DataFrame:
    """Serialize valid events as normalized JSON lines, with only the declared fields and UTC timestamps."""
    field_mapping = {**JSON_FIELD_MAPPING, "ts": "marca_tiempo"}
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
    }
    json_line = to_json(
        struct(*(col(column).alias(field) for field, column in field_mapping.items())),
        json_options,
    )
    return filter_valid_events(parsed).select(json_line.alias("linea"))


def export_lines(parsed: DataFrame, output_dir: Folder) -> DataFrame:
    """Overwrite the export with the output of ``to_json_lines`` and read it back with its fields parsed."""
    exported = replace_export(output_dir, EXPORTED_LINES, to_json_lines(parsed))
    schema = ", ".join(
        f"{field} {'double' if field == AMOUNT_FIELD else 'string'}"
        for field in JSON_FIELD_MAPPING
    )
    return exported.withColumn(
        "tx", from_json("linea", schema, {"mode": "FAILFAST"})
    ).select("tx.*", "linea")
