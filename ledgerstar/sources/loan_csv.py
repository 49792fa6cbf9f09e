"""Schema and parser for the loan extract: semicolon-delimited UTF-8 text with a header line."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from ledgerstar.functions.dates import parse_date
from ledgerstar.functions.numbers import MONEY_TYPE, parse_money
from ledgerstar.functions.text import (
    WHITESPACE_PATTERN,
    empty_to_null,
    file_name,
    clean_text_or_null,
    decode_uri,
)
from ledgerstar.operators.frames import with_column_no_pushdown
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.runtime.scratch import materialize
from ledgerstar.sinks.store import Table

LOAN_EXTRACT = Table(
    "loan_extract",
    """fecha_corte date, entidad string, provincia string, canton string, segmento string,
    por_vencer decimal(20,2), no_devenga_intereses decimal(20,2), vencida decimal(20,2),
    total_saldo decimal(20,2), archivo_origen string""",
    format="csv",
    options={
        "sep": ";",
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "mode": "FAILFAST",
    },
)
MALFORMED_LINES = Table(
    "malformed_lines", "archivo string, num_linea bigint, linea string"
)

# Matches a field and its trailing delimiter. A field is quoted only if it starts with a quote.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^;]*+|(?!")[^;]*+);'
_HEADER_OR_BLANK_PATTERN = rf'\A(?:{WHITESPACE_PATTERN}*+\z|("?)fecha_corte\1(?:;|\z))'
_PARSERS_BY_TYPE = {
    "date": parse_date,
    "string": empty_to_null,
    MONEY_TYPE: parse_money,
}


def to_extract(loans_df: DataFrame) -> DataFrame:
    """Convert loan sheet records to the extract schema."""
    cleaned_cols = {
        name: clean_text_or_null(name) for name in ("entidad", "provincia", "canton")
    }
    return LOAN_EXTRACT.cast(
        loans_df.withColumns({**cleaned_cols, "archivo_origen": file_name("ruta")})
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into fields. Return null for an unclosed quote, which ``from_csv`` would accept."""
    terminated = concat(line, lit(";"))
    fields = transform(regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1), _unquote)
    return when(~line.contains('"'), split(line, ";")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"), fields
    )


@cache
def _parsing_expressions() -> tuple[Column, list[Column]]:
    """Build the expressions that split ``linea`` and parse ``_fields``. Cached because this takes many JVM calls."""
    typed_cols = [
        _PARSERS_BY_TYPE[dtype](get("_fields", position)).alias(name)
        for position, (name, dtype) in enumerate(LOAN_EXTRACT.types.items())
    ]
    return split_fields(col("linea")), typed_cols


def with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Parse ``linea`` into typed columns and add a ``malformada`` flag, which is null for headers and blank lines.

    A line with an unclosed quote or the wrong number of fields is malformed and gets null values. The raw
    text is retained only for malformed lines.
    """
    fields, typed_cols = _parsing_expressions()
    is_record = ~col("linea").rlike(_HEADER_OR_BLANK_PATTERN)
    split_df = with_column_no_pushdown(
        lines_df, "_fields", when(is_record, coalesce(fields, array()))
    )
    is_malformed = when(isnotnull("_fields"), size("_fields") != len(typed_cols))
    masked_cols = {
        "_fields": when(~is_malformed, col("_fields")),
        "linea": when(is_malformed, col("linea")),
    }
    other_cols = [name for name in lines_df.columns if name != "linea"]
    return split_df.withColumns({"malformada": is_malformed, **masked_cols}).select(
        *other_cols, "malformada", *typed_cols, "linea"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse extract lines using ``with_parsed_fields``, dropping headers and blank lines."""
    return with_parsed_fields(lines_df.select("archivo", "num_linea", "linea")).filter(
        "malformada IS NOT NULL"
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are well-formed records."""
    return parsed_df.filter("NOT malformada")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines, cast to the quarantine table schema."""
    return MALFORMED_LINES.cast(parsed_df.filter("malformada"))


def read_lines(spark: SparkSession, folder: str, typed: bool = False) -> DataFrame:
    """Read the text files in ``folder`` with 1-based line numbers per file. If ``typed``, apply ``with_parsed_fields``.

    A large file may also be supplied as a subfolder ``archivo=<name>`` of part files ordered by name.
    Files are read in splits; a line's number is its position in its split plus the line count of earlier splits.
    """
    text_df = spark.read.text(folder)
    source_file = (
        col("archivo").cast("string")
        if "archivo" in text_df.columns
        else decode_uri("_metadata.file_name")
    )
    lines_df = text_df.select(
        source_file.alias("archivo"),
        col("_metadata.file_name").alias("_part"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("num_linea"),
        col("value").alias("linea"),
    )
    lines_df = materialize(
        with_parsed_fields(lines_df) if typed else lines_df, "text-lines"
    )
    split_keys = ["archivo", "_part", "_offset"]
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("archivo").orderBy("_part", "_offset")
    )
    line_offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("_lines"), F.max("num_linea").alias("_last"))
        .select(*split_keys, (cumulative_lines - col("_last")).alias("_shift"))
    )
    joined_df = lookup(
        lines_df,
        materialize_lookup(line_offsets_df, "splits"),
        split_keys,
        "inner",
        null_safe=True,
    )
    return joined_df.withColumn("num_linea", col("num_linea") + col("_shift")).drop(
        "_part", "_offset", "_shift"
    )
