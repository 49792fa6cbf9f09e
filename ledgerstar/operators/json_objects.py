"""Strict parsing of lines that should each contain exactly one JSON object.

``from_json`` alone ignores trailing text and cannot distinguish ``{}`` from malformed input. Each line is therefore
parsed inside an envelope, ``{"<sentinel>": [<line>, {"<sentinel>": ""}]}``, whose random key the input cannot predict.
The envelope is valid only if the line is one complete object. This takes a single pass over the text.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    when,
)

from ledgerstar.functions.text import map_lookup
from ledgerstar.operators.frames import with_column_no_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Captures the text up to the next unquoted number, then the number itself, unless it appears as an object key.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
# JSON type by a value's first character, with strings prefixed by "s". Any other character indicates a number.
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _with_parsed_object(
    df: DataFrame, output_col: str, json_col: Column | str, data_type: str
) -> DataFrame:
    """Parse each line into a struct or map of ``data_type``, or null if it is not exactly one JSON object."""
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), json_col, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = from_json(
        envelope, f"{_SENTINEL} array<{data_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    items = f"{output_col}.{_SENTINEL}"
    is_valid = f"{output_col}.broken IS NULL AND size({items}) = 2 AND get({items}, 1)['{_SENTINEL}'] IS NOT NULL"
    return with_column_no_pushdown(df, output_col, parsed).withColumn(
        output_col, expr(f"if({is_valid}, get({items}, 0), NULL)")
    )


def with_members(
    df: DataFrame, output_col: str, json_col: str, members: Sequence[str]
) -> DataFrame:
    """Add a struct with each line's top-level ``members`` as strings, or null if the line is not a JSON object.

    The parser would convert numbers to doubles and reject very long ones, so they are quoted with a sentinel prefix.
    """

    def restore_numbers(member: str) -> Column:
        value = col(output_col)[member]
        restored = regexp_replace(value, rf'"?{_SENTINEL}([-+.\deE]++)"?', "$1")
        return when(value.contains(_SENTINEL), restored).otherwise(value).alias(member)

    fields = ", ".join(f"`{member}` string" for member in (*members, _SENTINEL))
    parsed = _with_parsed_object(
        df,
        output_col,
        regexp_replace(json_col, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"'),
        f"struct<{fields}>",
    )
    return with_column_no_pushdown(
        parsed,
        output_col,
        when(isnotnull(output_col), struct(*map(restore_numbers, members))),
    )


def member_types(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per line and top-level member, with its name (``campo``) and JSON type (``tipo_json``).

    Lines that are not JSON objects are dropped. For duplicate keys, the last occurrence is kept.
    """
    # "1" and 1 are indistinguishable once parsed as strings, so prefix every string, including keys, with "s".
    prefixed = df.withColumn(json_col, regexp_replace(json_col, _STRING_TOKEN, '"s$1"'))
    parsed = _with_parsed_object(prefixed, "_members", json_col, "map<string,string>")
    keys = map_keys("_members")
    entries = map_entries("_members")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    unique_entries = when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    other_cols = [column for column in df.columns if column != json_col]
    members = parsed.withColumn("_members", unique_entries).select(
        *other_cols, inline_outer("_members")
    )
    first_char = substring("value", 1, 1)
    json_type = when(isnull("value"), "null").otherwise(
        coalesce(map_lookup(first_char, _JSON_TYPE_BY_PREFIX), lit("number"))
    )
    return members.filter("key IS NOT NULL").select(
        *other_cols, substr("key", lit(2)).alias("campo"), json_type.alias("tipo_json")
    )
