"""Parse spreadsheet rows into records by detecting each sheet's header and selecting cells by header name.

The input has one row per sheet row: ``ruta`` (workbook path), ``hoja`` (sheet name), ``fila`` (row
number) and ``celdas`` (cell values as strings). Headers are found by an aggregation and joined back, so a
sheet's rows are never collected in one task and need not be sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    lit,
    regexp_extract,
    size,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from ledgerstar.functions.dates import parse_date, parse_date_ignoring_time
from ledgerstar.functions.numbers import parse_count, parse_money
from ledgerstar.functions.text import (
    WHITESPACE_PATTERN,
    empty_to_null,
    file_name,
    map_lookup,
    strip,
    clean_text_or_null,
)
from ledgerstar.operators.lookup import lookup, materialize_lookup

SHEET_KEY = ("ruta", "hoja")

# Loan workbooks for closed years are loaded as sheets; the current year is loaded through a CSV extract.
CLOSED_YEARS = (2024, 2025)
CURRENT_YEAR = 2026
LOAN_YEARS = (*CLOSED_YEARS, CURRENT_YEAR)

# Layout of the banking supervisor's source files: folders, sheet names and column headers.
WORKBOOK_PATH_PATTERN = r"\Adata/\d{4}/(Cartera|Depositos)/[^/]+\.xlsx\z"
HEADER_CELL = "FECHA"
STANDARD_HEADER_ROW = 2
DEPOSIT_SHEET = "BASE BANCA PRIVADA"
DETAIL_SHEET_PREFIX = "BASE"
SHEET_SEGMENTS = {
    "BASE B PRIVADA CONSUMO": "CONSUMO",
    "BASE B PRIVADA EDUCATIVO": "EDUCATIVO",
    "BASE B PRIVADA MICROCREDITO": "MICROCREDITO",
    "BASE B PRIVADA PRODUCTIVO": "PRODUCTIVO",
    "BASE B PRIVADA INMOBILIARIO": "INMOBILIARIO",
    "BASE B PRIVADA VIVIENDA INTERES": "VIVIENDA INTERES PUBLICO",
}
LOAN_HEADERS = {
    "fecha_corte": "FECHA",
    "entidad": "ENTIDAD",
    "provincia": "PROVINCIA",
    "canton": "CANTON",
    "por_vencer": "POR VENCER",
    "no_devenga_intereses": "NO DEVENGA INTERESES",
    "vencida": "VENCIDA",
    "total_saldo": "TOTAL SALDO",
}
DEPOSIT_HEADERS = {
    "fecha_corte": "FECHA",
    "entidad": "ENTIDAD",
    "region": "REGION",
    "provincia": "PROVINCIA",
    "canton": "CANTON",
    "cuenta_contable": "CUENTA",
    "tipo_deposito": "TIPO DE DEPOSITO",
    "numero_cuentas": "NUMERO DE CUENTAS",
    "numero_clientes": "NUMERO DE CLIENTES",
    "saldo": "SALDO",
}
LOAN_AMOUNTS = ("por_vencer", "no_devenga_intereses", "vencida", "total_saldo")


def workbook_year() -> Column:
    """Extract the year from a workbook path that follows the expected folder layout."""
    return substring("ruta", len("data/") + 1, 4).try_cast("int")


def is_loan_workbook(years: Iterable[int]) -> Column:
    """Check whether ``ruta`` is a loan workbook for ``years``. The prefix filter lets the scan skip other years."""
    path = col("ruta")
    in_folder = reduce(
        or_, (path.startswith(f"data/{year}/Cartera/") for year in years), lit(False)
    )
    return in_folder & path.endswith(".xlsx") & (substring_index(path, "/", 4) == path)


def is_deposit_workbook() -> Column:
    """Check whether ``ruta`` is a deposit workbook for any year."""
    return regexp_extract("ruta", WORKBOOK_PATH_PATTERN, 1) == "Depositos"


def filter_detail_sheets(rows: DataFrame) -> DataFrame:
    """Keep rows from detail sheets, which hold records rather than totals."""
    return rows.filter(upper("hoja").startswith(DETAIL_SHEET_PREFIX))


def filter_loan_sheets(rows: DataFrame, years: Iterable[int]) -> DataFrame:
    """Keep rows from the detail sheets of the loan workbooks for ``years``."""
    return filter_detail_sheets(rows).filter(is_loan_workbook(years))


@cache
def _is_header() -> Column:
    # A single regex over the whole row filters out nearly every record before the per-cell check.
    is_candidate = concat_ws("", "celdas").rlike(f"(?i){HEADER_CELL}")
    return is_candidate & exists(
        "celdas",
        lambda cell: cell.rlike(
            rf"(?i)\A{WHITESPACE_PATTERN}*+{HEADER_CELL}{WHITESPACE_PATTERN}*+\z"
        ),
    )


def find_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return the header row number (``fila_cabecera``) and names (``titulos``) for each sheet that has a header."""
    first_header_df = (
        rows.filter(_is_header())
        .groupBy(*SHEET_KEY)
        .agg(F.min(struct("fila", "celdas")).alias("header"))
    )
    return first_header_df.select(
        *SHEET_KEY,
        col("header.fila").alias("fila_cabecera"),
        transform("header.celdas", lambda cell: upper(strip(cell))).alias("titulos"),
    )


def _is_non_blank_row() -> Column:
    return array_max("celdas").isNotNull()


def _missing_headers() -> Column:
    expected = lit(list(LOAN_HEADERS.values()))
    return coalesce(array_except(expected, "titulos"), expected)


def _layout_status() -> Column:
    """Return the first layout check that a loan sheet fails, or OK. Requires the sheet's header columns."""
    return (
        when(col("fila_cabecera").isNull(), "NO_HEADER")
        .when(~col("hoja").isin(*SHEET_SEGMENTS), "UNKNOWN_SHEET")
        .when(col("fila_cabecera") != STANDARD_HEADER_ROW, "HEADER_MOVED")
        .when(size(_missing_headers()) > 0, "MISSING_COLUMN")
        .otherwise("OK")
    )


def extract_sheet_records(
    rows: DataFrame, header_mapping: Mapping[str, str], **sheet_columns: Column
) -> DataFrame:
    """Extract the non-blank rows below each sheet's header, with a string column per ``header_mapping`` entry.

    A duplicate header resolves to its last occurrence; a missing header yields nulls. ``sheet_columns`` are
    computed once per sheet, from its path, name and header.
    """
    index_exprs = (
        f"int(size(titulos) - nullif(array_position(reverse(titulos), '{header}'), 0)) AS _at_{name}"
        for name, header in header_mapping.items()
    )
    headers_df = (
        find_sheet_headers(rows)
        .withColumns(sheet_columns)
        .selectExpr(*SHEET_KEY, "fila_cabecera", *index_exprs, *sheet_columns)
    )
    cell_exprs = (f"get(celdas, _at_{name}) AS {name}" for name in header_mapping)
    joined_df = lookup(
        rows.filter(_is_non_blank_row()),
        materialize_lookup(headers_df, "headers"),
        SHEET_KEY,
        "inner",
    )
    return joined_df.filter("fila > fila_cabecera").selectExpr(
        *SHEET_KEY, "fila", *sheet_columns, *cell_exprs
    )


@cache
def _segment() -> Column:
    return coalesce(map_lookup(upper(strip("hoja")), SHEET_SEGMENTS), "hoja")


@cache
def _typed_amounts() -> dict[str, Column]:
    return {name: parse_money(col(name)) for name in LOAN_AMOUNTS}


def parse_loan_records(
    rows: DataFrame,
    years: Iterable[int] = LOAN_YEARS,
    date_parser: Callable[[Column], Column] = parse_date_ignoring_time,
    mark_irregular: bool = False,
) -> DataFrame:
    """Parse typed loan records, deriving the segment from the sheet name. Text columns are left unchanged.

    With ``mark_irregular``, the ``hoja_irregular`` column flags records from sheets with a non-standard layout.
    """
    flag_columns = (
        {"hoja_irregular": _layout_status() != "OK"} if mark_irregular else {}
    )
    sheet_columns = {
        "anio_archivo": workbook_year(),
        "segmento": _segment(),
        **flag_columns,
    }
    records_df = extract_sheet_records(
        filter_loan_sheets(rows, years), LOAN_HEADERS, **sheet_columns
    )
    typed_df = records_df.withColumns(
        {"fecha_corte": date_parser(col("fecha_corte")), **_typed_amounts()}
    )
    attribute_columns = (
        "fila",
        "anio_archivo",
        "fecha_corte",
        "entidad",
        "provincia",
        "canton",
        "segmento",
    )
    return typed_df.selectExpr(
        *SHEET_KEY, *attribute_columns, *LOAN_AMOUNTS, *flag_columns
    )


def parse_deposit_records(rows: DataFrame) -> DataFrame:
    """Parse typed deposit records. Text columns are left unchanged."""
    records_df = extract_sheet_records(
        rows.filter(is_deposit_workbook() & (col("hoja") == DEPOSIT_SHEET)),
        DEPOSIT_HEADERS,
    )
    return records_df.withColumns(
        {
            "fecha_corte": parse_date(col("fecha_corte")),
            "numero_cuentas": parse_count(col("numero_cuentas")),
            "numero_clientes": parse_count(col("numero_clientes")),
            "saldo": parse_money(col("saldo")),
        }
    )


def clean_deposits(records_df: DataFrame) -> DataFrame:
    """Prepare deposit records for staging: normalise whitespace and add the source file name and year."""
    return records_df.withColumns(
        {
            **{
                name: clean_text_or_null(name)
                for name in (
                    "entidad",
                    "region",
                    "provincia",
                    "canton",
                    "tipo_deposito",
                )
            },
            "cuenta_contable": empty_to_null(strip("cuenta_contable")),
            "archivo_origen": file_name("ruta"),
            "anio_archivo": workbook_year(),
        }
    )


def build_layout_report(rows: DataFrame) -> DataFrame:
    """Report each detail sheet's record count and whether its name, header row and headers are standard."""
    rows = filter_detail_sheets(rows)
    headers_df = materialize_lookup(find_sheet_headers(rows), "headers")
    is_record = _is_non_blank_row() & (col("fila") > col("fila_cabecera"))
    sheets_df = (
        lookup(rows, headers_df.drop("titulos"), SHEET_KEY)
        .groupBy(*SHEET_KEY)
        .agg(count_if(is_record).alias("registros"))
        .join(headers_df, list(SHEET_KEY), "left")
    )
    report_df = sheets_df.withColumns(
        {"faltantes": _missing_headers(), "resultado": _layout_status()}
    )
    return report_df.select(
        *SHEET_KEY, "fila_cabecera", "faltantes", "registros", "resultado"
    )
