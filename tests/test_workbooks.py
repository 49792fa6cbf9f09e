"""Tests comparing the workbook jobs with a simple reference reader and reference SQL for the downstream steps."""

import datetime as dt
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerstar.plans import catalogs_sql, reports_sql, warehouse, warehouse_sql
from ledgerstar.plans.locations import delivery_folder
from ledgerstar.sinks.audit import AUDIT_LOG
from ledgerstar.sinks.store import Store
from ledgerstar.sources.workbooks import parse_workbooks
from ledgerstar.warehouse import build, prepare
from ledgerstar.warehouse.star import FACTS
from tests.awkward_tables import LOAN_HEADERS, write_table
from tests.spreadsheets import Formula, RawCell, read_workbook, workbook_bytes
from tests.support import assert_rows_equal, connect_duckdb, rows, sql_rows


def reference_records(data_dir):
    """Yield (path, year, sheet, row number, cells by header) for every record the jobs should read."""
    for workbook in pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist():
        path_match = re.fullmatch(
            r"data/(?:(202[456])/Cartera|(\d{4})/Depositos)/[^/]+\.xlsx",
            workbook["ruta"],
        )
        for sheet, sheet_rows in (
            read_workbook(workbook["contenido"]).items() if path_match else ()
        ):
            if not (
                sheet.upper().startswith("BASE")
                if path_match[1]
                else sheet == "BASE BANCA PRIVADA"
            ):
                continue
            columns = {}
            for row_number, cells in sorted(sheet_rows.items()):
                if "FECHA" in columns:
                    record = {
                        header: cells.get(column) for header, column in columns.items()
                    }
                    yield workbook["ruta"], int(
                        path_match[1] or path_match[2]
                    ), sheet, row_number, record
                else:
                    columns = {
                        str(cell).strip().upper(): column
                        for column, cell in cells.items()
                    }


def as_date(cell):
    try:
        return dt.date.fromisoformat(str(cell))
    except ValueError:
        return None


def as_money(cell):
    return (
        cell.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        if isinstance(cell, Decimal)
        else None
    )


def as_count(cell):
    return int(cell) if isinstance(cell, Decimal) and cell % 1 == 0 else None


def normalize_whitespace(cell):
    return " ".join((cell or "").split()) or None


def reference_staging(data_dir):
    for path, year, _, _, cells in reference_records(data_dir):
        if (
            "/Depositos/" in path
            and as_date(cells["FECHA"])
            and normalize_whitespace(cells.get("ENTIDAD"))
        ):
            account = cells.get("CUENTA")
            yield (
                as_date(cells["FECHA"]),
                *(
                    normalize_whitespace(cells.get(header))
                    for header in ("ENTIDAD", "REGION", "PROVINCIA", "CANTON")
                ),
                (
                    str(as_count(account))
                    if isinstance(account, Decimal)
                    else normalize_whitespace(account)
                ),
                normalize_whitespace(cells.get("TIPO DE DEPOSITO")),
                *(
                    as_count(cells.get(header))
                    for header in ("NUMERO DE CUENTAS", "NUMERO DE CLIENTES")
                ),
                as_money(cells.get("SALDO")),
                path.rpartition("/")[2],
                year,
            )


def reference_warehouse(data_dir, folder):
    """Return a DuckDB connection with the workbook records as source tables, plus derived catalogs and facts."""
    sheet_rows, csv_lines = [], []
    for path, year, sheet, row_number, cells in reference_records(data_dir):
        values = [
            as_date(cells["FECHA"]),
            *map(cells.get, LOAN_HEADERS[1:4]),
            *map(as_money, map(cells.get, LOAN_HEADERS[4:])),
        ]
        text_values = ["" if value is None else str(value) for value in values]
        if "/Cartera/" in path and year < 2026:
            sheet_rows.append((path, sheet, row_number, text_values))
        elif "/Cartera/" in path:
            normalized_name = (
                sheet.strip()
                .upper()
                .replace("VIVIENDA INTERES", "VIVIENDA INTERES PUBLICO")
            )
            segment_pattern = (
                "CONSUMO|EDUCATIVO|MICROCREDITO|PRODUCTIVO|INMOBILIARIO|VIVIENDA .*"
            )
            segment_match = re.fullmatch(
                f"BASE B PRIVADA ({segment_pattern})", normalized_name
            )
            fields = [
                *text_values[:4],
                segment_match[1] if segment_match else sheet,
                *text_values[4:],
                "",
            ]
            csv_lines.append(
                (
                    "x",
                    len(csv_lines),
                    ";".join('"' + field.replace('"', '""') + '"' for field in fields),
                )
            )
    sheet_rows += [
        (path, sheet, 0, LOAN_HEADERS)
        for path, sheet in {row[:2] for row in sheet_rows}
    ]
    write_table(
        folder,
        "staging_deposits",
        [(key, *row) for key, row in enumerate(reference_staging(data_dir))],
    )
    write_table(folder, "loan_sheet_rows", sheet_rows)
    write_table(folder, "loan_csv_lines", csv_lines)
    for normalized_name in ("cat_operation", "cat_source"):
        write_table(
            folder,
            normalized_name,
            pq.read_table(f"{data_dir}/{normalized_name}.parquet").to_pylist(),
        )

    connection = connect_duckdb(folder)
    for normalized_name in ("entity", "geography", "product"):
        connection.execute(
            f"CREATE TABLE cat_{normalized_name} AS {getattr(catalogs_sql, f'{normalized_name.upper()}_CATALOG_BUILD')}"
        )
    connection.execute(
        f"CREATE TABLE fact_balances AS SELECT 0 AS saldo_sk, * FROM ({warehouse_sql.WAREHOUSE_LOAD})"
    )
    return connection


def test_end_to_end(spark, data_dir, tmp_path):
    expected_sql = f"""
        SELECT anio_mes, naturaleza, cod_fuente, grupo_tamanio, region, count(*), sum(saldo_total)
        FROM ({reports_sql.FLAT_FACTS}) GROUP BY ALL"""
    reference_db = reference_warehouse(data_dir, tmp_path)
    assert_rows_equal(
        rows(warehouse.warehouse_end_to_end(spark, data_dir)),
        sql_rows(reference_db, expected_sql),
    )
    assert_rows_equal(
        rows(spark.table("v_kpi_participacion")),
        sql_rows(reference_db, reports_sql.KPI_MARKET_SHARE),
    )


def test_failed_build_can_be_rerun(spark, awkward_dir, tmp_path, monkeypatch):
    input_dir = delivery_folder(spark, str(awkward_dir))
    store = Store(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "record_validation", lambda *_: 1 / 0)
        build.build_warehouse(spark, input_dir, str(tmp_path))
    initial_facts = rows(store.read(FACTS).drop("saldo_sk", "fecha_carga"))

    star = build.build_warehouse(spark, input_dir, str(tmp_path))
    assert (
        initial_facts
        and rows(star.facts.drop("saldo_sk", "fecha_carga")) == initial_facts
    )
    assert (
        rows(store.read(build.VALIDATION).filter("prueba = 'huerfanos'"), "resultado")
        == [("OK",)] * 6
    )
    assert rows(store.read(prepare.UNREADABLE_FILES), "substr(ruta, 21)") == [
        ("cortado.xlsx",),
        ("vacio.xlsx",),
    ]
    logged_processes = [
        process
        for _, process in sorted(rows(store.read(AUDIT_LOG), "id_ejecucion", "proceso"))
    ]
    assert logged_processes == (["extraccion"] * 3 + ["carga_almacen"]) * 2 + [
        "validacion"
    ]


def parse_workbook_bytes(spark, content: bytes):
    files_df = spark.createDataFrame(
        [("data/2024/Cartera/a.xlsx", content)], "ruta string, contenido binary"
    )
    return parse_workbooks(files_df)


def test_parses_cell_types(spark):
    expected_by_cell = {
        RawCell('s="2"', "<v>45322.75</v>"): "2024-01-31",
        RawCell('s="3"', "<v>45322</v>"): "45322",
        RawCell('t="d"', "<v>2024-01-31T00:00:00</v>"): "2024-01-31",
        RawCell("", "<v>0.28499999999999998</v>"): "0.285",
        RawCell("", "<v>7.1012E5</v>"): "710120",
        RawCell(
            't="inlineStr"',
            "<is><r><t>a </t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>",
        ): "a b",
        RawCell('t="str"', "<f>A1</f><v>text</v>"): "text",
        RawCell('t="e"', "<v>#REF!</v>"): "#REF!",
        RawCell('t="b"', "<v>1</v>"): "TRUE",
        RawCell('s="1"', ""): None,
        None: None,
        Formula(2.5): "2.5",
    }
    assert rows(
        parse_workbook_bytes(
            spark, workbook_bytes({"BASE": [list(expected_by_cell)]})
        ).rows,
        "celdas",
    ) == [(tuple(expected_by_cell.values()),)]
    date1904_workbook = workbook_bytes(
        {"BASE": [[RawCell('s="1"', "<v>1</v>")]]},
        settings='<workbookPr date1904="1"/>',
    )
    assert rows(parse_workbook_bytes(spark, date1904_workbook).rows, "celdas[0]") == [
        ("1904-01-02",)
    ]


def test_text_balances_are_parsed_consistently_with_archived_sheets(spark):
    sheets = {
        "BASE A": [
            ["FECHA", "TOTAL SALDO"],
            *(["2024-01-31", amount] for amount in (12.5, "12.5", "12,5")),
        ]
    }
    balances_df = parse_workbook_bytes(spark, workbook_bytes(sheets)).balances([2024])
    assert rows(balances_df, "fila", "string(saldo)") == [
        (2, "12.50"),
        (3, "12.50"),
        (4, None),
    ]


def test_partially_corrupt_workbook_yields_no_rows(spark):
    valid_zip = zipfile.ZipFile(
        io.BytesIO(
            workbook_bytes(
                {"BASE A": [["FECHA"], ["2024-01-31"]], "BASE B": [["FECHA"]]}
            )
        )
    )
    # Deliberately truncate the second sheet.
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as corrupt_zip:
        for name in valid_zip.namelist():
            corrupt_zip.writestr(
                name,
                valid_zip.read(name)[: -20 if name.endswith("sheet1.xml") else None],
            )
    parsed = parse_workbook_bytes(spark, buffer.getvalue())
    assert rows(parsed.rows) == [] and rows(
        parsed.unreadable, "error LIKE 'ParseError%'"
    ) == [(True,)]
