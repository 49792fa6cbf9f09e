"""Small input tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed.

Values are drawn from short lists, so that ties, duplicates, zero totals and hot keys are common.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.sources.tables import SCHEMAS
from tests.spreadsheets import Formula, workbook_bytes

BANK_NAMES = [
    "BP BANCO SOL S.A.",
    "BP BANCO SOL S.A.",
    " bp  Sol\tS. A ",
    "BANCO SÓL, EN LIQUIDACION",
    "BANCO SÓL",
    "BANCO UNIÓN-CRÉDITO S.A., DEL SUR",
    'BP "LUNA"; AHORRO',
    "BANCOFIN MAR",
    "BANCO BANCO BANCO",
    "MICROCRÉDITO S.A.S",
    "BANCO DE LOS VALLES Y LAS SIERRAS D ORIENTE",
    "BANCO DE LOS VALLES Y LAS SIERRAS D PONIENTE",
    "NUEVO",
    "",
    " ",
    "---",
    "BANCO S.A.",
]
BANK_CODES = [
    "SOL",
    "SOL",
    "UNION_CREDITO_DEL_SUR",
    "LUNA_AHORRO",
    "BANCOFIN_MAR",
    "DE_LOS_VALLES_Y_LAS_SIERRAS_D",
    "BANCO",
]
GEOGRAPHIES = [
    ("CAÑAR", "AZUL"),
    ("CAÑAR", "AZUL"),
    ("Canar ", "azul"),
    ("CAÑAR", "RÍO  ALTO"),
    ("CAÑAR RÍO", "ALTO"),
    ("COSTA", "AZUL"),
    ("COSTA", "BAHÍA (SUR)"),
    ("ISLA", "FARO"),
    ("COSTA", None),
    (None, "AZUL"),
    ("?", " "),
]
GEOGRAPHY_CODES = [
    "CANAR_AZUL",
    "CANAR_RIO_ALTO",
    "COSTA_AZUL",
    "COSTA_AZUL",
    "COSTA_BAHIA_SUR",
    "OLVIDO_NADA",
]
DEPOSIT_TYPES = [
    "Ahorro",
    "AHORRO ",
    "De 1 a 30 días",
    "De más De 361 días",
    "DE 31 A 90 DIAS",
    "Nuevo",
    "",
    None,
]
SHEET_NAMES = [
    "BASE B PRIVADA CONSUMO",
    "BASE B PRIVADA VIVIENDA INTERES",
    "Base B Privada Microcredito ",
    "BASE B PRIVADA PRODUCTIVO",
    'BASE  "AGRÍCOLA"; SUR ',
    "RESUMEN",
]
SEGMENTS = ["CONSUMO", "INMOBILIARIO", "EDUCATIVO", "MICROCREDITO", "consumo", ""]
PRODUCTS = [
    ("CRED_CONSUMO", "CONSUMO", "CARTERA", "CREDITO CONSUMO"),
    ("CRED_MICROCREDITO", "MICROCREDITO", "CARTERA", "CREDITO MICROCREDITO"),
    (
        "CRED_VIVIENDA_INTERES_PUBLICO",
        "VIVIENDA",
        "CARTERA",
        "CREDITO VIVIENDA INTERES PUBLICO",
    ),
    ("CRED_PRODUCTIVO", "PRODUCTIVO", "CARTERA", "CREDITO AGRO-PESCA d'ÑANDÚ 2x"),
    ("DEP_AHORRO", "Ahorro", "DEPOSITO", "A LA VISTA"),
    ("DEP_DE_1_A_30_DIAS", "De 1 a 30 días", "DEPOSITO", "PLAZO FIJO"),
    ("DEP_DE_MAS_DE_361_DIAS", "De más De 361 días", "DEPOSITO", "PLAZO FIJO"),
]
DATES = [
    dt.date.fromisoformat(day)
    for day in (
        "2024-01-31",
        "2024-03-15",
        "2024-03-31",
        "2024-12-31",
        "2025-06-30",
        "2026-02-28",
        "2026-05-01",
        "2026-05-31",
    )
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0.00",
        "0.00",
        "0.01",
        "0.05",
        "1.00",
        "50.00",
        "-50.00",
        "1234567890.15",
    )
]
AMOUNT_TEXTS = [
    "0",
    "1.005",
    "-0.004",
    "2.50",
    "2.5",
    "100",
    "-100",
    "1e2",
    "n/d",
    "#REF!",
    "1,5",
    "NaN",
    None,
]
DATE_TEXTS = [
    *map(str, DATES),
    "2025-07-31",
    "2024-01-31 00:00:00",
    "2025-02-30",
    "31/01/2024",
    "2024-1-5",
    None,
]
LOAN_HEADERS = [
    "FECHA",
    "ENTIDAD",
    "PROVINCIA",
    "CANTON",
    "POR VENCER",
    "NO DEVENGA INTERESES",
    "VENCIDA",
    "TOTAL SALDO",
]
DEPOSIT_HEADERS = [
    "FECHA",
    "ENTIDAD",
    "REGION",
    "PROVINCIA",
    "CANTON",
    "CUENTA",
    "TIPO DE DEPOSITO",
    "NUMERO DE CUENTAS",
    "NUMERO DE CLIENTES",
    "SALDO",
]


def write_table(folder: Path, name: str, rows, files: int = 1) -> None:
    """Write rows (tuples, or dicts with a subset of the columns) as the Parquet input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            pa.Table.from_pylist(records[part::files], schema),
            table_dir / f"{part}.parquet",
        )


def write_empty_tables(folder: Path) -> Path:
    for name in SCHEMAS:
        write_table(folder, name, [])
    return folder


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    generator = _EdgeCaseGenerator(seed)
    for name in SCHEMAS:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        write_table(folder, name, rows, files=3)
    return folder


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values):
        return self.choice([*values, None])

    def staging_deposits(self):
        for key in self.sample(range(-50, 10**6), 400):
            yield (
                key,
                self.choice(DATES),
                self.choice(BANK_NAMES),
                self.maybe(["SIERRA", " SIERRA", "LITORAL", " "]),
                *self.choice(GEOGRAPHIES[:7] + GEOGRAPHIES[8:]),
                self.maybe(["21", " 20 ", ""]),
                self.choice(DEPOSIT_TYPES),
                self.maybe([0, 7]),
                self.maybe([0, 2, 3, -2]),
                self.maybe(AMOUNTS),
                "a.xlsx",
                2024,
                None,
            )

    def _sheet(self, column_names, make_record):
        """Generate sheet rows whose header may be offset, reordered, incomplete, repeated or missing."""
        columns = list(column_names)
        if self.random() < 0.5:
            self.shuffle(columns)
            columns = [*columns[self.randrange(2) :], None, "EXTRA", "CANTON"]
        padding = [None] * self.randrange(3)
        header = padding + [
            column and self.choice([column, f" {column.lower()} "])
            for column in columns
        ]
        rows = [["Fecha de corte"]] * self.choice([1, 1, 1, 0, 3]) + [header] * (
            self.random() < 0.9
        )
        for _ in range(self.randrange(25)):
            values = dict(zip(column_names, make_record()))
            cells = padding + [values.get(column, "x") for column in columns]
            rows.append(
                self.choice(
                    [cells] * 8
                    + [cells[:4], [], [None, None], header, rows[-1] if rows else []]
                )
            )
        return rows

    def loan_sheet_rows(self):
        def make_record():
            return (
                self.choice(DATE_TEXTS),
                self.maybe(BANK_NAMES),
                *self.choice(GEOGRAPHIES),
                *self.choices(AMOUNT_TEXTS, k=4),
            )

        paths = [
            f"data/{year}/Cartera/libro {year}.xlsx"
            for year in (2023, 2024, 2025, 2026)
        ]
        for path in [
            *paths,
            "data/2024/Cartera/otro.xlsx",
            "data/2024/Depositos/a.xlsx",
            "data/2024/Cartera/a.txt",
        ]:
            for sheet in SHEET_NAMES:
                for row_number, cells in enumerate(
                    self._sheet(LOAN_HEADERS, make_record), 1
                ):
                    yield path, sheet, row_number, cells

    def loan_csv_lines(self):
        def format_field(text):
            should_quote = text and ('"' in text or ";" in text) or self.random() < 0.1
            return (
                '"' + (text or "").replace('"', '""') + '"'
                if should_quote
                else text or ""
            )

        header = "fecha_corte;entidad;provincia;canton;segmento;a;b;c;total_saldo;archivo_origen"
        records = []
        for file in ("csv/a.csv", "csv/a b:%.csv", "csv/É.csv"):
            lines = [header]
            for _ in range(60):
                values = [
                    self.choice(DATE_TEXTS),
                    self.maybe(BANK_NAMES),
                    *self.choice(GEOGRAPHIES),
                    self.choice(SEGMENTS),
                ]
                records.append(values + self.choices(AMOUNT_TEXTS, k=4))
                line = ";".join(
                    map(
                        format_field,
                        [
                            *self.choice([records[-1], self.choice(records)]),
                            f"{self.random()}.xlsx",
                        ],
                    )
                )
                malformed_lines = [
                    "",
                    " \t",
                    header,
                    line + ";x",
                    line[:12],
                    line + ';"',
                    ";" * 9,
                ]
                lines.append(self.choice([line] * 12 + malformed_lines))
            yield from (
                (file, line_number, line) for line_number, line in enumerate(lines, 1)
            )

    def workbooks(self):
        def make_amount():
            return self.choice(
                [0, 12, 1.005, 0.285, -3.5, 1e-7, Formula(7.25), "n/d", None]
            )

        def make_date():
            return self.choice(
                [*DATES, *DATES, "2025-07-31", "2025-02-30", 45000, None]
            )

        def make_loan():
            return (
                make_date(),
                self.maybe(BANK_NAMES),
                *self.choice(GEOGRAPHIES),
                make_amount(),
                make_amount(),
                make_amount(),
                make_amount(),
            )

        def make_deposit():
            return (
                make_date(),
                self.maybe(BANK_NAMES),
                self.maybe(["SIERRA", "LITORAL "]),
                *self.choice(GEOGRAPHIES),
                self.maybe([210105, 210110.0, " 0021 "]),
                self.choice(DEPOSIT_TYPES),
                self.maybe([3, 4.0, 2.5, "n/d"]),
                self.maybe([0, 3]),
                make_amount(),
            )

        for year, name in (
            (2023, "a"),
            (2024, "_b: 50%"),
            (2025, ".c [1]"),
            (2026, "d ñ"),
        ):
            sheets = {
                sheet: self._sheet(LOAN_HEADERS, make_loan) for sheet in SHEET_NAMES
            }
            yield f"data/{year}/Cartera/{name}.xlsx", workbook_bytes(
                sheets, shared_text=year % 2
            )
            for file_index in range(3):
                sheet_names = ("BASE BORRADOR", "BASE BANCA PRIVADA")
                sheets = {
                    sheet: self._sheet(DEPOSIT_HEADERS, make_deposit)
                    for sheet in sheet_names
                }
                yield f"data/{year}/Depositos/{name}{file_index}.xlsx", workbook_bytes(
                    sheets, shared_text=file_index % 2
                )
        valid_workbook = workbook_bytes(sheets)
        yield "data/2024/Depositos/cortado.xlsx", valid_workbook[
            : len(valid_workbook) // 2
        ]
        yield "data/2024/Depositos/vacio.xlsx", b""
        yield "data/2024/Depositos/nota.txt", valid_workbook
        yield "data/../../fuera.xlsx", valid_workbook

    def cat_entity(self):
        for key in range(1, 19):
            valid_from = self.choice(
                [
                    dt.date(2020, 1, 1),
                    dt.date(2020, 1, 1),
                    dt.date(2023, 12, 31),
                    *DATES[:2],
                ]
            )
            yield (
                key,
                self.choice(BANK_CODES),
                self.randrange(1, 4),
                valid_from,
                self.choice([dt.date.max, dt.date.max, dt.date(2023, 12, 30), *DATES]),
                self.choice([0, 1, 1, 2]),
                self.choice(BANK_NAMES),
                self.choice(
                    [
                        "SOL",
                        "UNIÓN-CRÉDITO",
                        "MICROCRÉDITO",
                        "Crédito 2",
                        "MAR",
                        "A",
                        "B",
                    ]
                ),
                self.choice(["ACTIVA", "EN LIQUIDACION"]),
                self.maybe(["GRANDE", "PEQUENO", "NO_DEFINIDO"]),
                self.maybe(["CONSUMO", "MIXTO"]),
                self.maybe(["LOCAL"]),
                self.maybe([1]),
                self.maybe([2]),
                None,
            )

    def cat_geography(self):
        for key, code in enumerate(GEOGRAPHY_CODES, 1):
            yield (
                key,
                code,
                self.choice(["AZUL", "ALTO"]),
                code.split("_")[0],
                self.choice(["SIERRA", "NO DEFINIDA"]),
                self.maybe(["ALTA"]),
                self.maybe([13, 14]),
                self.maybe([0, 1, 2]),
                self.maybe([0, 1]),
            )

    def cat_product(self):
        for key, product in enumerate(PRODUCTS, 1):
            yield key, *product, self.maybe(["21"]), self.maybe(
                [0, 1, 2]
            ), None, None, key

    def cat_operation(self):
        return [
            (1, "COL", "COLOCACION", "ACTIVO"),
            (2, "CAP", "CAPTACION", "PASIVO"),
            (3, "ORD", "ORDEN", "OTRA"),
        ]

    def cat_source(self):
        codes = [
            "F1_POSTGRES",
            "F2_MYSQL",
            "F3_EXCEL",
            self.choice(["F4_CSV", "F4_CSV", "F9"]),
        ]
        return [
            (key, code, f"Fuente {key}", code[3:]) for key, code in enumerate(codes, 1)
        ]

    def fact_balances(self):
        date_keys = [int(f"{date:%Y%m%d}") for date in DATES] * 3 + [
            0,
            -20240131,
            20241331,
            20250229,
            20260599,
            240131,
        ]
        for key in self.sample(range(-10, 10**12), 600):
            yield (
                key,
                self.choice(date_keys),
                self.choice([1] * 8 + list(range(1, 20))),
                self.randrange(1, 8),
                self.randrange(1, 9),
                self.choice([1, 1, 1, 2, 2, 2, 3, 9]),
                self.choice([1, 1, 3, 3, 4, 4, 9]),
                self.choice(AMOUNTS),
                *(self.maybe(AMOUNTS) for _ in range(4)),
                self.maybe([0, 1234]),
                self.maybe([0, 1234567]),
                self.maybe(AMOUNTS),
                None,
            )

    def tx_lines(self):
        base_time = dt.datetime(2026, 5, 30, 23, 59, tzinfo=dt.UTC)
        for key in self.sample(range(10**6), 400):
            received_at = base_time + dt.timedelta(
                days=self.choice([0, 1, 7, 9]),
                microseconds=self.randrange(900) * 499_750,
            )
            event_time = received_at - dt.timedelta(
                seconds=self.choice([0, 0.0015, 2, 130, 200, 90_000, -400])
            )
            local_time = event_time.astimezone(dt.timezone(dt.timedelta(hours=-5)))
            valid_timestamps = [
                event_time.isoformat(),
                local_time.isoformat(),
                f"{event_time:%Y-%m-%dT%H:%M:%S}",
            ]
            fields = {
                "id_tx": self.choice(
                    [f"TX{self.randrange(300)}"] * 6 + ["HOT"] * 3 + ["", 17, None]
                ),
                "ts": self.maybe([*valid_timestamps, "ayer", "", 5]),
                "cod_entidad": self.maybe([*BANK_CODES, "sol", "OTRO"]),
                "entidad": self.maybe(['"SÓL"\\\n', "😀", True]),
                "canal": self.maybe([f"canal {number}" for number in range(13)]),
                "tipo": self.maybe(["GIRO", "giro"]),
                "provincia": self.maybe(["CANAR", "COSTA", "OTRA"]),
                "monto": self.maybe(
                    [
                        2999.99,
                        3000,
                        -5.25,
                        "3000.5",
                        "n/d",
                        "",
                        "NaN",
                        True,
                        [1],
                        self.random(),
                    ]
                ),
                "estado": self.maybe(
                    ["APROBADA", "APROBADA", "RECHAZADA", "rechazada"]
                ),
                "id_cliente": self.maybe(["A", "B", "C"]),
                'ex"tra ñ': self.maybe([{"id_tx": "anidado"}, [], 1e3, False, "s"]),
            }
            payload = dict(
                self.sample(list(fields.items()), self.choice([11, 11, 10, 9]))
            )
            line = json.dumps(payload, ensure_ascii=self.random() < 0.5)
            malformed_lines = [
                line[:-9],
                line + " x",
                f"{line},{line}",
                f"[{line}]",
                "",
                "null",
                "17",
                "{}",
                "{'id_tx': 1}",
            ]
            yield key, received_at, self.choice([line] * 50 + malformed_lines)

    def audit_log(self):
        # DST gap: 02:00-03:00 does not exist on this date in time zones that spring forward that day.
        base_time = dt.datetime(2026, 3, 8, 1, 59)
        for key in self.sample(range(-5, 10**9), 120):
            started_at = base_time + dt.timedelta(
                days=self.choice([0, 0, 1]), seconds=self.randrange(0, 200, 5)
            )
            ended_at = started_at + dt.timedelta(
                seconds=self.choice([0, 0.000001, 15, -3.5, 4000])
            )
            yield (
                key,
                self.choice(["carga", "Carga"]),
                self.maybe(["F1"]),
                None,
                self.maybe([5]),
                self.maybe([4]),
                self.maybe([0, 1, -1]),
                self.maybe(["OK", "OK", "ok", "FALLO"]),
                self.maybe(["dos\nlíneas"]),
                self.maybe([started_at] * 6),
                self.maybe([ended_at] * 6),
            )
