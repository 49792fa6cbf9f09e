"""Test KPIs, rollups, reports and validation against hand-calculated values on a synthetic 20-fact star schema."""

from decimal import Decimal

import pytest

from ledgerstar.analytics import kpis, reports, rollups
from ledgerstar.analytics.cube import build_cube
from ledgerstar.catalogs.tables import CATALOG_TABLES, Catalogs
from ledgerstar.operators.frames import literal_rows
from ledgerstar.runtime.scratch import materialize
from ledgerstar.sources.tables import SCHEMAS
from ledgerstar.warehouse import validate
from ledgerstar.warehouse.star import Star
from tests.support import assert_rows_equal, rows

SOL, LUNA = 1, 2
QUITO, CAYAMBE, CUENCA, MANTA = 1, 2, 3, 4
CONSUMER = 1
MICRO = 2
SAVINGS = 3
CURRENT = 4
TERM = 5
DECEMBER = 20241231
JANUARY = 20250131
MARCH = 20250331

# Each row is (date, bank, canton, product, balance), then the overdue amount (loans) or client count (deposits).
LOANS = [
    (DECEMBER, SOL, QUITO, CONSUMER, 100, 10),
    (DECEMBER, LUNA, MANTA, MICRO, 100, 30),
    (JANUARY, SOL, QUITO, CONSUMER, 200, 2),
    (JANUARY, SOL, CAYAMBE, CONSUMER, 100, 18),
    (MARCH, SOL, QUITO, CONSUMER, 300, 0),
    (MARCH, SOL, CUENCA, MICRO, 100, 25),
    (MARCH, LUNA, MANTA, MICRO, 50, 5),
    (MARCH, LUNA, MANTA, MICRO, 50, 0),
    (MARCH, LUNA, QUITO, CONSUMER, 0, 0),
]
DEPOSITS = [
    (DECEMBER, SOL, QUITO, SAVINGS, 300, 3),
    (DECEMBER, LUNA, MANTA, TERM, 100, 1),
    (JANUARY, SOL, QUITO, SAVINGS, 400, 4),
    (JANUARY, LUNA, MANTA, TERM, 100, 1),
    (MARCH, SOL, QUITO, SAVINGS, 300, 1000),
    (MARCH, SOL, CAYAMBE, CURRENT, 150, 234),
    (MARCH, LUNA, MANTA, TERM, 100, 2),
    (MARCH, LUNA, QUITO, SAVINGS, 50, 5),
    # Invalid rows: an unknown bank, an unknown canton with a negative balance, and a nonexistent date.
    (MARCH, 9, QUITO, SAVINGS, 7000, 1),
    (MARCH, SOL, 9, SAVINGS, -1, 1),
    (20250231, SOL, QUITO, SAVINGS, 9000, 1),
]
CATALOGS = Catalogs(
    entity=(
        "entidad_sk cod_entidad nombre_comercial grupo_tamanio perfil_negocio",
        [
            (SOL, "SOL", "SOL", "GRANDE", "CONSUMO"),
            (LUNA, "LUNA", "LUNA", "PEQUENO", "MICRO"),
            (3, "LUNA", "LUNA"),
        ],
    ),
    geography=(
        "geografia_sk canton provincia region",
        [
            (QUITO, "Quito", "Pichincha", "SIERRA"),
            (CAYAMBE, "Cayambe", "Pichincha", "SIERRA"),
            (CUENCA, "Cuenca", "Azuay", "SIERRA"),
            (MANTA, "Manta", "Manabí", "COSTA"),
        ],
    ),
    product=(
        "producto_sk nombre_producto subfamilia familia",
        [
            (CONSUMER, "CONSUMO", "CREDITO CONSUMO", "CARTERA"),
            (MICRO, "MICROCREDITO", "CREDITO MICROCREDITO", "CARTERA"),
            (SAVINGS, "Ahorro", "A LA VISTA", "DEPOSITO"),
            (CURRENT, "Corriente", "A LA VISTA", "DEPOSITO"),
            (TERM, "Plazo", "PLAZO FIJO", "DEPOSITO"),
        ],
    ),
    operation=("tipo_operacion_sk naturaleza", [(1, "ACTIVO"), (2, "PASIVO")]),
    source=(
        "fuente_sk cod_fuente",
        [(1, "F3_EXCEL"), (2, "F1_POSTGRES"), (3, "F2_MYSQL")],
    ),
)


@pytest.fixture(scope="module")
def star(spark):
    def build_fact_row(index, date, bank, canton, product, total, measure):
        op_type = 1 if index < len(LOANS) else 2
        base = dict(
            tiempo_sk=date, entidad_sk=bank, geografia_sk=canton, producto_sk=product
        )
        base.update(
            saldo_sk=index,
            tipo_operacion_sk=op_type,
            fuente_sk=op_type,
            saldo_total=total,
        )
        # The first loan's components sum to one less than its total, so it fails reconciliation.
        components = dict(
            saldo_por_vencer=total - measure - (index == 0),
            saldo_no_devenga=0,
            saldo_vencido=measure,
        )
        return base | (
            dict(components, saldo_improductivo=measure)
            if op_type == 1
            else {"numero_clientes": measure}
        )

    facts = (
        build_fact_row(index, *values) for index, values in enumerate(LOANS + DEPOSITS)
    )
    catalogs = (
        literal_rows(
            spark,
            SCHEMAS[table.name],
            (dict(zip(columns.split(), row)) for row in records),
        )
        for table, (columns, records) in zip(CATALOG_TABLES, CATALOGS)
    )
    return Star(
        literal_rows(spark, SCHEMAS["fact_balances"], facts), Catalogs(*catalogs)
    )


@pytest.fixture(scope="module")
def balances(star):
    return materialize(build_cube(star), "cube")


@pytest.fixture(scope="module")
def march(balances):
    return balances.filter("anio_mes = '2025-03'")


def assert_column_values(df, columns: str, *expected: tuple) -> None:
    """Assert that the selected columns match the expected rows in any order, comparing decimals and ints as floats."""

    def normalize_row(row):
        return tuple(
            float(value) if isinstance(value, Decimal | int) else value for value in row
        )

    actual = [normalize_row(row) for row in rows(df, *columns.split())]
    assert sorted(actual, key=repr) == sorted(map(normalize_row, expected), key=repr)


def test_default_rate_is_ratio_of_sums(balances):
    assert_column_values(
        kpis.default_rate(balances.filter("anio = 2025")),
        "anio_mes entidad cartera_bruta cartera_improductiva pct_morosidad",
        ("2025-01", "SOL", 300, 20, 6.67),
        ("2025-03", "SOL", 300, 0, 0),
        ("2025-03", "SOL", 100, 25, 25),
        ("2025-03", "LUNA", 100, 5, 5),
        ("2025-03", "LUNA", 0, 0, None),
    )
    assert_column_values(
        reports.default_rate_by_year(balances),
        "anio meses pct_morosidad",
        (2024, 1, 20),
        (2025, 2, 6.25),
    )
    assert_column_values(
        reports.default_rate_by_segment(balances.filter("anio = 2025")),
        "posicion etiqueta round(pct_morosidad,3)",
        (1, "Microcrédito", 15),
        (2, "Consumo", 3.333),
    )


def test_intermediation_ratio_by_bank_and_province(march):
    assert_column_values(
        kpis.intermediation(march),
        "entidad provincia ratio_intermediacion",
        ("SOL", "Pichincha", 0.6667),
        ("SOL", "Azuay", None),
        ("LUNA", "Manabí", 1),
        ("LUNA", "Pichincha", 0),
    )


def test_market_shares_and_tied_ranks(march):
    assert_column_values(
        kpis.market_share(march),
        "naturaleza entidad provincia pct_mercado_nacional ranking",
        ("ACTIVO", "SOL", "Pichincha", 60, 1),
        ("ACTIVO", "SOL", "Azuay", 20, 2),
        ("ACTIVO", "LUNA", "Manabí", 20, 2),
        ("ACTIVO", "LUNA", "Pichincha", 0, 4),
        ("PASIVO", "SOL", "Pichincha", 75, 1),
        ("PASIVO", "LUNA", "Manabí", 16.667, 2),
        ("PASIVO", "LUNA", "Pichincha", 8.333, 3),
    )


def test_monthly_change_skips_missing_month(balances):
    assert_column_values(
        kpis.monthly_change(balances),
        "naturaleza saldo var_pct_mensual",
        *[("ACTIVO", 200, None), ("ACTIVO", 300, 50), ("ACTIVO", 500, 66.67)],
        *[("PASIVO", 400, None), ("PASIVO", 500, 25), ("PASIVO", 600, 20)],
    )
    months = [(12, 4, 600), (1, 4, 800), (2, 0, None), (3, 9, 1100)]
    assert_column_values(
        reports.monthly_balance(balances), "month(mes) documentos saldo", *months
    )


def test_balances_are_additive_across_geography(march):
    assert_column_values(
        rollups.rollup_by_geography(march),
        "nivel coalesce(provincia,region) colocaciones captaciones",
        ("provincia", "Pichincha", 300, 500),
        ("provincia", "Azuay", 100, None),
        ("provincia", "Manabí", 100, 100),
        ("region", "SIERRA", 400, 500),
        ("region", "COSTA", 100, 100),
        ("total", None, 500, 600),
    )


def test_balances_are_not_additive_across_time(balances):
    assert_column_values(
        rollups.rollup_by_time(balances).filter(
            "naturaleza = 'ACTIVO' AND nivel != 'mes'"
        ),
        "periodo cortes saldo_cierre saldo_medio",
        *((period, 1, 200, 200) for period in ("2024-T4", "2024-S2", "2024")),
        *((period, 2, 500, 400) for period in ("2025-T1", "2025-S1", "2025")),
    )


def test_entity_and_product_rollups(march):
    assert_column_values(
        rollups.rollup_by_entity(march).filter("nivel IN ('grupo', 'total')"),
        "grupo_tamanio bancos colocaciones improductiva captaciones",
        ("GRANDE", 1, 400, 25, 450),
        ("PEQUENO", 1, 100, 5, 150),
        (None, 2, 500, 30, 600),
    )
    assert_column_values(
        rollups.rollup_by_product(march).filter("familia = 'DEPOSITO'"),
        "coalesce(nombre_producto,subfamilia) saldo pct_del_padre",
        *[("Ahorro", 350, 70), ("Corriente", 150, 30), ("Plazo", 100, 100)],
        *[("A LA VISTA", 500, 83.33), ("PLAZO FIJO", 100, 16.67), (None, 600, None)],
    )


def test_report_tables(star, balances, march):
    top_banks = [(1, "SOL", "GRANDE", 450, "1.234"), (2, "LUNA", "PEQUEÑO", 150, "7")]
    assert_column_values(
        reports.top_banks_by_deposits(march),
        "posicion entidad grupo captaciones clientes_texto",
        *top_banks,
    )
    shares = [("GRANDE", "75,0 %"), ("PEQUENO", "25,0 %")]
    assert_column_values(
        reports.size_concentration(march), "grupo_tamanio mercado_texto", *shares
    )
    regions = [("SIERRA", 2, 3), ("COSTA", 1, 1)]
    assert_column_values(
        reports.geography_summary(star.catalogs.geography),
        "region provincias cantones",
        *regions,
    )
    families = [(1, "CARTERA", 9, 90), (2, "DEPOSITO", 8, None)]
    assert_column_values(
        reports.nonperforming_by_family(balances),
        "posicion familia documentos cartera_improductiva",
        *families,
    )
    assert_column_values(
        reports.quarter_end_balances(star.facts, star.catalogs.operation),
        "etiqueta_trim round(activo*1e9) round(pasivo*1e9)",
        ("2024-T4", 200, 400),
        ("2025-T1", 500, 7599),
    )


def test_validation_detects_all_injected_errors(star):
    report = rows(
        validate.build_validation_report(star), "resultado", "prueba", "objeto", "valor"
    )
    expected_failures = [
        ("huerfanos", key, 1) for key in ("entidad_sk", "geografia_sk", "tiempo_sk")
    ]
    expected_failures += [
        ("descuadradas", "fact_balances", 1),
        ("negativos", "fact_balances", 1),
    ]
    assert_rows_equal(
        [row[1:] for row in report if row[0] == "FALLA"], expected_failures
    )
    metrics = {
        check: value
        for status, check, _, value in report
        if status == "INFO" and check != "filas"
    }
    assert metrics == {
        "cortes": 3,
        "anios": 2,
        "multiversion": 1,
        "regiones": 2,
        "provincias": 3,
    }
    sources = [
        ("F3_EXCEL", 9, 1000),
        ("F1_POSTGRES", 11, 17499),
        ("F2_MYSQL", 17, None),
    ]
    assert_column_values(
        validate.source_lineage(star), "cod_fuente filas_aportadas saldo", *sources
    )
    gaps = [(bank, ("2025-02",)) for bank in (None, "SOL", "LUNA")]
    assert_column_values(
        validate.time_coverage(star.facts, star.catalogs.entity),
        "cod_entidad meses_faltantes",
        *gaps,
    )
