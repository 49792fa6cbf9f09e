import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ledgerstar.catalogs import entity, product, publish
from ledgerstar.catalogs.tables import CATALOG_TABLES
from ledgerstar.plans import catalogs
from ledgerstar.sinks.store import Store
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.sources.tables import read_table
from tests.support import rows

BANK_SCHEMA = "nombre_comercial string, cod_entidad string"
RECORD_SCHEMA = (
    f"{BANK_SCHEMA}, cod_operacion string, producto string, saldo_total decimal(20,2)"
)


@pytest.mark.parametrize(
    "volumes, classes",
    [
        (["70", "20", "10"], ["GRANDE", "MEDIANO", "PEQUENO"]),
        (
            ["7000000000000000.01", "2000000000000000", "999999999999999.99"],
            ["MEDIANO", "PEQUENO", "PEQUENO"],
        ),
        (["40", "40", "20"], ["GRANDE", "MEDIANO", "PEQUENO"]),
        (["5", "0", "-5"], ["PEQUENO", "PEQUENO", "PEQUENO"]),
        (["-10", "-20", "-70"], ["GRANDE", "GRANDE", "PEQUENO"]),
    ],
)
def test_size_thresholds_are_exact_and_inclusive(spark, volumes, classes):
    records = [
        (name, name, "CAP", None, Decimal(volume))
        for name, volume in zip("ABC", volumes)
    ]
    result_df = entity.classify_size(spark.createDataFrame(records, RECORD_SCHEMA))
    assert rows(result_df, "nombre_comercial", "grupo_tamanio") == list(
        zip("ABC", classes)
    )


def test_business_profile_requires_half_of_total_loan_balance(spark):
    portfolios = {
        "A": {"CONSUMO": "50", "MICROCREDITO": "50"},
        "B": {"CONSUMO": "49.99", "EDUCATIVO": "50.01"},
        "C": {"INMOBILIARIO": "25", "VIVIENDA INTERES PUBLICO": "25", None: "50"},
        "D": {"PRODUCTIVO": "5", "CONSUMO": "-5"},
        "E": {"PRODUCTIVO": "-6", "CONSUMO": "-4"},
    }
    records = [
        (name, name, "COL", loan_type, Decimal(balances[loan_type]))
        for name, balances in portfolios.items()
        for loan_type in balances
    ]
    result_df = entity.classify_business_profile(
        spark.createDataFrame(records, RECORD_SCHEMA)
    )
    expected = ["MICROFINANZAS", "MIXTO", "VIVIENDA", "MIXTO", "COMERCIAL"]
    assert rows(result_df, "nombre_comercial", "perfil_negocio") == list(
        zip(portfolios, expected)
    )


def test_geographic_coverage_thresholds(spark):
    records = [
        (f"{count:02}", "X", f"P{i}", None)
        for count in (4, 5, 14, 15)
        for i in range(count)
    ]
    df = spark.createDataFrame(
        records, f"{BANK_SCHEMA}, provincia string, canton string"
    )
    assert rows(entity.classify_coverage(df), "nombre_comercial", "cobertura_geo") == [
        ("04", "LOCAL"),
        ("05", "REGIONAL"),
        ("14", "REGIONAL"),
        ("15", "NACIONAL"),
    ]


def test_duplicate_versions_are_compared_only_with_next_distinct_version(spark):
    january = dt.date(2024, 1, 1)
    march = dt.date(2024, 3, 1)
    history = [
        (1, 1, january, dt.date(2024, 2, 29)),
        (2, 1, january, dt.date(2024, 2, 1)),
        (3, 5, march, dt.date.max),
    ]
    schema = "entidad_sk int, version int, fecha_inicio_vig date, fecha_fin_vig date"
    catalog_df = spark.createDataFrame(history, schema).selectExpr(
        "*",
        "'A' AS cod_entidad",
        "string(entidad_sk) AS nombre_entidad",
        "'' AS estado_entidad",
        "0 AS es_vigente",
    )
    assert rows(
        entity.audit_version_history(catalog_df), "nombre_entidad", "falla"
    ) == [("1", None), ("2", "gap"), ("3", None)]


def test_loans_sort_before_deposits_when_product_positions_tie(spark):
    summary = [(f"CRED_{n}", "COL", f"{n:03}", None) for n in range(1, 102)] + [
        ("DEP_A", "CAP", "A", " 21 ")
    ]
    schema = "cod_producto string, cod_operacion string, producto string, cuenta_origen string"
    df = spark.createDataFrame(summary, schema)
    assert rows(
        product.build_catalog(df).filter("producto_sk >= 100"),
        "producto_sk",
        "cod_producto",
    ) == [
        (100, "CRED_100"),
        (101, "DEP_A"),
        (102, "CRED_101"),
    ]


@pytest.mark.parametrize(
    "merge, table, key, unchanged",
    [
        (catalogs.entity_catalog_merge, CATALOG_TABLES.entity, "entidad_sk", {"KEEP"}),
        (
            catalogs.geography_catalog_merge,
            CATALOG_TABLES.geography,
            "geografia_sk",
            {"SAME", "RETAIN"},
        ),
    ],
)
def test_merge_preserves_surrogate_keys_and_is_idempotent(
    spark, data_root, tmp_path, merge, table, key, unchanged
):
    data_dir = str(data_root / "sf0.01")
    store = Store(spark, str(tmp_path))
    assert ("INSERT",) in rows(merge(spark, data_dir, str(tmp_path)), "accion")
    merged = rows(store.read(table))
    existing_keys = {row[:2] for row in rows(read_table(spark, data_dir, table.name))}
    assert existing_keys < {row[:2] for row in merged}
    assert len(set(rows(store.read(table), key))) == len(merged)
    assert not any(None in row for row in merged if row[:2] not in existing_keys)

    assert {
        action for (action,) in rows(merge(spark, data_dir, str(tmp_path)), "accion")
    } <= unchanged
    assert rows(store.read(table)) == merged


def test_counts_locations_without_region(spark, awkward_dir, tmp_path):
    sources = BalanceSources.read(spark, str(awkward_dir))
    with Store(spark, str(tmp_path)).publish() as release:
        write_result = publish.rebuild_geography(release, sources.records())
    assert (
        write_result.measures["sin_region"]
        == write_result.read().filter("region = 'NO DEFINIDA'").count()
        > 0
    )

    enriched_df = catalogs.loan_region_enrich(spark, str(awkward_dir), str(tmp_path))
    unmatched_counts = Counter(
        rows(enriched_df.filter("region = 'NO DEFINIDA'"), "provincia", "canton")
    )
    report_rows = rows(Store(spark, str(tmp_path)).read(publish.PLACES_WITHOUT_REGION))
    assert (
        unmatched_counts
        and len(report_rows) == len(unmatched_counts)
        and {row[:2]: row[2] for row in report_rows} == unmatched_counts
    )
