"""Verify that loads minimize scans of large tables without changing their output."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, posexplode

from ledgerstar.catalogs.tables import read_catalogs, build_default_operations
from ledgerstar.plans import warehouse, warehouse_sql
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.sinks.store import Store
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.warehouse import keys, load, reconcile
from ledgerstar.warehouse.star import (
    CALENDAR,
    DIMENSIONS,
    FACTS,
    REJECTS,
    Star,
    build_calendar,
    read_star,
)
from tests.support import assert_matches_sql, connect_duckdb, physical_plan, rows


@pytest.fixture
def sources(spark, awkward_dir):
    return BalanceSources.read(spark, str(awkward_dir))


@pytest.fixture
def odd_sources(sources):
    """Return sources with every staged deposit duplicated and some dates set to null."""
    staging_df = sources.staging.withColumn(
        "fecha_corte", expr("if(id_registro % 7 = 0, NULL, fecha_corte)")
    )
    return replace(sources, staging=staging_df.union(staging_df))


@pytest.fixture
def catalogs(spark, awkward_dir):
    return read_catalogs(spark, str(awkward_dir))


@pytest.fixture
def staging_passes(spark, sources, monkeypatch):
    """Return a callable that reports how many times the staged deposits have been scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_sources = replace(
        sources, staging=sources.staging.mapInArrow(count_rows, sources.staging.schema)
    )
    monkeypatch.setattr(
        BalanceSources, "read", lambda spark, data_dir: instrumented_sources
    )
    return lambda: rows_read.value / sources.staging.count()


def read_table_contents(spark, target, *tables) -> list[list[tuple]]:
    return [
        rows(Store(spark, target).read(table).drop("saldo_sk", "fecha_carga"))
        for table in tables
    ]


def test_reconciliation_resolves_keys_once_for_both_warehouses(
    spark, awkward_dir, staging_passes, large_data_plans
):
    comparison_df = warehouse.mirror_reconciliation(spark, str(awkward_dir))
    assert_matches_sql(
        comparison_df, connect_duckdb(awkward_dir), warehouse_sql.MIRROR_RECONCILIATION
    )
    assert staging_passes() == 2


def test_combined_load_matches_separate_loads(spark, odd_sources, catalogs, tmp_path):
    main, mirror, separate_main, separate_mirror = (
        str(tmp_path / name) for name in "abcd"
    )
    combined_reports, *separate_reports = run_concurrently(
        spark,
        lambda: load.load_star_and_mirror(odd_sources, catalogs, main, mirror),
        lambda: load.load_warehouse(odd_sources, catalogs, separate_main),
        lambda: load.load_mirror(odd_sources, catalogs, separate_mirror),
    )
    assert combined_reports == separate_reports
    tables = (FACTS, REJECTS, CALENDAR, load.REFUSED_SHEETS, *DIMENSIONS)
    assert read_table_contents(spark, main, *tables) == read_table_contents(
        spark, separate_main, *tables
    )
    assert read_table_contents(spark, mirror, *tables) == read_table_contents(
        spark, separate_mirror, *tables
    )
    assert ("no_calendar",) in rows(Store(spark, mirror).read(REJECTS), "motivo")


def test_row_counts_and_balances_use_one_fact_scan_despite_invalid_operations(
    spark, awkward_dir, tmp_path
):
    star, loaded_store, empty_store = read_star(spark, str(awkward_dir)), *(
        Store(spark, str(tmp_path / name)) for name in "ab"
    )
    facts_df = star.facts.limit(1).withColumn(
        "tipo_operacion_sk", explode(lit([1, 1, 2, 9, None]))
    )
    # In the operation dimension, key 1 is duplicated, 2 has a null asset/liability type, and 9 is missing.
    operations_df = build_default_operations(spark).replace("PASIVO", None)
    operations_df = operations_df.union(operations_df.filter("tipo_operacion_sk = 1"))
    invalid_star = Star(
        facts_df.withColumn("saldo_total", lit(10)),
        star.catalogs._replace(operation=operations_df),
    )
    load.import_star(invalid_star, loaded_store.folder.root)

    comparison_df = reconcile.compare_stars(loaded_store, empty_store)
    scans = [
        node
        for node in physical_plan(comparison_df).split("\n\n")
        if "ReadSchema" in node
    ]
    assert sum(f"{FACTS.partition}#" in scan for scan in scans) == 1
    assert set(rows(comparison_df.filter("medida = 'saldo' OR objeto = 'fact'"))) == {
        ("filas", "fact", Decimal(5), Decimal(0), "DIFIERE"),
        ("saldo", "ACTIVO", Decimal(40), None, "DIFIERE"),
        ("saldo", None, Decimal(10), None, "DIFIERE"),
    }


def test_load_scans_facts_once_and_builds_complete_calendar(
    spark, odd_sources, catalogs, tmp_path, monkeypatch
):
    scanned_tables, original_scan = [], Store.scan
    monkeypatch.setattr(
        Store,
        "scan",
        lambda store, table, *args: scanned_tables.append(table)
        or original_scan(store, table, *args),
    )
    load.load_warehouse(odd_sources, catalogs, str(tmp_path))
    assert scanned_tables.count(FACTS) == 1
    assert read_table_contents(spark, str(tmp_path), CALENDAR) == [
        rows(build_calendar(keys.get_valid_dates(odd_sources.records())))
    ]


def test_retry_finds_next_surrogate_key_with_aggregate_pushdown(
    spark, awkward_dir, tmp_path, monkeypatch
):
    captured_dfs, get_next_key = [], load._unused_keys
    monkeypatch.setattr(
        load,
        "_unused_keys",
        lambda facts: captured_dfs.append(facts) or get_next_key(facts),
    )
    outcomes_df = warehouse.quarantine_reload(spark, str(awkward_dir), str(tmp_path))
    assert_matches_sql(
        outcomes_df, connect_duckdb(awkward_dir), warehouse_sql.QUARANTINE_RELOAD
    )
    (facts_df,) = captured_dfs
    assert "PushedAggregation: [MAX(saldo_sk)]" in physical_plan(
        facts_df.agg(F.max("saldo_sk"))
    )
    assert get_next_key(facts_df) == max(rows(facts_df, "saldo_sk"))[0] + 1


@pytest.mark.parametrize(
    ("stored_keys", "first_unused"),
    [([], 1), ([None], 1), ([None, 7], 8), ([-3, 7, 7], 8)],
)
def test_next_surrogate_key_handles_nulls_and_duplicates(
    spark, awkward_dir, tmp_path, stored_keys, first_unused
):
    # Put each fact in its own month partition so it is written to a separate file.
    partition_and_key = posexplode(lit(stored_keys).cast("array<bigint>")).alias(
        FACTS.partition, "saldo_sk"
    )
    store = Store(spark, str(tmp_path))
    facts_df = (
        read_star(spark, str(awkward_dir))
        .facts.limit(1)
        .drop("saldo_sk")
        .select("*", partition_and_key)
    )
    store.replace(FACTS, FACTS.cast(facts_df))
    assert (
        load._unused_keys(load._read_facts_with_aggregate_pushdown(store.latest()))
        == first_unused
    )


def test_mirror_load_scans_staging_twice_and_does_not_materialize_rejected_sheets(
    spark, awkward_dir, staging_passes, large_data_plans, monkeypatch
):
    materialized_dfs, original_park = [], keys.park
    monkeypatch.setattr(
        keys, "park", lambda df: materialized_dfs.append(df) or original_park(df)
    )
    facts_df = warehouse.mirror_warehouse_load(spark, str(awkward_dir))
    assert_matches_sql(
        facts_df, connect_duckdb(awkward_dir), warehouse_sql.MIRROR_WAREHOUSE_LOAD
    )
    assert staging_passes() == 2
    assert [df.filter("hoja_irregular").count() for df in materialized_dfs] == [0]


def test_mirror_calendar_includes_dates_of_rejected_deposits(
    spark, odd_sources, catalogs, tmp_path
):
    invalid_values = {
        "fecha_corte": expr("DATE '1999-01-31'"),
        "entidad": lit(None),
        "saldo": lit(None),
    }
    staging_df = odd_sources.staging.union(
        odd_sources.staging.withColumns(invalid_values)
    )
    load.load_mirror(replace(odd_sources, staging=staging_df), catalogs, str(tmp_path))
    calendar_df = Store(spark, str(tmp_path)).read(CALENDAR)
    assert rows(calendar_df) == rows(build_calendar(staging_df))
    assert {(19990131,), (None,)} < set(rows(calendar_df, "tiempo_sk"))
