from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from ledgerstar.analytics.catalog import VIEW_SCRIPT, create_persistent_views
from ledgerstar.analytics.cube import build_cube
from ledgerstar.analytics.views import (
    CUBE_VIEW,
    FACT_VIEW,
    INDICATORS,
    register_temp_views,
)
from ledgerstar.catalogs.tables import read_catalogs
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.plans import catalogs_sql, ingest, ingest_sql, warehouse_sql
from ledgerstar.sinks.audit import AUDIT_LOG
from ledgerstar.sinks.store import Store
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.warehouse import build, keys, load, reconcile, validate
from ledgerstar.warehouse.star import (
    CALENDAR,
    FACTS,
    REJECT_SUMMARY_COLUMNS,
    REJECTS,
    Star,
    read_star,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    list_data_files,
    physical_plan,
    rows,
)


@pytest.fixture
def sources(spark, awkward_dir):
    return BalanceSources.read(spark, str(awkward_dir))


@pytest.fixture
def catalogs(spark, awkward_dir):
    return read_catalogs(spark, str(awkward_dir))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_load_accounts_for_every_record_and_overwrites_previous_load(
    sources, catalogs, store, awkward_dir
):
    reports = [
        load.load_warehouse(sources, catalogs, store.folder.root) for _ in range(2)
    ]
    report = reports[0]
    assert (
        report == reports[1]
        and report.written
        and report.read == sources.records().count()
    )
    assert (
        len(set(rows(store.read(FACTS), "saldo_sk")))
        == store.read(FACTS).count()
        == report.written
    )
    assert_matches_sql(
        store.read(REJECTS).select(*REJECT_SUMMARY_COLUMNS),
        connect_duckdb(awkward_dir),
        warehouse_sql.LOAD_REJECTS,
    )
    assert_matches_sql(
        store.read(CALENDAR), connect_duckdb(awkward_dir), catalogs_sql.CALENDAR_BUILD
    )
    audit_rows = rows(
        store.read(AUDIT_LOG),
        "filas_leidas",
        "filas_escritas",
        "filas_rechazadas",
        "inicio <= fin",
    )
    assert audit_rows == [(report.read, report.written, report.rejected, True)] * 2
    assert rows(validate.find_orphans(read_star(store.spark, store.folder.root))) == []


def test_load_scans_staged_deposits_twice(spark, sources, catalogs, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_sources = replace(
        sources, staging=sources.staging.mapInArrow(count_rows, sources.staging.schema)
    )
    load.load_warehouse(instrumented_sources, catalogs, store.folder.root)
    assert rows_read.value == 2 * sources.staging.count()


def test_load_with_foreign_key_violation_publishes_nothing(
    sources, catalogs, store, monkeypatch
):
    load.load_warehouse(sources, catalogs, store.folder.root)
    snapshot_before = store.latest()
    original_facts_fn = keys.facts
    monkeypatch.setattr(
        keys, "facts", lambda df: original_facts_fn(df).withColumn("fuente_sk", lit(99))
    )
    with pytest.raises(CheckFailed, match="fuente_sk"):
        load.load_warehouse(sources, catalogs, store.folder.root)
    assert store.latest() == snapshot_before


def test_load_with_duplicate_dimension_key_publishes_nothing(sources, catalogs, store):
    catalogs_with_duplicate = catalogs._replace(
        product=catalogs.product.union(catalogs.product.limit(1))
    )
    with pytest.raises(CheckFailed, match="repeated dimension keys: 1.*producto_sk"):
        load.load_warehouse(sources, catalogs_with_duplicate, store.folder.root)
    assert not store.latest().holds(FACTS)


def test_validation_reconciles_staging_with_persisted_facts(
    spark, sources, catalogs, store
):
    def get_failed_checks():
        validation_df = build.record_validation(
            store, read_star(spark, store.folder.root), sources.staging
        )
        return rows(
            validation_df.filter("resultado = 'FALLA' AND prueba != 'descuadradas'"),
            "prueba",
            "valor",
        )

    load.load_warehouse(sources, catalogs, store.folder.root)
    assert get_failed_checks() == []
    with store.publish() as release:
        release.append(
            FACTS, store.read(FACTS).filter("numero_cuentas IS NOT NULL").limit(1)
        )
    assert get_failed_checks() == [("clave_primaria", 1), ("periodos_descuadrados", 2)]
    row_count_diff_expr = "filas_almacen + filas_rechazos - filas_staging"
    assert (
        rows(
            store.read(build.STAGING_CHECK).filter("cuadre != 'OK'"),
            row_count_diff_expr,
        )
        == [(1,)] * 2
    )
    assert store.read(build.KEY_CHECKS).count() == 12


def test_mirror_load_records_rejected_sheets(sources, catalogs, store):
    load.load_mirror(sources, catalogs, store.folder.root)
    statuses = {
        status for (status,) in rows(store.read(load.REFUSED_SHEETS), "resultado")
    }
    assert "UNKNOWN_SHEET" in statuses and "OK" not in statuses


def test_diff_of_main_and_mirror_facts_matches_reference_sql(
    spark, sources, catalogs, awkward_dir, tmp_path
):
    main_store, mirror_store = (
        Store(spark, str(tmp_path / name)) for name in ("main", "mirror")
    )
    load.load_warehouse(sources, catalogs, main_store.folder.root)
    load.load_mirror(sources, catalogs, mirror_store.folder.root)
    with pytest.raises(CheckFailed, match="target of its own"):
        load.load_mirror(sources, catalogs, main_store.folder.root)
    diff_df = reconcile.diff_facts(main_store, mirror_store)
    assert diff_df.count() > 0
    assert_matches_sql(
        diff_df, connect_duckdb(awkward_dir), warehouse_sql.MIRROR_ROW_DIFF
    )


def test_reload_month_leaves_other_partitions_unchanged(
    spark, sources, store, awkward_dir
):
    load.import_star(read_star(spark, str(awkward_dir)), store.folder.root)

    def read_other_partitions():
        partition_paths = [
            path for path in store.latest().paths(FACTS) if not path.endswith("2026-05")
        ]
        return partition_paths, rows(
            store.read(FACTS).filter("NOT anio_mes <=> '2026-05'")
        )

    partitions_before = read_other_partitions()
    for _ in range(2):
        report = load.reload_month(sources.records(), store.folder.root, "2026-05")
        assert read_other_partitions() == partitions_before
        assert (
            store.read(FACTS).filter("anio_mes = '2026-05'").count()
            == report.written
            > 0
        )
        assert store.read(REJECTS).count() == report.rejected
        assert (
            len(set(rows(store.read(FACTS), "saldo_sk"))) == store.read(FACTS).count()
        )

    load.reload_month(sources.records().limit(0), store.folder.root, "2026-05")
    assert rows(store.read(FACTS)) == partitions_before[1]
    assert rows(store.read(AUDIT_LOG), "mensaje") == [("2026-05",)] * 3


def test_reload_short_month_removes_invalid_date_keys_through_day_31(
    spark, sources, store, awkward_dir
):
    star = read_star(spark, str(awkward_dir))
    facts_df = star.facts.limit(1).withColumn(
        "tiempo_sk", explode(lit([20250228, 20250231, 20250232, 20250431]))
    )
    load.import_star(Star(facts_df, star.catalogs), store.folder.root)
    load.reload_month(sources.records().limit(0), store.folder.root, "2025-02")
    assert rows(store.read(FACTS), "tiempo_sk") == [(20250232,), (20250431,)]


def test_surrogate_keys_are_allocated_below_existing_keys_to_avoid_overflow(
    spark, sources, store, awkward_dir
):
    star = read_star(spark, str(awkward_dir))
    high_key_df = star.facts.filter("saldo_sk >= 0").withColumn(
        "saldo_sk", lit(2**63 - 1) - col("saldo_sk")
    )
    load.import_star(Star(high_key_df, star.catalogs), store.folder.root)
    load.reload_month(sources.records(), store.folder.root, "2026-05")
    assert len(set(rows(store.read(FACTS), "saldo_sk"))) == store.read(FACTS).count()


def test_fact_index_from_persisted_star_matches_reference_sql(
    spark, store, awkward_dir
):
    load.import_star(read_star(spark, str(awkward_dir)), store.folder.root)
    for _ in range(2):
        documents_df = ingest.fact_index_load(
            spark, store.folder.root, store.folder.path("documents")
        )
        assert_matches_sql(
            documents_df, connect_duckdb(awkward_dir), ingest_sql.FACT_INDEX_LOAD
        )


def test_every_fact_is_in_the_cube_or_an_orphan(spark, awkward_dir):
    star = read_star(spark, str(awkward_dir))
    assert sorted(
        rows(build_cube(star), "saldo_sk")
        + rows(validate.find_orphans(star), "saldo_sk")
    ) == sorted(rows(star.facts, "saldo_sk"))


def test_sql_month_filter_prunes_partitions(spark, store, awkward_dir):
    load.import_star(read_star(spark, str(awkward_dir)), store.folder.root)
    register_temp_views(read_star(spark, store.folder.root))
    result_df = spark.sql(
        "SELECT region, sum(saldo_total) FROM v_cubo_banca WHERE anio_mes = '2026-05' GROUP BY ROLLUP (region)"
    )
    (partition_filter,) = (
        line
        for line in physical_plan(result_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "2026-05" in partition_filter and result_df.count() > 1


def test_second_session_can_query_persistent_views(spark, sources, store, awkward_dir):
    create_persistent_views(store, "banca")
    load.import_star(read_star(spark, str(awkward_dir)), store.folder.root)
    load.reload_month(sources.records(), store.folder.root, "2026-05")
    other_session = spark.newSession()
    cube_df = build_cube(read_star(spark, store.folder.root))
    for name, transform in {CUBE_VIEW: lambda df: df, **INDICATORS}.items():
        view_df, expected_df = other_session.table(f"banca.{name}"), transform(cube_df)
        assert (
            view_df.dtypes == expected_df.dtypes
            and rows(view_df) == rows(expected_df) != []
        )
        assert all(
            store.folder.root.removeprefix("file:") in file
            for file in view_df.inputFiles()
        )


def test_persistent_views_show_only_committed_data_and_can_be_recreated_from_ddl(
    spark, store, awkward_dir
):
    star = read_star(spark, str(awkward_dir))
    other_session = spark.newSession()
    load.import_star(star, store.folder.root)
    snapshot_before = store.latest()
    for _ in range(2):
        create_persistent_views(store, "guion")
    assert store.latest() == snapshot_before and store.leftovers() == []

    with pytest.raises(InterruptedError), store.publish() as release:
        release.append(FACTS, store.read(FACTS))
        raise InterruptedError
    for view in spark.sql("SHOW VIEWS IN guion").filter("NOT isTemporary").collect():
        spark.sql(f"DROP VIEW guion.{view.viewName}")
    (ddl_file,) = list_data_files(store.folder.path(VIEW_SCRIPT.name))
    for statement in ddl_file.read_text().split(";\n")[:-1]:
        other_session.sql(statement)
    assert other_session.table(f"guion.{FACT_VIEW}").count() == star.facts.count()
    plan = physical_plan(
        other_session.table(f"guion.{CUBE_VIEW}").filter("anio_mes = '2026-05'")
    )
    assert any(
        line.startswith("PartitionFilters") and "2026-05" in line
        for line in plan.splitlines()
    )

    load.import_star(Star(star.facts.limit(0), star.catalogs), store.folder.root)
    assert other_session.table(f"guion.{FACT_VIEW}").count() == 0


def test_deposit_audit_identifies_bank_and_month_of_duplicate_fact(
    spark, sources, catalogs, store
):
    def run_audit():
        audit_df = reconcile.audit_deposits(sources.staging, store.folder.root, store)
        return set(rows(audit_df, "nivel", "periodo", "cod_entidad", "filas_almacen"))

    load.load_warehouse(sources, catalogs, store.folder.root)
    baseline_rows = run_audit()
    deposit = (
        build_cube(read_star(spark, store.folder.root))
        .filter("nombre_operacion = 'CAPTACION'")
        .first()
    )
    with store.publish() as release:
        release.append(
            FACTS, store.read(FACTS).filter(col("saldo_sk") == deposit.saldo_sk)
        )
    changed_rows = run_audit() - baseline_rows
    assert {row[:3] for row in changed_rows} == {
        ("banco", deposit.anio_mes, deposit.cod_entidad),
        ("total", None, None),
    }
    assert {(*row[:3], row[3] - 1) for row in changed_rows} <= baseline_rows
    assert store.read(reconcile.DEPOSIT_AUDIT).count() == len(baseline_rows)
