import json
import shutil

import pytest
from pyspark.errors import AnalysisException

from ledgerstar.cli import main
from ledgerstar.cli.feed import REPORTS
from ledgerstar.cli.queries import PLANS
from ledgerstar.plans import feed
from ledgerstar.plans.locations import delivery_folder
from tests.support import assert_rows_equal, rows


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return invoke_cli


@pytest.fixture(scope="module")
def delivery(spark, data_root) -> str:
    return delivery_folder(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def built(delivery, tmp_path_factory):
    target = tmp_path_factory.mktemp("built")
    assert main(["build", delivery, str(target)]) == 0
    return target


def test_every_plan_is_documented_and_listed(run):
    assert all(plan.__doc__ for plan in PLANS.values())
    assert [line.split()[0] for line in run("plans").splitlines()] == list(PLANS)
    assert "star" in run("plans", "warehouse_load")


def test_warehouse_built_from_workbooks_is_queryable(spark, run, built, tmp_path):
    assert "carga_almacen" in run("sql", built, "SELECT proceso FROM audit_log")
    assert "ACTIVO" in run(
        "sql", built, "SELECT * FROM v_kpi_evolucion JOIN dim_tiempo USING (anio_mes)"
    )
    assert "0 failures" in run("index", built, tmp_path / "documents")
    run("--output", tmp_path / "regions", "plan", "geography_summary", built)
    assert spark.read.parquet(str(tmp_path / "regions")).count() > 0


def test_retry_audit_and_views_on_built_warehouse(
    spark, run, data_root, empty_dir, built, tmp_path
):
    warehouse_dir = shutil.copytree(built, tmp_path / "star")
    run("views", warehouse_dir, "mandos")
    fact_count = spark.table("mandos.v_cubo_banca").count()
    assert "written=0" in run(
        "load", data_root / "sf0.001", warehouse_dir, "--quarantined"
    )
    assert spark.table("mandos.v_cubo_banca").count() == fact_count > 0
    assert "DIFIERE" in run("audit-deposits", empty_dir, warehouse_dir, status=1)
    assert "OK" in run(
        "audit-deposits", empty_dir, empty_dir, "--target", tmp_path / "audit"
    )
    assert {"deposit_audit", "retry_outcomes"} <= {
        line.split()[0] for line in run("tables", warehouse_dir).splitlines()
    }


def test_plan_accepts_only_supported_options(run, built):
    assert "provincia " not in run(
        "plan", "rollup_geography", built, "--month", "1999-01"
    )
    with pytest.raises(SystemExit):
        run("plan", "geography_summary", built, "--month", "2026-05")


def test_commands_fail_on_missing_inputs(run, built, tmp_path):
    with pytest.raises(SystemExit):
        run("load", tmp_path)
    run("reconcile", built, tmp_path, status=1)
    run("retention", tmp_path, status=1)
    assert list(tmp_path.iterdir()) == []


def test_failed_load_appears_in_audit_flow(run, tmp_path):
    with pytest.raises(AnalysisException):
        run("load", tmp_path / "no such folder", tmp_path / "star")
    assert [
        line.split()[0] for line in run("tables", tmp_path / "star").splitlines()
    ] == ["audit_log"]
    run(
        "follow",
        "audit",
        tmp_path / "star",
        tmp_path / "runs",
        tmp_path / "progress",
        "--until-caught-up",
    )
    query = (
        "SELECT proceso, salud FROM rated_runs WHERE mensaje LIKE '%PATH_NOT_FOUND%'"
    )
    assert "|carga_almacen|ERROR|" in run("sql", tmp_path / "runs", query)


def test_full_load_and_monthly_reload(run, data_root, built, tmp_path):
    original_dir = tmp_path / "own"
    copied_dir = tmp_path / "inherited"
    assert "written=" in run("load", data_root / "sf0.001", original_dir)
    shutil.copytree(original_dir, copied_dir)
    for target in (original_dir, copied_dir):
        run("load", data_root / "sf0.001", target, "--month", "2025-03")
    assert run("leftovers", original_dir) == "" and "anio_mes=2025-03" in run(
        "leftovers", copied_dir
    )
    assert "DIFIERE" in run("reconcile", built, original_dir, status=1)


def test_validation_sets_exit_status(run, awkward_dir, empty_dir):
    assert "FALLA" in run("validate", awkward_dir, status=1)
    assert "FALLA" not in run("validate", empty_dir)


def test_streaming_flows_end_to_end(spark, run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_dir / "tx_lines.parquet", tmp_path / "inbox")
    run("dictionary", data_dir, tmp_path / "feed" / "dictionary")
    transaction_args = (
        "transactions",
        tmp_path / "inbox",
        tmp_path / "feed",
        tmp_path / "progress",
    )
    run("follow", *transaction_args, "--until-caught-up", "--batch-size", 1_000_000)
    assert "|transacciones|425 " in run("status", *transaction_args)
    assert "|425 " in run("sql", tmp_path / "feed", "SELECT count(*) FROM transactions")

    for name in REPORTS:
        run("--output", tmp_path / name, "feed-report", name, tmp_path / "feed")
    for name, plan in (
        ("summary", feed.tx_report_metrics),
        ("top-terms", feed.tx_top_terms),
    ):
        assert_rows_equal(
            rows(spark.read.parquet(str(tmp_path / name))),
            rows(plan(spark, str(data_dir))),
        )

    assert "true" in run("retention", tmp_path / "feed")
    run("reset", *transaction_args)
    assert "|transacciones|0 " in run("status", *transaction_args)

    audit_args = (
        "audit",
        data_dir / "audit_log.parquet",
        tmp_path / "runs",
        tmp_path / "progress",
    )
    run("follow", *audit_args, "--until-caught-up")
    assert "|bitacora|80 " in run("status", *audit_args)
