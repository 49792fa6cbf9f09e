"""Verify physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest

from ledgerstar.plans import catalogs, feed, reports, warehouse
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, data_root):
    return lambda plan: physical_plan(plan(spark, str(data_root / "sf0.001")))


def find_scan_node(plan_text: str, table_name: str) -> str:
    return next(
        node for node in plan_text.split("\n\n") if f"{table_name}.parquet" in node
    )


def test_monthly_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = find_scan_node(plan_of(reports.rollup_geography), "fact_balances")
    assert (
        "GreaterThanOrEqual(tiempo_sk,20260501)" in scan and "saldo_vencido" not in scan
    )


def test_small_dimensions_are_broadcast(plan_of):
    plan_text = plan_of(reports.balance_cube)
    assert (
        len(re.findall(r"\(\d+\) BroadcastHashJoin", plan_text)) == 5
        and "hashpartitioning" not in plan_text
    )


@pytest.mark.parametrize(
    "plan", [reports.balance_cube, warehouse.fact_orphans, feed.tx_report_metrics]
)
def test_tables_are_not_broadcast_without_size_check(plan_of, large_data_plans, plan):
    plan_text = plan_of(plan)
    assert "ShuffledHashJoin" in plan_text and not re.search(
        "Broadcast|Cartesian", plan_text
    )


def test_names_are_normalized_once_after_aggregation(plan_of):
    nodes = plan_of(catalogs.entity_versions_build).split("\n\n")
    (normalization_index,) = (
        index for index, node in enumerate(nodes) if "[^A-Z0-9]+" in node
    )
    assert any(
        "partial_min(fecha_corte" in node for node in nodes[:normalization_index]
    )


@pytest.mark.parametrize(
    "plan",
    [
        feed.tx_parse,
        feed.tx_against_deposits,
        feed.tx_alert_threshold,
        feed.tx_schema_drift,
    ],
)
def test_json_is_parsed_once_without_python_udfs(plan_of, plan):
    plan_text = plan_of(plan)
    assert plan_text.count("from_json(") == 1 and "Python" not in plan_text


def test_market_ranking_avoids_single_partition_window(plan_of):
    (shuffle,) = re.findall(
        r"\w+partitioning.*|SinglePartition", plan_of(reports.kpi_market_share)
    )
    assert "_slice" in shuffle


def test_top_terms_applies_partial_limit_before_shuffle(plan_of):
    assert "10, Partial" in plan_of(feed.tx_top_terms)
