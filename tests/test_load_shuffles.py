"""Verify that surrogate key lookups never shuffle raw records, regardless of catalog size."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerstar.operators.parking import TASK_COLUMN, park
from ledgerstar.plans import warehouse, warehouse_sql
from ledgerstar.sources.records import (
    BANK_NAME_COLUMNS,
    GEOGRAPHY_NAME_COLUMNS,
    preaggregate_records,
)
from ledgerstar.warehouse import keys
from tests.support import assert_matches_sql, connect_duckdb, physical_plan, rows

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def record_shuffles(spark, awkward_dir, monkeypatch):
    """Return a callable that runs a plan and lists the shuffles of full raw records across all its writes."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def run(plan) -> list[str]:
        plan(spark, str(awkward_dir))
        nodes = (node for df in written_dfs for node in physical_plan(df).split("\n\n"))
        shuffles = [node for node in nodes if re.match(r"\s*\(\d+\) Exchange", node)]
        assert shuffles
        return [
            node
            for node in shuffles
            if "entidad_origen" in node and "numero_clientes" in node
        ]

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return run


@pytest.fixture
def sorted_writes(monkeypatch, tmp_path):
    """Return a callable that runs a job and reports (column, requires sort) per bucketed or partitioned write."""
    writes = []
    original_bucket_by = DataFrameWriter.bucketBy
    original_partition_by = DataFrameWriter.partitionBy

    def spy_bucket_by(writer, num_buckets, key):
        writes.append(
            (writer._df, key, f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS")
        )
        return original_bucket_by(writer, num_buckets, key)

    def spy_partition_by(writer, key):
        writes.append((writer._df, key, f"PARTITIONED BY ({key})"))
        return original_partition_by(writer, key)

    def requires_sort(df, layout: str) -> bool:
        # Spark adds the sort when planning the write, so it is absent from the DataFrame's own plan.
        session = df.sparkSession
        schema = ", ".join(map(" ".join, df.dtypes))
        session.sql(
            f"CREATE TABLE planned_write ({schema}) USING parquet {layout} LOCATION '{tmp_path / 'planned'}'"
        )
        try:
            plan = session.sql(
                "EXPLAIN INSERT INTO planned_write SELECT * FROM {frame}", frame=df
            ).first()[0]
        finally:
            session.sql("DROP TABLE planned_write")
        assert "WriteFiles" in plan
        return "Sort [" in plan

    def run(job) -> set[tuple[str, bool]]:
        writes.clear()
        job()
        return {(key, requires_sort(df, layout)) for df, key, layout in writes}

    monkeypatch.setattr(DataFrameWriter, "bucketBy", spy_bucket_by)
    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return run


def test_materialized_rows_join_large_table_without_shuffle(spark):
    probe_df = spark.range(90, numPartitions=4).selectExpr(
        "id % 45 AS value", "nullif(least(id % 15, 6), 0) AS key"
    )
    lookup_df = spark.range(8).selectExpr("nullif(id, 3) AS key", "id * 10 AS found")
    state_before = (
        spark.conf.getAll,
        spark.catalog.listTables(),
        spark.catalog.listTables("global_temp"),
    )
    materialized = park(probe_df)
    joined_df = materialized.lookup(materialized.rows, lookup_df, ["key"]).drop(
        TASK_COLUMN
    )
    assert "Exchange" not in physical_plan(joined_df)
    assert rows(joined_df) == rows(
        probe_df.join(lookup_df, "key", "left"), "value", "key", "found"
    )
    assert state_before == (
        spark.conf.getAll,
        spark.catalog.listTables(),
        spark.catalog.listTables("global_temp"),
    )


def test_mirror_reconciliation_does_not_shuffle_raw_records(record_shuffles):
    assert record_shuffles(warehouse.mirror_reconciliation) == []


def test_load_rejects_does_not_materialize_valid_records(
    spark, awkward_dir, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        keys, "park", lambda df: materialized_dfs.append(df) or park(df)
    )
    # Simulate key mappings that are too large to broadcast, while their unmatched entries still fit.
    monkeypatch.setattr(
        keys, "fits_broadcast", lambda df: "entidad_sk" not in df.columns
    )
    rejected_df = warehouse.load_rejects(spark, str(awkward_dir))
    assert_matches_sql(
        rejected_df, connect_duckdb(awkward_dir), warehouse_sql.LOAD_REJECTS
    )
    assert [df.count() for df in materialized_dfs] == [rejected_df.count()]


def test_mirror_load_does_not_shuffle_raw_records(record_shuffles):
    assert record_shuffles(warehouse.mirror_warehouse_load) == []


def test_warehouse_load_does_not_shuffle_raw_records(record_shuffles):
    assert record_shuffles(warehouse.warehouse_load) == []


def test_quarantine_reload_does_not_shuffle_raw_records(record_shuffles):
    assert record_shuffles(warehouse.quarantine_reload) == []


def test_warehouse_load_writes_records_and_facts_without_sorting(
    spark, awkward_dir, sorted_writes
):
    conf_before = spark.conf.getAll
    writes = sorted_writes(lambda: warehouse.warehouse_load(spark, str(awkward_dir)))
    assert writes == {(TASK_COLUMN, False), ("anio_mes", False)}
    assert spark.conf.getAll == conf_before


def test_quarantine_reload_writes_records_and_facts_without_sorting(
    spark, awkward_dir, sorted_writes
):
    writes = sorted_writes(lambda: warehouse.quarantine_reload(spark, str(awkward_dir)))
    assert writes == {(TASK_COLUMN, False), ("anio_mes", False)}


def test_month_ordered_records_are_rebalanced_by_bank_before_aggregation(spark):
    # Each task reads one month, within which every (bank, geography) pair is unique.
    records_df = spark.range(60, numPartitions=5).selectExpr(
        "make_date(2025, 1 + id DIV 12, 28) AS fecha_corte",
        "concat('BANCO B', id % 3) AS entidad_origen",
        "'NORTE' AS provincia_origen",
        "concat('C', id % 4) AS canton_origen",
        "2 AS saldo_total",
    )
    summary_df = preaggregate_records(
        records_df, BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS
    )
    assert re.search(
        r"REBALANCE_PARTITIONS_BY_COL.*partial_sum.*ENSURE_REQUIREMENTS",
        physical_plan(summary_df),
        re.S,
    )
    expected = [
        (f"B{bank}", f"C{canton}", 1, 10, 5) for bank in range(3) for canton in range(4)
    ]
    assert (
        rows(
            summary_df,
            "cod_entidad",
            "canton",
            "month(fecha_corte)",
            "saldo_total",
            "filas",
        )
        == expected
    )


def test_load_and_retry_parse_and_aggregate_records_once(
    spark, awkward_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    warehouse.quarantine_reload(spark, str(awkward_dir))
    grouping_keys = re.findall(
        r"Keys \[\d+\]: (.*)\nFunctions .*partial_sum", "\n".join(plans)
    )
    assert (
        sum(
            all(
                column in grouping
                for column in (*BANK_NAME_COLUMNS, *GEOGRAPHY_NAME_COLUMNS)
            )
            for grouping in grouping_keys
        )
        == 1
    )
    assert sum("linea#" in plan for plan in plans) == 1
