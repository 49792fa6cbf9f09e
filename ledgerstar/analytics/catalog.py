"""Persistent Spark catalog views over the warehouse. They are not materialized, so loads need no view refresh.

With a metastore, any application can query the views. Without one, they are visible only to this application's
sessions; other applications can create them by running the DDL script stored alongside the star schema.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import SparkSession

from ledgerstar.analytics import views
from ledgerstar.analytics.cube import ASSETS, LIABILITIES, build_cube_sql
from ledgerstar.functions.numbers import MONEY_SUM_TYPE
from ledgerstar.operators.frames import literal_rows
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.sinks.export import replace_export
from ledgerstar.sinks.store import Store, Table
from ledgerstar.sinks.store_view import (
    current_rows_query,
    quote_identifier,
    write_layout,
)
from ledgerstar.warehouse.star import CALENDAR, DIMENSIONS, FACTS

VIEW_SCRIPT = Table("view_script", "statement string", format="text")

_STAR_TABLES = {views.FACT_VIEW: FACTS} | {
    table.name: table for table in (CALENDAR, *DIMENSIONS)
}

# View name -> (report name, SQL expression for a row's balance).
_REPORTS = {
    views.CUBE_VIEW: ("balance_cube", "saldo_total"),
    views.DEFAULT_RATE_VIEW: ("kpi_default_rate", "cartera_bruta"),
    views.INTERMEDIATION_VIEW: (
        "kpi_intermediation",
        "coalesce(colocaciones + zeroifnull(captaciones), captaciones)",
    ),
    views.MARKET_SHARE_VIEW: ("kpi_market_share", "saldo"),
    views.MONTHLY_CHANGE_VIEW: ("kpi_monthly_change", "saldo"),
}


def _rounded_quotient_sql(
    dividend: str, divisor: str, decimals: int, times: int = 1, digits: int = 20
) -> str:
    """Return the SQL equivalent of ``rounded_quotient`` for two monetary sums."""
    scaled = f"CAST({dividend} AS {MONEY_SUM_TYPE}) * {times}"
    truncated = (
        f"{scaled} - try_mod({scaled}, {divisor} * {Decimal(1).scaleb(-decimals - 1)})"
    )
    return f"CAST(round(try_divide({truncated}, {divisor}), {decimals}) AS decimal({digits},{decimals}))"


def _default_rate_sql(cube_view: str) -> str:
    return f"""
    SELECT *, {_rounded_quotient_sql("cartera_improductiva", "cartera_bruta", 2, times=100)} AS pct_morosidad
    FROM (
        SELECT anio, anio_mes, entidad, grupo_tamanio, subfamilia AS segmento_credito,
               sum(saldo_total) AS cartera_bruta, sum(saldo_improductivo) AS cartera_improductiva
        FROM {cube_view} WHERE naturaleza = '{ASSETS}' GROUP BY ALL
    )"""


def _intermediation_sql(cube_view: str) -> str:
    return f"""
    SELECT *, {_rounded_quotient_sql("colocaciones", "captaciones", 4, digits=30)} AS ratio_intermediacion
    FROM (
        SELECT anio, anio_mes, entidad, region, provincia,
               sum(saldo_total) FILTER (WHERE naturaleza = '{ASSETS}') AS colocaciones,
               sum(saldo_total) FILTER (WHERE naturaleza = '{LIABILITIES}') AS captaciones
        FROM {cube_view} GROUP BY ALL
    )"""


def _market_share_sql(cube_view: str) -> str:
    """Build the market share query. To avoid ranking a market in one task, rank within log-scale buckets (about
    1.6% wide) and offset by the row count of the higher buckets. A market of any size has fewer than 10,000 buckets.
    """
    return f"""
    WITH stakes AS (
        SELECT *, floor(64 * signum(saldo) * log1p(abs(saldo))) AS band
        FROM (
            SELECT anio_mes, naturaleza, region, provincia, entidad, sum(saldo_total) AS saldo FROM {cube_view} GROUP BY ALL
        )
    ), bands AS (
        SELECT anio_mes, naturaleza, band, CAST(sum(money) OVER market AS {MONEY_SUM_TYPE}) AS mercado,
               sum(members) OVER (PARTITION BY anio_mes, naturaleza ORDER BY band DESC) - members AS above
        FROM (SELECT anio_mes, naturaleza, band, count(*) AS members, sum(saldo) AS money FROM stakes GROUP BY ALL)
        WINDOW market AS (PARTITION BY anio_mes, naturaleza)
    )
    SELECT s.anio_mes, s.naturaleza, region, provincia, entidad, saldo,
           {_rounded_quotient_sql("saldo", "mercado", 3, times=100)} AS pct_mercado_nacional,
           above + rank() OVER (PARTITION BY s.anio_mes, s.naturaleza, s.band ORDER BY saldo DESC) AS ranking
    FROM stakes s JOIN bands b ON s.anio_mes <=> b.anio_mes AND s.naturaleza <=> b.naturaleza AND s.band <=> b.band"""


def _monthly_change_sql(cube_view: str) -> str:
    return f"""
    SELECT *, {_rounded_quotient_sql("saldo - saldo_mes_anterior", "saldo_mes_anterior", 2, times=100)} AS var_pct_mensual
    FROM (
        SELECT *, lag(saldo) OVER (PARTITION BY naturaleza ORDER BY anio_mes) AS saldo_mes_anterior
        FROM (SELECT anio_mes, naturaleza, sum(saldo_total) AS saldo FROM {cube_view} GROUP BY ALL)
    )"""


def _build_ddl_statements(store: Store, database: str) -> list[str]:
    """Return the DDL statements that create the database and its views, in dependency order."""

    def qualify_name(name: str) -> str:
        return f"{quote_identifier(database)}.{name}"

    cube_view = qualify_name(views.CUBE_VIEW)
    queries = {
        name: current_rows_query(store, table) for name, table in _STAR_TABLES.items()
    } | {
        views.CUBE_VIEW: build_cube_sql(qualify_name(views.FACT_VIEW), qualify_name),
        views.DEFAULT_RATE_VIEW: _default_rate_sql(cube_view),
        views.INTERMEDIATION_VIEW: _intermediation_sql(cube_view),
        views.MARKET_SHARE_VIEW: _market_share_sql(cube_view),
        views.MONTHLY_CHANGE_VIEW: _monthly_change_sql(cube_view),
    }
    view_statements = (
        f"CREATE OR REPLACE VIEW {qualify_name(name)} AS {query}"
        for name, query in queries.items()
    )
    return [
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}",
        *view_statements,
    ]


def create_persistent_views(store: Store, database: str = "default") -> None:
    """Create or replace views in ``database`` for the star schema tables, the cube and the KPIs.

    Tables missing from the store are created empty, so the views can be created before the first load.
    """
    spark = store.spark
    statements = _build_ddl_statements(store, database)
    run_concurrently(
        spark, *(partial(write_layout, store, table) for table in _STAR_TABLES.values())
    )
    with store.publish() as release:
        snapshot = store.latest()
        for table in _STAR_TABLES.values():
            if not snapshot.holds(table):
                release.declare(table)
    for statement in statements:
        spark.sql(statement)
    script = literal_rows(
        spark,
        VIEW_SCRIPT.columns,
        ({"statement": f"{statement};"} for statement in statements),
    )
    replace_export(store.folder, VIEW_SCRIPT, script)
    if database == spark.catalog.currentDatabase():
        # A temp view with the same name would shadow the persistent view.
        for name in _STAR_TABLES | _REPORTS:
            spark.catalog.dropTempView(name)


def collect_view_metrics(spark: SparkSession, database: str) -> list[dict]:
    """Return the report name (``vista``), row count (``filas``) and balance (``saldo``) of the cube and KPI views."""

    def collect_metrics(view: str, report_name: str, balance_expr: str) -> dict:
        metric_exprs = (
            f"'{report_name}' AS vista",
            "count(*) AS filas",
            f"sum({balance_expr}) AS saldo",
        )
        return (
            spark.table(f"{quote_identifier(database)}.{view}")
            .selectExpr(*metric_exprs)
            .first()
            .asDict()
        )

    return run_concurrently(
        spark,
        *(partial(collect_metrics, view, *report) for view, report in _REPORTS.items()),
    )
