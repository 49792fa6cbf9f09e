"""SQL view names and temp view registration for the star schema, the cube and the KPIs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerstar.analytics import kpis
from ledgerstar.analytics.cube import build_cube
from ledgerstar.catalogs.tables import cast_to_schema
from ledgerstar.warehouse.star import CALENDAR, DIMENSIONS, Star, build_calendar

FACT_VIEW = "fact_saldos_financieros"
CUBE_VIEW = "v_cubo_banca"
DEFAULT_RATE_VIEW = "v_kpi_morosidad"
INTERMEDIATION_VIEW = "v_kpi_intermediacion"
MARKET_SHARE_VIEW = "v_kpi_participacion"
MONTHLY_CHANGE_VIEW = "v_kpi_evolucion"

INDICATORS = {
    DEFAULT_RATE_VIEW: kpis.default_rate,
    INTERMEDIATION_VIEW: kpis.intermediation,
    MARKET_SHARE_VIEW: kpis.market_share,
    MONTHLY_CHANGE_VIEW: kpis.monthly_change,
}


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temp view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_temp_views(
    star: Star, kpi_views: Iterable[str] = tuple(INDICATORS)
) -> None:
    """Register temp views for the star schema tables, the cube and ``kpi_views``. Call again after each load.

    All views are lazy except market share, whose ranking is computed at registration.
    """
    register_temp_view(star.facts, FACT_VIEW)
    register_temp_view(build_calendar(star.dates()), CALENDAR.name)
    for table, catalog in zip(DIMENSIONS, star.catalogs):
        register_temp_view(cast_to_schema(table, catalog), table.name)
    cube = register_temp_view(build_cube(star), CUBE_VIEW)
    for name in kpi_views:
        register_temp_view(INDICATORS[name](cube), name)
