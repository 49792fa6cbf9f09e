"""Jobs that build the cube, KPIs and report tables. ``data_dir`` may also be a load job's target directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.analytics import kpis, reports, rollups, views
from ledgerstar.analytics.cube import build_cube
from ledgerstar.warehouse.star import read_star, read_warehouse

REPORT_MONTH = "2026-05"
REPORT_YEAR = 2026


def _read_cube(spark: SparkSession, data_dir: str, *months: str) -> DataFrame:
    star = read_star(spark, data_dir)
    return build_cube(star.during(*months) if months else star)


def balance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into one wide table and register it as a temp view.

    Contains every fact whose foreign keys resolve, with its time, bank, geography, product, operation and
    source attributes. This is the base table for the KPIs and reports.
    """
    return views.register_temp_view(_read_cube(spark, data_dir), views.CUBE_VIEW)


def kpi_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-performing loan ratio by month, bank and segment, and register it as a temp view.

    This is the main credit risk metric: overdue and non-accruing loans as a percentage of all loans.
    """
    return views.register_temp_view(
        kpis.default_rate(_read_cube(spark, data_dir)), views.DEFAULT_RATE_VIEW
    )


def kpi_intermediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan-to-deposit ratio by month, bank and province, and register it as a temp view.

    A ratio above 1 means that a bank's loans exceed its deposits in that province.
    """
    return views.register_temp_view(
        kpis.intermediation(_read_cube(spark, data_dir)), views.INTERMEDIATION_VIEW
    )


def kpi_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national market share and rank by bank and province, and register them as a temp view.

    Both are computed within each month and side of the balance sheet. Tied balances share a rank.
    """
    return views.register_temp_view(
        kpis.market_share(_read_cube(spark, data_dir)), views.MARKET_SHARE_VIEW
    )


def kpi_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan and deposit totals with month-over-month change, and register them as a temp view.

    The change is relative to the previous reported month, which is not the previous calendar month if there
    is a gap in the data.
    """
    return views.register_temp_view(
        kpis.monthly_change(_read_cube(spark, data_dir)), views.MONTHLY_CHANGE_VIEW
    )


def rollup_geography(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Roll up one month's loans and deposits by province, region and country.

    ``nivel`` is the row's aggregation level. The grand total row is returned even if the month has no balances.
    """
    return rollups.rollup_by_geography(_read_cube(spark, data_dir, month))


def rollup_time_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing and average balances by month, quarter, half-year and year.

    Balances are semi-additive snapshots, so summing across months would double-count. Each period reports its
    latest snapshot and the mean of its available snapshots.
    """
    return rollups.rollup_by_time(_read_cube(spark, data_dir))


def rollup_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly balances by bank, business profile and size group.

    ``nivel`` distinguishes subtotal rows from banks with a null classification.
    """
    return rollups.rollup_by_entity(_read_cube(spark, data_dir))


def rollup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly balances by product family, subfamily and product.

    Each row includes its share of the parent total to support drill-down.
    """
    return rollups.rollup_by_product(_read_cube(spark, data_dir))


def quarter_end_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-end loan and deposit balances, in billions.

    Only the last month of each quarter is used, so quarters missing that month are omitted.
    """
    return reports.quarter_end_balances(
        *read_warehouse(spark, data_dir, "fact_balances", "cat_operation")
    )


def default_rate_by_segment(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank loan segments by default rate for the given year.

    The rate is a ratio of annual sums. Each segment includes its display label for the report.
    """
    return reports.default_rate_by_segment(
        _read_cube(spark, data_dir, f"{year}-01", f"{year}-12")
    )


def default_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the system-wide default rate for each year.

    The rate is a ratio of annual sums, so large banks have more weight than in a simple average of bank rates.
    """
    return reports.default_rate_by_year(_read_cube(spark, data_dir))


def top_deposit_takers(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the top six banks by deposits for the given month.

    The figures are also returned as strings in the report's Spanish number format, with deposits in millions.
    """
    return reports.top_banks_by_deposits(_read_cube(spark, data_dir, month))


def size_group_concentration(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Compute each size group's share of deposits for the given month.

    This measures market concentration. Groups are ranked by deposits.
    """
    return reports.size_concentration(_read_cube(spark, data_dir, month))


def geography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provinces and cantons per region.

    This is a sanity check of the geography dimension's hierarchy. Cantons without facts are included.
    """
    return reports.geography_summary(*read_warehouse(spark, data_dir, "cat_geography"))


def dashboard_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total balance per month, including months with no data.

    Months without facts have a null balance so that charts show a gap instead of interpolating.
    """
    return reports.monthly_balance(_read_cube(spark, data_dir))


def dashboard_nonperforming_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product families by non-performing balance.

    Families with a null non-performing balance, such as deposits, sort last.
    """
    return reports.nonperforming_by_family(_read_cube(spark, data_dir))


def entity_name_search(
    spark: SparkSession, data_dir: str, text: str = "Unión CREDITO"
) -> DataFrame:
    """Return the banks whose name matches any word in ``text``, with their latest balance.

    Matching is on whole words and ignores case, accents and word order.
    """
    return reports.search_banks(read_star(spark, data_dir), text)


def balance_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth factor of each bank's loans and deposits.

    Fits a log-linear regression to the positive monthly totals, requiring at least two data points. A factor
    of 1.01 means 1% growth per month.
    """
    return reports.growth_trend(_read_cube(spark, data_dir))


def entity_presence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of banks, cantons and presences per month and region.

    A presence is a (bank, canton) pair. Sketches compute all three counts in a single pass, with a standard
    error below 1%.
    """
    return reports.estimate_bank_presence(_read_cube(spark, data_dir))
