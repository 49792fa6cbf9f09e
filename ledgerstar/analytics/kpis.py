"""Standard KPIs computed from the cube. Rates are ratios of sums, never averages of rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from ledgerstar.analytics.cube import (
    ASSETS,
    LIABILITIES,
    filter_by_operation,
    sum_for_operation,
)
from ledgerstar.functions.numbers import percent, rounded_quotient
from ledgerstar.operators.ordered import with_rank


def aggregate_loan_quality(cube: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum gross and non-performing loans per group."""
    return (
        filter_by_operation(cube, ASSETS)
        .groupBy(*group_keys)
        .agg(
            F.sum("saldo_total").alias("cartera_bruta"),
            F.sum("saldo_improductivo").alias("cartera_improductiva"),
        )
    )


def default_rate(cube: DataFrame) -> DataFrame:
    """Compute non-performing loans as a percentage of gross loans, by month, bank and segment."""
    segment = col("subfamilia").alias("segmento_credito")
    loans = aggregate_loan_quality(
        cube, "anio", "anio_mes", "entidad", "grupo_tamanio", segment
    )
    return loans.withColumn(
        "pct_morosidad", percent(col("cartera_improductiva"), col("cartera_bruta"))
    )


def intermediation(cube: DataFrame) -> DataFrame:
    """Compute the loan-to-deposit ratio by month, bank and province."""
    balances = cube.groupBy("anio", "anio_mes", "entidad", "region", "provincia").agg(
        sum_for_operation(ASSETS).alias("colocaciones"),
        sum_for_operation(LIABILITIES).alias("captaciones"),
    )
    loan_to_deposit_ratio = rounded_quotient(col("colocaciones"), col("captaciones"), 4)
    return balances.withColumn(
        "ratio_intermediacion", loan_to_deposit_ratio.cast("decimal(30,4)")
    )


def market_share(cube: DataFrame) -> DataFrame:
    """Compute the national market share and rank of each bank-province pair, by month and balance sheet side.

    A market's row count grows with the number of banks, so ranking is distributed across tasks via a scratch table.
    """
    market_keys = ["anio_mes", "naturaleza"]
    balances = cube.groupBy(*market_keys, "region", "provincia", "entidad").agg(
        F.sum("saldo_total").alias("saldo")
    )
    return with_rank(balances, "saldo", market_keys, "ranking", "mercado").select(
        *balances.columns,
        percent(col("saldo"), col("mercado"), 3).alias("pct_mercado_nacional"),
        "ranking",
    )


def monthly_change(cube: DataFrame) -> DataFrame:
    """Compute system-wide monthly loans and deposits and their percentage change from the previous reported month."""
    balance = col("saldo")
    previous_balance = col("saldo_mes_anterior")
    return (
        cube.groupBy("anio_mes", "naturaleza")
        .agg(F.sum("saldo_total").alias("saldo"))
        .withColumn(
            "saldo_mes_anterior",
            lag(balance).over(Window.partitionBy("naturaleza").orderBy("anio_mes")),
        )
        .withColumn(
            "var_pct_mensual", percent(balance - previous_balance, previous_balance)
        )
    )
