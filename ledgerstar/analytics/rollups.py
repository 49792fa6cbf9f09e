"""Rollups along the geography, time, entity and product hierarchies.

A rollup replicates each input row once per level, so the cube is pre-aggregated to the finest grain first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    grouping_id,
    lit,
    max_by,
    when,
    year,
)

from ledgerstar.analytics.cube import ASSETS, LIABILITIES, sum_for_operation
from ledgerstar.functions.dates import month_label, quarter_label, semester
from ledgerstar.functions.numbers import MONEY_SUM_TYPE, percent, rounded_quotient
from ledgerstar.operators.frames import literal_rows, union_by_name


def _sum_measures(*names: str) -> list[Column]:
    return [F.sum(name).cast(MONEY_SUM_TYPE).alias(name) for name in names]


def _aggregate_levels(
    df: DataFrame, levels: dict[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each grouping set in ``levels`` (finest first). ``nivel`` distinguishes subtotals from null keys."""
    all_keys = list(next(iter(levels.values())))
    num_rolled_up = bit_count(grouping_id())
    label = coalesce(
        *(
            when(num_rolled_up == len(all_keys) - len(keys), level)
            for level, keys in levels.items()
        )
    )
    return df.groupingSets([list(keys) for keys in levels.values()], *all_keys).agg(
        label.alias("nivel"), *measures
    )


def rollup_by_geography(month_cube: DataFrame) -> DataFrame:
    """Roll up one month's loans and deposits by province and region. Even empty input yields a grand total row."""
    measures = ("colocaciones", "captaciones")
    province_totals = month_cube.groupBy("region", "provincia").agg(
        sum_for_operation(ASSETS).alias("colocaciones"),
        sum_for_operation(LIABILITIES).alias("captaciones"),
    )
    # An all-null placeholder row guarantees a grand total for empty input without affecting any sum.
    placeholder = literal_rows(month_cube.sparkSession, "real boolean", [{}])
    padded_totals = union_by_name(
        province_totals.withColumn("real", lit(True)), placeholder
    )
    levels = {"provincia": ["region", "provincia"], "region": ["region"], "total": []}
    return (
        _aggregate_levels(
            padded_totals,
            levels,
            *_sum_measures(*measures),
            F.max("real").alias("real"),
        )
        .filter("real OR nivel = 'total'")
        .select("nivel", "region", "provincia", *measures)
    )


def rollup_by_time(cube: DataFrame) -> DataFrame:
    """Compute closing and average balances per month, quarter, semester and year, as snapshots are semi-additive."""
    date = col("fecha")
    period_labels = create_map(
        lit("mes"),
        month_label(date),
        lit("trimestre"),
        quarter_label(date),
        lit("semestre"),
        concat(year(date), lit("-S"), semester(date)),
        lit("anio"),
        year(date).cast("string"),
    )
    snapshots = cube.groupBy("naturaleza", date).agg(
        F.sum("saldo_total").alias("saldo")
    )
    avg_balance = rounded_quotient(
        F.sum("saldo").cast(MONEY_SUM_TYPE), count("*").cast("decimal(10,0)"), 2
    )
    return (
        snapshots.select("*", explode(period_labels).alias("nivel", "periodo"))
        .groupBy("naturaleza", "nivel", "periodo")
        .agg(
            count("*").alias("cortes"),
            F.max(date).alias("fecha_cierre"),
            max_by("saldo", date).alias("saldo_cierre"),
            avg_balance.cast(MONEY_SUM_TYPE).alias("saldo_medio"),
        )
    )


def rollup_by_entity(cube: DataFrame) -> DataFrame:
    """Roll up monthly loans, non-performing loans and deposits by bank, business profile, size group and overall."""
    hierarchy = ["anio_mes", "grupo_tamanio", "perfil_negocio", "entidad"]
    measures = ("colocaciones", "improductiva", "captaciones")
    banks = cube.groupBy(*hierarchy).agg(
        sum_for_operation(ASSETS).alias("colocaciones"),
        sum_for_operation(ASSETS, "saldo_improductivo").alias("improductiva"),
        sum_for_operation(LIABILITIES).alias("captaciones"),
    )
    levels = {
        "entidad": hierarchy,
        "perfil": hierarchy[:3],
        "grupo": hierarchy[:2],
        "total": hierarchy[:1],
    }
    rollup = _aggregate_levels(
        banks,
        levels,
        count_distinct("entidad").alias("bancos"),
        *_sum_measures(*measures),
    )
    return rollup.select("anio_mes", "nivel", *hierarchy[1:], "bancos", *measures)


def rollup_by_product(cube: DataFrame) -> DataFrame:
    """Roll up monthly balances by product, subfamily and family, with each row's share of its parent level."""
    hierarchy = ["anio_mes", "familia", "subfamilia", "nombre_producto"]
    products = cube.groupBy(*hierarchy).agg(
        F.sum("saldo_total").alias("saldo"), F.sum("numero_cuentas").alias("cuentas")
    )
    levels = {
        "producto": hierarchy,
        "subfamilia": hierarchy[:3],
        "familia": hierarchy[:2],
    }
    rollup = _aggregate_levels(
        products, levels, *_sum_measures("saldo"), F.sum("cuentas").alias("cuentas")
    )
    level = col("nivel")
    parent_window = Window.partitionBy(
        level, *hierarchy[:2], when(level == "producto", col("subfamilia"))
    )
    return rollup.withColumn(
        "padre", when(level != "familia", F.sum("saldo").over(parent_window))
    ).select(
        "anio_mes",
        level,
        *hierarchy[1:],
        "saldo",
        "cuentas",
        percent(col("saldo"), col("padre")).alias("pct_del_padre"),
    )
