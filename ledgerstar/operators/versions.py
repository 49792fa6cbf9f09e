"""Type 2 slowly changing dimensions (SCD2): validity ranges and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from ledgerstar.operators.lookup import lookup

VALID_FROM = "fecha_inicio_vig"
VALID_TO = "fecha_fin_vig"
OPEN_END = "9999-12-31"

# Epoch day that represents a null date and sorts before any real date.
_NULL_DATE_SENTINEL = -(2**31) + 1


def build_version_history(
    version_starts: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Number the versions of each key and close each one the day before the next starts.

    The latest version stays open-ended and is the only one flagged as current.
    """
    window = Window.partitionBy(key_col).orderBy(*order_by)
    next_start = lead(VALID_FROM).over(window)
    return version_starts.withColumns(
        {
            "version": row_number().over(window),
            VALID_TO: coalesce(date_sub(next_start, 1), lit(OPEN_END).cast("date")),
            "es_vigente": next_start.isNull(),
        }
    )


def version_as_of(
    probes: DataFrame,
    versions: DataFrame,
    key_col: str,
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return each distinct row of ``probes`` with the ``attributes`` of the version valid on its date.

    Range bounds are inclusive. If several versions match, the one with the greatest ``attributes`` is chosen,
    so list the version number first. ``coincidencias`` holds the match count.

    Each probe row is joined to every version of its key, so pass few probes per key, as ``version_ranges`` does.
    """
    ranges = versions.select(
        key_col, VALID_FROM, VALID_TO, struct(*attributes).alias("_version")
    )
    is_valid = col(date_col).between(col(VALID_FROM), col(VALID_TO))
    return (
        lookup(probes, ranges, key_col)
        .groupBy(*probes.columns)
        .agg(
            count_if(is_valid).alias("coincidencias"),
            F.max(when(is_valid, col("_version"))).alias("_version"),
        )
        .select(*probes.columns, "coincidencias", "_version.*")
    )


def _day_number(date_col: str) -> Column:
    return coalesce(unix_date(date_col), lit(_NULL_DATE_SENTINEL))


def collapse_to_ranges(
    dated: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Collapse consecutive rows with equal values into date ranges, given one row per key and date.

    A key's ranges do not overlap. Its distinct date count bounds both the number of ranges and the window size.
    """
    values = struct(
        *(column for column in dated.columns if column not in (*key_cols, date_col))
    )
    window = Window.partitionBy(*key_cols).orderBy("_from")
    return (
        dated.withColumn("_from", _day_number(date_col))
        .withColumn("_same", lag(values).over(window).eqNullSafe(values))
        .filter("NOT _same")
        .withColumn("_until", lead("_from", 1, -_NULL_DATE_SENTINEL).over(window))
        .drop(date_col, "_same")
    )


def version_ranges(
    versions: DataFrame, key_col: str, dates: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Precompute ``version_as_of`` for every key in ``versions``, as ranges that are correct for all ``dates``.

    ``dates`` must have one column. A key's result can change only on the first of these dates within a version
    and on the first after it. Probing only those keeps the cost linear in the number of versions, even if
    they are skewed to one key, since the calendar bounds the number of distinct dates.
    """
    lookup_dates = dates.distinct().agg(collect_list(dates.columns[0])).scalar()
    change_dates = array(
        lit(None),
        array_min(F.filter("_asked", lambda date: date >= col(VALID_FROM))),
        array_min(F.filter("_asked", lambda date: date > col(VALID_TO))),
    )
    probes = (
        versions.withColumn("_asked", lookup_dates)
        .select(key_col, explode(change_dates).alias("_date"))
        .distinct()
    )
    return collapse_to_ranges(
        version_as_of(probes, versions, key_col, "_date", attributes),
        [key_col],
        "_date",
    )


def prune_ranges(ranges: DataFrame, dates: DataFrame) -> DataFrame:
    """Drop ranges that end before the earliest of ``dates``, since they could only match a null date."""
    min_day = dates.agg(F.min(unix_date(dates.columns[0]))).scalar()
    return ranges.filter(isnull("_until") | (col("_until") > min_day))


def lookup_ranges(
    df: DataFrame,
    ranges: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Range join ``df`` to the output of ``collapse_to_ranges`` by key and date. Null bounds match any date."""
    in_range = (_day_number(date_col) >= col("_from")) & (
        _day_number(date_col) < col("_until")
    )
    return join_fn(df, ranges, key_cols, where=in_range | isnull("_from")).drop(
        "_from", "_until"
    )
