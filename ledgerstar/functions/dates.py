"""Date keys, calendar labels and timestamp arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    regexp_replace,
    replace,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# The banks' local time is UTC-5, with no daylight saving time.
LOCAL_OFFSET = dt.timedelta(hours=-5)

_OFFSET_SECONDS = int(LOCAL_OFFSET.total_seconds())
_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_STANDARD_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"(?i)\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_date_ignoring_time(text: Column) -> Column:
    """Parse a date like ``parse_date``, ignoring an optional time component."""
    return when(
        text.rlike(_DATE_PATTERN + r"(?:\z|[ T]\d\d?:\d\d)"),
        substring(text, 1, 10).try_cast("date"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    # Normalize less common formats first: Spark's cast requires separators and seconds, and would
    # interpret a timestamp without an offset in the session time zone.
    normalized = regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70UTC$8"
    )
    with_seconds = when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        replace(normalized, lit(":."), lit(":00.")),
    )
    return (
        when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text)
        .otherwise(with_seconds)
        .try_cast("timestamp")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` date key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)


def _date_key_parts_sql(key_col: str) -> tuple[str, str, str]:
    """Return SQL for a date key's year, month and day. Integer arithmetic is cheap to run on every fact row."""
    return (
        f"int({key_col} DIV 10000)",
        f"int({key_col} DIV 100 % 100)",
        f"({key_col} % 100)",
    )


def is_date_key(key_col: str) -> Column:
    """Return whether ``key_col`` holds a valid date in eight-digit ``yyyyMMdd`` format."""
    year, month, day = _date_key_parts_sql(key_col)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = f"if({month} = 2, if({is_leap_year}, 29, 28), if({month} IN (4, 6, 9, 11), 30, 31))"
    bounds = {year: (1000, 9999), month: (1, 12), day: (1, last_day)}
    return expr(
        " AND ".join(
            f"{part} >= {low} AND {part} <= {high}"
            for part, (low, high) in bounds.items()
        )
    )


def date_from_key(key_col: str) -> Column:
    """Convert the date key in ``key_col`` to a date, returning null for an invalid key."""
    return when(
        is_date_key(key_col),
        expr(f"make_date({', '.join(_date_key_parts_sql(key_col))})"),
    )


def month_key_range(month: str) -> tuple[int, int]:
    """Return inclusive date key bounds covering a ``yyyy-MM`` month."""
    first_day = dt.date.fromisoformat(f"{month}-01")
    base_key = first_day.year * 10_000 + first_day.month * 100
    return base_key + 1, base_key + 31


def in_month(date_col: str, month: str) -> Column:
    """Return whether ``date_col`` falls in a ``yyyy-MM`` month, as a range that supports predicate pushdown."""
    first_day = lit(dt.date.fromisoformat(f"{month}-01").isoformat()).cast("date")
    return col(date_col).between(first_day, F.last_day(first_day))


def to_month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``to_month_index``."""
    return make_date(
        (month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(1)
    )


def month_label(date: Column) -> Column:
    """Format a date as a month label, e.g. ``2024-03``."""
    return substring(date.cast("string"), 1, 7)


def semester(date: Column) -> Column:
    """Return the half of the year (1 or 2) that a date falls in."""
    return ceil(F.month(date) / 6)


def quarter_label(date: Column) -> Column:
    """Format a date as a quarter label, e.g. ``2024-T1``."""
    return concat(F.year(date), lit("-T"), F.quarter(date))


def period_fields(key_col: str) -> dict[str, Column]:
    """Derive the year > semester > quarter > month hierarchy columns from a valid date key."""
    year, month, _ = _date_key_parts_sql(key_col)
    quarter = f"({month} + 2) DIV 3"
    sql_exprs = {
        "anio": f"smallint({year})",
        "semestre": f"smallint(({month} + 5) DIV 6)",
        "trimestre": f"smallint({quarter})",
        "mes": f"smallint({month})",
        "nombre_mes": f"get(array{MONTH_NAMES}, {month} - 1)",
        "anio_mes": f"concat(lpad({year}, 4, '0'), '-', lpad({month}, 2, '0'))",
        "etiqueta_trim": f"concat({year}, '-T', {quarter})",
    }
    return {name: expr(sql_expr) for name, sql_expr in sql_exprs.items()}


def epoch_ntz() -> Column:
    """Return the Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, both ``TIMESTAMP_NTZ`` columns."""
    return (end - start).cast("decimal(18,6)")


def local_to_utc(local_timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in the banks' local time to a UTC timestamp."""
    return timestamp_seconds(
        seconds_between(epoch_ntz(), local_timestamp) - _OFFSET_SECONDS
    )


def local_midnight(date: Column | str) -> Column:
    """Return the timestamp at which ``date`` starts in the banks' time zone."""
    return timestamp_seconds(
        unix_date(date).cast("bigint") * _SECONDS_PER_DAY - _OFFSET_SECONDS
    )


def local_now() -> dt.datetime:
    """Return the banks' current local time as a naive datetime."""
    return dt.datetime.now(dt.timezone(LOCAL_OFFSET)).replace(tzinfo=None)


def load_timestamp() -> Column:
    """Return ``local_now`` as a literal, so it is constant across a load, including task retries."""
    return lit(local_now().isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))
