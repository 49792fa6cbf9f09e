"""Parse, divide and format amounts without floating-point precision loss."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    regexp_extract,
    rint,
    translate,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(20,2)"
MONEY_SUM_TYPE = "decimal(30,2)"

# Stricter than Spark's casts, which also accept NaN, Infinity, 1d and non-ASCII digits.
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?{exponent})? *\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number that uses ``.`` as the decimal separator. Return null if invalid or too large for ``data_type``."""
    as_double = when(
        text.rlike(_NUMBER_PATTERN.format(exponent=r"\d+")), text.try_cast("double")
    )
    if data_type == "double":
        return when(F.abs(as_double) < math.inf, as_double)
    # Casting 1e-999999999 to a decimal would expand every digit, so use the double to detect underflow and overflow.
    fallback = when(as_double == 0, "0").when(F.abs(as_double) < math.inf, text)
    return (
        when(text.rlike(_NUMBER_PATTERN.format(exponent=r"\d{1,3}")), text)
        .otherwise(fallback)
        .try_cast(data_type)
    )


def parse_money(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents. Return null for non-numeric input."""
    return parse_number(text, MONEY_TYPE)


def parse_count(text: Column) -> Column:
    """Parse an integer such as ``12`` or ``12.0``, returning null for invalid input."""
    return regexp_extract(text, r"\A *([+-]?\d+)(?:\.0*)? *\z", 1).try_cast("bigint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_flag_set(flag_col: str) -> Column:
    """Return whether a 0/1 or boolean flag is set, preserving nulls."""
    return col(flag_col).cast("int") == 1


def rounded_quotient(
    dividend: Column, divisor: Column, decimals: int, times: int = 1
) -> Column:
    """Compute ``times * dividend / divisor`` for decimal columns, with exact rounding half away from zero.

    Return null for a zero divisor. Most quotients are far enough from a rounding tie to be rounded safely
    in floating point; only the rest fall back to slower high-precision decimal arithmetic.
    """
    if not 0 <= decimals <= 4:
        raise ValueError("a quotient can be rounded exactly to at most four decimals")
    rounding_unit = Decimal(1).scaleb(-decimals)
    estimate = try_divide(dividend.cast("double"), divisor.cast("double")) * (
        times * 10**decimals
    )
    rounded = rint(estimate)
    is_safe = (F.abs(estimate) < 1e12) & (F.abs(estimate - rounded) < 0.499)

    # Spark rounds a high-precision quotient to as few as six decimals, and rounding twice can be off by one.
    # Subtracting the remainder first truncates the quotient to one digit beyond the target scale.
    scaled = dividend * times
    exact = F.round(
        try_divide(scaled - try_mod(scaled, divisor * (rounding_unit / 10)), divisor),
        decimals,
    )
    return when(is_safe, rounded.cast("bigint") * rounding_unit).otherwise(exact)


def divide_by_count(amount: Column, count: Column) -> Column:
    """Divide an amount by a count, with exact rounding to cents. Return null for a zero count."""
    # Small counts often produce rounding ties and this runs on every fact row, so use an integer fast path.
    cents = (amount * 100).try_cast("bigint")
    use_fast_path = cents.between(0, 10**17) & count.between(1, 10**17)
    fast_result = call_function("div", 2 * cents + count, 2 * count) * lit(
        Decimal("0.01")
    )
    fallback = rounded_quotient(amount, count.cast("decimal(20,0)"), 2)
    return when(use_fast_path, fast_result.cast(MONEY_TYPE)).when(
        count != 0, fallback.cast(MONEY_TYPE)
    )


def percent(part: Column, total: Column, decimals: int = 2) -> Column:
    """Compute ``100 * part / total`` for two monetary sums, with exact rounding."""
    quotient = rounded_quotient(
        part.cast(MONEY_SUM_TYPE), total.cast(MONEY_SUM_TYPE), decimals, times=100
    )
    return quotient.cast(f"decimal(20,{decimals})")


def ratio(part: Column, total: Column) -> Column:
    """Compute ``part / total`` for two monetary sums as a double. Dividing whole cents keeps equal ratios equal."""
    return try_divide((part * 100).cast("double"), (total * 100).cast("double"))


def in_millions(amount: Column, decimals: int) -> Column:
    """Convert an amount to millions, rounding half away from zero."""
    return F.round(amount.cast(MONEY_SUM_TYPE) * lit(Decimal("0.000001")), decimals)


def format_spanish_number(value: Column, decimals: int) -> Column:
    """Format a number with the Spanish separators used in reports, e.g. ``12.345,6``."""
    return translate(format_number(F.round(value, decimals), decimals), ",.", ".,")


def bucketize(
    value: Column, upper_bounds: Mapping[str, int], default_label: str
) -> Column:
    """Return the first label whose upper bound is at least ``value``, or ``default_label`` if none matches."""
    buckets = (when(value <= bound, label) for label, bound in upper_bounds.items())
    return coalesce(*buckets, lit(default_label))
