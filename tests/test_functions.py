import datetime as dt
import random
import re
import unicodedata
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, timestamp_micros

from ledgerstar.functions import dates, numbers, text
from tests.support import evaluate


def assert_evaluates_to(spark, expression, cases: dict, schema: str = "x string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_whitespace_functions_handle_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.normalize_whitespace("x"),
        {"  a\t\tb c\n": "a b c", " ": "", None: None},
    )
    assert_evaluates_to(
        spark, text.strip("x"), {"  a  b\n": "a  b", "\t": "", None: None}
    )


def test_extracts_trade_name_and_legal_status(spark):
    cases = {
        "BP BANCO  AURORA DEL VALLE  S.A., AUROVALLE": "AURORA DEL VALLE, AUROVALLE",
        "Banco Sol S. A., en liquidacion": "SOL",
        "BANCO SOL S.A S. A": "SOL",
        "BANCO BP BANCO SOL": "BANCO SOL",
        "BANCOFIN": "BANCOFIN",
        "ÑS.A. S.A.S": "ÑS.A. S.A.S",
        "EN LIQUIDACION SUR": "EN LIQUIDACION SUR",
        "BANCO S.A.": "",
        None: None,
    }
    assert_evaluates_to(spark, text.extract_trade_name("x"), cases)
    assert_evaluates_to(
        spark,
        text.extract_legal_status("x"),
        {"sol en liquidacion": "EN LIQUIDACION", "": "ACTIVA", None: None},
    )


def test_converts_names_to_business_codes(spark):
    cases = {
        "Cañar (Sur)": "CANAR_SUR",
        "Cañar": "CANAR",
        "M-1": "M_1",
        "A" * 29 + " B": "A" * 29,
        "--": "",
    }
    assert_evaluates_to(spark, text.to_business_code("x"), cases)


def test_business_codes_match_nfd_normalization(spark):
    def expected(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name.upper())
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub("[^A-Z0-9]+", "_", unaccented)

    # Exclude newer Unicode characters, which the JVM may not support.
    stable_chars = (
        c
        for c in map(chr, range(32, 0x3000))
        if unicodedata.ucd_3_2_0.category(c) == unicodedata.category(c)
    )
    assert_evaluates_to(
        spark,
        text.to_business_code("x"),
        {f"a{c}b": expected(f"a{c}b") for c in stable_chars},
    )


def test_search_tokenization_and_title_case(spark):
    assert_evaluates_to(
        spark,
        text.tokenize_for_search("x"),
        {"UNIÓN-Crédito 2000, Ά": ("union", "credito", "2000", "α"), "?": ()},
    )
    assert_evaluates_to(
        spark,
        text.title_case("x"),
        {name: name.title() for name in ("AGRO-PESCA d'ÑANDÚ 2x", "", " A")},
    )


def test_composed_and_decomposed_text_tokenize_identically_across_scripts(spark):
    def expected(name):
        return (
            "".join(
                c
                for c in unicodedata.normalize("NFD", name)
                if not unicodedata.combining(c)
            ),
        )

    names = ["ガスぎんこう", "한국은행가힣", "\uf900\U0002f800", "việt"]
    forms = [
        form for name in names for form in (name, unicodedata.normalize("NFD", name))
    ]
    assert_evaluates_to(
        spark, text.tokenize_for_search("x"), {form: expected(form) for form in forms}
    )


def test_number_parsing_accepts_whitespace_and_exponents_but_rejects_infinity(spark):
    amounts = {
        " 12 ": Decimal(12),
        "1e3": Decimal(1000),
        "1e0002": Decimal(100),
        "1e-999999999": Decimal(0),
    }
    assert_evaluates_to(spark, numbers.parse_money(col("x")), amounts)
    assert_evaluates_to(
        spark,
        numbers.parse_number(col("x"), "double"),
        {"1e999": None, "-1e9999": None, "25e-0001": 2.5},
    )


def test_number_parsing_is_strict(spark):
    valid_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.50"),
        "1e2": Decimal(100),
    }
    invalid_cases = dict.fromkeys(
        ["n/d", "1,5", "NaN", "٣", "", "1e999999999", "1" * 19, None]
    )
    assert_evaluates_to(
        spark, numbers.parse_money(col("x")), valid_cases | invalid_cases
    )
    assert_evaluates_to(
        spark,
        numbers.parse_count(col("x")),
        {"12": 12, "-3.00": -3, "2.5": None, "9" * 20: None, "x": None},
    )


def round_half_away_from_zero(value: Fraction, decimals: int) -> Fraction:
    units = int(abs(value) * 10**decimals + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**decimals)


@pytest.mark.parametrize("decimals", range(5))
def test_percent_avoids_double_rounding(spark, decimals):
    rng = random.Random(decimals)
    pairs = []
    for _ in range(200):
        # Numerators exactly on a rounding boundary, or one cent to either side.
        denominator = (
            rng.randrange(1, 10**12) * 10 ** (decimals + 3) * rng.choice([1, -1])
        )
        numerator = denominator * (10 * rng.randrange(-999, 999) + 5) // 10 ** (
            decimals + 3
        ) + rng.choice([-1, 0, 1])
        pairs.append((Decimal(numerator) / 100, Decimal(denominator) / 100))
    for _ in range(200):
        # Random numerators and denominators of varying magnitude.
        numerator, denominator = (
            rng.randrange(1, 10 ** rng.randrange(1, 14)) * rng.choice([1, -1])
            for _ in range(2)
        )
        pairs.append((Decimal(numerator) / 100, Decimal(denominator) / 100))
    percentage = numbers.percent(col("a"), col("b"), decimals)
    results = evaluate(spark, percentage, pairs, "a decimal(30,2), b decimal(30,2)")
    assert results == [
        round_half_away_from_zero(100 * Fraction(a) / Fraction(b), decimals)
        for a, b in pairs
    ]


def test_divide_by_count(spark):
    amounts = [
        Decimal(value)
        for value in ("0.01", "0.05", "-0.05", "100.00", "999999999999999999.99")
    ]
    pairs = [
        (amount, count) for amount in amounts for count in (1, 2, 3, -2, 2**63 - 1)
    ]
    expected = {
        pair: round_half_away_from_zero(Fraction(pair[0]) / pair[1], 2)
        for pair in pairs
    }
    expected |= {(amounts[0], 0): None, (amounts[0], None): None, (None, 1): None}
    assert_evaluates_to(
        spark,
        numbers.divide_by_count(col("a"), col("n")),
        expected,
        "a decimal(20,2), n bigint",
    )


def test_report_number_format(spark):
    cases = {
        Decimal("12345650000.00"): "12.345,7",
        Decimal("449999.99"): "0,4",
        Decimal("-1.00"): "0,0",
    }
    assert_evaluates_to(
        spark,
        numbers.format_spanish_number(numbers.in_millions(col("x"), 1), 1),
        cases,
        "x decimal(30,2)",
    )


def test_date_from_key_accepts_only_valid_dates(spark):
    def expected(key):
        try:
            return (
                dt.date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        *range(20231100, 20231400),
        *range(20240000, 20240400),
        0,
        9991231,
        99991231,
        2**31 - 1,
        -(2**31),
    ]
    keys += [19000229, 20000229, 20230229, 21000229, *range(20240431, 20241131, 100)]
    assert_evaluates_to(
        spark, dates.date_from_key("x"), {key: expected(key) for key in keys}, "x int"
    )


def test_iso_timestamp_parsing_ignores_session_timezone(spark, large_data_plans):
    valid_inputs = [
        "2026-06-01T08:30:00.250+00:00",
        "2026-06-01T03:30:00-05:00",
        "2026-06-01T08:30:00Z",
        "2026-03-08T02:30:00",
        "2026-06-01 08:30:15.5",
        "2026-06-01T08:30Z",
        "2026-06-01T08:30+0530",
        "2026-06-01T08:30:00,1234567-05",
        "20260601T083000Z",
    ]
    parsed = {value: dt.datetime.fromisoformat(value) for value in valid_inputs}
    cases = {
        value: ts.replace(tzinfo=None) - (ts.utcoffset() or dt.timedelta())
        for value, ts in parsed.items()
    }
    invalid_inputs = [
        "",
        "2026",
        "2026-06-01",
        "2026-02-30T00:00:00Z",
        "2026-06-01T25:00:00Z",
        "T08:30",
        "now",
        None,
    ]
    assert_evaluates_to(
        spark,
        dates.parse_iso_timestamp(col("x")),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_utc_conversions_ignore_session_timezone(spark, large_data_plans):
    dst_gap_time = dt.datetime(2026, 3, 8, 2, 30, 0, 1)
    assert_evaluates_to(
        spark,
        dates.local_to_utc(col("x")),
        {dst_gap_time: dst_gap_time.replace(hour=7)},
        "x timestamp_ntz",
    )
    assert_evaluates_to(
        spark,
        dates.local_midnight("x"),
        {dt.date(2026, 5, 31): dt.datetime(2026, 5, 31, 5)},
        "x date",
    )
    around_midnight = {-1: dt.date(1969, 12, 31), 0: dt.date(1970, 1, 1)}
    assert_evaluates_to(
        spark, dates.to_utc_date(timestamp_micros("x")), around_midnight, "x bigint"
    )
