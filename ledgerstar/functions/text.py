"""Clean manually entered names and derive business codes from them."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    create_map,
    get,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    url_decode,
    when,
)

# Neither Spark's trim nor Java's \s matches non-breaking spaces, which are common in spreadsheets.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

CODE_LENGTH = 30

# Patterns removed from a bank's legal name to get its trade name.
LIQUIDATION_SUFFIX = r",? ?EN LIQUIDACION\z"
BANK_PREFIXES = r"\A(?:(?:BP|BANCO) ){1,2}"
LEGAL_FORM_PATTERN = r"(?<![\p{L}\p{N}_])S\. ?A\.?(?=[ ,]|\z)"

# Hangul syllables decompose algorithmically. These are the code points of the first syllable and of the
# leading consonant, vowel and optional trailing consonant jamo, in that order.
_HANGUL_SYLLABLE_BASE = 0xAC00
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def clean_text_or_null(text: Column | str) -> Column:
    """Normalize whitespace, returning null if the result is empty."""
    return empty_to_null(normalize_whitespace(text))


def has_consecutive_whitespace(text: Column) -> Column:
    """Return whether the text contains consecutive whitespace characters."""
    return text.rlike(f"{WHITESPACE_PATTERN}{{2}}")


@cache
def _build_accent_mapping(capitals_only: bool) -> tuple[str, str]:
    """Return precomposed letters and their NFD base letters as parallel strings for ``translate``."""
    base_letters = {}
    for letter in filter(
        str.isalpha,
        filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))),
    ):
        base, *rest = unicodedata.normalize("NFD", letter)
        if (
            base != letter
            and not any(map(str.isalpha, rest))
            and (not capitals_only or "A" <= base <= "Z")
        ):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def fold_accents(text: Column | str, capitals_only: bool = False) -> Column:
    """Remove accents, whether precomposed or written as combining marks.

    ``capitals_only`` restricts precomposed letter folding to base letters A to Z.
    """
    return translate(
        regexp_replace(text, r"\p{M}+", ""), *_build_accent_mapping(capitals_only)
    )


def to_business_code(text: Column | str, length: int = CODE_LENGTH) -> Column:
    """Convert a name to a business code, e.g. ``Cañar (Sur)`` to ``CANAR_SUR``. The result may be empty."""
    folded = fold_accents(upper(text), capitals_only=True)
    underscore = lit("_")
    slug = btrim(regexp_replace(folded, "[^A-Z0-9]+", underscore), underscore)
    return btrim(substring(slug, 1, length), underscore)


def extract_trade_name(legal_name: Column | str) -> Column:
    """The name a bank trades under: ``BP  Banco Sol S. A., en liquidacion`` gives ``SOL``."""
    name = upper(normalize_whitespace(legal_name))
    for pattern in (LIQUIDATION_SUFFIX, BANK_PREFIXES, LEGAL_FORM_PATTERN, " (?=[ ,])"):
        name = regexp_replace(name, pattern, "")
    return btrim(name, lit(" ,"))


def extract_legal_status(legal_name: Column | str) -> Column:
    """``EN LIQUIDACION`` if the legal name says so, otherwise ``ACTIVA``; null without a name."""
    in_liquidation = upper(legal_name).contains("LIQUIDACION")
    return when(in_liquidation, "EN LIQUIDACION").when(~in_liquidation, "ACTIVA")


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into jamo, following Unicode canonical decomposition."""

    def to_jamo(char: Column) -> Column:
        index = F.ascii(char) - _HANGUL_SYLLABLE_BASE
        parts = []
        for jamo_table in (
            ["", *map(chr, _TAILS)],
            list(map(chr, _VOWELS)),
            list(map(chr, _LEADS)),
        ):
            parts.insert(
                0, get(split(lit(",".join(jamo_table)), ","), index % len(jamo_table))
            )
            index = (index / len(jamo_table)).cast("int")
        return when(char.between("가", "힣"), concat(*parts)).otherwise(char)

    return array_join(transform(split(text, ""), to_jamo), "")


def tokenize_for_search(text: Column | str) -> Column:
    """Split text into search tokens that are lowercased, decomposed and stripped of combining marks."""
    return regexp_extract_all(
        _decompose_hangul(fold_accents(lower(text))), lit(r"[\p{L}\p{N}]+"), 0
    )


def title_case(text: Column | str) -> Column:
    """Capitalize each word. Unlike ``initcap``, treat any non-letter, such as a hyphen or digit, as a boundary."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def file_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def decode_uri(path: Column | str) -> Column:
    """Percent-decode a path that Spark reports as a URI, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
