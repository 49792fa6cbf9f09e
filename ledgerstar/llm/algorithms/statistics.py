"""Language-agnostic counts and ratios that distinguish prose from menus, spam and repetitive text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerstar.llm.algorithms.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    sizes_to_row_indices,
)
from ledgerstar.llm.algorithms.words import TokenizedTexts

SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "?", "!", "。", '"')
_SHORT_WORD_LENGTH = 3

# Ratio features as (numerator, denominator) counts. The only other feature is the logarithm of n_words.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "short_word_share": ("n_short_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "cluttered_word_share": ("n_cluttered_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
    "lines_per_word": ("n_lines", "n_words"),
}
FEATURES = (*_RATIOS, "log_words")


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``keys`` as dense integer codes."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    offsets = sizes_to_offsets(lengths)
    code_points = np.frombuffer("".join(words.spellings()).encode("utf-32-le"), "<u4")
    predicates = (np.strings.isalpha, np.strings.isdigit, np.strings.isupper)
    letters, digits, capitals = (
        row_sums(predicate(code_points.view("<U1")), offsets)
        for predicate in predicates
    )
    per_word = {
        "word_chars": lengths,
        "n_symbols": row_sums(
            np.isin(code_points, [ord(symbol) for symbol in SYMBOLS]), offsets
        ),
        "n_letters": letters,
        "n_digits": digits,
        "n_capitals": capitals,
        "n_short_words": (letters > 0) & (lengths <= _SHORT_WORD_LENGTH),
        "n_letterless_words": letters == 0,
        "n_cluttered_words": lengths - letters - digits > 1,
    }
    return {
        name: row_sums(counts[words.codes], words.offsets)
        for name, counts in per_word.items()
    }


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    radix = len(words.vocabulary)
    row_indices = sizes_to_row_indices(words.sizes)
    row_word_ids = _factorize(row_indices * radix + words.codes)
    row_by_id = np.zeros(row_word_ids.max(initial=-1) + 1, np.int64)
    row_by_id[row_word_ids] = row_indices

    starts = concat_ranges(words.offsets[:-1], np.maximum(words.sizes - 2, 0))
    trigrams = _factorize(
        _factorize(row_word_ids[starts] * radix + words.codes[starts + 1]) * radix
        + words.codes[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return {
        "n_distinct_words": np.bincount(row_by_id, minlength=len(words.sizes)),
        "n_stutters": row_sums(np.diff(row_word_ids, prepend=-1) == 0, words.offsets),
        "n_repeat_words": row_sums(is_repeated, words.offsets),
    }


def _line_counts(text: str) -> tuple[int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return exact counts over each full text, keyed by name. Words are split on ASCII whitespace."""
    words = TokenizedTexts.of(texts)
    line_stats = np.array(
        [_line_counts(text) for text in texts.to_pylist()], np.int64
    ).reshape(-1, 3)
    line_counts = dict(
        zip(("n_lines", "n_dup_lines", "n_sentence_lines"), line_stats.T)
    )
    return {
        "n_words": words.sizes,
        **_character_counts(words),
        **_repetition_counts(words),
        **line_counts,
    }


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in ``FEATURES``. Empty texts get all zeros."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return np.column_stack([*ratios, np.log1p(counts["n_words"])])
