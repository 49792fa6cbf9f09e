"""Match lexicon terms in possibly obfuscated text using Aho-Corasick on normalized words."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

import ahocorasick
import pyarrow as pa
import regex

from ledgerstar.llm.algorithms.words import TokenizedTexts

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, keyed by the letter they replace.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
_DEOBFUSCATION_TABLE = {
    ord(char): letter
    for table in (_HOMOGLYPHS, _LEET_SUBSTITUTIONS)
    for letter, chars in table.items()
    for char in chars
}

_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(_HOMOGLYPHS.values())}]+")
_INVISIBLE_CHARS = regex.compile(r"\p{Cf}+")
# Decode leetspeak only next to a letter, to preserve numbers. "!" and "$$$" after a word are punctuation.
_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_PUNCTUATION = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
_TRAILING_PUNCTUATION = re.compile(r"(!|\${3}).*")


def _decode_leet(run: re.Match) -> str:
    text, (start, end), chars = run.string, run.span(), run[0]
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not precedes_letter:
        chars = _TRAILING_PUNCTUATION.sub("", chars)
    if not follows_letter:
        chars = chars.lstrip("!")
    return (
        chars.translate(_DEOBFUSCATION_TABLE)
        if follows_letter or precedes_letter
        else chars
    )


def fold(text: str) -> str:
    """Normalize case, full-width and invisible characters, homoglyphs and leetspeak.

    Punctuation is replaced with spaces. Accents are preserved because they distinguish words.
    """
    text = _INVISIBLE_CHARS.sub("", unicodedata.normalize("NFKC", text))
    text = _HOMOGLYPH_PATTERN.sub(
        lambda run: run[0].translate(_DEOBFUSCATION_TABLE), text
    ).casefold()
    return _PUNCTUATION.sub(" ", _LEET_PATTERN.sub(_decode_leet, text))


def tokenize_folded(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words and normalize them with ``fold``."""
    return TokenizedTexts.of(texts).rewritten(fold)


class LexiconMatcher:
    """Match ``terms`` as whole words or phrases, except inside ``exceptions``. Both must already be folded."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        # "1" folds to "i" but can also stand for "l", so index that spelling too.
        term_ids = {
            term.replace("l", "i"): term_id for term_id, term in enumerate(terms)
        }
        term_ids |= {
            term: term_id for term_id, term in enumerate(terms)
        } | dict.fromkeys(exceptions)
        self._automaton = ahocorasick.Automaton()
        for phrase in filter(None, term_ids):
            self._automaton.add_word(f" {phrase} ", (term_ids[phrase], len(phrase)))
        self._automaton.make_automaton()

    def count(self, folded_text: str) -> Counter:
        """Count matches by term index. Words in ``folded_text`` must be separated by single spaces."""
        counts = Counter()
        exception_start = len(folded_text) + 2
        matches = (
            self._automaton.iter(f" {folded_text} ") if len(self._automaton) else ()
        )
        # Scan right to left, longest first, so an exception is seen before any match it contains.
        for end, length, term_id in sorted(
            ((end, length, term_id) for end, (term_id, length) in matches), reverse=True
        ):
            if term_id is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[term_id] += 1
        return counts
