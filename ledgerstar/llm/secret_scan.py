"""Detect and redact credentials using fixed regex rules, then formats learned by grammar inference.

One probabilistic automaton is fitted per kind of labelled credential. Each token whose length fits a format is scored
by the log-likelihood ratio of its best format against a background model of the corpus. Texts are never shuffled.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, pmod, posexplode, xxhash64

from ledgerstar.llm.algorithms.arrays import merge_spans
from ledgerstar.llm.algorithms.state_merging import (
    ALPHABET,
    FormatAutomaton,
    infer_format,
)
from ledgerstar.llm.batches import (
    Columns,
    annotate,
    map_batches,
    checkpoint_to_storage,
    unique_column_name,
    sanitize_text,
)
from ledgerstar.operators.lookup import lookup

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "format"
_KIND_ORDER = (*RULE_KINDS, LEARNED_KIND)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_MIN_STANDALONE_LENGTH = 16

_BASE62 = string.ascii_letters + string.digits
# Published token formats as (prefix, alphabet, length of the random part). Synthetic examples are added to the
# corpus's own credentials for training, so these formats are recognised even if no rule has labelled one.
_PUBLISHED_FORMATS = {
    "github": ("ghp_", _BASE62, 36),
    "gitlab": ("glpat-", _BASE62 + "_-", 20),
    "google": ("AIza", _BASE62 + "_-", 35),
    "npm": ("npm_", _BASE62, 36),
    "stripe": ("sk_live_", _BASE62, 24),
}
_NUM_SYNTHETIC_EXAMPLES = 100
_MAX_EXAMPLE_LENGTH = 256

# Symbol IDs start at 1; 0 represents any character that cannot be part of a token.
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint16
)
_NUM_SYMBOLS = len(ALPHABET) + 1
# Weight of the background model's uniform component, so an unseen bigram alone is not enough to flag a token.
_SMOOTHING_WEIGHT = 0.1

_FINDINGS_SCHEMA = """secrets array<struct<
    kind: string, start: bigint, end: bigint, format: string, score: double, match_start: bigint>>"""


def _compile_token_pattern(min_length: int) -> re.Pattern:
    """Compile a regex that matches every token of at least ``min_length`` characters, and possibly shorter ones.

    Matches include trailing padding and exclude surrounding full stops.
    """
    return re.compile(
        rf"(?<![\w+/-])(?=[\w+/.=-]{{{min_length}}})[\w+/-](?:[\w+/.-]*[\w+/-])?={{0,2}}",
        re.ASCII,
    )


@dataclass(frozen=True)
class SecretModel:
    """One automaton per credential kind, plus a background model of character bigram log-probabilities."""

    formats: dict[str, FormatAutomaton]
    background: np.ndarray

    @cached_property
    def candidates(self) -> re.Pattern:
        """Regex for tokens long enough to fit a format or contain a standalone pattern match."""
        return _compile_token_pattern(
            min(
                _MIN_STANDALONE_LENGTH,
                *(automaton.lengths.start for automaton in self.formats.values()),
            )
        )

    def score(self, token: str) -> tuple[str | None, float | None]:
        """Return the best format for ``token`` and its log-likelihood ratio, or ``(None, None)`` if none accepts it."""
        log_likelihood, name = max(
            (automaton.log_likelihood(token), name)
            for name, automaton in self.formats.items()
        )
        if log_likelihood == -math.inf:
            return None, None
        symbols = _encode_symbols(token)
        return name, log_likelihood - float(
            self.background[symbols[:-1], symbols[1:]].sum()
        )


def _encode_symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(f" {text} ".encode(), np.uint8)]


def _find_candidates(
    text: str, token_pattern: re.Pattern
) -> Iterator[tuple[str | None, int, int, str, int]]:
    """Yield ``(kind, start, end, value, match_start)`` for rule matches and, with kind ``None``, uncovered tokens."""
    assignments = []
    if "=" in text or ":" in text:
        assignments = [
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        ]
        yield from (
            ("assign", *match.span(2), match[2], match.start()) for match in assignments
        )
    pending_assignments = assignments[::-1]
    for token in token_pattern.finditer(text):
        start, end = token.span()
        while pending_assignments and pending_assignments[-1].end() < end:
            pending_assignments.pop()
        is_covered = (
            bool(pending_assignments) and pending_assignments[-1].start() <= start
        )
        for kind, pattern in _STANDALONE_PATTERNS.items():
            for match in pattern.finditer(text, start, end):
                is_covered |= match.span() == (start, end)
                yield kind, *match.span(), match[0], match.start()
        if not is_covered:
            yield None, start, end, token[0], start


def _text_outside_spans(text: str, spans: Iterable[tuple]) -> list[str]:
    """Return the parts of ``text`` before, between and after ``spans``, given as ``(kind, start, end, ...)`` tuples."""
    boundaries = [0, *chain(*merge_spans(span[1:3] for span in spans)), len(text)]
    return [text[start:end] for start, end in batched(boundaries, 2)]


def _extract_training_data(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one row per rule-labelled credential, then one row of character bigram counts for the remaining text."""
    bigram_counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
    token_pattern = _compile_token_pattern(_MIN_STANDALONE_LENGTH)
    for chunk in chunks:
        credentials, background_texts = set(), []
        for text in chunk["text"].to_pylist():
            matches = [
                candidate
                for candidate in _find_candidates(text, token_pattern)
                if candidate[0]
            ]
            credentials.update((kind, value) for kind, _, _, value, _ in matches)
            background_texts += _text_outside_spans(text, matches)
        symbols = _encode_symbols(" ".join(background_texts))
        bigram_counts += np.bincount(
            symbols[:-1] * _NUM_SYMBOLS + symbols[1:], minlength=len(bigram_counts)
        )
        if credentials:
            kinds, values = zip(*credentials)
            yield {"kind": kinds, "value": values, "pairs": [None] * len(kinds)}
    yield {"kind": [None], "value": [None], "pairs": [bigram_counts]}


def _fit_background_model(training_df: DataFrame) -> np.ndarray:
    counts_df = (
        training_df.select(posexplode("pairs").alias("pair", "n"))
        .filter("n > 0")
        .groupBy("pair")
        .sum("n")
    )
    counts = np.ones(_NUM_SYMBOLS**2)
    for bigram, count in counts_df.collect():
        counts[bigram] += count
    counts = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(axis=1, keepdims=True)
        + _SMOOTHING_WEIGHT / _NUM_SYMBOLS
    )


def _generate_synthetic_examples(prefix: str, alphabet: str, length: int) -> list[str]:
    rng = random.Random(prefix)
    return [
        prefix + "".join(rng.choices(alphabet, k=length))
        for _ in range(_NUM_SYNTHETIC_EXAMPLES)
    ]


def _extend_max_length(automaton: FormatAutomaton, length: int) -> FormatAutomaton:
    return replace(
        automaton,
        lengths=range(automaton.lengths.start, max(automaton.lengths.stop, length + 1)),
    )


def learn_formats(
    docs: DataFrame, credentials: DataFrame | None = None, max_examples: int = 500
) -> SecretModel:
    """Learn credential formats from rule matches in ``docs``, published formats and ``credentials`` (kind, value).

    Each kind is fitted on at most ``max_examples`` distinct values, plus one for each length missing from that sample.
    Values longer than 256 characters only extend its length range. Null values and values with characters outside
    the token alphabet are ignored. The background model is fitted on all of ``docs``.
    """
    texts = docs.select(sanitize_text().alias("text"))
    training_df = checkpoint_to_storage(
        map_batches(
            texts,
            _extract_training_data,
            "kind string, value string, pairs array<bigint>",
        ),
        "credentials",
    )
    labelled_df = training_df.select("kind", "value")
    if credentials is not None:
        labelled_df = labelled_df.union(credentials.select("kind", "value"))
    is_token = col("value").rlike(rf"\A[{re.escape(ALPHABET)}]+\z")
    length = F.length("value")
    labelled_df = checkpoint_to_storage(
        labelled_df.filter(col("kind").isNotNull() & is_token).distinct(), "credentials"
    )
    max_lengths = dict(labelled_df.groupBy("kind").agg(F.max(length)).collect())
    labelled_df = labelled_df.filter(length <= _MAX_EXAMPLE_LENGTH)
    examples_by_length = labelled_df.groupBy("kind", length).agg(
        min_by("value", xxhash64("value"))
    )
    with_counts_df = lookup(
        labelled_df,
        checkpoint_to_storage(labelled_df.groupBy("kind").count(), "kinds"),
        "kind",
    )
    # Sample about twice the required number of rows, so a large kind is never collected in full on one node.
    sampled_df = with_counts_df.withColumn(
        "draw", pmod(xxhash64("value"), "count")
    ).filter(col("draw") < 2 * max_examples)

    examples = defaultdict(
        list,
        {
            name: _generate_synthetic_examples(*spec)
            for name, spec in _PUBLISHED_FORMATS.items()
        },
    )
    for _, kind, value in sorted(sampled_df.select("draw", "kind", "value").collect()):
        examples[kind].append(value)
    for values in examples.values():
        del values[max_examples:]
    for kind, value_length, value in sorted(examples_by_length.collect()):
        if value_length not in map(len, examples[kind]):
            examples[kind].append(value)
    formats = {
        kind: _extend_max_length(infer_format(values), max_lengths.get(kind, 0))
        for kind, values in examples.items()
    }
    return SecretModel(formats, _fit_background_model(training_df))


def _scan_text(text: str, model: SecretModel, min_score: float) -> list[tuple]:
    findings = []
    for kind, start, end, value, match_start in _find_candidates(
        text, model.candidates
    ):
        format_name, score = model.score(value)
        if kind or (format_name and score >= min_score):
            findings.append(
                (kind or LEARNED_KIND, start, end, format_name, score, match_start)
            )
    return sorted(findings, key=lambda span: (span[1], _KIND_ORDER.index(span[0])))


def find_secrets(
    docs: DataFrame, model: SecretModel, min_score: float = 15.0
) -> DataFrame:
    """Add ``secrets``: end-exclusive code point spans detected in the full ``text``, sorted by start and kind.

    - ``assign``: a value of 12 or more characters assigned to a name such as "password".
    - ``access`` and ``hex``: an access key ID and 16 or more lowercase hexadecimal digits, respectively.
    - ``format``: any other token whose log-likelihood ratio, ``score``, is at least ``min_score``.

    ``match_start`` is the start of the full match: the variable name for an assignment, otherwise ``start``.
    Spans of different kinds may overlap. Null and empty texts have none. An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return {
            "secrets": [
                _scan_text(text, model, min_score) for text in texts.to_pylist()
            ]
        }

    return annotate(docs, scan_batch, _FINDINGS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_score: float = 15.0,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged ``find_secrets`` span in ``text`` with ``marker`` and add their count as ``n_secrets``.

    Texts without secrets, including nulls, are unchanged. An existing ``n_secrets`` column is replaced.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        non_secret_parts = [
            _text_outside_spans(text, _scan_text(text, model, min_score))
            for text in texts.to_pylist()
        ]
        return {
            redacted_col: [
                marker.join(parts) if len(parts) > 1 else None
                for parts in non_secret_parts
            ],
            "n_secrets": [len(parts) - 1 for parts in non_secret_parts],
        }

    docs = annotate(docs, redact_batch, f"{redacted_col} string, n_secrets bigint")
    return docs.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)
