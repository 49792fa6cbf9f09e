"""Score document toxicity with a weighted lexicon that handles common obfuscations.

Term weights are summed with sublinear term frequency scaling and normalised by text length.
Regardless of text length, a term contributes at least as much as it would in an average segment of that text.
A lexicon can be written by hand or learned from labels, in any language. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerstar.llm.algorithms.arrays import sizes_to_row_indices, run_start_mask
from ledgerstar.llm.algorithms.boosting import sigmoid
from ledgerstar.llm.algorithms.lexicon import LexiconMatcher, fold, tokenize_folded
from ledgerstar.llm.batches import Columns, annotate, map_chunks, checkpoint_to_storage
from ledgerstar.llm.labels import sample_training_examples

TOXICITY_THRESHOLD = 0.5

# Length normalisation has little effect up to about this many words; beyond that it grows with the square root.
_TYPICAL_WORDS = 200
# The length penalty grows faster than log-scaled counts, so longer texts are also scored on hits per this many words.
_SEGMENT_WORDS = 2_000
_FITTING_STEPS = 400
_REGULARIZATION = 0.1
# A candidate term is confirmed once its fitted weight reaches this fraction of the typical weight.
_PROVEN_SHARE = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, an allowlist of benign phrases containing them, and the log-odds when none match."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def folded(self) -> Lexicon:
        """Return a copy with terms and exceptions normalised by ``fold``, like the input text."""
        weights = {
            " ".join(fold(term).split()): weight
            for term, weight in self.weights.items()
        }
        return Lexicon(
            weights,
            [" ".join(fold(phrase).split()) for phrase in self.exceptions],
            self.bias,
        )


# Seed terms: common English insults. Those that also have a benign meaning get a lower weight.
_INSULTS = "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag"
_DISPARAGING = "clown disgusting dumb filth garbage jerk pathetic stupid trash ugly vermin worthless"
_BENIGN_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "ugly duckling",
)
STARTER_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS.split(), 3.5) | dict.fromkeys(_DISPARAGING.split(), 2.5),
    _BENIGN_PHRASES,
)


def _normalized_term_frequency(count: float, n_words: int) -> float:
    return (1 + math.log(count) if count >= 1 else count) / math.sqrt(
        1 + n_words / _TYPICAL_WORDS
    )


def _extract_term_features(
    texts: pa.Array, matcher: LexiconMatcher
) -> Iterator[dict[int, float]]:
    """Yield a mapping from term index to normalised term frequency for each text."""
    words = tokenize_folded(texts)
    for text, n_words in zip(words.joined(), words.sizes.tolist()):
        segment_size, counts = min(n_words, _SEGMENT_WORDS), sorted(
            matcher.count(text).items()
        )
        yield {
            term: max(
                _normalized_term_frequency(count, n_words),
                _normalized_term_frequency(
                    count * segment_size / n_words, segment_size
                ),
            )
            for term, count in counts
        }


def _document_frequencies(chunk: pa.RecordBatch) -> Columns:
    words = tokenize_folded(chunk["text"])
    radix = max(len(words.vocabulary), 1)
    doc_term_keys = np.sort(sizes_to_row_indices(words.sizes) * radix + words.codes)
    rows, codes = np.divmod(doc_term_keys[run_start_mask(doc_term_keys)], radix)
    toxic_counts = np.bincount(
        codes[chunk["label"].to_numpy()[rows] == 1], minlength=len(words.vocabulary)
    )
    return {
        "term": words.vocabulary,
        "toxic": toxic_counts,
        "texts": np.bincount(codes, minlength=len(words.vocabulary)),
    }


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words most strongly associated with toxic rather than clean examples."""
    counts = map_chunks(
        examples, _document_frequencies, "term string, toxic bigint, texts bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    ranked_terms = counts.filter("toxic >= 2 AND 2 * toxic > texts").orderBy(
        expr("toxic / (texts + 5)").desc(), "term"
    )
    return [row.term for row in ranked_terms.limit(max_terms).collect()]


def _fit_logistic_regression(
    sample: pa.Table, initial_weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with Adagrad, using non-negative weights regularised towards ``initial_weights``."""
    features = sample["found"].combine_chunks()
    rows = sizes_to_row_indices(features.value_lengths().to_numpy())
    labels = sample["label"].to_numpy()
    terms, frequencies = (column.to_numpy() for column in features.flatten().flatten())
    prior = np.append(initial_weights, bias)
    params = prior.copy()
    squared_gradient_sum = np.ones(len(prior))
    for _ in range(_FITTING_STEPS):
        errors = (
            sigmoid(
                params[-1] + np.bincount(rows, params[terms] * frequencies, len(labels))
            )
            - labels
        )
        gradient = np.append(
            np.bincount(terms, errors[rows] * frequencies, len(initial_weights)),
            errors.sum(),
        )
        gradient += _REGULARIZATION * (params - prior)
        squared_gradient_sum += gradient**2
        params -= 2 * gradient / np.sqrt(squared_gradient_sum)
        np.maximum(params[:-1], 0, out=params[:-1])
    # Round away floating-point differences caused by the order in which examples were summed.
    return params[:-1].round(4), round(float(params[-1]), 4)


def _fit_term_weights(
    sample: pa.Table, initial_weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit term weights in two passes. The first gives terms that always co-occur with others too little weight to
    flag a text alone, so the second initialises each confirmed candidate term at the typical weight.
    """
    first_pass_weights, bias = _fit_logistic_regression(sample, initial_weights, bias)
    matched_weights = first_pass_weights[
        sample["found"].combine_chunks().flatten().field("term").to_numpy()
    ]
    if not matched_weights.any():
        return first_pass_weights, bias
    typical_weight = np.average(matched_weights, weights=matched_weights)
    return _fit_logistic_regression(
        sample,
        np.where(
            (initial_weights == 0)
            & (first_pass_weights >= _PROVEN_SHARE * typical_weight),
            typical_weight,
            initial_weights,
        ),
        bias,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with up to ``max_terms`` words and fit all term weights to predict ``labels.toxic``.

    Training uses at most ``max_examples`` documents, deduplicated by text. If there are no training examples, the
    weights of ``seed_lexicon`` are unchanged.
    """
    examples = sample_training_examples(docs, labels, "toxic", max_examples)
    examples = checkpoint_to_storage(
        examples.groupBy("text").agg(F.max("label").alias("label")), "toxicity-examples"
    )
    seed_lexicon = seed_lexicon.folded()
    weights = (
        dict.fromkeys(_select_candidate_terms(examples, max_terms), 0.0)
        | seed_lexicon.weights
    )
    matcher = LexiconMatcher(list(weights), seed_lexicon.exceptions)

    def extract_features(texts: pa.Array) -> Columns:
        return {
            "found": [
                list(frequencies.items())
                for frequencies in _extract_term_features(texts, matcher)
            ]
        }

    sample = (
        annotate(
            examples, extract_features, "found array<struct<term: int, factor: double>>"
        )
        .drop("text")
        .toArrow()
    )
    fitted_weights, bias = _fit_term_weights(
        sample, np.array(list(weights.values())), seed_lexicon.bias
    )
    return Lexicon(
        {
            term: weight
            for term, weight in zip(weights, fitted_weights.tolist())
            if weight
        },
        seed_lexicon.exceptions,
        bias,
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add ``score``, the toxicity probability of the full ``text``, and ``terms``, the sorted matched terms.

    The score depends only on the text, so duplicate texts get the same score. Null and empty texts have no terms and
    the lowest score. Existing ``score`` and ``terms`` columns are replaced.
    """
    lexicon = lexicon.folded()
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = LexiconMatcher(terms, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> Columns:
        features = list(_extract_term_features(texts, matcher))
        weighted_sums = [
            sum(weights[term] * tf for term, tf in frequencies.items())
            for frequencies in features
        ]
        matched_terms = [
            sorted(terms[term] for term in frequencies) for frequencies in features
        ]
        return {
            "score": sigmoid(lexicon.bias + np.array(weighted_sums, float)),
            "terms": matched_terms,
        }

    return annotate(docs, score_batch, "score double, terms array<string>")
