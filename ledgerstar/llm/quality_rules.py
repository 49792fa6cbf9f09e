"""Flag each document to keep or drop, using two fixed rules followed by learned rules with predictable behaviour.

The learned rules are shallow gradient-boosted trees with monotonic constraints. Regardless of the labels, more
symbols or more repetition never increase a document's score.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerstar.llm.algorithms.boosting import BoostingParams, Forest, fit_forest
from ledgerstar.llm.algorithms.statistics import (
    FEATURES,
    compute_features,
    compute_text_counts,
)
from ledgerstar.llm.batches import Columns, annotate
from ledgerstar.llm.quality_classifier import MAX_EXAMPLES, labelled_features

# 1: the score is non-decreasing in the feature. -1: non-increasing. Other features are unconstrained.
MONOTONIC_CONSTRAINTS = {
    "letter_share": 1,
    "distinct_word_share": 1,
    "sentence_line_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "letterless_word_share": -1,
    "cluttered_word_share": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}
_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, score double"""


def train_rules(
    docs: DataFrame,
    labels: DataFrame,
    trends: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(trees=60, depth=3),
) -> Forest:
    """Train on ``labels.quality`` under the monotonic constraints in ``trends``.

    Uses up to ``max_examples`` documents. With no examples, every document passes the learned rules.
    """
    if invalid_features := [
        name
        for name, direction in trends.items()
        if name not in FEATURES or direction not in (-1, 0, 1)
    ]:
        raise ValueError(
            f"{invalid_features[0]}: a trend is -1, 0 or 1 for one of {', '.join(FEATURES)}"
        )
    features, targets = labelled_features(docs, labels, max_examples)
    return fit_forest(
        features, targets, params, [trends.get(name, 0) for name in FEATURES]
    )


def apply_rules(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``kept`` flag and supporting metrics for each whole ``text``, replacing any columns of the same name.

    - ``n_words`` and ``word_chars``: number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in a trigram that occurs more than once.
    - ``base_failed``: too few words, or too many repeated words. Null and empty texts have 0 words, so they fail.
    - ``score``: the predicted probability of good quality; must be at least ``min_score`` for a document to be kept.
    """

    def evaluate_texts(texts: pa.Array) -> Columns:
        counts = compute_text_counts(texts)
        score = model.probabilities(compute_features(counts))
        word_counts = counts["n_words"]
        base_failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        return {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
            "score": score,
        }

    return annotate(docs, evaluate_texts, _RESULT_SCHEMA)
