"""Score document quality with histogram gradient-boosted trees trained on text statistics.

Training collects only the features of a bounded sample to the driver. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerstar.llm.algorithms.boosting import BoostingParams, Forest, fit_forest
from ledgerstar.llm.algorithms.statistics import (
    FEATURES,
    compute_features,
    compute_text_counts,
)
from ledgerstar.llm.batches import annotate
from ledgerstar.llm.labels import sample_training_examples

MAX_EXAMPLES = 30_000


def labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training feature matrix and ``quality`` labels, sorted by value for a deterministic order."""
    examples = sample_training_examples(docs, labels, "quality", max_examples)
    with_features = annotate(
        examples,
        lambda texts: {"row": list(compute_features(compute_text_counts(texts)))},
        "row array<double>",
    )
    sample = with_features.select("row", "label").toArrow()
    features = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    targets = sample["label"].to_numpy()
    order = np.lexsort([targets, *features.T])
    return features[order], targets[order]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on ``labels.quality`` using up to ``max_examples`` documents. With no examples, every score is 0.5."""
    return fit_forest(*labelled_features(docs, labels, max_examples), params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is of good quality.

    The score depends only on the text, so duplicate texts get the same score. A null text is scored as an empty
    one, whose features are all 0. An existing ``score`` column is replaced.
    """
    return annotate(
        docs,
        lambda texts: {
            "score": model.probabilities(compute_features(compute_text_counts(texts)))
        },
        "score double",
    )
