"""Select labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from ledgerstar.llm.batches import sanitize_text

NUM_FOLDS = 5
_SAMPLING_HASH_RANGE = 2**40


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` documents that are labelled 0 or 1 and not held out.

    Sampling uses a hash of the id, so every run trains the same model. An id with multiple labels or
    texts is deduplicated by taking the maximum of each. Null ids and labels are ignored.
    """
    train_labels = labels.filter(
        col("doc_id").isNotNull() & ~is_held_out() & col(label_col).isin(0, 1)
    )
    train_labels = train_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sample_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    # Downsample first to keep the final top-k small regardless of the number of input partitions.
    fraction = min(1.0, (2 * max_examples + 100) / max(train_labels.count(), 1))
    sampled_labels = (
        train_labels.filter(sample_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
