"""Queries that run each operator with its production settings over a full table in a data directory.

Results contain counts and digests instead of large texts, so runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from ledgerstar.llm.chat import rotate_perspectives
from ledgerstar.llm.decontamination import find_leaks
from ledgerstar.llm.html_extraction import extract_main_text
from ledgerstar.llm.labels import is_held_out
from ledgerstar.llm.near_duplicates import near_duplicate_classes
from ledgerstar.llm.packing import pack_documents
from ledgerstar.llm.quality_classifier import score_quality, train_classifier
from ledgerstar.llm.quality_rules import apply_rules, train_rules
from ledgerstar.llm.secret_scan import (
    LEARNED_KIND,
    RULE_KINDS,
    find_secrets,
    learn_formats,
)
from ledgerstar.llm.substring_dedup import remove_repeated_passages
from ledgerstar.llm.tables import read_table
from ledgerstar.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans including learned ones.

    A span covers the full regex match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit([*RULE_KINDS, LEARNED_KIND]), span.kind)
        label = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(
            span.match_start.alias("start"), rank.alias("rank"), label.alias("label")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    docs = _read_texts(spark, data_dir)
    return find_secrets(docs, learn_formats(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and their maximum score and overlaps."""
    leaks_df = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return leaks_df.select(
        "doc_id",
        "contaminated",
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and predicted label. Held-out rows are for evaluation."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        score_quality(
            docs, train_classifier(docs, read_table(spark, data_dir, "labels"))
        ),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label. Held-out rows are for evaluation."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        score_toxicity(
            docs, learn_lexicon(docs, read_table(spark, data_dir, "labels"))
        ),
        TOXICITY_THRESHOLD,
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether another document represents it."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned quality rules."""
    docs = _read_texts(spark, data_dir)
    return apply_rules(
        docs, train_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in repeated passages and a digest of the rest, joined by single spaces."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token IDs."""
    pieces = pack_documents(_read_texts(spark, data_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss mask spans formatted as start:end."""
    spans = transform("mask", lambda span: concat_ws(":", span.start, span.end))
    return rotate_perspectives(read_table(spark, data_dir, "conversations")).select(
        "conv_id",
        "part",
        "speaker",
        size("messages").cast("bigint").alias("n_turns"),
        "text",
        array_join(spans, ",").alias("mask"),
    )
