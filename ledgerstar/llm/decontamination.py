"""Detect benchmark contamination in training documents, so a model is not evaluated on its training data.

Spark builds a BM25 index of the benchmark items and broadcasts it in size-limited shards. Every passage of every
document queries the index. Long exact matches can score low, so they are also looked up by n-gram hash. Each
candidate item is then verified by word-level overlap. The search does not shuffle documents.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from ledgerstar.llm.algorithms.arrays import (
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    sizes_to_row_indices,
)
from ledgerstar.llm.algorithms.wand import BlockMaxIndex
from ledgerstar.llm.algorithms.word_runs import NgramIndex
from ledgerstar.llm.algorithms.words import TokenizedTexts
from ledgerstar.llm.batches import (
    Columns,
    annotate,
    map_chunks,
    checkpoint_to_storage,
    text_digest,
    unique_column_name,
    sanitize_text,
)
from ledgerstar.operators.frames import union_by_name
from ledgerstar.operators.lookup import lookup
from ledgerstar.runtime.scratch import observe_metrics

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75
_PUNCTUATION_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
_LEAKS_TYPE = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    Items are indexed in entries of at most ``entry_words`` words. Passages are twice as long and overlap by half,
    so any copied entry is fully contained in one passage. A passage retrieves an entry if its BM25 score, as a
    fraction of the entry's score against itself, reaches ``min_score``. The overlap of a question or answer is the
    fraction of its words covered by n-grams of length ``ngram`` that also occur near those passages.

    An item has leaked if the combined question and answer overlap reaches ``min_overlap``, or the question overlap
    reaches ``min_question_overlap``. An exact match of ``min_run`` consecutive words is a leak regardless of score
    or overlap.
    """

    entry_words: int = 64
    min_score: float = 0.4
    ngram: int = 5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_run: int = 13


@dataclass(frozen=True)
class _IndexShard:
    """A BM25 index, its entry-to-item-row mapping, the item IDs and hashed terms, and their n-gram index."""

    index: BlockMaxIndex
    item_of_entry: np.ndarray
    items: pa.Table
    runs: NgramIndex


def extract_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into NFKC-normalized, case-folded alphanumeric terms."""
    return TokenizedTexts.of(texts).rewritten(
        lambda text: _PUNCTUATION_PATTERN.sub(
            " ", unicodedata.normalize("NFKC", text).casefold()
        )
    )


def _hash_items(chunk: pa.RecordBatch) -> Columns:
    def hash_terms(texts: pa.Array) -> pa.Array:
        words = extract_terms(texts)
        return pa.LargeListArray.from_arrays(
            words.offsets, words.vocabulary_hashes().view(np.int64)[words.codes]
        )

    return {
        "item_id": chunk["item_id"],
        "question": hash_terms(chunk["text"]),
        "answer": hash_terms(chunk["answer"]),
    }


def _tokenize_items(
    items: DataFrame, question: str, answer: str | None, config: MatchConfig
) -> DataFrame:
    """Deduplicate and tokenize items. ``item`` is a surrogate key, and the first ``asked`` terms are the question."""
    texts = items.select(
        col("item_id").cast("bigint").alias("item_id"),
        sanitize_text(question).alias("text"),
        (sanitize_text(answer) if answer else lit("")).alias("answer"),
    )
    hashed = map_chunks(
        texts.distinct(),
        _hash_items,
        "item_id bigint, question array<bigint>, answer array<bigint>",
    )
    question_length = (
        "size(question)" if answer else "size(question) - size(question) div 4"
    )
    hashed = hashed.selectExpr(
        "item_id", "concat(question, answer) AS terms", f"{question_length} AS asked"
    )
    return hashed.filter(size("terms") >= config.ngram).withColumn(
        "item", monotonically_increasing_id()
    )


def _build_postings(
    items: DataFrame, entry_words: int, num_entries: int, mean_length: float
) -> DataFrame:
    """Compute the BM25 weight of each term in each entry, normalized to sum to 1 per entry."""
    words = items.select(
        "item", size("terms").alias("size"), posexplode("terms").alias("place", "term")
    )
    words = words.withColumn(
        "entry", expr(f"place * ceil(size / {entry_words}) div size")
    )
    term_freqs = words.groupBy("item", "entry", "term").agg(F.count("*").alias("tf"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    entry_window = Window.partitionBy("item", "entry")
    idf = log1p((num_entries - col("df") + 0.5) / (col("df") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.sum("tf").over(entry_window) / mean_length)
    weighted = term_freqs.join(doc_freqs, "term").withColumn(
        "bm25", idf * col("tf") * (_K1 + 1) / (col("tf") + length_norm)
    )
    return weighted.select(
        "item",
        "entry",
        "term",
        (col("bm25") / F.sum("bm25").over(entry_window)).alias("weight"),
    )


def _build_shards(
    items: DataFrame, config: MatchConfig, shard_words: int
) -> Iterator[_IndexShard]:
    num_terms = size("terms")
    items, get_metrics = observe_metrics(
        items,
        words=F.sum(num_terms),
        entries=F.sum(ceil(num_terms / config.entry_words)),
    )
    items = checkpoint_to_storage(items, "benchmark-items")
    totals = get_metrics()
    if not totals.get("words"):
        return
    mean_length = totals["words"] / totals["entries"]
    num_shards = -(-totals["words"] // shard_words)
    postings = checkpoint_to_storage(
        _build_postings(items, config.entry_words, totals["entries"], mean_length),
        "postings",
    )
    for shard_id in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
        shard_items = items.filter(in_shard).toArrow().sort_by("item")
        shard_postings = postings.filter(in_shard).toArrow()
        if shard_items.num_rows:
            keys = np.column_stack(
                [shard_postings["item"].to_numpy(), shard_postings["entry"].to_numpy()]
            )
            keys, entry_ids = np.unique(keys, axis=0, return_inverse=True)
            terms = shard_postings["term"].to_numpy()
            weights = shard_postings["weight"].to_numpy()
            index = BlockMaxIndex.of(
                terms, entry_ids.ravel(), weights, config.min_score
            )
            term_lists = shard_items["terms"].combine_chunks()
            offsets = sizes_to_offsets(term_lists.value_lengths().to_numpy())
            ngram_index = NgramIndex.of(
                offsets, term_lists.flatten().to_numpy(), config.min_run
            )
            yield _IndexShard(
                index,
                np.searchsorted(shard_items["item"].to_numpy(), keys[:, 0]),
                shard_items,
                ngram_index,
            )


def _count_covered_words(
    terms: list[int], regions: list[list[int]], ngram_size: int
) -> int:
    """Count the words in ``terms`` covered by an n-gram that also occurs in one of ``regions``.

    If ``terms`` is shorter than ``ngram_size``, it must match in full.
    """
    length = min(ngram_size, len(terms))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(length)))

    item_ngrams, matched = set(iter_ngrams(terms)), set()
    for region in regions:
        matched |= item_ngrams.intersection(iter_ngrams(region))
    starts = (
        start for start, ngram in enumerate(iter_ngrams(terms)) if ngram in matched
    )
    return len({start + shift for start in starts for shift in range(length)})


def _verify_leak(
    item: dict, regions: list[list[int]], config: MatchConfig
) -> tuple[float | None, float | None] | None:
    """Return the (question, answer) overlaps, or None if the item has not leaked. An empty part's overlap is None."""
    parts = item["terms"][: item["asked"]], item["terms"][item["asked"] :]
    covered = [_count_covered_words(part, regions, config.ngram) for part in parts]
    is_question_match = covered[0] >= max(
        config.min_question_overlap * item["asked"], config.ngram
    )
    is_item_match = sum(covered) >= max(
        config.min_overlap * len(item["terms"]), config.ngram
    )
    if (
        is_question_match
        or is_item_match
        or _count_covered_words(item["terms"], regions, config.min_run)
        >= config.min_run
    ):
        return tuple(
            count / len(part) if part else None for count, part in zip(covered, parts)
        )
    return None


def _search_chunk(
    texts: pa.Array, previous_leaks: pa.Array, shard: _IndexShard, config: MatchConfig
) -> Columns:
    words = extract_terms(texts)
    stride = config.entry_words
    hashes = words.vocabulary_hashes().view(np.int64)
    passage_counts = np.maximum((words.sizes - 1) // stride, 1)
    passage_to_text = sizes_to_row_indices(passage_counts)
    starts = words.offsets[passage_to_text] + stride * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    sizes = np.minimum(2 * stride, words.offsets[passage_to_text + 1] - starts)
    term_ids = shard.index.term_numbers(hashes)[words.codes]
    query_terms = term_ids[concat_ranges(starts, sizes)]
    query_ids = sizes_to_row_indices(sizes)[query_terms >= 0]
    query_terms = query_terms[query_terms >= 0]

    hits = defaultdict(list)
    for passage, entry, score in shard.index.search(query_ids, query_terms):
        hits[passage_to_text[passage], shard.item_of_entry[entry]].append(
            (score, starts[passage])
        )
    ngram_matches = shard.runs.search(words.offsets, hashes[words.codes])
    for passage, row in {
        (starts.searchsorted(start, "right") - 1, row) for start, row in ngram_matches
    }:
        passage_terms = term_ids[starts[passage] : starts[passage] + sizes[passage]]
        entries = range(*shard.item_of_entry.searchsorted([row, row + 1]))
        score = max(
            shard.index.score(passage_terms[passage_terms >= 0], entry)
            for entry in entries
        )
        hits[passage_to_text[passage], row].append((score, starts[passage]))

    leaks = [
        [tuple(leak.values()) for leak in text_leaks]
        for text_leaks in previous_leaks.to_pylist()
    ]
    for (text_index, row), item_hits in hits.items():
        item = shard.items.slice(row, 1).to_pylist()[0]
        margin, (text_start, text_end) = (
            len(item["terms"]),
            words.offsets[text_index : text_index + 2],
        )
        spans = {
            (
                max(text_start, start - margin),
                min(text_end, start + 2 * stride + margin),
            )
            for _, start in item_hits
        }
        regions = [
            hashes[words.codes[start:end]].tolist() for start, end in merge_spans(spans)
        ]
        if overlaps := _verify_leak(item, regions, config):
            leaks[text_index].append(
                (item["item_id"], round(max(item_hits)[0], 9), *overlaps)
            )
    return {"leaks": leaks}


def _search_shard(docs: DataFrame, shard: Broadcast, config: MatchConfig) -> DataFrame:
    return annotate(
        docs,
        lambda *chunk: _search_chunk(*chunk, shard.value, config),
        f"leaks {_LEAKS_TYPE}",
        col("leaks"),
    )


def _empty_leaks() -> Column:
    return array().cast(_LEAKS_TYPE)


def _materialize_leaks(
    docs: DataFrame, shard: Broadcast, config: MatchConfig
) -> DataFrame:
    """Search ``shard`` eagerly, then destroy its broadcast.

    With lazy evaluation, all searches would run in the same task and hold every shard in memory.
    """
    matches = _search_shard(
        docs.select("text", _empty_leaks().alias("leaks")), shard, config
    ).filter(size("leaks") > 0)
    matches = checkpoint_to_storage(
        matches.select(text_digest().alias("digest"), "leaks").dropDuplicates(
            ["digest"]
        ),
        "leaks",
    )
    shard.destroy()
    return matches


def _with_leaks(docs: DataFrame, shard_leaks: list[DataFrame]) -> DataFrame:
    """Set ``leaks`` to each text's combined ``_materialize_leaks`` results from ``shard_leaks``."""
    if not shard_leaks:
        return docs.withColumn("leaks", _empty_leaks())
    digest_col = unique_column_name(docs, "digest")
    leaks_by_digest = (
        union_by_name(*shard_leaks)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")))
        .toDF(digest_col, "leaks")
    )
    joined = lookup(
        docs.drop("leaks").withColumn(digest_col, text_digest()),
        checkpoint_to_storage(leaks_by_digest, "leaks"),
        digest_col,
    )
    return joined.drop(digest_col).withColumn(
        "leaks", coalesce("leaks", _empty_leaks())
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    config: MatchConfig = MatchConfig(),
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the benchmark items found anywhere in each ``text``.

    Leaks are sorted by item ID and include the best score and the overlaps. Existing columns with either name are
    replaced.

    ``question`` and ``answer`` name columns of ``items``. Without ``answer``, each item is treated as a completion
    task whose last quarter is the answer. Items are deduplicated. Items shorter than ``config.ngram`` words,
    including null and empty ones, are skipped because their matches are indistinguishable from chance. Null and
    empty texts are never flagged.

    Shards are broadcast one at a time, each holding about ``shard_words`` words at roughly 85 bytes per word. Each
    additional shard requires another pass over ``docs``, with the results joined back on the text digest.
    """
    shard_leaks, broadcast_shard = [], None
    for shard in _build_shards(
        _tokenize_items(items, question, answer, config), config, shard_words
    ):
        if broadcast_shard:
            shard_leaks.append(_materialize_leaks(docs, broadcast_shard, config))
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
    docs = _with_leaks(docs, shard_leaks)
    if broadcast_shard:
        docs = _search_shard(docs, broadcast_shard, config)
    return docs.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )
