"""Remove long repeated passages from a corpus using matching statistics against per-shard suffix automata.

The corpus is matched against itself, so streaming every document through every shard would be quadratic. Instead,
each window of words is routed to the single shard that holds its duplicates, if any:

1. A window's anchor (minimizer) is the minimum hash of its short word n-grams. Identical windows have the same anchor,
   and about a dozen adjacent windows share one, so anchors are cheap to count. Anchors that occur once are skipped.
2. Each anchor is assigned to the shard of one text segment containing it, so a duplicated passage stays contiguous.
   All passages around the anchor are added to that shard's reference.
3. Windows with a hot anchor are rerouted by their own hashes. Two segments then form the reference and the rest are
   only streamed, which bounds shard size regardless of how often a passage is repeated.

The most heavily queried automata are broadcast, up to a fixed size limit. The others are built in the tasks that
their passages are shuffled to. Hashes only select the shard; the automata compare the actual words.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerstar.llm.algorithms.arrays import (
    merge_spans,
    concat_ranges,
    sizes_to_row_indices,
    run_start_mask,
)
from ledgerstar.llm.algorithms.suffix_automaton import RepeatAutomaton
from ledgerstar.llm.algorithms.words import TokenizedTexts
from ledgerstar.llm.batches import (
    Columns,
    annotate,
    map_batches,
    map_chunks,
    map_runs,
    checkpoint_to_storage,
    unique_column_name,
    sanitize_text,
)

# A passage is a run of words starting at word offset ``origin``. ``doc`` and ``variant`` identify its document.
_PASSAGE_KEY = ("doc", "variant", "origin")
_ROUTING_COLUMNS = ("shard", "lanes", "is_reference")
_ANCHOR_SCHEMA = "doc bigint, variant int, origin int, start int, windows int, anchor bigint, occurrences int"
_PASSAGE_SCHEMA = "doc bigint, variant int, origin int, text string, words int, shard bigint, lanes int, is_reference boolean"
_SPAN_SCHEMA = "doc bigint, variant int, start bigint, end bigint"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"

_SEGMENT_WORDS = 1024
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how work is distributed. They do not affect the result.

    An anchor is hot if it occurs more than ``crowd`` times. A shuffled shard is replicated to one more task for roughly
    every ``lane_passages`` occurrences of a window. Automata totalling up to ``broadcast_words`` words are broadcast;
    each word uses about 400 bytes in a Python worker.
    """

    crowd: int = 32
    lane_passages: int = 256
    broadcast_words: int = 100_000


def _doc_key() -> tuple[Column, Column]:
    """Return a composite key that distinguishes documents even if their IDs are null or duplicated."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64(sanitize_text())), F.hash(
        sanitize_text()
    )


def _compute_anchors(chunk: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return one row per run of windows sharing an anchor and segment, with offset ``start`` and length ``windows``."""
    words = TokenizedTexts.of(chunk["text"])
    window_counts = np.maximum(words.sizes - window + 1, 0)
    window_positions = concat_ranges(words.offsets[:-1], window_counts)
    rows = sizes_to_row_indices(window_counts)
    ngram_positions = np.arange(len(words.codes) - anchor_words + 1)
    hashes = words.span_hashes(ngram_positions, ngram_positions + anchor_words)

    rolling_min = (hashes & ~_POSITION_MASK) | ngram_positions.astype(np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchor_positions = (rolling_min[window_positions] & _POSITION_MASK).astype(np.int64)

    anchors = hashes[anchor_positions].view(np.int64)
    starts = window_positions - words.offsets[rows]
    run_starts = np.flatnonzero(
        run_start_mask(
            anchors, rows, (chunk["origin"].to_numpy()[rows] + starts) // _SEGMENT_WORDS
        )
    )
    is_new_occurrence = run_start_mask(anchor_positions)
    is_new_occurrence[run_starts] = True
    return {
        **{name: chunk[name].take(rows[run_starts]) for name in _PASSAGE_KEY},
        "start": starts[run_starts],
        "windows": np.diff(run_starts, append=len(window_positions)),
        "anchor": anchors[run_starts],
        "occurrences": np.add.reduceat(is_new_occurrence, run_starts, dtype=np.int64),
    }


def _extract_passages(chunk: pa.RecordBatch, window: int) -> Columns:
    """Extract one passage for each contiguous run of windows with the same route."""
    routes = chunk["routes"].flatten()
    rows = sizes_to_row_indices(chunk["routes"].value_lengths().to_numpy())
    routing_values = {
        name: routes.field(name).to_numpy(zero_copy_only=False)
        for name in _ROUTING_COLUMNS
    }
    starts = routes.field("start").to_numpy()
    window_counts = routes.field("windows").to_numpy()
    is_run_start = run_start_mask(rows, *routing_values.values())
    is_run_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    rows = rows[run_starts]
    starts = starts[run_starts]
    sizes = np.add.reduceat(window_counts, run_starts) + window - 1
    get_words = lru_cache(maxsize=1)(
        lambda row: chunk["text"][row].as_py().encode().split()
    )
    passage_bounds = zip(rows.tolist(), starts.tolist(), (starts + sizes).tolist())
    return {
        "doc": chunk["doc"].take(rows),
        "variant": chunk["variant"].take(rows),
        "origin": chunk["origin"].to_numpy()[rows] + starts,
        "text": [
            b" ".join(get_words(row)[start:end]) for row, start, end in passage_bounds
        ],
        "words": sizes,
        **{name: values[run_starts] for name, values in routing_values.items()},
    }


def _route_passages(
    texts: DataFrame, window: int, anchor_words: int, **routing_exprs: Column
) -> DataFrame:
    """Return the passages of ``texts`` around repeated anchors, with routing columns from ``routing_exprs``.

    The expressions may reference the anchor's ``count``, the current segment's hash (``stretch``), and the anchor's
    minimum and maximum segment hashes (``lowest`` and ``highest``).
    """
    anchors = map_chunks(
        texts,
        partial(_compute_anchors, window=window, anchor_words=anchor_words),
        _ANCHOR_SCHEMA,
    )
    segment_hash = expr(
        f"xxhash64(doc, variant, (origin + start) div {_SEGMENT_WORDS})"
    )
    anchors = checkpoint_to_storage(anchors, "anchors").withColumn(
        "stretch", segment_hash
    )
    repeated_anchors = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"),
        F.min("stretch").alias("lowest"),
        F.max("stretch").alias("highest"),
    )
    # Spark can split a hot anchor's skewed join only if this side is reshuffled rather than read from the aggregate.
    repeated_anchors = checkpoint_to_storage(
        repeated_anchors.filter("count > 1"), "repeated-anchors"
    )
    route_struct = struct(
        "start",
        "windows",
        *(routing_exprs[name].alias(name) for name in _ROUTING_COLUMNS),
    )
    routes = anchors.join(repeated_anchors, "anchor").groupBy(*_PASSAGE_KEY)
    routes = checkpoint_to_storage(
        routes.agg(sort_array(collect_set(route_struct)).alias("routes")), "routes"
    )
    return checkpoint_to_storage(
        map_chunks(
            texts.join(routes, list(_PASSAGE_KEY)),
            partial(_extract_passages, window=window),
            _PASSAGE_SCHEMA,
        ),
        "passages",
    )


def _candidate_passages(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return passages that cover each potentially repeated window exactly once.

    If a window is repeated, the reference of its shard contains it at least twice.
    """
    texts = docs.select(*_doc_key(), lit(0), sanitize_text()).toDF(
        *_PASSAGE_KEY, "text"
    )
    is_rare = col("count") <= sharding.crowd
    shard = when(is_rare, col("lowest")).otherwise(0)
    coarse_passages = _route_passages(
        texts, window, -(-window // 3), shard=shard, lanes=lit(1), is_reference=is_rare
    )

    # Round down to a power of four so adjacent windows usually get the same number of salts.
    num_salts = F.pow(
        lit(4), floor(log(4.0, greatest(col("count") / sharding.lane_passages, lit(1))))
    )
    num_salts = least(
        num_salts, lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ).cast("int")
    is_reference = col("stretch").isin(col("lowest"), col("highest"))
    hot_passages = coarse_passages.filter("NOT is_reference").select(
        *_PASSAGE_KEY, "text"
    )
    fine_passages = _route_passages(
        hot_passages,
        window,
        window,
        shard=xxhash64("lowest", num_salts),
        lanes=num_salts,
        is_reference=is_reference,
    )
    return coarse_passages.filter("is_reference").union(fine_passages)


def _automaton(texts: Counter) -> RepeatAutomaton:
    return RepeatAutomaton((text.split(" "), count) for text, count in texts.items())


def _match_passages(
    passages: Iterable[dict], get_automaton, window: int
) -> Iterator[tuple]:
    """Yield the repeated spans in ``passages`` as word offsets within their documents."""
    find_spans = lru_cache(maxsize=64)(
        lambda shard, text: get_automaton(shard).maximal_spans(text.split(" "), window)
    )
    for passage in passages:
        for start, end in find_spans(passage["shard"], passage["text"]):
            yield passage["doc"], passage["variant"], passage[
                "origin"
            ] + start, passage["origin"] + end


def _select_broadcast_shards(
    passages: DataFrame, window: int, broadcast_words: int
) -> list[int]:
    """Select the shards with the most streamed words per reference word, within a total of ``broadcast_words``."""
    reference_size = F.sum(when(col("is_reference"), col("words")))
    shard_stats = passages.groupBy("shard").agg(
        reference_size.alias("size"), (F.sum("words") / reference_size).alias("use")
    )
    top_shards = (
        shard_stats.orderBy(desc("use"), "size", "shard")
        .limit(broadcast_words // window)
        .collect()
    )
    return [
        row.shard
        for row, total in zip(top_shards, accumulate(row.size for row in top_shards))
        if total <= broadcast_words
    ]


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    def build_automaton(rows: Iterator[dict]) -> Iterator[tuple]:
        first_row = next(rows)
        yield first_row["shard"], pickle.dumps(
            _automaton(Counter(row["text"] for row in chain([first_row], rows)))
        )

    reference_df = (
        passages.filter("is_reference").select("shard", "text").repartition("shard")
    )
    automata_df = map_runs(
        reference_df.sortWithinPartitions("shard"),
        "shard",
        build_automaton,
        "shard bigint, automaton binary",
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_automaton = cache(
            lambda shard: pickle.loads(broadcast_automata.value[shard])
        )
        for chunk in chunks:
            if spans := list(_match_passages(chunk.to_pylist(), get_automaton, window)):
                yield dict(zip(("doc", "variant", "start", "end"), zip(*spans)))

    return map_batches(
        passages.select(*_PASSAGE_KEY, "shard", "text"), match_partition, _SPAN_SCHEMA
    )


def _match_by_shuffle(passages: DataFrame, window: int) -> DataFrame:
    def match_shard(rows: Iterator[dict]) -> Iterator[tuple]:
        reference_counts, buffered_rows = Counter(), {}
        for row in rows:
            if row["is_streamed"]:
                buffered_rows[row["doc"], row["variant"], row["origin"]] = row
            if not row["is_reference"]:
                break
            reference_counts[row["text"]] += 1
        get_automaton = cache(lambda _: _automaton(reference_counts))
        return _match_passages(
            chain(buffered_rows.values(), rows), get_automaton, window
        )

    salt = pmod(F.hash(*_PASSAGE_KEY), col("lanes"))
    target_salts = when(
        col("is_reference"), sequence(lit(0), col("lanes") - 1)
    ).otherwise(array(salt))
    salted_df = passages.withColumn("lane", explode(target_salts)).select(
        *_PASSAGE_KEY,
        "text",
        "is_reference",
        (col("lane") == salt).alias("is_streamed"),
        xxhash64("shard", "lane").alias("shard"),
    )
    reference_first_df = salted_df.repartition("shard").sortWithinPartitions(
        "shard", desc("is_reference")
    )
    return map_runs(reference_first_df, "shard", match_shard, _SPAN_SCHEMA)


def _find_repeated_spans(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    passages = _candidate_passages(docs, window, sharding)
    broadcast_shards = _select_broadcast_shards(
        passages, window, sharding.broadcast_words
    )
    is_broadcast = expr(
        f"shard IN ({', '.join(f'{shard}L' for shard in broadcast_shards)})"
        if broadcast_shards
        else "false"
    )
    spans = _match_by_broadcast(passages.filter(is_broadcast), window)
    spans = spans.union(_match_by_shuffle(passages.filter(~is_broadcast), window))
    return checkpoint_to_storage(
        spans.groupBy("doc", "variant").agg(
            collect_set(array("start", "end")).alias("spans")
        ),
        "spans",
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> Columns:
    deduped_texts = []
    n_words = []
    removed_spans = [
        merge_spans(map(tuple, spans or ())) for spans in found.to_pylist()
    ]
    for text, spans in zip(texts.cast(pa.large_binary()).to_pylist(), removed_spans):
        text_bytes = np.frombuffer(b" " + text, np.uint8)
        is_space = (text_bytes == ord(" ")) | (
            (text_bytes >= ord("\t")) & (text_bytes <= ord("\r"))
        )
        starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        boundaries = [
            0,
            *(
                starts[index] if index < len(starts) else len(text)
                for index in chain(*spans)
            ),
            len(text),
        ]
        deduped_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        n_words.append(len(starts))
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return {
        "text": deduped_texts,
        "n_words": n_words,
        "n_removed": n_removed,
        "removed": removed_spans,
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    repeats within one document, and all are matched against the original input. A word is removed with its trailing
    whitespace; the remaining text is unchanged. Adds ``n_words`` (counted before removal), ``n_removed``, and the
    ``removed`` spans as end-exclusive word offsets.

    A null text becomes empty. Duplicate rows count as repeats, and rows that share only their ``doc_id`` are
    treated as different documents. Existing columns with the output names are replaced.
    """
    doc_col, variant_col, spans_col = (
        unique_column_name(docs, name) for name in ("doc", "variant", "spans")
    )
    spans_df = _find_repeated_spans(docs, min_words, sharding).toDF(
        doc_col, variant_col, spans_col
    )
    joined_df = docs.withColumns(dict(zip((doc_col, variant_col), _doc_key()))).join(
        spans_df, [doc_col, variant_col], "left"
    )
    return annotate(joined_df, _remove_spans, _RESULT_SCHEMA, col(spans_col)).drop(
        doc_col, variant_col, spans_col
    )
