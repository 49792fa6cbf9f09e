"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

The clusters are exactly the connected components of all verified pairs that share a bucket, but those pairs are
never enumerated:

1. Exact duplicates are collapsed into one node before any comparison.
2. Each member of a bucket is aligned with one pivot, which connects most of a group of near duplicates.
3. If a bucket still spans multiple components, a text is pruned when too few of its shingles occur in any other
   component. This filter is lossless, and it eliminates the large buckets caused by boilerplate.
4. Remaining texts outside each bucket's largest component are compared with the whole bucket, in bounded-size tiles.

Bucket aggregates are checkpointed before being joined back, so Spark can broadcast them or split a skewed bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from ledgerstar.llm.algorithms.alignment import is_within_edit_distance
from ledgerstar.llm.algorithms.arrays import concat_ranges, sizes_to_row_indices
from ledgerstar.llm.algorithms.order_minhash import (
    hash_with_occurrence,
    shingle_sequences,
    sketches,
)
from ledgerstar.llm.batches import (
    Columns,
    annotate,
    map_chunks,
    map_runs,
    checkpoint_to_storage,
    text_digest,
    unique_column_name,
    sanitize_text,
    columns_except,
)
from ledgerstar.llm.components import connected_components
from ledgerstar.operators.lookup import splittable_join

_EDGE_SCHEMA = "one bigint, other bigint"
# Floating-point tolerance so that a similarity equal to the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for comparing texts as sequences of shingles of ``shingle_words`` lower-cased words.

    Two texts are near duplicates if 1 - edit distance / longer length is at least ``threshold``. They are candidates
    if any of ``sketches`` samples of ``picks`` shingles matches. The defaults give 99.9% recall at the threshold,
    and higher above it. Each side of a tile holds about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 20
    picks: int = 3
    tile_shingles: int = 2**17

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are near duplicates."""
        return is_within_edit_distance(
            left,
            right,
            int((1 - self.threshold + _EPSILON) * max(len(left), len(right))),
        )

    def allows(self, overlap, max_length):
        """Return whether texts sharing ``overlap`` shingles can be near duplicates. Accepts columns or arrays."""
        return overlap >= (self.threshold - _EPSILON) * max_length


def _row_key(digest: Column) -> Column:
    """Build a non-null join key from the digest and ``doc_id``, so that exact duplicates do not skew the join."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> Columns:
        sequences = shingle_sequences(texts, config.shingle_words)
        buckets = sketches(sequences, config.sketches, config.picks)
        return {
            "shingles": [len(shingles) for shingles in sequences],
            "buckets": list(buckets),
        }

    doc_sketches = annotate(
        docs.select("doc_id", "text"),
        sketch_texts,
        "shingles bigint, buckets array<bigint>",
    )
    return checkpoint_to_storage(
        doc_sketches.select(
            "doc_id", text_digest().alias("digest"), "shingles", "buckets"
        ),
        "sketches",
    )


def _distinct_texts(doc_sketches: DataFrame) -> DataFrame:
    sketch_aggs = [first(name).alias(name) for name in ("shingles", "buckets")]
    texts = doc_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
    )
    return checkpoint_to_storage(
        texts.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every non-singleton bucket, with the bucket's size and pivot.

    The pivot is the text with the most exact duplicates, as the likeliest original. Ties break differently per bucket.
    """
    members = nodes.select(
        "node", "copies", "shingles", explode("buckets").alias("bucket")
    )
    priority = col("copies") + xxhash64("node", "bucket") / 2.0**65
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), max_by("node", priority).alias("pivot")
    )
    return checkpoint_to_storage(
        members.drop("copies").join(
            checkpoint_to_storage(buckets.filter("size > 1"), "pivots"), "bucket"
        ),
        "buckets",
    )


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket with another."""
    candidates = nodes.join(members, "node", "semi").select(
        _row_key(col("digest")).alias("key"), "node", "shingles"
    )
    texts = docs.select(
        _row_key(text_digest()).alias("key"), sanitize_text().alias("text")
    )
    return checkpoint_to_storage(
        texts.join(candidates, "key").dropDuplicates(["key"]).drop("key"),
        "candidate-texts",
    )


def _find_pivot_edges(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(chunk: pa.RecordBatch) -> Columns:
        sequences = (
            shingle_sequences(chunk[name], config.shingle_words)
            for name in ("text", "pivot_text")
        )
        matches = chunk.filter(
            pa.array(list(map(config.holds, *sequences)), pa.bool_())
        )
        return {"one": matches["node"], "other": matches["pivot"]}

    pairs = members.filter("node != pivot").selectExpr(
        "least(node, pivot) AS node", "greatest(node, pivot) AS pivot"
    )
    pivots = node_texts.selectExpr(
        "node AS pivot", "shingles AS pivot_shingles", "text AS pivot_text"
    )
    pairs = pairs.distinct().join(node_texts, "node").join(pivots, "pivot")
    length_cols = ("shingles", "pivot_shingles")
    return map_chunks(
        pairs.filter(config.allows(least(*length_cols), greatest(*length_cols))),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _filter_multi_component_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose ``key_col`` value occurs in more than one component."""
    key_flags = df.groupBy(key_col).agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return df.join(
        checkpoint_to_storage(key_flags.filter("is_mixed"), "mixed"), key_col, "semi"
    )


def _unresolved_members(
    members: DataFrame,
    node_texts: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return bucket members that may still match another component. The pivot pass resolves buckets of size two."""

    def hash_shingles(texts: pa.Array) -> Columns:
        return {
            "labels": [
                hash_with_occurrence(sequence).view(np.int64)
                for sequence in shingle_sequences(texts, config.shingle_words)
            ]
        }

    members = _with_component(
        members.filter("size > 2").select("bucket", "node", "shingles"), components
    )
    members = checkpoint_to_storage(
        _filter_multi_component_keys(members, "bucket"), "mixed-buckets"
    )
    candidates = node_texts.join(members.select("node", "component").distinct(), "node")
    candidates = checkpoint_to_storage(
        annotate(candidates, hash_shingles, "labels array<bigint>").drop("text"),
        "shingles",
    )
    shingle_hashes = candidates.select(
        "node", "component", explode("labels").alias("label")
    )
    overlaps = (
        _filter_multi_component_keys(shingle_hashes, "label")
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    unresolved = members.join(overlaps, "node").filter(
        config.allows(col("shared"), col("shingles"))
    )
    return checkpoint_to_storage(unresolved.drop("shared"), "undecided")


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate members into tiles, pairing each probe (a text outside the largest component) with its whole bucket."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum("shingles").alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    members = members.join(
        checkpoint_to_storage(buckets.filter("rows > 0"), "tilings"), "bucket"
    )

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn(hash_axis, pmod(xxhash64("node"), col(hash_axis)))
        df = df.withColumn(
            replica_axis, explode(F.sequence(lit(0), col(replica_axis) - 1))
        )
        tile = xxhash64("bucket", "rows", "columns")
        return df.select(
            tile.alias("tile"), lit(is_probe).alias("is_probe"), "node", "component"
        )

    probes = replicate_to_tiles(
        members.filter("component != largest"), "rows", "columns", True
    )
    return probes.union(replicate_to_tiles(members, "columns", "rows", False))


def _find_tile_edges(
    rows: Iterator[dict], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield enough edges between components to connect all near duplicates among a tile's probes and targets."""
    rows = list(rows)
    targets = [i for i, row in enumerate(rows) if not row["is_probe"]]
    if len(targets) in (0, len(rows)):
        return
    sequences = shingle_sequences(
        pa.array([row["text"] for row in rows]), config.shingle_words
    )
    sizes = np.array([len(sequences[target]) for target in targets])
    target_hashes = np.concatenate(
        [hash_with_occurrence(sequences[target]) for target in targets]
    )
    order = np.argsort(target_hashes)
    target_hashes = target_hashes[order]
    postings = sizes_to_row_indices(sizes)[order]
    components = np.array([row["component"] for row in rows])
    for probe in (i for i, row in enumerate(rows) if row["is_probe"]):
        probe_hashes = hash_with_occurrence(sequences[probe])
        starts = np.searchsorted(target_hashes, probe_hashes, "left")
        ends = np.searchsorted(target_hashes, probe_hashes, "right")
        overlaps = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(targets)
        )
        candidates = np.flatnonzero(
            config.allows(overlaps, np.maximum(sizes, len(probe_hashes)))
        )
        for target in map(
            targets.__getitem__, candidates[np.argsort(-overlaps[candidates])]
        ):
            probe_component = components.item(probe)
            target_component = components.item(target)
            if probe_component != target_component and config.holds(
                sequences[probe], sequences[target]
            ):
                components[components == probe_component] = target_component
                yield probe_component, target_component


def _cluster_texts(
    docs: DataFrame, doc_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct texts, each with the id of its connected ``component``."""
    nodes = _distinct_texts(doc_sketches)
    members = _bucket_members(nodes)
    node_texts = _candidate_texts(docs, nodes, members)
    components = connected_components(_find_pivot_edges(members, node_texts, config))
    unresolved = _unresolved_members(members, node_texts, components, config)
    if not unresolved.isEmpty():
        tiles = _assign_tiles(unresolved, config.tile_shingles).join(
            node_texts.drop("shingles"), "node"
        )
        tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        edges = map_runs(
            tiles, "tile", lambda rows: _find_tile_edges(rows, config), _EDGE_SCHEMA
        )
        components = connected_components(edges.union(components))
    return _with_component(
        nodes.select("node", "digest", "doc_id", "copies"), components
    )


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    """Return each component's minimum id, its row count, and the key of its canonical row."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    return texts.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by(_row_key(col("digest")), sort_key).alias("keeper"),
    )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id), ``class_size`` and ``is_duplicate`` for every row.

    Every row in a cluster is a duplicate except the one with the minimum id; null ids sort last, and ties are broken
    by text digest. Rows with the same id and text get the same result. A text shorter than one shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster. Other columns are ignored.
    """
    doc_sketches = _compute_sketches(docs, config)
    texts = _cluster_texts(docs, doc_sketches, config)
    clusters = splittable_join(
        texts.select("digest", "component"), _summarize_clusters(texts), "component"
    )
    is_duplicate = (_row_key(col("digest")) != col("keeper")).alias("is_duplicate")
    return doc_sketches.join(clusters, "digest").select(
        "doc_id", "class_id", "class_size", is_duplicate
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``near_duplicate_classes`` cluster, even if that row is repeated."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    canonical_keys = _summarize_clusters(
        _cluster_texts(docs, _compute_sketches(docs, config), config)
    ).select(col("keeper").alias(key_col))
    canonical_docs = docs.withColumn(key_col, _row_key(text_digest())).join(
        canonical_keys, key_col, "semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(*columns_except(docs, ["text"])))
    )
    return (
        canonical_docs.withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )
