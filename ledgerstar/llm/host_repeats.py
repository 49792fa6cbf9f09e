"""Count how many of a host's pages contain each substring, when the pages span multiple batches.

A suffix array deduplicates the substrings within each batch. Counts are summed by 64-bit hash in buckets, and only
the totals are returned to each batch, in request order. Pages with the same ``owner`` count as one.
Most substrings occur only once, so an initial count of short hash prefixes prunes nearly all of those before the
full hashes are shuffled. The stored batches are never shuffled; the results are joined back to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from ledgerstar.llm.algorithms.arrays import (
    concat_ranges,
    sizes_to_row_indices,
    run_start_mask,
)
from ledgerstar.llm.algorithms.suffix_array import covering_max, find_first_occurrences
from ledgerstar.llm.algorithms.words import TokenizedTexts, rolling_hashes, word_hashes
from ledgerstar.llm.batches import Columns, map_batches, map_runs, checkpoint_to_storage
from ledgerstar.operators.frames import union_by_name
from ledgerstar.operators.lookup import lookup

INDEXED = "text binary, lags binary, hosts array<bigint>, owners array<bigint>, sizes array<bigint>"
_ASKED = "bucket bigint, batch bigint, text binary"
_ANSWERED = "batch bigint, totals binary, repeated bigint"
_BUCKET_SUBSTRINGS = 2**20
# The hashes are larger than the text, so they are shuffled in up to this many sequential passes.
_MOST_PASSES = 5
# Approximate ``_pack_counts`` output size per hash or prefix, including its count.
_BYTES_PER_HASH = 6
_BYTES_PER_PREFIX = 3
# Extra prefix bits beyond the bit length of the token count, so at most 1 in 32 unique substrings has a collision.
_SPARE_BITS = 5


def compress_bytes(data: bytes) -> bytes:
    """Compress ``data`` with zstd to reduce both shuffle and file size."""
    return len(data).to_bytes(8) + pa.Codec("zstd", 3).compress(data, asbytes=True)


def decompress_bytes(data: bytes) -> bytes:
    """Decompress the output of ``compress_bytes``."""
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def _pack_byte_planes(*columns: np.ndarray) -> bytes:
    """Compress equal-length ``columns`` of 64-bit integers as byte planes, dropping all-zero high-order planes."""
    widths = [
        (int(column.view(np.uint64).max()).bit_length() + 7) // 8 or 1
        for column in columns
    ]
    planes = (
        column.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for column, width in zip(columns, widths)
    )
    return bytes(widths) + compress_bytes(b"".join(planes))


def _unpack_byte_planes(data: bytes, columns: int) -> np.ndarray:
    """Decode the output of ``_pack_byte_planes`` into an array with one row per packed column."""
    widths = data[:columns]
    planes = np.frombuffer(decompress_bytes(data[columns:]), np.uint8).reshape(
        sum(widths), -1
    )
    values = np.zeros((columns, planes.shape[1], 8), np.uint8)
    start = 0
    for column, width in zip(values, widths):
        for byte_index in range(width):
            column[:, byte_index] = planes[start + byte_index]
        start += width
    return values.view(np.int64)[..., 0]


def _pack_counts(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the sorted ``hashes`` and pack them with their counts."""
    return _pack_byte_planes(np.diff(hashes, prepend=np.uint64(0)), counts)


def _unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = _unpack_byte_planes(data, 2)
    return np.cumsum(deltas.view(np.uint64)), counts


def _pack_totals(first_key: int, totals: np.ndarray) -> bytes:
    """Pack the ``totals`` of sorted keys, prefixed with ``first_key`` so that responses can be sorted."""
    return first_key.to_bytes(8) + _pack_byte_planes(totals)


def _unpack_totals(responses: list[bytes]) -> np.ndarray:
    """Decode all of a batch's ``responses`` into one total per distinct requested key, in ascending key order."""
    return np.concatenate(
        [_unpack_byte_planes(response[8:], 1)[0] for response in sorted(responses)]
    )


def join_to_bucketed_batches(
    batches: DataFrame, other: DataFrame, task: Column
) -> DataFrame:
    """Left-join ``other`` on ``batch`` without shuffling ``batches``, which are bucketed by ``task``."""
    other = (
        other.withColumn("_task", task)
        .withColumnRenamed("batch", "_batch")
        .hint("shuffle_hash")
    )
    # A plain equality would make batch a second join key and trigger a shuffle. Each task has only a few batches.
    return batches.join(
        other, expr("task = _task AND batch - _batch = 0"), "left"
    ).drop("_task", "_batch")


def get_batch_lines(batch: dict) -> list[str]:
    """Return the lines that were passed to ``build_batch_index`` for this batch."""
    return decompress_bytes(batch["text"]).decode().split("\n")[:-1]


def map_batch_rows(
    batches: DataFrame, func: Callable[[dict], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of ``batches`` to produce rows of ``schema``. Assumes ``text`` dominates row size."""
    return map_batches(
        batches,
        lambda chunks: (func(row) for chunk in chunks for row in chunk.to_pylist()),
        schema,
    )


def collect_by_batch(
    batch_keys: DataFrame, facts: DataFrame, key: str, name: str
) -> DataFrame:
    """Collect the rows of ``facts`` that match each batch's keys into an array column called ``name``."""
    matched = lookup(
        batch_keys.select("batch", key),
        checkpoint_to_storage(facts, name),
        key,
        "inner",
    )
    return matched.groupBy("batch").agg(
        collect_list(struct(*facts.columns)).alias(name)
    )


def build_batch_index(
    lines: list[str],
    words: TokenizedTexts,
    sizes: np.ndarray,
    hosts: np.ndarray,
    owners: np.ndarray,
    length: int,
) -> dict:
    """Build a batch's values for the ``INDEXED`` schema.

    ``words`` is the tokenized ``lines``, ``sizes`` is the word count of each page, and ``owners`` must be negative.

    ``lags`` holds the distance back to each substring's first occurrence within the same host. The end of a page is
    a sentinel substring shared by all pages of the host, so its total is the host's page count.
    """
    _, first_pages, host_indices = np.unique(
        hosts, return_index=True, return_inverse=True
    )
    page_indices = np.arange(len(sizes))
    boundaries = np.cumsum(sizes)
    tokens = (
        len(sizes)
        + np.repeat(host_indices, sizes) * len(words.vocabulary)
        + words.codes
    )
    first_positions = find_first_occurrences(
        np.insert(tokens, boundaries, page_indices), length
    )
    page_ends = boundaries + page_indices
    first_positions[page_ends] = page_ends[first_pages[host_indices]]
    lags = (np.arange(len(first_positions)) - first_positions).astype(np.uint32)
    text = "\n".join([*lines, ""]).encode()
    return {
        "text": compress_bytes(text),
        "lags": compress_bytes(lags.tobytes()),
        "hosts": hosts,
        "owners": owners,
        "sizes": sizes,
    }


def _first_occurrences(batch: dict) -> np.ndarray:
    lags = np.frombuffer(decompress_bytes(batch["lags"]), np.uint32)
    return np.arange(len(lags)) - lags


def _page_end_offsets(batch: dict) -> np.ndarray:
    return np.cumsum(np.array(batch["sizes"]) + 1) - 1


def _hash_substrings(batch: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (host, substring) hash at each position and a mask of the substrings that fit within their page."""
    sizes = np.array(batch["sizes"])
    page_ends = _page_end_offsets(batch)
    hashes = np.insert(
        rolling_hashes(word_hashes(decompress_bytes(batch["text"])), length),
        np.cumsum(sizes),
        0,
    )
    hashes ^= np.repeat(np.array(batch["hosts"], np.int64).view(np.uint64), sizes + 1)
    is_complete = np.ones(len(hashes), bool)
    num_truncated = np.minimum(sizes, length - 1)
    is_complete[concat_ranges(page_ends - num_truncated, num_truncated)] = False
    return hashes, is_complete


def _hash_range_index(hashes: np.ndarray, count: int) -> np.ndarray:
    """Assign each hash to one of ``count`` equal-width ranges."""
    return (hashes >> np.uint64(32)).view(np.int64) * count >> 32


def _group_by_bucket(
    batch: dict,
    keys: np.ndarray,
    counts: np.ndarray,
    passes: int,
    buckets: int,
    shift: int = 0,
) -> Columns:
    """Pack sorted ``keys`` and their counts into one row per bucket. Keys are hashes right-shifted by ``shift``."""
    bucket_ids = _hash_range_index(keys << np.uint64(shift), passes * buckets)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    payloads = [
        _pack_counts(keys[start:end], counts[start:end])
        for start, end in pairwise([*bucket_starts, len(keys)])
    ]
    return {
        "bucket": bucket_ids[bucket_starts] % buckets,
        "batch": [batch["batch"]] * len(payloads),
        "text": payloads,
    }


def _build_prefix_requests(
    batch: dict, length: int, share: int, passes: int, buckets: int, shift: int
) -> Columns:
    """Build a batch's prefix count requests for pass number ``share``, with counts capped at 2.

    A prefix is a hash without its low ``shift`` bits. Equal substrings have equal prefixes, so a prefix with a total
    of 1 cannot belong to a repeated substring.
    """
    hashes, is_complete = _hash_substrings(batch, length)
    prefixes = hashes >> np.uint64(shift)
    prefixes = np.sort(
        prefixes[
            is_complete
            & (_hash_range_index(prefixes << np.uint64(shift), passes) == share)
        ]
    )
    starts = np.flatnonzero(run_start_mask(prefixes))
    counts = np.minimum(np.diff(starts, append=len(prefixes)), 2)
    return _group_by_bucket(batch, prefixes[starts], counts, passes, buckets, shift)


def _hash_candidate_substrings(
    batch: dict, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_hash_substrings``, but restrict the mask to repeated prefixes if the batch has ``prefix_totals``."""
    hashes, is_complete = _hash_substrings(batch, length)
    if "prefix_totals" not in batch:
        return hashes, is_complete
    prefixes = hashes >> np.uint64(batch["shift"])
    requested = np.sort(prefixes[is_complete])
    repeated = requested[run_start_mask(requested)][
        _unpack_totals(batch["prefix_totals"]) > 1
    ]
    return hashes, is_complete & pc.is_in(prefixes, pa.array(repeated)).to_numpy(
        zero_copy_only=False
    )


def _build_count_requests(
    batch: dict, length: int, share: int, passes: int, buckets: int
) -> Columns:
    """Pack a batch's candidate substring hashes and counts for pass number ``share`` into ``text``, by bucket.

    A count is the number of distinct owners. An owner that also appears in other batches is sent as its negative ID
    instead, so that it is counted only once.
    """
    first_positions = _first_occurrences(batch)
    page_indices = sizes_to_row_indices(np.array(batch["sizes"]) + 1)
    hashes, is_candidate = _hash_candidate_substrings(batch, length)
    candidates = np.flatnonzero(
        is_candidate & (_hash_range_index(hashes, passes) == share)
    )
    owners, page_to_owner = np.unique(batch["owners"], return_inverse=True)
    pairs = np.sort(
        first_positions[candidates] * len(owners)
        + page_to_owner[page_indices[candidates]]
    )
    positions, owner_indices = np.divmod(pairs[run_start_mask(pairs)], len(owners))
    is_cross_batch = np.isin(
        owners, [row["owner"] for row in batch["scattered"] or ()]
    )[owner_indices]
    local_positions, counts = np.unique(positions[~is_cross_batch], return_counts=True)
    positions = np.append(local_positions, positions[is_cross_batch])
    counts_or_ids = np.append(counts, owners[owner_indices[is_cross_batch]])

    order = np.argsort(hashes[positions])
    return _group_by_bucket(
        batch, hashes[positions[order]], counts_or_ids[order], passes, buckets
    )


def _aggregate_bucket_counts(bucket: Iterator[dict]) -> Iterator[tuple]:
    batches, requested_hashes, counts_or_ids = zip(
        *((row["batch"], *_unpack_counts(row["text"])) for row in bucket)
    )
    hashes = np.concatenate(requested_hashes)
    counts_or_ids = np.concatenate(counts_or_ids)
    substring_ids = np.unique(hashes, return_inverse=True)[1]
    owner_rows = np.flatnonzero(counts_or_ids < 0)
    owner_rows = owner_rows[
        np.lexsort((counts_or_ids[owner_rows], substring_ids[owner_rows]))
    ]
    counts = np.maximum(counts_or_ids, 0)
    counts[owner_rows] = run_start_mask(
        substring_ids[owner_rows], counts_or_ids[owner_rows]
    )
    totals = np.bincount(substring_ids, counts).astype(np.int64)[substring_ids]
    start = 0
    for batch, batch_hashes in zip(batches, requested_hashes):
        batch_totals = totals[start : start + len(batch_hashes)]
        start = start + len(batch_hashes)
        batch_totals = batch_totals[run_start_mask(batch_hashes)]
        yield batch, _pack_totals(int(batch_hashes[0]), batch_totals), int(
            (batch_totals > 1).sum()
        )


def _compute_totals(
    batches: DataFrame,
    build_requests: Callable[..., Columns],
    num_keys: int,
    key_bytes: int,
    text_bytes: int,
) -> DataFrame:
    """Aggregate the requests from all ``batches`` and return the checkpointed responses.

    ``num_keys`` and ``key_bytes`` estimate the number of requested keys and the size of each.
    """
    required_buckets = num_keys // _BUCKET_SUBSTRINGS + 1
    passes = min(
        required_buckets, key_bytes * num_keys // max(text_bytes, 1) + 1, _MOST_PASSES
    )
    buckets = max(
        -(-required_buckets // passes),
        4 * batches.sparkSession.sparkContext.defaultParallelism,
    )
    responses = []
    for share in range(passes):
        requests = map_batch_rows(
            batches,
            partial(build_requests, share=share, passes=passes, buckets=buckets),
            _ASKED,
        )
        requests = requests.repartition("bucket").sortWithinPartitions("bucket")
        responses.append(
            checkpoint_to_storage(
                map_runs(requests, "bucket", _aggregate_bucket_counts, _ANSWERED),
                "repeats",
            )
        )
    return union_by_name(*responses)


def count_repeats(
    batches: DataFrame, task: Column, tokens: int, text_bytes: int, length: int
) -> DataFrame:
    """Compute the totals that ``count_host_pages`` needs for each of the stored ``batches``.

    ``tokens`` (total token count) and ``text_bytes`` (total compressed size) only affect how work is partitioned.
    """
    shift = max(64 - tokens.bit_length() - _SPARE_BITS, 0)
    texts = batches.select("batch", "text", "hosts", "sizes")
    build_requests = partial(_build_prefix_requests, length=length, shift=shift)
    prefixes = _compute_totals(
        texts, build_requests, tokens, _BYTES_PER_PREFIX, text_bytes
    ).withColumnRenamed("totals", "prefix_totals")
    num_candidates = prefixes.agg(F.sum("repeated")).first()[0] or 0
    prefix_aggs = collect_list("prefix_totals").alias("prefix_totals"), lit(
        shift
    ).alias("shift")

    batch_owners = batches.select(
        "batch", explode(array_distinct("owners")).alias("owner")
    )
    cross_batch_owners = (
        batch_owners.groupBy("owner").count().filter("count > 1").select("owner")
    )
    batches = join_to_bucketed_batches(
        batches,
        checkpoint_to_storage(
            collect_by_batch(batch_owners, cross_batch_owners, "owner", "scattered"),
            "scattered",
        ),
        task,
    )
    batches = join_to_bucketed_batches(
        batches, prefixes.groupBy("batch").agg(*prefix_aggs), task
    )
    repeats = _compute_totals(
        batches,
        partial(_build_count_requests, length=length),
        num_candidates,
        _BYTES_PER_HASH,
        text_bytes,
    )
    return (
        union_by_name(prefixes, repeats)
        .groupBy("batch")
        .agg(*prefix_aggs, collect_list("totals").alias("repeats"))
    )


def count_host_pages(batch: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the host-wide count of distinct pages repeating each token, and the page count of each page's host."""
    first_positions = _first_occurrences(batch)
    page_ends = _page_end_offsets(batch)
    totals = np.ones(len(first_positions), np.int64)
    if batch["repeats"]:
        hashes, is_candidate = _hash_candidate_substrings(batch, length)
        totals[is_candidate] = _unpack_totals(batch["repeats"])[
            np.unique(hashes[is_candidate], return_inverse=True)[1]
        ]
    return (
        covering_max(np.delete(totals[first_positions], page_ends), length),
        totals[first_positions[page_ends]],
    )
