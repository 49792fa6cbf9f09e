"""Extract the main text of web pages by comparing each host's pages in a suffix array.

The pages' tags and words are concatenated, long substrings shared by distinct pages are marked, and the blocks
they cover are treated as boilerplate. Repeats alone cannot distinguish the article from reader comments, or from
menus on a single-page host. Blocks marked up as menus, adverts or comments are therefore dropped too. If the markup
identifies no article, so is unique text that the host's template places outside the headline's enclosing element.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    shiftright,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgerstar.llm.algorithms.arrays import (
    sizes_to_offsets,
    row_sums,
    sizes_to_row_indices,
    run_start_mask,
)
from ledgerstar.llm.algorithms.html_blocks import (
    ARTICLE,
    CONTENT,
    UNMARKED,
    Block,
    parse_blocks,
)
from ledgerstar.llm.algorithms.suffix_array import count_repeat_owners
from ledgerstar.llm.algorithms.words import TokenizedTexts
from ledgerstar.llm.batches import (
    Columns,
    map_batches,
    map_runs,
    checkpoint_to_storage,
    sanitize_text,
)
from ledgerstar.llm.host_repeats import (
    INDEXED,
    join_to_bucketed_batches,
    count_repeats,
    count_host_pages,
    build_batch_index,
    get_batch_lines,
    collect_by_batch,
    map_batch_rows,
    compress_bytes,
    decompress_bytes,
)
from ledgerstar.operators.lookup import lookup
from ledgerstar.runtime.scratch import (
    bucket_key,
    materialize_bucketed,
    bucket_count_for_scan,
)

_TEXTS = "page_id bigint, url string, text string"
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Stop adding pages to a suffix array at this many characters. Bounds memory without affecting the output.
_MOST_CHARS = 4 * 2**20
# Per-block features used by the boilerplate rules. ``slot`` values are specific to each host.
_LAYOUT = np.dtype(
    [(name, np.int64) for name in ("host", "slot")]
    + [
        (name, np.int32)
        for name in (
            "page",
            "mark",
            "shared_depth",
            "chars",
            "tags",
            "words",
            "repeated",
        )
    ]
    + [
        (name, bool)
        for name in (
            "is_h1",
            "is_headline",
            "is_candidate",
            "is_common",
            "is_kept",
            "is_sure",
        )
    ]
)
_SLOT_SUMS = ("words", "repeated", "in_article", "in_body", "common_in_body")


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as part of a site's template.

    A repeat is ``min_tokens`` or more tags and words found on ``min_pages`` distinct pages. Inside a marked article,
    where authors also repeat themselves, ``min_pages_in_article`` applies instead. A block is dropped if
    ``min_covered`` of its words are in repeats found on ``min_page_share`` of the pages. It is also dropped if
    ``min_covered`` of all words in its template slot are in any repeats, which catches rotating adverts and teasers.

    Each suffix array holds at most ``group_pages`` pages. This bounds memory without affecting the output, since
    all counts and ratios are computed over the whole host.
    """

    min_tokens: int = 6
    min_pages: int = 2
    min_pages_in_article: int = 5
    min_page_share: float = 0.7
    min_covered: float = 0.7
    group_pages: int = 256


def _find_teasers(blocks: list[Block]) -> set[int]:
    """Return the ids of teasers: articles, other than the longest, that start with a link outside an ``h1``."""
    lengths, first_blocks = Counter(), {}
    for block in blocks:
        if block.place.article and block.place.zone == CONTENT:
            lengths[block.place.article] += len(block.text)
            first_blocks.setdefault(block.place.article, block)
    candidates = (
        first_blocks[article_id] for article_id, _ in lengths.most_common()[1:]
    )
    return {
        block.place.article
        for block in candidates
        if block.is_link and block.place.tag != "h1"
    }


def _candidate_block_mask(blocks: list[Block]) -> list[bool]:
    """Flag candidate article blocks: those in the best-marked region, or all non-link content if none is marked."""
    best_mark = max(
        (block.place.mark for block in blocks if block.place.zone == CONTENT),
        default=UNMARKED,
    )
    teasers = _find_teasers(blocks)
    return [
        block.place.zone == CONTENT
        and block.place.article not in teasers
        and (block.place.mark == best_mark or block.place.is_headline)
        and not (block.is_link and best_mark == UNMARKED)
        for block in blocks
    ]


def _build_layout(
    pages: list[list[Block]], hosts: list[int]
) -> tuple[np.ndarray, np.ndarray, list[str], TokenizedTexts]:
    """Return the block layout, a negative article hash per page, two lines per block (tags, text) and their tokens."""
    records, article_hashes = [], []
    for page_idx, (blocks, host) in enumerate(zip(pages, hosts)):
        candidate_mask = _candidate_block_mask(blocks)
        article = "\n".join(
            [str(host), *(block.text for block in compress(blocks, candidate_mask))]
        )
        article_hashes.append(~(xxh3_64_intdigest(article.encode()) >> 1))
        for block, is_candidate in zip(blocks, candidate_mask):
            place = block.place
            flags = place.tag == "h1", place.is_headline, is_candidate
            records.append(
                (
                    host,
                    host ^ place.slot,
                    page_idx,
                    place.mark,
                    block.shared_depth,
                    len(block.text),
                    *flags,
                )
            )
    layout = np.zeros(len(records), _LAYOUT)
    field_names = (
        "host",
        "slot",
        "page",
        "mark",
        "shared_depth",
        "chars",
        "is_h1",
        "is_headline",
        "is_candidate",
    )
    for name, values in zip(field_names, zip(*records)):
        layout[name] = values
    lines = [
        line
        for blocks in pages
        for block in blocks
        for line in (block.lead, block.text)
    ]
    tokens = TokenizedTexts.of(pa.array(lines, pa.string()))
    layout["tags"], layout["words"] = tokens.sizes[::2], tokens.sizes[1::2]
    return layout, np.array(article_hashes, np.int64), lines, tokens


def _page_sizes(layout: np.ndarray, pages: int) -> np.ndarray:
    return np.bincount(layout["page"], layout["tags"] + layout["words"], pages).astype(
        np.int64
    )


def _in_article(layout: np.ndarray) -> np.ndarray:
    return layout["is_candidate"] & (layout["mark"] != UNMARKED)


def _annotate_repeats(
    layout: np.ndarray,
    page_freqs: np.ndarray,
    host_page_counts: np.ndarray,
    rules: BoilerplateConfig,
) -> None:
    """Set each block's repeated word count, and whether it is covered by repeats common across the host."""
    sizes = np.column_stack([layout["tags"], layout["words"]])
    offsets = sizes_to_offsets(sizes.ravel())
    min_pages = np.where(
        layout["mark"] != UNMARKED, rules.min_pages_in_article, rules.min_pages
    )

    def count_covered_words(thresholds: np.ndarray) -> np.ndarray:
        return row_sums(
            page_freqs >= np.repeat(thresholds, sizes.sum(axis=1)), offsets
        )[1::2]

    common_counts = count_covered_words(
        np.maximum(min_pages, rules.min_page_share * host_page_counts[layout["page"]])
    )
    layout["repeated"], layout["is_common"] = (
        count_covered_words(min_pages),
        common_counts >= rules.min_covered * layout["words"],
    )


def _select_headline_blocks(page: np.ndarray, headline_idx: int) -> np.ndarray:
    """Flag the kept blocks in the innermost element containing the headline and most of the other kept text.

    If its slots recur outside it, such as in later sections, the selection widens to the element containing those too.
    """
    depths = page["shared_depth"]
    slots = page["slot"]
    is_kept = page["is_kept"]
    before = np.minimum.accumulate(depths[headline_idx:0:-1])
    after = np.minimum.accumulate(depths[headline_idx + 1 :])
    shared_depths = np.concatenate([before[::-1], [depths.max()], after])
    char_counts = is_kept * page["chars"]
    char_counts[headline_idx] = 0
    cumulative_chars = np.cumsum(np.bincount(shared_depths, char_counts))
    is_inside = is_kept & (
        shared_depths >= np.searchsorted(cumulative_chars, cumulative_chars[-1] / 2)
    )
    return is_kept & (
        shared_depths >= shared_depths[is_kept & np.isin(slots, slots[is_inside])].min()
    )


def _article_slots(page: np.ndarray) -> tuple[set[int], set[int]]:
    """Return a page's likely article slots, and those that are certain because the article starts with them.

    If there is no headline, or the markup identifies the article, both sets contain the slots of all kept blocks.
    """
    slots = page["slot"]
    kept_indices = np.flatnonzero(page["is_kept"])
    headline_indices = kept_indices[page["is_h1"][kept_indices]]
    if not len(headline_indices) or ARTICLE in page["mark"][kept_indices]:
        return set(slots[kept_indices].tolist()), set(slots[kept_indices].tolist())
    leading_indices = kept_indices[kept_indices >= headline_indices[0]][:2]
    return set(slots[_select_headline_blocks(page, headline_indices[0])].tolist()), set(
        slots[leading_indices].tolist()
    )


def _template_mask(layout: np.ndarray, in_repeated_slot: np.ndarray) -> np.ndarray:
    return (layout["is_common"] | in_repeated_slot) & ~layout["is_headline"]


def _vote_on_slots(
    layout: np.ndarray, is_template: np.ndarray, is_near_duplicate: np.ndarray
) -> Counter:
    """Mark the provisionally kept blocks and return votes per slot: +1 per page outside the article, -1 inside.

    Voting preserves the body of a short article, and drops comments even when they are longer than their article.
    Articles that share most of their words are near duplicates and are left for deduplication to remove.
    """
    layout["is_kept"] = (layout["is_candidate"] & ~is_template) | (
        _in_article(layout) & is_near_duplicate
    )
    votes = Counter()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(layout["page"])), len(layout)]
    ):
        page = layout[start:end]
        likely_slots, certain_slots = _article_slots(page)
        votes.update(set(page["slot"][page["is_kept"]].tolist()) - likely_slots)
        votes.subtract(likely_slots)
        page["is_sure"] = [slot in certain_slots for slot in page["slot"].tolist()]
    return votes


def _assemble_articles(
    layout: np.ndarray, lines: list[str], excluded_slots: list[int], pages: int
) -> list[str]:
    """Concatenate each page's kept blocks, skipping those in ``excluded_slots`` unless flagged ``is_sure``."""
    is_included = layout["is_kept"] & (
        layout["is_sure"] | ~np.isin(layout["slot"], np.array(excluded_slots, np.int64))
    )
    texts = [[] for _ in range(pages)]
    for page_idx, text in compress(
        zip(layout["page"].tolist(), lines[1::2]), is_included
    ):
        texts[page_idx].append(text)
    return list(map("\n".join, texts))


def extract_host_texts(pages: list[list[Block]], rules: BoilerplateConfig) -> list[str]:
    """Return the main text of each page of a single host. Pages with the same article are counted once."""
    layout, owners, lines, tokens = _build_layout(pages, [0] * len(pages))
    distinct_owners, owners = np.unique(owners, return_inverse=True)
    sizes = _page_sizes(layout, len(pages))
    page_indices = np.arange(len(pages))
    token_stream = np.insert(
        tokens.codes, np.cumsum(sizes), len(tokens.vocabulary) + page_indices
    )
    page_freqs = count_repeat_owners(
        token_stream, owners[sizes_to_row_indices(sizes + 1)], rules.min_tokens
    )
    _annotate_repeats(
        layout,
        np.delete(page_freqs, np.cumsum(sizes) + page_indices),
        np.full(len(pages), len(distinct_owners)),
        rules,
    )

    slots = np.unique(layout["slot"], return_inverse=True)[1]
    is_repeated = np.bincount(
        slots, layout["repeated"]
    ) >= rules.min_covered * np.bincount(slots, layout["words"])
    is_template = _template_mask(layout, is_repeated[slots])
    article_words = layout["words"] * _in_article(layout)
    votes = _vote_on_slots(
        layout, is_template, 2 * article_words[is_template].sum() > article_words.sum()
    )
    return _assemble_articles(
        layout, lines, [slot for slot, count in votes.items() if count > 0], len(pages)
    )


def _one_row(**values: object) -> Columns:
    return {name: [value] for name, value in values.items()}


def _deserialize_layout(data: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(decompress_bytes(data)), _LAYOUT)


def _parse_batches(
    parts: Iterator[pa.RecordBatch], rules: BoilerplateConfig, most_chars: int
) -> Iterator[Columns]:
    """Parse pages from any hosts and yield one row per batch, each sized to fit one suffix array."""
    rows = chain.from_iterable(part.to_pylist() for part in parts)
    while True:
        keys, pages, num_chars = [], [], 0
        while (
            len(pages) < rules.group_pages
            and num_chars < most_chars
            and (row := next(rows, None))
        ):
            keys.append((row["page_id"], row["url"], row["host"]))
            pages.append(parse_blocks(row["text"]))
            num_chars += (
                sum(len(block.lead) + len(block.text) for block in pages[-1])
                + len(row["url"] or "")
                + 1
            )
        if not pages:
            return
        page_ids, urls, hosts = map(list, zip(*keys))
        layout, owners, lines, tokens = _build_layout(pages, hosts)
        index = build_batch_index(
            lines,
            tokens,
            _page_sizes(layout, len(pages)),
            np.array(hosts),
            owners,
            rules.min_tokens,
        )
        yield _one_row(
            page_ids=page_ids,
            urls=urls,
            layout=compress_bytes(layout.tobytes()),
            tokens=len(tokens.codes),
            **index,
        )


def _annotate_batch_repeats(batch: dict, rules: BoilerplateConfig) -> Columns:
    layout = _deserialize_layout(batch["layout"])
    _annotate_repeats(layout, *count_host_pages(batch, rules.min_tokens), rules)
    article_words = layout["words"] * _in_article(layout)
    body_words = article_words * ~layout["is_headline"]
    slots, first_indices, slot_indices = np.unique(
        layout["slot"], return_index=True, return_inverse=True
    )
    counts = (
        layout["words"],
        layout["repeated"],
        article_words,
        body_words,
        body_words * layout["is_common"],
    )
    sums = (
        np.bincount(slot_indices, count).astype(np.int64).tolist() for count in counts
    )
    slot_stats = list(
        zip(slots.tolist(), layout["host"][first_indices].tolist(), *sums)
    )
    return _one_row(
        batch=batch["batch"], text=compress_bytes(layout.tobytes()), sums=slot_stats
    )


def _classify_slots(sums: DataFrame, rules: BoilerplateConfig) -> DataFrame:
    """Return the slots covered by repeats across their host, and those of hosts whose articles are near duplicates."""
    slots = sums.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in _SLOT_SUMS)
    )
    slots = slots.withColumn(
        "is_repeated", col("repeated") >= rules.min_covered * col("words")
    )
    template_words = when(col("is_repeated"), col("in_body")).otherwise(
        col("common_in_body")
    )
    hosts = slots.groupBy("host").agg(
        (2 * F.sum(template_words) > F.sum("in_article")).alias("is_copied")
    )
    flagged_slots = lookup(slots, checkpoint_to_storage(hosts, "hosts"), "host").filter(
        "is_repeated OR is_copied"
    )
    return flagged_slots.select("slot", "is_repeated", "is_copied")


def _vote_on_batch_slots(batch: dict) -> Columns:
    layout = _deserialize_layout(batch["text"])

    def has_slot_flag(flag: str) -> np.ndarray:
        slots = [row["slot"] for row in batch["verdicts"] or () if row[flag]]
        return np.isin(layout["slot"], np.array(slots, np.int64))

    votes = _vote_on_slots(
        layout,
        _template_mask(layout, has_slot_flag("is_repeated")),
        has_slot_flag("is_copied"),
    )
    return _one_row(
        batch=batch["batch"],
        layout=compress_bytes(layout.tobytes()),
        votes=list(votes.items()),
    )


def _extract_batch_texts(batch: dict) -> Columns:
    excluded_slots = [row["slot"] for row in batch["beside"] or ()]
    texts = _assemble_articles(
        _deserialize_layout(batch["layout"]),
        get_batch_lines(batch),
        excluded_slots,
        len(batch["urls"]),
    )
    return {"page_id": batch["page_ids"], "url": batch["urls"], "text": texts}


def _extract_in_batches(
    pages: DataFrame, rules: BoilerplateConfig, buckets: int
) -> DataFrame:
    """Batched ``extract_host_texts`` for hosts of any size. Spark aggregates batch counts per host between steps."""
    schema = f"page_ids array<bigint>, urls array<string>, layout binary, tokens bigint, {INDEXED}"
    batches = map_batches(
        pages, partial(_parse_batches, rules=rules, most_chars=_MOST_CHARS), schema
    )
    batches = batches.withColumns(
        {"batch": monotonically_increasing_id(), "text_bytes": octet_length("text")}
    )
    # The upper bits of a monotonically increasing id hold the id of the partition that generated it.
    task_key = bucket_key(pages.sparkSession, shiftright("batch", 33), buckets)
    batches = materialize_bucketed(
        batches.withColumn("task", task_key), "task", buckets, "page-batches"
    )
    sizes = (
        size or 0 for size in batches.agg(F.sum("tokens"), F.sum("text_bytes")).first()
    )
    repeats = count_repeats(
        batches.drop("page_ids", "urls", "layout"), task_key, *sizes, rules.min_tokens
    )

    with_repeats = join_to_bucketed_batches(
        batches.drop("page_ids", "urls", "owners"), repeats, task_key
    )
    fields = ", ".join(f"{name}: bigint" for name in ("slot", "host", *_SLOT_SUMS))
    schema = f"batch bigint, text binary, sums array<struct<{fields}>>"
    annotated = checkpoint_to_storage(
        map_batch_rows(
            with_repeats, lambda batch: _annotate_batch_repeats(batch, rules), schema
        ),
        "measured-blocks",
    )
    sums = annotated.select("batch", inline("sums"))
    slot_flags = collect_by_batch(
        sums, _classify_slots(sums, rules), "slot", "verdicts"
    )

    schema = (
        "batch bigint, layout binary, votes array<struct<slot: bigint, vote: bigint>>"
    )
    with_flags = annotated.drop("sums").join(slot_flags.hint("merge"), "batch", "left")
    with_votes = checkpoint_to_storage(
        map_batch_rows(with_flags, _vote_on_batch_slots, schema), "kept-blocks"
    )
    votes = with_votes.select("batch", inline("votes"))
    excluded_slots = (
        votes.groupBy("slot")
        .agg(F.sum("vote").alias("vote"))
        .filter("vote > 0")
        .select("slot")
    )
    with_layout = join_to_bucketed_batches(
        batches.select("task", "batch", "page_ids", "urls", "text"),
        with_votes.drop("votes"),
        task_key,
    )
    return map_batch_rows(
        join_to_bucketed_batches(
            with_layout,
            collect_by_batch(votes, excluded_slots, "slot", "beside"),
            task_key,
        ),
        _extract_batch_texts,
        _TEXTS,
    )


def _extract_host(rows: Iterator[dict], rules: BoilerplateConfig) -> Iterator[tuple]:
    page_ids, urls, pages = zip(
        *((row["page_id"], row["url"], parse_blocks(row["text"])) for row in rows)
    )
    return zip(page_ids, urls, extract_host_texts(list(pages), rules))


def extract_main_text(
    pages: DataFrame, rules: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in page order, one per line) for every row.

    Character references are decoded and whitespace within a block is collapsed to one space. A null ``html``, or
    one without an article, yields an empty text. Pages without a host are compared with each other. Duplicate rows
    and pages do not count as evidence of a template, and each keeps its text. Other columns are ignored.

    Hosts that fit in one suffix array are processed in a single task and larger ones in batches, with the same result.
    """
    host = lower(regexp_extract(sanitize_text("url"), _HOST, 1))
    pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("text"),
        xxhash64(host).alias("host"),
    )
    total_bytes = F.sum(octet_length("text") + coalesce(octet_length("url"), lit(0)))
    hosts = pages.groupBy("host").agg(
        ((F.count("*") > rules.group_pages) | (total_bytes > _MOST_CHARS)).alias(
            "is_large"
        )
    )
    large_hosts = checkpoint_to_storage(
        hosts.filter("is_large").select("host"), "large-hosts"
    )
    small_host_pages = (
        lookup(pages, large_hosts, "host", "anti")
        .repartition("host")
        .sortWithinPartitions("host")
    )
    texts = map_runs(
        small_host_pages, "host", lambda rows: _extract_host(rows, rules), _TEXTS
    )
    if large_hosts.isEmpty():
        return texts
    return texts.union(
        _extract_in_batches(
            lookup(pages, large_hosts, "host", "semi"),
            rules,
            bucket_count_for_scan(pages),
        )
    )
