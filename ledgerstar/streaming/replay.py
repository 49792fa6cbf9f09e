"""Replay archived feeds through streaming flows for backfills and drills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerstar.feed.dictionary import BankLookup, publish_dictionary, read_bank_lookup
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import new_scratch_path
from ledgerstar.sinks.store import Store
from ledgerstar.sources.archive import split_into_batches
from ledgerstar.streaming.audit import AuditPollFlow
from ledgerstar.streaming.transactions import FeedFlow, TransactionFlow

DEFAULT_NUM_BATCHES = 2
DEFAULT_NUM_POLLS = 3


def new_scratch_locations(spark: SparkSession) -> tuple[str, str]:
    """Return new scratch paths for a flow's target and checkpoints."""
    root = new_scratch_path(spark, "flow")
    return f"{root}/target", f"{root}/progress"


def split_by_arrival(
    lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split archived transaction lines into consecutive batches by arrival time."""
    return split_into_batches(lines, "recibido", num_batches)


def split_by_id(
    audit: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split an archived audit log into consecutive batches by run ID."""
    return split_into_batches(audit, "id_ejecucion", num_batches)


def replay(flow: FeedFlow, batches: Sequence[DataFrame]) -> FeedFlow:
    """Start ``flow`` and feed it ``batches`` in order, waiting for each to be written before publishing the next.

    Use this instead of ``run_to_end`` when arrival order matters, since archived files may not preserve it.
    """
    with flow.start(interval_seconds=0):
        for staging_dir in run_concurrently(
            flow.spark, *(partial(flow.inbox.draft, batch) for batch in batches)
        ):
            flow.inbox.admit(staging_dir)
            flow.catch_up()
    return flow


def create_archive_poller(
    audit: DataFrame, target: str, progress: str, num_polls: int = DEFAULT_NUM_POLLS
) -> AuditPollFlow:
    """Create a polling flow that consumes an archived audit log in approximately ``num_polls`` polls."""
    min_id, max_id = audit.agg(F.min("id_ejecucion"), F.max("id_ejecucion")).first()
    ids_per_poll = None if min_id is None else -((min_id - max_id - 1) // num_polls)
    return AuditPollFlow(
        audit.sparkSession, lambda: audit, target, progress, ids_per_poll=ids_per_poll
    )


def replay_with_dictionary_versions(
    lines: DataFrame, versions: Sequence[BankLookup], cutover_times: Sequence[datetime]
) -> DataFrame:
    """Ingest archived ``lines``, enriching each with the bank lookup version in effect when it was received.

    ``cutover_times`` lists, in ascending order, when each subsequent version took effect. The versions are
    published sequentially to the same location while a single stream keeps running.
    """
    spark = lines.sparkSession
    lookup_store = Store(spark, new_scratch_path(spark, "dictionary"))
    source_path = new_scratch_path(spark, "inbox")
    flow = TransactionFlow(
        spark,
        source_path,
        *new_scratch_locations(spark),
        dictionary=lambda: read_bank_lookup(lookup_store),
    )
    with flow.start(interval_seconds=0):
        for version, valid_to in zip(versions, (*cutover_times, None), strict=True):
            is_before_cutover = col("recibido") < valid_to if valid_to else lit(True)
            _, staging_dir = run_concurrently(
                spark,
                partial(publish_dictionary, lookup_store, version, allow_empty=True),
                partial(flow.inbox.draft, lines.filter(is_before_cutover)),
            )
            flow.inbox.admit(staging_dir)
            flow.catch_up()
            lines = lines.filter(~is_before_cutover)
    return flow.read()
