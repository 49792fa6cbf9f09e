"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels and benchmark
tables. Every stage except the last returns the ``documents`` schema. ``run`` returns the final DataFrame, while
``publish`` (called when this file is run as a script) persists the output of each stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from ledgerstar.llm.batches import checkpoint_to_storage
from ledgerstar.llm.decontamination import find_leaks
from ledgerstar.llm.near_duplicates import drop_near_duplicates
from ledgerstar.llm.packing import PIECE_SCHEMA, pack_documents
from ledgerstar.llm.secret_scan import learn_formats, redact_secrets
from ledgerstar.llm.tables import SCHEMAS, read_table
from ledgerstar.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from ledgerstar.session import build_session
from ledgerstar.sinks.store import Store, Table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``. Null and empty texts are kept."""
    lexicon = learn_lexicon(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, lexicon)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return (
        find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
        .filter("NOT contaminated")
        .select(*COLUMNS)
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents. Other rows are unchanged."""
    redacted = redact_secrets(docs, learn_formats(docs))
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence pieces with their token IDs. A null or empty text yields one EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs


def get_stage_table(name: str) -> Table:
    """Return the table that ``publish`` writes the named stage's output to."""
    return Table(
        name,
        (
            f"{PIECE_SCHEMA}, ids_crc32 bigint"
            if name == "packing"
            else SCHEMAS["documents"]
        ),
    )


def publish(spark: SparkSession, data_dir: str, target: str) -> dict[str, int]:
    """Write each stage's output to a table in the store at ``target`` and return the row count per stage.

    A table is committed only when its stage completes. Rerunning resumes after the last completed stage, so changed
    inputs need a new target. Raises ``ValueError`` if ``target`` was built from a different ``data_dir``.
    """
    store = Store(spark, target)
    docs = read_table(spark, data_dir, "documents")
    if (source_dir := store.latest().notes.get("data_dir", data_dir)) != data_dir:
        raise ValueError(
            f"{target} was made from {source_dir}; {data_dir} needs a target of its own"
        )
    for name, stage in STAGES:
        table = get_stage_table(name)
        if not store.latest().holds(table):
            with store.publish() as release:
                write_result = release.replace(table, stage(spark, docs, data_dir))
                release.notes |= {"data_dir": data_dir, name: write_result.rows}
        docs = store.read(table)
    metadata = store.latest().notes
    return {name: metadata[name] for name, _ in STAGES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``publish`` from the command line and print each stage's row count and Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target",
        help="where the results are kept; give it again to go on with a stopped run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    row_counts = publish(spark, args.data_dir, args.target)
    snapshot = Store(spark, args.target).latest()
    for name, count in row_counts.items():
        print(name, count, *snapshot.paths(get_stage_table(name)), sep="\t")


if __name__ == "__main__":
    main()
