"""Tests for the corpus pipeline. All documents, including their insults and credentials, are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerstar.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import token_ids
from tests.support import rows


def write_tables(spark, folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_changes_only_its_target_documents(spark, tmp_path, monkeypatch):
    benchmark_text = random_text("item", 30)
    secret = f"api_key={'Zx9' * 6}"
    texts = [
        (doc_id, random_text(doc_id, 200)) for doc_id in range(20)
    ] + EDGE_CASE_DOCS
    texts += [
        (20, f"{random_text(20, 100)} you 1d10t, m0ron and l0ser"),
        (21, random_text(1, 200)),
        (22, f"{random_text(2, 200)} more"),
        (23, f"{random_text(23, 100)} {benchmark_text} {random_text(-23, 100)}"),
        (24, f"{random_text(24, 50)} {secret} end"),
    ]
    documents = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=[(0, 1, 0)],
        benchmark=[(1, benchmark_text)],
    )
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert tuple(docs.columns) == corpus_pipeline.COLUMNS
            stage_inputs.append(rows(docs))
            return stage(
                spark,
                with_conflicting_columns(
                    docs, "score", "leaks", "key", "n_secrets", "ids"
                ),
                sf_dir,
            )

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)

    changed_ids = [
        {row[0] for row in set(before) - set(after)}
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert changed_ids == [{20}, {21, 22, -1, -2}, {23}, {24}]
    assert [len(docs) - len(texts) for docs in stage_inputs] == [0, -1, -6, -7, -7]
    redacted = f"{random_text(24, 50)} api_key=[SECRET] end"
    assert (24, redacted, None, "web", len(redacted)) in stage_inputs[-1]
    packed_tokens = np.frombuffer(
        b"".join(ids for (ids,) in rows(pieces_df, "ids")), "<u4"
    )
    assert np.array_equal(
        np.sort(packed_tokens),
        np.sort(np.concatenate(token_ids([row[1] for row in stage_inputs[-1]]))),
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def fail(spark, docs, sf_dir):
        raise InterruptedError

    texts = [
        random_text(1, 80),
        random_text(1, 80),
        random_text(2, 80),
        "you idiot, moron and loser",
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(spark, tmp_path, documents=documents)
    target = str(tmp_path / "corpus")
    real_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, data_dir, target)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + real_stages[2:])
    corpus_pipeline.main([data_dir, target])
    _, counts, output_dirs = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert counts == ("3", "2", "2", "2", "2")
    assert rows(spark.read.parquet(output_dirs[-1]), "doc_id") == [(0,), (2,)]
    with pytest.raises(ValueError, match="a target of its own"):
        corpus_pipeline.publish(spark, write_tables(spark, tmp_path / "other"), target)


def test_empty_tables(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path))) == []
