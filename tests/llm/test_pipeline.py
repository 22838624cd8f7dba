"""Test the effect of each corpus pipeline stage. The insult and email address are fictitious."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stowline.llm import jobs
from stowline.scratch import materialize
from tests.llm.support import make_documents_df, prose, with_conflicting_columns
from tests.support.data import assert_same_rows, make_long_df, rows_of


def write_corpus(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_long_df(spark, "doc_id toxic", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_drops_or_updates_only_expected_rows(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(9)
    texts = {doc_id: prose(rng, 150) for doc_id in range(150)}
    texts |= {
        doc_id: f"Zorkhead! {texts[doc_id]} You zorkhead." for doc_id in range(30)
    }
    texts |= {200: texts[50].upper(), 201: texts[60] + " The end.", 202: None, 203: ""}
    texts |= {204: "Write to kim@example.org today.", 205: prose(rng, 3000)}
    docs = make_documents_df(spark, texts.items()).withColumn(
        "n_chars", F.length("text")
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 150)]
    write_corpus(spark, tmp_path, with_conflicting_columns(docs), labels)

    docs = input_docs = jobs.read(spark, tmp_path)
    redacted = {204: "Write to [EMAIL] today."}
    expected_changes = [(range(30), {}), ([50, 202], {}), ([201], {}), ([], redacted)]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, tmp_path))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_docs.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in texts.items()
        ]
        assert_same_rows(rows_of(docs.select("doc_id", "text", "n_chars")), expected)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tmp_path)
    tokens = defaultdict(list)
    for doc_id, _, ids in sorted(rows_of(pieces.select("doc_id", "piece", "ids"))):
        tokens[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens == {
        doc_id: [*library_tokenizer.encode(text).ids, 0]
        for doc_id, text in texts.items()
    }


def test_edge_case_rows_pass_through_all_stages(
    spark, odd_docs, tmp_path, tokenizer_dir
):
    write_corpus(spark, tmp_path, odd_docs, [(1, None), (4, 0)])
    first_pieces = (
        corpus_pipeline.run(spark, tmp_path).filter("piece = 0").select("doc_id")
    )
    assert_same_rows(
        rows_of(first_pieces),
        [(doc_id,) for doc_id in (2, 3, 4, 5, None, -(2**63), 2**63 - 1)],
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            started_stages.append(doc_id)
            if started_stages == [1, 2, 3]:
                raise InterruptedError
            return materialize(docs.filter(F.col("doc_id") != doc_id))

        return f"without_{doc_id}", stage

    def list_stage_outputs():
        return sorted(
            path.name.partition("-")[0] for path in out_dir.iterdir() if path.is_dir()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3, 4)]
    )
    write_corpus(
        spark,
        tmp_path,
        make_documents_df(spark, [(doc_id, "") for doc_id in range(6)]),
        [(1, 0)],
    )
    out_dir = tmp_path / "out"
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tmp_path, out_dir)
    assert list_stage_outputs() == ["without_2"]

    for _ in range(2):
        assert_same_rows(
            rows_of(corpus_pipeline.run(spark, tmp_path, out_dir)), [(0, ""), (5, "")]
        )
    assert started_stages == [1, 2, 3, 3, 4]
    # Cleanup must not delete the input or the output of an earlier run.
    assert list_stage_outputs() == ["without_2", "without_4"]
    assert jobs.read(spark, tmp_path).count() == 6


def test_empty_input_produces_no_pieces(spark, no_docs, tmp_path, tokenizer_dir):
    write_corpus(spark, tmp_path, no_docs, [(1, 1)])
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
