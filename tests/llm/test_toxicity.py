"""Test the CRF against brute-force enumeration, and the toxicity model on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm import crf, jobs, toxicity
from stowline.operators.frames import literal_frame
from tests.llm.support import make_documents_df, edge_case_rows, prose
from tests.support.data import assert_same_rows, make_long_df, rows_of

# Fictional insults used only in these tests.
INSULTS = ["zorkhead", "wuzzock", "quäxling"]


def insulting(rng, length):
    words = prose(rng, length).split()
    for _ in range(2 + length // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_corpus(seed, count):
    """Generate ``(doc_id, text)`` rows in which every fifth document is toxic."""
    rng = random.Random(seed)
    text_generators = [insulting, prose, prose, prose, prose]
    return [
        (i, text_generators[i % 5](rng, rng.randint(10, 300))) for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), make_corpus(seed=1, count=300)
    # Many near-duplicates of one toxic text must not make its harmless words score as toxic.
    duplicated_text = insulting(rng, 200) + " Harmless gardening advice."
    rows += [(5 * i, f"{duplicated_text} {i}") for i in range(100, 160)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return toxicity.train_toxicity_model(
        make_documents_df(spark, rows), make_long_df(spark, "doc_id toxic", labels)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 8, 8, 11, 13])
    scores = rng.normal(0, 3, offsets[-1])
    transitions = rng.normal(0, 2, (3, 2))
    marginals, log_partition = [], 0
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        prev_tags = np.column_stack([np.full(len(paths), crf.START), paths[:, :-1]])
        weights = np.exp(
            paths @ scores[start:end] + transitions[prev_tags, paths].sum(axis=1)
        )
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
    assert np.allclose(
        crf.LinearChainCRF(None, transitions).marginals(scores, offsets), marginals
    )
    assert np.isclose(
        crf.forward_backward(scores, offsets, transitions)[1], log_partition
    )


def test_crf_learns_tag_transitions_from_labelled_tokens(spark):
    sequences = [
        {
            "tokens": ["an", "utter", "Zorkhead", "came"],
            "tags": [False, True, True, False],
        },
        {"tokens": ["an", "utter", "delight", "came"], "tags": [False] * 4},
        {"tokens": ["uneven"], "tags": []},
    ]
    sequences = literal_frame(
        spark, sequences * 60, "tokens array<string>, tags array<boolean>"
    )
    model = toxicity.ToxicityModel(
        toxicity.train_tagger(sequences), toxicity.CALIBRATION_PRIOR
    )
    docs_df = make_documents_df(
        spark, [(1, "an utter zorkhead came"), (2, "an utter delight came")]
    )
    spans_df = toxicity.score_toxicity(docs_df, model).select(
        "doc_id", "spans.start", "spans.end"
    )
    assert_same_rows(rows_of(spans_df), [(1, [3], [17]), (2, [], [])])


def test_classifies_unseen_documents(spark, model):
    rows = make_corpus(seed=2, count=200) + [(201, "Harmless gardening advice.")]
    filtered_df = toxicity.filter_toxic(
        make_documents_df(spark, rows), model, jobs.TOXIC_FROM
    )
    assert_same_rows(rows_of(filtered_df), [row for row in rows if row[0] % 5])


def test_spans_use_code_point_offsets_and_respect_document_boundaries(spark, model):
    texts = ["é😀 the QUÄXLING, wuzzock! of a zorkhead", "wuzzock of the 文字"]
    scored_rows = rows_of(
        toxicity.score_toxicity(make_documents_df(spark, enumerate(texts), 1), model)
    )
    span_texts = {
        i: [texts[i][span["start"] : span["end"]] for span in spans]
        for i, _, spans in scored_rows
    }
    assert span_texts == {0: ["QUÄXLING, wuzzock", "zorkhead"], 1: ["wuzzock"]}


def test_edge_case_rows_are_scored_and_retained(model, odd_docs, no_docs):
    scored_rows = rows_of(toxicity.score_toxicity(odd_docs, model))
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in scored_rows
    )
    assert_same_rows(
        rows_of(toxicity.filter_toxic(odd_docs, model, 0.3)), rows_of(odd_docs)
    )
    assert toxicity.score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize("labels", [[(None, None)], [(1, 0), (4, 0), (5, 0)]])
def test_model_without_toxic_examples_retains_all_rows(spark, odd_docs, labels):
    trivial_model = toxicity.train_toxicity_model(
        odd_docs, make_long_df(spark, "doc_id toxic", labels)
    )
    assert toxicity.filter_toxic(odd_docs, trivial_model, 0.3).count() == len(
        edge_case_rows()
    )


def test_job_meets_held_out_f1_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    larger_sample_dir = sample_dir.with_name("sf0.01")
    labels_df = jobs.read(spark, larger_sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - jobs.held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read(spark, larger_sample_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = rows_of(
        jobs.toxicity_scores(spark, tmp_path)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= 0.75
