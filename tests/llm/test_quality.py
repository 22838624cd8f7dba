"""Test the label model on labelling functions of known accuracy, and the scorer on holdout data."""

import random

import numpy as np
import pytest

from stowline.llm import jobs, quality
from stowline.llm.quality_signals import ABSTAIN, BAD, GOOD
from tests.llm.support import make_documents_df, edge_case_rows, prose
from tests.support.data import assert_same_rows, rows_of

# Transformations that deliberately corrupt a text to produce low-quality test documents.
CORRUPTIONS = [
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(word for word in words[:10] for _ in range(12)),
    lambda words: " ".join(words[:11] * 15),
]


def make_corpus(seed, count):
    """Generate ``(doc_id, text)`` rows in which every sixth document is corrupted."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(count)]
    texts[::6] = [rng.choice(CORRUPTIONS)(text.split()) for text in texts[::6]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def model(spark):
    return quality.train_quality_model(
        make_documents_df(spark, make_corpus(seed=1, count=900)), max_documents=500
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    is_good = rng.random(60_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(label_model.accuracies, accuracies[:, None], atol=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((label_model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_filters_corrupted_documents_from_holdout_set(spark, model):
    rows = make_corpus(seed=2, count=300)
    filtered_df = quality.filter_low_quality(make_documents_df(spark, rows), model)
    assert_same_rows(rows_of(filtered_df), [row for row in rows if row[0] % 6])


def test_training_and_scoring_handle_edge_case_rows(model, odd_docs, no_docs):
    for fitted_model in (
        model,
        quality.train_quality_model(odd_docs),
        quality.train_quality_model(no_docs),
    ):
        rows = rows_of(quality.score_quality(odd_docs, fitted_model))
        assert len(rows) == len(edge_case_rows())
        assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in rows)
        assert [row.score for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert quality.filter_low_quality(odd_docs, model).columns == odd_docs.columns
    assert quality.score_quality(no_docs, model).isEmpty()


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    larger_sample_dir = sample_dir.with_name("sf0.01")
    labels = jobs.read(spark, larger_sample_dir, "labels")
    rows = rows_of(jobs.quality_scores(spark, larger_sample_dir).join(labels, "doc_id"))
    for label in (0, 1):
        assert (
            np.mean([row.keep == label for row in rows if row.quality == label]) >= 0.93
        )
