"""A weakly supervised quality classifier that requires no labelled documents.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation over the
vote pattern counts (Dawid and Skene, 1979) estimates each function's accuracy and each pattern's
probability of being good. These soft labels train a linear scorer on hashed text features, which
also scores documents on which every function abstains. Document text is never shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    flatten,
    list_offsets,
    row_sums,
    offsets_to_row_indices,
    to_list_array,
    to_numpy,
)
from stowline.llm.documents import (
    bounded_sample,
    doc_id,
    map_text_column,
    map_documents,
    text,
)
from stowline.llm.fitting import log_loss, minimize, sigmoid
from stowline.llm.quality_signals import (
    BAD,
    FEATURE_BUCKETS,
    GOOD,
    LABELLING_FUNCTIONS,
    VOTES,
    TextSignals,
    decode_votes,
)
from stowline.llm.words import utf8_bytes
from stowline.operators.frames import top_n_per_group
from stowline.scratch import materialize

# Prior pseudo-counts of correct and incorrect votes per labelling function, on [bad, good] documents.
PRIOR_RIGHT = np.array([3.0, 3.9])
PRIOR_WRONG = np.array([1.0, 0.1])


class LabelModel(NamedTuple):
    """The prior for the good class, and each labelling function's accuracy on bad and good documents."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of votes, ignoring abstentions."""
        accuracy_on_bad, accuracy_on_good = self.accuracies.T
        good_evidence = (votes == GOOD) @ np.log(
            accuracy_on_good / (1 - accuracy_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(accuracy_on_bad / (1 - accuracy_on_good))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - bad_evidence
        )


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, signals: TextSignals) -> np.ndarray:
        features, values, offsets = signals.hashed_features()
        margins = row_sums(self.weights[features] * values, offsets) + self.bias
        return np.where(signals.lengths > 0, sigmoid(margins), 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the scorer's ``score`` and the label model's ``posterior`` for each row.

    Both range from 0 to 1 (higher is better) and depend only on the text. Null texts and texts
    with no words score 0.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        signals = TextSignals(texts)
        return ids, model.score(signals), model.labels.posterior(signals.votes())

    return map_documents(
        docs, score_batch, "doc_id long, score double, posterior double"
    )


def filter_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose quality score is at least ``threshold``."""
    score = map_text_column(
        lambda texts: pa.array(model.score(TextSignals(texts))), "double"
    )
    return docs.filter(score >= threshold)


def train_quality_model(
    docs: DataFrame, max_documents: int = 10_000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Fit the label model on all ``docs``, then train the scorer on a sample.

    The sample contains at most ``max_documents`` untruncated texts, totalling at most ``max_bytes``.
    """
    votes_df = materialize(
        map_documents(
            docs, _compute_vote_patterns, "doc_id long, size long, pattern long"
        )
    )
    # Safe to collect: one row per vote pattern, so at most 3 ** len(LABELLING_FUNCTIONS) rows.
    pattern_counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    labels = fit_label_model(
        decode_votes(to_numpy(pattern_counts["pattern"])),
        to_numpy(pattern_counts["count"]),
    )

    eligible_df = votes_df.filter(F.col("size").between(1, max_bytes // 16)).select(
        "doc_id", "size"
    )
    sample_keys_df = bounded_sample(eligible_df, max_documents)
    cumulative_bytes = F.sum("size").over(
        Window.orderBy(F.xxhash64("doc_id", "size"), "doc_id")
    )
    sample_keys_df = sample_keys_df.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    texts = docs.select(doc_id().alias("doc_id"), text().alias("text"))
    texts = texts.withColumn("size", F.octet_length("text").cast("long"))
    sample_df = texts.join(F.broadcast(sample_keys_df), ["doc_id", "size"], "left_semi")
    schema_ddl = "doc_id long, target double, features array<int>, values array<float>"
    examples_df = map_documents(
        top_n_per_group(sample_df, ["doc_id"], ["text"], 1),
        partial(_build_training_examples, labels=labels),
        schema_ddl,
    )
    return QualityModel(labels, *_fit_scorer(examples_df.toArrow().sort_by("doc_id")))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Run expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``."""
    bad_votes = (votes == BAD).T
    good_votes = (votes == GOOD).T
    # Initialise by halving the posterior for each BAD vote. This also fixes which class is good.
    posterior = 0.5 ** bad_votes.sum(axis=0)
    for _ in range(max_iter):
        bad_counts = (1 - posterior) * counts
        good_counts = posterior * counts
        correct = (
            np.column_stack([bad_votes @ bad_counts, good_votes @ good_counts])
            + PRIOR_RIGHT
        )
        incorrect = (
            np.column_stack([good_votes @ bad_counts, bad_votes @ good_counts])
            + PRIOR_WRONG
        )
        model = LabelModel(
            (good_counts.sum() + 2) / (counts.sum() + 3),
            correct / (correct + incorrect),
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-7):
            break
    return model


def _compute_vote_patterns(ids: pa.Array, texts: pa.Array) -> tuple:
    patterns = TextSignals(texts).votes() @ VOTES ** np.arange(len(LABELLING_FUNCTIONS))
    return ids, np.diff(utf8_bytes(texts)[1]), patterns


def _build_training_examples(
    ids: pa.Array, texts: pa.Array, labels: LabelModel
) -> tuple:
    signals = TextSignals(texts)
    features, values, offsets = signals.hashed_features()
    target = labels.posterior(signals.votes())
    return (
        ids,
        target,
        to_list_array(features, offsets),
        to_list_array(values.astype(np.float32), offsets),
    )


def _fit_scorer(
    examples: pa.Table, l2_penalty: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression to the soft labels and return its weights and bias."""
    features = flatten(examples["features"])
    values = flatten(examples["values"])
    offsets = list_offsets(examples["features"])
    targets = to_numpy(examples["target"])
    rows = offsets_to_row_indices(offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = row_sums(params[features] * values, offsets) + params[-1]
        errors = sigmoid(margins) - targets
        weight_gradient = np.bincount(features, errors[rows] * values, FEATURE_BUCKETS)
        loss = log_loss(margins, targets) + l2_penalty / 2 * (params @ params)
        return loss, np.append(weight_gradient, errors.sum()) + l2_penalty * params

    params = minimize(objective, np.zeros(FEATURE_BUCKETS + 1))
    return params[:-1].astype(np.float32), float(params[-1])
