"""A linear-chain conditional random field (CRF) with two tags, ``PLAIN`` and ``MARKED``.

Sequences are concatenated into one token array and processed as a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stowline.llm.fitting import minimize

# Rows of the transition matrix: after a plain token, after a marked token, and at sequence start.
PLAIN, MARKED, START = 0, 1, 2
# Scores are clipped to this magnitude so that the product of two potentials cannot overflow.
SCORE_LIMIT = 60.0


class LinearChainCRF(NamedTuple):
    """The emission weight of each hashed feature for the marked tag, and the transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1, dtype=np.float64)

    def marginals(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each token is marked, given its whole sequence."""
        return forward_backward(scores, offsets, self.transitions)[0][:, MARKED].sum(
            axis=0
        )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals ``[previous tag, tag, token]`` and the total log partition."""
    potentials = np.repeat(np.exp(transitions[:START, :, None]), len(scores), axis=2)
    # A sequence's first token ignores the previous tag, which keeps the sequences independent.
    potentials[:, :, offsets[:-1][np.diff(offsets) > 0]] = np.exp(transitions[START])[
        :, None
    ]
    potentials[:, MARKED] *= np.exp(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT))
    forward, backward = _compute_messages(potentials)
    potentials *= forward[:, None]
    log_partition = np.log(potentials.sum(axis=(0, 1))).sum()
    potentials *= backward
    potentials /= potentials.sum(axis=(0, 1))
    return potentials, float(log_partition)


def _compute_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the normalized forward and backward messages for each token with a parallel scan.

    Multiply adjacent potentials in pairs, recurse on the half-length chain, then propagate its
    messages within each pair. The number of array operations is logarithmic in the length.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.full((2, length), 0.5), np.full((2, length), 0.5)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    if length % 2:
        right = np.concatenate([right, np.ones((2, 2, 1))], axis=2)
    paired = left[:, :1] * right[0] + left[:, 1:] * right[1]
    paired /= paired.sum(axis=(0, 1))
    pair_fwd, pair_bwd = _compute_messages(paired)
    forward, backward = np.empty((2, 2, 2 * pair_fwd.shape[1]))
    forward[:, 0::2], backward[:, 1::2] = pair_fwd, pair_bwd
    odd_fwd = pair_fwd[0] * left[0] + pair_fwd[1] * left[1]
    even_bwd = right[:, 0] * pair_bwd[0] + right[:, 1] * pair_bwd[1]
    forward[:, 1::2], backward[:, 0::2] = odd_fwd / odd_fwd.sum(
        axis=0
    ), even_bwd / even_bwd.sum(axis=0)
    return forward[:, :length], backward[:, :length]


def fit_crf(
    features: np.ndarray,
    codes: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    num_buckets: int,
    penalty: float = 0.3,
) -> LinearChainCRF:
    """Maximize the L2-penalized likelihood of ``tags``. Token ``i`` has ``features[codes[i]]``."""
    used_buckets, feature_idx = np.unique(features, return_inverse=True)
    feature_idx, tags = feature_idx.reshape(features.shape), tags.astype(np.int64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    previous_tags = np.roll(tags, 1)
    previous_tags[starts] = START
    observed = np.bincount(2 * previous_tags + tags, minlength=6).reshape(3, 2)
    # The prior strongly favours the plain tag in the absence of evidence.
    prior = np.append(np.tile([0.0, -8.0], 3), np.zeros(len(used_buckets)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:6].reshape(3, 2)
        weights = params[6:]
        deviation = params - prior
        transitions = np.clip(transitions, -SCORE_LIMIT, SCORE_LIMIT)
        scores = np.clip(weights[feature_idx].sum(axis=1), -SCORE_LIMIT, SCORE_LIMIT)[
            codes
        ]
        marginals, log_partition = forward_backward(scores, offsets, transitions)
        start_counts = marginals[:, :, starts].sum(axis=2)
        expected = np.vstack(
            [marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        residuals = np.bincount(
            codes, marginals[:, MARKED].sum(axis=0) - tags, len(feature_idx)
        )
        weight_grad = np.bincount(
            feature_idx.ravel(),
            np.repeat(residuals, feature_idx.shape[1]),
            len(used_buckets),
        )
        loss = log_partition - scores @ tags - (transitions * observed).sum()
        gradient = np.append(expected - observed, weight_grad)
        return (
            loss + penalty / 2 * (deviation @ deviation),
            gradient + penalty * deviation,
        )

    params = minimize(objective, prior)
    weights = np.zeros(num_buckets, np.float32)
    weights[used_buckets] = params[6:]
    return LinearChainCRF(weights, params[:6].reshape(3, 2))
