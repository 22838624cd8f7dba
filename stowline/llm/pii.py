"""Detect and redact personally identifiable information (PII).

Email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats
are always detected by rules. For other PII, high-recall generators produce overlapping candidates,
boosted trees score them on format and context, and a calibrated per-kind threshold filters them.
Neither detection nor redaction requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import flatten, to_numpy
from stowline.llm.boosting import BoostedTrees, fit_trees
from stowline.llm.documents import (
    arrow_schema,
    bounded_sample,
    map_text_column,
    map_documents,
    text,
)
from stowline.llm.fitting import fit_logistic, sigmoid
from stowline.llm.pii_candidates import (
    NUM_FEATURES,
    KINDS,
    LEARNED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_rule_based_spans,
    extract_features,
    generate_candidates,
)

# Number of candidates scored per batch.
SCORING_BATCH = 4096
# One in this many texts is held out from tree training and used for calibration.
CALIBRATION_FOLDS = 4


class PIIDetector(NamedTuple):
    """Boosted trees, their calibration slope and intercept, and a threshold per learned kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)


def detect_pii(docs: DataFrame, detector: PIIDetector) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by ``KINDS`` order and start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``, which is 1 for rule-based kinds. Null or empty texts have no spans.
    """

    def detect_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        spans = [[] for _ in range(len(texts))]
        for row, _, span_probs in _detect_spans(detector, texts):
            sorted_spans = sorted(
                span_probs, key=lambda span: (KINDS.index(span.kind), span.start)
            )
            spans[row] = [(*span, span_probs[span]) for span in sorted_spans]
        return ids, spans

    spans_type = (
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    return map_documents(docs, detect_batch, f"doc_id long, spans {spans_type}")


def redact(
    docs: DataFrame, detector: PIIDetector, length_column: str | None = None
) -> DataFrame:
    """Return ``docs`` with each PII span replaced by a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null texts stay null.
    If ``length_column`` exists in ``docs``, it is updated for every text that was redacted.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, content, span_probs in _detect_spans(detector, texts):
            redacted[row] = (
                _mask_spans(content, list(span_probs)) if span_probs else None
            )
        return pa.array(redacted, pa.string())

    redacted_text = map_text_column(redact_batch, "string")
    updates = {"text": F.coalesce(redacted_text, "text")}
    if length_column in docs.columns:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        updates[length_column] = F.coalesce(length, length_column)
    return docs.withColumns(updates)


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, recall_weight: float = 1.0
) -> PIIDetector:
    """Train a detector on at most ``max_candidates`` candidates from annotated texts.

    ``examples`` has a ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``). Each
    kind's threshold maximises the F-beta score on held-out texts, with ``recall_weight`` as beta.
    A kind with no positive examples in the holdout set is never predicted.
    """
    schema_ddl = "source long, features array<double>, personal boolean"
    schema = arrow_schema(schema_ddl)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        candidates = (
            candidate for row in rows for candidate in _label_candidates(**row)
        )
        while chunk := list(islice(candidates, SCORING_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    annotated_df = examples.select(text().alias("content"), "spans")
    annotated_df = annotated_df.withColumn("source", F.xxhash64("content"))
    table = bounded_sample(
        annotated_df.mapInArrow(label_batches, schema_ddl), max_candidates
    ).toArrow()
    features = flatten(table["features"]).reshape(-1, NUM_FEATURES)
    labels = to_numpy(table["personal"]).astype(float)
    is_holdout = to_numpy(table["source"]) % CALIBRATION_FOLDS == 0

    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    features, labels = features[is_holdout], labels[is_holdout]
    margins = np.column_stack([trees.margins(features), np.ones(len(features))])
    calibration = fit_logistic(margins, labels, prior=np.array([1.0, 0.0]), penalty=1.0)
    probs = sigmoid(margins @ calibration)
    thresholds = {
        kind: _select_best_threshold(probs[kind_mask], labels[kind_mask], recall_weight)
        for kind, kind_mask in zip(LEARNED_KINDS, features.T > 0)
    }
    return PIIDetector(trees, calibration, thresholds)


def _label_candidates(
    source: int, content: str, spans: list[dict] | None
) -> Iterator[dict]:
    true_spans = {
        (span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    for span in _iter_unresolved_candidates(content, find_rule_based_spans(content)):
        features = list(map(float, extract_features(content, span)))
        yield {"source": source, "features": features, "personal": span in true_spans}


def _select_best_threshold(probs: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold with the best F-beta score, breaking ties by closeness to 0.5."""
    if not labels.any():
        return np.inf
    thresholds = np.array(
        sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))
    )
    predictions = probs >= thresholds[:, None]
    f_scores = predictions @ labels / (beta**2 * labels.sum() + predictions.sum(axis=1))
    return float(thresholds[f_scores.argmax()])


def _iter_unresolved_candidates(content: str, rule_spans: list[Span]) -> Iterator[Span]:
    """Yield the candidates that neither start nor end inside a rule-based span."""
    covered = bytearray(len(content))
    for _, start, end in rule_spans:
        covered[start:end] = b"\x01" * (end - start)
    return (
        span
        for span in generate_candidates(content)
        if not covered[span.start] + covered[span.end - 1]
    )


def _detect_spans(
    detector: PIIDetector, texts: pa.Array
) -> Iterator[tuple[int, str, dict[Span, float]]]:
    """Yield the row index, text and span probabilities for each text that passes the prefilter."""
    rows = np.flatnonzero(to_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN)))
    contents = dict(zip(rows.tolist(), to_numpy(texts.take(rows))))
    rule_spans = {
        row: find_rule_based_spans(content) for row, content in contents.items()
    }
    accepted = {row: {} for row in contents}
    candidates = (
        (row, span)
        for row in contents
        for span in _iter_unresolved_candidates(contents[row], rule_spans[row])
    )
    while chunk := list(islice(candidates, SCORING_BATCH)):
        features = np.array(
            [extract_features(contents[row], span) for row, span in chunk], float
        )
        for (row, span), prob in zip(chunk, detector.probabilities(features).tolist()):
            if prob >= detector.thresholds[span.kind]:
                accepted[row][span] = prob
    for row, content in contents.items():
        yield row, content, dict.fromkeys(rule_spans[row], 1.0) | _resolve_overlaps(
            accepted[row], len(content)
        )


def _resolve_overlaps(
    span_probs: dict[Span, float], text_length: int
) -> dict[Span, float]:
    """Select non-overlapping spans, preferring the longest and then the most probable."""
    covered = bytearray(text_length if span_probs else 0)
    selected = {}
    for span in sorted(
        span_probs, key=lambda span: (span.start - span.end, -span_probs[span], span)
    ):
        if 1 not in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            selected[span] = span_probs[span]
    return selected


def _mask_spans(content: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [content[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, content[cursor:]])
