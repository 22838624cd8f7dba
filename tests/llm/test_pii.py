"""Test PII detection and redaction. All addresses, numbers and keys are fictitious."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.llm import jobs, pii
from stowline.llm.boosting import fit_trees
from stowline.llm.pii_candidates import (
    RULE_BASED_KINDS,
    find_rule_based_spans,
    generate_candidates,
)
from stowline.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support.data import assert_same_rows, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()1é٣😀\n",
    *"a@b.c 25 256 007 1.2. 4111 1111 0000".split(),
    "+44 ",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def detector(spark):
    return jobs.build_pii_detector(spark)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_rule_based_spans(text) == list(reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1.", "+1(", "a@", "f:"])
def test_long_runs_do_not_cause_catastrophic_backtracking(unit):
    text = unit * 100_000 + " @ 1"
    assert len(find_rule_based_spans(text)) + len(
        list(generate_candidates(text))
    ) < len(text)


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    trees = fit_trees(features[:3000], labels[:3000], trees=20, depth=3)
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.96


def test_detector_is_accurate_and_calibrated_on_holdout_set(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 10_000).exceptAll(
        generate_synthetic_examples(spark)
    )
    holdout_df = holdout_df.withColumn("doc_id", F.xxhash64("text"))
    true_spans = set(rows_of(holdout_df.select("doc_id", F.inline("spans"))))
    predictions = pii.detect_pii(holdout_df, detector).select(
        "doc_id", F.inline("spans")
    )
    predictions = {
        row[:4]: row.probability
        for row in rows_of(predictions)
        if row.kind not in RULE_BASED_KINDS
    }
    precision, recall = (
        len(true_spans & predictions.keys()) / len(spans)
        for spans in (predictions, true_spans)
    )
    assert precision > 0.92 and recall > 0.92
    assert np.mean(list(predictions.values())) == pytest.approx(precision, abs=0.04)


def test_redacts_rule_based_and_context_dependent_pii(spark, detector):
    digest = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    cases = {
        "é😀 kim@example.org, 192.0.2.1 or +1 (202) 555-0142.": "é😀 [EMAIL], [IP] or [PHONE].",
        "Paid with 4111 1111 1111 1111 by kim@192.0.2.1": "Paid with [CARD] by [EMAIL]",
        "Please call 2025550142 today": "Please call [TELEPHONE] today",
        "Write to kim [at] example [dot] org soon": "Write to [MAILBOX] soon",
        f'Set token = "{digest}" first': 'Set token = "[SECRET]" first',
        f"See commit {digest} first": None,
        "Your order 2025550142 left on 2021-03-14 for 1 299 euros": None,
    }
    docs = make_documents_df(spark, enumerate(cases)).withColumn("n_chars", F.lit(-1))
    expected = [
        (redacted, len(redacted)) if redacted else (original, -1)
        for original, redacted in cases.items()
    ]
    assert [
        row[1:] for row in sorted(rows_of(pii.redact(docs, detector, "n_chars")))
    ] == expected


def test_edge_case_rows_pass_through_unchanged(detector, odd_docs, no_docs):
    assert_same_rows(rows_of(pii.redact(odd_docs, detector)), rows_of(odd_docs))
    detections_df = pii.detect_pii(odd_docs, detector)
    assert_same_rows(
        rows_of(detections_df), [(doc_id, []) for doc_id, _ in edge_case_rows()]
    )
    assert pii.redact(no_docs, detector).isEmpty()


def test_untrained_detector_finds_only_rule_based_kinds(spark):
    untrained_detector = pii.train_detector(generate_synthetic_examples(spark, 0))
    docs = make_documents_df(spark, [(1, "Call 202-555-0142 or kim@example.org")])
    assert rows_of(pii.redact(docs, untrained_detector)) == [
        (1, "Call 202-555-0142 or [EMAIL]")
    ]


def test_job_reports_rule_based_spans_on_sample_data(spark, sample_dir):
    texts = dict(rows_of(jobs.read(spark, sample_dir).select("doc_id", "text")))
    for doc_id, *counts, digest, spans in rows_of(
        jobs.personal_data(spark, sample_dir)
    ):
        expected = list(reference_spans(texts.pop(doc_id) or ""))
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
    assert not texts
