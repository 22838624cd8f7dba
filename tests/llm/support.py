"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stowline.operators.frames import literal_frame

FUNCTION_WORDS = "the of and to in a is that it for on was".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """size group score spans ids length offset start piece kept rows row sha256
    content listed rank toxic shard position bucket component_id""".split()
)


def make_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return literal_frame(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def random_word(rng):
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in syllables)


def prose(rng, length):
    words = [
        rng.choice([random_word(rng), rng.choice(FUNCTION_WORDS)])
        for _ in range(length)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, length, 11))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def edge_case_rows():
    """Return rows with null ids and texts, empty and very long texts, a duplicate, and extreme ids."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, prose(rng, 30)),
        (None, None),
        (-(2**63), "Ünïcödé 文字 😀 é \x00"),
        (2**63 - 1, prose(rng, 60_000)),
        (5, "x" * 200_000),
    ]
