import random
from collections import defaultdict
from hashlib import sha256

import pytest

from stowline.llm import exact_dedup, jobs
from stowline.operators.frames import literal_frame
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support.data import assert_same_rows, rows_of


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multi_round_merge_keeps_smallest_id_and_handles_hash_collisions(spark, fan_in):
    rng = random.Random(3)
    ids_by_hash, entries = defaultdict(list), []
    for doc_id in rng.sample(range(-5000, 5000), 3000):
        content = rng.choice([0, rng.randrange(900), rng.randrange(900)])
        # Force digest collisions, and use full hashes with trailing zero bytes.
        digest = random.Random(content % 200).getrandbits(64) - 2**63
        full_hash = content.to_bytes(32, "little")
        ids_by_hash[full_hash].append(doc_id)
        entries.append({"digest": digest, "sha256": full_hash, "id": doc_id})
    entries = literal_frame(
        spark, entries, "digest long, sha256 binary, id long"
    ).repartition(11)
    expected = [
        (full_hash, min(ids), len(ids))
        for full_hash, ids in ids_by_hash.items()
        if len(ids) > 1
    ]
    assert_same_rows(rows_of(exact_dedup.merge_digests(entries, fan_in)), expected)


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_find_duplicates_labels_every_edge_case_row(odd_docs, keep, pick):
    expected = []
    for doc_id, text in edge_case_rows():
        duplicate_ids = [
            other_id
            for other_id, other_text in edge_case_rows()
            if (other_text or "") == (text or "")
        ]
        canonical_id = pick(
            (dup_id for dup_id in duplicate_ids if dup_id is not None), default=None
        )
        digest = sha256((text or "").encode()).digest()
        expected.append(
            (doc_id, canonical_id, len(duplicate_ids), doc_id == canonical_id, digest)
        )
    assert_same_rows(
        rows_of(exact_dedup.find_duplicates(odd_docs, keep=keep)), expected
    )


def test_ignores_case_of_ascii_letters_only(spark):
    docs = make_documents_df(
        spark, enumerate(["ÉTÉ Ab", "ÉtÉ aB", "été ab", "AB", "ab", "ab "])
    )
    duplicates_df = exact_dedup.find_duplicates(docs, jobs.lowercase_text(), "largest")
    assert dict(row[:2] for row in rows_of(duplicates_df)) == {
        0: 1,
        1: 1,
        2: 2,
        3: 4,
        4: 4,
        5: 5,
    }


def test_drop_duplicates_keeps_one_row_per_text_regardless_of_ids(
    spark, odd_docs, no_docs
):
    rows = [
        (1, "a"),
        (1, "b"),
        (0, "b"),
        (2, "c"),
        (2, "c"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
    ]
    deduped_df = exact_dedup.drop_duplicates(make_documents_df(spark, rows))
    assert_same_rows(rows_of(deduped_df), [(1, "a"), (0, "b"), (2, "c"), (None, "d")])
    deduped_df = exact_dedup.drop_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    distinct_texts = {text or "" for _, text in edge_case_rows()}
    assert sorted(row.text or "" for row in rows_of(deduped_df)) == sorted(
        distinct_texts
    )
    assert exact_dedup.drop_duplicates(no_docs).isEmpty()
