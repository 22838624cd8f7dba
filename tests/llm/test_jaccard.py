"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from stowline.llm.jaccard import JaccardJoin
from tests.llm.support import make_documents_df, random_word, edge_case_rows
from tests.support.data import assert_same_rows, rows_of
from tests.support.expectations import components


def reference_shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [random_word(rng)]
    return words


def make_near_duplicate_corpus(seed):
    """Generate clusters, edit chains and shared passages around the threshold, plus tiny texts."""
    rng = random.Random(seed)

    def random_words(length):
        return [random_word(rng) for _ in range(length)]

    cluster_base = random_words(70)
    shared_passage = random_words(60)
    edit_chain = [random_words(80)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(90)
    ] + edit_chain
    texts += [shared_passage + random_words(rng.randint(2, 30)) for _ in range(60)]
    texts += [cluster_base[: rng.randint(1, 70)] for _ in range(20)]
    texts += [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(60)]
    for original in map(random_words, range(1, 120, 6)):
        texts += [
            original,
            apply_random_edits(rng, original, 1),
            [word.upper() for word in original],
        ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    return [
        (doc_id, rng.choice(" \n\t").join(words)) for doc_id, words in zip(ids, texts)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (5, 75, {}),
        (5, 75, {"block_entries": 900, "block_rows": 6}),
        (2, 40, {"block_rows": 30}),
    ],
)
def test_links_and_components_match_brute_force(spark, width, percent, sizes):
    rows = make_near_duplicate_corpus(seed=len(sizes))
    shingle_sets = {doc_id: reference_shingle_set(text, width) for doc_id, text in rows}
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    canonical_ids = {
        doc_id: min_id_by_set.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(min_id_by_set.values()), 2)
    ]
    links = [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]
    labels = components(
        shingle_sets, [*canonical_ids.items(), *(link[:2] for link in links)]
    )

    join = JaccardJoin(make_documents_df(spark, rows), width, percent / 100, **sizes)
    assert dict(rows_of(join.membership())) == canonical_ids
    assert_same_rows(rows_of(join.links()), links)
    assert_same_rows(
        rows_of(join.components()),
        [(d, len(shingle_sets[d]), labels[d]) for d in shingle_sets],
    )


def test_large_near_duplicate_cluster_avoids_quadratic_self_join(spark, monkeypatch):
    rng = random.Random(5)
    original = [random_word(rng) for _ in range(120)]
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(1500)
    ]
    tile_row_counts = []
    original_multiply = JaccardJoin._multiply

    def multiply_spy(self, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_multiply(self, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    assert (
        rows_of(JaccardJoin(make_documents_df(spark, rows), block_rows=20).survivors())
        == rows[:1]
    )
    assert sum(tile_row_counts) < 8 * len(rows)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    join = JaccardJoin(odd_docs)
    expected = [
        (doc_id, len(reference_shingle_set(text)), doc_id)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(rows_of(join.components()), expected)
    assert_same_rows(rows_of(join.survivors()), rows_of(odd_docs))
    assert JaccardJoin(no_docs).components().isEmpty()


def test_threshold_is_inclusive_and_duplicate_id_uses_first_text(spark):
    texts = [" ".join("abcdefghij"[:length]) for length in (7, 8, 10, 10)]
    rows = [*enumerate(texts, 1), (4, "z"), (5, "z")]
    actual = rows_of(JaccardJoin(make_documents_df(spark, rows)).components())
    assert_same_rows(
        actual, [(1, 3, 1), (2, 4, 1), (3, 6, 3), (4, 6, 3), (4, 1, 3), (5, 1, 5)]
    )
