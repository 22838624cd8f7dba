"""Check set operators against brute force, on sets with frequent elements and near-duplicates."""

import random
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from stowline.operators import overlap, search
from stowline.operators.components import connected_components
from stowline.operators.cover import minimal_set_cover
from stowline.operators.pairs import tiled_join
from stowline.operators.sets import (
    find_contained_sets,
    group_identical_sets,
    find_similar_sets,
    with_shared,
)
from stowline.operators.subsets import SubsetIndex
from tests.support.data import assert_same_rows, make_long_df, rows_of
from tests.support.expectations import components


def make_set_members_df(spark, sets):
    pairs = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return make_long_df(spark, "set_id element", pairs)


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(4)
    generated = []
    for size in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 16, 21, 48, 70) * 2:
        base_set = {0, *rng.sample(range(1, 150), size - 1)}
        for _ in range(rng.randint(1, 9)):
            subset = {
                element
                for element in base_set
                if rng.random() < rng.choice([0.6, 1, 1])
            }
            generated.append(
                subset | set(rng.sample(range(150), rng.choice([0, 0, 1, 3])))
                or base_set
            )
    return dict(zip(rng.sample(range(1000), len(generated)), generated))


@pytest.fixture
def shallow_steps(monkeypatch):
    """Lower the initial search depth so that searches need several iterations."""
    monkeypatch.setattr(search, "FIRST_DEPTH", 1)
    monkeypatch.setattr(search, "DEPTH_GROWTH", 6)


def assert_lowest_half_overlap_ids(result, sets, query_ids, limit):
    result = dict(rows_of(result))
    assert result.keys() <= set(query_ids)
    for set_id in query_ids:
        matches = [
            other_id
            for other_id in sets
            if 2 * len(sets[set_id] & sets[other_id]) >= len(sets[set_id])
        ]
        assert result.get(set_id, []) == sorted(set(matches) - {set_id})[:limit]


def test_half_overlap_matches_return_lowest_ids(slicing_spark, sets, shallow_steps):
    result = overlap.find_half_overlap_matches(
        make_set_members_df(slicing_spark, sets), 3
    )
    assert_lowest_half_overlap_ids(result, sets, sets, 3)


def test_half_overlap_matches_for_selected_ids_with_many_identical_sets(spark, sets):
    sets = sets | {set_id: set(range(20, 34)) for set_id in range(1000, 1030)}
    query_ids = sorted(sets)[3::7]
    query_df = make_long_df(spark, "set_id", [(set_id,) for set_id in query_ids])
    result = overlap.find_half_overlap_matches(
        make_set_members_df(spark, sets), 2, query_df
    )
    assert_lowest_half_overlap_ids(result, sets, query_ids, 2)


def test_half_overlap_prunes_candidate_pairs_with_few_distinct_elements(
    spark, monkeypatch
):
    rng = random.Random(1)
    sets = {set_id: set(rng.sample(range(200), 12)) for set_id in range(2000)}
    candidate_counts = []
    original_proven = SubsetIndex.proven

    def counting_proven(index, pairs):
        candidate_counts.append(pairs.count())
        return original_proven(index, pairs)

    monkeypatch.setattr(SubsetIndex, "proven", counting_proven)
    result = overlap.find_half_overlap_matches(make_set_members_df(spark, sets), 10)
    assert_lowest_half_overlap_ids(result, sets, sets, 10)
    assert sum(candidate_counts) < 5 * len(sets)


def test_half_overlap_groups(spark, sets, shallow_steps):
    mutual_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 2 * len(sets[a] & sets[b]) >= max(len(sets[a]), len(sets[b]))
    ]
    groups = overlap.half_overlap_groups(make_set_members_df(spark, sets))
    assert dict(rows_of(groups)) == components(sets, mutual_pairs)


def assert_contained_sets(spark, sets):
    supersets = {}
    for set_id, other_id in permutations(sets, 2):
        if sets[set_id] <= sets[other_id]:
            supersets.setdefault(set_id, []).append(other_id)
    expected = [
        (set_id, len(sets[set_id]), len(ids), min(ids))
        for set_id, ids in supersets.items()
    ]
    assert_same_rows(
        rows_of(find_contained_sets(make_set_members_df(spark, sets))), expected
    )


def assert_similar_sets(spark, sets, threshold):
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    result = find_similar_sets(make_set_members_df(spark, sets), threshold)
    assert_same_rows(rows_of(result), [pair for pair in pairs if pair[3] >= threshold])


def test_contained_sets(spark, sets):
    assert_contained_sets(spark, sets)


@pytest.mark.parametrize("threshold", [0.2, 0.7])
def test_similar_sets(spark, sets, threshold):
    assert_similar_sets(spark, sets, threshold)


def test_prunes_candidate_pairs_when_all_elements_are_frequent(spark, monkeypatch):
    rng = random.Random(2)
    sets = {
        set_id: set(rng.sample(range(40), rng.randint(4, 8))) for set_id in range(1000)
    }
    candidate_counts = []

    def counting_with_shared(pairs, members):
        candidate_counts.append(pairs.count())
        return with_shared(pairs, members)

    monkeypatch.setattr("stowline.operators.sets.with_shared", counting_with_shared)
    assert_contained_sets(spark, sets)
    assert_similar_sets(spark, sets, 0.7)
    assert max(candidate_counts) < 2 * len(sets)


def test_group_identical_sets_handles_hash_collisions(spark, monkeypatch):
    original_hash = F.xxhash64
    stub_hashes = iter([F.lit(0)])
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: next(stub_hashes, original_hash(*columns))
    )
    result = group_identical_sets(
        make_set_members_df(spark, {1: {1, 2}, 2: {1, 3}, 3: {1, 3}})
    )
    assert dict(rows_of(result.select("set_id", "leader"))) == {1: 1, 2: 2, 3: 2}


def test_connected_components_of_long_chain_star_and_isolated_pairs(slicing_spark):
    edges = [(node, node + 1) for node in range(100)]
    edges += [(500, leaf) for leaf in range(400, 460)] + [
        (-2, -1),
        (-1, -2),
        (700, 701),
    ]
    result = connected_components(
        make_long_df(slicing_spark, "a b", edges + [(900, 900)])
    )
    assert dict(rows_of(result)) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_set_cover_is_minimal_on_ring_with_no_essential_sets(spark):
    ring = {index: {index, (index + 1) % 200} for index in range(200)}
    cover_ids = {
        row.set_id
        for row in rows_of(minimal_set_cover(make_set_members_df(spark, ring)))
    }

    def count_covered(set_ids):
        return len(set().union(*(ring[set_id] for set_id in set_ids)))

    assert count_covered(cover_ids) == 200
    assert all(count_covered(cover_ids - {set_id}) < 200 for set_id in cover_ids)


def test_tiled_join_spreads_skewed_key_across_partitions(slicing_spark):
    left = [(0, value) for value in range(100)] + [(1, 1), (2, 2)]
    right = [(0, value) for value in range(80)] + [(1, 5), (1, 6), (3, 3)]
    input_dfs = make_long_df(slicing_spark, "key a", left), make_long_df(
        slicing_spark, "key b", right
    )
    joined = rows_of(
        tiled_join(*input_dfs, ["key"], 10).withColumn("task", F.spark_partition_id())
    )
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert_same_rows([row[:3] for row in joined], expected)
    assert (
        max(sum(row.task == task for row in joined) for task in range(12))
        < len(joined) / 4
    )
