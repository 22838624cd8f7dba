import random
import re
from collections import Counter
from zlib import crc32

import pytest

from stowline.llm import jobs, sharding
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support.data import assert_same_rows, group_by_key, rows_of


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third share one text, and many others are duplicate pairs."""
    rng = random.Random(2)
    texts = [f"{number} " * rng.randint(1, 40) for number in range(3000)]
    rows = enumerate(texts + texts[:1000] + ["hot " * 25] * 2000)
    return sharding.with_size_and_group(make_documents_df(spark, rows))


def imbalance_ratio(records, slot_map):
    shard_sizes = dict(
        rows_of(sharding.assign_shards(records, slot_map).groupBy("shard").sum("size"))
    )
    assert sorted(shard_sizes) == list(range(slot_map.shards))
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_and_only_oversized_group_is_split(records):
    slot_map = sharding.plan_shards(records, 8)
    assert imbalance_ratio(records, slot_map) < 1.001
    rows = rows_of(sharding.with_positions(sharding.assign_shards(records, slot_map)))
    shards_by_text = group_by_key((row.text, row.shard) for row in rows)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 25
    ]
    row_counts = Counter(row.shard for row in rows)
    positions = group_by_key((row.shard, row.position) for row in rows)
    assert positions == {
        shard: set(range(count)) for shard, count in row_counts.items()
    }


def test_resharding_moves_slots_only_to_added_or_from_removed_shard(records):
    initial_map = sharding.plan_shards(records, 8)
    scaled_up_map, scaled_down_map = (
        sharding.rebalance(initial_map, records, num_shards) for num_shards in (9, 7)
    )
    assert {
        scaled_up_map.owners[slot] for slot in scaled_up_map.moved_slots(initial_map)
    } == {8}
    assert {
        initial_map.owners[slot] for slot in scaled_down_map.moved_slots(initial_map)
    } == {7}
    assert (
        imbalance_ratio(records, scaled_up_map) < 1.01
        and imbalance_ratio(records, scaled_down_map) < 1.01
    )


def test_rebalance_corrects_drift_with_few_moves_and_maps_are_versioned(
    spark, records, tmp_path
):
    initial_map = sharding.plan_shards(records.filter("doc_id % 4 = 0"), 8)
    rebalanced_map = sharding.rebalance(initial_map, records)
    assert (
        imbalance_ratio(records, rebalanced_map)
        < 1.03
        < imbalance_ratio(records, initial_map)
    )
    assert (
        len(rebalanced_map.moved_slots(initial_map)) < 100
        and sharding.rebalance(rebalanced_map, records) is rebalanced_map
    )
    assert sharding.load_slot_map(spark, tmp_path) is None
    for slot_map in (initial_map, rebalanced_map):
        sharding.save_slot_map(spark, slot_map, tmp_path)
    assert [
        sharding.load_slot_map(spark, tmp_path, version) for version in (1, None)
    ] == [initial_map, rebalanced_map]
    with pytest.raises(FileExistsError):
        sharding.save_slot_map(spark, rebalanced_map, tmp_path)


def test_write_shards_writes_each_record_exactly_once(spark, records, tmp_path):
    slot_map = sharding.plan_shards(records, 3, slots=64)
    path = str(tmp_path / "shards")
    sharding.write_shards(records, slot_map, path)
    expected = sharding.assign_shards(records, slot_map)
    assert_same_rows(
        rows_of(spark.read.parquet(path).select(*expected.columns)), rows_of(expected)
    )


def test_job_shards_edge_case_rows_without_udfs_and_reuses_slot_map(
    spark, odd_docs, tmp_path, capsys
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = [
        jobs.document_shards(spark, tmp_path, tmp_path / "map") for _ in range(2)
    ]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    rows = rows_of(results[0])
    expected = [
        (doc_id, len(text_bytes) + 8, crc32(text_bytes))
        for doc_id, text_bytes in encoded
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert_same_rows(rows_of(results[1]), rows)
    results[0].explain()
    assert not re.search("Python|Arrow|ExistingRDD", capsys.readouterr().out)


def test_empty_input_produces_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.document_shards(spark, tmp_path).isEmpty()
