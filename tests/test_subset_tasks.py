"""Subset enumeration scales by adding tasks as the input grows, keeping task size bounded."""

from stowline.operators import subsets
from stowline.operators.overlap import find_half_overlap_matches
from stowline.session import get_shuffle_partitions
from tests.support.data import make_long_df, rows_of


def test_partitions_scale_with_member_count_without_changing_session_conf(
    spark, monkeypatch
):
    monkeypatch.setattr(subsets, "MEMBERS_PER_TASK", 2)
    members = make_long_df(
        spark, "set_id element", [(set_id, set_id // 2) for set_id in range(14)]
    )
    original_partitions = get_shuffle_partitions(spark)
    assert (
        get_shuffle_partitions(subsets.SubsetIndex.of(members, 1).listed.sparkSession)
        == 7
    )
    result = find_half_overlap_matches(members, 3)
    assert dict(rows_of(result)) == {set_id: [set_id ^ 1] for set_id in range(14)}
    assert (
        result.sparkSession is spark
        and get_shuffle_partitions(spark) == original_partitions
    )
