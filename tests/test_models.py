"""Tests that models recover known patterns from synthetic data and can be saved and reloaded."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stowline.jobs import planning
from stowline.models.affinity import mine_type_association_rules
from stowline.models.deletion import DeletionModel
from stowline.models.price import PriceModel
from stowline.models.tiers import TierModel
from stowline.operators.frames import literal_frame
from stowline.sources.store import Store
from tests.support.data import (
    assert_same_rows,
    make_df,
    make_inventory,
    rows_of,
    write_data_folder,
)
from tests.support.expectations import area_under_roc, verify_job_result


def test_reloaded_price_model_prices_new_disks(spark, tmp_path):
    samples = [("A", speed, 3 * speed**2) for speed in (1, 2, 5)] + [("a", 4, 7 * 16)]
    disks = [
        (disk_id, company, speed, 0, cost)
        for disk_id, (company, speed, cost) in enumerate(samples, 1)
    ]
    PriceModel.fit(make_df(spark, "disks", disks)).save(Store(spark, tmp_path))

    model = PriceModel.load(Store(spark, tmp_path))
    priced_df = model.price(
        make_df(spark, "disks", [(8, "a", 10, 0, 1400), (9, "New", 1, 0, 1)])
    )
    assert model.slope == pytest.approx(2)
    assert_same_rows(rows_of(priced_df), [(8, 1400, 700.0, 2.0), (9, 1, None, None)])


def test_price_slope_is_zero_without_speed_variance_within_companies(spark):
    disks = [
        (1, "A", 7, 0, 2),
        (2, "A", 7, 0, 9),
        (3, "A", 7, 0, 5),
        (4, "B", 90, 0, 50),
    ]
    assert PriceModel.fit(make_df(spark, "disks", disks)).slope == 0


@pytest.mark.parametrize(
    "rare", [[], [(9, 1)], [(5, 1), (5, 2)] * 3, [(900, 1), (900, 70), (1, 70)]]
)
def test_no_tier_is_empty_when_most_disks_are_identical(spark, tmp_path, rare):
    points = [(5, 5)] * 40 + rare
    disks = [
        (disk_id, "A", speed, 0, cost)
        for disk_id, (speed, cost) in enumerate(points, 1)
    ]
    data = write_data_folder(tmp_path / "data", disks=disks)
    tiers = planning.disk_tier_clusters(spark, data.folder, tmp_path / "model")
    verify_job_result("disk_tier_clusters", data, tiers.toArrow())
    reloaded_tiers = TierModel.load(Store(spark, tmp_path / "model")).assign(
        make_df(spark, "disks", disks)
    )
    assert_same_rows(rows_of(reloaded_tiers), rows_of(tiers))


def test_deletion_model_trains_without_holdout_label_leakage(spark, tmp_path):
    rng = random.Random(8)
    files = [
        (i, rng.choice(["tmp", "jpg", ""]), rng.choice([0, 10**6]))
        for i in range(1, 3000)
    ]
    deleted_ids = [
        file_id
        for file_id, file_type, size in files
        if rng.random() < 0.1 + 0.5 * (file_type == "tmp") + 0.3 * (size == 0)
    ]

    def fit_and_score(name, ids_to_delete):
        change_log = [
            {"seq": i, "kind": "delete_file", "file_id": i} for i in ids_to_delete
        ]
        data = write_data_folder(
            tmp_path / name, data_files=files, change_requests=change_log
        )
        scored_df = planning.file_deletion_model(
            spark, data.folder, tmp_path / name / "model"
        )
        verify_job_result("file_deletion_model", data, scored_df.toArrow())
        return sorted(rows_of(scored_df))

    scored = fit_and_score("all", deleted_ids)
    masked = fit_and_score("blind", [i for i in deleted_ids if i % 5])
    assert [row[3] for row in scored] == pytest.approx(
        [row[3] for row in masked], rel=1e-9
    )

    store = Store(spark, tmp_path / "all" / "model")
    _, _, labels, probabilities = zip(*(row for row in scored if row.held_out))
    reported_auc = store.snapshot().properties["held_out_auc"]
    assert (
        reported_auc == pytest.approx(area_under_roc(probabilities, labels))
        and reported_auc > 0.78
    )
    unseen = [
        {"file_type": "new", "file_size": size, "copies": 0} for size in (0, 10**6)
    ]
    unseen = literal_frame(
        spark, unseen, "file_type string, file_size long, copies long"
    )
    small, large = sorted(rows_of(DeletionModel.load(store).score(unseen)))
    assert 1 > small.delete_chance > large.delete_chance > 0


def test_association_rules_match_brute_force_for_up_to_three_types(spark):
    rng = random.Random(3)
    frequencies = dict(zip("abcdefgh", (0.2, 0.9, 0.1, 0.6, 0.02, 0.7, 0.3, 0.5)))
    baskets = [
        [name for name in frequencies if rng.random() < frequencies[name]]
        for _ in range(200)
    ]
    baskets = [basket or ["b"] for basket in baskets]
    counts = Counter(
        itemset
        for basket in baskets
        for n in (1, 2, 3)
        for itemset in combinations(basket, n)
    )
    expected = []
    for itemset, disk_count in counts.items():
        for consequent in itemset if len(itemset) > 1 and disk_count >= 20 else ():
            antecedent = tuple(name for name in itemset if name != consequent)
            if (confidence := disk_count / counts[antecedent]) >= 0.5:
                lift = confidence * len(baskets) / counts[consequent,]
                expected.append(
                    (*(*antecedent, None)[:2], consequent, disk_count, confidence, lift)
                )

    files = [(ord(name), name, 1) for name in frequencies]
    placements = [
        (ord(name), disk_id)
        for disk_id, basket in enumerate(baskets, 1)
        for name in basket
    ]
    rules = mine_type_association_rules(
        make_inventory(spark, data_files=files, placements=placements), support=0.1
    )
    assert any(second_antecedent for _, second_antecedent, *_ in expected)
    assert_same_rows(rows_of(rules), expected)
