"""Check analytics and log replay on a small example inventory against hand-computed results."""

import pytest

from stowline.analytics import closeness, costs, disks, fitting
from stowline.changes.replay import replay
from stowline.model import ALREADY_EXISTS, BAD_PARAMS, NOT_EXISTS, OK
from tests.support.data import make_df, make_inventory, make_long_df, rows_of

FILES = [
    *zip(range(1, 8), "wav wav wav mp4 txt wav wav".split(), [1, 2, 3, 4, 5, 6, 11])
]
DISKS = [(n, "North" if n <= 3 else "South", 10 * n, 10 * n, n) for n in range(1, 7)]
RAMS = [(n, "North" if n <= 3 else "East", n) for n in range(1, 7)]


def links(disks_by_member):
    return [
        (member_id, disk_id)
        for member_id, disk_ids in disks_by_member.items()
        for disk_id in disk_ids
    ]


def lookup_by_keys(df, *keys):
    values_by_key = dict(rows_of(df))
    return [values_by_key.get(key, []) for key in keys]


def test_averages_costs_and_fitting_files(spark):
    inventory = make_inventory(
        spark,
        data_files=FILES,
        disks=[*DISKS, (7, "South", 60, 4, 7)],
        placements=links({1: [4, 6], 2: [6], 3: [6], 4: [5], 5: [4, 6]}),
    )
    assert lookup_by_keys(disks.average_file_size(inventory), 6, 5, 1) == [2.75, 4, 0]
    assert lookup_by_keys(costs.cost_by_type(inventory), "wav", "mp4", "txt") == [
        40,
        20,
        50,
    ]
    fitting_ids = lookup_by_keys(fitting.highest_fitting_files(inventory), 6, 7, 9)
    assert fitting_ids == [[7, 6, 5, 4, 3], [4, 3, 2, 1], []]


def test_ram_limits_fitting_files_and_determines_company_exclusivity(spark):
    inventory = make_inventory(
        spark,
        data_files=FILES,
        disks=[*DISKS, (7, "South", 60, 3, 7)],
        rams=RAMS,
        attachments=links(
            {ram_id: [1, 6, 7] if ram_id <= 3 else [4] for ram_id in range(1, 7)}
        ),
    )
    fitting_ids = lookup_by_keys(
        fitting.lowest_files_fitting_ram(inventory), 7, 6, 2, 11
    )
    assert fitting_ids == [[1, 2, 3], [1, 2, 3, 4, 5], [], []]
    assert lookup_by_keys(disks.total_ram(inventory), 7) == [6]
    exclusive = disks.company_exclusive(
        inventory, make_long_df(spark, "disk_id", [(1,), (4,), (2,), (10,)])
    )
    assert lookup_by_keys(exclusive, 1, 4, 2, 10) == [True, False, True, False]


def test_conflicting_disks(spark):
    placements = make_df(
        spark, "placements", links({2: [1, 2, 6], 3: [1, 2], 4: [3], 5: [4, 5]})
    )
    assert sorted(rows_of(disks.find_conflicting_disks(placements))) == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_most_available_disks_change_as_inventory_grows(spark):
    def rank_disk_ids(file_rows, disk_rows):
        inventory = make_inventory(spark, data_files=file_rows, disks=disk_rows)
        return [
            row.disk_id
            for row in sorted(rows_of(fitting.rank_most_available_disks(inventory)))
        ]

    disk_rows = DISKS + [(10 + n, "North", n, n, 1) for n in range(1, 7)]
    assert rank_disk_ids(FILES[:6], disk_rows) == [6, 5, 4, 3, 2]
    large_files = [
        (21 + n, "iso", size) for n, size in enumerate([80, 92, 93, 94, 95, 101])
    ]
    free_spaces = [100, 90, 103, 104, 100, 102]
    disk_rows += [
        (21 + n, "South", 6 - n, free_space, 1)
        for n, free_space in enumerate(free_spaces)
    ]
    assert rank_disk_ids(FILES[:6] + large_files, disk_rows) == [23, 24, 26, 21, 25]


@pytest.mark.parametrize(
    ("more_copies", "more_files", "expected"),
    [
        ([], [], {1: [2, 3, 4, 5], 2: [1, 5], 6: [1, 2, 3, 4, 5], 99: []}),
        ([(6, 16)], [], {6: []}),
        (
            [(6, 16), (6, 17), (1, 17)],
            range(21, 27),
            {6: [1], 21: [*range(1, 7), *range(22, 26)]},
        ),
    ],
)
def test_close_files(spark, more_copies, more_files, expected):
    disks_by_file = {
        1: range(1, 7),
        2: [2, 4, 6],
        3: [1, 3, 5, 6],
        4: [1, 2, 3],
        5: [4, 5, 6],
    }
    files = FILES[:6] + [(file_id, "iso", 1) for file_id in more_files]
    inventory = make_inventory(
        spark, data_files=files, placements=links(disks_by_file) + more_copies
    )
    query_df = make_long_df(spark, "file_id", [(file_id,) for file_id in expected])
    assert lookup_by_keys(
        closeness.close_files(inventory, query_df), *expected
    ) == list(expected.values())


def test_replay_of_mixed_requests(spark):
    cases = [
        ("place_file", 6, 6, OK, 54),
        ("unplace_file", 6, 6, OK, 60),
        ("place_file", 6, 6, OK, 54),
        ("place_file", 6, 5, OK, 44),
        ("place_file", 4, 5, OK, 40),
        ("place_file", 6, 1, OK, 4),
        ("place_file", 5, 1, BAD_PARAMS, 4),
        ("delete_file", 6, None, OK, None),
        ("delete_file", 6, None, OK, None),
        ("place_file", 4, 5, ALREADY_EXISTS, 46),
        ("place_file", 6, 1, NOT_EXISTS, 10),
        ("unplace_file", 99, 6, OK, 60),
        ("attach_ram", 1, 2, OK, None),
        ("attach_ram", 1, 2, ALREADY_EXISTS, None),
        ("attach_ram", 99, 2, NOT_EXISTS, None),
        ("detach_ram", 1, 2, OK, None),
        ("detach_ram", 1, 2, NOT_EXISTS, None),
        ("delete_ram", 1, None, OK, None),
        ("delete_ram", 1, None, NOT_EXISTS, None),
        ("delete_disk", None, 5, OK, None),
        ("delete_disk", None, 5, NOT_EXISTS, None),
        ("place_file", 4, 5, NOT_EXISTS, None),
    ]
    requests = [
        {
            "seq": seq,
            "kind": kind,
            "file_id": member_id,
            "ram_id": member_id,
            "disk_id": disk_id,
        }
        for seq, (kind, member_id, disk_id, _, _) in enumerate(cases)
    ]
    inventory = make_inventory(spark, data_files=FILES, disks=DISKS, rams=RAMS)
    outcomes = replay(inventory, make_df(spark, "change_requests", requests)).outcomes()
    actual = sorted(rows_of(outcomes.select("seq", "status", "free_space_after")))
    assert [row[1:] for row in actual] == [case[3:] for case in cases]
