"""Verify each job's output against its SQL definition, a brute-force reference, or invariants."""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np

from stowline.analytics.questions import LIST_KINDS, READ_KINDS
from stowline.jobs.common import load_sql_definitions
from stowline.model import CHANGE_KINDS
from tests.support.data import assert_same_rows, group_by_key, rows_of
from tests.support.one_at_a_time import Fleet

BRUTE_FORCE, LAWS = {}, {}
CHANGE_REQUESTS_TABLE = "change_requests"


def verify_job_result(job_name, data, result):
    """Assert that the Arrow table ``result`` is a correct output of ``job_name`` on ``data``."""
    if job_name in LAWS:
        LAWS[job_name](data, rows_of(result))
    elif job_name in BRUTE_FORCE:
        assert_same_rows(rows_of(result), list(BRUTE_FORCE[job_name](data)))
    else:
        expected = data.sql(load_sql_definitions()[job_name])
        assert result.column_names == expected.column_names
        assert_same_rows(rows_of(result), rows_of(expected))


def brute_force(function):
    return BRUTE_FORCE.setdefault(function.__name__, function)


def laws(function):
    return LAWS.setdefault(function.__name__, function)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    component_ids = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


@brute_force
def add_disks_and_files(data):
    inventory = Fleet(data)
    for request in data.calls(CHANGE_REQUESTS_TABLE, "add_disk_and_file"):
        yield request.seq, request.file_id, request.disk_id, inventory.apply(request)[0]


@brute_force
def place_files(data):
    inventory = Fleet(data)
    for request in data.calls(CHANGE_REQUESTS_TABLE, "place_file"):
        yield request.seq, request.file_id, request.disk_id, *inventory.apply(request)


@brute_force
def replay_change_log(data):
    inventory = Fleet(data)
    return [
        (request.seq, request.kind, *inventory.apply(request))
        for request in data.calls(CHANGE_REQUESTS_TABLE)
    ]


@brute_force
def resume_change_batches(data):
    return Fleet(data).after(data.calls(CHANGE_REQUESTS_TABLE)).all_rows()


def _point_in_time_answers(data, answer_fn, *kinds):
    inventory = Fleet(data)
    reads = data.calls("read_requests", *kinds)
    changes = [
        (request.seq, True, request) for request in data.calls(CHANGE_REQUESTS_TABLE)
    ]
    for seq, is_change, request in sorted(
        changes + [(read.seq, False, read) for read in reads]
    ):
        if is_change:
            inventory.apply(request)
        else:
            yield seq, request.kind, *answer_fn(inventory, request)


@brute_force
def point_in_time_lookups(data):
    return _point_in_time_answers(
        data, Fleet.look_up, "get_file", "get_disk", "get_ram"
    )


@brute_force
def point_in_time_values(data):
    kinds = "avg_file_size", "disk_total_ram", "cost_by_type", "company_exclusive"
    return _point_in_time_answers(data, Fleet.answer, *kinds)


@brute_force
def point_in_time_lists(data):
    return _point_in_time_answers(data, Fleet.list_files, *LIST_KINDS)


@brute_force
def change_then_ask(data):
    inventory = Fleet(data)
    for kind in (
        """add_file add_disk add_ram add_disk_and_file attach_ram place_file detach_ram
        unplace_file delete_file delete_ram delete_disk""".split()
    ):
        inventory.after(data.calls(CHANGE_REQUESTS_TABLE, kind))
    amount_columns = {
        "get_file": "file_size",
        "get_disk": "free_space",
        "get_ram": "ram_size",
    }
    for request in data.calls("read_requests", *READ_KINDS):
        if request.kind in amount_columns:
            entity = request.kind.removeprefix("get_")
            record = inventory.record(entity, getattr(request, f"{entity}_id"))
            answer = (
                bool(record),
                None,
                record.get(amount_columns[request.kind]),
                None,
                None,
            )
        elif request.kind in LIST_KINDS:
            answer = None, None, None, None, *inventory.list_files(request)
        else:
            answer = None, *inventory.answer(request), None
        yield request.seq, request.kind, *answer


@brute_force
def daily_storage_bill(data):
    inventory, requests, start = Fleet(data), data.calls(CHANGE_REQUESTS_TABLE), 0
    day_indices = [
        (request.requested_at.date(), i)
        for i, request in enumerate(requests)
        if request.requested_at
    ]
    first_index_by_day = dict(reversed(day_indices))
    for day in sorted(first_index_by_day):
        end = min(
            (i for other_day, i in first_index_by_day.items() if other_day > day),
            default=len(requests),
        )
        yield from (
            (day, *row) for row in inventory.after(requests[start:end]).bill_rows()
        )
        start = end


@brute_force
def stream_inventory(data):
    yield from ((*row, None, None) for row in resume_change_batches(data))
    yield from (
        ("outcomes", *[None] * 10, row[0], row[2]) for row in replay_change_log(data)
    )


@brute_force
def copy_history(data):
    inventory = Fleet(data).after(data.calls(CHANGE_REQUESTS_TABLE))
    return inventory.ended_stays + [
        (*interval, None, None) for interval in inventory.stays.values()
    ]


@brute_force
def net_change_feed(data):
    initial_rows = {row[:4]: row for row in Fleet(data).all_rows()}
    for row in resume_change_batches(data):
        old_row = initial_rows.pop(row[:4], None)
        if old_row != row:
            yield "update" if old_row else "insert", *row
    yield from (("delete", *row) for row in initial_rows.values())


@brute_force
def space_ledger_audit(data):
    inventory = Fleet(data).after(data.calls(CHANGE_REQUESTS_TABLE))
    for disk_id, disk in inventory.disks.items():
        used = inventory.used_space(disk)
        leaked = disk.capacity - disk.free_space - used
        yield disk_id, disk.capacity, disk.free_space, used, leaked, disk.lowest


@brute_force
def daily_request_outcomes(data):
    inventory = Fleet(data)
    status_counts = defaultdict(Counter)
    for request in data.calls(CHANGE_REQUESTS_TABLE):
        day = request.requested_at and request.requested_at.date()
        kind = request.kind if request.kind in CHANGE_KINDS else "unknown"
        status_counts[day, kind][inventory.apply(request)[0]] += 1
    for key, counts in status_counts.items():
        yield from (
            (*key, status, n, n / counts.total()) for status, n in counts.items()
        )


@brute_force
def user_request_outcomes(data):
    existing_ids = {user.user_id for user in data.app_users}
    for request in data.calls("user_requests"):
        outcome = "ERROR", 0
        if request.kind == "delete_user":
            outcome = "OK", int(request.user_id in existing_ids)
            if not request.dry_run:
                existing_ids.discard(request.user_id)
        elif request.kind == "add_user" and None in (
            request.user_id,
            request.user_name,
        ):
            outcome = "BAD_PARAMS", 0
        elif request.kind == "add_user":
            outcome = (
                ("ALREADY_EXISTS", 0) if request.user_id in existing_ids else ("OK", 1)
            )
            existing_ids.add(request.user_id)
        yield request.seq, request.kind, request.user_id, *outcome


@brute_force
def stream_place_files(data):
    inventory, counts = Fleet(data), Counter()
    for request in data.calls(CHANGE_REQUESTS_TABLE, "place_file"):
        counts[request.disk_id, inventory.apply(request)[0]] += (
            request.file_id is not None
        )
    for disk_id, disk in inventory.disks.items():
        statuses = ("OK", "BAD_PARAMS", "ALREADY_EXISTS")
        yield disk_id, *(
            counts[disk_id, status] for status in statuses
        ), disk.free_space


@brute_force
def stream_cost_by_type(data):
    inventory = Fleet(data).after(
        data.calls(CHANGE_REQUESTS_TABLE, "place_file", "unplace_file", "delete_file")
    )
    replica_counts = Counter()
    for file in data.data_files:
        replica_counts[file.file_type] += len(inventory.holders[file.file_id])
    return [
        (file_type, count, inventory.bill[file_type])
        for file_type, count in replica_counts.items()
    ]


@brute_force
def company_spelling_variants(data):
    def normalize(company):
        return unicodedata.normalize("NFKC", company).lower().strip(" ")

    for disk_id, ram_ids in group_by_key(
        (disk, ram) for ram, disk in data.attachments
    ).items():
        disk_company = data.disk[disk_id].company
        matching_rams = [
            data.ram[ram_id]
            for ram_id in ram_ids
            if normalize(data.ram[ram_id].company) == normalize(disk_company)
        ]
        for ram in matching_rams:
            if ram.company != disk_company:
                yield disk_id, ram.ram_id, disk_company, ram.company, normalize(
                    disk_company
                ), len(matching_rams) == len(ram_ids)


@brute_force
def disk_dependency_groups(data):
    disks_by_file = group_by_key(data.placements)
    linked_disk_sets = [
        *disks_by_file.values(),
        *group_by_key(data.attachments).values(),
    ]
    group_ids = components(
        data.disk, ((min(disks), disk) for disks in linked_disk_sets for disk in disks)
    )
    disk_counts = Counter(group_ids.values())
    file_counts = Counter(group_ids[min(disks)] for disks in disks_by_file.values())
    return [
        (disk, group_id, disk_counts[group_id], file_counts[group_id])
        for disk, group_id in group_ids.items()
    ]


@brute_force
def close_file_groups(data):
    disks_by_file = group_by_key(data.placements)
    file_sets = group_by_key((disk, file) for file, disk in data.placements).values()
    shared_disk_counts = Counter(
        pair for files in file_sets for pair in combinations(sorted(files), 2)
    )
    mutual_pairs = [
        pair
        for pair, n in shared_disk_counts.items()
        if all(2 * n >= len(disks_by_file[f]) for f in pair)
    ]
    group_ids = components(disks_by_file, mutual_pairs)
    group_sizes = Counter(group_ids.values())
    return [
        (file, group_id, group_sizes[group_id]) for file, group_id in group_ids.items()
    ]


def _remaining_free_space(data, rows):
    free_space = {disk.disk_id: disk.free_space for disk in data.disks}
    for row in rows:
        assert row.file_size == data.file[row.file_id].file_size
        if row.target_disk_id is not None:
            free_space[row.target_disk_id] -= row.file_size
    assert min(free_space.values(), default=0) >= 0
    return free_space


def _replica_disks_after_plan(data, rows):
    disks_by_file = group_by_key(data.placements)
    for row in rows:
        if row.target_disk_id is not None:
            assert row.target_disk_id not in disks_by_file[row.file_id]
            disks_by_file[row.file_id].add(row.target_disk_id)
    return disks_by_file


@laws
def assign_unplaced_files(data, rows):
    unplaced_ids = data.file.keys() - group_by_key(data.placements).keys()
    assert sorted(row.file_id for row in rows) == sorted(unplaced_ids)
    max_free_by_cost = defaultdict(int)
    for disk_id, free_space in _remaining_free_space(data, rows).items():
        unit_cost = data.disk[disk_id].unit_cost
        max_free_by_cost[unit_cost] = max(max_free_by_cost[unit_cost], free_space)
    for row in rows:
        feasible_costs = [
            unit_cost
            for unit_cost, free_space in max_free_by_cost.items()
            if free_space >= row.file_size
        ]
        if row.target_disk_id is None:
            assert not feasible_costs and row.storage_cost is None
        else:
            target_cost = data.disk[row.target_disk_id].unit_cost
            assert target_cost <= min(feasible_costs, default=target_cost)
            assert row.storage_cost == target_cost * row.file_size


def _assert_feasible_replicas_placed(data, rows, replicas, retiring_disks=frozenset()):
    assert_same_rows([(row.file_id, row.from_disk_id) for row in rows], replicas)
    free_space = _remaining_free_space(data, rows)
    disks_by_file = _replica_disks_after_plan(data, rows)
    for row in rows:
        assert row.target_disk_id not in retiring_disks
        if row.target_disk_id is None:
            candidate_disks = (
                free_space.keys() - retiring_disks - disks_by_file[row.file_id]
            )
            assert all(free_space[disk] < row.file_size for disk in candidate_disks)


@laws
def evacuate_retiring_disks(data, rows):
    retiring_disks = {
        request.disk_id for request in data.calls(CHANGE_REQUESTS_TABLE, "delete_disk")
    } - {None}
    replicas_to_move = [
        replica for replica in data.placements if replica.disk_id in retiring_disks
    ]
    _assert_feasible_replicas_placed(data, rows, replicas_to_move, retiring_disks)


@laws
def plan_second_copies(data, rows):
    single_replicas = [
        (file, *disks)
        for file, disks in group_by_key(data.placements).items()
        if len(disks) == 1
    ]
    _assert_feasible_replicas_placed(data, rows, single_replicas)


@laws
def rebalance_disks(data, rows):
    _remaining_free_space(data, rows)
    disks_by_file = _replica_disks_after_plan(data, rows)
    moved_replicas = [(row.file_id, row.from_disk_id) for row in rows]
    assert len(set(moved_replicas) & set(data.placements)) == len(moved_replicas)
    used_before = Counter()
    for file_id, disk_id in data.placements:
        used_before[disk_id] += data.file[file_id].file_size
    used_after = used_before.copy()
    for row in rows:
        used_after.update(
            {row.from_disk_id: -row.file_size, row.target_disk_id: row.file_size}
        )
    for row in rows:
        source, target = data.disk[row.from_disk_id], data.disk[row.target_disk_id]
        fill_ratios = [
            used[disk.disk_id] / (used_before[disk.disk_id] + disk.free_space)
            for disk in (source, target)
            for used in (used_before, used_after)
        ]
        assert np.allclose(row[-4:], fill_ratios)
        assert (
            row.from_fill_after < row.from_fill_before > 0.9
            and row.target_fill_after <= 0.8
        )
        assert row.from_fill_after >= 0.5 and target.unit_cost <= 2 * source.unit_cost
        assert row.cost_change == (target.unit_cost - source.unit_cost) * row.file_size

    # An overloaded disk that is still above its target fill ratio must have no valid move left.
    capacities = {
        disk.disk_id: used_before[disk.disk_id] + disk.free_space for disk in data.disks
    }
    headroom_by_disk = {
        disk_id: int(0.8 * capacity) - max(used_before[disk_id], used_after[disk_id])
        for disk_id, capacity in capacities.items()
    }
    targets = [
        (disk_id, headroom)
        for disk_id, headroom in headroom_by_disk.items()
        if headroom > 0
    ]
    for file_id, source_id in set(data.placements) - set(moved_replicas):
        size, capacity = data.file[file_id].file_size, capacities[source_id]
        is_overloaded = (
            used_before[source_id] > 0.9 * capacity
            and used_after[source_id] > 0.8 * capacity
        )
        if is_overloaded and 0 < size <= used_after[source_id] - capacity / 2:
            candidate_disks = {
                disk for disk, headroom in targets if headroom >= size
            } - disks_by_file[file_id]
            assert all(
                data.disk[disk].unit_cost > 2 * data.disk[source_id].unit_cost
                for disk in candidate_disks
            )


@laws
def plan_maintenance_waves(data, rows):
    assert sorted(row.disk_id for row in rows) == sorted(data.disk)
    wave_by_disk = dict(rows)
    blocked_waves = defaultdict(set)
    for disks in group_by_key(data.placements).values():
        replicas_per_wave = Counter(wave_by_disk[disk] for disk in disks)
        assert len(replicas_per_wave) > 1 or len(disks) == 1
        for disk in disks:
            if (
                len(replicas_per_wave) == 2
                and replicas_per_wave[wave_by_disk[disk]] == 1
            ):
                blocked_waves[disk] |= replicas_per_wave.keys()
    assert all(
        wave >= 1 and set(range(1, wave)) <= blocked_waves[disk] for disk, wave in rows
    )


@laws
def backup_disk_cover(data, rows):
    assert_same_rows(
        [row[:2] for row in rows], Counter(d for _, d in data.placements).items()
    )
    assert all(row.chosen is not None for row in rows)
    chosen_disks = {row.disk_id for row in rows if row.chosen}
    covering_disks = [
        disks & chosen_disks for disks in group_by_key(data.placements).values()
    ]
    assert all(covering_disks)
    assert {min(disks) for disks in covering_disks if len(disks) == 1} == chosen_disks


@laws
def approx_size_quantiles(data, rows):
    sizes_by_type = defaultdict(list)
    for file in sorted(data.data_files, key=lambda file: file.file_size):
        sizes_by_type[file.file_type].append(file.file_size)
    assert_same_rows(
        [row[:2] for row in rows],
        [(file_type, len(sizes)) for file_type, sizes in sizes_by_type.items()],
    )
    for file_type, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(sizes_by_type[file_type], estimate)
            upper_rank = bisect_right(sizes_by_type[file_type], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * count
                and upper_rank >= (quantile - 0.005) * count
            )


@laws
def approx_distinct_files(data, rows):
    requests = [
        request
        for request in data.calls(CHANGE_REQUESTS_TABLE, "place_file")
        if request.requested_at
    ]
    files_by_day = group_by_key(
        (r.requested_at.date(), r.file_id) for r in requests if r.file_id is not None
    )
    assert sorted(row.request_day for row in rows) == sorted(files_by_day)
    for day, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                set().union(
                    *(files_by_day[day - timedelta(lag)] for lag in range(window_days))
                )
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@laws
def approx_busiest_disks(data, rows):
    exact_counts = Counter(
        row.disk_id for row in data.change_requests if row.disk_id is not None
    )
    error_bound = 0.0005 * exact_counts.total()
    assert {
        disk for disk, count in exact_counts.items() if count >= 2 * error_bound
    } <= dict(rows).keys()
    for disk_id, estimate in rows:
        assert (
            exact_counts[disk_id]
            >= error_bound
            >= abs(estimate - exact_counts[disk_id])
        )


@laws
def approx_fitting_counts(data, rows):
    sizes = sorted(file.file_size for file in data.data_files)
    assert_same_rows(
        [row[:2] for row in rows], [(d.disk_id, d.free_space) for d in data.disks]
    )
    cdf_points = sorted({row[1:] for row in rows})
    assert (
        len(cdf_points) == len(dict(cdf_points))
        and sorted(cdf_points, key=lambda point: point[1]) == cdf_points
    )
    for free_space, estimate in cdf_points:
        assert 0 <= estimate <= len(sizes)
        assert abs(estimate - bisect_right(sizes, free_space)) <= max(
            0.005 * len(sizes), 1
        )


@laws
def disk_tier_clusters(data, rows):
    assert sorted(row.disk_id for row in rows) == sorted(data.disk)
    if not rows:
        return
    disks = sorted((disk.speed, disk.unit_cost, disk.disk_id) for disk in data.disks)
    points, tier_by_disk = np.log([disk[:2] for disk in disks]), dict(rows)
    points = (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), 1
    )
    tiers = np.array([tier_by_disk[disk[2]] - 1 for disk in disks])
    num_distinct = len({disk[:2] for disk in disks})
    assert set(tiers) == set(range(min(4, num_distinct)))
    assert len({(disk[:2], tier_by_disk[disk[2]]) for disk in disks}) == num_distinct
    centroids = np.array(
        [points[tiers == tier].mean(0) for tier in range(tiers.max() + 1)]
    )
    assert sorted(np.around(centroids, 9).tolist()) == np.around(centroids, 9).tolist()
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(tiers)), tiers]
    assert (assigned_distances <= distances.min(1) + 1e-9).mean() >= 0.98
    baseline_clusters = [
        cluster for cluster in np.array_split(points, 4) if len(cluster)
    ]
    assert (
        assigned_distances.sum()
        <= sum(
            ((cluster - cluster.mean(0)) ** 2).sum() for cluster in baseline_clusters
        )
        + 1e-9
    )


def area_under_roc(scores, labels):
    negative_scores = sorted(score for score, label in zip(scores, labels) if not label)
    positive_scores = [score for score, label in zip(scores, labels) if label]
    concordant_pairs = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    return concordant_pairs / (len(negative_scores) * len(positive_scores))


@laws
def file_deletion_model(data, rows):
    deleted_ids = {
        request.file_id for request in data.calls(CHANGE_REQUESTS_TABLE, "delete_file")
    }
    expected = [
        (file_id, file_id % 5 == 0, file_id in deleted_ids) for file_id in data.file
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    replica_counts = Counter(file_id for file_id, _ in data.placements)
    score_by_features = {}
    for row in rows:
        features = *data.file[row.file_id][1:], replica_counts[row.file_id]
        assert (
            0
            <= score_by_features.setdefault(features, row.delete_chance)
            == row.delete_chance
            <= 1
        )
    held_out_rows = [row for row in rows if row.held_out]
    labels = [row.was_deleted for row in held_out_rows]
    if min(labels.count(True), labels.count(False)) >= 100:
        train_labels = defaultdict(list)
        for row in rows:
            if not row.held_out:
                train_labels[data.file[row.file_id].file_type].append(row.was_deleted)
                train_labels[None].append(row.was_deleted)
        deletion_rates = {
            file_type: np.mean(type_labels)
            for file_type, type_labels in train_labels.items()
        }
        baseline_scores = [
            deletion_rates.get(data.file[row.file_id].file_type, deletion_rates[None])
            for row in held_out_rows
        ]
        model_auc = area_under_roc([row.delete_chance for row in held_out_rows], labels)
        assert model_auc >= area_under_roc(baseline_scores, labels) - 0.02
