"""In-memory reference implementation of the inventory that applies requests sequentially."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from stowline.model import RECORD_COLUMNS


@dataclass
class Disk:
    company: str
    speed: int
    free_space: int
    unit_cost: int
    files: set = field(default_factory=set)
    rams: set = field(default_factory=set)

    def __post_init__(self):
        self.capacity = self.lowest = self.free_space

    def values(self):
        return {
            name: vars(self)[name]
            for name in ("company", "speed", "free_space", "unit_cost")
        }


def is_valid_file(request):
    has_required_fields = None not in (
        request.file_id,
        request.file_type,
        request.file_size,
    )
    return has_required_fields and request.file_id > 0 and request.file_size >= 0


def is_valid_disk(request):
    has_required_fields = None not in (
        request.disk_id,
        request.company,
        request.speed,
        request.free_space,
        request.unit_cost,
    )
    return (
        has_required_fields
        and min(request.disk_id, request.speed, request.unit_cost) > 0
        and request.free_space >= 0
    )


class Fleet:
    """In-memory inventory. Each change kind has an ``on_<kind>`` handler that returns a status."""

    def __init__(self, data):
        self.files = dict(data.file)
        self.rams = dict(data.ram)
        self.disks = {row.disk_id: Disk(*row[1:]) for row in data.disks}
        self.holders = defaultdict(set)
        self.bill = defaultdict(int)
        self.now = (None, None)
        self.stays = {}
        self.ended_stays = []
        for file_id, disk_id in set(data.placements):
            self._link(file_id, disk_id)
            self.disks[disk_id].capacity += self.files[file_id].file_size
        for ram_id, disk_id in data.attachments:
            self.disks[disk_id].rams.add(ram_id)

    def apply(self, request):
        """Apply a request and return its status and, for place/unplace, the disk's free space."""
        self.now = request.seq, request.kind
        status = getattr(self, f"on_{request.kind}", lambda _: "ERROR")(request)
        reports_free_space = (
            request.kind in ("place_file", "unplace_file")
            and request.disk_id in self.disks
        )
        return status, (
            self.disks[request.disk_id].free_space if reports_free_space else None
        )

    def after(self, requests):
        for request in requests:
            self.apply(request)
        return self

    def _link(self, file_id, disk_id):
        file = self.files[file_id]
        disk = self.disks[disk_id]
        disk.files.add(file_id)
        self.holders[file_id].add(disk_id)
        self.stays[file_id, disk_id] = file_id, disk_id, file.file_size, self.now[0]
        self.bill[file.file_type] += file.file_size * disk.unit_cost

    def _unlink(self, file_id, disk_id, refund):
        file = self.files[file_id]
        disk = self.disks[disk_id]
        disk.files.remove(file_id)
        self.holders[file_id].remove(disk_id)
        self.ended_stays.append(self.stays.pop((file_id, disk_id)) + self.now)
        self.bill[file.file_type] -= file.file_size * disk.unit_cost
        disk.free_space += file.file_size if refund else 0

    def on_add_file(self, request):
        if not is_valid_file(request):
            return "BAD_PARAMS"
        return (
            "OK"
            if self.files.setdefault(request.file_id, request) is request
            else "ALREADY_EXISTS"
        )

    def on_add_disk(self, request):
        if not is_valid_disk(request):
            return "BAD_PARAMS"
        disk = Disk(
            request.company, request.speed, request.free_space, request.unit_cost
        )
        return (
            "OK"
            if self.disks.setdefault(request.disk_id, disk) is disk
            else "ALREADY_EXISTS"
        )

    def on_add_ram(self, request):
        has_required_fields = None not in (
            request.ram_id,
            request.company,
            request.ram_size,
        )
        if not has_required_fields or min(request.ram_id, request.ram_size) < 1:
            return "BAD_PARAMS"
        return (
            "OK"
            if self.rams.setdefault(request.ram_id, request) is request
            else "ALREADY_EXISTS"
        )

    def on_add_disk_and_file(self, request):
        for is_valid, exists in (
            (is_valid_file(request), request.file_id in self.files),
            (is_valid_disk(request), request.disk_id in self.disks),
        ):
            if not is_valid or exists:
                return "ALREADY_EXISTS" if is_valid else "ERROR"
        self.on_add_file(request)
        return self.on_add_disk(request)

    def on_delete_file(self, request):
        for disk_id in list(self.holders[request.file_id]):
            self._unlink(request.file_id, disk_id, refund=True)
        self.files.pop(request.file_id, None)
        return "OK"

    def on_delete_disk(self, request):
        if request.disk_id not in self.disks:
            return "NOT_EXISTS"
        for file_id in list(self.disks[request.disk_id].files):
            self._unlink(file_id, request.disk_id, refund=False)
        del self.disks[request.disk_id]
        return "OK"

    def on_delete_ram(self, request):
        if self.rams.pop(request.ram_id, None) is None:
            return "NOT_EXISTS"
        for disk in self.disks.values():
            disk.rams.discard(request.ram_id)
        return "OK"

    def on_place_file(self, request):
        file = self.files.get(request.file_id)
        disk = self.disks.get(request.disk_id)
        if file is None or disk is None:
            return (
                "BAD_PARAMS"
                if None in (request.file_id, request.disk_id)
                else "NOT_EXISTS"
            )
        if file.file_size > disk.free_space:
            return "BAD_PARAMS"
        if request.file_id in disk.files:
            return "ALREADY_EXISTS"
        self._link(request.file_id, request.disk_id)
        disk.free_space -= file.file_size
        disk.lowest = min(disk.lowest, disk.free_space)
        return "OK"

    def on_unplace_file(self, request):
        for disk_id in list(self.holders[request.file_id]):
            self._unlink(request.file_id, disk_id, refund=disk_id == request.disk_id)
        return "OK"

    def on_unplace_single_copy(self, request):
        if request.disk_id in self.holders[request.file_id]:
            self._unlink(request.file_id, request.disk_id, refund=True)
        return "OK"

    def on_attach_ram(self, request):
        if request.ram_id not in self.rams or request.disk_id not in self.disks:
            return (
                "ERROR" if None in (request.ram_id, request.disk_id) else "NOT_EXISTS"
            )
        if request.ram_id in self.disks[request.disk_id].rams:
            return "ALREADY_EXISTS"
        self.disks[request.disk_id].rams.add(request.ram_id)
        return "OK"

    def on_detach_ram(self, request):
        if (
            request.disk_id not in self.disks
            or request.ram_id not in self.disks[request.disk_id].rams
        ):
            return "NOT_EXISTS"
        self.disks[request.disk_id].rams.remove(request.ram_id)
        return "OK"

    def used_space(self, disk):
        return sum(self.files[file_id].file_size for file_id in disk.files)

    def record(self, entity, key):
        """Return the column values for a file, disk or RAM id, or an empty dict if not found."""
        if entity == "disk":
            return self.disks[key].values() if key in self.disks else {}
        table, columns = {
            "file": (self.files, ("file_type", "file_size")),
            "ram": (self.rams, ("company", "ram_size")),
        }[entity]
        return {
            column: getattr(table[key], column) for column in columns if key in table
        }

    def all_rows(self):
        rows = [
            ("data_files", {"file_id": key, **self.record("file", key)})
            for key in self.files
        ]
        rows += [
            ("rams", {"ram_id": key, **self.record("ram", key)}) for key in self.rams
        ]
        for disk_id, disk in self.disks.items():
            rows.append(("disks", {"disk_id": disk_id, **disk.values()}))
            rows += [
                ("placements", {"disk_id": disk_id, "file_id": key})
                for key in disk.files
            ]
            rows += [
                ("attachments", {"disk_id": disk_id, "ram_id": key})
                for key in disk.rams
            ]
        return [(table, *map(values.get, RECORD_COLUMNS)) for table, values in rows]

    def look_up(self, request):
        entity = request.kind.removeprefix("get_")
        key = getattr(request, f"{entity}_id")
        values = self.record(entity, key)
        return key, bool(values), *map(values.get, list(RECORD_COLUMNS)[3:])

    def answer(self, request):
        """Return ``(avg_size, amount, is_exclusive)`` for a scalar read request."""
        if request.kind == "cost_by_type":
            has_wrong_arg_type = (
                request.text_arg is None and request.file_id is not None
            )
            return None, -1 if has_wrong_arg_type else self.bill[request.text_arg], None
        disk = self.disks.get(request.disk_id) or Disk("", 0, 0, 0)
        attached_rams = [self.rams[ram_id] for ram_id in disk.rams]
        if request.kind == "disk_total_ram":
            return None, sum(ram.ram_size for ram in attached_rams) or -1, None
        if request.kind == "company_exclusive":
            is_same_company = all(ram.company == disk.company for ram in attached_rams)
            return None, None, request.disk_id in self.disks and is_same_company
        if request.disk_id is None and request.text_arg is not None:
            return -1.0, None, None
        return self.used_space(disk) / max(len(disk.files), 1), None, None

    def list_files(self, request):
        """Return ``(file_ids,)`` for a list read request."""
        if request.kind == "close_files":
            disk_ids = self.holders[request.file_id]
            exists = request.file_id in self.files
            candidate_ids = (
                sorted(self.files.keys() - {request.file_id}) if exists else []
            )
            return (
                [
                    key
                    for key in candidate_ids
                    if 2 * len(disk_ids & self.holders[key]) >= len(disk_ids)
                ][:10],
            )
        disk = self.disks.get(request.disk_id) or Disk("", 0, -1, 0)
        max_size, descending = disk.free_space, request.kind == "files_fitting_disk"
        if not descending:
            max_size = min(
                max_size, sum(self.rams[ram_id].ram_size for ram_id in disk.rams) or -1
            )
        fitting_ids = [
            key for key, file in self.files.items() if file.file_size <= max_size
        ]
        return (sorted(fitting_ids, reverse=descending)[:5],)

    def bill_rows(self):
        """Return the file, unplaced file and replica counts, stored size and cost per file type."""
        metrics_by_type = defaultdict(list)
        for key, file in self.files.items():
            replica_count = len(self.holders[key])
            metrics_by_type[file.file_type].append(
                (1, replica_count == 0, replica_count, replica_count * file.file_size)
            )
        return [
            (file_type, *map(sum, zip(*metrics)), self.bill[file_type])
            for file_type, metrics in metrics_by_type.items()
        ]
