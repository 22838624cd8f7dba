"""Derive the validity intervals of files, disks and RAM modules from a mixed change log.

Records never depend on links, so their intervals can be computed before any link is processed. A
*version* is a stored row with the ``seq`` of its insert and delete, ``from_seq`` and ``to_seq``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.changes.keyed import track_key_existence, extract_versions
from stowline.functions.rules import is_kind, is_valid
from stowline.model import (
    DELETE_KINDS,
    DISKS,
    FILES,
    Inventory,
    TableSpec,
    insert_kinds_for,
)
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.matching import greedy_matching
from stowline.operators.ordered import OrderedGroups
from stowline.scratch import materialize_all

PAIRED_INSERT = "add_disk_and_file"


def _track_record_existence(
    table: DataFrame, spec: TableSpec, requests: DataFrame, timeline: OrderedGroups
) -> DataFrame:
    """Track key existence. Paired inserts are read-only here, as their other insert may fail."""
    is_insert = is_kind(*insert_kinds_for(spec)) & is_valid(spec)
    is_delete = is_kind(DELETE_KINDS[spec])
    is_paired = is_kind(PAIRED_INSERT)
    events = requests.filter(is_insert | is_delete).select(
        "seq", *spec.columns, F.when(~is_paired, is_insert).alias("leaves_present")
    )
    return track_key_existence(table, events, timeline)


def build_record_versions(
    table: DataFrame, spec: TableSpec, requests: DataFrame, timeline: OrderedGroups
) -> DataFrame:
    """Build one table's row versions from its inserts and deletes, ignoring paired inserts."""
    return extract_versions(
        _track_record_existence(table, spec, requests, timeline), spec
    )


def build_file_and_disk_versions(
    inventory: Inventory,
    requests: DataFrame,
    timelines: Mapping[TableSpec, OrderedGroups],
) -> list[DataFrame]:
    """Build file and disk versions together, since paired inserts write to both tables.

    An id can be inserted once between two deletes, so ``(id, to_seq)`` is a slot for one insert. A
    paired insert is a candidate if no single insert precedes it in either of its slots. Candidates
    matched to both slots take precedence over later single inserts, but never over an initial row.
    """
    specs = (FILES, DISKS)
    tracked_dfs = (
        _track_record_existence(inventory.table(spec), spec, requests, timelines[spec])
        for spec in specs
    )
    is_candidate = "NOT was_present AND leaves_present IS NOT FALSE"
    candidate_dfs = materialize_all(
        *(tracked.filter(is_candidate) for tracked in tracked_dfs)
    )
    paired_dfs = [
        df.filter("leaves_present IS NULL").distinct() for df in candidate_dfs
    ]
    file_slots = paired_dfs[0].selectExpr("seq", "file_id", "to_seq AS file_until")
    disk_slots = paired_dfs[1].selectExpr("seq", "disk_id", "to_seq AS disk_until")
    accepted_pairs = greedy_matching(
        file_slots.join(disk_slots, "seq"),
        ["file_id", "file_until"],
        ["disk_id", "disk_until"],
    )

    def build_added_versions(
        spec: TableSpec, candidates: DataFrame, paired_candidates: DataFrame
    ) -> DataFrame:
        paired_inserts = paired_candidates.join(accepted_pairs, "seq").withColumn(
            "leaves_present", F.lit(True)
        )
        slot_key = [*spec.key, "to_seq"]
        single_inserts = candidates.filter("leaves_present AND seq IS NOT NULL")
        single_inserts = lookup_join(
            single_inserts, paired_inserts.select(*slot_key), slot_key, "left_anti"
        )
        return extract_versions(single_inserts.unionByName(paired_inserts), spec)

    added_dfs = materialize_all(
        *map(build_added_versions, specs, candidate_dfs, paired_dfs)
    )
    return [
        union_all([extract_versions(candidates.filter("seq IS NULL"), spec), added])
        for spec, candidates, added in zip(specs, candidate_dfs, added_dfs)
    ]


def initial(versions: DataFrame) -> DataFrame:
    return versions.filter("from_seq IS NULL")


def filter_current_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("to_seq IS NULL")
