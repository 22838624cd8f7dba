"""Recover an inventory that satisfies all constraints from a corrupted one, without a backup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.changes.keyed import violated_constraint
from stowline.functions.rules import any_of, is_valid
from stowline.model import (
    LINK_TABLES,
    RECORD_COLUMNS,
    RECORD_TABLES,
    Inventory,
    TableSpec,
)
from stowline.operators.frames import flag_matches, lookup_join, union_all
from stowline.scratch import materialize_all


@dataclass(frozen=True)
class SalvageResult:
    """The valid ``inventory``, and the quarantined rows with their ``reason`` and ``row_count``."""

    inventory: Inventory
    set_aside: DataFrame


def salvage(corrupted: Inventory) -> SalvageResult:
    """Keep at most one valid row per key and quarantine the rest, without imputing values.

    A quarantined row gets the first reason that applies: ``missing`` (missing value), ``range``
    (value out of range), ``conflict`` (its key's most frequent valid versions tie), ``outvoted``
    (another version is more frequent), ``orphan`` (its parent was not kept) or ``repeat`` (duplicate
    of a kept row). Free space is not adjusted, since a copy whose link is lost may still be on disk.
    """
    validated: dict[str, DataFrame] = {}
    valid_inventory = Inventory(
        lambda name: validated[name].filter("reason IS NULL").drop("reason", "rows")
    )

    records = [
        _validate_records(_count_row_versions(corrupted, spec), spec)
        for spec in RECORD_TABLES
    ]
    validated.update(
        zip((spec.name for spec in RECORD_TABLES), materialize_all(*records))
    )
    links = [
        _validate_links(_count_row_versions(corrupted, spec), spec, valid_inventory)
        for spec in LINK_TABLES
    ]
    validated.update(zip((spec.name for spec in LINK_TABLES), materialize_all(*links)))

    versions = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in validated.items()
    )
    quarantined = versions.selectExpr(
        "table_name",
        *RECORD_COLUMNS,
        "coalesce(reason, 'repeat') AS reason",
        "if(reason IS NULL, rows - 1, rows) AS row_count",
    )
    return SalvageResult(valid_inventory, quarantined.filter("row_count > 0"))


def _count_row_versions(corrupted: Inventory, spec: TableSpec) -> DataFrame:
    return corrupted.table(spec).groupBy(*spec.columns).agg(F.count("*").alias("rows"))


def _validate_records(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a rejection ``reason``. A key's mode is unique if its lowest and highest modes match."""
    values = F.struct(*spec.values)
    lowest_mode = F.min_by(values, F.struct(-F.col("rows"), values))
    highest_mode = F.max_by(values, F.struct("rows", values))
    unique_mode = F.when(lowest_mode == highest_mode, highest_mode).alias("winner")
    modes = versions.filter(is_valid(spec)).groupBy(*spec.key).agg(unique_mode)
    reason = violated_constraint(spec).when(F.isnull("winner"), "conflict")
    reason = reason.when(values != F.col("winner"), "outvoted")
    return lookup_join(versions, modes, spec.key).select(
        *versions.columns, reason.alias("reason")
    )


def _validate_links(
    versions: DataFrame, spec: TableSpec, valid_inventory: Inventory
) -> DataFrame:
    links = versions
    for parent in spec.parents:
        links = flag_matches(
            links, valid_inventory.table(parent), parent.key, parent.name
        )
    is_orphan = any_of(~F.col(parent.name) for parent in spec.parents)
    reason = violated_constraint(spec).when(is_orphan, "orphan")
    return links.select(*versions.columns, reason.alias("reason"))
