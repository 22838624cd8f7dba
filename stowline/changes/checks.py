"""Read-only data quality checks for change requests and inventory tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.changes.calls import select_requests
from stowline.functions.rules import (
    any_of,
    is_below_minimum,
    is_kind,
    has_missing_value,
)
from stowline.model import (
    CHANGE_KINDS,
    DELETE_KINDS,
    INVENTORY_TABLES,
    LINK_TABLES,
    RECORD_TABLES,
    Inventory,
    TableSpec,
    insert_kinds_for,
)
from stowline.operators.frames import flag_matches, lookup_join, union_all


def _is_insert_into(spec: TableSpec) -> Column:
    return is_kind(*insert_kinds_for(spec))


def rejection_reason() -> Column:
    """Return why a request is malformed regardless of inventory state, or null if well-formed."""
    is_missing = any_of(
        _is_insert_into(spec) & has_missing_value(spec) for spec in INVENTORY_TABLES
    )
    is_too_low = any_of(
        _is_insert_into(spec) & is_below_minimum(spec) for spec in INVENTORY_TABLES
    )
    is_unknown = ~is_kind(*CHANGE_KINDS)
    return (
        F.when(is_unknown, "unknown_kind")
        .when(is_missing, "missing")
        .when(is_too_low, "range")
    )


def find_value_violations(log: DataFrame) -> DataFrame:
    """Return one row per insert request and required column that is missing or out of range."""
    violations = [
        _build_violation_struct(spec, column)
        for spec in INVENTORY_TABLES
        for column in spec.required
    ]
    return (
        log.filter(rejection_reason().isin("missing", "range"))
        .select("seq", "kind", F.inline(F.array(*violations)))
        .filter("violation IS NOT NULL")
        .distinct()
    )


def _build_violation_struct(spec: TableSpec, column: str) -> Column:
    violation = F.when(F.col(column).isNull(), "missing")
    bad_value = F.lit(None).cast("long")
    if column in spec.minimums:
        violation = violation.when(F.col(column) < spec.minimums[column], "range")
        bad_value = F.col(column)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.when(_is_insert_into(spec), violation).alias("violation"),
        bad_value.alias("bad_value"),
    )


def find_duplicate_keys(inventory: Inventory, log: DataFrame) -> DataFrame:
    """Return the keys that appear in multiple insert requests or already exist in their table."""

    def find_table_duplicates(spec: TableSpec) -> DataFrame:
        inserts = select_requests(log, insert_kinds_for(spec), *spec.key).dropna()
        key_counts = inserts.groupBy(*spec.key).agg(
            F.count("*").alias("claim_count"), F.min("seq").alias("first_seq")
        )
        keys = flag_matches(key_counts, inventory.table(spec), spec.key, "in_snapshot")
        keys = keys.filter("in_snapshot OR claim_count > 1")
        return keys.withColumn("table_name", F.lit(spec.name))

    return union_all(map(find_table_duplicates, INVENTORY_TABLES)).select(
        "table_name",
        "file_id",
        "disk_id",
        "ram_id",
        "in_snapshot",
        "claim_count",
        "first_seq",
    )


def find_missing_parents(inventory: Inventory, log: DataFrame) -> DataFrame:
    """Return link requests that reference a missing parent, with the first request to insert it."""

    def find_orphans(parent: TableSpec) -> DataFrame:
        link_specs = [spec for spec in LINK_TABLES if parent in spec.parents]
        kinds = [kind for spec in link_specs for kind in insert_kinds_for(spec)]
        references = (
            log.filter(is_kind(*kinds)).select("seq", "kind", *parent.key).dropna()
        )
        parent_keys = inventory.table(parent).select(*parent.key)
        inserts_by_key = log.filter(_is_insert_into(parent)).groupBy(*parent.key)
        first_inserts = inserts_by_key.agg(F.min("seq").alias("first_add_seq"))
        unmatched = lookup_join(
            references, parent_keys, parent.key, "left_anti"
        ).distinct()
        return lookup_join(unmatched, first_inserts, parent.key).select(
            "seq",
            "kind",
            F.lit(parent.name).alias("parent_table"),
            F.col(*parent.key).alias("parent_id"),
            "first_add_seq",
        )

    return union_all(map(find_orphans, RECORD_TABLES))


def preview_cascades(inventory: Inventory, log: DataFrame) -> DataFrame:
    """Return the links that the log's deletes would cascade to, each with its earliest cause."""

    def find_cascaded_links(spec: TableSpec) -> DataFrame:
        links = inventory.table(spec)
        for parent in spec.parents:
            kind = DELETE_KINDS[parent]
            cause = F.struct(
                F.min("seq").alias("cause_seq"), F.lit(kind).alias("cause_kind")
            )
            deletes = (
                log.filter(is_kind(kind))
                .groupBy(*parent.key)
                .agg(cause.alias(parent.name))
            )
            links = lookup_join(links, deletes, parent.key)
        first_cause = F.least(*(parent.name for parent in spec.parents))
        return (
            links.withColumn("cause", first_cause)
            .filter("cause IS NOT NULL")
            .select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key[0]).alias("member_id"),
                "disk_id",
                "cause.*",
            )
        )

    return union_all(map(find_cascaded_links, LINK_TABLES))


def build_integrity_report(inventory: Inventory) -> DataFrame:
    """Count the rows and each kind of constraint violation per table, including empty tables.

    Parquet files and database exports do not enforce constraints, so run this on any inventory
    loaded from an external source.
    """

    def count_violations(spec: TableSpec) -> DataFrame:
        rows = inventory.table(spec)
        duplicate_counts = rows.groupBy(*spec.key).agg(
            (F.count("*") - 1).alias("duplicate_keys")
        )
        for parent in spec.parents:
            parent_keys = inventory.table(parent).select(*parent.key).distinct()
            rows = flag_matches(rows, parent_keys, parent.key, parent.name)
        is_orphan = ~has_missing_value(spec) & any_of(
            ~F.col(parent.name) for parent in spec.parents
        )
        flags = rows.select(
            F.lit(1).alias("row_count"),
            has_missing_value(spec).cast("int").alias("missing_values"),
            is_below_minimum(spec).cast("int").alias("out_of_range"),
            is_orphan.cast("int").alias("orphans"),
        )
        metric_cols = (
            "row_count",
            "missing_values",
            "out_of_range",
            "duplicate_keys",
            "orphans",
        )
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
        return union_all([flags, duplicate_counts]).agg(
            F.lit(spec.name).alias("table_name"), *totals
        )

    return union_all(map(count_violations, INVENTORY_TABLES))


def reconcile(original: Inventory, restored: Inventory) -> DataFrame:
    """Return every key that is missing, extra, changed or repeated in the ``restored`` inventory.

    ``finding`` is the first of those that applies. Comparisons are null-safe, including on keys.
    Each key's rows are aggregated to min and max values first, however many duplicates it has.
    """

    def compare_table(spec: TableSpec) -> DataFrame:
        value_cols = sorted(spec.values)
        sides = [original.table(spec).withColumn("is_copy", F.lit(False))]
        sides.append(restored.table(spec).withColumn("is_copy", F.lit(True)))
        differs = [
            (F.min(name) != F.max(name)) | (F.count(name) < F.count("*"))
            for name in value_cols
        ]
        changed_cols = F.array_compact(
            F.array(*map(F.when, differs, value_cols)).cast("array<string>")
        )
        key_stats = (
            union_all(sides)
            .groupBy(*spec.key)
            .agg(
                F.bool_and("is_copy").alias("is_extra"),
                F.count_if("is_copy").alias("restored_rows"),
                changed_cols.alias("differences"),
            )
        )
        return key_stats.withColumn("table_name", F.lit(spec.name))

    finding = (
        F.when(F.col("restored_rows") == 0, "missing")
        .when(F.col("is_extra"), "extra")
        .when(F.size("differences") > 0, "changed")
        .when(F.col("restored_rows") > 1, "repeated")
    )
    changed_cols = F.when(finding == "changed", F.col("differences")).otherwise(
        F.array()
    )
    mismatches = union_all(map(compare_table, INVENTORY_TABLES)).filter(
        finding.isNotNull()
    )
    return mismatches.select(
        "table_name",
        *(spec.key[0] for spec in RECORD_TABLES),
        finding.alias("finding"),
        "restored_rows",
        changed_cols.alias("changed_columns"),
    )
