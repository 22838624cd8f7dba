"""Read an inventory from a text dump of numbered, tab-separated lines with tables interleaved."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.changes.keyed import insert_rows
from stowline.functions.rules import any_of
from stowline.functions.text import looks_like_integer, parse_integer
from stowline.model import (
    ATTACHMENTS,
    BAD_PARAMS,
    ERROR,
    INVENTORY_TABLES,
    LINK_TABLES,
    LONG,
    OK,
    RECORD_TABLES,
    BatchResult,
    Inventory,
    TableSpec,
)
from stowline.operators.frames import empty_frame, union_all
from stowline.session import run_concurrently

SEPARATOR = "\t"
NULL_FIELD = "\\N"


@dataclass(frozen=True)
class DumpImportResult:
    """The accepted rows, every line's status and reason, and the rejected lines with their text."""

    inventory: Inventory
    outcomes: DataFrame
    quarantine: DataFrame


def _matches_table_layout(spec: TableSpec) -> Column:
    field_count = F.size(F.split("raw_line", SEPARATOR))
    return (F.col("table_name") == spec.name) & (field_count == len(spec.columns))


def _fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Split one table's well-formed lines into ``seq`` and the table's columns, as strings."""
    fields = F.split("raw_line", SEPARATOR)
    columns = [
        F.nullif(F.get(fields, index), F.lit(NULL_FIELD)).alias(column)
        for index, column in enumerate(spec.columns)
    ]
    return lines.filter(_matches_table_layout(spec)).select(
        F.col("line_no").alias("seq"), *columns
    )


def import_dump(lines: DataFrame) -> DumpImportResult:
    """Insert the lines into an empty inventory.

    Record tables are loaded first, since a link may appear before the records it references.
    """
    spark = lines.sparkSession
    results: dict[TableSpec, BatchResult] = {}

    def get_inserted_rows(spec: TableSpec) -> DataFrame:
        return results[spec].changes[spec.name].added

    def load_table(spec: TableSpec) -> BatchResult:
        parents = [get_inserted_rows(parent) for parent in spec.parents]
        invalid_status = ERROR if spec is ATTACHMENTS else BAD_PARAMS
        empty_df = empty_frame(spark, spec.schema)
        return insert_rows(
            empty_df, spec, _fields(lines, spec), parents, invalid_status
        )

    for specs in (RECORD_TABLES, LINK_TABLES):
        results.update(
            zip(
                specs,
                run_concurrently(spark, [partial(load_table, spec) for spec in specs]),
            )
        )

    is_well_formed = any_of(map(_matches_table_layout, INVENTORY_TABLES)).eqNullSafe(
        True
    )
    malformed = lines.filter(~is_well_formed).select("line_no", "table_name").distinct()
    outcome_dfs = [malformed.select("*", F.lit(ERROR), F.lit("shape"))] + [
        result.outcomes.select("seq", F.lit(spec.name), "status", "reason")
        for spec, result in results.items()
    ]
    outcomes = union_all(
        df.toDF("line_no", "table_name", "status", "reason") for df in outcome_dfs
    )
    rejected = outcomes.filter(F.col("status") != OK)
    return DumpImportResult(
        Inventory.of(
            **{spec.name: get_inserted_rows(spec) for spec in INVENTORY_TABLES}
        ),
        outcomes,
        rejected.join(lines.select("line_no", "raw_line").distinct(), "line_no"),
    )


def find_unparseable_fields(lines: DataFrame) -> DataFrame:
    """Return the numeric fields of well-formed lines that do not parse as 64-bit integers."""
    fields = F.split("raw_line", SEPARATOR)
    numeric_names = F.lit(None)
    for spec in INVENTORY_TABLES:
        names = [
            F.lit(column.name if column.dataType == LONG else None)
            for column in spec.schema
        ]
        numeric_names = F.when(_matches_table_layout(spec), F.array(*names)).otherwise(
            numeric_names
        )
    named_fields = F.inline(F.arrays_zip(numeric_names, fields)).alias(
        "column_name", "raw_value"
    )
    value = F.col("raw_value")
    problem = F.when(looks_like_integer(value), "overflow").otherwise("not_integer")
    return (
        lines.select("line_no", "table_name", named_fields)
        .filter(F.col("column_name").isNotNull() & (value != NULL_FIELD))
        .filter(parse_integer(value).isNull())
        .withColumn("problem", problem)
        .distinct()
    )
