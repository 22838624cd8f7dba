"""Hypergraph colouring: colour elements so that no set of two or more is monochromatic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import flag_matches, lookup_join, union_all
from stowline.operators.kernels import colour_in_order
from stowline.scratch import materialize
from stowline.session import get_group_row_limit


def greedy_colouring(members: DataFrame) -> DataFrame:
    """Colour ``(set_id, element)`` rows and return ``(element, colour)``, omitting colour 1.

    Elements are processed in hash order, and each gets the lowest colour that leaves no set
    monochromatic, so a set only constrains its last element. Each iteration colours the elements
    whose choice no longer depends on an uncoloured one (Jones and Plassmann, 1993). Once the
    remainder fits in a single task, it is coloured there using the same rule.
    """
    last_element = F.max_by("element", F.xxhash64("element")).alias("last")
    constraints = lookup_join(
        members, members.groupBy("set_id").agg(last_element), "set_id"
    ).filter("element != last")
    constraints = materialize(constraints)
    uncoloured = constraints.select(F.col("last").alias("element")).distinct()
    constraints = flag_matches(constraints, uncoloured, ["element"], "waits")
    constraints = materialize(
        constraints.withColumn("colour", F.expr("if(waits, 0L, 1L)")).drop("waits")
    )
    coloured_dfs = []
    while True:
        coloured_dfs.append(materialize(_colour_ready_elements(constraints)))
        constraints = lookup_join(
            constraints, coloured_dfs[-1].toDF("last", "chosen"), "last", "left_anti"
        )
        constraints = lookup_join(
            constraints, coloured_dfs[-1].toDF("element", "chosen"), "element"
        )
        colour = F.coalesce("chosen", "colour")
        constraints = materialize(
            constraints.withColumn("colour", colour).drop("chosen")
        )
        if constraints.count() <= get_group_row_limit(constraints.sparkSession):
            break
    sorted_df = constraints.repartition(1).sortWithinPartitions(
        F.xxhash64("last"), "set_id"
    )
    coloured_dfs.append(
        sorted_df.mapInArrow(colour_in_order, "element long, colour long")
    )
    return union_all(coloured_dfs).filter("colour > 1")


def _colour_ready_elements(constraints: DataFrame) -> DataFrame:
    """Colour the elements whose choice does not depend on an uncoloured element.

    Each constraint row is a non-last element of a set, with its ``colour`` or 0 if unassigned.
    """
    assigned_colour = F.nullif("colour", F.lit(0))
    set_stats = constraints.groupBy("set_id", "last").agg(
        F.min(assigned_colour).eqNullSafe(F.max(assigned_colour)).alias("alike"),
        F.max("colour").alias("colour"),
        (F.min("colour") == 0).alias("open"),
    )
    conflicts = set_stats.groupBy("last").agg(
        F.expr("collect_set(colour) FILTER (WHERE alike AND NOT open) AS barred"),
        F.expr("collect_set(colour) FILTER (WHERE alike AND open) AS in_doubt"),
    )
    min_colour = F.expr(
        "array_min(array_except(sequence(1L, size(barred) + 1L), barred))"
    )
    is_ready = ~F.arrays_overlap("in_doubt", F.array(F.lit(0), min_colour))
    return conflicts.filter(is_ready).select(
        F.col("last").alias("element"), min_colour.alias("colour")
    )
