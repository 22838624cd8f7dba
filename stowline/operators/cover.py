"""Minimal set cover: a cover with no redundant sets."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.scratch import materialize


def minimal_set_cover(members: DataFrame) -> DataFrame:
    """Return the ``set_id`` of each set in a cover where every set uniquely covers some element.

    In each iteration, every uncovered element votes for one of its sets. Sets with no votes are
    redundant and are dropped. A set that is the only remaining candidate for an element is
    selected, and all its elements become covered. The first iteration favours large sets to keep
    the cover small. Later ones use a new random order to break up long chains of tied sets.
    """
    set_sizes = members.groupBy("set_id").agg(F.count("*").alias("weight"))
    members = lookup_join(members, set_sizes, "set_id")
    selected_dfs = []
    for seed in count():
        priority = F.struct("weight", F.xxhash64(F.lit(seed), "set_id"), "set_id")
        votes = members.groupBy("element").agg(
            F.max(priority)["set_id"].alias("set_id"),
            (F.min("set_id") == F.max("set_id")).alias("is_last"),
        )
        candidates = materialize(
            votes.groupBy("set_id").agg(F.bool_or("is_last").alias("is_last"))
        )
        selected_dfs.append(candidates.filter("is_last").select("set_id"))
        members = lookup_join(members.drop("weight"), candidates, "set_id", "inner")
        covered = members.filter("is_last").select("element").distinct()
        uncovered = lookup_join(
            members.filter("NOT is_last"), covered, "element", "left_anti"
        )
        members = materialize(
            uncovered.select("set_id", "element", F.lit(0).alias("weight"))
        )
        if members.isEmpty():
            return union_all(selected_dfs)
