"""Association rule mining for file types that co-occur on disks.

Itemsets of up to three types are counted with Apriori (Agrawal and Srikant, VLDB 1994), which
extends only frequent itemsets at each level. MLlib's FP-growth has no limit on itemset length, so a
few mirrored disks with many types would make it enumerate every subset of those types.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import join_copy_sizes
from stowline.model import Inventory
from stowline.operators.frames import lookup_join, union_all
from stowline.scratch import materialize
from stowline.session import get_shuffle_partitions


def mine_type_association_rules(
    inventory: Inventory, support: float = 0.02, min_confidence: float = 0.5
) -> DataFrame:
    """Mine rules of the form "a disk with these one or two types also has ``implied_type``".

    ``support`` is the minimum fraction of non-empty disks that must contain all of a rule's types.
    """
    spark = inventory.placements.sparkSession
    total_disks = inventory.placements.select("disk_id").distinct().count()
    min_disk_count = ceil(Fraction(str(support)) * total_disks)

    def find_frequent(itemsets: DataFrame) -> DataFrame:
        counts = itemsets.groupBy("types").agg(F.count("*").alias("disk_count"))
        return materialize(counts.filter(F.col("disk_count") >= min_disk_count))

    disk_types = join_copy_sizes(inventory).select("disk_id", "file_type").distinct()
    disk_types = materialize(disk_types).withColumn("types", F.array("file_type"))
    singletons = find_frequent(disk_types)
    # Keeping only frequent types bounds basket size at 1 / support times the average types per disk.
    baskets = materialize(
        lookup_join(disk_types, singletons, "types", "left_semi")
        .repartition(get_shuffle_partitions(spark), "disk_id")
        .groupBy("disk_id")
        .agg(F.sort_array(F.collect_list("file_type")).alias("rest"))
        .select(F.array().cast("array<string>").alias("types"), "rest")
    )
    prefixes = _extend_itemsets(baskets)
    pairs = find_frequent(_extend_itemsets(prefixes))
    triples = find_frequent(
        _extend_itemsets(_extend_itemsets(_prune_infrequent_pairs(prefixes, pairs)))
    )

    rules = union_all([pairs, triples]).withColumn("implied_type", F.explode("types"))
    rules = rules.withColumn("given", F.array_remove("types", F.col("implied_type")))
    rules = lookup_join(
        rules, union_all([singletons, pairs]).toDF("given", "given_count"), "given"
    )
    consequents = singletons.selectExpr(
        "types[0] AS implied_type", "disk_count AS implied_count"
    )
    confidence = F.col("disk_count") / F.col("given_count")
    return lookup_join(
        rules.filter(confidence >= min_confidence), consequents, "implied_type"
    ).select(
        F.get("given", 0).alias("first_type"),
        F.get("given", 1).alias("second_type"),
        "implied_type",
        "disk_count",
        confidence.alias("confidence"),
        (confidence * total_disks / F.col("implied_count")).alias("lift"),
    )


def _prune_infrequent_pairs(prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``rest`` to the types that form a frequent pair with the single type in ``types``.

    Pruning before the baskets are exploded into pairs avoids shuffling those pairs.
    """
    pair_items = pairs.selectExpr("slice(types, 1, 1) AS first", "types[1] AS second")
    extensions = (
        pair_items.groupBy("first")
        .agg(F.collect_list("second"))
        .toDF("types", "partners")
    )
    pruned = F.sort_array(F.array_intersect("rest", "partners"))
    return lookup_join(prefixes, extensions, "types", "inner").select(
        "types", pruned.alias("rest")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``types`` with each type in ``rest``, the basket's remaining types in sort order."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("position", "next"))
    return exploded.select(
        F.array_append("types", F.col("next")).alias("types"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
    )
