"""Detect spelling variants of company names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import enrich_attachments
from stowline.functions.text import normalize_name
from stowline.model import Inventory
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize


def find_spelling_variants(inventory: Inventory) -> DataFrame:
    """Return the foreign attachments whose disk and RAM company names match once normalized.

    ``becomes_exclusive`` is true if fixing the spelling would leave the disk with a single vendor.
    """
    names = (
        inventory.disks.select("company")
        .union(inventory.rams.select("company"))
        .distinct()
    )
    names = materialize(names.withColumn("plain", normalize_name("company")))
    foreign = enrich_attachments(inventory).filter("is_foreign")
    foreign = lookup_join(
        foreign, names.toDF("disk_company", "plain_company"), "disk_company"
    )
    foreign = lookup_join(
        foreign, names.toDF("ram_company", "plain_ram_company"), "ram_company"
    )
    is_variant = F.col("plain_company") == F.col("plain_ram_company")
    disks = foreign.groupBy("disk_id").agg(
        F.bool_and(is_variant).alias("becomes_exclusive")
    )
    return lookup_join(foreign.filter(is_variant), disks, "disk_id").select(
        "disk_id",
        "ram_id",
        "disk_company",
        "ram_company",
        "plain_company",
        "becomes_exclusive",
    )
