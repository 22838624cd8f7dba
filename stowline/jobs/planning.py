"""Capacity planning and model training jobs. They are advisory and never modify the inventory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs.common import load_change_log, load_inventory, get_output_store
from stowline.models.affinity import mine_type_association_rules
from stowline.models.deletion import DeletionModel, area_under_roc, label_files
from stowline.models.forecast import forecast_days_to_full
from stowline.models.price import PriceModel
from stowline.models.tiers import TierModel
from stowline.plans import placement
from stowline.plans.backup import select_backup_disks
from stowline.plans.rebalance import plan_rebalance
from stowline.plans.waves import maintenance_waves
from stowline.scratch import materialize

logger = logging.getLogger(__name__)


def assign_unplaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan low-cost placements for all unplaced files at once, within each disk's capacity."""
    return placement.assign_unplaced_files(load_inventory(spark, data_dir))


def evacuate_retiring_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a target disk for every replica on a disk that has a delete request."""
    retiring_disks = load_change_log(spark, data_dir, "delete_disk").select("disk_id")
    return placement.plan_disk_evacuation(
        load_inventory(spark, data_dir), retiring_disks
    )


def plan_second_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a second replica for every file that is stored on only one disk."""
    return placement.plan_second_copies(load_inventory(spark, data_dir))


def backup_disk_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select disks for a full backup that cover every placed file, with no redundant disks."""
    return select_backup_disks(load_inventory(spark, data_dir).placements)


def rebalance_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan moves to low-cost disks with free space, bringing disks over 90% full towards 80%."""
    return plan_rebalance(load_inventory(spark, data_dir))


def plan_maintenance_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all disks into maintenance waves that keep every replicated file available."""
    return maintenance_waves(load_inventory(spark, data_dir))


def disk_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of price by speed and company, and return each disk's residual."""
    disks = load_inventory(spark, data_dir).disks
    model = PriceModel.fit(disks)
    model.save(get_output_store(spark, out_dir))
    return model.price(disks)


def disk_tier_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster disks into four tiers by speed and price, save the model and return assignments."""
    disks = load_inventory(spark, data_dir).disks
    model = TierModel.fit(disks)
    model.save(get_output_store(spark, out_dir))
    return model.assign(disks)


def file_deletion_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each file's deletion probability, and save the model with its held-out AUC."""
    inventory = load_inventory(spark, data_dir)
    labeled_files = materialize(
        label_files(inventory, load_change_log(spark, data_dir))
    )
    model = DeletionModel.fit(labeled_files.filter("NOT held_out"))
    predictions = model.score(labeled_files)
    auc = area_under_roc(predictions.filter("held_out"))
    logger.info("Area under the ROC curve on held-out files: %s", auc)
    model.save(get_output_store(spark, out_dir), held_out_auc=auc)
    return predictions.select("file_id", "held_out", "was_deleted", "delete_chance")


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of days until each disk is full."""
    return forecast_days_to_full(
        load_inventory(spark, data_dir), load_change_log(spark, data_dir)
    )


def file_type_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for file types that tend to be stored on the same disks."""
    return mine_type_association_rules(load_inventory(spark, data_dir))
