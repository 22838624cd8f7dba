"""Log-log regression of disk unit cost on speed, with company fixed effects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join
from stowline.scratch import materialize
from stowline.sources.store import Store


@dataclass(frozen=True)
class PriceModel:
    """``log(unit_cost) = company intercept + slope * log(speed)``."""

    slope: float
    constants: DataFrame

    @classmethod
    def fit(cls, disks: DataFrame) -> PriceModel:
        """Fit exact least squares from per-company moments in one pass, for any number of companies."""
        log_speed = F.log("speed")
        log_cost = F.log("unit_cost")
        company_stats = materialize(
            disks.groupBy("company").agg(
                F.avg(log_speed).alias("speed"),
                F.avg(log_cost).alias("cost"),
                F.regr_sxx(log_cost, log_speed).alias("speed_spread"),
                F.regr_sxy(log_cost, log_speed).alias("joint_spread"),
                (F.min(log_speed) < F.max(log_speed)).alias("varies"),
            )
        )
        pooled_slope = F.try_divide(F.sum("joint_spread"), F.sum("speed_spread"))
        slope = company_stats.filter("varies").agg(pooled_slope).first()[0] or 0.0
        intercept = F.col("cost") - slope * F.col("speed")
        return cls(slope, company_stats.select("company", intercept.alias("constant")))

    def price(self, disks: DataFrame) -> DataFrame:
        """Return each disk's ``expected_cost`` and ``price_ratio``, both null for unseen companies."""
        expected_cost = F.exp(F.col("constant") + self.slope * F.log("speed"))
        return lookup_join(disks, self.constants, "company").select(
            "disk_id",
            "unit_cost",
            expected_cost.alias("expected_cost"),
            (F.col("unit_cost") / expected_cost).alias("price_ratio"),
        )

    def save(self, store: Store) -> None:
        store.publish({"company_constants": self.constants}, price_slope=self.slope)

    @classmethod
    def load(cls, store: Store) -> PriceModel:
        snapshot = store.snapshot()
        return cls(
            snapshot.properties["price_slope"], snapshot.read("company_constants")
        )
