"""Cluster disks into tiers by speed and price using k-means.

Disks are first deduplicated into weighted feature points. Centroids are initialized from
equal-sized speed quantiles, so the result is deterministic and never worse than that baseline.
MLlib's k-means does not accept initial centroids, so the iteration is implemented here.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stowline.operators.ordered import with_running_aggregates, sum_before
from stowline.scratch import materialize
from stowline.sources.store import Store

FEATURE_COLUMNS = ("speed", "unit_cost")

Point = list[float]


@dataclass(frozen=True)
class TierModel:
    """K-means model on standardized logs of ``FEATURE_COLUMNS``. Tier ``n`` is the n-th centroid."""

    means: Point
    scales: Point
    centres: list[Point]

    @classmethod
    def fit(
        cls, disks: DataFrame, tiers: int = 4, tolerance: float = 0.005
    ) -> TierModel:
        """Fit until another iteration would reassign at most a ``tolerance`` fraction of disks."""
        log_features = [F.log(feature) for feature in FEATURE_COLUMNS]
        stddevs = [
            F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(1.0)
            for col in log_features
        ]
        means = [F.zeroifnull(F.avg(col)) for col in log_features]
        num_disks, means, scales = disks.agg(
            F.count("*"), F.array(*means), F.array(*stddevs)
        ).first()
        model = cls(means, scales, [[0.0, 0.0]])
        if not num_disks:
            return model
        points = materialize(
            disks.groupBy(*model._coordinates()).agg(F.count("*").alias("weight"))
        )
        centroids = _init_quantile_centroids(
            points, num_disks, min(tiers, points.count())
        )
        return replace(
            model, centres=_refine_centroids(points, centroids, tolerance * num_disks)
        )

    def assign(self, disks: DataFrame) -> DataFrame:
        tier = (_nearest_centroid(self.centres)["index"] + 1).cast("long")
        return disks.select("disk_id", *self._coordinates()).select(
            "disk_id", tier.alias("tier")
        )

    def save(self, store: Store) -> None:
        store.publish({}, tier_model=asdict(self))

    @classmethod
    def load(cls, store: Store) -> TierModel:
        return cls(**store.snapshot().properties["tier_model"])

    def _coordinates(self) -> list[Column]:
        return [
            ((F.log(feature) - mean) / scale).alias(axis)
            for axis, feature, mean, scale in zip(
                "xy", FEATURE_COLUMNS, self.means, self.scales
            )
        ]


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(index).alias("index"),
        )
        for index, (x, y) in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _weighted_mean() -> Column:
    axis_means = [
        F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in "xy"
    ]
    return F.array(*axis_means).alias("mean")


def _init_quantile_centroids(
    points: DataFrame, total_weight: int, num_buckets: int
) -> list[Point]:
    """Return each quantile bucket's mean, splitting the weight of points that span buckets."""
    bucket_size, remainder = divmod(total_weight, num_buckets)

    def bucket_start(bucket: Column) -> Column:
        return bucket.cast("long") * bucket_size + F.least(bucket, F.lit(remainder))

    bucket, offset = F.col("run"), F.col("first")
    overlap = F.least(offset + F.col("weight"), bucket_start(bucket + 1)) - F.greatest(
        offset, bucket_start(bucket)
    )
    bucketed = (
        with_running_aggregates(points, ["x", "y"], first=sum_before("weight"))
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .withColumn("weight", overlap)
        .filter("weight > 0")
    )
    return sorted(
        row.mean for row in bucketed.groupBy("run").agg(_weighted_mean()).collect()
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Point], max_reassigned: float
) -> list[Point]:
    """Run k-means to convergence and return the centroids in ascending order of cluster mean."""
    previous = None
    while True:
        clusters = _collect_cluster_stats(points, centroids, previous or centroids)
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < len(centroids):
            # Reseed empty clusters at the point farthest from its centroid.
            farthest_points = sorted(row.farthest for row in clusters if row.points > 1)
            reseeded = [[farthest_points[-1].x, farthest_points[-1].y]] * (
                len(centroids) - len(clusters)
            )
            previous, centroids = None, means + reseeded
        elif previous and sum(cluster.moved for cluster in clusters) <= max_reassigned:
            # Round so that tiers with the same speed tie despite floating-point error in the means.
            sort_keys = [(round(x, 9), y) for x, y in centroids]
            return [centroid for _, centroid in sorted(zip(sort_keys, previous))]
        else:
            previous, centroids = centroids, means


def _collect_cluster_stats(
    points: DataFrame, centroids: list[Point], previous: list[Point]
) -> list[Row]:
    is_reassigned = F.col("nearest.index") != _nearest_centroid(previous)["index"]
    clusters = (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.index")
        .agg(
            _weighted_mean(),
            F.count("*").alias("points"),
            F.sum(F.when(is_reassigned, F.col("weight")).otherwise(0)).alias("moved"),
            F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
        )
    )
    return sorted(clusters.collect())
