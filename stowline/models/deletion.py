"""Predict the probability that a file will be deleted from its type, size and number of copies.

File type is target-encoded: each type's deletion rate, smoothed towards the overall rate for rare
types, gives the baseline log-odds. The encoding is stored as a table, so it supports any number of
types. A logistic regression then fits size and copy count, using that baseline as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import count_copies_per_file
from stowline.functions.rules import is_kind
from stowline.model import Inventory
from stowline.operators.frames import flag_matches, lookup_join
from stowline.operators.ordered import with_running_aggregates, sum_before
from stowline.scratch import materialize
from stowline.sources.store import Store

# Files whose id is a multiple of this are held out from training and used for evaluation.
HOLDOUT_MODULUS = 5
# Smoothing pseudo-count: each type gets this many extra files, deleted at the overall rate.
PRIOR_FILE_COUNT = 5
FEATURES = ("size_digits", "copy_doublings")


def label_files(inventory: Inventory, change_log: DataFrame) -> DataFrame:
    """Return every file with its ``copies`` count, ``was_deleted`` label and ``held_out`` flag."""
    deleted_ids = change_log.filter(is_kind("delete_file")).select("file_id").distinct()
    files = inventory.files.join(
        count_copies_per_file(inventory.placements), "file_id", "left"
    )
    files = flag_matches(
        files.fillna(0, ["copies"]), deleted_ids, ["file_id"], "was_deleted"
    )
    return files.withColumn("held_out", F.col("file_id") % HOLDOUT_MODULUS == 0)


@dataclass(frozen=True)
class DeletionModel:
    type_odds: DataFrame
    overall_odds: float
    intercept: float = 0.0
    weights: Sequence[float] = (0.0,) * len(FEATURES)

    @classmethod
    def fit(cls, train_df: DataFrame) -> DeletionModel:
        file_count = F.count("*")
        deleted_count = F.count_if("was_deleted")
        total_files, total_deleted = train_df.agg(file_count, deleted_count).first()
        overall_rate = (total_deleted + 0.5) / (total_files + 1)
        type_rate = (deleted_count + PRIOR_FILE_COUNT * overall_rate) / (
            file_count + PRIOR_FILE_COUNT
        )
        type_odds = train_df.groupBy("file_type").agg(
            F.log(type_rate / (1 - type_rate)).alias("log_odds")
        )
        baseline = cls(materialize(type_odds), log(overall_rate / (1 - overall_rate)))
        if total_deleted in (0, total_files):
            return baseline
        # Aggregate files with identical features into one weighted row so iterations scan less data.
        grouped = baseline._with_features(train_df).groupBy("log_odds", *FEATURES)
        grouped = materialize(
            grouped.agg(
                file_count.alias("files"), (deleted_count / file_count).alias("label")
            )
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="log_odds",
            weightCol="files",
            regParam=1e-4,
            tol=1e-4,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        fitted = regression.fit(assembler.transform(grouped))
        return replace(
            baseline, intercept=fitted.intercept, weights=fitted.coefficients.tolist()
        )

    def score(self, files: DataFrame) -> DataFrame:
        """Add ``delete_chance`` to rows that have ``file_type``, ``file_size`` and ``copies``."""
        weighted_sum = sum(
            weight * F.col(name) for weight, name in zip(self.weights, FEATURES)
        )
        probability = 1 / (
            1 + F.exp(-(F.col("log_odds") + self.intercept + weighted_sum))
        )
        return self._with_features(files).select(
            *files.columns, probability.alias("delete_chance")
        )

    def save(self, store: Store, **metrics: object) -> None:
        params = {
            "overall_odds": self.overall_odds,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        store.publish({"type_odds": self.type_odds}, deletion_model=params, **metrics)

    @classmethod
    def load(cls, store: Store) -> DeletionModel:
        snapshot = store.snapshot()
        return cls(snapshot.read("type_odds"), **snapshot.properties["deletion_model"])

    def _with_features(self, files: DataFrame) -> DataFrame:
        return lookup_join(files, self.type_odds, "file_type").withColumns(
            {
                "log_odds": F.coalesce("log_odds", F.lit(self.overall_odds)),
                "size_digits": F.length(F.bin("file_size")),
                "copy_doublings": F.log2(F.col("copies") + 1),
            }
        )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return exact ROC AUC: the fraction of concordant (deleted, kept) pairs, ties counting half."""
    score_counts = predictions.groupBy("delete_chance").agg(
        F.count_if("was_deleted").cast("double").alias("deleted"),
        F.count_if(~F.col("was_deleted")).cast("double").alias("kept"),
    )
    score_counts = with_running_aggregates(
        score_counts, ["delete_chance"], kept_below=sum_before("kept")
    )
    concordant_pairs = F.sum(
        F.col("deleted") * (F.col("kept_below") + F.col("kept") / 2)
    )
    return score_counts.agg(
        F.try_divide(concordant_pairs, F.sum("deleted") * F.sum("kept"))
    ).first()[0]
