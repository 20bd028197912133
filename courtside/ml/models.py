"""Winner classifiers: boosted trees, isotonic calibration and scoring.

Tree-parameter defaults follow the published configuration: 250 rounds of depth-4 trees at
learning rate 0.04 with 0.8 row and feature subsampling and log loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.ml.boosting import BoostedTrees, TreeParams, grow
from courtside.operators.ordering import chronological_positions

#: Places in time per block when the rows are looked up where a fold starts.
FOLD_BLOCK = 1 << 16


def fit(train: DataFrame, features: Sequence[str], params: TreeParams, label: str = "WIN") -> BoostedTrees:
    """Fit the classifier on all rows of ``train``."""
    return grow(train, features, params, label)[0]


def feature_names(model: BoostedTrees) -> list[str]:
    """The ordered feature list saved with the model."""
    return list(model.features)


def align_features(rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and then exactly ``features``, in their order, as doubles; a feature that ``rows`` lack is 0."""
    have = set(rows.columns)
    return rows.select(*keep, *[(F.col(f).cast("double") if f in have else F.lit(0.0)).alias(f) for f in features])


def score(model: BoostedTrees, rows: DataFrame, keep: Sequence[str] = ("GAME_ID", "TEAM_ID")) -> DataFrame:
    """probability that WIN = 1 and prediction = probability > 0.5, for each row."""
    out = align_features(rows, model.features, keep)
    return out.select(*keep, model.probability(out).alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def importances(model: BoostedTrees) -> list[tuple[str, float]]:
    """(feature, share of split gain) for every feature, from the fitted trees."""
    return model.importances()


# ---------------------------------------------------------------------------
# Calibration


def class_folds(train: DataFrame, folds: int = 3, label: str = "WIN") -> DataFrame:
    """Adds ``fold``: within each class, the rows in time order cut into ``folds`` contiguous parts.

    The order is that of ``row_number`` if the rows have it. Only the rows where a fold starts
    are looked up, so the rows themselves aren't moved.
    """
    if "row_number" not in train.columns:
        train = chronological_positions(train).drop("_n")
    rows = train.select(F.col(label).alias("label"), F.floor(F.col("row_number") / FOLD_BLOCK).alias("block"), "row_number")
    blocks: dict = {}
    for value, block, count in rows.groupBy("label", "block").count().orderBy("block").collect():
        blocks.setdefault(value, []).append((block, count))
    # Per class and fold: the block that the fold starts in, and how many rows of the class come before it there.
    starts = []
    for value, counts in blocks.items():
        n = sum(count for _, count in counts)
        for k in range(1, folds):
            before = -(-k * n // folds)
            for block, count in counts:
                if before < count:
                    starts.append((value, block, before + 1))
                    break
                before -= count
    fold = F.lit(0)
    if starts:
        chosen = reduce(Column.__or__, [F.col("label").eqNullSafe(v) & (F.col("block") == b) for v, b, _ in starts])
        place = F.row_number().over(Window.partitionBy("label", "block").orderBy("row_number"))
        wanted = reduce(Column.__or__, [F.col("label").eqNullSafe(v) & (F.col("block") == b) & (F.col("place") == p) for v, b, p in starts])
        for value, first in rows.where(chosen).withColumn("place", place).where(wanted).select("label", "row_number").collect():
            fold = fold + (F.col(label).eqNullSafe(value) & (F.col("row_number") >= first)).cast("int")
    others = [c for c in train.columns if c not in (label, "row_number")]
    return train.select(*others, label, fold.alias("fold"))


@dataclass
class CalibratedModel:
    """Per-fold tree models with an isotonic map each; the output averages the folds."""

    models: list
    calibrators: list
    features: list

    def transform(self, rows: DataFrame, keep: Sequence[str] = ("GAME_ID", "TEAM_ID")) -> DataFrame:
        """``keep``, the probability that WIN = 1 and the predicted class; a feature that ``rows`` lack is 0."""
        rows = align_features(rows, self.features, keep)
        out = rows.select(*keep, *[m.probability(rows).alias(f"_p{k}") for k, m in enumerate(self.models)])
        for k, iso in enumerate(self.calibrators):
            out = iso.setFeaturesCol(f"_p{k}").setPredictionCol(f"_c{k}").transform(out)
        cal_cols = [F.col(f"_c{k}") for k in range(len(self.calibrators))]
        prob = sum(cal_cols[1:], cal_cols[0]) / float(len(cal_cols))
        return out.select(*keep, prob.alias("probability")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )


def fit_calibrated(
    train: DataFrame, features: Sequence[str], params: TreeParams, folds: int = 3, label: str = "WIN"
) -> CalibratedModel:
    """Per fold: boosted trees on the other folds, an isotonic map from their score to the label on this one."""
    data = class_folds(train, folds, label)
    # The folds' trees grow side by side, in the same jobs.
    models = grow(data, features, params, label, [F.col("fold") != k for k in range(folds)])

    def calibrate(k: int):
        held = align_features(data.where(F.col("fold") == k), features, [F.col(label).cast("double").alias(label)])
        held = held.select(models[k].probability(held).alias("_score"), label)
        return IsotonicRegression(isotonic=True, featuresCol="_score", labelCol=label).fit(held)

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return CalibratedModel(models, list(pool.map(calibrate, range(folds))), list(features))
