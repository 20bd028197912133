"""Saved models, keyed by what they were trained on.

A model is saved under the shared checkpoint folder in a directory named by
a digest of its kind, parameters and the input tables' sizes and modification
times. Jobs that need the same model on the same data load it instead of
refitting; any change to an input table changes the digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from courtside.ml.boosting import BoostedTrees
from courtside.ml.models import CalibratedModel
from courtside.session import checkpoint_root
from courtside.sources.landed import table_path


def _fs_signature(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return f"{path}:absent"
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def model_dir(spark: SparkSession, root: str, tables: Sequence[str], kind: str, params: object) -> str:
    """Directory of the model of ``kind`` fitted with ``params`` on the tables under ``root``."""
    parts = [kind, repr(params)] + [_fs_signature(spark, table_path(spark, root, t)) for t in tables]
    digest = hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/courtside-models/{kind}-{digest}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def save_pipeline(model: BoostedTrees, path: str) -> None:
    """Persist a fitted classifier with its ordered feature list."""
    model.save(SparkSession.active(), path)


def load_pipeline(path: str) -> BoostedTrees:
    return BoostedTrees.load(SparkSession.active(), path)


def cached_pipeline(spark: SparkSession, path: str, fit: Callable[[], BoostedTrees]) -> BoostedTrees:
    """Load the classifier saved at ``path`` or fit and save it."""
    if _exists(spark, f"{path}/_done"):
        return load_pipeline(f"{path}/model")
    model = fit()
    save_pipeline(model, f"{path}/model")
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{path}/_done")
    return model


def cached_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table saved at ``path``, or build and save it."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_calibrated(spark: SparkSession, model: CalibratedModel, path: str) -> None:
    """Persist each fold's trees and calibration map, then the number of folds and the ordered feature list."""
    for k, (m, iso) in enumerate(zip(model.models, model.calibrators)):
        m.save(spark, f"{path}/fold{k}/trees")
        iso.write().overwrite().save(f"{path}/fold{k}/isotonic")
    about = spark.createDataFrame([(len(model.models), model.features)], "folds int, features array<string>")
    about.write.mode("overwrite").parquet(f"{path}/about")


def has_calibrated(spark: SparkSession, path: str) -> bool:
    """Whether a whole calibrated model is saved at ``path``."""
    return _exists(spark, f"{path}/about/_SUCCESS")


def load_calibrated(spark: SparkSession, path: str) -> CalibratedModel:
    """The calibrated model saved at ``path``, from that folder alone."""
    about = spark.read.parquet(f"{path}/about").first()
    folds = range(about["folds"])
    models = [BoostedTrees.load(spark, f"{path}/fold{k}/trees") for k in folds]
    isos = [IsotonicRegressionModel.load(f"{path}/fold{k}/isotonic") for k in folds]
    return CalibratedModel(models, isos, list(about["features"]))


def cached_calibrated(spark: SparkSession, path: str, fit: Callable[[], CalibratedModel]) -> CalibratedModel:
    """Load the calibrated model saved at ``path`` or fit and save it."""
    if not has_calibrated(spark, path):
        save_calibrated(spark, fit(), path)
    return load_calibrated(spark, path)
