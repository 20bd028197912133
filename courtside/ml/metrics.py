"""Exact evaluation metrics as distributed aggregates.

Accuracy and confusion counts are single global aggregates (map-side partial
sums). The ROC area uses the rank-sum form: scores are first collapsed to one
row per distinct value with its positive and negative counts, cut into
quantile buckets, and the negatives below each score come from bucket offsets
plus a within-bucket running sum, so no step orders all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from courtside.session import checkpoint_root


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n_test, n_correct and accuracy (null with no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    ).select(
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts tn, fp, fn, tp in the layout [[tn, fp], [fn, tp]]; empty cells are 0."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", buckets: int = 64) -> DataFrame:
    """n_pos, n_neg and the ROC area of ``score`` against ``label`` (ties count one half).

    Null when either class is absent. The result depends only on the order of
    the scores.
    """
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )
    # One row per distinct score; cut from its lineage so the quantile pass and
    # the rank sum do not each recompute the scored rows.
    checkpoint_root(df.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    splits = per_score.approxQuantile("s", [i / buckets for i in range(1, buckets)], 0.001)
    cuts = sorted(set(x for x in splits if x is not None)) or [0.0]
    edges = [float("-inf"), *cuts, float("inf")]
    bucketed = Bucketizer(splits=edges, inputCol="s", outputCol="b").transform(per_score)
    # One row per bucket: a table bounded by ``buckets``.
    totals = bucketed.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = totals.select(
        "b", F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("off")
    )
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = bucketed.withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(
        F.broadcast(offsets), "b"
    )
    pairs: Column = F.col("pos").cast("double") * (F.col("off") + F.col("below") + F.col("neg") * 0.5)
    agg = below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(pairs).alias("_wins"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        "n_pos",
        "n_neg",
        F.when(denom > 0, F.col("_wins") / denom).alias("roc_auc"),
    )
