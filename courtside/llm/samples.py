"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = 64


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """text and label of up to ``per_label`` rows of each label.

    ``documents`` has doc_id and text, ``labels`` has doc_id and label. Which rows are
    taken depends on a hash of doc_id alone. Ids are chosen before any text is read.
    """
    chosen = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    # First per share of a label's rows, then per label, so a label of most rows isn't ranked in one task.
    for keys in (["label", F.pmod("draw", F.lit(SHARES))], ["label"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id"))
        chosen = chosen.withColumn("place", place).filter(F.col("place") <= per_label).drop("place")
    chosen = chosen.drop("draw")
    return documents.join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL").select("text", "label")
