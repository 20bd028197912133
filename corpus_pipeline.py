"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as read back from Parquet, and
decides on all of them. All but the last return the columns they got, so stages can be
left out or run alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.languages import UNDETERMINED, language, trained_language
from courtside.llm.mixing import SEED, mix_sources
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import pack
from courtside.llm.quality import ACCEPT_FROM, quality, trained_quality
from courtside.llm.tables import read_table, staged

#: Share of the likeliest language among the learned ones below which a text's language is unclear.
MIN_LANGUAGE_SHARE = 0.5
#: Share of a text that its likeliest language must explain; below, the text is in none of them.
MIN_EXPLAINED = 0.5


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table."""
    model = trained_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality(F.col("text"), model) >= ACCEPT_FROM)


def accept_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, without a clear language or in none of the learned ones.

    If no row names its language, nothing can be learned and all documents stay.
    """
    names, chance = trained_language(docs)
    if not names:
        return docs
    judged = docs.withColumn("_language", language(F.col("text"), names, chance, explained=True))
    clear = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SHARE)
    return judged.filter(clear & (F.col("_language.explained") >= MIN_EXPLAINED)).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of near-duplicates, and one of repeated rows."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or repeat whole documents so that sources reach their target weights.

    A document occurs as often as the mix takes its words, rounded up or down by a draw
    seeded with its doc_id. Documents without words are not taken.
    """
    takes = mix_sources(docs).groupBy("doc_id").agg(F.coalesce(F.try_divide(F.sum("taken"), F.sum("size")), F.lit(0.0)).alias("_times"))
    draw = F.pmod(F.xxhash64(F.lit(SEED + 3), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = takes.select(F.col("doc_id").alias("_id"), F.floor(F.col("_times") + draw).cast("int").alias("_copies")).filter("_copies > 0")
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of equal length."""
    return pack(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("language identification", accept_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one does."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs
