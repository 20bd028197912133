"""Mixing sources to target weights by Sainte-Laguë apportionment of equal token blocks.

The mix is a whole number of blocks of about BLOCK_WORDS words. Sources get blocks one by
one, each time the one with the highest quotient target / (2 * blocks so far + 1). Every
source's blocks are dealt to its shards in the same way, so each shard knows an integer
quota and can choose its blocks on its own. A shard lines its documents up in seeded
order, cuts the line into equal blocks and takes its quota at even steps from a seeded
start, going round twice where the quota exceeds the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged

BLOCK_WORDS = 32
#: Documents that one task lines up, on average.
SHARD_DOCUMENTS = 5_000
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix against all sources together, and the most a source can be repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2
SEED = 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space in a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in order of their names, null last, share MIX_SHARE of all words by WEIGHTS. A
    target stops at MOST_REPEATS times its source's size, and what is left over goes to the
    others by weight until it fits. Sources fill up in order of their limit per weight, so
    the common level of the rest is the greatest that any point of this order gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limit = MOST_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, every = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (MIX_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(every) * F.col("weight")))
        .drop("weight", "limit", "level")
    )


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], name: str) -> DataFrame:
    """Adds column ``name``: each party's seats by the highest quotients votes / (2 * seats + 1).

    ``seats`` are shared out separately within equal values of the columns ``within``. A
    common divisor that can't give out too many seats settles all but at most one per
    party; only the quotients next in line are then ranked. Ties go to the first columns' order.
    """
    contest = Window.partitionBy(*within)
    total, count = F.sum(votes).over(contest), F.count("*").over(contest)
    share = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    settled = (
        parties.withColumn("_seats", seats.cast("long"))
        .withColumn("_share", share)
        .withColumn("_count", count)
        .withColumn("_sure", F.greatest(F.lit(0), F.floor((F.col("_seats") - F.col("_count") / 2) * F.col("_share") + 0.5)).cast("long"))
        .withColumn("_open", F.when(total > 0, F.col("_seats") - F.sum("_sure").over(contest)).otherwise(0))
    )
    tries = F.least(F.col("_open"), F.ceil(F.col("_count") * F.col("_share")) + 2)
    order = Window.partitionBy(*within).orderBy(F.desc("_quotient"), *parties.columns)
    return (
        settled.withColumn("_next", F.explode(F.sequence(F.lit(0), tries)))  # 0 stands for the party itself
        .withColumn("_quotient", F.when(F.col("_next") > 0, F.col(votes) / (2 * (F.col("_sure") + F.col("_next")) - 1)))
        .withColumn("_won", F.when(F.col("_next") > 0, (F.row_number().over(order) <= F.col("_open")).cast("long")).otherwise(0))
        .groupBy(*parties.columns)
        .agg((F.max("_sure") + F.sum("_won")).alias(name))
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """How many words of every row of ``documents`` (doc_id, source, text) the mix takes.

    Returns doc_id, size (words), source_size, target (of its source) and taken, which
    counts repeats and is at most MOST_REPEATS times the size. A null text has size 0. Rows
    without a source form one, named last.
    """
    sized = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_DOCUMENTS).alias("shards"))
    targets = source_targets(totals)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    sources = staged(apportion(targets, "target", blocks, [], "quota"), "quotas")

    def with_source(rows: DataFrame, columns: DataFrame, *keys: str) -> DataFrame:
        """Inner join in which null sources match."""
        right = columns.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in columns.columns if c not in keys])
        on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return rows.join(right, on).drop(*[f"_{k}" for k in keys])

    place = F.xxhash64(F.lit(SEED), "doc_id", "size")
    dealt = with_source(sized, sources.select("source", "shards"), "source").select(
        "doc_id", "source", "size", place.alias("place"), F.pmod(F.xxhash64(F.lit(SEED + 1), "doc_id"), "shards").alias("shard")
    )
    shards = with_source(dealt.groupBy("source", "shard").agg(F.sum("size").alias("line")), sources, "source")
    quotas = apportion(shards, "line", F.col("quota"), ["source"], "own_quota")
    blocks = F.greatest(F.lit(1), F.round(F.col("line") / BLOCK_WORDS))
    plan = quotas.select(
        "source", "shard", "source_size", "target", "line", blocks.alias("blocks"), F.least("own_quota", MOST_REPEATS * blocks).alias("picks")
    )
    line = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    placed = with_source(dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))), plan, "source", "shard")
    # An even start in [0, 1), drawn per shard.
    start = F.pmod(F.xxhash64(F.lit(SEED + 2), "source", "shard"), F.lit(1 << 20)) / (1 << 20)
    length = F.greatest("line", F.lit(1)) / F.col("blocks")

    def taken_before(at: Column) -> Column:
        """Words taken from the start of the line up to ``at``."""
        block = F.least(F.floor(at / length), F.col("blocks") - 1)
        picked = F.floor(block * F.col("picks") / F.col("blocks") + start)
        here = F.floor((block + 1) * F.col("picks") / F.col("blocks") + start) - picked
        return F.floor(picked * length + here * (at - block * length) + 1e-6)

    taken = taken_before(F.col("end")) - taken_before(F.col("end") - F.col("size"))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.least(taken, MOST_REPEATS * F.col("size"))).otherwise(0).cast("long").alias("taken"),
    )


def mix_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, root, "documents"))
