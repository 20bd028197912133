"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two long columns; order, repeats, self links and nulls don't matter.
    Nodes without a link to another node are not returned.

    Every pass points each node's larger neighbours at its smallest neighbour, then each
    node and its parents at its smallest parent. This keeps components intact and leaves
    a star around each component's smallest node after a few passes, however long its
    chains are. Nothing is gathered by node: passes use minima and joins, so a node with
    very many links is spread over tasks. Each pass is written to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = staged(
        links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .filter("child > parent")
        .distinct(),
        "links",
    )
    state = _fingerprint(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return members.unionByName(roots.distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.selectExpr("child AS node", "parent AS other").unionByName(
        edges.selectExpr("parent AS node", "child AS other")
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.filter("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("child"), F.least("node", "low").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("child").agg(F.min("parent").alias("low"))
    moved = edges.join(lowest, "child").filter("parent > low").selectExpr("parent AS child", "low AS parent")
    return lowest.selectExpr("child", "low AS parent").unionByName(moved)
