"""Chronological hold-out splits of the modelling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordering import chronological_positions, positions_by_range


def time_split(df: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Adds row_number (by GAME_DATE, GAME_ID, TEAM_ID) and split: the first floor(share * n) rows train."""
    return split_ranked(chronological_positions(df), train_share)


def split_ranked(ranked: DataFrame, train_share: float = 0.8) -> DataFrame:
    """time_split() of rows that have their row_number, and their count as ``_n``."""
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return ranked.withColumn("split", F.when(F.col("row_number") <= cut, "train").otherwise("test")).drop("_n")


def game_split(df: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Whole-game hold-out: both rows of the first floor(share * m) games train, later games test."""
    games = df.select("GAME_ID", "GAME_DATE").distinct()
    ranked = positions_by_range(games, ["GAME_DATE", "GAME_ID"], out="game_number")
    cut = F.floor(F.col("_n") * F.lit(train_share))
    labels = ranked.select("GAME_ID", F.when(F.col("game_number") <= cut, "train").otherwise("test").alias("split"))
    return df.join(labels, "GAME_ID")
