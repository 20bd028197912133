"""Cleaning jobs over landed player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import minutes_decimal
from courtside.operators.form import MINUTES_SQL
from courtside.sources.readers import PLAYER_LINES_SQL, explode_players


def normalize_minutes_of(players: DataFrame, raw: str = "minutes") -> DataFrame:
    """Player lines with their landed minutes text and its decimal minutes."""
    return players.select(
        "GAME_ID",
        "PLAYER_ID",
        F.col(raw).alias("minutes_raw"),
        minutes_decimal(F.col(raw)).alias("minutes"),
    )


def normalize_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Decimal minutes of every player line of each game's latest traditional box score."""
    return normalize_minutes_of(explode_players(spark, root))


# Reference SQL (DuckDB dialect): decimal minutes of every player line.
NORMALIZE_MINUTES_SQL = """
WITH p AS (""" + PLAYER_LINES_SQL + """)
SELECT GAME_ID, PLAYER_ID, minutes AS minutes_raw, """ + MINUTES_SQL.format(m="minutes") + """ AS minutes FROM p
"""
