"""Season averages of players from the box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import date_prefix, minutes_decimal, season_of_date
from courtside.operators.boxscores import SEASON_OF_DATE_SQL
from courtside.operators.form import MINUTES_SQL
from courtside.schemas import TRADITIONAL_COUNTS
from courtside.sources.readers import PLAYER_LINES_SQL, latest_box, player_rows


def _trimmed(name: str) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def player_season_averages(spark: SparkSession, root: str) -> DataFrame:
    """Games, minutes and per-game averages of every player and season, all teams together.

    Lines without minutes text belong to players who did not play and don't count. Name and
    team are those of the player's latest game of the season.
    """
    games = latest_box(spark, root).withColumn("GAME_DATE", date_prefix("box.gameDate"))
    lines = player_rows(games, keep=["GAME_DATE"]).select(
        F.col("p.personId").alias("PLAYER_ID"),
        season_of_date(F.col("GAME_DATE")).alias("SEASON"),
        F.struct("GAME_DATE", "GAME_ID").alias("when"),
        "TEAM_ID",
        F.col("p.firstName").alias("first"),
        F.col("p.familyName").alias("family"),
        *[F.col(f"p.statistics.{f}").alias(f) for f in ["minutes", *TRADITIONAL_COUNTS]],
    )
    played = lines.where(F.col("PLAYER_ID").isNotNull() & F.col("minutes").rlike(r"(?U)\S"))
    minutes = minutes_decimal("minutes")
    name = F.when(
        F.coalesce("first", "family").isNotNull(), F.concat_ws(" ", _trimmed("first"), _trimmed("family"))
    )
    return played.groupBy("PLAYER_ID", "SEASON").agg(
        F.max_by(name, "when").alias("PLAYER_NAME"),
        F.max_by("TEAM_ID", "when").alias("TEAM_ID"),
        F.count_distinct("TEAM_ID").alias("n_teams"),
        F.count("*").alias("games"),
        F.avg(F.when(minutes > 0, minutes)).alias("minutes_avg"),
        *[F.avg(f).alias(f"{f}_avg") for f in TRADITIONAL_COUNTS],
        F.max("points").alias("points_max"),
    )


# Reference SQL (DuckDB dialect): latest game by a window, averages by grouping.
PLAYER_SEASON_AVERAGES_SQL = """
WITH p AS (""" + PLAYER_LINES_SQL + """),
d AS (
  SELECT game_id AS gid, try_cast(substr(payload.boxScoreTraditional.gameDate, 1, 10) AS DATE) AS d
  FROM boxscore_traditional QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
),
l AS (
  SELECT p.*, d, """ + SEASON_OF_DATE_SQL.format(d="d") + """ AS SEASON, """ + MINUTES_SQL.format(m="minutes") + """ AS m
  FROM p JOIN d ON gid = GAME_ID
  WHERE PLAYER_ID IS NOT NULL AND regexp_matches(minutes, '\\S')
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY PLAYER_ID, SEASON ORDER BY d DESC NULLS LAST, GAME_ID DESC NULLS LAST) AS back FROM l
)
SELECT PLAYER_ID, SEASON,
  max(CASE WHEN firstName IS NULL THEN trim(familyName) WHEN familyName IS NULL THEN trim(firstName)
      ELSE trim(firstName) || ' ' || trim(familyName) END) FILTER (back = 1) AS PLAYER_NAME,
  max(TEAM_ID) FILTER (back = 1) AS TEAM_ID, count(DISTINCT TEAM_ID) AS n_teams, count(*) AS games,
  avg(m) FILTER (m > 0) AS minutes_avg, """ + ", ".join(f"avg({f}) AS {f}_avg" for f in TRADITIONAL_COUNTS) + """,
  max(points) AS points_max
FROM r GROUP BY PLAYER_ID, SEASON
"""
