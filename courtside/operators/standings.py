"""League tables from the game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.sources.landed import first_per_key
from courtside.sources.readers import GAME_LOG_ROWS_SQL, LATEST_LISTING_SQL, game_log_rows, latest_game_log_order


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Record, scoring, games behind, streak and place of every team in each league and season.

    Only decided games count. ``points_against`` averages the other teams' points over the
    same games. ``streak`` is negative for losses. Teams of equal win share share a place.
    """
    listed = first_per_key(game_log_rows(spark, root), ["GAME_ID", "TEAM_ID"], latest_game_log_order())
    rows = listed.where(F.col("WL").isin("W", "L"))
    per_game = rows.groupBy("GAME_ID").agg(F.sum("PTS").alias("game_points"), F.count("PTS").alias("game_scores"))
    team = ["league_id", "SEASON_ID", "TEAM_ID"]
    won, when = F.col("WL") == "W", F.struct("GAME_DATE", "GAME_ID")
    by_team = Window.partitionBy(*team)
    games = (
        rows.join(per_game, "GAME_ID", "left")
        .withColumn("when", when)
        .withColumn("last_won", F.max(F.when(won, F.col("when"))).over(by_team))
        .withColumn("last_lost", F.max(F.when(~won, F.col("when"))).over(by_team))
    )
    other = F.when(won, F.col("last_lost")).otherwise(F.col("last_won"))
    others_points = F.sum(F.col("game_points") - F.coalesce("PTS", F.lit(0)))
    others_scores = F.sum(F.col("game_scores") - F.col("PTS").isNotNull().cast("int"))
    records = games.groupBy(*team).agg(
        F.max_by("TEAM_NAME", "when").alias("TEAM_NAME"),
        F.count_if(won).alias("wins"),
        F.count_if(~won).alias("losses"),
        F.count_if(won & F.col("MATCHUP").contains("vs.")).alias("home_wins"),
        F.count_if(won & F.col("MATCHUP").contains("@")).alias("road_wins"),
        F.avg("PTS").alias("points_for"),
        F.when(others_scores > 0, others_points / others_scores).alias("points_against"),
        # Games after the last one of the other result: all won or all lost.
        F.sum(F.when(other.isNull() | (F.col("when") > other), F.when(won, 1).otherwise(-1))).alias("streak"),
    )
    league = Window.partitionBy("league_id", "SEASON_ID")
    margin = F.col("wins") - F.col("losses")
    return (
        records.withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))
        .withColumn("games_behind", (F.max(margin).over(league) - margin) / 2)
        .withColumn("place", F.rank().over(league.orderBy(F.desc("win_pct"))))
        .select(
            *team[:2], "TEAM_ID", "TEAM_NAME", "place", "wins", "losses", "win_pct", "home_wins", "road_wins",
            "points_for", "points_against", "games_behind", "streak",
        )
    )


# Reference SQL (DuckDB dialect). The streak counts back from the latest game.
SEASON_STANDINGS_SQL = """
WITH c AS (""" + GAME_LOG_ROWS_SQL + """),
l AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY """ + LATEST_LISTING_SQL + """) = 1
),
g AS (
  SELECT *, row_number() OVER (
    PARTITION BY league_id, SEASON_ID, TEAM_ID ORDER BY GAME_DATE DESC NULLS LAST, GAME_ID DESC NULLS LAST) AS back
  FROM l WHERE WL IN ('W', 'L')
),
against AS (
  SELECT a.league_id, a.SEASON_ID, a.TEAM_ID, avg(b.PTS) AS points_against
  FROM g a JOIN g b ON a.GAME_ID = b.GAME_ID AND a.TEAM_ID IS DISTINCT FROM b.TEAM_ID GROUP BY ALL
),
t AS (
  SELECT league_id, SEASON_ID, TEAM_ID, max(TEAM_NAME) FILTER (back = 1) AS TEAM_NAME,
    count(*) FILTER (WL = 'W') AS wins, count(*) FILTER (WL = 'L') AS losses,
    count(*) FILTER (WL = 'W' AND contains(MATCHUP, 'vs.')) AS home_wins,
    count(*) FILTER (WL = 'W' AND contains(MATCHUP, '@')) AS road_wins, avg(PTS) AS points_for,
    max(WL) FILTER (back = 1) AS latest, count(*) AS n,
    min(back) FILTER (WL = 'W') AS first_w, min(back) FILTER (WL = 'L') AS first_l
  FROM g GROUP BY ALL
)
SELECT t.league_id, t.SEASON_ID, t.TEAM_ID, TEAM_NAME,
  rank() OVER (PARTITION BY t.league_id, t.SEASON_ID ORDER BY wins / (wins + losses) DESC)::INTEGER AS place,
  wins, losses, wins / (wins + losses) AS win_pct, home_wins, road_wins, points_for, points_against,
  (max(wins - losses) OVER (PARTITION BY t.league_id, t.SEASON_ID) - (wins - losses)) / 2 AS games_behind,
  CASE WHEN latest = 'W' THEN coalesce(first_l - 1, n) ELSE -coalesce(first_w - 1, n) END AS streak
FROM t LEFT JOIN against a ON t.league_id IS NOT DISTINCT FROM a.league_id
  AND t.SEASON_ID IS NOT DISTINCT FROM a.SEASON_ID AND t.TEAM_ID IS NOT DISTINCT FROM a.TEAM_ID
"""
