"""How games went, told from repeated scoreboard polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.live import is_final
from courtside.sources.landed import first_per_key
from courtside.sources.readers import SCOREBOARD_ENTRIES_SQL, read_scoreboard

# gameStatus of games under way and of finished ones.
STARTED = [2, 3]
POLL = ["fetched_at", "game_date", "league_id"]


def game_flow(spark: SparkSession, root: str) -> DataFrame:
    """Lead changes, largest leads, comeback and last score of every game that has begun.

    A poll counts once, with its first scored entry of a game. Ties are no lead: a lead
    changes when the side in front differs from the one last seen in front. The comeback is
    the greatest deficit of the side that leads at the end.
    """
    scored = read_scoreboard(spark, root).where(
        F.col("GAME_STATUS").isin(STARTED) & F.col("HOME_TEAM_SCORE").isNotNull() & F.col("VISITOR_TEAM_SCORE").isNotNull()
    )
    margin = F.col("HOME_TEAM_SCORE") - F.col("VISITOR_TEAM_SCORE")
    seen = (
        first_per_key(scored, ["GAME_ID", *POLL], [F.col("POS")])
        .withColumn("margin", margin)
        .withColumn("leader", F.when(margin != 0, F.signum(margin)))
    )
    earlier = Window.partitionBy("GAME_ID").orderBy(*POLL).rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("leader_before", F.last("leader", ignorenulls=True).over(earlier))
    last = F.max_by(
        F.struct("HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM_SCORE", "VISITOR_TEAM_SCORE", "margin"), F.struct(*POLL)
    )
    games = seen.groupBy("GAME_ID").agg(
        last.alias("last"),
        F.count("*").alias("observations"),
        F.min("fetched_at").alias("first_seen"),
        F.min(F.when(is_final(F.col("GAME_STATUS_TEXT")), F.col("fetched_at"))).alias("final_at"),
        F.greatest(F.max("margin"), F.lit(0)).alias("home_max_lead"),
        F.greatest(-F.min("margin"), F.lit(0)).alias("visitor_max_lead"),
        F.count_if(F.col("leader") != F.col("leader_before")).alias("lead_changes"),
    )
    comeback = (
        F.when(F.col("last.margin") > 0, F.col("visitor_max_lead"))
        .when(F.col("last.margin") < 0, F.col("home_max_lead"))
        .otherwise(F.lit(0))
    )
    return games.select(
        "GAME_ID", "last.HOME_TEAM_ID", "last.VISITOR_TEAM_ID", "last.HOME_TEAM_SCORE", "last.VISITOR_TEAM_SCORE",
        "observations", "first_seen", "final_at", "home_max_lead", "visitor_max_lead", "lead_changes",
        comeback.alias("comeback"),
    )


# Reference SQL (DuckDB dialect). Lead changes are counted among the untied observations alone.
GAME_FLOW_SQL = """
WITH e AS (""" + SCOREBOARD_ENTRIES_SQL + """),
o AS (
  SELECT *, HOME_TEAM_SCORE - VISITOR_TEAM_SCORE AS m FROM e
  WHERE GAME_STATUS IN (2, 3) AND HOME_TEAM_SCORE IS NOT NULL AND VISITOR_TEAM_SCORE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, fetched_at, game_date, league_id ORDER BY POS) = 1
),
l AS (SELECT * FROM o QUALIFY row_number() OVER (
  PARTITION BY GAME_ID ORDER BY fetched_at DESC, game_date DESC, league_id DESC) = 1),
turns AS (
  SELECT GAME_ID, sign(m) <> lag(sign(m)) OVER (PARTITION BY GAME_ID ORDER BY fetched_at, game_date, league_id) AS turned
  FROM o WHERE m <> 0
),
c AS (SELECT GAME_ID, count(*) FILTER (turned) AS changes FROM turns GROUP BY GAME_ID)
SELECT l.GAME_ID, l.HOME_TEAM_ID, l.VISITOR_TEAM_ID, l.HOME_TEAM_SCORE, l.VISITOR_TEAM_SCORE, count(*) AS observations,
  min(o.fetched_at) AS first_seen, min(o.fetched_at) FILTER (contains(o.GAME_STATUS_TEXT, 'Final')) AS final_at,
  greatest(max(o.m), 0) AS home_max_lead, greatest(max(-o.m), 0) AS visitor_max_lead,
  coalesce(max(c.changes), 0) AS lead_changes, greatest(max(-o.m * sign(l.m)), 0)::BIGINT AS comeback
FROM l JOIN o ON l.GAME_ID IS NOT DISTINCT FROM o.GAME_ID LEFT JOIN c ON l.GAME_ID IS NOT DISTINCT FROM c.GAME_ID
GROUP BY ALL
"""
