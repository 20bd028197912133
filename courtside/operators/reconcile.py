"""Comparing what different feeds say about the same game."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.live import is_final
from courtside.sources.landed import first_per_key
from courtside.sources.readers import (
    GAME_LOG_SQL,
    SCOREBOARD_ENTRIES_SQL,
    TABULAR_TEAMS_SQL,
    TRADITIONAL_SIDES_SQL,
    latest_box,
    read_boxscore_tabular_teams,
    read_boxscore_traditional,
    read_game_log,
    read_scoreboard,
)

FEEDS = ["log", "traditional", "tabular", "final", "live"]


def _final_scoreboard_sides(spark: SparkSession, root: str) -> DataFrame:
    """Both sides of each game's latest final scoreboard entry, home first."""
    finals = read_scoreboard(spark, root).where(is_final(F.col("GAME_STATUS_TEXT")))
    order = [F.col("fetched_at").desc(), F.col("game_date").desc(), F.col("league_id").desc(), F.col("POS")]
    sides = F.array(
        *[F.struct(F.col(f"{s}_TEAM_ID").alias("TEAM_ID"), F.col(f"{s}_TEAM_SCORE").alias("points")) for s in ("HOME", "VISITOR")]
    )
    return first_per_key(finals, ["GAME_ID"], order).select("GAME_ID", F.posexplode(sides).alias("place", "side"))


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each team's final points per game in five feeds, and how far they lie apart.

    A feed that lists a team twice for one game counts with its first entry. A feed without
    the team or without its points is null; ``spread`` needs two feeds with points.
    """
    log = read_game_log(spark, root).where(F.col("WL").isNotNull())
    traditional = read_boxscore_traditional(spark, root)
    final = latest_box(spark, root, "boxscore_final").select(
        F.col("game_id").alias("GAME_ID"), F.posexplode("box.teamStats").alias("place", "side")
    )
    listed = {
        "log": log.select("GAME_ID", "TEAM_ID", F.lit(0).alias("place"), F.col("PTS").alias("points")),
        "traditional": traditional.select("GAME_ID", "TEAM_ID", (1 - F.col("HOME")).alias("place"), "points"),
        "tabular": read_boxscore_tabular_teams(spark, root).select(
            "GAME_ID", "TEAM_ID", F.lit(0).alias("place"), F.col("PTS").alias("points")
        ),
        "final": final.select("GAME_ID", F.col("side.teamId").alias("TEAM_ID"), "place", "side.points"),
        "live": _final_scoreboard_sides(spark, root).select("GAME_ID", "side.TEAM_ID", "place", "side.points"),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("feed", F.lit(feed)) for feed, df in listed.items()])
    columns = [f"{feed}_points" for feed in FEEDS]
    # One grouping sets the feeds side by side; each takes the points of its first entry.
    games = rows.where(F.col("TEAM_ID").isNotNull()).groupBy("GAME_ID", "TEAM_ID").agg(
        *[F.min_by("points", F.when(F.col("feed") == feed, F.col("place"))).alias(f"{feed}_points") for feed in FEEDS]
    )
    known = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])
    return games.withColumn("spread", F.when(known >= 2, F.greatest(*columns) - F.least(*columns)))


# Reference SQL (DuckDB dialect): one table per feed, joined to the list of all teams and games.
RECONCILE_SCORES_SQL = """
WITH log AS (SELECT GAME_ID, TEAM_ID, PTS AS p FROM (""" + GAME_LOG_SQL + """) WHERE WL IS NOT NULL),
trad AS (
  SELECT GAME_ID, TEAM_ID, points AS p FROM (""" + TRADITIONAL_SIDES_SQL + """)
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY HOME DESC) = 1
),
tab AS (SELECT GAME_ID, TEAM_ID, PTS AS p FROM (""" + TABULAR_TEAMS_SQL + """)),
boxes AS (
  SELECT game_id, payload.boxScoreTraditional.teamStats AS t FROM boxscore_final
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
),
fin AS (
  SELECT game_id AS GAME_ID, s.teamId AS TEAM_ID, s.points AS p
  FROM (SELECT game_id, unnest(t) AS s, generate_subscripts(t, 1) AS pos FROM boxes)
  QUALIFY row_number() OVER (PARTITION BY game_id, s.teamId ORDER BY pos) = 1
),
ended AS (
  SELECT * FROM (""" + SCOREBOARD_ENTRIES_SQL + """) WHERE contains(GAME_STATUS_TEXT, 'Final')
  QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY fetched_at DESC, game_date DESC, league_id DESC, POS) = 1
),
live AS (
  SELECT GAME_ID, HOME_TEAM_ID AS TEAM_ID, HOME_TEAM_SCORE AS p FROM ended
  UNION ALL
  SELECT GAME_ID, VISITOR_TEAM_ID, VISITOR_TEAM_SCORE FROM ended WHERE VISITOR_TEAM_ID IS DISTINCT FROM HOME_TEAM_ID
),
k AS (""" + " UNION ".join(f"SELECT GAME_ID, TEAM_ID FROM {t} WHERE TEAM_ID IS NOT NULL" for t in ["log", "trad", "tab", "fin", "live"]) + """)
SELECT k.GAME_ID, k.TEAM_ID, log.p, trad.p, tab.p, fin.p, live.p,
  CASE WHEN len([p FOR p IN [log.p, trad.p, tab.p, fin.p, live.p] IF p IS NOT NULL]) >= 2
    THEN greatest(log.p, trad.p, tab.p, fin.p, live.p) - least(log.p, trad.p, tab.p, fin.p, live.p) END AS spread
FROM k """ + " ".join(
    f"LEFT JOIN {t} ON k.GAME_ID IS NOT DISTINCT FROM {t}.GAME_ID AND k.TEAM_ID = {t}.TEAM_ID"
    for t in ["log", "trad", "tab", "fin", "live"]
) + "\n"
