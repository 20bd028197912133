"""How teams fare with and without each of their players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.boxscores import PAIR_OPPONENTS_SQL, SEASON_OF_DATE_SQL, label_outcome, load_games, paired_rows
from courtside.sources.readers import PLAYER_LINES_SQL, latest_box, player_rows

TEAM_SEASON = ["TEAM_ID", "SEASON"]


def absence_effect(team_games: DataFrame, played: DataFrame) -> DataFrame:
    """Win rate and mean margin of a team in the games each player played and missed.

    ``team_games`` has GAME_ID, TEAM_ID, SEASON, GAME_DATE, WIN and POINT_DIFF; ``played`` has
    GAME_ID, TEAM_ID and PLAYER_ID of those who played. Only games from a player's first to last
    one for the team in a season count, so games before an arrival or after a trade don't.

    Running totals of the team's season turn the games between two dates into a difference of
    two rows: players are joined only with the games they played, never with those they missed.
    """
    so_far = Window.partitionBy(*TEAM_SEASON).orderBy("GAME_DATE", "GAME_ID").rowsBetween(Window.unboundedPreceding, 0)
    own = {
        "games": F.lit(1),
        "wins": F.col("WIN"),
        "margins": F.col("POINT_DIFF").isNotNull().cast("int"),
        "margin": F.coalesce("POINT_DIFF", F.lit(0)),
    }
    games = team_games.select(
        "GAME_ID", *TEAM_SEASON,
        F.struct(*[c.cast("bigint").alias(k) for k, c in own.items()]).alias("own"),
        F.struct(*[F.sum(c.cast("bigint")).over(so_far).alias(k) for k, c in own.items()]).alias("total"),
    )
    first, last = F.min_by(F.struct("own", "total"), "total.games"), F.max("total")
    spans = (
        played.join(games, ["GAME_ID", "TEAM_ID"])
        .groupBy("PLAYER_ID", *TEAM_SEASON)
        .agg(first.alias("first"), last.alias("last"), *[F.sum(f"own.{k}").alias(f"{k}_with") for k in own])
        .withColumns({
            f"{k}_without": F.col(f"last.{k}") - F.col(f"first.total.{k}") + F.col(f"first.own.{k}") - F.col(f"{k}_with")
            for k in own
        })
    )
    sides = ("with", "without")
    rates = [F.try_divide(f"wins_{s}", f"games_{s}").alias(f"win_rate_{s}") for s in sides]
    margins = [F.try_divide(f"margin_{s}", f"margins_{s}") for s in sides]
    return spans.select(
        "PLAYER_ID", *TEAM_SEASON, "games_with", "games_without", *rates,
        *[m.alias(f"margin_{s}") for s, m in zip(sides, margins)],
        (margins[0] - margins[1]).alias("margin_effect"),
    )


def player_absence_effect(spark: SparkSession, root: str) -> DataFrame:
    """Every player's effect by absence, per team and season, over each game's latest box score.

    Lines without minutes text belong to players who did not play.
    """
    lines = player_rows(latest_box(spark, root))
    played = lines.where(F.col("p.personId").isNotNull() & F.col("p.statistics.minutes").rlike(r"(?U)\S"))
    return absence_effect(
        label_outcome(paired_rows(load_games(spark, root, with_advanced=False))),
        played.select("GAME_ID", "TEAM_ID", F.col("p.personId").alias("PLAYER_ID")),
    )


# Reference SQL (DuckDB dialect): every player joined with all team games of the span.
PLAYER_ABSENCE_EFFECT_SQL = """
WITH pairs AS (""" + PAIR_OPPONENTS_SQL + """),
g AS (
  SELECT *, """ + SEASON_OF_DATE_SQL.format(d="GAME_DATE") + """ AS SEASON,
    row_number() OVER (ORDER BY GAME_DATE NULLS FIRST, GAME_ID) AS nth
  FROM pairs
),
lines AS (""" + PLAYER_LINES_SQL + """),
l AS (
  SELECT PLAYER_ID, g.* FROM lines JOIN g USING (GAME_ID, TEAM_ID)
  WHERE PLAYER_ID IS NOT NULL AND regexp_matches(minutes, '\\S')
),
spans AS (SELECT PLAYER_ID, TEAM_ID, SEASON, min(nth) AS lo, max(nth) AS hi FROM l GROUP BY ALL),
r AS (
  SELECT s.PLAYER_ID, s.TEAM_ID, s.SEASON, g.WIN, g.POINT_DIFF, l.GAME_ID IS NOT NULL AS played
  FROM spans s JOIN g ON g.TEAM_ID = s.TEAM_ID AND g.SEASON IS NOT DISTINCT FROM s.SEASON AND g.nth BETWEEN s.lo AND s.hi
    LEFT JOIN l ON l.PLAYER_ID = s.PLAYER_ID AND l.TEAM_ID = g.TEAM_ID AND l.GAME_ID = g.GAME_ID
)
SELECT PLAYER_ID, TEAM_ID, SEASON, count(*) FILTER (played) AS games_with, count(*) FILTER (NOT played) AS games_without,
  avg(WIN) FILTER (played) AS win_rate_with, avg(WIN) FILTER (NOT played) AS win_rate_without,
  avg(POINT_DIFF) FILTER (played) AS margin_with, avg(POINT_DIFF) FILTER (NOT played) AS margin_without,
  avg(POINT_DIFF) FILTER (played) - avg(POINT_DIFF) FILTER (NOT played) AS margin_effect
FROM r GROUP BY PLAYER_ID, TEAM_ID, SEASON
"""
