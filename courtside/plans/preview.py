"""Preview of the next game day: both teams of every game side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.recent import NEXT_GAME_DAY_SQL, SLATE_START, slate_entries
from courtside.plans.dataset import MODEL_DATASET_SQL, model_dataset
from courtside.schemas import ADVANCED_STATS
from courtside.sources.landed import read_landed

SIDE = ["GAME_ID", "TEAM_ID"]


def preview_of(slate: DataFrame, model_rows: DataFrame, n: int = 20) -> DataFrame:
    """Two rows per slate game, one per team: its form, its opponent's own form, rest and meetings.

    ``slate`` has GAME_ID, GAME_DATE, HOME_TEAM_ID, AWAY_TEAM_ID, HOME_NAME and AWAY_NAME. Only
    ``model_rows`` dated before the game count. Form is a team's latest ``n`` of them; rest is
    counted from the latest, and meetings from all against this opponent.
    """
    def side(own: str, other: str, home: int):
        return F.struct(
            F.col(f"{own}_TEAM_ID").alias("TEAM_ID"), F.col(f"{other}_TEAM_ID").alias("OPP_TEAM_ID"),
            F.lit(home).alias("HOME"), F.col(f"{own}_NAME").alias("TEAM_NAME"),
        )

    sides = slate.select("GAME_ID", "GAME_DATE", F.inline(F.array(side("HOME", "AWAY", 1), side("AWAY", "HOME", 0))))
    history = model_rows.select(F.col("GAME_ID").alias("past_id"), F.col("GAME_DATE").alias("past_date"), "TEAM_ID", "TEAM_ID_OPP", "WIN", *ADVANCED_STATS)
    past = sides.select(*SIDE, F.col("GAME_DATE").alias("day"), "OPP_TEAM_ID").join(history, "TEAM_ID").where("past_date < day")
    newest = Window.partitionBy(*SIDE).orderBy(F.desc("past_date"), F.desc("past_id"))
    recent, met = F.col("rank") <= n, F.col("TEAM_ID_OPP") == F.col("OPP_TEAM_ID")
    form = past.withColumn("rank", F.row_number().over(newest)).groupBy(*SIDE).agg(
        F.count_if(recent).alias("games"),
        F.count_if(recent & (F.col("WIN") == 1)).alias("wins"),
        F.min(F.date_diff("day", "past_date")).alias("rest_days"),
        F.count_if(met).alias("meetings"),
        F.count_if(met & (F.col("WIN") == 1)).alias("meeting_wins"),
        F.struct(*[F.avg(F.when(recent, F.col(x))).alias(x) for x in ADVANCED_STATS]).alias("form"),
    )
    # A game has two sides, so the row before or after one is its opponent's.
    game = Window.partitionBy("GAME_ID").orderBy("HOME")
    both = sides.join(form, SIDE, "left").withColumn(
        "other", F.when(F.col("HOME") == 1, F.lag("form").over(game)).otherwise(F.lead("form").over(game))
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("games", "wins")]
    meetings = [F.coalesce(c, F.lit(0)).alias(c) for c in ("meetings", "meeting_wins")]
    return both.select(
        "GAME_ID", "GAME_DATE", "TEAM_ID", "OPP_TEAM_ID", "HOME", "TEAM_NAME", *counts, "rest_days", *meetings,
        *[F.col(f"{s}.{x}").alias(f"{x}_{name}") for x in ADVANCED_STATS for s, name in (("form", "team"), ("other", "opp"))],
    )


def slate_preview(spark: SparkSession, root: str, start: str = SLATE_START, n: int = 20) -> DataFrame:
    """Both teams of every game on each league's next game day, with form, record, rest and meetings."""
    entries = slate_entries(read_landed(spark, root, "scoreboard_polls"), start)
    slate = entries.select(
        "GAME_ID", F.col("game_date").alias("GAME_DATE"), "HOME_TEAM_ID", F.col("VISITOR_TEAM_ID").alias("AWAY_TEAM_ID"),
        F.col("HOME_TEAM_NAME").alias("HOME_NAME"), F.col("VISITOR_TEAM_NAME").alias("AWAY_NAME"),
    )
    return preview_of(slate, model_dataset(spark, root), n)


# Reference SQL (DuckDB dialect): one lateral look at the history per side and question.
_SIDES_SQL = NEXT_GAME_DAY_SQL.replace(
    "g.awayTeam.teamId AS AWAY_TEAM_ID", "g.awayTeam.teamId AS AWAY_TEAM_ID, g.homeTeam.teamName AS hn, g.awayTeam.teamName AS an"
)
SLATE_PREVIEW_SQL = """
WITH s AS (""" + _SIDES_SQL + """),
m AS MATERIALIZED (""" + MODEL_DATASET_SQL + """),
t AS (
  SELECT GAME_ID, GAME_DATE, HOME_TEAM_ID AS TEAM_ID, AWAY_TEAM_ID AS OPP_TEAM_ID, 1 AS HOME, hn AS TEAM_NAME FROM s
  UNION ALL
  SELECT GAME_ID, GAME_DATE, AWAY_TEAM_ID, HOME_TEAM_ID, 0, an FROM s
),
h AS (
  SELECT t.GAME_ID AS slate_game, t.TEAM_ID AS team, m.*,
    row_number() OVER (PARTITION BY t.GAME_ID, t.TEAM_ID ORDER BY m.GAME_DATE DESC, m.GAME_ID DESC) AS rank
  FROM t JOIN m ON m.TEAM_ID = t.TEAM_ID AND m.GAME_DATE < t.GAME_DATE
),
f AS (
  SELECT slate_game, team, count(*) AS games, sum(WIN)::BIGINT AS wins, max(GAME_DATE) AS latest,
    """ + ", ".join(f"avg({x}) AS {x}" for x in ADVANCED_STATS) + """
  FROM h WHERE rank <= 20 GROUP BY ALL
),
v AS (
  SELECT t.GAME_ID AS slate_game, t.TEAM_ID AS team, count(*) AS meetings, sum(WIN)::BIGINT AS meeting_wins
  FROM t JOIN h ON slate_game = t.GAME_ID AND team = t.TEAM_ID AND TEAM_ID_OPP = OPP_TEAM_ID GROUP BY ALL
)
SELECT t.GAME_ID, t.GAME_DATE, t.TEAM_ID, t.OPP_TEAM_ID, t.HOME, t.TEAM_NAME, coalesce(f.games, 0) AS games,
  coalesce(f.wins, 0) AS wins, date_diff('day', f.latest, t.GAME_DATE) AS rest_days,
  coalesce(v.meetings, 0) AS meetings, coalesce(v.meeting_wins, 0) AS meeting_wins,
  """ + ", ".join(f"f.{x} AS {x}_team, o.{x} AS {x}_opp" for x in ADVANCED_STATS) + """
FROM t LEFT JOIN f ON f.slate_game = t.GAME_ID AND f.team = t.TEAM_ID
  LEFT JOIN f o ON o.slate_game = t.GAME_ID AND o.team = t.OPP_TEAM_ID
  LEFT JOIN v ON v.slate_game = t.GAME_ID AND v.team = t.TEAM_ID
"""
