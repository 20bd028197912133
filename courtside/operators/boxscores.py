"""Game-level box-score frames: team_stats, opponent pairing and the model rows.

Both sides of a game arrive in one payload row, so the opponent "self-join" of
the classic design is a projection here: each accepted game row is unpivoted
into (team, opponent) pairs without any shuffle. The only exchanges are the
latest-fetch selection (keyed by game) and the advanced-stats join, which is
keyed by the same game id and so reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import season_of_date
from courtside.schemas import ADV, ADVANCED_STATS, TRADITIONAL_COUNTS, TRADITIONAL_FIELDS
from courtside.sources.readers import completed_games, latest_box

# Per-side columns of team_stats, in table order (GAME_ID, GAME_DATE and SEASON are game-level).
SIDE_TRAD = ["TEAM_ID", "HOME", *TRADITIONAL_FIELDS]
SIDE_ADV = ["minutes_adv", *ADVANCED_STATS]
TEAM_STATS_COLUMNS = [*SIDE_TRAD, "GAME_ID", *SIDE_ADV, "GAME_DATE", "SEASON"]
# Columns copied from the opponent's row with suffix _OPP.
OPP_COPIED = [c for c in TEAM_STATS_COLUMNS if c not in ("GAME_ID", "SEASON")]
ROLLING_STATS = ["points", "reboundsTotal", "assists"]
MODEL_DATASET_COLUMNS = [
    *TEAM_STATS_COLUMNS,
    *[f"{c}_OPP" for c in OPP_COPIED],
    "WIN",
    "POINT_DIFF",
    *[f"{c}_rolling" for c in ROLLING_STATS],
]


def game_frame(trad_latest: DataFrame, adv_latest: DataFrame | None) -> DataFrame:
    """One row per game: the latest traditional payload with the latest advanced side statistics.

    Columns: GAME_ID, gameDate, home, away (traditional sides), adv_home, adv_away
    (advanced statistics structs, null when absent).
    """
    # Only each side's team id and statistics are kept: a missing side has null
    # statistics, and the unread players arrays (most of a payload's bytes) are
    # pruned from the scan and never cross the shuffle.
    games = trad_latest.select(
        F.col("game_id").alias("GAME_ID"),
        F.col("box.gameDate").alias("gameDate"),
        *[
            F.struct(
                F.col(f"box.{side}.teamId").alias("teamId"), F.col(f"box.{side}.statistics").alias("statistics")
            ).alias(name)
            for side, name in (("homeTeam", "home"), ("awayTeam", "away"))
        ],
    )
    if adv_latest is None:
        return games.withColumns({"adv_home": F.lit(None).cast(ADV), "adv_away": F.lit(None).cast(ADV)})
    adv = adv_latest.select(
        F.col("game_id").alias("GAME_ID"),
        F.col("box.homeTeam.statistics").alias("adv_home"),
        F.col("box.awayTeam.statistics").alias("adv_away"),
    )
    return games.join(adv, "GAME_ID", "left")


def accepted(games: DataFrame) -> Column:
    """Both sides and both sides' statistics are present (a missing side has null statistics)."""
    return F.col("home.statistics").isNotNull() & F.col("away.statistics").isNotNull()


def _side(side: str, adv: str, home: int) -> Column:
    fields = [F.col(f"{side}.teamId").alias("TEAM_ID"), F.lit(home).alias("HOME")]
    fields += [F.col(f"{side}.statistics.{f}").alias(f) for f in TRADITIONAL_FIELDS]
    fields.append(F.col(f"{adv}.minutes").alias("minutes_adv"))
    fields += [F.col(f"{adv}.{f}").alias(f) for f in ADVANCED_STATS]
    fields.append(F.col("GAME_DATE"))
    return F.struct(*fields)


def _with_date(games: DataFrame, dates: DataFrame | None) -> DataFrame:
    if "GAME_DATE" in games.columns:
        return games
    if dates is None:
        return games.withColumn("GAME_DATE", F.try_to_date(F.substring("gameDate", 1, 10), "yyyy-MM-dd"))
    return games.join(dates.select("GAME_ID", "GAME_DATE"), "GAME_ID")


def team_stats_from_games(games: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """team_stats: two rows per accepted game, each side's statistics with its advanced ones.

    ``dates`` (GAME_ID, GAME_DATE) both restricts the games and supplies their
    dates; without it they keep the GAME_DATE they have, or else take the payload's gameDate.
    """
    g = _with_date(games.where(accepted(games)), dates)
    sides = F.array(_side("home", "adv_home", 1), _side("away", "adv_away", 0))
    rows = g.select("GAME_ID", F.inline(sides))
    return rows.withColumn("SEASON", season_of_date(F.col("GAME_DATE"))).select(*TEAM_STATS_COLUMNS)


def paired_rows(games: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Each accepted game as two (team, opponent) rows: team_stats columns plus _OPP copies.

    A game whose sides do not name two different teams has no pair and is
    dropped, as an equi-join on the game with different team ids would.
    """
    g = _with_date(games.where(accepted(games)), dates)
    g = g.where(F.col("home.teamId") != F.col("away.teamId"))
    home = _side("home", "adv_home", 1)
    away = _side("away", "adv_away", 0)
    pairs = F.array(F.struct(home.alias("t"), away.alias("o")), F.struct(away.alias("t"), home.alias("o")))
    rows = g.select("GAME_ID", F.inline(pairs))
    out = rows.select(
        "GAME_ID",
        *[F.col(f"t.{c}").alias(c) for c in OPP_COPIED],
        *[F.col(f"o.{c}").alias(f"{c}_OPP") for c in OPP_COPIED],
    )
    return out.withColumn("SEASON", season_of_date(F.col("GAME_DATE")))


def label_outcome(df: DataFrame) -> DataFrame:
    """WIN = 1 when points beat the opponent's (a tie or a null gives 0); POINT_DIFF = the margin."""
    return df.withColumns(
        {
            "WIN": F.when(F.col("points") > F.col("points_OPP"), 1).otherwise(0).cast("int"),
            "POINT_DIFF": F.col("points") - F.col("points_OPP"),
        }
    )


def pair_opponents(games: DataFrame) -> DataFrame:
    """Pair each team-game with its opponent and label outcome and margin."""
    rows = label_outcome(paired_rows(games))
    return rows.select(
        "GAME_ID", "TEAM_ID", "TEAM_ID_OPP", "HOME", "GAME_DATE", "points", "points_OPP", "WIN", "POINT_DIFF"
    )


def load_games(spark: SparkSession, root: str, with_advanced: bool = True) -> DataFrame:
    """The game frame over each game's latest traditional and advanced fetch."""
    trad = latest_box(spark, root, "boxscore_traditional")
    adv = latest_box(spark, root, "boxscore_advanced") if with_advanced else None
    return game_frame(trad, adv)


def team_stats(spark: SparkSession, root: str) -> DataFrame:
    """team_stats over every accepted game of the landed box scores."""
    return team_stats_from_games(load_games(spark, root))


def pair_opponents_query(spark: SparkSession, root: str) -> DataFrame:
    """pair_opponents over every accepted game of the landed box scores."""
    return pair_opponents(load_games(spark, root))


def model_games(spark: SparkSession, root: str, as_of: str = "2026-03-06") -> tuple[DataFrame, DataFrame]:
    """The game frame and the completed-game dates that feed the modelling dataset."""
    return load_games(spark, root), completed_games(spark, root, as_of)


__all__ = [
    "MODEL_DATASET_COLUMNS",
    "OPP_COPIED",
    "ROLLING_STATS",
    "TEAM_STATS_COLUMNS",
    "TRADITIONAL_COUNTS",
    "accepted",
    "game_frame",
    "label_outcome",
    "load_games",
    "model_games",
    "pair_opponents",
    "pair_opponents_query",
    "paired_rows",
    "team_stats",
    "team_stats_from_games",
]


# Reference SQL (DuckDB dialect) over the landed tables, stating what team_stats
# and the paired rows hold; tests compare the Spark jobs with it.
SEASON_OF_DATE_SQL = (
    "(CASE WHEN month({d}) >= 7 THEN year({d}) ELSE year({d}) - 1 END)::VARCHAR || '-' || "
    "lpad((((CASE WHEN month({d}) >= 7 THEN year({d}) ELSE year({d}) - 1 END) + 1) % 100)::VARCHAR, 2, '0')"
)

TEAM_STATS_SQL = """
WITH trad AS (
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_traditional
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), adv AS (
  SELECT game_id, payload.boxScoreAdvanced AS box FROM boxscore_advanced
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), ok AS (
  SELECT t.game_id, t.box AS tb, a.box AS ab FROM trad t LEFT JOIN adv a USING (game_id)
  WHERE t.box.homeTeam IS NOT NULL AND t.box.awayTeam IS NOT NULL
    AND t.box.homeTeam.statistics IS NOT NULL AND t.box.awayTeam.statistics IS NOT NULL
), sides AS (
  SELECT game_id, 1 AS home, tb.gameDate AS gd, tb.homeTeam AS s, ab.homeTeam.statistics AS a FROM ok
  UNION ALL
  SELECT game_id, 0 AS home, tb.gameDate AS gd, tb.awayTeam AS s, ab.awayTeam.statistics AS a FROM ok
), dated AS (
  SELECT *, try_cast(substr(gd, 1, 10) AS DATE) AS d FROM sides
)
SELECT s.teamId AS TEAM_ID, CAST(home AS INTEGER) AS HOME, s.statistics.minutes AS minutes,
  s.statistics.points AS points, s.statistics.reboundsTotal AS reboundsTotal, s.statistics.assists AS assists,
  s.statistics.steals AS steals, s.statistics.blocks AS blocks, s.statistics.turnovers AS turnovers,
  game_id AS GAME_ID, a.minutes AS minutes_adv, a.offensiveRating AS offensiveRating,
  a.defensiveRating AS defensiveRating, a.netRating AS netRating,
  a.trueShootingPercentage AS trueShootingPercentage,
  a.effectiveFieldGoalPercentage AS effectiveFieldGoalPercentage, a.pace AS pace, a.possessions AS possessions,
  a.assistToTurnover AS assistToTurnover, a.reboundPercentage AS reboundPercentage, a.PIE AS PIE,
  d AS GAME_DATE, """ + SEASON_OF_DATE_SQL.format(d="d") + """ AS SEASON
FROM dated
"""

PAIR_OPPONENTS_SQL = """
WITH team_stats AS (""" + TEAM_STATS_SQL + """)
SELECT t.GAME_ID, t.TEAM_ID, o.TEAM_ID AS TEAM_ID_OPP, t.HOME, t.GAME_DATE, t.points, o.points AS points_OPP,
  CAST(CASE WHEN t.points > o.points THEN 1 ELSE 0 END AS INTEGER) AS WIN, t.points - o.points AS POINT_DIFF
FROM team_stats t JOIN team_stats o ON t.GAME_ID = o.GAME_ID AND t.TEAM_ID <> o.TEAM_ID
"""
