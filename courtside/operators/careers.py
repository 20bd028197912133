"""Player careers: season rows, season labels, career totals and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import points_per_game, season_label, season_year
from courtside.sources.landed import first_per_key, read_landed, result_set_rows
from courtside.functions import plain_int
from courtside.sources.readers import CAREER_SEASONS_SQL, read_career_seasons

CAREER_SEASON_COLUMNS = [
    "PLAYER_ID", "SEASON_ID", "PLAYER_NAME", "TEAM_ID", "GP", "PTS", "REB", "AST", "YEAR", "SEASON_FORMAT",
]


def with_season_year(rows: DataFrame) -> DataFrame:
    """Add YEAR (first four-digit run of SEASON_ID) and SEASON_FORMAT ('2003-04')."""
    year = season_year(F.col("SEASON_ID"))
    return rows.withColumn("YEAR", year).withColumn("SEASON_FORMAT", season_label(F.col("YEAR")))


def season_year_label(spark: SparkSession, root: str) -> DataFrame:
    """Year and label of every distinct non-null season id in career rows, flagging failures."""
    ids = read_career_seasons(spark, root).where(F.col("SEASON_ID").isNotNull()).select("SEASON_ID").distinct()
    return with_season_year(ids).select("SEASON_ID", "YEAR", "SEASON_FORMAT", F.col("YEAR").isNotNull().alias("valid"))


def valid_season_rows(rows: DataFrame) -> DataFrame:
    """Career rows whose SEASON_ID has a four-digit year, with YEAR and SEASON_FORMAT."""
    return with_season_year(rows).where(F.col("YEAR").isNotNull())


def traded_seasons_once(rows: DataFrame) -> DataFrame:
    """Career rows with their ``season`` (its first year), where a player's season counts once.

    A player who was traded within a season has a row per team and one for all of them, with
    TEAM_ID 0. Of such a season and league only the latter is kept. Rows whose SEASON_ID is
    neither like '2023-24' nor like '22023' are left out.
    """
    pattern = r"^(?:(\d{4})-\d{2}|\d(\d{4}))$"
    first, second = (F.regexp_extract("SEASON_ID", pattern, i) for i in (1, 2))
    dated = rows.withColumn("season", F.concat(first, second)).where("season <> ''")
    is_total = F.coalesce(F.col("TEAM_ID") == 0, F.lit(False))
    has_total = F.max(is_total).over(Window.partitionBy("PLAYER_ID", "season", "LEAGUE_ID"))
    return dated.withColumn("_has_total", has_total).where(~F.col("_has_total") | is_total).drop("_has_total")


def totals(rows: DataFrame, with_name: bool = False) -> DataFrame:
    """Per player: sums of GP (as GAMES_PLAYED), PTS, REB, AST (0 when all null) and points per game.

    Every row is summed, so a traded player's total row counts beside its per-team rows, unless
    ``rows`` went through ``traded_seasons_once``.
    """
    aggs = [
        F.coalesce(F.sum("GP"), F.lit(0)).cast("bigint").alias("GAMES_PLAYED"),
        F.coalesce(F.sum("PTS"), F.lit(0)).cast("bigint").alias("PTS"),
        F.coalesce(F.sum("REB"), F.lit(0)).cast("bigint").alias("REB"),
        F.coalesce(F.sum("AST"), F.lit(0)).cast("bigint").alias("AST"),
    ]
    if with_name:
        # The name is constant per player; max is a cheap, deterministic pick.
        aggs.insert(0, F.max("PLAYER_NAME").alias("PLAYER_NAME"))
    out = rows.groupBy("PLAYER_ID").agg(*aggs)
    return out.withColumn("PTS_per_game", points_per_game(F.col("PTS"), F.col("GAMES_PLAYED")))


def career_totals(spark: SparkSession, root: str, trades_once: bool = False) -> DataFrame:
    """Career sums and points per game over every valid career season row.

    With ``trades_once`` the season of a traded player counts once.
    """
    rows = read_career_seasons(spark, root)
    out = totals(traded_seasons_once(rows) if trades_once else valid_season_rows(rows))
    return out.select("PLAYER_ID", "GAMES_PLAYED", "PTS", "REB", "AST", "PTS_per_game")


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Values of the declared key (PLAYER_ID, SEASON_ID) held by two or more rows."""
    return (
        rows.groupBy("PLAYER_ID", "SEASON_ID")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("TEAM_ID").alias("n_teams"))
        .where(F.col("n_rows") >= 2)
        .select("PLAYER_ID", "SEASON_ID", "n_rows", "n_teams")
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Career (player, season) keys held by more than one row of the latest fetches."""
    return duplicate_keys(read_career_seasons(spark, root))


def current_roster(spark: SparkSession, root: str) -> DataFrame:
    """Active players (CommonAllPlayers, current season only) with the name of their latest listing."""
    raw = read_landed(spark, root, "player_index").where(F.col("is_only_current_season") == 1)
    keep = ["league_id", "season", "fetched_at"]
    rows = result_set_rows(raw, "CommonAllPlayers", ["PERSON_ID", "DISPLAY_FIRST_LAST"], keep, "row_pos")
    typed = rows.select(*keep, "set_pos", "row_pos", plain_int("PERSON_ID").alias("PLAYER_ID"),
                        F.col("DISPLAY_FIRST_LAST").alias("PLAYER_NAME")).where(F.col("PLAYER_ID").isNotNull())
    best = first_per_key(
        typed, ["PLAYER_ID"],
        [F.col("fetched_at").desc(), F.col("league_id"), F.col("season"), F.col("set_pos"), F.col("row_pos")],
    )
    return best.select("PLAYER_ID", "PLAYER_NAME")


def career_season_rows(spark: SparkSession, root: str) -> DataFrame:
    """player_career_season_stats rows of the active players."""
    roster = current_roster(spark, root)
    seasons = valid_season_rows(read_career_seasons(spark, root))
    return seasons.join(roster, "PLAYER_ID").select(*CAREER_SEASON_COLUMNS)


# Reference SQL (DuckDB dialect) for career totals and season labels.
SEASON_YEAR_LABEL_SQL = """
WITH s AS (""" + CAREER_SEASONS_SQL + """),
y AS (
  SELECT DISTINCT SEASON_ID, CAST(nullif(regexp_extract(SEASON_ID, '([0-9]{4})', 1), '') AS INTEGER) AS YEAR
  FROM s WHERE SEASON_ID IS NOT NULL
)
SELECT SEASON_ID, YEAR, YEAR::VARCHAR || '-' || lpad(((YEAR + 1) % 100)::VARCHAR, 2, '0') AS SEASON_FORMAT,
  YEAR IS NOT NULL AS valid
FROM y
"""

CAREER_TOTALS_SQL = """
WITH s AS (""" + CAREER_SEASONS_SQL + """),
t AS (
  SELECT PLAYER_ID, coalesce(sum(GP), 0)::BIGINT AS GAMES_PLAYED, coalesce(sum(PTS), 0)::BIGINT AS PTS,
    coalesce(sum(REB), 0)::BIGINT AS REB, coalesce(sum(AST), 0)::BIGINT AS AST
  FROM s WHERE regexp_matches(SEASON_ID, '[0-9]{4}') GROUP BY PLAYER_ID
)
SELECT *, CASE WHEN GAMES_PLAYED <> 0 THEN round_even(PTS::DOUBLE / GAMES_PLAYED * 100, 0) / 100 END AS PTS_per_game
FROM t
"""

DUPLICATE_KEY_SQL = """
WITH s AS (""" + CAREER_SEASONS_SQL + """)
SELECT PLAYER_ID, SEASON_ID, count(*)::BIGINT AS n_rows, count(DISTINCT TEAM_ID)::BIGINT AS n_teams
FROM s GROUP BY PLAYER_ID, SEASON_ID HAVING count(*) >= 2
"""
