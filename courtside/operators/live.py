"""Live scoreboard state and final results.

The snapshot of a league is its newest non-empty poll; a poll is one row, so
choosing it is a per-league top-1 and flattening it is a projection. Final
results come from the two team rows of a game's latest final box score, home
listed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.sources.landed import first_per_key, latest_per_key
from courtside.sources.readers import scoreboard_entries

LIVE_COLUMNS = [
    "GAME_ID", "GAME_DATE", "GAME_STATUS_TEXT", "HOME_TEAM_ID", "HOME_TEAM_NAME", "VISITOR_TEAM_ID",
    "VISITOR_TEAM_NAME", "HOME_TEAM_SCORE", "VISITOR_TEAM_SCORE", "LAST_UPDATED",
]
RESULT_COLUMNS = [
    "GAME_ID", "GAME_STATUS_TEXT", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM_SCORE", "VISITOR_TEAM_SCORE",
]


def non_empty(polls: DataFrame) -> DataFrame:
    """Polls that list at least one game; an empty or failed poll never replaces a snapshot."""
    return polls.where(F.coalesce(F.size("payload.scoreboard.games"), F.lit(0)) > 0)


def newest_polls(polls: DataFrame, keys=("league_id",)) -> DataFrame:
    """The newest non-empty poll per key (league, or league and date)."""
    return latest_per_key(non_empty(polls), list(keys))


def snapshot_rows(polls: DataFrame, keys=("league_id",)) -> DataFrame:
    """live_games rows (plus league_id) of the given polls: first entry per game, score 0 when missing."""
    entries = scoreboard_entries(polls)
    first = first_per_key(entries, [*keys, "GAME_ID"], [F.col("POS")])
    return first.select(
        *keys,
        "GAME_ID",
        F.col("game_date").alias("GAME_DATE"),
        "GAME_STATUS_TEXT",
        "HOME_TEAM_ID",
        "HOME_TEAM_NAME",
        "VISITOR_TEAM_ID",
        "VISITOR_TEAM_NAME",
        F.coalesce(F.col("HOME_TEAM_SCORE"), F.lit(0)).alias("HOME_TEAM_SCORE"),
        F.coalesce(F.col("VISITOR_TEAM_SCORE"), F.lit(0)).alias("VISITOR_TEAM_SCORE"),
        F.col("fetched_at").alias("LAST_UPDATED"),
    )


def live_snapshot_of(polls: DataFrame) -> DataFrame:
    """The live_games snapshot: every league's newest non-empty poll, flattened."""
    return snapshot_rows(newest_polls(polls)).select("league_id", *LIVE_COLUMNS)


def is_final(status: Column) -> Column:
    """Case-sensitive 'Final' anywhere in the status text ('Final/OT' counts, 'final' does not)."""
    return status.contains("Final")


def results_of(final_latest: DataFrame) -> DataFrame:
    """One result row per game whose final box score has exactly two team rows, home first."""
    teams = F.col("box.teamStats")
    complete = final_latest.where(F.coalesce(F.size(teams), F.lit(0)) == 2)
    return complete.select(
        F.col("game_id").alias("GAME_ID"),
        F.lit("Final").alias("GAME_STATUS_TEXT"),
        F.get(teams, 0)["teamId"].alias("HOME_TEAM_ID"),
        F.get(teams, 1)["teamId"].alias("VISITOR_TEAM_ID"),
        F.get(teams, 0)["points"].alias("HOME_TEAM_SCORE"),
        F.get(teams, 1)["points"].alias("VISITOR_TEAM_SCORE"),
    )


def final_team_lines(final_latest: DataFrame) -> DataFrame:
    """team_boxscores rows of complete final box scores."""
    complete = final_latest.where(F.coalesce(F.size("box.teamStats"), F.lit(0)) == 2)
    t = complete.select("game_id", F.explode("box.teamStats").alias("t"))
    return t.select(
        F.col("game_id").alias("GAME_ID"),
        F.col("t.teamId").alias("TEAM_ID"),
        F.col("t.teamName").alias("TEAM_NAME"),
        F.col("t.points").alias("PTS"),
        F.col("t.reboundsTotal").alias("REB"),
        F.col("t.assists").alias("AST"),
        F.col("t.turnovers").alias("TOV"),
        F.lit(None).cast("double").alias("FG_PCT"),
    )


def final_player_rows(final_latest: DataFrame) -> DataFrame:
    """player_boxscores rows of final box scores: first element per player, FG_PCT unknown."""
    exploded = final_latest.select("game_id", F.posexplode("box.playerStats").alias("pos", "p"))
    first = first_per_key(exploded, ["game_id", F.col("p.playerId")], [F.col("pos")])
    return first.select(
        F.col("game_id").alias("GAME_ID"),
        F.col("p.playerId").alias("PLAYER_ID"),
        F.col("p.teamId").alias("TEAM_ID"),
        F.col("p.name").alias("PLAYER_NAME"),
        F.col("p.minutes").alias("MIN"),
        F.col("p.points").alias("PTS"),
        F.col("p.reboundsTotal").alias("REB"),
        F.col("p.assists").alias("AST"),
        F.col("p.steals").alias("STL"),
        F.col("p.blocks").alias("BLK"),
        F.col("p.turnovers").alias("TOV"),
        F.lit(None).cast("double").alias("FG_PCT"),
    )
