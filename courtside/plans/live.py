"""Scoreboard snapshot and the archiving of finished games.

``refresh_live_games`` rewrites live_games per league (partitioned by league),
and only for leagues whose incoming newest non-empty poll is newer than the
stored one, so an empty, failed or out-of-order poll never clears or regresses
a snapshot. ``archive_finals`` replaces, game by game, the stored player and
team lines and the result of every final game whose final box score is
complete; the others wait in a pending table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.live import (
    LIVE_COLUMNS,
    RESULT_COLUMNS,
    final_player_rows,
    final_team_lines,
    is_final,
    live_snapshot_of,
    newest_polls,
    results_of,
    snapshot_rows,
)
from courtside.plans.loads import PLAYER_BOX_COLUMNS, TEAM_BOX_COLUMNS, open_store
from courtside.sinks.store import TableStore
from courtside.sources.landed import latest_per_key, read_landed
from courtside.sources.readers import latest_box, scoreboard_entries

GAME_KEY = ["GAME_ID"]


LIVE_SCHEMA = (
    "GAME_ID string, GAME_DATE date, GAME_STATUS_TEXT string, HOME_TEAM_ID bigint, HOME_TEAM_NAME string, "
    "VISITOR_TEAM_ID bigint, VISITOR_TEAM_NAME string, HOME_TEAM_SCORE bigint, VISITOR_TEAM_SCORE bigint, "
    "LAST_UPDATED timestamp"
)


def refresh_live_games(st: TableStore, polls: DataFrame) -> None:
    """Replace each league's snapshot when ``polls`` hold a newer non-empty poll for it."""
    incoming = live_snapshot_of(polls)
    if st.exists("live_games"):
        stored = st.read("live_games").groupBy("league_id").agg(F.max("LAST_UPDATED").alias("_stored"))
        incoming = incoming.join(stored, "league_id", "left").where(
            F.col("_stored").isNull() | (F.col("LAST_UPDATED") > F.col("_stored"))
        ).drop("_stored")
    incoming = st._stable(incoming)
    if incoming.isEmpty():
        return
    st.replace_partitions("live_games", incoming)


def read_live_games(st: TableStore) -> DataFrame:
    return st.read("live_games", LIVE_SCHEMA).select(*LIVE_COLUMNS)


def live_snapshot(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Refresh live_games from the newest non-empty poll of each league and return it."""
    st = open_store(spark, store, "live")
    refresh_live_games(st, read_landed(spark, root, "scoreboard_polls"))
    return read_live_games(st)


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """One result row per game from its latest final box score with exactly two team rows."""
    return results_of(latest_box(spark, root, "boxscore_final")).select(*RESULT_COLUMNS)


def archive_boxes(st: TableStore, latest: DataFrame) -> DataFrame:
    """Replace the stored lines and result of each game by its final box score (game_id, box); returns the results.

    A game whose newest box score is incomplete has no result and loses its earlier rows too,
    until a complete one lands.
    """
    results = st._stable(results_of(latest))
    complete = latest.join(results.select(F.col("GAME_ID").alias("game_id")), "game_id", "left_semi")
    fetched = latest.select(F.col("game_id").alias("GAME_ID"))
    st.replace_keys("player_boxscores", final_player_rows(complete).select(*PLAYER_BOX_COLUMNS), GAME_KEY, key_set=fetched)
    st.replace_keys("team_boxscores", final_team_lines(complete).select(*TEAM_BOX_COLUMNS), GAME_KEY, key_set=fetched)
    st.replace_keys("game_results", results, GAME_KEY, key_set=fetched)
    return results


def archive_finals(st: TableStore, spark: SparkSession, root: str, final_ids: DataFrame) -> None:
    """Archive the given final games (GAME_ID) whose latest final box score is complete.

    Replaces their player_boxscores, team_boxscores and game_results rows; the
    rest, together with earlier pending games still incomplete, stay pending.
    """
    ids = st._stable(final_ids.select("GAME_ID").unionByName(st.read("pending_finals", _ID_SCHEMA).select("GAME_ID")).distinct())
    latest = latest_box(spark, root, "boxscore_final").join(
        ids.withColumnRenamed("GAME_ID", "game_id"), "game_id", "left_semi"
    )
    results = archive_boxes(st, st._stable(latest))
    st.overwrite("pending_finals", ids.join(results.select("GAME_ID"), "GAME_ID", "left_anti"))


def final_parts(polls: DataFrame, boxes: DataFrame) -> DataFrame:
    """What polls and final box scores tell of games: GAME_ID with shown_final, or with the box score and its fetch.

    Takes responses as landed, as tables or streams.
    """
    shown = scoreboard_entries(polls).where(is_final(F.col("GAME_STATUS_TEXT")))
    box = F.struct("fetched_at", F.col("payload.boxScoreTraditional").alias("box"))
    landed = boxes.select(F.col("game_id").alias("GAME_ID"), F.lit(False).alias("shown_final"), box.alias("fetch"))
    return landed.unionByName(shown.select("GAME_ID", F.lit(True).alias("shown_final")), allowMissingColumns=True)


def match_finals(st: TableStore, incoming: DataFrame) -> None:
    """Archive games once they are shown final and their final box score has landed, whichever comes last.

    ``final_parts`` in the store holds what is known of every game: whether it was shown final,
    its newest fetch, and the box score itself as long as it waits. Only games of ``incoming``
    are looked up. The state is written last, so a batch that stopped is applied again.
    """
    new = incoming.groupBy("GAME_ID").agg(F.max("shown_final").alias("shown_final"), F.max("fetch").alias("fetch"))
    new = st._stable(new.where(F.col("GAME_ID").isNotNull()))
    if new.isEmpty():
        return
    known = st.read("final_parts", new.schema).select("GAME_ID", F.col("shown_final").alias("_final"), F.col("fetch").alias("_fetch"))
    newer = F.col("_fetch").isNull() | (F.col("fetch.fetched_at") > F.col("_fetch.fetched_at"))
    both = new.join(known, "GAME_ID", "left").select(
        "GAME_ID",
        (F.col("shown_final") | F.coalesce("_final", F.lit(False))).alias("shown_final"),
        F.when(F.col("fetch").isNotNull() & newer, F.col("fetch")).otherwise(F.col("_fetch")).alias("fetch"),
    )
    both = st._stable(both)
    ready = both.where(F.col("shown_final") & F.col("fetch.box").isNotNull())
    if not ready.isEmpty():
        archive_boxes(st, ready.select(F.col("GAME_ID").alias("game_id"), "fetch.*"))
    done = st.read("game_results", results_schema()).select("GAME_ID")
    ids = both.select("GAME_ID")
    pending = both.where("shown_final").select("GAME_ID").join(done, "GAME_ID", "left_anti")
    st.replace_keys("pending_finals", pending, GAME_KEY, key_set=ids)
    # An archived box score isn't needed again: only a newer one changes the game.
    kept = F.when(F.col("shown_final"), F.col("fetch").withField("box", F.lit(None))).otherwise(F.col("fetch"))
    st.replace_keys("final_parts", both.withColumn("fetch", kept).select(new.columns), GAME_KEY, settled=True)


_ID_SCHEMA = "GAME_ID string"


def daily_finals(polls: DataFrame) -> DataFrame:
    """GAME_IDs shown final in the newest non-empty poll of each (league, date)."""
    snap = snapshot_rows(newest_polls(polls, ("league_id", "game_date")), ("league_id", "game_date"))
    return snap.where(is_final(F.col("GAME_STATUS_TEXT"))).select("GAME_ID").distinct()


def daily_finalize(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Refresh live_games, then archive every finished game of each day's snapshot.

    Re-running on the same input changes nothing. Returns the stored game_results.
    """
    st = open_store(spark, store, "daily-finalize")
    polls = read_landed(spark, root, "scoreboard_polls")
    refresh_live_games(st, polls)
    archive_finals(st, spark, root, daily_finals(polls))
    if not st.exists("game_results"):
        return spark.createDataFrame([], results_schema())
    return st.read("game_results").select(*RESULT_COLUMNS)


def results_schema() -> str:
    return (
        "GAME_ID string, GAME_STATUS_TEXT string, HOME_TEAM_ID bigint, VISITOR_TEAM_ID bigint, "
        "HOME_TEAM_SCORE bigint, VISITOR_TEAM_SCORE bigint"
    )


def replace_game_rows(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Apply final box-score fetches to player_boxscores, each replacing its game's rows.

    Fetches apply in fetched_at order and each wipes its game, so the stored
    result is the latest fetch per game; the job applies that one directly.
    Each stored row keeps the fetch time it came from, so an older fetch
    arriving later never overwrites a newer one and a repeat changes nothing.
    """
    st = open_store(spark, store, "replace-game-rows")
    latest = latest_per_key(
        read_landed(spark, root, "boxscore_final").select(
            "game_id", "fetched_at", F.col("payload.boxScoreTraditional").alias("box")
        ),
        ["game_id"],
    )
    if st.exists("final_player_lines"):
        applied = st.read("final_player_lines").groupBy("GAME_ID").agg(F.max("_fetched_at").alias("_applied"))
        latest = latest.join(applied.withColumnRenamed("GAME_ID", "game_id"), "game_id", "left").where(
            F.col("_applied").isNull() | (F.col("fetched_at") > F.col("_applied"))
        ).drop("_applied")
    latest = st._stable(latest)
    rows = final_player_rows(latest)
    stamped = rows.join(
        latest.select(F.col("game_id").alias("GAME_ID"), F.col("fetched_at").alias("_fetched_at")), "GAME_ID"
    )
    stamped = stamped.select(*PLAYER_BOX_COLUMNS[:-1], "_fetched_at")
    fetched = latest.select(F.col("game_id").alias("GAME_ID"))
    st.replace_keys("final_player_lines", stamped, GAME_KEY, key_set=fetched)
    return st.read("final_player_lines", stamped.schema).select(*PLAYER_BOX_COLUMNS[:-1])


# Reference SQL (DuckDB dialect): one result row per game of its latest final box score.
GAME_RESULTS_SQL = """
WITH latest AS (
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_final
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
)
SELECT game_id AS GAME_ID, 'Final' AS GAME_STATUS_TEXT, box.teamStats[1].teamId AS HOME_TEAM_ID,
  box.teamStats[2].teamId AS VISITOR_TEAM_ID, box.teamStats[1].points AS HOME_TEAM_SCORE,
  box.teamStats[2].points AS VISITOR_TEAM_SCORE
FROM latest WHERE len(box.teamStats) = 2
"""

_NEWEST_POLL_ENTRIES_SQL = """
  SELECT * FROM (
    SELECT league_id, game_date, fetched_at, unnest(payload.scoreboard.games) AS g,
      generate_subscripts(payload.scoreboard.games, 1) AS pos
    FROM scoreboard_polls WHERE len(payload.scoreboard.games) > 0
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC) = 1
  ) QUALIFY row_number() OVER (PARTITION BY {keys}, g.gameId ORDER BY pos) = 1"""

LIVE_SNAPSHOT_SQL = """
WITH e AS (""" + _NEWEST_POLL_ENTRIES_SQL.format(keys="league_id") + """)
SELECT g.gameId AS GAME_ID, game_date AS GAME_DATE, g.gameStatusText AS GAME_STATUS_TEXT,
  g.homeTeam.teamId AS HOME_TEAM_ID, g.homeTeam.teamName AS HOME_TEAM_NAME,
  g.awayTeam.teamId AS VISITOR_TEAM_ID, g.awayTeam.teamName AS VISITOR_TEAM_NAME,
  coalesce(g.homeTeam.score, 0) AS HOME_TEAM_SCORE, coalesce(g.awayTeam.score, 0) AS VISITOR_TEAM_SCORE,
  fetched_at AS LAST_UPDATED
FROM e
"""

DAILY_FINALIZE_SQL = """
WITH e AS (""" + _NEWEST_POLL_ENTRIES_SQL.format(keys="league_id, game_date") + """),
finals AS (SELECT DISTINCT g.gameId AS GAME_ID FROM e WHERE contains(g.gameStatusText, 'Final')),
r AS (""" + GAME_RESULTS_SQL + """)
SELECT r.* FROM r JOIN finals ON r.GAME_ID = finals.GAME_ID
"""

REPLACE_GAME_ROWS_SQL = """
WITH latest AS (
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_final
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), p AS (SELECT game_id, unnest(box.playerStats) AS p, generate_subscripts(box.playerStats, 1) AS pos FROM latest)
SELECT game_id AS GAME_ID, p.playerId AS PLAYER_ID, p.teamId AS TEAM_ID, p.name AS PLAYER_NAME, p.minutes AS MIN,
  p.points AS PTS, p.reboundsTotal AS REB, p.assists AS AST, p.steals AS STL, p.blocks AS BLK, p.turnovers AS TOV
FROM p QUALIFY row_number() OVER (PARTITION BY game_id, p.playerId ORDER BY pos) = 1
"""

STREAM_FINALS_SQL = """
WITH finals AS (
  SELECT DISTINCT g.gameId AS GAME_ID FROM (SELECT unnest(payload.scoreboard.games) AS g FROM scoreboard_polls)
  WHERE contains(g.gameStatusText, 'Final')
), r AS (""" + GAME_RESULTS_SQL + """)
SELECT r.* FROM r JOIN finals ON r.GAME_ID = finals.GAME_ID
"""
