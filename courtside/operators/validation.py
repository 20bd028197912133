"""Payload gates and load bookkeeping: accepted/rejected with a reason, worklists, audits.

Everything is judged on each request's latest fetch, and every verdict is a
column expression over one payload row, so a gate adds no shuffle beyond the
latest-fetch selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.boxscores import accepted, game_frame
from courtside.sources.landed import read_landed
from courtside.session import fresh_workspace
from courtside.sinks.store import TableStore
from courtside.sources.readers import GAME_LOG_ROWS_SQL, LATEST_LISTING_SQL, completed_game_rows, completed_games, latest_box, latest_tabular

# Rejection reasons of a nested box score, in the order they are checked.
BOX_REASONS = [
    ("no_home_team", "box.homeTeam"),
    ("no_away_team", "box.awayTeam"),
    ("no_home_statistics", "box.homeTeam.statistics"),
    ("no_away_statistics", "box.awayTeam.statistics"),
]


def box_reason() -> Column:
    """The first failed check of a nested box score, or null when it is complete."""
    expr = None
    for reason, path in BOX_REASONS:
        cond = F.col(path).isNull()
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0))


def judge_boxscores(trad_latest: DataFrame, advanced_ids: DataFrame) -> DataFrame:
    """GAME_ID, accepted, reason, has_advanced, n_players for each latest traditional fetch."""
    judged = trad_latest.select(
        F.col("game_id").alias("GAME_ID"),
        box_reason().alias("reason"),
        (_count(F.col("box.homeTeam.players")) + _count(F.col("box.awayTeam.players"))).cast("int").alias("n_players"),
    )
    flagged = judged.join(advanced_ids.withColumn("has_advanced", F.lit(True)), "GAME_ID", "left")
    return flagged.select(
        "GAME_ID",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.coalesce(F.col("has_advanced"), F.lit(False)).alias("has_advanced"),
        "n_players",
    )


def _store(spark: SparkSession, store: TableStore | str | None, label: str) -> TableStore:
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or fresh_workspace(spark, label))


def quarantine_payloads(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Verdict on each game's latest traditional box score; a missing advanced payload never rejects.

    Writes the accepted game ids to accepted_games and the rejected ones, with
    their reason, to rejected_games; returns the stored verdicts.
    """
    st = _store(spark, store, "quarantine")
    adv_ids = read_landed(spark, root, "boxscore_advanced").select(F.col("game_id").alias("GAME_ID")).distinct()
    verdicts = judge_boxscores(latest_box(spark, root, "boxscore_traditional"), adv_ids)
    st.overwrite("box_verdicts", verdicts)
    stored = st.read("box_verdicts", VERDICT_SCHEMA)
    st.overwrite("accepted_games", stored.where(F.col("accepted")).select("GAME_ID"))
    st.overwrite("rejected_games", stored.where(~F.col("accepted")).select("GAME_ID", "reason"))
    return stored


VERDICT_SCHEMA = "GAME_ID string, accepted boolean, reason string, has_advanced boolean, n_players int"


def _set_rows(name: str) -> Column:
    """Row count of the first result set called ``name``, or null when absent."""
    found = F.filter(F.col("payload.resultSets"), lambda s: s["name"] == name)
    return F.when(F.size(found) > 0, F.size(F.get(found, 0)["rowSet"]))


def judge_tabular(tab_latest: DataFrame) -> DataFrame:
    """GAME_ID, accepted, reason, n_player_rows, n_team_rows for each latest tabular fetch."""
    counted = tab_latest.select(
        F.col("game_id").alias("GAME_ID"),
        _set_rows("PlayerStats").alias("_p"),
        _set_rows("TeamStats").alias("_t"),
    )
    reason = (
        F.when(F.col("_p").isNull() | F.col("_t").isNull(), "missing_result_set")
        .when(F.col("_t") != 2, "team_rows_not_two")
    )
    return counted.select(
        "GAME_ID",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("int").alias("n_player_rows"),
        F.coalesce(F.col("_t"), F.lit(0)).cast("int").alias("n_team_rows"),
    )


def tabular_payload_check(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Verdict on each game's latest tabular box score; rejected games go to quarantine_tabular."""
    st = _store(spark, store, "tabular-check")
    st.overwrite("tabular_verdicts", judge_tabular(latest_tabular(spark, root)))
    stored = st.read("tabular_verdicts", TABULAR_VERDICT_SCHEMA)
    st.overwrite("quarantine_tabular", stored.where(~F.col("accepted")).select("GAME_ID", "reason"))
    return stored


TABULAR_VERDICT_SCHEMA = "GAME_ID string, accepted boolean, reason string, n_player_rows int, n_team_rows int"


def missing_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Completed games with no traditional box score landed in any fetch: the load worklist."""
    completed = completed_games(spark, root)
    landed = read_landed(spark, root, "boxscore_traditional").select(F.col("game_id").alias("GAME_ID"))
    return completed.join(landed, "GAME_ID", "left_anti").select("GAME_ID", "GAME_DATE", "SEASON_ID")


def accepted_game_ids(spark: SparkSession, root: str) -> DataFrame:
    """GAME_IDs whose latest traditional box score has both sides and both statistics."""
    games = game_frame(latest_box(spark, root, "boxscore_traditional"), None)
    return games.where(accepted(games)).select("GAME_ID")


def audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """(SEASON_ID, GAME_ID, loaded) for every completed game of the game log."""
    found = completed_game_rows(spark, root).select("SEASON_ID", "GAME_ID").distinct()
    ok = accepted_game_ids(spark, root).withColumn("loaded", F.lit(True))
    return found.join(ok, "GAME_ID", "left").select(
        "SEASON_ID", "GAME_ID", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded")
    )


def load_audit_from(rows: DataFrame) -> DataFrame:
    return rows.groupBy("SEASON_ID").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("loaded")).alias("loaded"),
    ).select("SEASON_ID", "found", "loaded", (F.col("found") - F.col("loaded")).alias("failed"))


def load_audit(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Per season: completed games found, loaded with an accepted box score, and failed.

    Writes the failed game ids to retry_worklist, the next load's input.
    """
    st = _store(spark, store, "load-audit")
    st.overwrite("audit_rows", audit_rows(spark, root))
    rows = st.read("audit_rows", "SEASON_ID string, GAME_ID string, loaded boolean")
    st.overwrite("retry_worklist", rows.where(~F.col("loaded")).select("SEASON_ID", "GAME_ID"))
    return load_audit_from(rows)


# Reference SQL (DuckDB dialect) for the payload gates and the load audit.
_LATEST_TRADITIONAL = """
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_traditional
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1"""

QUARANTINE_SQL = """
WITH latest AS (""" + _LATEST_TRADITIONAL + """),
adv AS (SELECT DISTINCT game_id FROM boxscore_advanced),
j AS (
  SELECT game_id,
    CASE WHEN box.homeTeam IS NULL THEN 'no_home_team' WHEN box.awayTeam IS NULL THEN 'no_away_team'
      WHEN box.homeTeam.statistics IS NULL THEN 'no_home_statistics'
      WHEN box.awayTeam.statistics IS NULL THEN 'no_away_statistics' END AS reason,
    CAST(coalesce(len(box.homeTeam.players), 0) + coalesce(len(box.awayTeam.players), 0) AS INTEGER) AS n_players
  FROM latest
)
SELECT j.game_id AS GAME_ID, reason IS NULL AS accepted, reason, adv.game_id IS NOT NULL AS has_advanced, n_players
FROM j LEFT JOIN adv ON j.game_id = adv.game_id
"""

TABULAR_CHECK_SQL = """
WITH latest AS (
  SELECT game_id, payload FROM boxscore_tabular
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), c AS (
  SELECT game_id, list_filter(payload.resultSets, lambda s: s.name = 'PlayerStats') AS ps,
    list_filter(payload.resultSets, lambda s: s.name = 'TeamStats') AS ts
  FROM latest
), d AS (
  SELECT game_id, CASE WHEN len(ps) > 0 THEN len(ps[1].rowSet) END AS p,
    CASE WHEN len(ts) > 0 THEN len(ts[1].rowSet) END AS t
  FROM c
), r AS (
  SELECT *, CASE WHEN p IS NULL OR t IS NULL THEN 'missing_result_set' WHEN t <> 2 THEN 'team_rows_not_two' END AS reason
  FROM d
)
SELECT game_id AS GAME_ID, reason IS NULL AS accepted, reason, CAST(coalesce(p, 0) AS INTEGER) AS n_player_rows,
  CAST(coalesce(t, 0) AS INTEGER) AS n_team_rows
FROM r
"""

MISSING_BOX_SCORES_SQL = """
WITH c AS (""" + GAME_LOG_ROWS_SQL + """),
g AS (
  SELECT GAME_ID, GAME_DATE, SEASON_ID FROM c WHERE WL IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY """ + LATEST_LISTING_SQL + """) = 1
)
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM boxscore_traditional b WHERE b.game_id = g.GAME_ID)
"""

LOAD_AUDIT_SQL = """
WITH c AS (""" + GAME_LOG_ROWS_SQL + """),
found AS (SELECT DISTINCT SEASON_ID, GAME_ID FROM c WHERE WL IS NOT NULL),
latest AS (""" + _LATEST_TRADITIONAL + """),
ok AS (SELECT game_id FROM latest WHERE box.homeTeam.statistics IS NOT NULL AND box.awayTeam.statistics IS NOT NULL)
SELECT SEASON_ID, count(*)::BIGINT AS found, count(ok.game_id)::BIGINT AS loaded,
  (count(*) - count(ok.game_id))::BIGINT AS failed
FROM found LEFT JOIN ok ON found.GAME_ID = ok.game_id
GROUP BY SEASON_ID
"""
