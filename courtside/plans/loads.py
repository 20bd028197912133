"""Loaders from landed responses into stored history tables.

Each loader is re-runnable and parses only what it needs: game logs that landed
since the last run, and box scores of games that a target table lacks. A second run
over the same input parses nothing. A game whose box score was rejected is not
recorded as loaded, so it is tried again when a newer one lands.
Stored game tables are bucketed by a hash of GAME_ID, the layout that lets a
later keyed replacement rewrite only the buckets it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.careers import career_season_rows, duplicate_keys, totals, CAREER_SEASON_COLUMNS
from courtside.operators.reshape import flatten_structs
from courtside.operators.validation import judge_tabular
from courtside.schemas import TRADITIONAL_FIELDS
from courtside.session import fresh_workspace
from courtside.sinks.store import TableStore
from courtside.sources.arrivals import newest_arrivals, read_arrivals
from courtside.sources.landed import first_per_key
from courtside.sources.readers import (
    CAREER_SEASONS_SQL,
    GAME_LOG_ROWS_SQL,
    PLAIN_INT_SQL,
    TABULAR_PLAYERS_SQL,
    TABULAR_TEAMS_SQL,
    cell_sql,
    result_rows_sql,
    game_log_rows_of,
    latest_game_log_order,
    player_rows,
    read_active_players,
    read_player_info,
    side_rows,
    tabular_player_lines,
    tabular_team_lines,
)
from courtside.streaming.files import landed_stream, run_stream

PLAYER_BOX_COLUMNS = ["GAME_ID", "PLAYER_ID", "TEAM_ID", "PLAYER_NAME", "MIN", "PTS", "REB", "AST", "STL", "BLK", "TOV", "FG_PCT"]
TEAM_BOX_COLUMNS = ["GAME_ID", "TEAM_ID", "TEAM_NAME", "PTS", "REB", "AST", "TOV", "FG_PCT"]
PLAYER_BOX_SCHEMA = (
    "GAME_ID string, PLAYER_ID bigint, TEAM_ID bigint, PLAYER_NAME string, MIN string, PTS bigint, "
    "REB bigint, AST bigint, STL bigint, BLK bigint, TOV bigint, FG_PCT double"
)
TEAM_BOX_SCHEMA = (
    "GAME_ID string, TEAM_ID bigint, TEAM_NAME string, PTS bigint, REB bigint, AST bigint, TOV bigint, FG_PCT double"
)
QUARANTINE_SCHEMA = "GAME_ID string, reason string, fetched_at timestamp_ntz"
ADVANCED_FETCHES_SCHEMA = "GAME_ID string, traditional_at timestamp_ntz, advanced_at timestamp_ntz, has_lines boolean"
TEAM_GAME_COLUMNS = ["GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_NAME", "MATCHUP", "WL", "PTS", "SEASON_ID"]
TEAM_GAME_CHANGES = (
    "GAME_ID string, TEAM_ID bigint, change string, GAME_DATE date, old_WL string, WL string, old_PTS bigint, PTS bigint"
)
#: The game log's rows with the fetch they came from, as far as the loaders read them.
GAME_LOG_SCHEMA = "GAME_ID string, GAME_DATE date, season string"
GAME_KEY = ["GAME_ID"]
TEAM_GAME_KEY = ["GAME_ID", "TEAM_ID"]


def open_store(spark: SparkSession, store: TableStore | str | None, label: str) -> TableStore:
    """The given store, or a fresh one under the session's shared checkpoint folder."""
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or fresh_workspace(spark, label))


def merge_game_log(st: TableStore, rows: DataFrame) -> DataFrame:
    """Fold newly landed game-log rows into team_games; returns the team-games that were added or changed.

    The newest fetch of a row wins whenever it lands, so a game stored while it was running
    gets its result. Beside team_games the store keeps the fetch that each row came from.
    """
    known = st.read("game_log_lines", rows.schema).join(rows.select("GAME_ID").distinct(), "GAME_ID", "left_semi")
    best = first_per_key(known.select(*rows.columns).unionByName(rows), TEAM_GAME_KEY, latest_game_log_order())
    best = st._stable(best)
    old = st.read("team_games", best.select(*TEAM_GAME_COLUMNS).schema).select(
        F.col("GAME_ID").alias("_game"), F.col("TEAM_ID").alias("_team"), F.struct(*TEAM_GAME_COLUMNS).alias("old")
    )
    same_key = F.col("GAME_ID").eqNullSafe(F.col("_game")) & F.col("TEAM_ID").eqNullSafe(F.col("_team"))
    both = best.join(old, same_key, "left").where(~F.struct(*TEAM_GAME_COLUMNS).eqNullSafe(F.col("old")))
    changed = st._stable(
        both.select(
            "GAME_ID",
            "TEAM_ID",
            F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
            "GAME_DATE",
            F.col("old.WL").alias("old_WL"),
            "WL",
            F.col("old.PTS").alias("old_PTS"),
            "PTS",
        )
    )
    st.replace_keys("team_games", best.select(*TEAM_GAME_COLUMNS), GAME_KEY, settled=True)
    # Stored last: until then the same rows count as new again.
    st.replace_keys("game_log_lines", best, GAME_KEY, settled=True)
    return changed


def refresh_team_games(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Bring stored team_games up to date with the game logs that landed since the last run.

    Returns one row per added or changed team-game, with its result and points before and after.
    """
    st = open_store(spark, store, "team-games")
    changes = [spark.createDataFrame([], TEAM_GAME_CHANGES)]

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = st._stable(game_log_rows_of(batch))
        if not rows.isEmpty():
            path = fresh_workspace(spark, "team-game-changes")
            merge_game_log(st, rows).write.parquet(path)
            changes.append(spark.read.schema(TEAM_GAME_CHANGES).parquet(path))

    run_stream(landed_stream(spark, root, "gamelog_responses"), apply, st, "team_games")
    return reduce(DataFrame.unionByName, changes)


def _load_tabular(st: TableStore, spark: SparkSession, root: str, games: DataFrame) -> None:
    """Load the newest tabular box scores of ``games`` (GAME_ID) that either target table lacks.

    A rejected box score is quarantined with the reason and its fetch time, and looked at
    again only when a newer one lands.
    """
    newest = newest_arrivals(st, spark, root, "boxscore_tabular")
    stored = [st.read(t, s).select("GAME_ID").distinct() for t, s in (("player_boxscores", PLAYER_BOX_SCHEMA), ("team_boxscores", TEAM_BOX_SCHEMA))]
    lacking = games.join(stored[0].intersect(stored[1]), "GAME_ID", "left_anti")
    judged = st.read("quarantine_tabular", QUARANTINE_SCHEMA).select(F.col("GAME_ID").alias("game_id"), "fetched_at")
    due = newest.join(lacking.select(F.col("GAME_ID").alias("game_id")), "game_id", "left_semi")
    due = st._stable(due.join(judged, ["game_id", "fetched_at"], "left_anti"))
    if due.isEmpty():
        return
    responses = read_arrivals(spark, "boxscore_tabular", due)
    # Only verdicts and parsed lines are stored on the way, never whole payloads.
    verdict = judge_tabular(responses).join(due.select(F.col("game_id").alias("GAME_ID"), "fetched_at"), "GAME_ID")
    verdict = st._stable(verdict.select("GAME_ID", "accepted", "reason", "fetched_at"))
    ok = responses.join(verdict.where("accepted").select(F.col("GAME_ID").alias("game_id")), "game_id", "left_semi")
    st.append_new("player_boxscores", tabular_player_lines(ok).select(*PLAYER_BOX_COLUMNS), GAME_KEY)
    st.append_new("team_boxscores", tabular_team_lines(ok).select(*TEAM_BOX_COLUMNS), GAME_KEY)
    rejected = verdict.where(~F.col("accepted")).select("GAME_ID", "reason", "fetched_at")
    st.replace_keys("quarantine_tabular", rejected, GAME_KEY, key_set=verdict.select("GAME_ID"), settled=True)


def season_backfill(
    spark: SparkSession,
    root: str,
    store: TableStore | str | None = None,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Load game logs, and tabular box scores of the listed seasons (all by default).

    Writes team_games, where the newest fetch of each row counts, and appends the lines of
    games absent from player_boxscores or team_boxscores. Rejected box scores are quarantined
    with a reason. Only what landed since the last run is parsed. Returns the stored player_boxscores.
    """
    st = open_store(spark, store, "season-backfill")
    refresh_team_games(spark, root, st)
    games = st.read("game_log_lines", GAME_LOG_SCHEMA)
    if seasons is not None:
        games = games.where(F.col("season").isin(list(seasons)))
    _load_tabular(st, spark, root, games.select("GAME_ID").distinct())
    return st.read("player_boxscores", PLAYER_BOX_SCHEMA).select(*PLAYER_BOX_COLUMNS)


def season_catchup(
    spark: SparkSession, root: str, store: TableStore | str | None = None, cutoff: str = "2026-03-05"
) -> DataFrame:
    """Take in new game logs, then load box scores of games dated on or after ``cutoff`` that are not stored yet.

    Games whose box score is missing or rejected are not recorded as loaded, so a later run
    retries them. Returns the stored team lines of the games in scope.
    """
    st = open_store(spark, store, "season-catchup")
    refresh_team_games(spark, root, st)
    games = st.read("game_log_lines", GAME_LOG_SCHEMA).where(F.col("GAME_DATE") >= F.lit(cutoff).cast("date"))
    scope = games.select("GAME_ID").distinct()
    _load_tabular(st, spark, root, scope)
    return st.read("team_boxscores", TEAM_BOX_SCHEMA).join(scope, "GAME_ID", "left_semi").select(*TEAM_BOX_COLUMNS)


def wide_player_lines(trad_latest: DataFrame, adv_latest: DataFrame) -> DataFrame:
    """Traditional player lines joined with the same player's advanced line, flattened."""
    trad = player_rows(trad_latest).select(
        "GAME_ID",
        "PLAYER_ID",
        "TEAM_ID",
        F.col("p.firstName").alias("firstName"),
        F.col("p.familyName").alias("familyName"),
        F.col("p.position").alias("position"),
        F.col("p.statistics").alias("statistics"),
    )
    adv = player_rows(adv_latest).select(
        "GAME_ID",
        "PLAYER_ID",
        F.col("p.position").alias("position_adv"),
        F.col("p.statistics").alias("statistics_adv"),
    )
    return flatten_structs(trad.join(adv, ["GAME_ID", "PLAYER_ID"], "left"))


def advanced_player_load(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Load wide player box scores (traditional joined with advanced) for listed games.

    Writes player_boxscores_adv and team_boxscores_adv for games not stored yet. A game stored
    before its advanced box score landed counts as not stored, and so does one without any
    player line once a newer box score lands. A load audit (games found, new, failed) comes
    with the failed ids as a retry list. Returns the stored wide player lines without positions.
    """
    st = open_store(spark, store, "advanced-load")
    refresh_team_games(spark, root, st)
    listed = st._stable(st.read("game_log_lines", GAME_LOG_SCHEMA).select("GAME_ID").distinct())
    trad, adv = (newest_arrivals(st, spark, root, f"boxscore_{kind}") for kind in ("traditional", "advanced"))
    loaded = st.read("advanced_load_fetches", ADVANCED_FETCHES_SCHEMA).withColumnRenamed("GAME_ID", "game_id")
    late = adv.select("game_id", F.col("fetched_at").alias("_adv"))
    candidates = trad.join(listed.withColumnRenamed("GAME_ID", "game_id"), "game_id", "left_semi").join(loaded, "game_id", "left")
    due = st._stable(
        candidates.join(late, "game_id", "left").where(
            F.col("traditional_at").isNull()
            | (F.col("advanced_at").isNull() & F.col("_adv").isNotNull())
            | (~F.col("has_lines") & (F.col("fetched_at") > F.col("traditional_at")))
        )
    )
    before = st._stable(_stored_games(st))
    if not due.isEmpty():
        adv_due = st._stable(adv.join(due.select("game_id"), "game_id", "left_semi"))
        boxes = [
            read_arrivals(spark, f"boxscore_{kind.lower()}", d).select("game_id", F.col(f"payload.boxScore{kind}").alias("box"))
            for kind, d in (("Traditional", due), ("Advanced", adv_due))
        ]
        ids = due.select(F.col("game_id").alias("GAME_ID"))
        wide = st._stable(wide_player_lines(*boxes))
        st.replace_keys("player_boxscores_adv", wide, GAME_KEY, key_set=ids, settled=True)
        teams = side_rows(boxes[0], TRADITIONAL_FIELDS, with_name=False).drop("HOME")
        st.replace_keys("team_boxscores_adv", teams, GAME_KEY, key_set=ids)
        lines = wide.select("GAME_ID").distinct().withColumn("has_lines", F.lit(True))
        fetches = due.select(F.col("game_id").alias("GAME_ID"), F.col("fetched_at").alias("traditional_at"), F.col("_adv").alias("advanced_at"))
        fetches = fetches.join(lines, "GAME_ID", "left").fillna(False, ["has_lines"])
        st.replace_keys("advanced_load_fetches", fetches, GAME_KEY)

    audit = listed.join(_stored_games(st).withColumn("ok", F.lit(True)), "GAME_ID", "left").join(
        before.withColumn("was_stored", F.lit(True)), "GAME_ID", "left"
    )
    st.overwrite("advanced_load_retry", audit.where(F.col("ok").isNull()).select("GAME_ID"))
    st.overwrite(
        "advanced_load_audit",
        audit.agg(
            F.count(F.lit(1)).alias("found"),
            F.count_if(F.col("ok").isNotNull() & F.col("was_stored").isNull()).alias("new"),
            F.count_if(F.col("ok").isNull()).alias("failed"),
        ),
    )
    return st.read("player_boxscores_adv").drop("position", "position_adv")


def _stored_games(st: TableStore) -> DataFrame:
    """Games that have wide player lines."""
    return st.read("player_boxscores_adv", "GAME_ID string").select("GAME_ID").distinct()


def player_boxscores_adv(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Load wide player box scores and return the stored lines of known players, positions included."""
    st = open_store(spark, store, "advanced-load")
    advanced_player_load(spark, root, st)
    return st.read("player_boxscores_adv").where(F.col("PLAYER_ID").isNotNull())


def career_load(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Reload season rows and career totals of the active players, replacing only their rows.

    Also writes the duplicate (PLAYER_ID, SEASON_ID) key report. Returns the
    reloaded players' season rows.
    """
    st = open_store(spark, store, "career-load")
    rows = st._stable(career_season_rows(spark, root))
    st.replace_keys("player_career_season_stats", rows, ["PLAYER_ID"])
    career = totals(rows, with_name=True).select(
        "PLAYER_ID", "PLAYER_NAME", "GAMES_PLAYED", "PTS", "REB", "AST", "PTS_per_game"
    )
    st.replace_keys("player_career_totals", career, ["PLAYER_ID"])
    st.overwrite("career_duplicate_keys", duplicate_keys(rows))
    stored = st.read("player_career_season_stats")
    return stored.join(rows.select("PLAYER_ID").distinct(), "PLAYER_ID", "left_semi").select(*CAREER_SEASON_COLUMNS)


BIO_COLUMNS = [
    "PLAYER_ID", "PLAYER_NAME", "TEAM_NAME", "POSITION", "HEIGHT", "WEIGHT", "COUNTRY", "D.O.B",
    "DRAFT_CLASS", "YEARS_IN_LEAGUE",
]


def player_bios(spark: SparkSession, root: str) -> DataFrame:
    """Ten-column biographies of the active players; a player whose years do not parse is dropped.

    YEARS_IN_LEAGUE = TO_YEAR - FROM_YEAR + 1; HEIGHT gets a leading apostrophe
    so spreadsheets keep '6-9' as text.
    """
    info = read_player_info(spark, root)
    bios = read_active_players(spark, root).join(info, "PLAYER_ID")
    out = bios.select(
        "PLAYER_ID",
        "PLAYER_NAME",
        "TEAM_NAME",
        "POSITION",
        F.when(F.col("HEIGHT").isNotNull(), F.concat(F.lit("'"), F.col("HEIGHT"))).alias("HEIGHT"),
        "WEIGHT",
        "COUNTRY",
        F.col("BIRTHDATE").alias("D.O.B"),
        F.col("DRAFT_YEAR").alias("DRAFT_CLASS"),
        (F.col("TO_YEAR") - F.col("FROM_YEAR") + 1).cast("int").alias("YEARS_IN_LEAGUE"),
    )
    return out.where(F.col("YEARS_IN_LEAGUE").isNotNull())


def bio_export(spark: SparkSession, root: str, store: TableStore | str | None = None) -> DataFrame:
    """Export active players' biographies as CSV with a header row; returns the rows."""
    st = open_store(spark, store, "bio-export")
    bios = player_bios(spark, root)
    st.export_csv("player_bios_csv", bios)
    return bios



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for what the loaders return.

_ACCEPTED_TABULAR_SQL = """
  SELECT game_id FROM (
    SELECT game_id, list_filter(payload.resultSets, lambda s: s.name = 'PlayerStats') AS ps,
      list_filter(payload.resultSets, lambda s: s.name = 'TeamStats') AS ts
    FROM boxscore_tabular
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
  ) WHERE len(ps) > 0 AND len(ts) > 0 AND len(ts[1].rowSet) = 2"""

SEASON_BACKFILL_SQL = """
WITH games AS (SELECT DISTINCT GAME_ID FROM (""" + GAME_LOG_ROWS_SQL + """)),
p AS (""" + TABULAR_PLAYERS_SQL + """)
SELECT GAME_ID, PLAYER_ID, TEAM_ID, PLAYER_NAME, MIN, PTS, REB, AST, STL, BLK, TOV, FG_PCT FROM p
WHERE GAME_ID IN (SELECT GAME_ID FROM games) AND GAME_ID IN (""" + _ACCEPTED_TABULAR_SQL + """)
"""

SEASON_CATCHUP_SQL = """
WITH games AS (SELECT DISTINCT GAME_ID FROM (""" + GAME_LOG_ROWS_SQL + """) WHERE GAME_DATE >= DATE '2026-03-05'),
t AS (""" + TABULAR_TEAMS_SQL + """)
SELECT GAME_ID, TEAM_ID, TEAM_NAME, PTS, REB, AST, TOV, FG_PCT FROM t
WHERE GAME_ID IN (SELECT GAME_ID FROM games) AND GAME_ID IN (""" + _ACCEPTED_TABULAR_SQL + """)
"""

CAREER_LOAD_SQL = """
WITH a AS (""" + result_rows_sql(
    "(SELECT * FROM player_index WHERE is_only_current_season = 1)",
    "league_id, season, fetched_at",
    "CommonAllPlayers",
    None,
) + """),
roster AS (
  SELECT * FROM (
    SELECT league_id, season, fetched_at, set_pos, row_pos,
      """ + PLAIN_INT_SQL.format(c=cell_sql("PERSON_ID")) + """ AS PLAYER_ID, """ + cell_sql("DISPLAY_FIRST_LAST") + """ AS PLAYER_NAME
    FROM a
  ) WHERE PLAYER_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PLAYER_ID ORDER BY fetched_at DESC, league_id, season, set_pos, row_pos) = 1
),
s AS (""" + CAREER_SEASONS_SQL + """),
y AS (SELECT *, CAST(nullif(regexp_extract(SEASON_ID, '([0-9]{4})', 1), '') AS INTEGER) AS YEAR FROM s)
SELECT y.PLAYER_ID, SEASON_ID, roster.PLAYER_NAME, TEAM_ID, GP, PTS, REB, AST, YEAR,
  YEAR::VARCHAR || '-' || lpad(((YEAR + 1) % 100)::VARCHAR, 2, '0') AS SEASON_FORMAT
FROM y JOIN roster ON y.PLAYER_ID = roster.PLAYER_ID
WHERE YEAR IS NOT NULL
"""

_TRAD_FIELDS = ["minutes", "points", "reboundsTotal", "assists", "steals", "blocks", "turnovers"]
_ADV_FIELDS = [
    "minutes", "offensiveRating", "defensiveRating", "netRating", "trueShootingPercentage",
    "effectiveFieldGoalPercentage", "pace", "possessions", "assistToTurnover", "reboundPercentage", "PIE",
]


def _players_sql(table: str, field: str) -> str:
    """Player elements of both sides of each game's latest nested box score, first occurrence per person."""
    return f"""
  WITH latest AS (
    SELECT game_id, payload.{field} AS box FROM {table}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
  ), sides AS (
    SELECT game_id, 1 AS home, box.homeTeam AS s FROM latest WHERE box.homeTeam IS NOT NULL
    UNION ALL
    SELECT game_id, 0 AS home, box.awayTeam AS s FROM latest WHERE box.awayTeam IS NOT NULL
  ), p AS (
    SELECT game_id, home, s.teamId AS team_id, unnest(s.players) AS p, generate_subscripts(s.players, 1) AS ppos
    FROM sides
  )
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY game_id, p.personId ORDER BY home DESC, ppos) = 1"""


ADVANCED_PLAYER_LOAD_SQL = """
WITH games AS (SELECT DISTINCT GAME_ID FROM (""" + GAME_LOG_ROWS_SQL + """)),
t AS (""" + _players_sql("boxscore_traditional", "boxScoreTraditional") + """),
a AS (""" + _players_sql("boxscore_advanced", "boxScoreAdvanced") + """)
SELECT t.game_id AS GAME_ID, t.p.personId AS PLAYER_ID, t.team_id AS TEAM_ID, t.p.firstName AS firstName,
  t.p.familyName AS familyName, """ + ", ".join(f"t.p.statistics.{f} AS statistics_{f}" for f in _TRAD_FIELDS) + """,
  """ + ", ".join(f"a.p.statistics.{f} AS statistics_adv_{f}" for f in _ADV_FIELDS) + """
FROM t LEFT JOIN a ON t.game_id = a.game_id AND t.p.personId = a.p.personId
WHERE t.game_id IN (SELECT GAME_ID FROM games)
"""

# The same lines with both payloads' positions, for players with an id.
PLAYER_BOXSCORES_ADV_SQL = ADVANCED_PLAYER_LOAD_SQL.replace(
    "t.p.familyName AS familyName,",
    "t.p.familyName AS familyName, t.p.position AS position, a.p.position AS position_adv,",
) + "  AND t.p.personId IS NOT NULL\n"
