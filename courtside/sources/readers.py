"""Parsers of each landed response type into typed, relational rows.

Each reader takes the folder holding the landed tables and returns a lazy
DataFrame; nothing is collected. Where a reader keeps only each request's
latest fetch, the choice happens before any array is exploded, so repeated
fetches never multiply the exploded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import date_prefix, plain_decimal, plain_int
from courtside.schemas import ADVANCED_STATS, TRADITIONAL_COUNTS
from courtside.sources.landed import first_per_key, latest_per_key, read_landed, result_set_rows

GAME_LOG_SET = "LeagueGameFinderResults"
GAME_LOG_HEADERS = ["SEASON_ID", "TEAM_ID", "TEAM_NAME", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS"]

# Home side first: the order in which sides are unpivoted and players deduplicated.
SIDES = [("homeTeam", 1), ("awayTeam", 0)]


# ---------------------------------------------------------------------------
# Game log (league game finder)


def game_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every game-finder response, typed, with its fetch envelope."""
    return game_log_rows_of(read_landed(spark, root, "gamelog_responses"))


def game_log_rows_of(responses: DataFrame) -> DataFrame:
    """The same for the given game-finder responses."""
    # Column names are case-insensitive: the request's team_id would clash with the TEAM_ID cell.
    raw = responses.withColumnRenamed("team_id", "request_team_id")
    rows = result_set_rows(
        raw,
        GAME_LOG_SET,
        GAME_LOG_HEADERS,
        keep=["league_id", "season", "request_team_id", "fetched_at"],
        position="row_pos",
    )
    return rows.select(
        "league_id",
        "season",
        "request_team_id",
        "fetched_at",
        "set_pos",
        "row_pos",
        F.col("GAME_ID"),
        date_prefix("GAME_DATE").alias("GAME_DATE"),
        plain_int("TEAM_ID").alias("TEAM_ID"),
        "TEAM_NAME",
        "MATCHUP",
        "WL",
        plain_int("PTS").alias("PTS"),
        "SEASON_ID",
    )


def latest_game_log_order():
    """Latest fetch first; a league-wide response wins a tie; then payload order."""
    return [
        F.col("fetched_at").desc(),
        F.col("request_team_id").asc_nulls_first(),
        F.col("league_id"),
        F.col("season"),
        F.col("set_pos"),
        F.col("row_pos"),
    ]


def read_game_log(
    spark: SparkSession,
    root: str,
    seasons: Sequence[str] | None = None,
    teams: Sequence[int] | None = None,
) -> DataFrame:
    """team_games: one row per (GAME_ID, TEAM_ID), values from the latest fetch listing it."""
    rows = game_log_rows(spark, root)
    if seasons is not None:
        rows = rows.where(F.col("season").isin(list(seasons)))
    if teams is not None:
        rows = rows.where(F.col("TEAM_ID").isin(list(teams)))
    best = first_per_key(rows, ["GAME_ID", "TEAM_ID"], latest_game_log_order())
    return best.select("GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_NAME", "MATCHUP", "WL", "PTS", "SEASON_ID")


def completed_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """Game-log rows of finished games (WL present)."""
    return game_log_rows(spark, root).where(F.col("WL").isNotNull())


def completed_games(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per completed game: GAME_ID, GAME_DATE and SEASON_ID of its latest listing.

    With ``as_of``, only rows dated on or before it count.
    """
    rows = completed_game_rows(spark, root)
    if as_of is not None:
        rows = rows.where(F.col("GAME_DATE") <= F.lit(as_of).cast("date"))
    best = first_per_key(rows, ["GAME_ID"], latest_game_log_order())
    return best.select("GAME_ID", "GAME_DATE", "SEASON_ID")


def distinct_games(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (GAME_ID, GAME_DATE) pairs of completed games: every loader's worklist."""
    return completed_game_rows(spark, root).select("GAME_ID", "GAME_DATE").distinct()


# ---------------------------------------------------------------------------
# Tabular box scores


PLAYER_STATS_HEADERS = [
    "PLAYER_ID", "TEAM_ID", "PLAYER_NAME", "START_POSITION", "MIN", "FG_PCT",
    "REB", "AST", "STL", "BLK", "TO", "PTS",
]
TEAM_STATS_HEADERS = ["TEAM_ID", "TEAM_NAME", "MIN", "FG_PCT", "REB", "AST", "STL", "BLK", "TURNOVERS", "PTS"]


def latest_tabular(spark: SparkSession, root: str) -> DataFrame:
    """Each game's tabular box score with the greatest fetched_at."""
    return latest_per_key(read_landed(spark, root, "boxscore_tabular"), ["game_id"])


def tabular_player_lines(latest: DataFrame) -> DataFrame:
    """PlayerStats rows of the given box-score fetches, first row per player kept."""
    rows = result_set_rows(latest, "PlayerStats", PLAYER_STATS_HEADERS, keep=["game_id"], position="row_pos")
    typed = rows.select(
        F.col("game_id").alias("GAME_ID"),
        "set_pos",
        "row_pos",
        plain_int("PLAYER_ID").alias("PLAYER_ID"),
        plain_int("TEAM_ID").alias("TEAM_ID"),
        "PLAYER_NAME",
        "START_POSITION",
        "MIN",
        plain_decimal("FG_PCT").alias("FG_PCT"),
        plain_int("REB").alias("REB"),
        plain_int("AST").alias("AST"),
        plain_int("STL").alias("STL"),
        plain_int("BLK").alias("BLK"),
        plain_int("TO").alias("TOV"),
        plain_int("PTS").alias("PTS"),
    )
    first = first_per_key(typed, ["GAME_ID", "PLAYER_ID"], [F.col("set_pos"), F.col("row_pos")])
    return first.select(
        "GAME_ID", "PLAYER_ID", "TEAM_ID", "PLAYER_NAME", "START_POSITION", "MIN",
        "FG_PCT", "REB", "AST", "STL", "BLK", "TOV", "PTS",
    )


def tabular_team_lines(latest: DataFrame) -> DataFrame:
    """TeamStats rows of the given box-score fetches, first row per team kept."""
    rows = result_set_rows(latest, "TeamStats", TEAM_STATS_HEADERS, keep=["game_id"], position="row_pos")
    typed = rows.select(
        F.col("game_id").alias("GAME_ID"),
        "set_pos",
        "row_pos",
        plain_int("TEAM_ID").alias("TEAM_ID"),
        "TEAM_NAME",
        "MIN",
        plain_decimal("FG_PCT").alias("FG_PCT"),
        plain_int("REB").alias("REB"),
        plain_int("AST").alias("AST"),
        plain_int("STL").alias("STL"),
        plain_int("BLK").alias("BLK"),
        plain_int("TURNOVERS").alias("TOV"),
        plain_int("PTS").alias("PTS"),
    )
    first = first_per_key(typed, ["GAME_ID", "TEAM_ID"], [F.col("set_pos"), F.col("row_pos")])
    return first.select("GAME_ID", "TEAM_ID", "TEAM_NAME", "MIN", "FG_PCT", "REB", "AST", "STL", "BLK", "TOV", "PTS")


def read_boxscore_tabular(spark: SparkSession, root: str) -> DataFrame:
    """Player lines of each game's latest tabular box score."""
    return tabular_player_lines(latest_tabular(spark, root))


def read_boxscore_tabular_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team lines of each game's latest tabular box score."""
    return tabular_team_lines(latest_tabular(spark, root))


# ---------------------------------------------------------------------------
# Nested traditional and advanced box scores


def latest_box(spark: SparkSession, root: str, table: str = "boxscore_traditional") -> DataFrame:
    """Each game's nested box score with the greatest fetched_at: game_id, fetched_at, box."""
    field = "boxScoreTraditional" if table in ("boxscore_traditional", "boxscore_final") else "boxScoreAdvanced"
    raw = read_landed(spark, root, table).select("game_id", "fetched_at", F.col(f"payload.{field}").alias("box"))
    return latest_per_key(raw, ["game_id"])


def side_rows(latest: DataFrame, stats: Sequence[str], with_name: bool = True) -> DataFrame:
    """One row per non-null side of each box score: GAME_ID, TEAM_ID, HOME and the side's statistics."""
    sides = F.array(
        *[
            F.when(F.col(f"box.{side}").isNotNull(), F.struct(F.lit(home).alias("HOME"), F.col(f"box.{side}").alias("s")))
            for side, home in SIDES
        ]
    )
    cols = [
        F.col("game_id").alias("GAME_ID"),
        F.col("side.s.teamId").alias("TEAM_ID"),
        F.col("side.HOME").alias("HOME"),
    ]
    if with_name:
        cols.append(F.col("side.s.teamName").alias("TEAM_NAME"))
    cols += [F.col(f"side.s.statistics.{f}").alias(f) for f in stats]
    return latest.select("game_id", F.explode(sides).alias("side")).where(F.col("side").isNotNull()).select(*cols)


def read_boxscore_traditional(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-null side of each game's latest traditional box score."""
    return side_rows(latest_box(spark, root, "boxscore_traditional"), ["minutes", *TRADITIONAL_COUNTS])


def read_boxscore_advanced(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-null side of each game's latest advanced box score."""
    return side_rows(latest_box(spark, root, "boxscore_advanced"), ["minutes", *ADVANCED_STATS], with_name=False)


def player_rows(latest: DataFrame, keep: Sequence[str] = (), per: Sequence[str] = ("GAME_ID",)) -> DataFrame:
    """One row per player of both sides, stamped with game, team, side and the ``keep`` columns of ``latest``.

    A personId listed twice in one game keeps its first entry, home side first; ``per`` names the
    columns that tell box scores apart where a game has several. The players' ``statistics`` struct is kept whole for the caller to flatten.
    """
    sides = F.array(
        *[
            F.when(
                F.col(f"box.{side}").isNotNull(),
                F.struct(
                    F.lit(home).alias("HOME"),
                    F.col(f"box.{side}.teamId").alias("teamId"),
                    F.col(f"box.{side}.players").alias("players"),
                ),
            )
            for side, home in SIDES
        ]
    )
    exploded = latest.select("game_id", *keep, F.posexplode(sides).alias("side_pos", "side"))
    players = exploded.where(F.col("side").isNotNull()).select(
        F.col("game_id").alias("GAME_ID"),
        *keep,
        F.col("side.teamId").alias("TEAM_ID"),
        F.col("side.HOME").alias("HOME"),
        "side_pos",
        F.posexplode("side.players").alias("player_pos", "p"),
    ).withColumn("PLAYER_ID", F.col("p.personId"))
    # By a named column, so that a join on game and player needs no other shuffle.
    return first_per_key(players, [*per, "PLAYER_ID"], [F.col("side_pos"), F.col("player_pos")])


def explode_players(spark: SparkSession, root: str) -> DataFrame:
    """One row per player line of each game's latest traditional box score."""
    players = player_rows(latest_box(spark, root, "boxscore_traditional"))
    return players.select(
        "GAME_ID",
        "TEAM_ID",
        "HOME",
        F.col("p.personId").alias("PLAYER_ID"),
        F.col("p.firstName").alias("firstName"),
        F.col("p.familyName").alias("familyName"),
        F.col("p.position").alias("position"),
        *[F.col(f"p.statistics.{f}").alias(f) for f in ["minutes", *TRADITIONAL_COUNTS]],
    )


# ---------------------------------------------------------------------------
# Final box scores


def read_boxscore_final(spark: SparkSession, root: str) -> DataFrame:
    """Player lines of each game's latest final box score, renamed, with list position."""
    latest = latest_box(spark, root, "boxscore_final")
    return final_player_lines(latest, with_position=True)


FINAL_RENAMES = [
    ("playerId", "PLAYER_ID"),
    ("teamId", "TEAM_ID"),
    ("name", "PLAYER_NAME"),
    ("minutes", "MIN"),
    ("points", "PTS"),
    ("reboundsTotal", "REB"),
    ("assists", "AST"),
    ("steals", "STL"),
    ("blocks", "BLK"),
    ("turnovers", "TOV"),
]


def final_player_lines(latest: DataFrame, with_position: bool = False) -> DataFrame:
    """playerStats elements of final box-score fetches, renamed to table names."""
    exploded = latest.select("game_id", F.posexplode("box.playerStats").alias("POS", "p"))
    cols = [F.col("game_id").alias("GAME_ID")]
    if with_position:
        cols.append(F.col("POS").cast("int").alias("POS"))
    cols += [F.col(f"p.{src}").alias(dst) for src, dst in FINAL_RENAMES]
    return exploded.select(*cols)


# ---------------------------------------------------------------------------
# Scoreboard


def read_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per game entry of every scoreboard poll, with the poll's envelope."""
    polls = read_landed(spark, root, "scoreboard_polls")
    return scoreboard_entries(polls)


def scoreboard_entries(polls: DataFrame) -> DataFrame:
    """Flatten polls (landed layout) into one row per game entry, with position."""
    exploded = polls.select(
        "league_id", "game_date", "fetched_at", F.posexplode("payload.scoreboard.games").alias("POS", "g")
    )
    return exploded.select(
        "league_id",
        "game_date",
        # Landed fetch times carry no zone; they are read as session-time timestamps.
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.col("POS").cast("int").alias("POS"),
        F.col("g.gameId").alias("GAME_ID"),
        F.col("g.gameStatus").alias("GAME_STATUS"),
        F.col("g.gameStatusText").alias("GAME_STATUS_TEXT"),
        F.col("g.homeTeam.teamId").alias("HOME_TEAM_ID"),
        F.col("g.homeTeam.teamName").alias("HOME_TEAM_NAME"),
        F.col("g.homeTeam.score").alias("HOME_TEAM_SCORE"),
        F.col("g.awayTeam.teamId").alias("VISITOR_TEAM_ID"),
        F.col("g.awayTeam.teamName").alias("VISITOR_TEAM_NAME"),
        F.col("g.awayTeam.score").alias("VISITOR_TEAM_SCORE"),
    )


def read_schedule_teams(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per game from the scoreboard: game, team, side and team name, latest entry winning."""
    entries = read_scoreboard(spark, root)
    sides = F.array(
        F.struct(F.lit(1).alias("HOME"), F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.col("HOME_TEAM_NAME").alias("TEAM_NAME")),
        F.struct(F.lit(0).alias("HOME"), F.col("VISITOR_TEAM_ID").alias("TEAM_ID"), F.col("VISITOR_TEAM_NAME").alias("TEAM_NAME")),
    )
    rows = entries.select("GAME_ID", "game_date", "fetched_at", "POS", "league_id", F.inline(sides))
    best = first_per_key(
        rows,
        ["GAME_ID", "TEAM_ID"],
        [F.col("fetched_at").desc(), F.col("league_id"), F.col("game_date"), F.col("POS"), F.col("HOME").desc()],
    )
    return best.select("GAME_ID", "TEAM_ID", F.col("game_date").alias("GAME_DATE"), "HOME", "TEAM_NAME")


# ---------------------------------------------------------------------------
# Players


def read_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Current players from either player-list layout; name from the latest listing."""
    raw = read_landed(spark, root, "player_index").where(F.col("is_only_current_season") == 1)
    keep = ["league_id", "season", "fetched_at"]
    common = result_set_rows(raw, "CommonAllPlayers", ["PERSON_ID", "DISPLAY_FIRST_LAST"], keep, "row_pos")
    simple = result_set_rows(raw, "players", ["id", "full_name"], keep, "row_pos")
    rows = common.select(*keep, "set_pos", "row_pos", plain_int("PERSON_ID").alias("PLAYER_ID"),
                         F.col("DISPLAY_FIRST_LAST").alias("PLAYER_NAME")).unionByName(
        simple.select(*keep, "set_pos", "row_pos", plain_int("id").alias("PLAYER_ID"),
                      F.col("full_name").alias("PLAYER_NAME"))
    )
    best = first_per_key(
        rows.where(F.col("PLAYER_ID").isNotNull()),
        ["PLAYER_ID"],
        [F.col("fetched_at").desc(), F.col("league_id"), F.col("season"), F.col("set_pos"), F.col("row_pos")],
    )
    return best.select("PLAYER_ID", "PLAYER_NAME")


CAREER_HEADERS = [
    "SEASON_ID", "LEAGUE_ID", "TEAM_ID", "TEAM_ABBREVIATION", "PLAYER_AGE", "GP", "GS", "MIN", "PTS", "REB", "AST",
]


def read_career_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season rows of each player's latest career response; empty responses give none."""
    latest = latest_per_key(read_landed(spark, root, "career_responses"), ["player_id"])
    rows = result_set_rows(latest, "SeasonTotalsRegularSeason", CAREER_HEADERS, keep=["player_id"])
    ints = ["TEAM_ID", "PLAYER_AGE", "GP", "GS", "MIN", "PTS", "REB", "AST"]
    return rows.select(
        F.col("player_id").alias("PLAYER_ID"),
        "SEASON_ID",
        "LEAGUE_ID",
        plain_int("TEAM_ID").alias("TEAM_ID"),
        "TEAM_ABBREVIATION",
        *[plain_int(c).alias(c) for c in ints[1:]],
    )


PROFILE_TEXT = [
    "FIRST_NAME", "LAST_NAME", "DISPLAY_FIRST_LAST", "BIRTHDATE", "COUNTRY", "HEIGHT", "WEIGHT", "POSITION",
]


def read_player_info(spark: SparkSession, root: str) -> DataFrame:
    """The first profile row of each player's latest profile response."""
    latest = latest_per_key(read_landed(spark, root, "profile_responses"), ["player_id"])
    headers = [*PROFILE_TEXT, "TEAM_ID", "TEAM_NAME", "FROM_YEAR", "TO_YEAR", "DRAFT_YEAR"]
    rows = result_set_rows(latest, "CommonPlayerInfo", headers, keep=["player_id"], position="row_pos")
    # The latest fetch is already one row per player, so the first row is a
    # per-player top-1 over a partitioning Spark already has.
    first = first_per_key(rows, ["player_id"], [F.col("set_pos"), F.col("row_pos")])
    return first.select(
        F.col("player_id").alias("PLAYER_ID"),
        *PROFILE_TEXT,
        plain_int("TEAM_ID").alias("TEAM_ID"),
        "TEAM_NAME",
        plain_int("FROM_YEAR", "int").alias("FROM_YEAR"),
        plain_int("TO_YEAR", "int").alias("TO_YEAR"),
        "DRAFT_YEAR",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, stating what the
# readers return; tests compare the Spark readers with it.

PLAIN_INT_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) END"
PLAIN_DECIMAL_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast({c} AS DOUBLE) END"


def cell_sql(header: str) -> str:
    return f"row[list_position(rs.headers, '{header}')]"


def result_rows_sql(table: str, keep: str, set_name: str, latest_key: str | None) -> str:
    """Rows of one named result set with set and row positions (1-based)."""
    source = table
    if latest_key:
        source = (
            f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {latest_key} ORDER BY fetched_at DESC) = 1)"
        )
    return f"""
  SELECT {keep}, set_pos, rs, unnest(rs.rowSet) AS row, generate_subscripts(rs.rowSet, 1) AS row_pos
  FROM (SELECT {keep}, unnest(payload.resultSets) AS rs, generate_subscripts(payload.resultSets, 1) AS set_pos
        FROM {source})
  WHERE rs.name = '{set_name}'"""


GAME_LOG_ROWS_SQL = """
WITH r AS (""" + result_rows_sql(
    "(SELECT *, team_id AS req FROM gamelog_responses)", "league_id, season, req, fetched_at", "LeagueGameFinderResults", None
) + """
)
SELECT req, league_id, season, fetched_at, set_pos, row_pos,
  """ + cell_sql("GAME_ID") + """ AS GAME_ID,
  try_cast(substr(""" + cell_sql("GAME_DATE") + """, 1, 10) AS DATE) AS GAME_DATE,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TEAM_ID")) + """ AS TEAM_ID,
  """ + cell_sql("TEAM_NAME") + """ AS TEAM_NAME, """ + cell_sql("MATCHUP") + """ AS MATCHUP,
  """ + cell_sql("WL") + """ AS WL, """ + PLAIN_INT_SQL.format(c=cell_sql("PTS")) + """ AS PTS,
  """ + cell_sql("SEASON_ID") + """ AS SEASON_ID
FROM r
"""

# Latest listing first; a league-wide response wins a tie; then payload order.
LATEST_LISTING_SQL = "fetched_at DESC, req ASC NULLS FIRST, league_id, season, set_pos, row_pos"

GAME_LOG_SQL = """
WITH c AS (""" + GAME_LOG_ROWS_SQL + """)
SELECT GAME_ID, GAME_DATE, TEAM_ID, TEAM_NAME, MATCHUP, WL, PTS, SEASON_ID FROM c
QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY """ + LATEST_LISTING_SQL + """) = 1
"""

COMPLETED_GAMES_SQL = """
WITH c AS (""" + GAME_LOG_ROWS_SQL + """)
SELECT GAME_ID, GAME_DATE, SEASON_ID FROM c
WHERE WL IS NOT NULL AND GAME_DATE <= DATE '{as_of}'
QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY """ + LATEST_LISTING_SQL + """) = 1
"""

DISTINCT_GAMES_SQL = """
WITH r AS (""" + result_rows_sql("gamelog_responses", "league_id", "LeagueGameFinderResults", None) + """)
SELECT DISTINCT """ + cell_sql("GAME_ID") + """ AS GAME_ID,
  try_cast(substr(""" + cell_sql("GAME_DATE") + """, 1, 10) AS DATE) AS GAME_DATE
FROM r WHERE """ + cell_sql("WL") + """ IS NOT NULL
"""

_TABULAR_INTS = ["REB", "AST", "STL", "BLK"]

TABULAR_PLAYERS_SQL = """
WITH r AS (""" + result_rows_sql("boxscore_tabular", "game_id", "PlayerStats", "game_id") + """)
SELECT game_id AS GAME_ID, """ + PLAIN_INT_SQL.format(c=cell_sql("PLAYER_ID")) + """ AS PLAYER_ID,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TEAM_ID")) + """ AS TEAM_ID, """ + cell_sql("PLAYER_NAME") + """ AS PLAYER_NAME,
  """ + cell_sql("START_POSITION") + """ AS START_POSITION, """ + cell_sql("MIN") + """ AS MIN,
  """ + PLAIN_DECIMAL_SQL.format(c=cell_sql("FG_PCT")) + """ AS FG_PCT,
  """ + ", ".join(PLAIN_INT_SQL.format(c=cell_sql(h)) + f" AS {h}" for h in _TABULAR_INTS) + """,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TO")) + """ AS TOV, """ + PLAIN_INT_SQL.format(c=cell_sql("PTS")) + """ AS PTS
FROM r
QUALIFY row_number() OVER (PARTITION BY game_id, PLAYER_ID ORDER BY set_pos, row_pos) = 1
"""

TABULAR_TEAMS_SQL = """
WITH r AS (""" + result_rows_sql("boxscore_tabular", "game_id", "TeamStats", "game_id") + """)
SELECT game_id AS GAME_ID, """ + PLAIN_INT_SQL.format(c=cell_sql("TEAM_ID")) + """ AS TEAM_ID,
  """ + cell_sql("TEAM_NAME") + """ AS TEAM_NAME, """ + cell_sql("MIN") + """ AS MIN,
  """ + PLAIN_DECIMAL_SQL.format(c=cell_sql("FG_PCT")) + """ AS FG_PCT,
  """ + ", ".join(PLAIN_INT_SQL.format(c=cell_sql(h)) + f" AS {h}" for h in _TABULAR_INTS) + """,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TURNOVERS")) + """ AS TOV, """ + PLAIN_INT_SQL.format(c=cell_sql("PTS")) + """ AS PTS
FROM r
QUALIFY row_number() OVER (PARTITION BY game_id, TEAM_ID ORDER BY set_pos, row_pos) = 1
"""

_LATEST_TRADITIONAL_SQL = """
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_traditional
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1"""

_TRAD_STATS = ["minutes", "points", "reboundsTotal", "assists", "steals", "blocks", "turnovers"]

TRADITIONAL_SIDES_SQL = """
WITH latest AS (""" + _LATEST_TRADITIONAL_SQL + """),
sides AS (
  SELECT game_id, 1 AS home, box.homeTeam AS s FROM latest WHERE box.homeTeam IS NOT NULL
  UNION ALL
  SELECT game_id, 0 AS home, box.awayTeam AS s FROM latest WHERE box.awayTeam IS NOT NULL
)
SELECT game_id AS GAME_ID, s.teamId AS TEAM_ID, CAST(home AS INTEGER) AS HOME, s.teamName AS TEAM_NAME,
  """ + ", ".join(f"s.statistics.{f} AS {f}" for f in _TRAD_STATS) + """
FROM sides
"""

PLAYER_LINES_SQL = """
WITH latest AS (""" + _LATEST_TRADITIONAL_SQL + """),
sides AS (
  SELECT game_id, 1 AS home, box.homeTeam AS s FROM latest WHERE box.homeTeam IS NOT NULL
  UNION ALL
  SELECT game_id, 0 AS home, box.awayTeam AS s FROM latest WHERE box.awayTeam IS NOT NULL
),
p AS (
  SELECT game_id, home, s.teamId AS team_id, unnest(s.players) AS p, generate_subscripts(s.players, 1) AS ppos
  FROM sides
)
SELECT game_id AS GAME_ID, team_id AS TEAM_ID, CAST(home AS INTEGER) AS HOME, p.personId AS PLAYER_ID,
  p.firstName AS firstName, p.familyName AS familyName, p.position AS position,
  """ + ", ".join(f"p.statistics.{f} AS {f}" for f in _TRAD_STATS) + """
FROM p
QUALIFY row_number() OVER (PARTITION BY game_id, p.personId ORDER BY home DESC, ppos) = 1
"""

FINAL_PLAYER_LINES_SQL = """
WITH latest AS (
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_final
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), p AS (SELECT game_id, unnest(box.playerStats) AS p, generate_subscripts(box.playerStats, 1) AS pos FROM latest)
SELECT game_id AS GAME_ID, CAST(pos - 1 AS INTEGER) AS POS, p.playerId AS PLAYER_ID, p.teamId AS TEAM_ID,
  p.name AS PLAYER_NAME, p.minutes AS MIN, p.points AS PTS, p.reboundsTotal AS REB, p.assists AS AST,
  p.steals AS STL, p.blocks AS BLK, p.turnovers AS TOV
FROM p
"""

SCOREBOARD_ENTRIES_SQL = """
WITH e AS (
  SELECT league_id, game_date, fetched_at, unnest(payload.scoreboard.games) AS g,
    generate_subscripts(payload.scoreboard.games, 1) AS pos
  FROM scoreboard_polls
)
SELECT league_id, game_date, fetched_at, CAST(pos - 1 AS INTEGER) AS POS, g.gameId AS GAME_ID,
  g.gameStatus AS GAME_STATUS, g.gameStatusText AS GAME_STATUS_TEXT,
  g.homeTeam.teamId AS HOME_TEAM_ID, g.homeTeam.teamName AS HOME_TEAM_NAME, g.homeTeam.score AS HOME_TEAM_SCORE,
  g.awayTeam.teamId AS VISITOR_TEAM_ID, g.awayTeam.teamName AS VISITOR_TEAM_NAME,
  g.awayTeam.score AS VISITOR_TEAM_SCORE
FROM e
"""

_CAREER_INTS = ["PLAYER_AGE", "GP", "GS", "MIN", "PTS", "REB", "AST"]

CAREER_SEASONS_SQL = """
WITH r AS (""" + result_rows_sql("career_responses", "player_id", "SeasonTotalsRegularSeason", "player_id") + """)
SELECT player_id AS PLAYER_ID, """ + cell_sql("SEASON_ID") + """ AS SEASON_ID, """ + cell_sql("LEAGUE_ID") + """ AS LEAGUE_ID,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TEAM_ID")) + """ AS TEAM_ID,
  """ + cell_sql("TEAM_ABBREVIATION") + """ AS TEAM_ABBREVIATION,
  """ + ", ".join(PLAIN_INT_SQL.format(c=cell_sql(h)) + f" AS {h}" for h in _CAREER_INTS) + """
FROM r
"""

_ADV_STATS = [
    "minutes", "offensiveRating", "defensiveRating", "netRating", "trueShootingPercentage",
    "effectiveFieldGoalPercentage", "pace", "possessions", "assistToTurnover", "reboundPercentage", "PIE",
]

ADVANCED_SIDES_SQL = """
WITH latest AS (
  SELECT game_id, payload.boxScoreAdvanced AS box FROM boxscore_advanced
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), sides AS (
  SELECT game_id, 1 AS home, box.homeTeam AS s FROM latest WHERE box.homeTeam IS NOT NULL
  UNION ALL
  SELECT game_id, 0 AS home, box.awayTeam AS s FROM latest WHERE box.awayTeam IS NOT NULL
)
SELECT game_id AS GAME_ID, s.teamId AS TEAM_ID, CAST(home AS INTEGER) AS HOME,
  """ + ", ".join(f"s.statistics.{f} AS {f}" for f in _ADV_STATS) + """
FROM sides
"""

SCHEDULE_TEAMS_SQL = """
WITH e AS (
  SELECT league_id, game_date, fetched_at, unnest(payload.scoreboard.games) AS g,
    generate_subscripts(payload.scoreboard.games, 1) AS pos
  FROM scoreboard_polls
), s AS (
  SELECT g.gameId AS GAME_ID, g.homeTeam.teamId AS TEAM_ID, game_date, 1 AS home, g.homeTeam.teamName AS TEAM_NAME,
    fetched_at, league_id, pos FROM e
  UNION ALL
  SELECT g.gameId, g.awayTeam.teamId, game_date, 0, g.awayTeam.teamName, fetched_at, league_id, pos FROM e
)
SELECT GAME_ID, TEAM_ID, game_date AS GAME_DATE, CAST(home AS INTEGER) AS HOME, TEAM_NAME FROM s
QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY fetched_at DESC, league_id, game_date, pos, home DESC) = 1
"""

_CURRENT_LISTS = "(SELECT * FROM player_index WHERE is_only_current_season = 1)"

ACTIVE_PLAYERS_SQL = """
WITH a AS (""" + result_rows_sql(_CURRENT_LISTS, "league_id, season, fetched_at", "CommonAllPlayers", None) + """),
b AS (""" + result_rows_sql(_CURRENT_LISTS, "league_id, season, fetched_at", "players", None) + """),
r AS (
  SELECT league_id, season, fetched_at, set_pos, row_pos, """ + PLAIN_INT_SQL.format(c=cell_sql("PERSON_ID")) + """ AS PLAYER_ID,
    """ + cell_sql("DISPLAY_FIRST_LAST") + """ AS PLAYER_NAME FROM a
  UNION ALL
  SELECT league_id, season, fetched_at, set_pos, row_pos, """ + PLAIN_INT_SQL.format(c=cell_sql("id")) + """,
    """ + cell_sql("full_name") + """ FROM b
)
SELECT PLAYER_ID, PLAYER_NAME FROM r WHERE PLAYER_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY PLAYER_ID ORDER BY fetched_at DESC, league_id, season, set_pos, row_pos) = 1
"""

_PROFILE_TEXT = ["FIRST_NAME", "LAST_NAME", "DISPLAY_FIRST_LAST", "BIRTHDATE", "COUNTRY", "HEIGHT", "WEIGHT", "POSITION"]

PLAYER_INFO_SQL = """
WITH r AS (""" + result_rows_sql("profile_responses", "player_id", "CommonPlayerInfo", "player_id") + """)
SELECT player_id AS PLAYER_ID, """ + ", ".join(f"{cell_sql(h)} AS {h}" for h in _PROFILE_TEXT) + """,
  """ + PLAIN_INT_SQL.format(c=cell_sql("TEAM_ID")) + """ AS TEAM_ID, """ + cell_sql("TEAM_NAME") + """ AS TEAM_NAME,
  CAST(""" + PLAIN_INT_SQL.format(c=cell_sql("FROM_YEAR")) + """ AS INTEGER) AS FROM_YEAR,
  CAST(""" + PLAIN_INT_SQL.format(c=cell_sql("TO_YEAR")) + """ AS INTEGER) AS TO_YEAR,
  """ + cell_sql("DRAFT_YEAR") + """ AS DRAFT_YEAR
FROM r
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY set_pos, row_pos) = 1
"""
