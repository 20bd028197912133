"""Recent form before a date, the next slate, and the serving features for it.

"Latest n games" is a ``row_number() <= n`` window per team, which Spark runs
as a ``WindowGroupLimit``: only the top rows per team survive the local sort,
so the shuffle carries at most n rows per team and map task.

The slate is small (one game day), but it is never force-broadcast: the
history it joins grows with the data and AQE picks the join at run time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import confidence_label, pick_side
from courtside.ml.features import matchup_columns
from courtside.operators import boxscores as B
from courtside.operators.boxscores import accepted, load_games, team_stats_from_games
from courtside.schemas import ADVANCED_STATS
from courtside.sources.landed import first_per_key, read_landed
from courtside.sources.readers import scoreboard_entries

AS_OF = "2026-03-07"
SLATE_START = "2026-03-07"


def newest_first(keys):
    return Window.partitionBy(*keys).orderBy(F.col("GAME_DATE").desc(), F.col("GAME_ID").desc())


def top_recent(df: DataFrame, keys, n: int, rank: str = "rank") -> DataFrame:
    """The ``n`` newest rows per key, ranked 1 (newest) to n."""
    return df.withColumn(rank, F.row_number().over(newest_first(keys))).where(F.col(rank) <= n)


def latest_games_of(ts: DataFrame, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """Each team's latest ``n`` team_stats rows dated before ``as_of``, with rank."""
    before = ts.where(F.col("GAME_DATE") < F.lit(as_of).cast("date"))
    return top_recent(before, ["TEAM_ID"], n)


def latest_games(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """Each team's latest ``n`` games before ``as_of``, newest first."""
    ts = team_stats_from_games(load_games(spark, root))
    return latest_games_of(ts, as_of, n).select("TEAM_ID", F.col("rank").cast("int").alias("rank"), "GAME_ID", "GAME_DATE")


def recent_form(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """Each team's mean advanced statistics over its latest ``n`` games before ``as_of``."""
    ts = team_stats_from_games(load_games(spark, root))
    recent = latest_games_of(ts, as_of, n)
    return recent.groupBy("TEAM_ID").agg(
        F.count(F.lit(1)).cast("int").alias("n_games"),
        *[F.avg(x).alias(f"{x}_recent") for x in ADVANCED_STATS],
    )


def team_games_with_win(games: DataFrame) -> DataFrame:
    """team_stats rows with WIN from the same game's other side (0 when the sides name one team)."""
    g = games.where(accepted(games)).withColumn(
        "GAME_DATE", F.try_to_date(F.substring("gameDate", 1, 10), "yyyy-MM-dd")
    )
    paired = F.col("home.teamId") != F.col("away.teamId")
    hp, ap = F.col("home.statistics.points"), F.col("away.statistics.points")
    sides = F.array(
        F.struct(F.col("home.teamId").alias("TEAM_ID"), F.when(paired & (hp > ap), 1).otherwise(0).alias("WIN")),
        F.struct(F.col("away.teamId").alias("TEAM_ID"), F.when(paired & (ap > hp), 1).otherwise(0).alias("WIN")),
    )
    return g.select("GAME_ID", "GAME_DATE", F.inline(sides))


def record_of(recent: DataFrame) -> DataFrame:
    return recent.groupBy("TEAM_ID").agg(
        F.count(F.lit(1)).cast("int").alias("n_games"),
        F.sum("WIN").cast("bigint").alias("wins"),
    ).withColumn("non_wins", (F.col("n_games") - F.col("wins")).cast("bigint"))


def recent_record(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    """Each team's wins and non-wins over its latest ``n`` games before ``as_of``."""
    rows = team_games_with_win(load_games(spark, root))
    recent = latest_games_of(rows, as_of, n)
    return record_of(recent).select("TEAM_ID", "n_games", "wins", "non_wins")


# ---------------------------------------------------------------------------
# Next slate


def slate_entries(polls: DataFrame, start: str = SLATE_START, days: int = 10) -> DataFrame:
    """The newest scoreboard entry of every game on each league's next game day.

    That is the first date in [start, start + days - 1] with a non-empty poll. Games that don't
    name two different teams are left out.
    """
    first = date.fromisoformat(start)
    last = first + timedelta(days=days - 1)
    window = polls.where(
        (F.col("game_date") >= F.lit(first)) & (F.col("game_date") <= F.lit(last))
        & (F.coalesce(F.size("payload.scoreboard.games"), F.lit(0)) > 0)
    )
    day = window.groupBy("league_id").agg(F.min("game_date").alias("D"))
    on_day = window.join(day, (window["league_id"] == day["league_id"]) & (window["game_date"] == day["D"]))
    on_day = on_day.drop(day["league_id"]).drop("D")
    entries = scoreboard_entries(on_day)
    best = first_per_key(entries, ["GAME_ID"], [F.col("fetched_at").desc(), F.col("POS")])
    ok = (
        F.col("HOME_TEAM_ID").isNotNull()
        & F.col("VISITOR_TEAM_ID").isNotNull()
        & (F.col("HOME_TEAM_ID") != F.col("VISITOR_TEAM_ID"))
    )
    return best.where(ok)


def next_game_day_of(polls: DataFrame, start: str = SLATE_START, days: int = 10) -> DataFrame:
    """Per league, the first date in [start, start + days - 1] with a non-empty poll, and its games."""
    return slate_entries(polls, start, days).select(
        "league_id",
        F.col("game_date").alias("GAME_DATE"),
        "GAME_ID",
        "HOME_TEAM_ID",
        F.col("VISITOR_TEAM_ID").alias("AWAY_TEAM_ID"),
    )


def next_game_day(spark: SparkSession, root: str, start: str = SLATE_START, days: int = 10) -> DataFrame:
    """Per league, the next game day within ``days`` of ``start`` and that day's games."""
    return next_game_day_of(read_landed(spark, root, "scoreboard_polls"), start, days)


def slate_team_names(spark: SparkSession, root: str, slate: DataFrame) -> DataFrame:
    """HOME and AWAY team names of each slate game from the latest poll listing it."""
    entries = scoreboard_entries(read_landed(spark, root, "scoreboard_polls"))
    entries = entries.join(slate.select("GAME_ID"), "GAME_ID", "left_semi")
    best = first_per_key(entries, ["GAME_ID"], [F.col("fetched_at").desc(), F.col("POS")])
    return best.select("GAME_ID", F.col("HOME_TEAM_NAME").alias("HOME"), F.col("VISITOR_TEAM_NAME").alias("AWAY"))


def _history_for(slate: DataFrame, history: DataFrame, team_col: str, key: str, n: int) -> DataFrame:
    """For each slate game, the ``n`` newest ``history`` rows whose ``key`` is the game's ``team_col``,
    dated before the slate date."""
    s = slate.select(F.col("GAME_ID").alias("SLATE_GAME"), F.col(team_col).alias(key), F.col("GAME_DATE").alias("SLATE_DATE"))
    rows = history.join(s, key).where(F.col("GAME_DATE") < F.col("SLATE_DATE"))
    return top_recent(rows, ["SLATE_GAME"], n)


def matchup_features_of(slate: DataFrame, model_rows: DataFrame, n: int = 20, opponent: str = "allowed") -> DataFrame:
    """Serving features of each slate game from the home team's view, in the training layout.

    Team side: the home team's ``n`` newest model rows. Opponent side: the
    ``n`` newest rows in which the away team was the opponent (what teams
    posted against it), as in training, or with ``opponent="own"`` the away
    team's own rows. Both restricted to games before the slate date.
    """
    side = {"allowed": "TEAM_ID_OPP", "own": "TEAM_ID"}[opponent]
    stats = [F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in ADVANCED_STATS]
    hist = model_rows.select("GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_ID_OPP", "WIN", *stats)
    team = _history_for(slate, hist.drop("TEAM_ID_OPP"), "HOME_TEAM_ID", "TEAM_ID", n).groupBy("SLATE_GAME").agg(
        *[F.avg(x).alias(f"_tm_{x}") for x in ADVANCED_STATS],
        F.sum("WIN").cast("bigint").alias("_wins"),
        F.sum(F.lit(1) - F.col("WIN")).cast("bigint").alias("_losses"),
    )
    other = {"TEAM_ID", "TEAM_ID_OPP"} - {side}
    opp = _history_for(slate, hist.drop(*other), "AWAY_TEAM_ID", side, n).groupBy("SLATE_GAME").agg(
        *[F.avg(x).alias(f"_om_{x}") for x in ADVANCED_STATS]
    )
    base = slate.select("GAME_ID", "HOME_TEAM_ID", "AWAY_TEAM_ID")
    joined = base.join(team.withColumnRenamed("SLATE_GAME", "GAME_ID"), "GAME_ID", "left").join(
        opp.withColumnRenamed("SLATE_GAME", "GAME_ID"), "GAME_ID", "left"
    )
    return joined.select(
        "GAME_ID",
        "HOME_TEAM_ID",
        "AWAY_TEAM_ID",
        *matchup_columns(lambda x: F.col(f"_tm_{x}"), lambda x: F.col(f"_om_{x}")),
        F.lit(1).cast("int").alias("is_home"),
        F.coalesce(F.col("_wins"), F.lit(0)).cast("bigint").alias("win_streak"),
        F.coalesce(F.col("_losses"), F.lit(0)).cast("bigint").alias("loss_streak"),
    )


def prediction_rows(slate: DataFrame, names: DataFrame, p_col: str = "p") -> DataFrame:
    """The published prediction row of each slate game from its home win probability ``p``."""
    p = F.col(p_col)
    rows = slate.join(names, "GAME_ID", "left")
    return rows.select(
        "GAME_ID",
        "HOME",
        "AWAY",
        F.round(p * 100.0, 2).alias("HOME_PROB"),
        F.round((F.lit(1.0) - p) * 100.0, 2).alias("AWAY_PROB"),
        pick_side(p, F.col("HOME"), F.col("AWAY")).alias("PREDICTION"),
        confidence_label(p).alias("CONFIDENCE"),
        F.col("GAME_DATE").alias("DATE_USED"),
    )


def slate_pick_labels(spark: SparkSession, root: str, start: str = SLATE_START, n: int = 20) -> DataFrame:
    """Prediction rows of the next slate from the home team's recent win rate (a naive baseline).

    p = the home team's wins / games over its latest ``n`` games before the
    slate date, 0.5 without history.
    """
    slate = next_game_day(spark, root, start)
    history = team_games_with_win(load_games(spark, root))
    recent = _history_for(slate, history, "HOME_TEAM_ID", "TEAM_ID", n)
    rate = recent.groupBy("SLATE_GAME").agg((F.sum("WIN") / F.count(F.lit(1))).alias("p"))
    with_p = slate.join(rate.withColumnRenamed("SLATE_GAME", "GAME_ID"), "GAME_ID", "left").withColumn(
        "p", F.coalesce(F.col("p").cast("double"), F.lit(0.5))
    )
    return prediction_rows(with_p, slate_team_names(spark, root, slate))


# Reference SQL (DuckDB dialect) for the latest games and what they give.
_LATEST_GAMES_CTE = """
ts AS (""" + B.TEAM_STATS_SQL + """),
lg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE DESC, GAME_ID DESC) AS rk
    FROM ts WHERE GAME_DATE < DATE '""" + AS_OF + """'
  ) WHERE rk <= 20
)"""

LATEST_GAMES_SQL = "WITH" + _LATEST_GAMES_CTE + """
SELECT TEAM_ID, CAST(rk AS INTEGER) AS rank, GAME_ID, GAME_DATE FROM lg
"""

RECENT_RECORD_SQL = "WITH" + _LATEST_GAMES_CTE + """,
p AS (""" + B.PAIR_OPPONENTS_SQL + """)
SELECT lg.TEAM_ID, CAST(count(*) AS INTEGER) AS n_games, count(*) FILTER (WHERE p.WIN = 1)::BIGINT AS wins,
  (count(*) - count(*) FILTER (WHERE p.WIN = 1))::BIGINT AS non_wins
FROM lg LEFT JOIN p ON lg.GAME_ID = p.GAME_ID AND lg.TEAM_ID = p.TEAM_ID
GROUP BY lg.TEAM_ID
"""

RECENT_FORM_SQL = "WITH" + _LATEST_GAMES_CTE + """
SELECT TEAM_ID, CAST(count(*) AS INTEGER) AS n_games, """ + ", ".join(
    f"avg({x}) AS {x}_recent" for x in ADVANCED_STATS
) + """
FROM lg GROUP BY TEAM_ID
"""

NEXT_GAME_DAY_SQL = """
WITH p AS (
  SELECT league_id, game_date, fetched_at, payload FROM scoreboard_polls
  WHERE game_date BETWEEN DATE '""" + SLATE_START + """' AND DATE '""" + SLATE_START + """' + 9
    AND len(payload.scoreboard.games) > 0
), d AS (SELECT league_id, min(game_date) AS day FROM p GROUP BY league_id),
e AS (
  SELECT p.league_id, p.game_date, p.fetched_at, unnest(p.payload.scoreboard.games) AS g,
    generate_subscripts(p.payload.scoreboard.games, 1) AS pos
  FROM p JOIN d ON p.league_id = d.league_id AND p.game_date = d.day
), l AS (
  SELECT league_id, game_date AS GAME_DATE, g.gameId AS GAME_ID, g.homeTeam.teamId AS HOME_TEAM_ID,
    g.awayTeam.teamId AS AWAY_TEAM_ID
  FROM e QUALIFY row_number() OVER (PARTITION BY league_id, g.gameId ORDER BY fetched_at DESC, pos) = 1
)
SELECT * FROM l WHERE HOME_TEAM_ID <> AWAY_TEAM_ID
"""

SLATE_PICK_LABELS_SQL = """
WITH s AS (""" + NEXT_GAME_DAY_SQL + """),
ts AS (""" + B.TEAM_STATS_SQL + """),
p AS (""" + B.PAIR_OPPONENTS_SQL + """),
h AS (
  SELECT s.GAME_ID AS slate_game, coalesce(p.WIN, 0) AS WIN FROM s
  JOIN ts ON ts.TEAM_ID = s.HOME_TEAM_ID AND ts.GAME_DATE < s.GAME_DATE
  LEFT JOIN p ON p.GAME_ID = ts.GAME_ID AND p.TEAM_ID = ts.TEAM_ID
  QUALIFY row_number() OVER (PARTITION BY s.GAME_ID ORDER BY ts.GAME_DATE DESC, ts.GAME_ID DESC) <= 20
),
rate AS (SELECT slate_game, sum(WIN)::DOUBLE / count(*) AS p FROM h GROUP BY slate_game),
e AS (
  SELECT fetched_at, unnest(payload.scoreboard.games) AS g, generate_subscripts(payload.scoreboard.games, 1) AS pos
  FROM scoreboard_polls
),
names AS (
  SELECT g.gameId AS GAME_ID, g.homeTeam.teamName AS HOME, g.awayTeam.teamName AS AWAY FROM e
  WHERE g.gameId IN (SELECT GAME_ID FROM s)
  QUALIFY row_number() OVER (PARTITION BY g.gameId ORDER BY fetched_at DESC, pos) = 1
),
j AS (SELECT s.GAME_ID, s.GAME_DATE, coalesce(rate.p, 0.5) AS p FROM s LEFT JOIN rate ON rate.slate_game = s.GAME_ID)
SELECT j.GAME_ID, names.HOME, names.AWAY, round(p * 100.0, 2) AS HOME_PROB, round((1.0 - p) * 100.0, 2) AS AWAY_PROB,
  CASE WHEN p > 0.5 THEN names.HOME ELSE names.AWAY END AS PREDICTION,
  CASE WHEN p >= 0.85 OR p <= 0.15 THEN 'Very Strong Edge' WHEN p >= 0.75 OR p <= 0.25 THEN 'Clear Edge'
    WHEN p >= 0.60 OR p <= 0.40 THEN 'Slight Edge' ELSE 'Even Match' END AS CONFIDENCE,
  GAME_DATE AS DATE_USED
FROM j LEFT JOIN names ON names.GAME_ID = j.GAME_ID
"""
