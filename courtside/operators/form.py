"""Team-form features over team_stats and paired rows.

These are the per-team trailing statistics that feed the classifiers and the
team-versus-opponent comparison: means, deviations, what opponents allowed and
win/loss counts, each over a bounded trailing frame that excludes the game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import minutes_decimal
from courtside.operators import boxscores as B
from courtside.operators.windows import mean, non_wins, over_trailing, rolling_mean_strict, std, wins, zero_filled
from courtside.sources.readers import latest_box

BASIC_STATS = ["points", "reboundsTotal", "assists", "minutes"]


def basic_inputs(df: DataFrame) -> DataFrame:
    """points, reboundsTotal, assists and decimal minutes, nulls as 0 (minutes text replaced)."""
    return zero_filled(
        df,
        {
            "points": F.col("points"),
            "reboundsTotal": F.col("reboundsTotal"),
            "assists": F.col("assists"),
            "minutes": minutes_decimal(F.col("minutes")),
        },
    )


def rolling_mean_strict_query(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Five-game same-season trailing means of points, rebounds and assists over team_stats."""
    ts = B.team_stats(spark, root)
    out = rolling_mean_strict(ts, B.ROLLING_STATS, n)
    return out.select("GAME_ID", "TEAM_ID", "SEASON", *[f"{x}_rolling" for x in B.ROLLING_STATS])


def rolling_mean_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Trailing means over up to ``n`` earlier games of each team, across seasons."""
    ts = basic_inputs(B.team_stats(spark, root))
    out = over_trailing(ts, ["TEAM_ID"], n, lambda w: [mean(F.col(x), w).alias(f"{x}_mean") for x in BASIC_STATS])
    return out.select("GAME_ID", "TEAM_ID", *[f"{x}_mean" for x in BASIC_STATS])


def rolling_std_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Trailing sample deviations over up to ``n`` earlier games of each team; 0 below two."""
    ts = basic_inputs(B.team_stats(spark, root))
    out = over_trailing(ts, ["TEAM_ID"], n, lambda w: [std(F.col(x), w).alias(f"{x}_std") for x in BASIC_STATS])
    return out.select("GAME_ID", "TEAM_ID", *[f"{x}_std" for x in BASIC_STATS])


def paired_inputs(spark: SparkSession, root: str) -> DataFrame:
    """pair_opponents rows with their zero-filled basic statistics."""
    rows = B.label_outcome(B.paired_rows(B.load_games(spark, root)))
    return basic_inputs(rows)


def rolling_mean_allowed_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """What earlier teams posted against this game's opponent, over up to ``n`` earlier games."""
    rows = paired_inputs(spark, root)
    out = over_trailing(
        rows, ["TEAM_ID_OPP"], n, lambda w: [mean(F.col(x), w).alias(f"{x}_allowed") for x in BASIC_STATS]
    )
    return out.select("GAME_ID", "TEAM_ID", "TEAM_ID_OPP", *[f"{x}_allowed" for x in BASIC_STATS])


def rolling_std_allowed_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Sample deviation of what earlier teams posted against this game's opponent."""
    rows = paired_inputs(spark, root)
    out = over_trailing(
        rows, ["TEAM_ID_OPP"], n, lambda w: [std(F.col(x), w).alias(f"{x}_std_allowed") for x in BASIC_STATS]
    )
    return out.select("GAME_ID", "TEAM_ID", "TEAM_ID_OPP", *[f"{x}_std_allowed" for x in BASIC_STATS])


def rolling_record_query(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Wins and non-wins among each team's up to ``n`` earlier games (counts, not run lengths)."""
    rows = B.label_outcome(B.paired_rows(B.load_games(spark, root)))
    out = over_trailing(
        rows,
        ["TEAM_ID"],
        n,
        lambda w: [wins(F.col("WIN"), w).alias("win_streak"), non_wins(F.col("WIN"), w).alias("loss_streak")],
    )
    return out.select("GAME_ID", "TEAM_ID", "win_streak", "loss_streak")


def matchup_form(team_games: DataFrame, n: int = 25) -> DataFrame:
    """The team's trailing scoring against what its opponent had been allowing, with its record.

    Input columns: GAME_ID, TEAM_ID, TEAM_ID_OPP, GAME_DATE, points, WIN.
    """
    with_team = over_trailing(
        team_games,
        ["TEAM_ID"],
        n,
        lambda w: [
            mean(F.col("points"), w).alias("points_mean"),
            wins(F.col("WIN"), w).alias("win_streak"),
            non_wins(F.col("WIN"), w).alias("loss_streak"),
        ],
    )
    out = over_trailing(with_team, ["TEAM_ID_OPP"], n, lambda w: [mean(F.col("points"), w).alias("points_allowed")])
    return out.select(
        "GAME_ID",
        "TEAM_ID",
        "TEAM_ID_OPP",
        "GAME_DATE",
        "WIN",
        "points_mean",
        "points_allowed",
        F.coalesce(F.col("points_mean") - F.col("points_allowed"), F.lit(0.0)).alias("points_diff"),
        "win_streak",
        "loss_streak",
    )


def scoring_team_games(latest: DataFrame) -> DataFrame:
    """Two rows per accepted traditional box score: team, opponent, date, points (null as 0), WIN."""
    games = B.game_frame(latest, None)
    g = games.where(B.accepted(games)).withColumn(
        "GAME_DATE", F.try_to_date(F.substring("gameDate", 1, 10), "yyyy-MM-dd")
    )
    hp = F.coalesce(F.col("home.statistics.points"), F.lit(0))
    ap = F.coalesce(F.col("away.statistics.points"), F.lit(0))
    sides = F.array(
        F.struct(
            F.col("home.teamId").alias("TEAM_ID"), F.col("away.teamId").alias("TEAM_ID_OPP"),
            hp.alias("points"), F.when(hp > ap, 1).otherwise(0).alias("WIN"),
        ),
        F.struct(
            F.col("away.teamId").alias("TEAM_ID"), F.col("home.teamId").alias("TEAM_ID_OPP"),
            ap.alias("points"), F.when(ap > hp, 1).otherwise(0).alias("WIN"),
        ),
    )
    rows = g.select("GAME_ID", "GAME_DATE", F.inline(sides))
    return rows.select(
        "GAME_ID", "TEAM_ID", "TEAM_ID_OPP", "GAME_DATE", F.col("points").cast("double").alias("points"),
        F.col("WIN").cast("int").alias("WIN"),
    )


def matchup_form_features(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Per team and game: trailing scoring versus the opponent's trailing points allowed, and record."""
    return matchup_form(scoring_team_games(latest_box(spark, root, "boxscore_traditional")), n)


# Reference SQL (DuckDB dialect) for the trailing windows over team_stats.
PLAIN_DECIMAL_SQL = r"regexp_full_match({x}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
MINUTES_SQL = (
    "CASE WHEN " + PLAIN_DECIMAL_SQL.format(x="{m}") + " THEN CAST({m} AS DOUBLE) "
    "WHEN len(string_split({m}, ':')) = 2 AND "
    + PLAIN_DECIMAL_SQL.format(x="string_split({m}, ':')[1]")
    + " AND "
    + PLAIN_DECIMAL_SQL.format(x="string_split({m}, ':')[2]")
    + " THEN CAST(string_split({m}, ':')[1] AS DOUBLE) + CAST(string_split({m}, ':')[2] AS DOUBLE) / 60.0 "
    "ELSE 0.0 END"
)
_INPUTS_SQL = (
    "coalesce(points, 0) AS points, coalesce(reboundsTotal, 0) AS reboundsTotal, "
    "coalesce(assists, 0) AS assists, " + MINUTES_SQL.format(m="minutes") + " AS minutes"
)

ROLLING_MEAN_STRICT_SQL = """
WITH team_stats AS (""" + B.TEAM_STATS_SQL + """),
w AS (
  SELECT GAME_ID, TEAM_ID, SEASON,
    count(points) OVER f AS cp, avg(points) OVER f AS ap,
    count(reboundsTotal) OVER f AS cr, avg(reboundsTotal) OVER f AS ar,
    count(assists) OVER f AS ca, avg(assists) OVER f AS aa
  FROM team_stats
  WINDOW f AS (PARTITION BY SEASON, TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT GAME_ID, TEAM_ID, SEASON,
  CASE WHEN cp = 5 THEN ap ELSE 0.0 END AS points_rolling,
  CASE WHEN cr = 5 THEN ar ELSE 0.0 END AS reboundsTotal_rolling,
  CASE WHEN ca = 5 THEN aa ELSE 0.0 END AS assists_rolling
FROM w
"""

ROLLING_MEAN_SQL = """
WITH team_stats AS (""" + B.TEAM_STATS_SQL + """),
x AS (SELECT GAME_ID, TEAM_ID, GAME_DATE, """ + _INPUTS_SQL + """ FROM team_stats)
SELECT GAME_ID, TEAM_ID, avg(points) OVER f AS points_mean, avg(reboundsTotal) OVER f AS reboundsTotal_mean,
  avg(assists) OVER f AS assists_mean, avg(minutes) OVER f AS minutes_mean
FROM x
WINDOW f AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
"""

ROLLING_STD_SQL = """
WITH team_stats AS (""" + B.TEAM_STATS_SQL + """),
x AS (SELECT GAME_ID, TEAM_ID, GAME_DATE, """ + _INPUTS_SQL + """ FROM team_stats)
SELECT GAME_ID, TEAM_ID, coalesce(stddev_samp(points) OVER f, 0.0) AS points_std,
  coalesce(stddev_samp(reboundsTotal) OVER f, 0.0) AS reboundsTotal_std,
  coalesce(stddev_samp(assists) OVER f, 0.0) AS assists_std, coalesce(stddev_samp(minutes) OVER f, 0.0) AS minutes_std
FROM x
WINDOW f AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
"""

ROLLING_MEAN_ALLOWED_SQL = """
WITH team_stats AS (""" + B.TEAM_STATS_SQL + """),
x AS (
  SELECT t.GAME_ID, t.TEAM_ID, o.TEAM_ID AS TEAM_ID_OPP, t.GAME_DATE,
    coalesce(t.points, 0) AS points, coalesce(t.reboundsTotal, 0) AS reboundsTotal,
    coalesce(t.assists, 0) AS assists, """ + MINUTES_SQL.format(m="t.minutes") + """ AS minutes
  FROM team_stats t JOIN team_stats o ON t.GAME_ID = o.GAME_ID AND t.TEAM_ID <> o.TEAM_ID
)
SELECT GAME_ID, TEAM_ID, TEAM_ID_OPP, avg(points) OVER f AS points_allowed,
  avg(reboundsTotal) OVER f AS reboundsTotal_allowed, avg(assists) OVER f AS assists_allowed,
  avg(minutes) OVER f AS minutes_allowed
FROM x
WINDOW f AS (PARTITION BY TEAM_ID_OPP ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
"""

ROLLING_RECORD_SQL = """
WITH p AS (""" + B.PAIR_OPPONENTS_SQL + """)
SELECT GAME_ID, TEAM_ID, coalesce(sum(WIN) OVER f, 0)::BIGINT AS win_streak,
  coalesce(sum(1 - WIN) OVER f, 0)::BIGINT AS loss_streak
FROM p
WINDOW f AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
"""

MATCHUP_FORM_SQL = """
WITH latest AS (
  SELECT game_id, payload.boxScoreTraditional AS box FROM boxscore_traditional
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), g AS (
  SELECT game_id, try_cast(substr(box.gameDate, 1, 10) AS DATE) AS d, box.homeTeam.teamId AS h, box.awayTeam.teamId AS a,
    coalesce(box.homeTeam.statistics.points, 0) AS hp, coalesce(box.awayTeam.statistics.points, 0) AS ap
  FROM latest WHERE box.homeTeam.statistics IS NOT NULL AND box.awayTeam.statistics IS NOT NULL
), x AS (
  SELECT game_id AS GAME_ID, h AS TEAM_ID, a AS TEAM_ID_OPP, d AS GAME_DATE, CAST(hp AS DOUBLE) AS points,
    CASE WHEN hp > ap THEN 1 ELSE 0 END AS WIN FROM g
  UNION ALL
  SELECT game_id, a, h, d, CAST(ap AS DOUBLE), CASE WHEN ap > hp THEN 1 ELSE 0 END FROM g
), f AS (
  SELECT *, avg(points) OVER t AS points_mean, avg(points) OVER o AS points_allowed,
    coalesce(sum(WIN) OVER t, 0)::BIGINT AS win_streak, coalesce(sum(1 - WIN) OVER t, 0)::BIGINT AS loss_streak
  FROM x
  WINDOW t AS (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING),
    o AS (PARTITION BY TEAM_ID_OPP ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
)
SELECT GAME_ID, TEAM_ID, TEAM_ID_OPP, GAME_DATE, CAST(WIN AS INTEGER) AS WIN, points_mean, points_allowed,
  coalesce(points_mean - points_allowed, 0.0) AS points_diff, win_streak, loss_streak
FROM f
"""

ROLLING_STD_ALLOWED_SQL = """
WITH team_stats AS (""" + B.TEAM_STATS_SQL + """),
x AS (
  SELECT t.GAME_ID, t.TEAM_ID, o.TEAM_ID AS TEAM_ID_OPP, t.GAME_DATE,
    coalesce(t.points, 0) AS points, coalesce(t.reboundsTotal, 0) AS reboundsTotal,
    coalesce(t.assists, 0) AS assists, """ + MINUTES_SQL.format(m="t.minutes") + """ AS minutes
  FROM team_stats t JOIN team_stats o ON t.GAME_ID = o.GAME_ID AND t.TEAM_ID <> o.TEAM_ID
)
SELECT GAME_ID, TEAM_ID, TEAM_ID_OPP, coalesce(stddev_samp(points) OVER f, 0.0) AS points_std_allowed,
  coalesce(stddev_samp(reboundsTotal) OVER f, 0.0) AS reboundsTotal_std_allowed,
  coalesce(stddev_samp(assists) OVER f, 0.0) AS assists_std_allowed,
  coalesce(stddev_samp(minutes) OVER f, 0.0) AS minutes_std_allowed
FROM x
WINDOW f AS (PARTITION BY TEAM_ID_OPP ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
"""
