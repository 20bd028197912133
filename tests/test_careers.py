"""Careers of traded players, and serving features from the opponent's own form, on small made-up rows."""

import datetime

from pyspark.sql import functions as F

from courtside.operators.careers import totals, traded_seasons_once
from courtside.operators.recent import matchup_features_of
from courtside.schemas import ADVANCED_STATS


def test_season_of_a_traded_player_counts_once(spark):
    rows = [
        (1, "2023-24", "00", 7, 10), (1, "2023-24", "00", 8, 20), (1, "22023", "00", 0, 30),  # one season, written two ways
        (1, "2023-24", None, 7, 5), (1, "2022-23", "00", 7, 1), (1, "n/a", "00", 7, 99), (1, None, "00", 7, 99),
        (2, "2023-24", "00", None, 4),
    ]
    df = spark.createDataFrame(rows, "PLAYER_ID bigint, SEASON_ID string, LEAGUE_ID string, TEAM_ID bigint, PTS bigint")
    df = df.withColumns({c: F.lit(1).cast("bigint") for c in ("GP", "REB", "AST")})
    assert {r.PLAYER_ID: r.PTS for r in totals(traded_seasons_once(df)).collect()} == {1: 36, 2: 4}
    assert {r.PLAYER_ID: r.PTS for r in totals(df).collect()} == {1: 264, 2: 4}


def test_opponent_side_is_what_it_allowed_or_its_own_form(spark):
    day = datetime.date(2026, 3, 1)
    # Team 2 posted 10 and allowed 50.
    games = [("g1", day, 2, 9, 1, 10.0), ("g1", day, 9, 2, 0, 50.0), ("g2", day, 1, 8, 1, 30.0), ("g2", day, 8, 1, 0, 70.0)]
    rows = spark.createDataFrame(games, "GAME_ID string, GAME_DATE date, TEAM_ID bigint, TEAM_ID_OPP bigint, WIN int, v double")
    rows = rows.select("*", *[F.col("v").alias(s) for s in ADVANCED_STATS])
    slate = spark.createDataFrame([("n", day + datetime.timedelta(days=1), 1, 2)], "GAME_ID string, GAME_DATE date, HOME_TEAM_ID bigint, AWAY_TEAM_ID bigint")
    got = {side: matchup_features_of(slate, rows, opponent=side).first() for side in ("allowed", "own")}
    assert {side: (r.pace_team, r.pace_opp) for side, r in got.items()} == {"allowed": (30.0, 50.0), "own": (30.0, 10.0)}
