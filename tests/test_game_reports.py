"""Correction log, absence effect and slate preview on small hand-built rows."""

from datetime import date, datetime

from courtside.operators.absences import absence_effect
from courtside.operators.corrections import corrections_of
from courtside.plans.preview import preview_of
from courtside.schemas import ADVANCED_STATS


def test_corrections_follow_each_line_through_all_fetches(spark):
    """Made-up fetches: a change, a copy, an incomplete box score, a player dropped and listed again."""
    stats = "struct<points:bigint,reboundsTotal:bigint,assists:bigint,steals:bigint,blocks:bigint,turnovers:bigint>"
    side = f"struct<teamId:bigint,statistics:struct<points:bigint>,players:array<struct<personId:bigint,statistics:{stats}>>>"

    def fetch(minute, players, complete=True):
        home = (1, (90,) if complete else None, [(i, (p, 5, None, 1, 0, 2)) for i, p in players])
        return "g1", datetime(2026, 1, 1, 20, minute), (home, (2, (80,), []))

    rows = [
        fetch(0, [(7, 10), (8, 4)]), fetch(1, [(7, 12), (8, 4)]), fetch(1, [(7, 12), (8, 4)]),
        fetch(2, [(7, 99)], complete=False), fetch(3, [(7, 12), (None, 3), (7, 50)]), fetch(4, [(7, 12), (8, 4)]),
    ]
    got = corrections_of(spark.createDataFrame(rows, f"game_id string, fetched_at timestamp, box struct<homeTeam:{side},awayTeam:{side}>"))
    log = [(r.fetched_at.minute, r.previous_fetched_at.minute, r.PLAYER_ID, r.statistic, r.old_value, r.new_value) for r in got.collect()]
    line = {"points": 4, "reboundsTotal": 5, "steals": 1, "blocks": 0, "turnovers": 2}
    want = [(1, 0, 7, "points", 10, 12)]
    want += [(3, 1, 8, s, v, None) for s, v in line.items()] + [(4, 3, 8, s, None, v) for s, v in line.items()]
    assert sorted(log, key=str) == sorted(want, key=str)


def test_absence_counts_only_games_between_first_and_last(spark):
    margins = [5, -3, None, 8, -1, 4]
    games = [(f"g{i}", 1, "2025-26", date(2026, 1, 1 + i), int((m or 0) > 0), m) for i, m in enumerate(margins)]
    schema = "GAME_ID string, TEAM_ID bigint, SEASON string, GAME_DATE date, WIN int, POINT_DIFF bigint"
    played = [("g1", 1, 7), ("g3", 1, 7), ("g4", 1, 7), ("g0", 1, 8), ("g2", 1, 9), ("g9", 1, 9)]
    got = absence_effect(spark.createDataFrame(games, schema), spark.createDataFrame(played, "GAME_ID string, TEAM_ID bigint, PLAYER_ID bigint"))
    rows = {r.PLAYER_ID: tuple(r)[3:] for r in got.collect()}
    assert rows == {
        7: (3, 1, 1 / 3, 0.0, 4 / 3, None, None),
        8: (1, 0, 1.0, None, 5.0, None, None),
        9: (1, 0, 0.0, None, None, None, None),
    }


def test_preview_shows_each_team_as_the_opponent_of_the_other(spark):
    fields = ", ".join(f"{x} double" for x in ADVANCED_STATS)
    past = [(f"g{i}", date(2026, 1, 1 + i), 1, 2 + i % 2, i % 2, *[float(i)] * 10) for i in range(5)]
    past += [("g0", date(2026, 1, 1), 2, 1, 1, *[50.0] * 10), ("later", date(2026, 3, 1), 1, 2, 1, *[99.0] * 10)]
    model_rows = spark.createDataFrame(past, f"GAME_ID string, GAME_DATE date, TEAM_ID bigint, TEAM_ID_OPP bigint, WIN int, {fields}")
    slate = spark.createDataFrame(
        [("s1", date(2026, 1, 10), 1, 2, "Ones", "Twos"), ("s2", date(2026, 1, 10), 8, 9, None, "Nines")],
        "GAME_ID string, GAME_DATE date, HOME_TEAM_ID bigint, AWAY_TEAM_ID bigint, HOME_NAME string, AWAY_NAME string",
    )
    rows = {(r.GAME_ID, r.TEAM_ID): r for r in preview_of(slate, model_rows, 3).collect()}
    one, two, new = rows["s1", 1], rows["s1", 2], rows["s2", 8]
    assert tuple(one)[3:11] == (2, 1, "Ones", 3, 1, 5, 3, 0)
    assert tuple(two)[3:11] == (1, 0, "Twos", 1, 1, 9, 1, 1)
    assert tuple(new)[3:11] == (9, 1, None, 0, 0, None, 0, 0)
    assert (one.pace_team, one.pace_opp, two.pace_team, two.pace_opp, new.pace_team) == (3.0, 50.0, 50.0, 3.0, None)
