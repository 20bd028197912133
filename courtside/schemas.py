"""Declared schemas of the landed API responses.

Every landed table is read with one of these schemas, never an inferred one, so
a malformed or drifting file fails loudly instead of silently changing types.
Nested schema pruning lets Spark read only the leaves a query touches.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Statistic groups of the nested box scores, in payload order.
TRADITIONAL_FIELDS = ["minutes", "points", "reboundsTotal", "assists", "steals", "blocks", "turnovers"]
TRADITIONAL_COUNTS = TRADITIONAL_FIELDS[1:]
# The ten advanced statistics, in the feature order the classifiers use.
ADVANCED_STATS = [
    "offensiveRating",
    "defensiveRating",
    "netRating",
    "trueShootingPercentage",
    "effectiveFieldGoalPercentage",
    "pace",
    "possessions",
    "assistToTurnover",
    "reboundPercentage",
    "PIE",
]

TRAD = _struct(("minutes", STRING), *[(f, LONG) for f in TRADITIONAL_COUNTS])
ADV = _struct(("minutes", STRING), *[(f, DOUBLE) for f in ADVANCED_STATS])


def _box_side(stats: T.StructType) -> T.StructType:
    player = _struct(
        ("personId", LONG),
        ("firstName", STRING),
        ("familyName", STRING),
        ("position", STRING),
        ("statistics", stats),
    )
    return _struct(
        ("teamId", LONG),
        ("teamCity", STRING),
        ("teamName", STRING),
        ("teamTricode", STRING),
        ("statistics", stats),
        ("players", T.ArrayType(player, True)),
    )


def _nested_box(root: str, stats: T.StructType) -> T.StructType:
    side = _box_side(stats)
    body = _struct(("gameId", STRING), ("gameDate", STRING), ("homeTeam", side), ("awayTeam", side))
    return _struct(("game_id", STRING), ("fetched_at", TS), ("payload", _struct((root, body))))


RESULT_SET = _struct(
    ("name", STRING),
    ("headers", T.ArrayType(STRING, True)),
    ("rowSet", T.ArrayType(T.ArrayType(STRING, True), True)),
)
TABULAR_PAYLOAD = _struct(("resource", STRING), ("resultSets", T.ArrayType(RESULT_SET, True)))

FINAL_PLAYER = _struct(
    ("playerId", LONG),
    ("teamId", LONG),
    ("name", STRING),
    ("minutes", STRING),
    *[(f, LONG) for f in TRADITIONAL_COUNTS],
)
FINAL_TEAM = _struct(
    ("teamId", LONG),
    ("teamName", STRING),
    ("points", LONG),
    ("reboundsTotal", LONG),
    ("assists", LONG),
    ("turnovers", LONG),
)
SCOREBOARD_SIDE = _struct(
    ("teamId", LONG), ("teamName", STRING), ("teamCity", STRING), ("teamTricode", STRING), ("score", LONG)
)
SCOREBOARD_GAME = _struct(
    ("gameId", STRING),
    ("gameStatus", LONG),
    ("gameStatusText", STRING),
    ("homeTeam", SCOREBOARD_SIDE),
    ("awayTeam", SCOREBOARD_SIDE),
)

LANDED: dict[str, T.StructType] = {
    "gamelog_responses": _struct(
        ("league_id", STRING),
        ("season", STRING),
        ("team_id", LONG),
        ("fetched_at", TS),
        ("payload", TABULAR_PAYLOAD),
    ),
    "boxscore_tabular": _struct(("game_id", STRING), ("fetched_at", TS), ("payload", TABULAR_PAYLOAD)),
    "boxscore_traditional": _nested_box("boxScoreTraditional", TRAD),
    "boxscore_advanced": _nested_box("boxScoreAdvanced", ADV),
    "boxscore_final": _struct(
        ("game_id", STRING),
        ("fetched_at", TS),
        (
            "payload",
            _struct(
                (
                    "boxScoreTraditional",
                    _struct(
                        ("gameId", STRING),
                        ("playerStats", T.ArrayType(FINAL_PLAYER, True)),
                        ("teamStats", T.ArrayType(FINAL_TEAM, True)),
                    ),
                )
            ),
        ),
    ),
    "scoreboard_polls": _struct(
        ("league_id", STRING),
        ("game_date", T.DateType()),
        ("fetched_at", TS),
        (
            "payload",
            _struct(
                (
                    "scoreboard",
                    _struct(
                        ("gameDate", STRING),
                        ("leagueId", STRING),
                        ("games", T.ArrayType(SCOREBOARD_GAME, True)),
                    ),
                )
            ),
        ),
    ),
    "player_index": _struct(
        ("league_id", STRING),
        ("season", STRING),
        ("is_only_current_season", T.IntegerType()),
        ("fetched_at", TS),
        ("payload", TABULAR_PAYLOAD),
    ),
    "career_responses": _struct(("player_id", LONG), ("fetched_at", TS), ("payload", TABULAR_PAYLOAD)),
    "profile_responses": _struct(("player_id", LONG), ("fetched_at", TS), ("payload", TABULAR_PAYLOAD)),
}
