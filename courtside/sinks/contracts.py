"""Declared columns and keys of the stored tables, and a report of where a store departs from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.live import LIVE_SCHEMA, results_schema
from courtside.plans.loads import PLAYER_BOX_SCHEMA, TEAM_BOX_SCHEMA
from courtside.schemas import ADVANCED_STATS, TRADITIONAL_COUNTS
from courtside.sinks.store import TableStore


def _columns(names: list[str], dtype: str) -> str:
    return ", ".join(f"{n} {dtype}" for n in names)


def _side(suffix: str = "") -> str:
    """Columns that team_stats holds of a team, and model_dataset of its opponent too."""
    counts = _columns([c + suffix for c in TRADITIONAL_COUNTS], "bigint")
    rates = _columns([c + suffix for c in ADVANCED_STATS], "double")
    return (
        f"TEAM_ID{suffix} bigint, HOME{suffix} int, minutes{suffix} string, {counts}, "
        f"minutes_adv{suffix} string, {rates}, GAME_DATE{suffix} date"
    )


TEAM_STATS_SCHEMA = f"GAME_ID string, SEASON string, {_side()}"

#: Columns and key of each stored table.
DECLARED = {
    "team_games": (
        "GAME_ID string, GAME_DATE date, TEAM_ID bigint, TEAM_NAME string, MATCHUP string, WL string, "
        "PTS bigint, SEASON_ID string",
        ["GAME_ID", "TEAM_ID"],
    ),
    "player_boxscores": (PLAYER_BOX_SCHEMA, ["GAME_ID", "PLAYER_ID"]),
    "team_boxscores": (TEAM_BOX_SCHEMA, ["GAME_ID", "TEAM_ID"]),
    "player_boxscores_adv": (
        "GAME_ID string, PLAYER_ID bigint, TEAM_ID bigint, firstName string, familyName string, "
        "position string, position_adv string, statistics_minutes string, "
        + _columns([f"statistics_{c}" for c in TRADITIONAL_COUNTS], "bigint")
        + ", statistics_adv_minutes string, "
        + _columns([f"statistics_adv_{c}" for c in ADVANCED_STATS], "double"),
        ["GAME_ID", "PLAYER_ID"],
    ),
    "team_boxscores_adv": (
        "GAME_ID string, TEAM_ID bigint, minutes string, " + _columns(TRADITIONAL_COUNTS, "bigint"),
        ["GAME_ID", "TEAM_ID"],
    ),
    "game_results": (results_schema(), ["GAME_ID"]),
    "live_games": (LIVE_SCHEMA, ["GAME_ID"]),
    "team_stats": (TEAM_STATS_SCHEMA, ["GAME_ID", "TEAM_ID"]),
    "model_dataset": (
        f"{TEAM_STATS_SCHEMA}, {_side('_OPP')}, WIN int, POINT_DIFF bigint, "
        + _columns(["points_rolling", "reboundsTotal_rolling", "assists_rolling"], "double"),
        ["GAME_ID", "TEAM_ID"],
    ),
    "predictions_today": (
        "GAME_ID string, HOME string, AWAY string, HOME_PROB double, AWAY_PROB double, PREDICTION string, "
        "CONFIDENCE string, DATE_USED date",
        ["GAME_ID"],
    ),
    "player_career_season_stats": (
        "PLAYER_ID bigint, SEASON_ID string, PLAYER_NAME string, TEAM_ID bigint, GP bigint, PTS bigint, "
        "REB bigint, AST bigint, YEAR int, SEASON_FORMAT string",
        ["PLAYER_ID", "SEASON_ID"],
    ),
    "player_career_totals": (
        "PLAYER_ID bigint, PLAYER_NAME string, GAMES_PLAYED bigint, PTS bigint, REB bigint, AST bigint, "
        "PTS_per_game double",
        ["PLAYER_ID"],
    ),
}


def check_tables(st: TableStore, declared: dict[str, tuple[str, list[str]]] = DECLARED) -> DataFrame:
    """One row per declared table: whether it is stored, and how it departs from its declaration.

    ``missing``, ``extra`` and ``mistyped`` list column names, sorted and comma-joined.
    ``duplicate_keys`` counts the key values, none of them null, that several rows hold; it
    is null if a key column is missing. All four are null for a table that isn't stored.
    """
    return reduce(DataFrame.unionByName, [_check(st, name, *d) for name, d in declared.items()])


def _check(st: TableStore, name: str, schema: str, key: list[str]) -> DataFrame:
    def text(names: set[str]):
        return F.lit(",".join(sorted(names)))

    if not st.exists(name):
        none, count = F.lit(None).cast("string"), F.lit(None).cast("bigint")
        row, stored, missing, extra, mistyped = st.spark.range(1), False, none, none, none
    else:
        table = st.read(name)
        want = {f.name: f.dataType for f in T.StructType.fromDDL(schema)}
        have = {f.name: f.dataType for f in table.schema}
        stored, missing, extra = True, text(want.keys() - have.keys()), text(have.keys() - want.keys())
        mistyped = text({c for c in want.keys() & have.keys() if want[c] != have[c]})
        if set(key) <= have.keys():
            held = table.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("_rows"))
            row, count = held.agg(F.count_if(F.col("_rows") > 1).alias("_n")), F.col("_n")
        else:
            row, count = st.spark.range(1), F.lit(None).cast("bigint")
    return row.select(
        F.lit(name).alias("table_name"),
        F.lit(stored).alias("stored"),
        missing.alias("missing"),
        extra.alias("extra"),
        mistyped.alias("mistyped"),
        count.alias("duplicate_keys"),
    )
