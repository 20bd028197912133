"""The modelling dataset: each team-game with its opponent's copy, result and form.

Rows come from the game frame (both sides in one row, so pairing is a
projection). The five-game same-season form is a window keyed by
(SEASON, TEAM_ID), which is also how the stored table is partitioned
(season plus a team hash bucket), so an incremental update recomputes and
rewrites only the (season, team-bucket) partitions a new game touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.boxscores import (
    MODEL_DATASET_COLUMNS,
    OPP_COPIED,
    ROLLING_STATS,
    TEAM_STATS_COLUMNS,
    label_outcome,
    paired_rows,
    team_stats_from_games,
)
from courtside.operators.windows import rolling_mean_strict
from courtside.schemas import ADVANCED_STATS, TRADITIONAL_COUNTS

TEAM_STATS_TYPES = {
    "TEAM_ID": "bigint",
    "HOME": "int",
    "minutes": "string",
    **{c: "bigint" for c in TRADITIONAL_COUNTS},
    "GAME_ID": "string",
    "minutes_adv": "string",
    **{c: "double" for c in ADVANCED_STATS},
    "GAME_DATE": "date",
    "SEASON": "string",
}
MODEL_DATASET_TYPES = {
    **TEAM_STATS_TYPES,
    **{f"{c}_OPP": TEAM_STATS_TYPES[c] for c in OPP_COPIED},
    "WIN": "int",
    "POINT_DIFF": "bigint",
    **{f"{c}_rolling": "double" for c in ROLLING_STATS},
}


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampNTZType(),
}


def schema_of(types: dict[str, str], columns: list[str]) -> T.StructType:
    """A StructType from column names and SQL type names."""
    return T.StructType([T.StructField(c, _TYPES[types[c]], True) for c in columns])


TEAM_STATS_SCHEMA = schema_of(TEAM_STATS_TYPES, TEAM_STATS_COLUMNS)
MODEL_DATASET_SCHEMA = schema_of(MODEL_DATASET_TYPES, MODEL_DATASET_COLUMNS)
#: model_dataset without the form, which depends on other games.
UNROLLED_SCHEMA = schema_of(MODEL_DATASET_TYPES, MODEL_DATASET_COLUMNS[: -len(ROLLING_STATS)])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (extra columns dropped)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def finish(rows: DataFrame, n: int = 5, rolling: bool = True) -> DataFrame:
    """Label outcome and margin, add same-season form unless told not to, then turn numeric nulls into 0."""
    labelled = label_outcome(rows)
    rolled = rolling_mean_strict(labelled, ROLLING_STATS, n) if rolling else labelled
    numeric = [f.name for f in MODEL_DATASET_SCHEMA.fields if isinstance(f.dataType, T.NumericType) and f.name in rolled.columns]
    return rolled.fillna(0, subset=numeric)


def model_dataset_from_games(games: DataFrame, dates: DataFrame | None, n: int = 5) -> DataFrame:
    """model_dataset over the game frame, restricted to (and dated by) ``dates``."""
    return conform(finish(paired_rows(games, dates), n), MODEL_DATASET_SCHEMA)


def pair_stored(team_rows: DataFrame, opponents: DataFrame) -> DataFrame:
    """Pair stored team_stats rows with their opponents' rows (equi-join on the game)."""
    opp = opponents.select("GAME_ID", *[F.col(c).alias(f"{c}_OPP") for c in OPP_COPIED])
    return team_rows.join(opp, "GAME_ID").where(F.col("TEAM_ID") != F.col("TEAM_ID_OPP"))


def team_stats_for_model(games: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """team_stats rows of the games the modelling dataset uses."""
    return conform(team_stats_from_games(games, dates), TEAM_STATS_SCHEMA)
