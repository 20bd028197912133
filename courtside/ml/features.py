"""Training matrices of the winner classifiers.

Both matrices are built from model_dataset rows with two window passes: one
keyed by the team (its own trailing form) and one keyed by the opponent (what
earlier teams posted against that opponent). The columns of a pass share their
windows, so the number of shuffles doesn't depend on a matrix's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import minutes_decimal
from courtside.operators.windows import mean, non_wins, over_trailing, std, wins
from courtside.schemas import ADVANCED_STATS

BASIC_STATS = ["points", "reboundsTotal", "assists", "minutes"]
BASIC_FEATURES = [
    *[name for x in BASIC_STATS for name in (f"{x}_diff", f"{x}_std_diff")],
    "is_home",
    "win_streak",
    "loss_streak",
]
ADVANCED_FEATURES = [
    *[name for x in ADVANCED_STATS for name in (f"{x}_diff", f"{x}_team", f"{x}_opp", f"{x}_ratio")],
    "is_home",
    "win_streak",
    "loss_streak",
]
RATIO_EPSILON = 0.00001


def _inputs(df: DataFrame, stats: list[str]) -> DataFrame:
    cols = {}
    for x in stats:
        source = minutes_decimal(F.col(x)) if x == "minutes" else F.col(x).cast("double")
        cols[f"_in_{x}"] = F.coalesce(source, F.lit(0.0))
    return df.withColumns(cols)


def features_basic(model_rows: DataFrame, n: int = 25) -> DataFrame:
    """The 11-feature matrix: team-versus-opponent-allowed mean and deviation gaps, home flag, record.

    Means are subtracted before the final zero-fill, deviations after it
    (a deviation from fewer than two rows is 0).
    """
    df = _inputs(model_rows, BASIC_STATS)
    team = over_trailing(
        df,
        ["TEAM_ID"],
        n,
        lambda w: [
            *[mean(F.col(f"_in_{x}"), w).alias(f"_tm_{x}") for x in BASIC_STATS],
            *[std(F.col(f"_in_{x}"), w).alias(f"_ts_{x}") for x in BASIC_STATS],
            wins(F.col("WIN"), w).cast("double").alias("win_streak"),
            non_wins(F.col("WIN"), w).cast("double").alias("loss_streak"),
        ],
    )
    both = over_trailing(
        team,
        ["TEAM_ID_OPP"],
        n,
        lambda w: [
            *[mean(F.col(f"_in_{x}"), w).alias(f"_om_{x}") for x in BASIC_STATS],
            *[std(F.col(f"_in_{x}"), w).alias(f"_os_{x}") for x in BASIC_STATS],
        ],
    )
    cols = []
    for x in BASIC_STATS:
        cols.append(F.coalesce(F.col(f"_tm_{x}") - F.col(f"_om_{x}"), F.lit(0.0)).alias(f"{x}_diff"))
        cols.append(F.coalesce(F.col(f"_ts_{x}") - F.col(f"_os_{x}"), F.lit(0.0)).alias(f"{x}_std_diff"))
    return both.select(
        "GAME_ID",
        "TEAM_ID",
        *cols,
        F.coalesce(F.col("HOME"), F.lit(0)).cast("int").alias("is_home"),
        "win_streak",
        "loss_streak",
        F.col("WIN").cast("int").alias("WIN"),
        "GAME_DATE",
        "TEAM_ID_OPP",
    )


def features_advanced(model_rows: DataFrame, n: int = 20) -> DataFrame:
    """The 43-feature matrix: team and opponent-allowed means of ten advanced statistics,
    their differences and ratios, home flag and record; nulls become 0 at the end."""
    df = _inputs(model_rows, ADVANCED_STATS)
    team = over_trailing(
        df,
        ["TEAM_ID"],
        n,
        lambda w: [
            *[mean(F.col(f"_in_{x}"), w).alias(f"_tm_{x}") for x in ADVANCED_STATS],
            wins(F.col("WIN"), w).cast("double").alias("win_streak"),
            non_wins(F.col("WIN"), w).cast("double").alias("loss_streak"),
        ],
    )
    both = over_trailing(
        team, ["TEAM_ID_OPP"], n, lambda w: [mean(F.col(f"_in_{x}"), w).alias(f"_om_{x}") for x in ADVANCED_STATS]
    )
    return both.select(
        "GAME_ID",
        "TEAM_ID",
        *matchup_columns(lambda x: F.col(f"_tm_{x}"), lambda x: F.col(f"_om_{x}")),
        F.coalesce(F.col("HOME"), F.lit(0)).cast("int").alias("is_home"),
        "win_streak",
        "loss_streak",
        F.col("WIN").cast("int").alias("WIN"),
        "GAME_DATE",
        "TEAM_ID_OPP",
    )


def matchup_columns(team_mean, opp_mean) -> list:
    """X_diff, X_team, X_opp, X_ratio for each advanced statistic, zero-filled."""
    cols = []
    for x in ADVANCED_STATS:
        t, o = team_mean(x), opp_mean(x)
        cols += [
            F.coalesce(t - o, F.lit(0.0)).alias(f"{x}_diff"),
            F.coalesce(t, F.lit(0.0)).alias(f"{x}_team"),
            F.coalesce(o, F.lit(0.0)).alias(f"{x}_opp"),
            F.coalesce(F.try_divide(t, o + F.lit(RATIO_EPSILON)), F.lit(0.0)).alias(f"{x}_ratio"),
        ]
    return cols
