"""Corrections of player lines between successive fetches of a box score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.sources.landed import read_landed
from courtside.sources.readers import player_rows

CORRECTED_STATS = ["points", "reboundsTotal", "assists", "steals", "blocks", "turnovers"]


def corrections_of(fetches: DataFrame) -> DataFrame:
    """One row per player statistic that differs from the fetch before.

    ``fetches`` has game_id, fetched_at and box. Incomplete box scores don't count, and copies
    of a fetch count once. A player whom a fetch doesn't list has null statistics in it.

    Every line is sent to its own fetch as the new state and to the next one as the old state,
    so each fetch is compared with its predecessor by grouping, without a join.
    """
    complete = fetches.where(F.col("box.homeTeam.statistics").isNotNull() & F.col("box.awayTeam.statistics").isNotNull())
    in_time = Window.partitionBy("game_id").orderBy("fetched_at")
    once = (
        complete.withColumn("before", F.lag("fetched_at").over(in_time))
        .where(F.col("before").isNull() | (F.col("before") < F.col("fetched_at")))
        .withColumn("after", F.lead("fetched_at").over(in_time))
    )
    lines = player_rows(once, keep=["fetched_at", "before", "after"], per=["GAME_ID", "fetched_at"])
    values = F.struct(*[F.col(f"p.statistics.{s}").alias(s) for s in CORRECTED_STATS])
    nothing = F.when(F.lit(False), values)
    states = F.array(
        F.struct(F.col("fetched_at").alias("at"), F.col("before").alias("since"), nothing.alias("old"), values.alias("new")),
        F.struct(F.col("after").alias("at"), F.col("fetched_at").alias("since"), values.alias("old"), nothing.alias("new")),
    )
    compared = (
        lines.where(F.col("p.personId").isNotNull())
        .select("GAME_ID", F.col("p.personId").alias("PLAYER_ID"), F.inline(states))
        .where(F.col("at").isNotNull() & F.col("since").isNotNull())
        .groupBy("GAME_ID", "PLAYER_ID", "at", "since")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    changes = F.array(
        *[
            F.struct(F.lit(s).alias("statistic"), F.col(f"old.{s}").alias("old_value"), F.col(f"new.{s}").alias("new_value"))
            for s in CORRECTED_STATS
        ]
    )
    return (
        compared.select("GAME_ID", F.col("at").alias("fetched_at"), "PLAYER_ID", F.col("since").alias("previous_fetched_at"), F.inline(changes))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("GAME_ID", "fetched_at", "PLAYER_ID", "statistic", "previous_fetched_at", "old_value", "new_value")
    )


def box_score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What changed in players' lines, from what, to what and when, over all landed box scores."""
    raw = read_landed(spark, root, "boxscore_traditional")
    return corrections_of(raw.select("game_id", "fetched_at", F.col("payload.boxScoreTraditional").alias("box")))


# Reference SQL (DuckDB dialect): fetches numbered per game, neighbours compared by a full join.
BOX_SCORE_CORRECTIONS_SQL = """
WITH f AS (
  SELECT game_id, fetched_at, any_value(payload.boxScoreTraditional) AS box FROM boxscore_traditional
  WHERE payload.boxScoreTraditional.homeTeam.statistics IS NOT NULL
    AND payload.boxScoreTraditional.awayTeam.statistics IS NOT NULL
  GROUP BY game_id, fetched_at
), n AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS k FROM f),
s AS (
  SELECT game_id, k, 0 AS away, unnest(box.homeTeam.players) AS p, generate_subscripts(box.homeTeam.players, 1) AS pos FROM n
  UNION ALL
  SELECT game_id, k, 1 AS away, unnest(box.awayTeam.players) AS p, generate_subscripts(box.awayTeam.players, 1) AS pos FROM n
), l AS (
  SELECT game_id, k, p.personId AS player, p.statistics AS v FROM s WHERE p.personId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, k, p.personId ORDER BY away, pos) = 1
), c AS (
  SELECT coalesce(b.game_id, a.game_id) AS game_id, coalesce(b.k, a.k + 1) AS k, coalesce(b.player, a.player) AS player,
    a.v AS old, b.v AS new
  FROM l a FULL JOIN l b ON a.game_id = b.game_id AND a.player = b.player AND a.k + 1 = b.k
), d AS (
""" + " UNION ALL ".join(
    f"SELECT game_id, k, player, '{s}' AS statistic, old.{s} AS old_value, new.{s} AS new_value FROM c" for s in CORRECTED_STATS
) + """)
SELECT d.game_id AS GAME_ID, t.fetched_at, player AS PLAYER_ID, statistic, e.fetched_at AS previous_fetched_at,
  old_value, new_value
FROM d JOIN n t ON t.game_id = d.game_id AND t.k = d.k JOIN n e ON e.game_id = d.game_id AND e.k = d.k - 1
WHERE old_value IS DISTINCT FROM new_value
"""
