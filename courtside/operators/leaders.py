"""All-time leaders over whole careers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.careers import traded_seasons_once
from courtside.sources.readers import CAREER_SEASONS_SQL, PLAYER_INFO_SQL, read_career_seasons, read_player_info

STATS = ["GP", "PTS", "REB", "AST"]
PLACES = 25


def leaders(rows: DataFrame, places: int = PLACES) -> DataFrame:
    """The players with the greatest career totals: stat, place, PLAYER_ID, total and seasons.

    ``rows`` are career season rows; repeated ones count once, and so does the season of a
    traded player. Ties share a place, so a stat can have more than ``places`` players.
    """
    once = traded_seasons_once(rows.dropDuplicates())
    sums = once.groupBy("PLAYER_ID").agg(*[F.sum(s).alias(s) for s in STATS], F.countDistinct("season").alias("seasons"))
    long = sums.unpivot(["PLAYER_ID", "seasons"], STATS, "stat", "total").where(F.col("total").isNotNull())
    # Spark keeps only the leading rows of each task before it brings a stat's rows together.
    place = F.rank().over(Window.partitionBy("stat").orderBy(F.desc("total")))
    return long.withColumn("place", place.cast("bigint")).where(F.col("place") <= places)


def career_leaders(spark: SparkSession, root: str) -> DataFrame:
    """All-time leaders in games, points, rebounds and assists, with their names."""
    names = read_player_info(spark, root).select("PLAYER_ID", F.col("DISPLAY_FIRST_LAST").alias("PLAYER_NAME"))
    top = leaders(read_career_seasons(spark, root))
    return top.join(names, "PLAYER_ID", "left").select("stat", "place", "PLAYER_ID", "PLAYER_NAME", "total", "seasons")


# Reference SQL (DuckDB dialect).
CAREER_LEADERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM (""" + CAREER_SEASONS_SQL + """)),
y AS (SELECT *, CASE WHEN regexp_full_match(SEASON_ID, '[0-9]{4}-[0-9]{2}') THEN SEASON_ID[1:4]
    WHEN regexp_full_match(SEASON_ID, '[0-9]{5}') THEN SEASON_ID[2:5] END AS yr FROM s),
t AS (SELECT *, bool_or(coalesce(TEAM_ID = 0, false)) OVER (PARTITION BY PLAYER_ID, yr, LEAGUE_ID) AS has_total
  FROM y WHERE yr IS NOT NULL),
c AS (SELECT PLAYER_ID, sum(GP) AS GP, sum(PTS) AS PTS, sum(REB) AS REB, sum(AST) AS AST, count(DISTINCT yr) AS seasons
  FROM t WHERE NOT has_total OR TEAM_ID = 0 GROUP BY PLAYER_ID),
l AS (UNPIVOT c ON GP, PTS, REB, AST INTO NAME stat VALUE total),
r AS (SELECT *, rank() OVER (PARTITION BY stat ORDER BY total DESC) AS place FROM l),
i AS (""" + PLAYER_INFO_SQL + """)
SELECT stat, place, r.PLAYER_ID, i.DISPLAY_FIRST_LAST AS PLAYER_NAME, CAST(total AS BIGINT) AS total, seasons
FROM r LEFT JOIN i ON r.PLAYER_ID = i.PLAYER_ID WHERE place <= 25
"""
