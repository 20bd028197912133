"""What has landed of each game: its game-log listing, traditional and advanced box score.

The modelling dataset needs a game's listing and traditional box score and uses the
advanced one if there is one. They are fetched apart and land in any order, and later
fetches correct earlier ones. One row per game keeps the newest version of each part, with
its fetch time and without players, so a job can tell what a new response changes and
rebuild that game's rows without going back to the landed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schemas import ADV, TRAD
from courtside.sources.readers import game_log_rows_of


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


_SIDE = _struct(teamId=T.LongType(), statistics=TRAD)
#: Structs start with what decides between versions: the newest fetch, for listings among those with a date.
PART_TYPES = {
    "listing": _struct(dated=T.BooleanType(), fetched_at=T.TimestampNTZType(), GAME_DATE=T.DateType()),
    "traditional": _struct(fetched_at=T.TimestampNTZType(), home=_SIDE, away=_SIDE),
    "advanced": _struct(fetched_at=T.TimestampNTZType(), home=ADV, away=ADV),
}
PARTS = list(PART_TYPES)
PARTS_SCHEMA = _struct(GAME_ID=T.StringType(), **PART_TYPES)
WAITING_SCHEMA = _struct(GAME_ID=T.StringType(), lacks=T.StringType(), GAME_DATE=T.DateType())


def _only(part: str, value: Column) -> list[Column]:
    return [(value if p == part else F.lit(None)).cast(t).alias(p) for p, t in PART_TYPES.items()]


def landed_parts(logs: DataFrame, traditional: DataFrame, advanced: DataFrame) -> DataFrame:
    """One row per game and response that tells something of it: GAME_ID and that one part.

    Takes responses as landed, as tables or streams. Listings count once the game is over.
    """
    over = game_log_rows_of(logs).where(F.col("WL").isNotNull() & F.col("GAME_ID").isNotNull())
    listing = F.struct(F.col("GAME_DATE").isNotNull(), "fetched_at", "GAME_DATE")

    def side(path: str) -> Column:
        return F.struct(F.col(f"{path}.teamId"), F.col(f"{path}.statistics"))

    trad, adv = "payload.boxScoreTraditional", "payload.boxScoreAdvanced"
    rows = [
        over.select("GAME_ID", *_only("listing", listing)),
        traditional.select(
            F.col("game_id").alias("GAME_ID"),
            *_only("traditional", F.struct("fetched_at", side(f"{trad}.homeTeam"), side(f"{trad}.awayTeam"))),
        ),
        advanced.select(
            F.col("game_id").alias("GAME_ID"),
            *_only("advanced", F.struct("fetched_at", f"{adv}.homeTeam.statistics", f"{adv}.awayTeam.statistics")),
        ),
    ]
    return reduce(DataFrame.unionByName, rows)


def latest_parts(parts: DataFrame) -> DataFrame:
    """One row per game with the newest version of each part."""
    return parts.groupBy("GAME_ID").agg(*[F.max(p).alias(p) for p in PARTS])


def dated_games(parts: DataFrame, as_of: str) -> DataFrame:
    """The game frame of games over by ``as_of`` that have a traditional box score, with their GAME_DATE."""
    ready = parts.where(F.col("traditional").isNotNull() & (F.col("listing.GAME_DATE") <= F.lit(as_of).cast("date")))
    return ready.select(
        "GAME_ID",
        F.col("listing.GAME_DATE").alias("GAME_DATE"),
        F.col("traditional.home").alias("home"),
        F.col("traditional.away").alias("away"),
        F.col("advanced.home").alias("adv_home"),
        F.col("advanced.away").alias("adv_away"),
    )


def waiting(parts: DataFrame, as_of: str) -> DataFrame:
    """Games that can't be in the dataset yet: GAME_ID, what each one lacks, comma-joined, and its date."""
    home, away = F.col("traditional.home"), F.col("traditional.away")
    box = F.col("traditional").isNotNull()
    sides = home["statistics"].isNotNull() & away["statistics"].isNotNull() & (home["teamId"] != away["teamId"])
    date = F.col("listing.GAME_DATE")
    lacks = F.concat_ws(
        ",",
        F.when(F.col("listing").isNull(), "result in game log").when(date.isNull(), "date"),
        F.when(date > F.lit(as_of).cast("date"), "later run"),
        F.when(~box, "traditional box score").when(~F.coalesce(sides, F.lit(False)), "complete traditional box score"),
    )
    return parts.select("GAME_ID", lacks.alias("lacks"), date.alias("GAME_DATE")).where("lacks <> ''")
