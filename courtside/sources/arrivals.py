"""An index of landed box-score responses, so that loaders open only files they need.

A response's payload is large, its request key and fetch time are small. The index holds
those two and the file, and grows by reading just these columns of files that landed since
the last run. A loader joins it with the games it wants and then reads only the files that
hold their newest responses; if nothing is due, no payload is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import LANDED
from courtside.sinks.store import TableStore
from courtside.sources.landed import latest_per_key
from courtside.streaming.files import landed_stream, run_stream

INDEX_SCHEMA = "game_id string, fetched_at timestamp_ntz, file string"


def newest_arrivals(st: TableStore, spark: SparkSession, root: str, feed: str) -> DataFrame:
    """game_id, fetched_at and file of every game's newest landed response, after indexing new files."""
    name = f"{feed}_index"

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(st.path(name))

    light = landed_stream(spark, root, feed).select("game_id", "fetched_at", F.col("_metadata.file_path").alias("file"))
    run_stream(light, add, st, name)
    return latest_per_key(st.read(name, INDEX_SCHEMA), ["game_id"], F.col("file"))


def read_arrivals(spark: SparkSession, feed: str, due: DataFrame) -> DataFrame:
    """The responses that ``due`` (game_id, fetched_at, file) lists, one per game.

    File names come to the driver, as they do whenever Spark reads a list of files.
    """
    jvm = spark.sparkContext._jvm
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.file)).toString() for r in due.select("file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], LANDED[feed])
    landed = spark.read.schema(LANDED[feed]).parquet(*files)
    key = ["game_id", "fetched_at"]
    # A game is due with one fetch, so copies are told by the join's own key and payloads are shuffled once.
    return latest_per_key(landed.join(due.select(*key), key, "left_semi"), key)
