"""Landed tables as file streams, and runs that take in what landed since the last one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.schemas import LANDED
from courtside.session import hadoop_path
from courtside.sinks.store import TableStore
from courtside.sources.landed import table_path


def landed_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a file stream with its declared schema."""
    reader = spark.readStream.schema(LANDED[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(spark, root, name)
    fs, place = hadoop_path(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isFile():
        # A table landed as one file: watch its folder for files of that name.
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def run_stream(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    st: TableStore,
    name: str,
    once: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Run ``apply(batch, batch_id)`` for every micro-batch, checkpointed under the store.

    With ``once`` it takes in the files that landed since the last run and stops; files
    taken in before are never opened again.
    """
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", st.path(f"_checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.queryName(f"{name}-{st.root.rsplit('/', 1)[-1]}").start()
    if once:
        query.awaitTermination()
    return query
