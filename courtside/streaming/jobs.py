"""Structured Streaming forms of the live and incremental jobs.

Each job reads a landed table as a file stream with its declared schema and
applies every micro-batch to Parquet tables in a store through
``foreachBatch``. The state lives in those tables, not in a state store, and
every batch is applied idempotently, so a replayed batch or a restart from the
checkpoint leaves the tables as they were:

* ``stream_live_snapshot`` replaces a league's snapshot only with a newer
  non-empty poll, so late, repeated or empty polls change nothing.
* ``stream_finalize_games`` matches polls and final box scores by game and
  archives every game shown final once its newest box score is complete; others
  wait in a pending table.
* ``stream_dataset_append`` keeps the newest parts of each game, replaces the
  team_stats rows of games of which one changed and recomputes the (season,
  team-bucket) partitions of model_dataset whose rows can change with them.

With ``trigger(availableNow=True)`` (the default here) a job drains what has
landed and stops; pass ``once=False`` to keep it running on a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.live import RESULT_COLUMNS
from courtside.plans.dataset import AS_OF, update_model_dataset
from courtside.plans.live import final_parts, match_finals, read_live_games, refresh_live_games, results_schema
from courtside.plans.loads import open_store
from courtside.sinks.store import TableStore
from courtside.streaming.files import landed_stream, run_stream


# ---------------------------------------------------------------------------
# Live snapshot


def stream_live_snapshot(
    spark: SparkSession,
    root: str,
    store: TableStore | str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep live_games equal to the newest non-empty poll of each league as polls stream in."""
    st = open_store(spark, store, "stream-live")

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_live_games(st, batch)

    run_stream(landed_stream(spark, root, "scoreboard_polls", files_per_batch), apply, st, "live_snapshot", once)
    return read_live_games(st)


# ---------------------------------------------------------------------------
# Finalized games


def stream_finalize_games(
    spark: SparkSession,
    root: str,
    store: TableStore | str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Archive every game shown final whose final box score is complete, as both stream in.

    Polls and final box scores are one stream, matched by game. Player and team lines and the
    result of each game replace its earlier rows; finals without a complete box score stay
    pending until a newer one lands.
    """
    st = open_store(spark, store, "stream-finals")

    def apply(batch: DataFrame, batch_id: int) -> None:
        match_finals(st, batch)

    feeds = [landed_stream(spark, root, name, files_per_batch) for name in ("scoreboard_polls", "boxscore_final")]
    run_stream(final_parts(*feeds), apply, st, "final_parts", once)
    if not st.exists("game_results"):
        return spark.createDataFrame([], results_schema())
    return st.read("game_results").select(*RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Modelling dataset


def stream_dataset_append(
    spark: SparkSession,
    root: str,
    store: TableStore | str | None = None,
    as_of: str = AS_OF,
    n: int = 5,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Stream landed game logs and box scores into team_stats and model_dataset.

    A game arriving late, in parts or in a newer fetch gets the rows that a full rebuild over
    everything landed so far would give it. See ``update_model_dataset``, which shares the
    stream's checkpoint, so both can take turns on one store.
    """
    return update_model_dataset(spark, root, open_store(spark, store, "stream-dataset"), as_of, n, files_per_batch, once)
